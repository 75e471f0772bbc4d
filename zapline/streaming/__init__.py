"""Keeping the event table and the reports current as log files land.

Streams read a landing folder of log files with the declared log schema.
Sinks run in ``foreachBatch`` and only append: every batch writes its own
folder, so a batch replayed after a failure overwrites its earlier attempt.
Current rows are derived when a table is read.  Copies of a landed line are
found in a record of line ranges per file, so a restart neither loses nor
repeats a line, and no stream keeps state that grows with the log.
"""
