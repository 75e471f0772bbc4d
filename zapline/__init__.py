"""Set-top-box audience analytics on Spark.

The package turns a raw set-top-box event log, a channel table, a broadcast
schedule and a subscriber cell export into audience reports: reach, viewing
time, ad load and tune-away.  Every job is a DataFrame plan, so Catalyst
prunes columns, pushes filters into the Parquet scans and picks join
strategies from measured sizes.

Layout:

* ``sources``   -- declared schemas, table readers and the text report sink.
* ``functions`` -- column expressions (JSON fields, dates, category tokens).
* ``operators`` -- reusable DataFrame transformations (box timelines,
  range joins, top-k, co-viewing counts).
* ``plans``     -- the reports themselves, each a function of DataFrames plus
  a ``(spark, folder)`` runner that reads the four tables from a folder.
* ``streaming`` -- Structured Streaming and incremental versions of the
  ingest and of the reports that must stay current as log files land.
"""

__all__ = ["session"]
