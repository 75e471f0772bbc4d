"""The reports.

Each module holds functions from DataFrames to a report DataFrame, plus a
``run_<name>(spark, folder)`` runner that reads the input tables stored as
``<table>.parquet`` under ``folder`` and returns the report unevaluated.
"""
