"""Structured Streaming jobs that keep stored results up to date as deliveries arrive.

Each job reads a table as a file stream (one file per micro-batch, in stored order),
merges every micro-batch into stored Parquet tables with
``foreachBatch`` (see ``gridsight.sources.store``), and keeps its progress in a
checkpoint folder.  Because every merge is idempotent, a micro-batch re-run after a stop
neither loses nor double counts rows.
"""
