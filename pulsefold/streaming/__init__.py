"""Streaming jobs that incrementally update output tables.

Watches can upload days late, so no job sets a watermark. Late rows update the results they affect,
and the output is independent of arrival order, micro-batch boundaries and restarts.

Each job is a `StreamJob` that can be started on any stream, with a wrapper function that runs it
once. Given an `inbox` of Parquet files, the wrapper processes the files added since its last run
with the same `output_dir`. Otherwise it backfills from the table in `data_dir`.
"""
