"""Structured Streaming jobs: continuous extract ingest, late-payment alerts and running totals.

Each job reads a landing folder of Parquet files as a stream, keeps its progress (and any
per-key state) in a checkpoint folder, and writes each micro-batch idempotently, so a job
stopped at any point can be restarted without losing or repeating work.
"""
