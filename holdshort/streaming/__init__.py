"""Structured Streaming jobs that read files from landing folders.

Each micro-batch is committed under its batch ID, so batches that Spark replays after a restart are
detected and skipped. No job uses a watermark: late rows are processed like any others.
"""
