"""Structured Streaming jobs over directories of incoming Parquet files.

Each job starts its queries and returns a `Stream`. Without an `interval`, it processes the
available files and terminates; with a trigger interval such as "1 minute", it keeps running.
When restarted with the same `output_dir`, it resumes from its checkpoint.

Arbitrarily late data must still be processed, so no job sets a watermark.
"""
