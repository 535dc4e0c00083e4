"""Structured Streaming jobs that keep the warehouse tables up to date.

Rows can arrive weeks late and must still be processed, so no job uses a watermark. State that would grow
without bound as a result is stored in tables instead of executor memory. Each micro-batch runs as a regular
batch job, which lets Spark split skewed keys. Every job returns its started ``StreamingQuery``.
"""
