"""Table publishing: staging tables, data quality checks, write modes, declarative summaries and resumable runs."""
