"""Data quality audits for issues that total row counts miss: missing days, invalid keys and replica drift."""
