"""Load, validate, publish and summarise warehouse tables, and prepare training data, with PySpark."""

__version__ = "0.1.0"
