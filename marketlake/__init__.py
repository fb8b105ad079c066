"""Transform raw JSON market quotes into validated, query-ready Spark tables."""

__version__ = "0.1.0"
