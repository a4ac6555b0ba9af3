"""Daily batch processing of a retailer's sales on Spark."""

__version__ = "0.1.0"
