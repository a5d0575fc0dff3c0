"""Housing-market analytics and home valuation on Apache Spark."""

__version__ = "0.1.0"
