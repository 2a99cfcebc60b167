"""salesmart: sales analytics on Spark, from raw till lines to star schema and reports."""

__version__ = "0.1.0"
