"""Job-posting data on Spark: from stored job-board pages to labour-market metrics."""

__version__ = "0.1.0"
