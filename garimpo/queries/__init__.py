"""Jobs and reports, each exposed as a function taking a SparkSession and an input directory.

Jobs that write output use a new directory under `spark.checkpoint.dir`. Where a result can be
expressed in SQL, an equivalent DuckDB query is defined next to the function. Tests compare the
Spark job against this reference implementation, which favours simplicity over scalability.
"""
