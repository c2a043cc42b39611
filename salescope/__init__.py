"""salescope: sales and workforce analytics on Spark.

Plain functions from DataFrames to DataFrames, grouped as

* ``sources``   – typed readers of the landed tables, order-sheet ingest, workbook decoding
* ``functions`` – column expressions: cleaning, hashing, error measures
* ``operators`` – relational and modelling building blocks (joins, metrics, splits, models)
* ``plans``     – end-to-end analyses built from the operators (customers, products, workforce)
* ``streaming`` – Structured Streaming jobs that keep the order tables current
"""

__version__ = "0.1.0"
