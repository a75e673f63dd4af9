"""Complete jobs over a folder of input tables.

Each job takes a ``SparkSession`` and the folder holding the tables
(``<folder>/<table>.parquet``) and returns a DataFrame.  Jobs that write (the
archive, published tables, streaming outputs) write under a fresh folder in
the session's shared work folder and return what they wrote, read back.
"""
