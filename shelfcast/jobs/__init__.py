"""Built-in jobs that run on a directory of input tables.

Each job takes the Spark session and the input directory and returns a DataFrame. Jobs that write output also take
``out_dir``, which defaults to a new directory under ``spark.checkpoint.dir``, and return the data read back from it.

Each job module has a matching ``*_sql`` module with DuckDB reference queries for the default settings. The tests
compare their results.
"""
