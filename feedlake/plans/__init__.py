"""Named jobs. Each takes `(spark, data_dir)`, reads its tables from that directory and returns a DataFrame.

Jobs that write use a new working directory under `spark.checkpoint.dir` and never modify `data_dir`. If a job can be
expressed in SQL, a DuckDB reference query of the same name is stored next to it, and the tests compare their results.
"""
