"""Job definitions. Each job takes `(spark, data_dir)`, wires tables to operators and sinks, and returns its result.

Jobs that write output accept `out_dir`, which defaults to a new directory under `spark.checkpoint.dir`.
Each subpackage also contains one SQL file per job, with an equivalent DuckDB query.
"""
