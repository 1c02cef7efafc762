"""Spark jobs. Each takes `(spark, data_dir)`, reads its tables from `data_dir`, and returns a DataFrame.

Jobs that write files also take `output_dir`, which defaults to a new directory under
`spark.checkpoint.dir`. Jobs that need the feature table or fitted models take `feature_dir` and
`model_dir`; if these are omitted, the job builds those dependencies first.

`sql/` holds a DuckDB SQL reference implementation of each job with exact results, used by the tests.
"""
