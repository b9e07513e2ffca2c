"""Jobs for the game-sales model, composed from the generic operators.

Each job takes ``(spark, data_dir)``, where ``data_dir`` contains one ``NAME.parquet`` per input table,
and returns a DataFrame. Jobs that write output also take ``output_dir``, which defaults to a new
directory under ``spark.checkpoint.dir``.
"""
