"""End-to-end jobs over a folder of source tables.

Every job takes ``(spark, folder)``: ``folder`` holds one Parquet file per source
table (``raw_pois.parquet``, ``salary_obs.parquet``, ...). Jobs return a lazy
DataFrame; jobs whose result is a table (features, model bundles, exports)
write it below the session's shared folder (``spark.checkpoint.dir``).
"""
