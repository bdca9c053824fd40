"""Named jobs over a folder of Parquet tables. Each job is `job(spark, tables_dir) -> DataFrame`."""
