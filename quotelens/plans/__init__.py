"""End-to-end jobs over a table folder. Each ``job(spark, base_dir)`` reads the input tables
it needs and returns a DataFrame; jobs that store tables write under ``spark.checkpoint.dir``."""
