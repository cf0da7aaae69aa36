"""All jobs and reports, exposed as functions that take a SparkSession and a folder of Parquet tables.

Run one with ``python -m deskmill query NAME --tables FOLDER``. The default model settings apply unless the
Spark config ``spark.deskmill.settings`` points to a TOML file.
"""
