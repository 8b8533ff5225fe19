"""Jobs over a data folder of Parquet tables.

Each function takes ``(spark, data_dir)``, reads the tables it needs from
``<data_dir>/<name>.parquet`` and returns its result as a DataFrame. Jobs whose
work includes writing files put them in fresh folders under the session's
``spark.checkpoint.dir`` and return what they wrote.
"""
