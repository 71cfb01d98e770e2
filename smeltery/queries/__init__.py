"""Standalone entry points for every warehouse job, each called as ``job(spark, data_dir)``.

The data directory holds an extract of the six raw tables, each as ``<table>.parquet``, and the next
batch of CSV files archived as ``feed_lines.parquet``. Each call builds its dependencies in a
temporary warehouse under ``spark.checkpoint.dir`` and returns a DataFrame, which is useful for
testing a rule or a batch. To run the same jobs on a persistent warehouse, use ``smeltery.loads``
and ``smeltery.streaming``.
"""
