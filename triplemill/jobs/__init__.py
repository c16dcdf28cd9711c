"""Predefined jobs over a data directory. Each is a function of ``(spark, data_dir)`` that returns a DataFrame.

``catalog`` lists the tables in the directory. Jobs that write output take the destination as ``out``, which
defaults to a new directory under ``spark.checkpoint.dir``. Where a job's result can be expressed in SQL,
``sql/NAME.sql`` provides an independent reference implementation, which ``crosscheck`` loads.
"""
