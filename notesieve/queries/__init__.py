"""Predefined jobs and reports for a single study folder.

Each takes a Spark session and ``sf_dir``, the study folder, which stores its tables as
``<name>.parquet``. Any output is written to a new folder under ``spark.checkpoint.dir``; the jobs
in :mod:`notesieve.plans` and :mod:`notesieve.streaming` take persistent locations instead.
"""
