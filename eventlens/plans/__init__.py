"""End-to-end jobs over the raw logs, one module per log.

Each job has a DataFrame-level form (raw log in, result out) and a form that
takes ``(spark, tables_dir)`` and reads the log from ``tables_dir``.
"""
