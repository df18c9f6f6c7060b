"""Named jobs over the project's tables.

Every job has a library form taking DataFrames (and parameters) and a form
``job(spark, folder)`` that reads the raw tables from ``folder``.
"""
