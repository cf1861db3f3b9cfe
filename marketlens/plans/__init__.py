"""Jobs: each reads the tables of a folder and returns the DataFrame of one report.

A job takes ``(spark, folder)``, where ``folder`` holds one ``<table>.parquet`` per
table, and composes operators from :mod:`marketlens.operators`.  Jobs that store
something write below the shared folder named by ``spark.checkpoint.dir``.
"""
