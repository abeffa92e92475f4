"""Jobs: each reads the tables below a folder, composes operators and returns a DataFrame.

Every job takes ``(spark, tables_dir, **parameters)``; ``tables_dir`` holds one
``<name>.parquet`` dataset per table. Jobs that also write take their output
locations as arguments.
"""
