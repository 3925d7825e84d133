"""Jobs: each reads the raw tables from a data folder, composes operators and returns (or writes) a DataFrame.

Every job takes ``(spark, data_dir)`` plus keyword options; ``data_dir`` holds one ``<table>.parquet`` per table.
"""
