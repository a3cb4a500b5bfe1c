"""Jobs: each takes DataFrames and returns a DataFrame; each has a twin of
(spark, tables_dir) that reads the raw tables of a folder and runs it."""
