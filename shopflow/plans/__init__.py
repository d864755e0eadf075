"""Jobs: each ``(spark, tables_dir)`` function reads a dataset folder and
returns the job's result DataFrame; the building blocks take DataFrames."""
