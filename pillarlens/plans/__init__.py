"""End-to-end jobs. Each reads the tables it needs from a folder and returns the result as a DataFrame;
jobs that maintain a table also write it. Functions named like the jobs take ``(spark, data_dir)`` and use
the defaults of their parameters."""
