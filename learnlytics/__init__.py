"""learnlytics: learning-analytics jobs for a learning platform's data, built on Spark.

Operators are functions from DataFrames to DataFrames. Each registered job also has a
``*_job(spark, root, ...)`` form that reads the platform tables from a folder of Parquet
files and returns the result as a lazy DataFrame.
"""

__version__ = "0.1.0"
