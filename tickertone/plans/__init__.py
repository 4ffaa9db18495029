"""End-to-end jobs. Each takes a SparkSession and the folder holding the input
tables (``submissions``, ``keywords``, ``price_bars``, ``post_messages``,
``price_messages`` as Parquet) and returns the job's result as a DataFrame."""
