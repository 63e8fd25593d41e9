"""Jobs: each takes a SparkSession and the folder of landed tables and returns a DataFrame."""
