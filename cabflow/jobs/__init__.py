"""Runnable jobs: each takes a SparkSession and the folder holding the input
tables (``taxi_trips``, ``trip_csv_lines``, ``zone_lookup``, ``zone_shapes`` as
Parquet) and returns the job's result as a DataFrame. Jobs with side effects
(lake and warehouse writes) write under a fresh folder of the shared checkpoint
location and return what they stored, read back."""
