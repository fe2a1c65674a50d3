"""cabflow: taxi-trip lake, warehouse and reports as Spark DataFrame jobs.

Raw monthly trip files and zone reference data are landed, cleaned by
configurable rules, modelled as a trip fact and a location dimension, loaded by
keyed upserts, and reported on. See README.md for the job list.
"""

__version__ = "0.1.0"
