"""meterline: a Spark-native warehouse for monthly taxi-trip feeds.

It lands three trip feeds (yellow and green metered trips, for-hire trips) and
four lookups, cleans and deduplicates the trips, stores them as a Parquet star
schema with month-partitioned facts, and answers cross-feed reports. Every job
is a DataFrame / Spark SQL plan; see README.md for the module map.
"""

from meterline.months import Month

__all__ = ["Month"]
