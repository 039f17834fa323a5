"""innsight: hotel-marketing analytics on Spark.

Three families of jobs, all written as Spark DataFrame plans that run over every
hotel at once:

* the hotel registry (all, active, inactive and duplicate-code hotels),
* completeness audits that find the months in which a hotel's website or
  paid-media feeds are missing or empty,
* seasonal forecasts of monthly visits, bookings, room nights and revenue per
  hotel, traffic source, referring domain and booking channel, with their
  accuracy scores.

Every operator takes and returns Spark DataFrames. Tables come from Parquet
folders or JDBC (:mod:`innsight.sources`), reports go to CSV
(:mod:`innsight.sinks`).
"""

__version__ = "0.1.0"
