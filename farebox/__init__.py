"""farebox: trip analytics on Spark.

Loads metered taxi trips and a zone lookup, removes invalid and physically
implausible trips, enriches the rest, and builds daily, per-zone, hourly and
payment-mix marts. Serving queries, text digests, issue-thread jobs and a
data-quality suite sit on top. Every function maps DataFrames to DataFrames
so Catalyst plans the whole job.
"""

__version__ = "0.1.0"
