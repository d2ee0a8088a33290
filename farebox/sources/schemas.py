"""Declared schemas."""

from pyspark.sql import types as T

# The zone lookup as published: a header row, quoted strings, 'N/A' as text.
ZONES = T.StructType(
    [
        T.StructField("LocationID", T.LongType()),
        T.StructField("Borough", T.StringType()),
        T.StructField("Zone", T.StringType()),
        T.StructField("service_zone", T.StringType()),
    ]
)
