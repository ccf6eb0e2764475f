"""Declared schemas and the default column lists of the data model."""

from __future__ import annotations

from pyspark.sql import types as T

# The raw feed as exported: every measurement is text.
FEED_SCHEMA = T.StructType([
    T.StructField("entry_id", T.LongType()),
    T.StructField("station_id", T.StringType()),
    T.StructField("created_at", T.StringType()),
    T.StructField("filter_557nm", T.StringType()),
    T.StructField("no_filter", T.StringType()),
    T.StructField("ir", T.StringType()),
    T.StructField("clear_sky_value", T.StringType()),
    T.StructField("aurora_points", T.StringType()),
    T.StructField("temperature_c", T.StringType()),
    T.StructField("humidity_pct", T.StringType()),
    T.StructField("sky_temperature_c", T.StringType()),
    T.StructField("day_night", T.IntegerType()),
    T.StructField("fetched_at", T.TimestampNTZType()),
])

# Measurement columns of the feed, in export order.
MEASUREMENTS = (
    "filter_557nm", "no_filter", "ir", "clear_sky_value", "aurora_points",
    "temperature_c", "humidity_pct", "sky_temperature_c",
)

# Light counts: whole numbers in practice, kept as doubles.
LIGHT_COUNTS = ("filter_557nm", "no_filter", "ir")

# Columns a raw table must have before it can be cleaned.
REQUIRED_RAW = ("created_at", "temperature_c", "humidity_pct", "aurora_points")

# Columns that get a rolling mean in the feature table.
ROLLING_COLUMNS = ("temperature_c", "humidity_pct")

# Default model input, in this order.
DEFAULT_FEATURES = (
    "filter_557nm", "humidity_pct", "ir", "no_filter",
    "rolling_mean_humidity_pct", "rolling_mean_temperature_c",
    "sky_temperature_c", "temperature_c",
)

LABEL_SCHEMA = T.StructType([
    T.StructField("station_id", T.StringType()),
    T.StructField("created_at", T.TimestampNTZType()),
    T.StructField("label", T.IntegerType()),
    T.StructField("labelled_by", T.StringType()),
])

# Columns of the feature table, in order.
FEATURE_TABLE_COLUMNS = (
    "entry_id", "station_id", "created_at", "filter_557nm", "no_filter", "ir",
    "aurora_points", "temperature_c", "humidity_pct", "sky_temperature_c",
    "day_night", "label", "rolling_mean_temperature_c",
    "rolling_mean_humidity_pct",
)

FEATURE_TABLE_SCHEMA = T.StructType([
    T.StructField("entry_id", T.LongType()),
    T.StructField("station_id", T.StringType()),
    T.StructField("created_at", T.TimestampType()),
    T.StructField("filter_557nm", T.DoubleType()),
    T.StructField("no_filter", T.DoubleType()),
    T.StructField("ir", T.DoubleType()),
    T.StructField("aurora_points", T.DoubleType()),
    T.StructField("temperature_c", T.DoubleType()),
    T.StructField("humidity_pct", T.DoubleType()),
    T.StructField("sky_temperature_c", T.DoubleType()),
    T.StructField("day_night", T.IntegerType()),
    T.StructField("label", T.IntegerType()),
    T.StructField("rolling_mean_temperature_c", T.DoubleType()),
    T.StructField("rolling_mean_humidity_pct", T.DoubleType()),
])

# Numeric columns of the feature table that describe a reading.
NUMERIC_FEATURE_COLUMNS = (
    "filter_557nm", "no_filter", "ir", "aurora_points", "temperature_c",
    "humidity_pct", "sky_temperature_c", "rolling_mean_temperature_c",
    "rolling_mean_humidity_pct",
)

SPLIT_SCHEMA = T.StructType([
    T.StructField("entry_id", T.LongType()),
    T.StructField("split", T.StringType()),
    T.StructField("features", T.ArrayType(T.FloatType())),
    T.StructField("label", T.IntegerType()),
])
