"""Readers of the station feed and the label table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from skyglow.functions.parsing import parse_instant, to_double
from skyglow.schema import FEED_SCHEMA, LABEL_SCHEMA, LIGHT_COUNTS, MEASUREMENTS
from skyglow.session import ensure_utc


def read_feed_text(spark: SparkSession, path: str) -> DataFrame:
    """The raw feed with its declared all-text schema, columns read by name."""
    ensure_utc(spark)
    return spark.read.schema(FEED_SCHEMA).parquet(path)


def type_feed(raw: DataFrame, keep_fetched: bool = False,
              keep_time_text: bool = False) -> DataFrame:
    """Typed readings: instants from time text, doubles from measurement text.

    Every input row gives one row; unreadable time gives a null instant.
    """
    cols = [F.col("entry_id"), F.col("station_id"),
            parse_instant("created_at").alias("created_at")]
    cols += [to_double(c).alias(c) for c in MEASUREMENTS]
    cols.append(F.col("day_night").cast("int").alias("day_night"))
    if keep_fetched:
        cols.append(F.col("fetched_at").cast("timestamp").alias("fetched_at"))
    if keep_time_text:
        cols.append(F.col("created_at").alias("created_at_text"))
    return raw.select(*cols)


def read_raw(spark: SparkSession, path: str) -> DataFrame:
    """The feed read by column name into typed columns, repeats included."""
    return type_feed(read_feed_text(spark, path))


def count_unreadable_times(typed: DataFrame) -> DataFrame:
    """Rows whose reading time could not be read, as one count."""
    return typed.agg(F.count_if(F.col("created_at").isNull()).alias("unreadable_times"))


def distinct_readings(typed: DataFrame) -> DataFrame:
    """One row per entry_id, keeping the earliest-fetched copy.

    Copies and re-exports share the entry_id; a partial aggregate per
    partition removes most repeats before the shuffle on entry_id.
    """
    if "fetched_at" not in typed.columns:
        return typed.dropDuplicates(["entry_id"])
    others = [c for c in typed.columns if c != "entry_id"]
    # Rows equal in entry_id and fetched_at are copies, so ties are harmless.
    picked = F.min_by(F.struct(*others), F.col("fetched_at"))
    return (typed.groupBy("entry_id").agg(picked.alias("_r"))
            .select("entry_id", *[F.col(f"_r.{c}").alias(c) for c in others]))


def read_readings(spark: SparkSession, path: str, keep_fetched: bool = False) -> DataFrame:
    """Distinct readings with readable time: one row per entry_id."""
    typed = type_feed(read_feed_text(spark, path), keep_fetched=True)
    out = distinct_readings(typed.filter(F.col("created_at").isNotNull()))
    return out if keep_fetched else out.drop("fetched_at")


def quarantine_unreadable(typed_with_text: DataFrame) -> DataFrame:
    """Rows whose reading time is unreadable, with the raw text and a reason."""
    return (typed_with_text.filter(F.col("created_at").isNull())
            .select("entry_id", "station_id", F.col("created_at_text").alias("raw"),
                    F.when(F.col("created_at_text").isNull() | (F.trim("created_at_text") == ""),
                           F.lit("empty reading time"))
                    .otherwise(F.lit("unreadable reading time")).alias("reason")))


def read_labels(spark: SparkSession, path: str) -> DataFrame:
    """The label table as given, its instants read as UTC.

    Tables that the labelling rules made also name the labelled reading, in ``entry_id``.
    """
    ensure_utc(spark)
    by_reading = "entry_id" in spark.read.parquet(path).columns
    schema = T.StructType(LABEL_SCHEMA.fields + [T.StructField("entry_id", T.LongType())] * by_reading)
    return (spark.read.schema(schema).parquet(path)
            .withColumn("created_at", F.col("created_at").cast("timestamp")))


def usable_labels(labels: DataFrame) -> DataFrame:
    """Label rows that carry a label, each (station, instant, label), or each (reading, label), once."""
    labelled = ["entry_id"] if "entry_id" in labels.columns else ["station_id", "created_at"]
    return labels.filter(F.col("label").isNotNull()).select(*labelled, "label").distinct()


def read_table(spark: SparkSession, path: str) -> DataFrame:
    """Any other Parquet table; zone-free timestamps become UTC instants."""
    ensure_utc(spark)
    df = spark.read.parquet(path)
    casts = [F.col(f.name).cast("timestamp").alias(f.name)
             if f.dataType.typeName() == "timestamp_ntz" else F.col(f.name)
             for f in df.schema.fields]
    return df.select(*casts)


def _sql_number(col: str) -> str:
    """DuckDB text-to-double with the same rules as ``to_double``."""
    t = f"trim({col})"
    return (f"CASE WHEN regexp_full_match({t}, '[+-]?([0-9]+\\.?[0-9]*|\\.[0-9]+)([eE][+-]?[0-9]+)?') "
            f"OR regexp_full_match(lower({t}), '[+-]?(inf|infinity)') THEN TRY_CAST({t} AS DOUBLE) END")


# DuckDB reading-time parse: offset or 'Z' instants, naive text as UTC.
SQL_INSTANT = ("coalesce(timezone('UTC', try_strptime(trim(created_at), '%Y-%m-%dT%H:%M:%S%z')), "
               "try_strptime(trim(created_at), '%Y-%m-%dT%H:%M:%SZ'), "
               "try_strptime(trim(created_at), '%Y-%m-%d %H:%M:%S'), "
               "try_strptime(trim(created_at), '%Y-%m-%dT%H:%M:%S'))")

# Reference SQL (DuckDB, tables as views): every feed row typed.
TYPED_FEED_SQL = (
    "SELECT entry_id, station_id, " + SQL_INSTANT + " AS created_at, "
    + ", ".join(f"{_sql_number(c)} AS {c}" for c in MEASUREMENTS)
    + ", day_night, fetched_at FROM sensor_feed")

# Reference SQL: CTEs ``typed`` and ``readings`` (one row per entry_id, readable time,
# earliest-fetched copy) for use at the head of other reference queries.
READINGS_CTE = (
    "WITH typed AS (" + TYPED_FEED_SQL + "), "
    "readings AS (SELECT * EXCLUDE (_rn) FROM (SELECT *, row_number() OVER "
    "(PARTITION BY entry_id ORDER BY fetched_at) AS _rn FROM typed WHERE created_at IS NOT NULL) "
    "WHERE _rn = 1)")

# Reference SQL: the typed feed as read by name, repeats included.
RAW_FEED_SQL = ("SELECT entry_id, station_id, created_at, " + ", ".join(MEASUREMENTS)
                + ", day_night FROM (" + TYPED_FEED_SQL + ")")

# Reference SQL: reading-time text as an instant with the wall time in the station's zone.
PARSE_TIME_SQL = (
    "SELECT f.entry_id, f.created_at AS raw, " + SQL_INSTANT + " AS instant, "
    "timezone(coalesce(s.tz_name, 'UTC'), (" + SQL_INSTANT + ") AT TIME ZONE 'UTC') AS local_time, "
    "(" + SQL_INSTANT + ") IS NOT NULL AS ok FROM sensor_feed f LEFT JOIN stations s "
    "ON s.station_id = f.station_id")

# Reference SQL: every measurement text (and the night flag) of each row as a double.
COERCE_FLOAT_SQL = (
    "WITH t AS (SELECT entry_id, " + ", ".join(MEASUREMENTS)
    + ", CAST(day_night AS VARCHAR) AS day_night FROM sensor_feed) "
    "SELECT entry_id, name AS \"column\", raw, " + _sql_number("raw") + " AS value FROM "
    "t UNPIVOT INCLUDE NULLS (raw FOR name IN (" + ", ".join(MEASUREMENTS) + ", day_night))")

# Reference SQL: light counts as doubles and the night flag.
COERCE_INT_SQL = ("SELECT entry_id, " + ", ".join(f"{_sql_number(c)} AS {c}" for c in LIGHT_COUNTS)
                  + ", day_night FROM sensor_feed")

# Reference SQL: onboard scores with negatives raised to zero.
CLIP_LOWER_SQL = ("SELECT entry_id, CASE WHEN v < 0 THEN 0.0 ELSE v END AS aurora_points FROM "
                  "(SELECT entry_id, " + _sql_number("aurora_points") + " AS v FROM sensor_feed)")
