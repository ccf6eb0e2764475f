"""Experiment metadata: one multi-line JSON object per experiment file."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

METADATA_FILE = "meta_data.json"

# Wanted keys and their types. cut_threshold may be a number, the string
# "infinity" or the bare token Infinity.
WANTED_KEYS = T.StructType([
    T.StructField("model_name", T.StringType()),
    T.StructField("model_type", T.StringType()),
    T.StructField("activation", T.StringType()),
    T.StructField("latent_size", T.IntegerType()),
    T.StructField("roc_auc", T.DoubleType()),
    T.StructField("tpr_at_fpr", T.DoubleType()),
    T.StructField("precision", T.DoubleType()),
    T.StructField("recall", T.DoubleType()),
    T.StructField("f1_score", T.DoubleType()),
    T.StructField("cut_threshold", T.DoubleType()),
])


def read_experiment_files(spark: SparkSession, root: str) -> DataFrame:
    """Every metadata file below a folder tree as (file_path, content)."""
    df = (spark.read.option("recursiveFileLookup", True).option("pathGlobFilter", METADATA_FILE)
          .option("wholetext", True).text(root))
    return df.select(F.input_file_name().alias("file_path"), F.col("value").alias("content"))


def parse_experiments(files: DataFrame, wanted: T.StructType = WANTED_KEYS) -> tuple[DataFrame, DataFrame]:
    """Parse metadata files into one row per file with the wanted keys as columns.

    Only paths ending in ``meta_data.json`` count. A missing key is null; a file
    that does not parse gives no row and appears in the second result, the
    report of (file_path, reason).
    """
    meta = files.filter(F.col("file_path").endswith(METADATA_FILE))
    # Values are read as text and cast one by one: a value of another type is null and spoils no other key.
    # As the only element of an array, the object may have no text after it.
    as_text = T.ArrayType(T.StructType([T.StructField(f.name, T.StringType()) for f in wanted.fields]))
    parsed = meta.select("file_path", F.from_json(
        F.concat(F.lit("["), "content", F.lit("]")), as_text, {"allowNonNumericNumbers": "true"}).alias("_j"))
    ok = F.coalesce((F.size("_j") == 1) & F.col("_j")[0].isNotNull(), F.lit(False))

    def typed(f: T.StructField):
        text = F.col("_j")[0][f.name]
        if isinstance(f.dataType, T.IntegerType):
            number = text.try_cast("double")
            return F.when(number == F.floor(number), number).try_cast("int").alias(f.name)
        if f.name == "cut_threshold":
            text = F.trim(F.regexp_replace(text, '"', ""))
        return text.try_cast(f.dataType).alias(f.name)

    good = parsed.filter(ok).select("file_path", *[typed(f) for f in wanted.fields])
    bad = parsed.filter(~ok).select("file_path", F.lit("does not parse as one JSON object").alias("reason"))
    return good, bad


def scan_experiments(files: DataFrame, wanted_keys: Sequence[str] | None = None) -> tuple[DataFrame, DataFrame]:
    """``parse_experiments`` restricted to some of the known keys."""
    wanted = WANTED_KEYS if wanted_keys is None else T.StructType(
        [WANTED_KEYS[k] for k in wanted_keys])
    return parse_experiments(files, wanted)


HISTORY_FILE = "history.json"
HISTORY_TYPE = T.MapType(T.StringType(), T.ArrayType(T.DoubleType()))


def training_histories(files: DataFrame) -> DataFrame:
    """Per-epoch values of every metric in the experiments' training-history files.

    A history file holds one JSON object mapping a metric name to its values
    by epoch. The experiment is the folder holding the file. One row per
    experiment, metric and epoch (0-based); files that do not parse give none.
    """
    hist = files.filter(F.col("file_path").endswith("/" + HISTORY_FILE) | (F.col("file_path") == HISTORY_FILE))
    parsed = hist.select(
        F.regexp_extract("file_path", r"([^/]+)/" + HISTORY_FILE.replace(".", r"\.") + "$", 1).alias("experiment"),
        "file_path", F.from_json("content", HISTORY_TYPE).alias("_h"))
    metrics = parsed.select("experiment", "file_path", F.explode("_h").alias("metric", "_values"))
    return metrics.select("experiment", "file_path", "metric",
                          F.posexplode("_values").alias("epoch", "value")).withColumn(
        "epoch", F.col("epoch").cast("int"))
