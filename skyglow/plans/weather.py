"""Counts false and missed alarms of two detectors by temperature and humidity."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyglow.functions.parsing import finite_or_null
from skyglow.operators.networks import Network, score_network
from skyglow.operators.scaling import zscore_array
from skyglow.schema import DEFAULT_FEATURES


def false_alarms_by_weather(features: DataFrame, net: Network, stats: Mapping[str, tuple[float | None, float | None]],
                            cut: float = 0.5, onboard_limit: float = 3.0) -> DataFrame:
    """False alarms and missed aurora of a classifier and of the onboard score in each cell of weather.

    Cells are 5 degrees wide in the rolling mean of the temperature and 10
    points in that of the humidity, and named by their lower edges. Labelled
    night readings with an onboard score and all features count; one that was
    given both labels counts under each. A reading without a classifier score
    raises no alarm.
    """
    complete = F.forall(F.array(*[finite_or_null(c) for c in DEFAULT_FEATURES]), lambda x: x.isNotNull())
    rows = (features.filter((F.col("day_night") == 1) & F.col("label").isin(0, 1) & F.col("aurora_points").isNotNull() & complete)
            .select("label", "aurora_points", zscore_array(stats, DEFAULT_FEATURES, "double").alias("features"),
                    (F.floor(F.col("rolling_mean_temperature_c") / 5) * 5).cast("double").alias("temperature_from"),
                    (F.floor(F.col("rolling_mean_humidity_pct") / 10) * 10).cast("double").alias("humidity_from")))
    clear, aurora = F.col("label") == 0, F.col("label") == 1
    model = F.coalesce(F.col("score") >= cut, F.lit(False))
    onboard = F.col("aurora_points") >= onboard_limit
    return score_network(rows, net, ["score"]).groupBy("temperature_from", "humidity_from").agg(
        F.count_if(clear).alias("n_clear"), F.count_if(clear & model).alias("model_false"), F.count_if(clear & onboard).alias("onboard_false"),
        F.count_if(aurora).alias("n_aurora"), F.count_if(aurora & ~model).alias("model_missed"),
        F.count_if(aurora & ~onboard).alias("onboard_missed"))
