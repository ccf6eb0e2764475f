"""Exact evaluation of scores against labels, per group of keys.

Every operator takes a table with a score and a 0/1 label and optional keys
(experiment, split, model, variant), so one job evaluates many models. The
ROC is exact: rows are first counted per (keys, distinct score), a partial
aggregate, and the running totals in descending score order come from a
bucketed distributed running sum, never from one task per group.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

INF = float("inf")


def _clean(df: DataFrame, score: str, label: str) -> DataFrame:
    """Rows with a non-NaN score and a label; NaN is treated as null."""
    return df.filter(F.col(score).isNotNull() & ~F.isnan(score) & F.col(label).isNotNull())


def score_counts(df: DataFrame, keys: Sequence[str], score: str = "score",
                 label: str = "label") -> DataFrame:
    """Positives and negatives per (keys, distinct score)."""
    return (_clean(df, score, label).groupBy(*keys, F.col(score).alias("threshold"))
            .agg(F.count_if(F.col(label) == 1).alias("pos"),
                 F.count_if(F.col(label) != 1).alias("neg")))


def _bucket_running_sums(staged: DataFrame, keys: Sequence[str], order_col: str,
                         value_cols: Sequence[str], descending: bool) -> DataFrame:
    """Running sums along ``order_col`` of rows already tagged with an
    order-preserving bucket ``_b``: bucket offsets from a small table of bucket
    totals, plus a window inside each bucket."""
    totals = staged.groupBy(*keys, "_b").agg(
        F.count(F.lit(1)).alias("_n"), *[F.sum(c).alias(f"_t_{c}") for c in value_cols])
    before = Window.partitionBy(*keys).orderBy("_b").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select(
        *keys, "_b", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_o_n"),
        *[F.coalesce(F.sum(f"_t_{c}").over(before), F.lit(0)).alias(f"_o_{c}") for c in value_cols])
    o = F.col(order_col).desc() if descending else F.col(order_col).asc()
    inside = Window.partitionBy(*keys, "_b").orderBy(o).rowsBetween(Window.unboundedPreceding, 0)
    # Groups times buckets rows; adaptive execution broadcasts it when small.
    out = staged.join(offsets, [*keys, "_b"])
    out = out.withColumn("rank", (F.col("_o_n") + F.count(F.lit(1)).over(inside) - 1).cast("long"))
    for c in value_cols:
        out = out.withColumn(f"cum_{c}", F.col(f"_o_{c}") + F.sum(c).over(inside))
    return out.drop("_o_n", *[f"_o_{c}" for c in value_cols])


def running_totals(counts: DataFrame, keys: Sequence[str], order_col: str,
                   value_cols: Sequence[str], descending: bool = True, keep_bucket: bool = False) -> DataFrame:
    """Inclusive running sums of ``value_cols`` along ``order_col`` per group.

    The rows are range-partitioned along (keys, order), so a group takes as
    many ranges as its share of the rows calls for, and a task's rows follow
    from the number of shuffle partitions. Range totals (a small table) give
    each range's offset, and a window inside each range adds the rest. Also adds
    ``rank``, the 0-based position along the order, and with ``keep_bucket``
    the range ``_b`` for later running sums in the same order.
    """
    keys = list(keys)
    order = F.col(order_col).desc() if descending else F.col(order_col).asc()
    # Totals and rows must see the same ranges, and each evaluation samples new ones: so they are cached.
    staged = counts.repartitionByRange(*keys, order).withColumn("_b", F.spark_partition_id()).persist(StorageLevel.MEMORY_AND_DISK)
    out = _bucket_running_sums(staged, keys, order_col, value_cols, descending)
    return out if keep_bucket else out.drop("_b")


def score_table(df: DataFrame, keys: Sequence[str], score: str = "score",
                label: str = "label") -> DataFrame:
    """Per (keys, distinct score, descending): pos, neg, rank, cum_pos, cum_neg,
    and the group's P, N and number of distinct scores ``_k``.

    The table has one row per distinct score, far fewer than the rows; it is
    cached because the ROC points, the AUC and the cut all read it.
    """
    keys = list(keys)
    run = running_totals(score_counts(df, keys, score, label), keys, "threshold", ["pos", "neg"], keep_bucket=True)
    totals = run.groupBy(*keys).agg(F.sum("pos").alias("P"), F.sum("neg").alias("N"),
                                       F.count(F.lit(1)).alias("_k"))
    return run.join(totals, keys).persist(StorageLevel.MEMORY_AND_DISK)


def points_from_table(table: DataFrame, keys: Sequence[str], drop_intermediate: bool = True) -> DataFrame:
    """ROC points from a ``score_table``: the (+inf, 0, 0) point, then one per kept score."""
    keys = list(keys)
    if drop_intermediate:
        nxt = table.select(*keys, (F.col("rank") - 1).alias("rank"),
                           F.col("pos").alias("_npos"), F.col("neg").alias("_nneg"))
        flagged = table.join(nxt, [*keys, "rank"], "left")
        interior = (F.col("rank") > 0) & (F.col("rank") < F.col("_k") - 1)
        same_step = (F.col("pos") == F.col("_npos")) & (F.col("neg") == F.col("_nneg"))
        flagged = (flagged.withColumn("_drop", F.coalesce(interior & same_step, F.lit(False)).cast("long"))
                   .drop("_npos", "_nneg", "rank"))
        # Points are renumbered by subtracting the dropped points above them.
        run = _bucket_running_sums(flagged, keys, "threshold", ["_drop"], True)
        kept = run.filter(F.col("_drop") == 0)
        kept = kept.withColumn("point", (F.col("rank") + 1 - F.col("cum__drop")).cast("int"))
    else:
        kept = table.withColumn("point", (F.col("rank") + 1).cast("int"))
    pts = kept.select(*keys, "point", "threshold", F.col("cum_neg").alias("fp"),
                      F.col("cum_pos").alias("tp"), "P", "N")
    first = (table.filter(F.col("rank") == 0)
             .select(*keys, F.lit(0).alias("point"), F.lit(INF).alias("threshold"),
                     F.lit(0).cast("long").alias("fp"), F.lit(0).cast("long").alias("tp"), "P", "N"))
    return (first.unionByName(pts)
            .withColumn("fpr", F.try_divide(F.col("fp").cast("double"), F.col("N")))
            .withColumn("tpr", F.try_divide(F.col("tp").cast("double"), F.col("P"))))


def auc_from_table(table: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Trapezoid AUC per group from a ``score_table``: sum of neg * (2 tp_before + pos) / 2PN."""
    keys = list(keys)
    area = table.groupBy(*keys).agg(
        F.sum(F.col("neg") * (2 * (F.col("cum_pos") - F.col("pos")) + F.col("pos"))).alias("_a"),
        F.sum("pos").alias("p"), F.sum("neg").alias("n"))
    return area.select(*keys, F.try_divide(F.col("_a").cast("double"),
                                           2.0 * F.col("p") * F.col("n")).alias("auc"),
                       F.col("p").cast("long").alias("p"), F.col("n").cast("long").alias("n"))


def roc_points(df: DataFrame, keys: Sequence[str] = (), score: str = "score",
               label: str = "label", drop_intermediate: bool = True) -> DataFrame:
    """Exact ROC per group: one point per distinct score, descending, after (+inf, 0, 0).

    Columns: keys, point, threshold, fp, tp, fpr, tpr, P, N. With
    ``drop_intermediate`` a distinct-score point other than the first and last
    is dropped when its (fp, tp) step equals the next step. fpr and tpr are
    null when their class is absent.
    """
    keys = list(keys)
    if not keys:
        return roc_points(df.withColumn("_all", F.lit(0)), ["_all"], score, label,
                          drop_intermediate).drop("_all")
    return points_from_table(score_table(df, keys, score, label), keys, drop_intermediate)


def roc_auc(df: DataFrame, keys: Sequence[str] = (), score: str = "score",
            label: str = "label") -> DataFrame:
    """Trapezoid area under the exact ROC per group; null if a class is absent.

    Equal to the chance that a random positive outscores a random negative,
    ties counting half. Columns: keys, auc, p, n.
    """
    keys = list(keys)
    if not keys:
        return roc_auc(df.withColumn("_all", F.lit(0)), ["_all"], score, label).drop("_all")
    return auc_from_table(score_table(df, keys, score, label), keys)


def cut_at_fpr(points: DataFrame, keys: Sequence[str] = (), limit: float = 1e-4) -> DataFrame:
    """The last ROC point (lowest threshold) with fpr <= limit, per group.

    Columns: keys, cut, tpr, fpr, is_first (the +inf starting point was chosen).
    """
    keys = list(keys)
    chosen = F.min_by(F.struct("threshold", "tpr", "fpr", "point"), F.col("threshold"))
    return (points.filter(F.col("fpr") <= F.lit(limit)).groupBy(*keys).agg(chosen.alias("_c"))
            .select(*keys, F.col("_c.threshold").alias("cut"), F.col("_c.tpr").alias("tpr"),
                    F.col("_c.fpr").alias("fpr"), (F.col("_c.point") == 0).alias("is_first")))


def predicted(score: str | Column, cut: str | Column) -> Column:
    """Predicted class 1 when score >= cut (inclusive); null score gives null."""
    s = F.col(score) if isinstance(score, str) else score
    c = F.col(cut) if isinstance(cut, str) else cut
    return F.when(s.isNotNull(), F.coalesce((s >= c), F.lit(False)).cast("int"))


def confusion_counts(df: DataFrame, keys: Sequence[str], cut: Column,
                     score: str = "score", label: str = "label") -> DataFrame:
    """tn, fp, fn, tp per group at an inclusive cut (a column or literal)."""
    p = predicted(score, cut)
    y = F.col(label)
    return (_clean(df, score, label).groupBy(*keys).agg(
        F.count_if((y != 1) & (p == 0)).alias("tn"), F.count_if((y != 1) & (p == 1)).alias("fp"),
        F.count_if((y == 1) & (p == 0)).alias("fn"), F.count_if((y == 1) & (p == 1)).alias("tp")))


def confusion_cells(counts: DataFrame, keys: Sequence[str]) -> DataFrame:
    """The four (truth, predicted) cells with counts and per-truth rates."""
    cells = F.array(*[F.struct(F.lit(t).alias("truth"), F.lit(p).alias("predicted"),
                               F.col(c).alias("n"),
                               F.try_divide(F.col(c).cast("double"), F.col(tot)).alias("rate"))
                      for t, p, c, tot in [(0, 0, "tn", "_neg"), (0, 1, "fp", "_neg"),
                                           (1, 0, "fn", "_pos"), (1, 1, "tp", "_pos")]])
    staged = (counts.withColumn("_neg", F.col("tn") + F.col("fp"))
              .withColumn("_pos", F.col("fn") + F.col("tp")))
    return staged.select(*keys, F.inline(cells))


def precision_recall_f1(counts: DataFrame) -> DataFrame:
    """Adds precision, recall and F1 for class 1; 0 where a denominator is 0."""
    tp, fp, fn = (F.col(c).cast("double") for c in ("tp", "fp", "fn"))
    p = F.coalesce(F.try_divide(tp, tp + fp), F.lit(0.0))
    r = F.coalesce(F.try_divide(tp, tp + fn), F.lit(0.0))
    return (counts.withColumn("precision", p).withColumn("recall", r)
            .withColumn("f1", F.coalesce(F.try_divide(2 * F.col("precision") * F.col("recall"),
                                                      F.col("precision") + F.col("recall")),
                                         F.lit(0.0))))


def nearest_threshold_tpr(points: DataFrame, cuts: DataFrame, keys: Sequence[str]) -> DataFrame:
    """TPR of the finite-threshold point nearest each group's cut.

    Ties go to the higher threshold; an infinite cut gives 0; no finite
    point, or no positives, gives null. Columns: keys, nearest_threshold, tpr.
    """
    keys = list(keys)
    finite = points.filter(F.col("threshold") != F.lit(INF))
    j = finite.join(cuts.select(*keys, "cut").where(F.col("cut").isNotNull()), keys)
    dist = F.struct(F.abs(F.col("threshold") - F.col("cut")).alias("d"), (-F.col("threshold")).alias("t"))
    best = j.groupBy(*keys).agg(F.min_by(F.struct("threshold", "tpr"), dist).alias("_b"))
    out = cuts.select(*keys, "cut").join(best, keys, "left")
    is_inf = F.col("cut") == F.lit(INF)
    return out.select(*keys, "cut",
                      F.when(is_inf, F.lit(None).cast("double")).otherwise(F.col("_b.threshold"))
                      .alias("nearest_threshold"),
                      F.when(is_inf & F.col("_b.tpr").isNotNull(), F.lit(0.0))
                      .when(is_inf, F.lit(None).cast("double"))
                      .otherwise(F.col("_b.tpr")).alias("tpr"))


def evaluate_in_sample(df: DataFrame, keys: Sequence[str] = ("experiment_id", "split"),
                       limit: float = 1e-4, score: str = "score", label: str = "label") -> DataFrame:
    """Cut chosen on the same rows; AUC, TPR, actual FPR, counts and P/R/F1 per group.

    An infinite cut is reported, and applied, as 1.0.
    """
    keys = list(keys)
    rows = _clean(df, score, label)
    table = score_table(rows, keys, score, label)
    pts = points_from_table(table, keys)
    cut = cut_at_fpr(pts, keys, limit)
    cut = cut.withColumn("cut", F.when(F.col("is_first"), F.lit(1.0)).otherwise(F.col("cut")))
    groups = rows.select(*keys).distinct()
    cut = groups.join(cut, keys, "left")
    counts = confusion_counts(rows.join(cut.select(*keys, F.col("cut").alias("_cut")), keys),
                              keys, F.col("_cut"), score, label)
    auc = auc_from_table(table, keys).select(*keys, F.col("auc").alias("roc_auc"))
    out = precision_recall_f1(counts.join(cut, keys).join(auc, keys))
    return out.select(*keys, "roc_auc", "cut", "tpr", F.col("fpr").alias("real_fpr"),
                      "tn", "fp", "fn", "tp", "precision", "recall", "f1")


def evaluate_holdout(df: DataFrame, keys: Sequence[str] = ("experiment_id",),
                     split_col: str = "split", cut_split: str = "val", test_split: str = "test",
                     limit: float = 1e-4, score: str = "score", label: str = "label") -> DataFrame:
    """Cut chosen on validation at the FPR budget; metrics on test, per group.

    Columns: keys, cut, roc_auc, tpr_at_fpr, tn_rate, fp_rate, fn_rate,
    tp_rate, precision, recall, f1.
    """
    keys = list(keys)
    rows = _clean(df, score, label)
    val = rows.filter(F.col(split_col) == cut_split)
    test = rows.filter(F.col(split_col) == test_split)
    cuts = cut_at_fpr(roc_points(val, keys, score, label), keys, limit).select(*keys, "cut")
    groups = rows.select(*keys).distinct()
    cuts = groups.join(cuts, keys, "left")
    test_table = score_table(test, keys, score, label)
    test_pts = points_from_table(test_table, keys)
    near = nearest_threshold_tpr(test_pts, cuts, keys).select(*keys, F.col("tpr").alias("tpr_at_fpr"))
    counts = confusion_counts(test.join(cuts.withColumnRenamed("cut", "_cut"), keys), keys,
                              F.col("_cut"), score, label)
    auc = auc_from_table(test_table, keys).select(*keys, F.col("auc").alias("roc_auc"))
    neg = F.col("tn") + F.col("fp")
    pos = F.col("fn") + F.col("tp")

    def rate(c: str, tot: Column) -> Column:
        return F.try_divide(F.col(c).cast("double"), tot)

    out = precision_recall_f1(counts)
    out = out.select(*keys, rate("tn", neg).alias("tn_rate"), rate("fp", neg).alias("fp_rate"),
                     rate("fn", pos).alias("fn_rate"), rate("tp", pos).alias("tp_rate"),
                     "precision", "recall", "f1")
    # Groups without usable test rows have zero denominators only; an infinite cut predicts no positive.
    return (cuts.join(auc, keys, "left").join(near, keys, "left").join(out, keys, "left")
            .withColumn("tpr_at_fpr", F.when(F.col("cut") == F.lit(INF), F.lit(0.0)).otherwise(F.col("tpr_at_fpr")))
            .fillna(0.0, ["precision", "recall", "f1"])
            .select(*keys, "cut", "roc_auc", "tpr_at_fpr", "tn_rate", "fp_rate", "fn_rate",
                    "tp_rate", "precision", "recall", "f1"))


#: Score buckets of the approximate AUC lie between so many quantiles of the positive scores, searched in blocks.
AUC_STEPS, AUC_BLOCK = 400, 20


def _quantile_bucket(score: str, cuts: str) -> Column:
    """Bucket of a score among ascending cuts: even between two cuts, odd when the score equals one."""
    s = F.col(score)
    heads = F.filter(F.col(cuts), lambda c, i: (i % AUC_BLOCK == 0) & (c < s))
    block = F.greatest(F.size(heads) - 1, F.lit(0)) * AUC_BLOCK
    below = block + F.size(F.filter(F.slice(cuts, block + 1, F.lit(AUC_BLOCK)), lambda c: c < s))
    return F.coalesce(2 * below + F.coalesce((F.get(cuts, below) == s).cast("int"), F.lit(0)), F.lit(0))


def approx_auc(df: DataFrame, keys: Sequence[str] = ("experiment_id",), score: str = "score",
               label: str = "label") -> DataFrame:
    """AUC from at most 800 score buckets per group, with bounds that hold the exact AUC.

    Buckets are cut at quantiles of the positive scores, and each cut value is a
    bucket of its own. Pairs in different buckets are ordered exactly, and pairs
    of equal scores tie. Other pairs inside one bucket are unknown: counted 0
    for the lower bound, 1 for the upper and half for the estimate. A bucket
    between two cuts holds about 1/400 of the positives, so the bounds are less
    than 0.004 apart however uneven the scores are.
    """
    keys = list(keys)
    if not keys:
        return approx_auc(df.withColumn("_all", F.lit(0)), ["_all"], score, label).drop("_all")
    rows = _clean(df, score, label)
    steps = [i / AUC_STEPS for i in range(1, AUC_STEPS)]
    cuts = rows.groupBy(*keys).agg(F.percentile_approx(
        F.when(F.col(label) == 1, F.col(score)), steps, 25 * AUC_STEPS).alias("_cuts"))
    staged = rows.join(cuts, keys).withColumn("_bin", _quantile_bucket(score, "_cuts"))
    hist = staged.groupBy(*keys, "_bin").agg(
        F.count_if(F.col(label) == 1).alias("pos"), F.count_if(F.col(label) != 1).alias("neg"),
        (F.min(score) == F.max(score)).alias("_tied"))
    run = running_totals(hist, keys, "_bin", ["pos"], descending=True)
    above = F.col("cum_pos") - F.col("pos")
    within = (F.col("pos") * F.col("neg")).cast("double")
    agg = run.groupBy(*keys).agg(
        F.sum(F.col("neg") * above).alias("_sure"),
        F.sum(F.when(F.col("_tied"), within)).alias("_half"),
        F.sum(F.when(~F.col("_tied"), within)).alias("_open"),
        F.sum("pos").alias("_p"), F.sum("neg").alias("_n"))
    pairs = F.col("_p").cast("double") * F.col("_n")
    sure = F.col("_sure") + F.coalesce(F.col("_half"), F.lit(0.0)) / 2
    open_ = F.coalesce(F.col("_open"), F.lit(0.0))
    return agg.select(*keys, F.try_divide(sure + open_ / 2, pairs).alias("auc_estimate"),
                      F.try_divide(sure, pairs).alias("auc_low"),
                      F.try_divide(sure + open_, pairs).alias("auc_high"))


# --- reference SQL (DuckDB, tables as views) -----------------------------------------

_SCORED_SQL = ("s AS (SELECT * FROM scored_rows WHERE score IS NOT NULL AND NOT isnan(score) "
               "AND label IS NOT NULL)")


def _roc_sql(name: str, source: str, keys: str) -> str:
    """CTEs ``{name}_c`` (counts per score), ``{name}_r`` (running totals) and
    ``{name}`` (kept ROC points with the +inf first point) over ``source``."""
    part = f"PARTITION BY {keys}"
    return (
        f"{name}_c AS (SELECT {keys}, score AS threshold, count(*) FILTER (WHERE label = 1) AS pos, "
        f"count(*) FILTER (WHERE label <> 1) AS neg FROM {source} GROUP BY {keys}, score), "
        f"{name}_r AS (SELECT *, sum(pos) OVER (w ROWS UNBOUNDED PRECEDING) AS tp, "
        f"sum(neg) OVER (w ROWS UNBOUNDED PRECEDING) AS fp, row_number() OVER w - 1 AS rk, "
        f"lead(pos) OVER w AS npos, lead(neg) OVER w AS nneg, count(*) OVER ({part}) AS k, "
        f"sum(pos) OVER ({part}) AS p_all, sum(neg) OVER ({part}) AS n_all FROM {name}_c "
        f"WINDOW w AS ({part} ORDER BY threshold DESC)), "
        f"{name}_k AS (SELECT * FROM {name}_r WHERE NOT (rk > 0 AND rk < k - 1 AND pos = npos "
        f"AND neg = nneg)), "
        f"{name} AS (SELECT {keys}, CAST(row_number() OVER ({part} ORDER BY threshold DESC) AS INTEGER) "
        f"AS point, threshold, fp, tp, p_all, n_all FROM {name}_k UNION ALL SELECT DISTINCT {keys}, 0, "
        f"CAST('inf' AS DOUBLE), 0, 0, p_all, n_all FROM {name}_r), "
        f"{name}_p AS (SELECT {keys}, point, threshold, CAST(fp AS BIGINT) AS fp, CAST(tp AS BIGINT) AS tp, "
        f"CASE WHEN n_all > 0 THEN fp / n_all END AS fpr, CASE WHEN p_all > 0 THEN tp / p_all END AS tpr "
        f"FROM {name}), "
        f"{name}_auc AS (SELECT {keys}, sum(neg * (2 * (tp - pos) + pos)) / nullif(2.0 * sum(pos) "
        f"* sum(neg), 0) AS auc, CAST(sum(pos) AS BIGINT) AS p, CAST(sum(neg) AS BIGINT) AS n "
        f"FROM {name}_r GROUP BY {keys})")


_KEYS = "experiment_id, split"
_ROC_ALL = "WITH " + _SCORED_SQL + ", " + _roc_sql("roc", "s", _KEYS)

# Reference SQL: exact ROC points per experiment and split.
ROC_CURVE_SQL = _ROC_ALL + " SELECT experiment_id, split, point, threshold, fp, tp, fpr, tpr FROM roc_p"

# Reference SQL: exact ROC AUC per experiment and split.
ROC_AUC_SQL = _ROC_ALL + " SELECT experiment_id, split, auc, p, n FROM roc_auc"

# Reference SQL: the cut at the 1e-4 FPR budget per experiment and split with both classes.
CUT_AT_FPR_SQL = (
    _ROC_ALL + ", chosen AS (SELECT experiment_id, split, min(threshold) AS cut FROM roc_p "
    "WHERE fpr <= 1e-4 GROUP BY ALL) SELECT a.experiment_id, a.split, 1e-4 AS \"limit\", c.cut, "
    "p.tpr, p.fpr, a.auc FROM roc_auc a JOIN chosen c USING (experiment_id, split) "
    "JOIN roc_p p ON p.experiment_id = c.experiment_id AND p.split = c.split AND p.threshold = c.cut "
    "WHERE a.p > 0 AND a.n > 0")

# Reference SQL: cut chosen on the same rows; metrics at that cut (infinite cut read as 1.0).
EVALUATE_IN_SAMPLE_SQL = (
    _ROC_ALL + ", chosen AS (SELECT experiment_id, split, min(threshold) AS thr FROM roc_p "
    "WHERE fpr <= 1e-4 GROUP BY ALL), "
    "cut AS (SELECT g.experiment_id, g.split, CASE WHEN p.point = 0 THEN 1.0 ELSE p.threshold END AS cut, "
    "p.tpr, p.fpr FROM (SELECT DISTINCT experiment_id, split FROM s) g LEFT JOIN chosen c "
    "USING (experiment_id, split) LEFT JOIN roc_p p ON p.experiment_id = g.experiment_id "
    "AND p.split = g.split AND p.threshold = c.thr), "
    "counts AS (SELECT s.experiment_id, s.split, "
    "count(*) FILTER (WHERE label <> 1 AND NOT coalesce(score >= cut, false)) AS tn, "
    "count(*) FILTER (WHERE label <> 1 AND coalesce(score >= cut, false)) AS fp, "
    "count(*) FILTER (WHERE label = 1 AND NOT coalesce(score >= cut, false)) AS fn, "
    "count(*) FILTER (WHERE label = 1 AND coalesce(score >= cut, false)) AS tp "
    "FROM s JOIN cut USING (experiment_id, split) GROUP BY ALL), "
    "m AS (SELECT *, coalesce(tp / nullif(tp + fp, 0), 0.0) AS precision, "
    "coalesce(tp / nullif(tp + fn, 0), 0.0) AS recall FROM counts) "
    "SELECT m.experiment_id, m.split, a.auc AS roc_auc, c.cut, c.tpr, c.fpr AS real_fpr, "
    "m.tn, m.fp, m.fn, m.tp, m.precision, m.recall, "
    "coalesce(2 * m.precision * m.recall / nullif(m.precision + m.recall, 0), 0.0) AS f1 "
    "FROM m JOIN cut c USING (experiment_id, split) JOIN roc_auc a USING (experiment_id, split)")

_HOLDOUT_CTE = (
    "WITH " + _SCORED_SQL + ", v AS (SELECT * FROM s WHERE split = 'val'), "
    "t AS (SELECT * FROM s WHERE split = 'test'), "
    + _roc_sql("vroc", "v", "experiment_id") + ", " + _roc_sql("troc", "t", "experiment_id") + ", "
    "cuts AS (SELECT g.experiment_id, c.cut FROM (SELECT DISTINCT experiment_id FROM s) g LEFT JOIN "
    "(SELECT experiment_id, min(threshold) AS cut FROM vroc_p WHERE fpr <= 1e-4 GROUP BY 1) c "
    "USING (experiment_id)), "
    "near AS (SELECT * FROM (SELECT c.experiment_id, c.cut, p.threshold AS nearest_threshold, p.tpr, "
    "row_number() OVER (PARTITION BY c.experiment_id ORDER BY abs(p.threshold - c.cut), "
    "p.threshold DESC) AS o FROM cuts c JOIN troc_p p ON p.experiment_id = c.experiment_id "
    "AND p.threshold <> CAST('inf' AS DOUBLE)) WHERE o = 1), "
    "nearest AS (SELECT c.experiment_id, c.cut, CASE WHEN c.cut = CAST('inf' AS DOUBLE) THEN NULL "
    "ELSE n.nearest_threshold END AS nearest_threshold, CASE WHEN c.cut = CAST('inf' AS DOUBLE) "
    "AND n.tpr IS NOT NULL THEN 0.0 WHEN c.cut = CAST('inf' AS DOUBLE) THEN NULL ELSE n.tpr END AS tpr "
    "FROM cuts c LEFT JOIN near n USING (experiment_id))")

# Reference SQL: per experiment, test TPR at the threshold nearest the validation cut.
TPR_AT_NEAREST_CUT_SQL = _HOLDOUT_CTE + " SELECT experiment_id, cut, nearest_threshold, tpr FROM nearest"

# Reference SQL: cut on validation at the 1e-4 budget, metrics on test.
EVALUATE_HOLDOUT_SQL = (
    _HOLDOUT_CTE + ", counts AS (SELECT t.experiment_id, "
    "count(*) FILTER (WHERE label <> 1 AND NOT coalesce(score >= cut, false)) AS tn, "
    "count(*) FILTER (WHERE label <> 1 AND coalesce(score >= cut, false)) AS fp, "
    "count(*) FILTER (WHERE label = 1 AND NOT coalesce(score >= cut, false)) AS fn, "
    "count(*) FILTER (WHERE label = 1 AND coalesce(score >= cut, false)) AS tp "
    "FROM t JOIN cuts USING (experiment_id) GROUP BY 1), "
    "m AS (SELECT *, coalesce(tp / nullif(tp + fp, 0), 0.0) AS precision, "
    "coalesce(tp / nullif(tp + fn, 0), 0.0) AS recall FROM counts) "
    "SELECT c.experiment_id, c.cut, a.auc AS roc_auc, CASE WHEN isinf(c.cut) THEN 0.0 ELSE n.tpr END AS tpr_at_fpr, "
    "m.tn / nullif(m.tn + m.fp, 0) AS tn_rate, m.fp / nullif(m.tn + m.fp, 0) AS fp_rate, "
    "m.fn / nullif(m.fn + m.tp, 0) AS fn_rate, m.tp / nullif(m.fn + m.tp, 0) AS tp_rate, "
    "coalesce(m.precision, 0.0) AS precision, coalesce(m.recall, 0.0) AS recall, coalesce(2 * m.precision * m.recall / nullif(m.precision + m.recall, 0), 0.0) "
    "AS f1 FROM cuts c LEFT JOIN troc_auc a USING (experiment_id) LEFT JOIN nearest n "
    "USING (experiment_id) LEFT JOIN m USING (experiment_id)")

_CELLS_CTE = (
    "WITH " + _SCORED_SQL + ", counts AS (SELECT experiment_id, split, "
    "count(*) FILTER (WHERE label <> 1 AND score < 0.5) AS tn, "
    "count(*) FILTER (WHERE label <> 1 AND score >= 0.5) AS fp, "
    "count(*) FILTER (WHERE label = 1 AND score < 0.5) AS fn, "
    "count(*) FILTER (WHERE label = 1 AND score >= 0.5) AS tp FROM s GROUP BY ALL)")

# Reference SQL: the four confusion cells at cut 0.5 with per-truth rates.
CONFUSION_MATRIX_SQL = (
    _CELLS_CTE + " SELECT experiment_id, split, truth, predicted, n, n / nullif(tot, 0) AS rate FROM ("
    "SELECT experiment_id, split, 0 AS truth, 0 AS predicted, tn AS n, tn + fp AS tot FROM counts "
    "UNION ALL SELECT experiment_id, split, 0, 1, fp, tn + fp FROM counts "
    "UNION ALL SELECT experiment_id, split, 1, 0, fn, fn + tp FROM counts "
    "UNION ALL SELECT experiment_id, split, 1, 1, tp, fn + tp FROM counts)")

# Reference SQL: precision, recall and F1 at cut 0.5.
PRECISION_RECALL_F1_SQL = (
    _CELLS_CTE + ", m AS (SELECT *, coalesce(tp / nullif(tp + fp, 0), 0.0) AS precision, "
    "coalesce(tp / nullif(tp + fn, 0), 0.0) AS recall FROM counts) SELECT experiment_id, split, "
    "precision, recall, coalesce(2 * precision * recall / nullif(precision + recall, 0), 0.0) AS f1 FROM m")

# Reference SQL: predicted class at the inclusive cut 0.5.
APPLY_CUT_SQL = ("SELECT experiment_id, entry_id, score, CAST(CASE WHEN score IS NULL THEN NULL "
                 "WHEN score >= 0.5 THEN 1 ELSE 0 END AS INTEGER) AS predicted FROM scored_rows")
