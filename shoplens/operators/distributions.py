"""Box-plot summaries: exact quartiles, Tukey whiskers and outliers, per group.

Quartiles interpolate linearly at 0-based position ``p·(n−1)`` of the sorted values
(Hyndman and Fan type 7).  Values are integers -- units, or money in cents -- so every
quartile is an exact multiple of 1/4 and every fence of 1/8, all exact in a double.

Exact quantiles at scale
------------------------
Spark's ``percentile`` keeps every distinct value of a group in one task.  That is
fine for a checked, bounded group size; beyond it we run a distributed selection:
each target rank keeps an interval ``[lo, hi]`` of candidate values and the count of
values below it, and every pass histograms the values that fall in the interval into
``BUCKETS`` equal-width buckets with one distributed aggregation.  The bucket holding
the rank becomes the next interval, so a 64-bit value range needs at most six passes
and only the small histogram and target tables are ever grouped or broadcast.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shoplens.session import BROADCAST_ROW_LIMIT, broadcast_if_small, cut_lineage

QUARTILES = (0.25, 0.5, 0.75)

# Buckets per selection pass.
BUCKETS = 4096

# Largest group whose values one task may hold for ``percentile``.
ONE_TASK_VALUE_LIMIT = 2_000_000

_GROUP = "_grp"


def _with_group(df: DataFrame, keys: list[str]) -> tuple[DataFrame, list[str]]:
    """Give an ungrouped input a constant key, so one code path serves both cases."""
    if keys:
        return df, keys
    return df.withColumn(_GROUP, F.lit(0)), [_GROUP]


def _join_on(left: DataFrame, right: DataFrame, keys: list[str], how: str = "inner") -> DataFrame:
    """Null-safe equi-join on ``keys`` (a NULL group key is a group like any other)."""
    renamed = right
    for k in keys:
        renamed = renamed.withColumnRenamed(k, f"_r_{k}")
    cond = [left[k].eqNullSafe(renamed[f"_r_{k}"]) for k in keys]
    return left.join(renamed, cond, how).drop(*[f"_r_{k}" for k in keys])


def _positions(n: Column, p: float) -> tuple[Column, Column, Column]:
    """Floor rank, ceiling rank and fraction of position ``p·(n−1)``, exact in decimal."""
    pos = F.lit(p).cast("decimal(10,8)") * (n - F.lit(1)).cast("decimal(20,0)")
    lo = F.floor(pos).cast("long")
    hi = F.ceil(pos).cast("long")
    return lo, hi, pos - lo.cast("decimal(20,0)")


def grouped_quantiles(
    values: DataFrame,
    keys: list[str],
    value: str,
    probs: tuple[float, ...] = QUARTILES,
    method: str = "auto",
) -> DataFrame:
    """Exact type-7 quantiles of the integral column ``value`` per group of ``keys``.

    Returns ``keys..., n, q0, q1, ...`` (doubles), one row per group with a non-NULL
    value.  ``method`` is ``'percentile'``, ``'select'`` or ``'auto'`` (``percentile``
    when every group is within :data:`ONE_TASK_VALUE_LIMIT`, else ``select``).
    """
    data, gkeys = _with_group(values, keys)
    v = data.select(*gkeys, F.col(value).cast("long").alias("_v")).where(F.col("_v").isNotNull())
    stats = v.groupBy(*gkeys).agg(
        F.count(F.lit(1)).alias("n"), F.min("_v").alias("_min"), F.max("_v").alias("_max")
    )
    if method == "auto":
        biggest = stats.agg(F.max("n")).first()[0] or 0
        method = "percentile" if biggest <= ONE_TASK_VALUE_LIMIT else "select"
    if method == "percentile":
        out = v.groupBy(*gkeys).agg(
            F.count(F.lit(1)).alias("n"),
            F.percentile(F.col("_v"), list(probs)).alias("_q"),
        )
        out = out.select(*gkeys, "n", *[F.col("_q")[i].alias(f"q{i}") for i in range(len(probs))])
    elif method == "select":
        out = _select_quantiles(v, stats, gkeys, probs)
    else:
        raise ValueError(f"unknown method {method!r}")
    return out.drop(_GROUP) if not keys else out


def _select_quantiles(v: DataFrame, stats: DataFrame, keys: list[str], probs) -> DataFrame:
    # Every pass reads the values again: materialise them once rather than
    # recomputing whatever plan produced them on each pass.
    v = cut_lineage(v)
    stats = cut_lineage(
        v.groupBy(*keys).agg(F.count(F.lit(1)).alias("n"), F.min("_v").alias("_min"), F.max("_v").alias("_max"))
    )
    ranks = []
    for p in probs:
        lo, hi, _ = _positions(F.col("n"), p)
        ranks += [lo, hi]
    targets = stats.select(
        *keys,
        "n",
        F.explode(F.array_distinct(F.array(*ranks))).alias("_r"),
        F.col("_min").alias("_lo"),
        F.col("_max").alias("_hi"),
        F.lit(0).cast("long").alias("_below"),
    )
    picked = _select_ranks(v, targets, keys).groupBy(*keys).agg(
        F.first("n").alias("n"), F.map_from_entries(F.collect_list(F.struct("_r", "_lo"))).alias("_at")
    )
    cols = []
    for i, p in enumerate(probs):
        lo, hi, frac = _positions(F.col("n"), p)
        a = F.element_at("_at", lo).cast("decimal(20,0)")
        b = F.element_at("_at", hi).cast("decimal(20,0)")
        cols.append((a + frac * (b - a)).cast("double").alias(f"q{i}"))
    return picked.select(*keys, "n", *cols)


def _select_ranks(v: DataFrame, targets: DataFrame, keys: list[str]) -> DataFrame:
    """Narrow every target interval to the one value at its rank, left in ``_lo``."""
    targets = cut_lineage(targets)
    span = targets.agg(F.max(F.col("_hi").cast("decimal(21,0)") - F.col("_lo") + 1)).first()[0] or 1
    passes = max(1, math.ceil(math.log(float(span)) / math.log(BUCKETS))) if span > 1 else 0
    for _ in range(passes):
        targets = _select_pass(v, targets, keys)
    return targets


def values_at_ranks(values: DataFrame, value: str, ranks: list[int]) -> dict[int, int]:
    """The values at the 0-based ``ranks`` of the sorted integral column ``value``, nulls left out."""
    v = values.select(F.lit(0).alias(_GROUP), F.col(value).cast("long").alias("_v")).where(F.col("_v").isNotNull())
    n, low, high = v.agg(F.count(F.lit(1)), F.min("_v"), F.max("_v")).first()
    rows = [(0, n, rank, low, high, 0) for rank in sorted(set(ranks))]
    schema = f"{_GROUP} int, n long, _r long, _lo long, _hi long, _below long"
    found = _select_ranks(v, values.sparkSession.createDataFrame(rows, schema), [_GROUP])
    return {row["_r"]: row["_lo"] for row in found.collect()}


def _select_pass(v: DataFrame, targets: DataFrame, keys: list[str]) -> DataFrame:
    """Narrow every open target interval to the one bucket holding its rank."""
    width = ((F.col("_hi") - F.col("_lo")) / F.lit(BUCKETS)).cast("long") + F.lit(1)
    open_t = targets.where(F.col("_lo") < F.col("_hi")).withColumn("_w", width)
    done = targets.where(F.col("_lo") >= F.col("_hi"))
    probe = open_t.select(*keys, "_r", "_lo", "_hi", "_w")
    probe = broadcast_if_small(probe, BROADCAST_ROW_LIMIT)
    hits = _join_on(v, probe, keys).where((F.col("_v") >= F.col("_lo")) & (F.col("_v") <= F.col("_hi")))
    hist = hits.groupBy(*keys, "_r", ((F.col("_v") - F.col("_lo")) / F.col("_w")).cast("long").alias("_b")).agg(
        F.count(F.lit(1)).alias("_c")
    )
    # A histogram has at most BUCKETS rows per target, so this window stays small.
    w = Window.partitionBy(*keys, "_r").orderBy("_b").rowsBetween(Window.unboundedPreceding, 0)
    hist = hist.withColumn("_cum", F.sum("_c").over(w))
    joined = _join_on(hist, open_t.select(*keys, "_r", "n", "_lo", "_hi", "_w", "_below"), [*keys, "_r"])
    joined = joined.where(F.col("_below") + F.col("_cum") > F.col("_r"))
    first = joined.groupBy(*keys, "_r").agg(
        F.min_by(F.struct("_b", "_cum", "_c", "n", "_lo", "_hi", "_w", "_below"), F.col("_b")).alias("s")
    )
    new_lo = F.col("s._lo") + F.col("s._b") * F.col("s._w")
    narrowed = first.select(
        *keys,
        F.col("s.n").alias("n"),
        "_r",
        new_lo.alias("_lo"),
        F.least(F.col("s._hi"), new_lo + F.col("s._w") - F.lit(1)).alias("_hi"),
        (F.col("s._below") + F.col("s._cum") - F.col("s._c")).alias("_below"),
    )
    return cut_lineage(done.select(*narrowed.columns).unionByName(narrowed))


def box_stats(values: DataFrame, keys: list[str], value: str, method: str = "auto") -> DataFrame:
    """Per group: ``keys..., n, q1, median, q3`` and the two Tukey fences.

    One small row per group; callers that need both the summary and the outlier
    tags compute it once and pass it to :func:`box_summary` and :func:`tag_outliers`.
    """
    data, gkeys = _with_group(values, keys)
    q = grouped_quantiles(data, gkeys, value, QUARTILES, method).select(
        *gkeys, "n", F.col("q0").alias("q1"), F.col("q1").alias("median"), F.col("q2").alias("q3")
    )
    return q.select(*gkeys, "n", "q1", "median", "q3", *fence_columns())


def box_summary(
    values: DataFrame,
    keys: list[str],
    value: str,
    scale: float = 1.0,
    method: str = "auto",
    stats: DataFrame | None = None,
    groups: int | None = None,
) -> DataFrame:
    """``keys..., n, mean, q1, median, q3, whisker_low, whisker_high, n_outliers`` per group.

    ``value`` holds integers (units, or amounts times ``scale``); results are divided
    by ``scale``.  Fences are ``q1 − 1.5·IQR`` and ``q3 + 1.5·IQR``; a whisker reaches
    the most extreme value inside its fence but never retreats inside the box; a value
    strictly outside a fence is an outlier.  Groups without values give no row.
    """
    data, gkeys = _with_group(values, keys)
    fences = stats if stats is not None else box_stats(values, keys, value, method)
    if not keys:
        fences = fences.withColumn(_GROUP, F.lit(0))
    v = data.select(*gkeys, F.col(value).cast("long").alias("_v")).where(F.col("_v").isNotNull())
    joined = _join_on(v, _small(fences, keys, groups), gkeys)
    agg = joined.groupBy(*gkeys).agg(
        F.first("n").alias("n"),
        (F.sum(F.col("_v").cast("decimal(38,0)")).cast("double") / F.first("n")).alias("mean"),
        F.first("q1").alias("q1"),
        F.first("median").alias("median"),
        F.first("q3").alias("q3"),
        F.least(F.first("q1"), F.min(F.when(F.col("_v") >= F.col("_low_fence"), F.col("_v")))).alias("whisker_low"),
        F.greatest(F.first("q3"), F.max(F.when(F.col("_v") <= F.col("_high_fence"), F.col("_v")))).alias(
            "whisker_high"
        ),
        F.count_if((F.col("_v") < F.col("_low_fence")) | (F.col("_v") > F.col("_high_fence"))).alias("n_outliers"),
    )
    s = F.lit(float(scale))
    out = agg.select(
        *gkeys,
        "n",
        (F.col("mean") / s).alias("mean"),
        (F.col("q1") / s).alias("q1"),
        (F.col("median") / s).alias("median"),
        (F.col("q3") / s).alias("q3"),
        (F.col("whisker_low").cast("double") / s).alias("whisker_low"),
        (F.col("whisker_high").cast("double") / s).alias("whisker_high"),
        "n_outliers",
    )
    return out.drop(_GROUP) if not keys else out


def _small(fences: DataFrame, keys: list[str], groups: int | None = None) -> DataFrame:
    """Fences hold one row per group: a single row without keys, else a checked count.

    ``groups`` is a group count the caller already knows; it spares the count job.
    """
    if not keys or (groups is not None and groups <= BROADCAST_ROW_LIMIT):
        return F.broadcast(fences)
    if groups is not None:
        return fences
    return broadcast_if_small(fences)


def fence_columns() -> list[Column]:
    iqr = F.col("q3") - F.col("q1")
    return [
        (F.col("q1") - F.lit(1.5) * iqr).alias("_low_fence"),
        (F.col("q3") + F.lit(1.5) * iqr).alias("_high_fence"),
    ]


def tag_outliers(
    values: DataFrame,
    keys: list[str],
    value: str,
    method: str = "auto",
    stats: DataFrame | None = None,
    groups: int | None = None,
) -> DataFrame:
    """Every row of ``values`` plus ``side``: low, inside or high (NULL for a NULL value).

    ``value`` must be integral (units, or cents); fences are exact there.
    """
    data, gkeys = _with_group(values, keys)
    fences = stats if stats is not None else box_stats(values, keys, value, method)
    if not keys:
        fences = fences.withColumn(_GROUP, F.lit(0))
    rows = data
    joined = _join_on(rows, _small(fences.select(*gkeys, "_low_fence", "_high_fence"), keys, groups), gkeys, "left")
    side = (
        F.when(F.col(value).isNull(), F.lit(None).cast("string"))
        .when(F.col(value) < F.col("_low_fence"), "low")
        .when(F.col(value) > F.col("_high_fence"), "high")
        .otherwise("inside")
    )
    out = joined.withColumn("side", side).drop("_low_fence", "_high_fence")
    return out.drop(_GROUP) if not keys else out


def approx_quartiles(values: DataFrame, value: str, accuracy: int = 10_000) -> DataFrame:
    """``n, mean, q1, median, q3`` with quartiles from ``percentile_approx``.

    Each quartile is an input value whose rank is within ``n / accuracy`` of the
    target: a mergeable sketch per partition, so no task holds the values.
    """
    v = values.where(F.col(value).isNotNull())
    q = F.percentile_approx(F.col(value), list(QUARTILES), accuracy)
    agg = v.agg(
        F.count(F.lit(1)).alias("n"),
        (F.sum(F.col(value)).cast("double") / F.count(F.lit(1))).alias("mean"),
        q.alias("_q"),
    )
    return agg.where(F.col("n") > 0).select(
        "n",
        "mean",
        F.col("_q")[0].cast("double").alias("q1"),
        F.col("_q")[1].cast("double").alias("median"),
        F.col("_q")[2].cast("double").alias("q3"),
    )
