"""Stock, price and customer planning: prices over time, baskets, buyer scores and demand."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shoplens.functions.periods import not_after, ntz_literal, period_label
from shoplens.operators.distributions import values_at_ranks
from shoplens.operators.ranking import top_k_per_group
from shoplens.operators.sales import attach_price, has_units
from shoplens.session import broadcast_if_small, cut_lineage

_DAY_MICROS = 86_400_000_000


# Prices over time ----------------------------------------------------------------------


def price_stretches(product_prices: DataFrame) -> DataFrame:
    """``id, valid_from, valid_to, price``: how long each model kept each price.

    Notices that repeat or confirm a price lengthen its stretch.  Where the notices of one
    moment disagree the price is unknown (null) until the next one.  The last stretch of a
    model has no end.
    """
    same = (F.min("price") == F.max("price")) & (F.count("price") == F.count(F.lit(1)))
    moments = product_prices.groupBy("id", "valid_from").agg(F.when(same, F.min("price")).alias("price"))
    # A model has few price notices, so these windows stay small.
    of_model = Window.partitionBy("id").orderBy("valid_from")
    before = moments.withColumn("_before", F.lag(F.struct("price")).over(of_model))
    changes = before.where(F.col("_before").isNull() | ~F.col("_before.price").eqNullSafe(F.col("price")))
    return changes.select("id", "valid_from", F.lead("valid_from").over(of_model).alias("valid_to"), "price")


def _priced_then(units: DataFrame, stretches: DataFrame, how: str) -> DataFrame:
    """Join each unit (``item_id, time``) with the one stretch of its model that holds its time."""
    s = broadcast_if_small(stretches.where(F.col("price").isNotNull()))
    holds = (F.col("time") >= s["valid_from"]) & (s["valid_to"].isNull() | (F.col("time") < s["valid_to"]))
    return units.join(s, (units["item_id"] == s["id"]) & holds, how)


def revenue_as_sold(orders: DataFrame, products: DataFrame, product_prices: DataFrame) -> DataFrame:
    """Per month: revenue at the prices in force when each unit was ordered, and at today's.

    ``period, units, revenue_as_sold, unpriced_units, revenue_current``.  A unit without a known
    price at its time counts as unpriced, whatever the catalogue says today.
    """
    rows = orders.where(F.col("time").isNotNull())
    units = rows.select("time", period_label("time", "month").alias("period"), F.explode("item_ids").alias("item_id"))
    per_item = _priced_then(units, price_stretches(product_prices), "left").groupBy("period", "item_id").agg(
        F.count(F.lit(1)).alias("units"), F.sum("price").alias("sold"), F.count("price").alias("priced")
    )
    # Today's price is the same for all units of a model, so it is joined after the reduction.
    return attach_price(per_item, products).groupBy("period").agg(
        F.sum("units").alias("units"),
        F.sum("sold").cast("decimal(28,2)").alias("revenue_as_sold"),
        F.sum(F.col("units") - F.col("priced")).alias("unpriced_units"),
        F.sum(F.col("price") * F.col("units").cast("decimal(18,0)")).cast("decimal(28,2)").alias("revenue_current"),
    )


def price_response(orders: DataFrame, product_prices: DataFrame) -> DataFrame:
    """How fast each model sold at each price it has had.

    ``id, valid_from, valid_to, price, units, units_per_day``, one row per stretch of a known
    price.  The rate covers the days up to the end of the stretch or the latest sale of any
    model, whichever is first; it is null for prices that were not yet in force by then.
    """
    rows = orders.where(F.col("time").isNotNull())
    units = rows.select("time", F.explode("item_ids").alias("item_id")).where(F.col("item_id").isNotNull())
    sold_until = rows.where(F.exists("item_ids", lambda i: i.isNotNull())).agg(F.max("time")).first()[0]

    stretches = price_stretches(product_prices).where(F.col("price").isNotNull())
    sold = _priced_then(units, stretches, "inner").groupBy("id", "valid_from").agg(F.count(F.lit(1)).alias("units"))
    latest = F.lit(None).cast("timestamp_ntz") if sold_until is None else ntz_literal(sold_until)
    until = F.when(F.col("valid_to") < latest, F.col("valid_to")).otherwise(latest)
    counted = stretches.join(sold, ["id", "valid_from"], "left").withColumn("_until", until)
    micros = F.expr("timestampdiff(MICROSECOND, valid_from, _until)")
    n = F.coalesce("units", F.lit(0))
    return counted.select(
        "id",
        "valid_from",
        "valid_to",
        "price",
        n.alias("units"),
        F.when(micros > 0, n / (micros / F.lit(_DAY_MICROS))).alias("units_per_day"),
    )


# Baskets -------------------------------------------------------------------------------


def bought_together(orders: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` models that most often share a basket with each model.

    ``item_id, rank, other_id, n_both, similarity``.  Similarity is the number of baskets with both
    models divided by those with at least one of them.  ``orders`` holds one row per order.
    """
    ids = F.array_sort(F.array_distinct(F.array_compact("item_ids")))
    baskets = orders.select(ids.alias("ids"))
    per_item = baskets.select(F.explode("ids").alias("id")).groupBy("id").agg(F.count(F.lit(1)).alias("n"))
    counts = cut_lineage(per_item)

    firsts = baskets.where(F.size("ids") > 1).select("ids", F.posexplode("ids").alias("at", "a"))
    pairs = firsts.select("a", F.explode(F.slice("ids", F.col("at") + 2, F.size("ids"))).alias("b"))
    both = pairs.groupBy("a", "b").agg(F.count(F.lit(1)).alias("n_both"))
    for side in ("a", "b"):
        per_side = broadcast_if_small(counts.select(F.col("id").alias(side), F.col("n").alias(f"n_{side}")))
        both = both.join(per_side, side)

    either = F.col("n_a") + F.col("n_b") - F.col("n_both")
    # Doubles of two close fractions can be equal; 26 decimals tell them apart.
    exact = F.col("n_both").cast("decimal(32,20)") / either.cast("decimal(12,0)")
    directions = F.array(
        F.struct(F.col("a").alias("item_id"), F.col("b").alias("other_id")),
        F.struct(F.col("b").alias("item_id"), F.col("a").alias("other_id")),
    )
    scored = both.select(
        F.inline(directions), "n_both", (F.col("n_both") / either).alias("similarity"), exact.alias("_exact")
    )
    ranked = top_k_per_group(scored, ["item_id"], [F.col("_exact").desc(), F.col("other_id").asc()], k)
    return ranked.select("item_id", F.col("rank").cast("int"), "other_id", "n_both", "similarity")


# Buyers --------------------------------------------------------------------------------

SCORES = 5


def _score(buyers: DataFrame, n: int, value: str) -> Column:
    """1 to 5 by the share of buyers with a strictly lower ``value``; null is below every value.

    A buyer passes from one score to the next when its value is above the one that ends that
    fifth of the sorted buyers, so four values decide all scores.
    """
    nulls = buyers.where(F.col(value).isNull()).count()
    ends = [-(-step * n // SCORES) - 1 - nulls for step in range(1, SCORES)]
    found = values_at_ranks(buyers, value, [end for end in ends if end >= 0])
    score = F.lit(1)
    for end in ends:
        above = F.col(value) > F.lit(found[end]) if end >= 0 else F.col(value).isNotNull()
        score = score + F.when(above, 1).otherwise(0)
    return score.cast("int")


def buyer_segments(orders: DataFrame, products: DataFrame) -> DataFrame:
    """Score buyers from 1 (lowest) to 5 by how recently, how often and for how much they ordered.

    ``buyers_id, last_time, n_orders, revenue, recency_score, frequency_score, monetary_score``.
    ``orders`` holds one row per order; orders with an empty basket don't count.
    """
    rows = orders.where(has_units(F.col("item_ids")))
    units = rows.select("buyers_id", "time", F.posexplode("item_ids").alias("_at", "item_id"))
    per_buyer = attach_price(units, products).groupBy("buyers_id").agg(
        F.max("time").alias("last_time"),
        F.count_if(F.col("_at") == 0).alias("n_orders"),
        F.sum("price").cast("decimal(28,2)").alias("revenue"),
    )
    micros = F.expr("timestampdiff(MICROSECOND, TIMESTAMP_NTZ'1970-01-01 00:00:00', last_time)")
    buyers = cut_lineage(
        per_buyer.withColumn("_last", micros).withColumn("_cents", (F.col("revenue") * 100).cast("long"))
    )
    n = buyers.count()
    if n == 0:
        scores = [F.lit(None).cast("int")] * 3
    else:
        scores = [_score(buyers, n, value) for value in ("_last", "n_orders", "_cents")]
    names = ("recency_score", "frequency_score", "monetary_score")
    return buyers.select(
        "buyers_id", "last_time", "n_orders", "revenue", *[s.alias(name) for s, name in zip(scores, names)]
    )


# Demand --------------------------------------------------------------------------------

# Past horizons that an expectation weighs, and those that the weighting is chosen on.
PAST_HORIZONS = 13
TRIAL_HORIZONS = 3
# How much the weight falls from one horizon to the one before it; 0 repeats the last one.
FADES = (0.0, 0.3, 0.5, 0.7, 0.8, 0.9, 1.0)


def _expected(first: int, fade: float) -> Column:
    """Weighted mean of a model's units in the horizons from number ``first`` back."""
    weights = [fade**i for i in range(PAST_HORIZONS)]
    terms = [F.col(f"_u{first + i}") * F.lit(w / sum(weights)) for i, w in enumerate(weights) if w]
    return sum(terms[1:], terms[0])


def demand_forecast(orders: DataFrame, horizon: int = 28, as_of: dt.date | None = None) -> DataFrame:
    """Units each model should sell in the ``horizon`` days after ``as_of``, with a backtest.

    ``item_id, units_forecast, units_backtest, units_actual``.  The expectation is a mean of the
    model's last 13 horizons in which older ones weigh less.  How much less is chosen by the
    squared error over the three horizons before the forecast.  The backtest does the same one
    horizon earlier, from what was known then.  ``as_of`` is the latest date with a unit by
    default; ``orders`` holds one row per order.
    """
    rows = orders.where(F.col("time").isNotNull() & not_after(F.col("time"), as_of))
    if as_of is None:
        last = rows.where(F.exists("item_ids", lambda i: i.isNotNull())).agg(F.max("time")).first()[0]
        as_of = last.date() if last else dt.date(1970, 1, 1)
    back = F.floor(F.date_diff(F.lit(as_of), F.to_date("time")) / F.lit(horizon))
    units = rows.select(back.alias("_back"), F.explode("item_ids").alias("item_id")).where(F.col("item_id").isNotNull())
    horizons = range(PAST_HORIZONS + TRIAL_HORIZONS + 1)
    # One row per model.
    items = cut_lineage(units.groupBy("item_id").agg(*[F.count_if(F.col("_back") == h).alias(f"_u{h}") for h in horizons]))

    tried = range(TRIAL_HORIZONS + 1)
    errors = items.agg(
        *[
            F.sum(F.pow(_expected(h + 1, fade) - F.col(f"_u{h}"), 2)).alias(f"{h}_{i}")
            for h in tried
            for i, fade in enumerate(FADES)
        ]
    ).first()

    def best_fade(first: int) -> float:
        trials = range(first, first + TRIAL_HORIZONS)
        return min(enumerate(FADES), key=lambda f: sum(errors[f"{h}_{f[0]}"] or 0.0 for h in trials))[1]

    return items.select(
        "item_id",
        _expected(0, best_fade(0)).alias("units_forecast"),
        _expected(1, best_fade(1)).alias("units_backtest"),
        F.col("_u0").alias("units_actual"),
    )


# Waits between orders ------------------------------------------------------------------


def reorder_curves(orders: DataFrame, buyers: DataFrame, since: dt.date) -> DataFrame:
    """How long buyers of each category wait until they order again.

    ``category, days, n_waiting, n_reordered, share_waiting``, one row per number of days after which
    a wait ended.  Every date on which a buyer ordered starts a wait.  The last one of each
    buyer is still open on the latest order date and counts as waiting until then, so buyers who
    have not come back yet lower no curve (the product-limit estimate).

    ``orders`` has one row per order; those without a basket element, a buyer or a time are left
    out, and so are those dated before ``since``, which have a placeholder for a date.  Unknown buyers have a null category.
    """
    rows = orders.where(has_units(F.col("item_ids")) & F.col("buyers_id").isNotNull() & F.col("time").isNotNull())
    rows = rows.where(F.col("time") >= ntz_literal(dt.datetime.combine(since, dt.time())))
    # Kept, so that the feed is resolved once for the latest date and the waits.
    dates = cut_lineage(rows.select("buyers_id", F.to_date("time").alias("date")).distinct())
    latest = dates.agg(F.max("date")).first()[0]
    # A buyer has at most one row per day, however much it orders.
    following = F.lead("date").over(Window.partitionBy("buyers_id").orderBy("date"))
    waits = dates.withColumn("next", following).select(
        "buyers_id",
        F.date_diff(F.coalesce("next", F.lit(latest)), "date").alias("days"),
        F.col("next").isNotNull().cast("long").alias("ended"),
    )
    per_buyer = waits.groupBy("buyers_id", "days").agg(F.count(F.lit(1)).alias("n"), F.sum("ended").alias("ended"))
    known = buyers.select(F.col("id").alias("buyers_id"), "category")
    per_day = per_buyer.join(known, "buyers_id", "left").groupBy("category", "days").agg(
        F.sum("n").alias("n"), F.sum("ended").alias("n_reordered")
    )
    # One row per category and number of days from here on.
    by_days = Window.partitionBy("category").orderBy("days")
    waiting = F.sum("n").over(by_days.rowsBetween(0, Window.unboundedFollowing))
    ended = per_day.withColumn("n_waiting", waiting).where("n_reordered > 0")
    share = F.product(1 - F.col("n_reordered") / F.col("n_waiting")).over(by_days)
    return ended.select("category", "days", "n_waiting", "n_reordered", share.alias("share_waiting"))
