"""Properties checked against brute-force versions on generated inputs."""

import datetime as dt
from fractions import Fraction

import numpy as np
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from shoplens.functions.text import ASCII_PUNCTUATION_CLASS, token_set
from shoplens.operators import aggregates as A
from shoplens.operators.distributions import grouped_quantiles
from shoplens.operators.history import sales_by_period
from shoplens.operators.ranking import _distributed_rank, rank_rows, revenue_order, top_k_per_group
from shoplens.plans import report_jobs
from shoplens.plans.reports import latest_report, latest_reports_all_grains
from shoplens.plans.sales_jobs import period_sales
from shoplens.sources.tables import load_shop
from tests.compare import data_root

SETTINGS = settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])


@SETTINGS
@given(st.lists(st.integers(min_value=-(10**12), max_value=10**12), min_size=1, max_size=60))
def test_selection_quantiles_equal_numpy(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "v long")
    row = grouped_quantiles(df, [], "v", method="select").first()
    expected = np.quantile(np.array(values, dtype=np.float64), [0.25, 0.5, 0.75], method="linear")
    exact = [_exact_quantile(sorted(values), p) for p in (0.25, 0.5, 0.75)]
    assert [row["q0"], row["q1"], row["q2"]] == exact
    assert np.allclose(exact, expected, rtol=1e-12)


def _exact_quantile(sorted_values, p):
    pos = Fraction(str(p)) * (len(sorted_values) - 1)
    lo = int(pos)
    hi = min(lo + 1, len(sorted_values) - 1)
    frac = pos - lo
    return float(sorted_values[lo] + frac * (sorted_values[hi] - sorted_values[lo]))


@SETTINGS
@given(st.lists(st.tuples(st.integers(0, 30), st.one_of(st.none(), st.integers(0, 5))), min_size=0, max_size=80))
def test_distributed_rank_equals_sorting(spark, rows):
    df = spark.createDataFrame([(i, r) for i, (_, r) in enumerate(rows)], "buyers_id long, revenue long")
    got = [(r["rank"], r["buyers_id"]) for r in _distributed_rank(df, revenue_order(), None, "rank").collect()]
    ordered = sorted(((i, r) for i, (_, r) in enumerate(rows)), key=_revenue_key)
    expected = [(i + 1, b) for i, (b, _) in enumerate(ordered)]
    assert sorted(got) == expected
    limited = [(r["rank"], r["buyers_id"]) for r in rank_rows(df, revenue_order(), 5).collect()]
    assert sorted(limited) == expected[:5]


def _revenue_key(t):
    return (t[1] is None, -(t[1] or 0), t[0])


def test_units_and_revenue_add_up(spark):
    root = data_root("sf0.01")
    sales = period_sales(spark, root, "year")
    total_units = sales.count()
    units = A.units_per_item(sales).agg({"units": "sum"}).first()[0]
    assert units == total_units
    revenue = A.revenue_per_buyer(sales).agg({"revenue": "sum"}).first()[0]
    assert revenue == sales.agg({"price": "sum"}).first()[0]


def test_day_within_month_within_year(spark):
    root = data_root("sf0.01")
    day, month, year = (period_sales(spark, root, g) for g in ("day", "month", "year"))
    assert day.subtract(month).count() == 0
    assert month.subtract(year).count() == 0


def test_report_as_of_equals_report_on_orders_up_to_that_date(spark):
    shop = load_shop(spark, data_root("sf0.01"))
    as_of = dt.date(2021, 7, 20)
    cut = shop.__class__(
        shop.orders.where(F.col("time") < F.lit(as_of + dt.timedelta(days=1)).cast("timestamp_ntz")),
        shop.products,
        shop.buyers,
    )
    for grain in ("day", "month", "year"):
        period_a, report_a = latest_report(shop, grain, as_of)
        period_b, report_b = latest_report(cut, grain)
        try:
            assert period_a.label == period_b.label
            assert report_a["summary"].collect() == report_b["summary"].collect()
        finally:
            report_a.release()
            report_b.release()


def test_results_do_not_depend_on_partitioning(spark):
    shop = load_shop(spark, data_root("sf0.01"))
    results = []
    for parts in (1, 17):
        shuffled = shop.__class__(
            shop.orders.repartition(parts, F.rand(parts)), shop.products.repartition(parts), shop.buyers.repartition(parts)
        )
        _, report = latest_reports_all_grains(shuffled)
        try:
            summary = sorted(tuple(r) for r in report["summary"].collect())
            markers = sorted(tuple(r) for r in report["markers"].collect())
        finally:
            report.release()
        daily = sorted(tuple(r) for r in sales_by_period(shuffled.orders, shuffled.products, "day").collect())
        results.append((summary, markers, daily))
    assert results[0] == results[1]


def test_grid_cluster_sizes_add_up_to_the_markers(spark):
    root = data_root("sf0.01")
    markers = report_jobs.buyer_map_markers(spark, root).count()
    clusters = report_jobs.buyer_geo_clusters(spark, root)
    sizes = {r["zoom"]: r["n"] for r in clusters.groupBy("zoom").agg(F.sum("n_buyers").alias("n")).collect()}
    assert sizes == {z: markers for z in report_jobs.ZOOMS}


# Made-up text pieces that stress lower-casing: Greek sigma, Turkish dotted I, German
# sharp s, punctuation next to letters, tabs, newlines and repeated spaces.
TEXT_PIECES = ["Σ", "ΑΣ", "σ", "İ", "I", "ß", "Straße", "мат", "МАТ", ".", ",", "!", "«", "»", "-", "a", "B", " ", "  ", "\t", "\n", "/start", "@bot", ""]


@settings(max_examples=60, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(st.lists(st.sampled_from(TEXT_PIECES), max_size=8).map("".join), min_size=1, max_size=40))
def test_whole_text_normalisation_equals_per_piece(spark, texts):
    df = spark.createDataFrame([(t,) for t in texts], "text string")
    per_piece = F.array_distinct(
        F.transform(F.split("text", " ", -1), lambda p: F.regexp_replace(F.lower(p), ASCII_PUNCTUATION_CLASS, ""))
    )
    rows = df.select(token_set(F.col("text")).alias("a"), per_piece.alias("b")).collect()
    assert all(r["a"] == r["b"] for r in rows)


@SETTINGS
@given(
    st.lists(st.tuples(st.integers(0, 3), st.one_of(st.none(), st.integers(0, 20))), min_size=0, max_size=120),
    st.integers(1, 6),
    st.sampled_from([1, 3, 7]),
)
def test_top_k_per_group_equals_sorting(spark, rows, k, salts):
    data = [(g, i, r) for i, (g, r) in enumerate(rows)]
    df = spark.createDataFrame(data, "g long, buyers_id long, revenue long").repartition(9)
    got = sorted(
        (r["g"], r["rank"], r["buyers_id"]) for r in top_k_per_group(df, ["g"], revenue_order(), k, salts=salts).collect()
    )
    expected = []
    for g in sorted({d[0] for d in data}):
        ordered = sorted((d for d in data if d[0] == g), key=lambda d: _revenue_key((d[1], d[2])))
        expected += [(g, i + 1, d[1]) for i, d in enumerate(ordered[:k])]
    assert got == sorted(expected)


def test_report_with_distributed_quantiles_equals_the_one_task_path(spark, monkeypatch):
    from shoplens.plans import reports

    shop = load_shop(spark, data_root("sf0.01"))

    def datasets():
        _, report = latest_reports_all_grains(shop)
        try:
            return {
                name: sorted((tuple(r) for r in report[name].collect()), key=repr)
                for name in ("summary", "box_summaries", "item_units", "buyer_revenue")
            }
        finally:
            report.release()

    one_task = datasets()
    # Treat every period as too large for one task, so quartiles use the selection passes.
    monkeypatch.setattr(reports, "ONE_TASK_VALUE_LIMIT", 0)
    assert datasets() == one_task
