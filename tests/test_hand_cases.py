"""Hand-sized cases: period edges, unknown and unpriced units, labels, box summaries, tokens."""

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import types as T

from shoplens.operators import aggregates as A
from shoplens.operators.distributions import box_summary, grouped_quantiles, tag_outliers
from shoplens.operators.geo import buyer_map_markers
from shoplens.operators.moderation import blocklist_flag, message_moderation, message_tokens
from shoplens.operators.periods import anchor_frame, latest_period, period_orders, resolve_anchor, resolve_period
from shoplens.operators.ranking import top_buyers
from shoplens.operators.sales import attach_price, explode_order_items
from shoplens.plans.reports import latest_report
from shoplens.sources.tables import BUYERS_SCHEMA, MESSAGES_SCHEMA, ORDERS_SCHEMA, PRODUCTS_SCHEMA, ShopTables


def ts(s):
    return dt.datetime.fromisoformat(s)


ORDERS = [
    (1, 10, [1, 2], ts("2022-12-31 23:59:59")),
    (2, 11, [3], ts("2023-01-01 00:00:00")),
    (3, 12, [2, 2], ts("2023-02-28 23:59:59")),
    (4, 10, [3], ts("2023-03-01 00:00:00")),
    (5, 10, [1, 1, 2], ts("2023-03-15 00:00:00")),
    (6, 11, [2, 1, 1], ts("2023-03-15 12:00:00")),
    (7, 13, [4, 99], ts("2023-03-15 18:00:00")),
    (8, 77, [3, 99], ts("2023-03-15 23:59:59")),
    (9, 12, [], ts("2023-04-01 00:00:00")),
    (10, 12, None, ts("2024-01-01 00:00:00")),
]


@pytest.fixture(scope="module")
def shop(spark):
    orders = spark.createDataFrame(
        [(o, b, items, t, t, "api") for o, b, items, t in ORDERS], ORDERS_SCHEMA
    )
    products = spark.createDataFrame(
        [
            (1, "B", "M1", None, None, Decimal("100.00"), ts("2022-10-01 00:00:00")),
            (2, "B", "M2", None, None, Decimal("250.50"), ts("2022-10-01 00:00:00")),
            (3, "B", "M3", None, None, Decimal("1000.00"), ts("2022-10-01 00:00:00")),
            (4, "B", "M4", None, None, None, ts("2022-10-01 00:00:00")),
            (5, "B", "M5", None, None, Decimal("75.00"), ts("2022-10-01 00:00:00")),
        ],
        PRODUCTS_SCHEMA,
    )
    # Invented places, regions and coordinates for the test.
    buyers = spark.createDataFrame(
        [
            (10, 55.75, 37.62, "Kiosk", "North", "shop", ts("2020-01-01 00:00:00")),
            (11, 55.76, 37.60, "A&B <shop>", "North", "shop", ts("2020-01-01 00:00:00")),
            (12, 43.12, 131.89, "Port", "East", "shop", ts("2020-01-01 00:00:00")),
            (13, None, None, "Depot", "South", "shop", ts("2020-01-01 00:00:00")),
        ],
        BUYERS_SCHEMA,
    )
    return ShopTables(orders, products, buyers)


def _units(shop, grain):
    period = resolve_period(shop.orders, grain)
    return period, attach_price(explode_order_items(period_orders(shop.orders, period)), shop.products)


@pytest.mark.parametrize(
    "grain,label,units,revenue",
    [
        ("day", "2023-03-15", {1: 4, 2: 2, 3: 1, 4: 1, 99: 2}, {77: "1000.00", 10: "450.50", 11: "450.50", 13: None}),
        ("month", "2023-03", {1: 4, 2: 2, 3: 2, 4: 1, 99: 2}, {10: "1450.50", 77: "1000.00", 11: "450.50", 13: None}),
        (
            "year",
            "2023",
            {1: 4, 2: 4, 3: 3, 4: 1, 99: 2},
            {10: "1450.50", 11: "1450.50", 77: "1000.00", 12: "501.00", 13: None},
        ),
    ],
)
def test_period_aggregates(shop, grain, label, units, revenue):
    period, sales = _units(shop, grain)
    assert period.label == label
    got_units = {r["item_id"]: r["units"] for r in A.units_per_item(sales).collect()}
    assert got_units == units
    got_rev = {r["buyers_id"]: r["revenue"] for r in A.revenue_per_buyer(sales).collect()}
    assert got_rev == {k: (Decimal(v) if v else None) for k, v in revenue.items()}


def test_anchor_ignores_empty_and_null_baskets(shop):
    rows = {r["grain"]: r for r in latest_period(shop.orders).collect()}
    assert rows["day"]["period"] == "2023-03-15"
    assert rows["month"]["period_start"] == dt.date(2023, 3, 1)
    assert rows["month"]["period_end"] == dt.date(2023, 4, 1)
    assert rows["year"]["period_end"] == dt.date(2024, 1, 1)


@pytest.mark.parametrize(
    "extra,as_of,expected",
    [
        # The latest rows hold no unit and lie days after the last unit: the fallback search.
        ([], None, ts("2023-03-15 23:59:59")),
        # A unit within a day before a later empty basket: found in the first window.
        ([(11, 10, [1], ts("2023-12-31 12:00:00"))], None, ts("2023-12-31 12:00:00")),
        # A unit exactly one day before the latest row sits on the window's lower bound.
        ([(11, 10, [1], ts("2023-12-31 00:00:00"))], None, ts("2023-12-31 00:00:00")),
        ([(11, 10, [1], ts("2023-12-31 12:00:00"))], dt.date(2023, 3, 15), ts("2023-03-15 23:59:59")),
        ([], dt.date(2023, 3, 14), ts("2023-03-01 00:00:00")),
        ([], dt.date(2016, 1, 1), None),
    ],
)
def test_resolved_anchor_equals_the_full_maximum(spark, shop, extra, as_of, expected):
    rows = [(o, b, items, t, t, "api") for o, b, items, t in ORDERS + extra]
    orders = spark.createDataFrame(rows, ORDERS_SCHEMA)
    assert resolve_anchor(orders, as_of) == expected
    assert anchor_frame(orders, as_of).first()["anchor"] == expected


def test_as_of_moves_the_anchor(shop):
    rows = {r["grain"]: r["period"] for r in latest_period(shop.orders, dt.date(2023, 2, 28)).collect()}
    assert rows == {"day": "2023-02-28", "month": "2023-02", "year": "2023"}


def test_markers_and_labels(shop):
    _, sales = _units(shop, "day")
    top = top_buyers(A.revenue_per_buyer(sales), 2)
    assert [r["buyers_id"] for r in top.orderBy("rank").collect()] == [77, 10]
    markers = buyer_map_markers(top, shop.buyers, 2).collect()
    assert [(m["buyers_id"], m["popup"]) for m in markers] == [(10, "<strong>Kiosk North Revenue:450.50</strong>")]
    _, year = _units(shop, "year")
    m = {r["buyers_id"]: r["popup"] for r in buyer_map_markers(top_buyers(A.revenue_per_buyer(year), 10), shop.buyers, 10).collect()}
    assert m[11] == "<strong>A&amp;B &lt;shop&gt; North Revenue:1,450.50</strong>"


def test_report_means(shop):
    for grain, mean_units, mean_revenue in (("day", 2.0, 633.666667), ("month", 2.2, 967.0), ("year", 2.8, 1100.5)):
        _, report = latest_report(shop, grain)
        row = report["summary"].first()
        assert row["mean_units"] == pytest.approx(mean_units)
        assert row["mean_revenue"] == pytest.approx(mean_revenue, abs=1e-6)
        report.release()


def test_no_units_gives_no_report(spark, shop):
    empty = ShopTables(shop.orders.where("order_id IN (9, 10)"), shop.products, shop.buyers)
    period, report = latest_report(empty, "year")
    assert period is None and report is None
    assert latest_period(empty.orders).count() == 0


BOX_CASES = [
    ([1, 2, 3, 4, 5, 6, 7, 100], 16, 2.75, 4.5, 6.25, 1, 7, 1),
    ([1, 1, 1, 100], 25.75, 1, 1, 25.75, 1, 25.75, 1),
    ([0, 100, 100, 100], 75, 75, 100, 100, 75, 100, 1),
    ([1, 2, 3, 4, 7], 3.4, 2, 3, 4, 1, 7, 0),
    ([5, None], 5, 5, 5, 5, 5, 5, 0),
]


@pytest.mark.parametrize("method", ["percentile", "select"])
@pytest.mark.parametrize("case", BOX_CASES, ids=[str(c[0]) for c in BOX_CASES])
def test_box_summary(spark, case, method):
    values, *expected = case
    df = spark.createDataFrame([(v,) for v in values], "v long")
    row = box_summary(df, [], "v", method=method).first()
    got = [row[c] for c in ("mean", "q1", "median", "q3", "whisker_low", "whisker_high", "n_outliers")]
    assert got == pytest.approx(expected)
    sides = tag_outliers(df, [], "v", method=method).where("side <> 'inside'").count()
    assert sides == expected[-1]


def test_quantiles_grouped_select_match_percentile(spark):
    rows = [(g, v) for g in range(3) for v in range(g * 7, g * 7 + 50 + g)]
    df = spark.createDataFrame(rows, "g long, v long")
    a = {r["g"]: (r["q0"], r["q1"], r["q2"]) for r in grouped_quantiles(df, ["g"], "v", method="percentile").collect()}
    b = {r["g"]: (r["q0"], r["q1"], r["q2"]) for r in grouped_quantiles(df, ["g"], "v", method="select").collect()}
    assert a == b


BLOCKLIST = ["darn", "блин", "Heck"]

# Invented chat texts for the test.
MESSAGE_CASES = [
    ("Hello, world!", ["hello", "world"], "echo"),
    ("DARN! darn", ["darn"], "reject"),
    ("d.a.r.n it", ["darn", "it"], "reject"),
    ("БЛИН, опять", ["блин", "опять"], "reject"),
    ("darned", ["darned"], "echo"),
    ("oh\ndarn", ["oh\ndarn"], "echo"),
    ("«darn»", ["«darn»"], "echo"),
    ("a  b", ["a", "", "b"], "echo"),
    ("Heck", ["heck"], "echo"),
    ("", [""], "echo"),
    (None, None, "skip"),
    ("/start@shop_bot hi", ["startshopbot", "hi"], "command"),
]


@pytest.fixture(scope="module")
def chat(spark):
    rows = [
        (i, i, 5, 5, ts("2023-01-01 00:00:00"), None, text) for i, (text, _, _) in enumerate(MESSAGE_CASES)
    ]
    messages = spark.createDataFrame(rows + rows[:2], MESSAGES_SCHEMA)
    blocklist = spark.createDataFrame([(w,) for w in BLOCKLIST], T.StructType([T.StructField("word", T.StringType())]))
    return messages, blocklist


def test_tokens(chat):
    messages, _ = chat
    got = {}
    for r in message_tokens(messages).collect():
        got.setdefault(r["update_id"], set()).add(r["token"])
    for i, (text, tokens, _) in enumerate(MESSAGE_CASES):
        assert got.get(i) == (set(tokens) if tokens is not None else None), text


def test_verdicts(chat):
    messages, blocklist = chat
    verdicts = {r["update_id"]: r for r in message_moderation(messages, blocklist, "no").collect()}
    assert len(verdicts) == len(MESSAGE_CASES)
    for i, (text, _, action) in enumerate(MESSAGE_CASES):
        assert verdicts[i]["action"] == action, text
        assert verdicts[i]["reply"] == {"reject": "no", "echo": text}.get(action)
    flags = {r["update_id"]: r["n_matches"] for r in blocklist_flag(messages, blocklist).collect()}
    assert flags[1] == 1 and flags[10] == 0


def test_period_labels_and_previous_periods():
    from shoplens.operators.periods import period_of_label, previous_period

    march = period_of_label("month", "2023-03")
    assert (march.start, march.end) == (dt.date(2023, 3, 1), dt.date(2023, 4, 1))
    assert previous_period(march).label == "2023-02"
    assert previous_period(period_of_label("day", "2024-03-01")).label == "2024-02-29"
    assert previous_period(period_of_label("year", "2023")).label == "2022"
    for grain, bad in (("month", "2023-3"), ("day", "2023-02-30"), ("year", "23")):
        with pytest.raises(ValueError):
            period_of_label(grain, bad)


def test_report_of_a_named_period_equals_the_latest_report(shop):
    from shoplens.plans.reports import period_report

    _, latest = latest_report(shop, "month")
    named = period_report(shop, "month", "2023-03")
    try:
        assert named["summary"].collect() == latest["summary"].collect()
        earlier = period_report(shop, "month", "2023-02")
        row = earlier["summary"].first()
        assert (row["period"], row["units"]) == ("2023-02", 2)
        earlier.release()
    finally:
        latest.release()
        named.release()


def test_order_resolution_with_copy_storms_and_many_versions(spark):
    from shoplens.plans.loads import resolve_orders

    def row(order_id, buyer, items, minute, loaded_minute):
        base = dt.datetime(2023, 5, 1, 12, 0)
        return (
            order_id,
            buyer,
            items,
            base + dt.timedelta(minutes=minute),
            base + dt.timedelta(minutes=loaded_minute),
            "api",
        )

    # Made-up feed rows for the rules of the order load.
    rows = [row(1, 10, [1, 2], 0, 1)] * 500  # a storm of copies of one row
    rows += [row(2, 11, [1], 0, 1), row(2, 11, [1, 1], 0, 5)]  # amended: the later version wins
    rows += [row(3, 12, [3], 0, 1), row(3, 12, [3, 4], 0, 7), row(3, 12, [4], 0, 7)]  # two rows at the latest
    rows += [row(4, 13, [5], 0, 1), row(4, None, [5], 0, 9)]  # the latest version has no buyer
    rows += [row(5, 14, [1] * (v % 7), 0, v) for v in range(1, 201)]  # many versions
    got = resolve_orders(spark.createDataFrame(rows, ORDERS_SCHEMA)).collect()
    by_order = {}
    for r in got:
        by_order.setdefault(r["order_id"], []).append(r)
    assert [(r["item_ids"], r["reason"]) for r in by_order[1]] == [([1, 2], None)]
    assert [(r["item_ids"], r["reason"]) for r in by_order[2]] == [([1, 1], None)]
    assert sorted((tuple(r["item_ids"]), r["reason"]) for r in by_order[3]) == [
        ((3,), "conflict"),
        ((3, 4), "conflict"),
        ((4,), "conflict"),
    ]
    assert [(r["buyers_id"], r["reason"]) for r in by_order[4]] == [(None, "no_buyer")]
    latest = dt.datetime(2023, 5, 1, 12, 0) + dt.timedelta(minutes=200)
    assert [(r["item_ids"], r["loaded_at"], r["reason"]) for r in by_order[5]] == [([1] * (200 % 7), latest, None)]


def test_word_list_json_round_trip(spark):
    import json
    import os

    from shoplens.sources.blocklist import blocklist_from_json
    from shoplens.session import run_dir

    # Made-up list entries: case, spaces, punctuation, the empty word, quotes and escapes.
    words = ["мат", "Мат", "bad word", "x!", "", "«слово»", 'say "hi"', "back\\slash", "tab\there", "мат"]
    folder = run_dir(spark, "test-word-list")
    os.makedirs(folder, exist_ok=True)
    path = os.path.join(folder, "words.json")
    with open(path, "w", encoding="utf-8") as f:
        json.dump(words, f, ensure_ascii=False, indent=1)
    got = [r["word"] for r in blocklist_from_json(spark, path).collect()]
    assert sorted(got) == sorted(words)


def test_long_word_lists_match_like_short_ones(spark):
    from shoplens.operators import moderation as M
    from shoplens.sources.tables import read_table
    from tests.compare import data_root

    root = data_root("sf0.01")
    messages, blocklist = read_table(spark, root, "messages"), read_table(spark, root, "blocklist")
    # Made-up words that no message holds.
    longer = blocklist.union(spark.range(10_001).selectExpr("concat('unusedword', id)"))
    short = sorted(tuple(r) for r in M.message_moderation(messages, blocklist).collect())
    assert sorted(tuple(r) for r in M.message_moderation(messages, longer).collect()) == short
    assert any(r[3] for r in short)


def test_top_k_in_two_steps_equals_one(spark, monkeypatch):
    from pyspark.sql import functions as F

    from shoplens.operators import ranking

    rows = spark.range(5_000).repartition(16).select((F.col("id") % 97).alias("x"), "id")
    order = [F.desc("x"), F.asc("id")]
    expected = ranking.rank_rows(rows, order, 300).collect()
    monkeypatch.setattr(ranking, "BROADCAST_ROW_LIMIT", 1_000)
    assert sorted(ranking.rank_rows(rows, order, 300).collect()) == sorted(expected)


def test_top_buyers_without_any_order(spark):
    from shoplens.plans.sales_jobs import top_buyers_with_location
    from shoplens.session import run_dir
    from shoplens.sources.tables import SCHEMAS

    root = run_dir(spark, "test-empty-shop")
    for name in ("phone_orders", "products", "buyers"):
        spark.createDataFrame([], SCHEMAS[name]).write.parquet(f"{root}/{name}.parquet")
    assert top_buyers_with_location(spark, root).collect() == []
