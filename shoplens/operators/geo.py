"""Map data for the top buyers: labelled markers and marker clusters.

Markers come from the top-k buyers, a set bounded by ``k``, so it is safe to
broadcast it against the (large) buyer table.  Clusters are
the cells of a Web Mercator grid per zoom level, from one distributed aggregation.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplens.functions import geo as G
from shoplens.functions.money import amount_text
from shoplens.functions.text import html_escape
from shoplens.session import BROADCAST_ROW_LIMIT


def buyer_map_markers(
    top: DataFrame, buyers: DataFrame, k: int | None = None, keys: list[str] = (), groups: int | None = None
) -> DataFrame:
    """``keys..., buyers_id, rank, geo_lat, geo_lon, revenue_text, popup`` for top buyers with a position.

    ``top`` holds ``keys..., rank, buyers_id, revenue`` (see ``top_buyers``), at most
    ``k`` rows per key, over ``groups`` keys when there are keys.  Buyers without a
    buyers row or without both coordinates get no marker.  When ``k`` times the
    number of groups is within the broadcast limit, the top rows are broadcast and
    the buyer table is read in place instead of being shuffled to meet them.
    """
    keys = list(keys)
    located = buyers.where(F.col("geo_lat").isNotNull() & F.col("geo_lon").isNotNull()).select(
        F.col("id").alias("buyers_id"), "geo_lat", "geo_lon", "place", "region"
    )
    small = top.select(*keys, "rank", "buyers_id", "revenue")
    bound = None if k is None else (k if not keys else (k * groups if groups is not None else None))
    if bound is not None and bound <= BROADCAST_ROW_LIMIT:
        small = F.broadcast(small)
    joined = located.join(small, "buyers_id")
    text = amount_text(F.col("revenue"))
    popup = F.concat(
        F.lit("<strong>"),
        html_escape(F.col("place")),
        F.lit(" "),
        html_escape(F.col("region")),
        F.lit(" Revenue:"),
        text,
        F.lit("</strong>"),
    )
    return joined.select(
        *keys,
        "buyers_id",
        F.col("rank").cast("int").alias("rank"),
        "geo_lat",
        "geo_lon",
        text.alias("revenue_text"),
        popup.alias("popup"),
    )


def buyer_geo_clusters(markers: DataFrame, zooms=(2, 4, 6), cell_px: int = 80, keys: list[str] = ()) -> DataFrame:
    """``keys..., zoom, cell_x, cell_y, n_buyers, center_lat, center_lon`` per zoom and non-empty cell."""
    keys = list(keys)
    z = F.explode(F.array(*[F.lit(int(x)) for x in zooms])).alias("zoom")
    per_zoom = markers.select(*keys, "geo_lat", "geo_lon", z)
    cells = per_zoom.select(
        *keys,
        "zoom",
        G.grid_cell(G.pixel_x(F.col("geo_lon"), F.col("zoom")), cell_px).alias("cell_x"),
        G.grid_cell(G.pixel_y(F.col("geo_lat"), F.col("zoom")), cell_px).alias("cell_y"),
        "geo_lat",
        "geo_lon",
    )
    return cells.groupBy(*keys, "zoom", "cell_x", "cell_y").agg(
        F.count(F.lit(1)).alias("n_buyers"),
        F.avg("geo_lat").alias("center_lat"),
        F.avg("geo_lon").alias("center_lon"),
    )
