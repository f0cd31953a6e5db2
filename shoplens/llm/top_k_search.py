"""Exact top-k search by inner product.

Queries and candidates are dealt into blocks of bounded size, and every pair of blocks meets in
one task.  There the candidates lie in vertical layout, one row per dimension.  Products are
added up a few dimensions at a time.  What the remaining dimensions can still add is at
most the product of the two remaining lengths, so a pair that can't reach the query's k-th
best score any more is dropped, and only the others are carried on.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

QUERY_BLOCK = 2_048
CANDIDATE_BLOCK = 16_384
# Dimensions added up between two looks at the bounds.
STEP_DIMENSIONS = 16
# Pairs whose scores are held at a time.
_PAIRS = 1 << 22
# Share of pairs left at which they are carried on one by one instead of as a matrix.
_SPARSE = 0.1


def quantize(vector: Column, scale: int = 64) -> Column:
    """Each component times ``scale``, rounded down; null if a component is null or not finite."""
    wide = F.transform(vector, lambda x: F.floor(x.cast("double") * scale))
    bad = F.exists(vector, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    return F.when(~bad, wide)


def top_k_inner_products(
    vectors: DataFrame, queries: Column, k: int = 20, id_col: str = "vec_id", vector_col: str = "vector"
) -> DataFrame:
    """The ``k`` best other vectors of each query: ``query_id``, ``rank``, the id and ``score``.

    ``vector_col`` holds arrays of integers, ``queries`` marks the rows to search for.  Scores
    are exact 64-bit integers.  Equal scores go to the smaller id.  A query's own row is no
    candidate, and neither is a row that repeats its id.  With fewer than ``k`` candidates
    all are returned.  Rows whose vector or id is null take no part, and missing trailing
    components count as zero.  An empty table gives no rows.
    """
    known = vectors.select(
        F.col(id_col).alias("id"), F.col(vector_col).alias("v"), F.coalesce(queries, F.lit(False)).alias("q")
    ).where("id is not null and v is not null")
    n, n_queries, dimensions = known.agg(
        F.count(F.lit(1)), F.count_if("q"), F.coalesce(F.max(F.size("v")), F.lit(0))
    ).first()
    query_blocks = -(-n_queries // QUERY_BLOCK) or 1
    candidate_blocks = -(-n // CANDIDATE_BLOCK) or 1

    def dealt(rows: DataFrame, own: str, n_own: int, other: str, n_other: int) -> DataFrame:
        """Every row in one block of its own kind, beside all blocks of the other kind."""
        block = F.pmod(F.xxhash64("id"), F.lit(n_own)).cast("int")
        others = F.explode(F.sequence(F.lit(0), F.lit(n_other - 1)))
        return rows.select("id", "v", block.alias(own), others.alias(other))

    left = dealt(known.where("q"), "qb", query_blocks, "cb", candidate_blocks)
    right = dealt(known, "cb", candidate_blocks, "qb", query_blocks)

    def search(queries: pd.DataFrame, candidates: pd.DataFrame) -> pd.DataFrame:
        if queries.empty or candidates.empty:
            return pd.DataFrame({"query_id": [], "id": [], "score": []})
        return best_in_blocks(
            queries["id"].to_numpy(),
            _matrix(queries["v"], dimensions),
            candidates["id"].to_numpy(),
            _matrix(candidates["v"], dimensions),
            k,
        )

    id_type = known.schema["id"].dataType.simpleString()
    found = (
        left.groupBy("qb", "cb")
        .cogroup(right.groupBy("qb", "cb"))
        .applyInPandas(search, f"query_id {id_type}, id {id_type}, score long")
    )
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "id")
    return (
        found.withColumn("rank", F.row_number().over(order))
        .where(F.col("rank") <= k)
        .select("query_id", "rank", F.col("id").alias(id_col), "score")
    )


def _matrix(vectors: pd.Series, dimensions: int) -> np.ndarray:
    """The vectors as columns: one row per dimension."""
    out = np.zeros((dimensions, len(vectors)), np.int64)
    for i, vector in enumerate(vectors):
        out[: len(vector), i] = vector
    return out


def best_in_blocks(
    query_ids: np.ndarray, queries: np.ndarray, ids: np.ndarray, candidates: np.ndarray, k: int
) -> pd.DataFrame:
    """The ``k`` best candidates of each query, both given as columns of integers."""
    # Candidates in order of length, longest first: good scores come early and raise the bar.
    order = np.lexsort((ids, -_lengths(candidates)[0]))
    ids, candidates = ids[order], candidates[:, order]
    largest = float(np.abs(queries).max(initial=0)) * float(np.abs(candidates).max(initial=0))
    if largest * len(queries) < 2**53:
        # Sums stay below 2^53, where doubles are exact and matrix products fast.
        queries, candidates = queries.astype(np.float64), candidates.astype(np.float64)
    query_left, candidate_left = _lengths(queries), _lengths(candidates)

    n = queries.shape[1]
    bar = np.full(n, -np.inf)
    kept_q, kept_c, kept_s = (np.empty(0, np.int64) for _ in range(3))
    width = max(4 * k, _PAIRS // max(n, 1))
    for start in range(0, len(ids), width):
        part = slice(start, start + width)
        q, c, s = _survivors(
            queries, candidates[:, part], query_left, candidate_left[:, part], bar, query_ids, ids[part]
        )
        kept_q, kept_c, kept_s = (
            np.concatenate(x) for x in ((kept_q, q), (kept_c, c + start), (kept_s, s.astype(np.int64)))
        )
        order = np.lexsort((ids[kept_c], -kept_s, kept_q))
        kept_q, kept_c, kept_s = kept_q[order], kept_c[order], kept_s[order]
        place = np.arange(len(kept_q)) - np.searchsorted(kept_q, kept_q)
        full = place == k - 1
        bar[kept_q[full]] = kept_s[full]
        kept_q, kept_c, kept_s = (x[place < k] for x in (kept_q, kept_c, kept_s))
    return pd.DataFrame({"query_id": query_ids[kept_q], "id": ids[kept_c], "score": kept_s})


def _lengths(columns: np.ndarray) -> np.ndarray:
    """Row ``s``: the length of each column's part from dimension ``s * STEP_DIMENSIONS`` on."""
    squares = np.square(columns.astype(np.float64))
    steps = [squares[at:].sum(axis=0) for at in range(0, len(columns), STEP_DIMENSIONS)]
    # Slightly longer than exact, so that rounding never drops a pair.
    return np.sqrt(np.array([*steps, np.zeros(columns.shape[1])])) * (1 + 1e-9)


def _survivors(queries, candidates, query_left, candidate_left, bar, query_ids, ids):
    """``(query, candidate, score)`` of all pairs that reach their query's bar."""
    scores = np.zeros((queries.shape[1], candidates.shape[1]), queries.dtype)
    rows = columns = None
    for step, at in enumerate(range(0, len(queries), STEP_DIMENSIONS), 1):
        dims = slice(at, at + STEP_DIMENSIONS)
        if rows is None:
            scores += queries[dims].T @ candidates[dims]
            alive = scores + np.outer(query_left[step], candidate_left[step]) >= bar[:, None]
            if step == 1:
                own = alive & (query_ids[:, None] == ids)
            if at + STEP_DIMENSIONS >= len(queries) or alive.mean() < _SPARSE:
                rows, columns = np.nonzero(alive & ~own)
                scores = scores[rows, columns]
        else:
            for d in range(at, min(at + STEP_DIMENSIONS, len(queries))):
                scores += queries[d, rows] * candidates[d, columns]
            alive = scores + query_left[step, rows] * candidate_left[step, columns] >= bar[rows]
            rows, columns, scores = rows[alive], columns[alive], scores[alive]
    if rows is None:  # vectors without components: every score is zero
        rows, columns = np.nonzero(query_ids[:, None] != ids)
        scores = scores[rows, columns]
    return rows, columns, scores
