"""Exact search for the vectors with the highest inner products.

Components are whole numbers, floor(64 * x), so scores are exact. One more component gives
all vectors the same length, after which the highest inner product belongs to the nearest
vector. Each vector is keyed by its nearest pivot and the ring that its distance falls in,
and large rings are split into blocks. A query searches its nearest rings first, which gives
it a score to beat; by the triangle inequality a ring whose best possible score is lower can
hold no result, and all other rings are searched.

Vectors that are null, hold a null or non-finite component or differ in length from most
take no part. A query has no result with its own id. An id that queries twice answers once.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tablelens.sources.storage import storage_root

SCALE = 64.0
PIVOTS = 12
RINGS = 4
SAMPLE = 2048
BLOCK_ROWS = 4096
QUERY_ROWS = 1024


def whole_vectors(vectors: DataFrame, id_col: str, vector_col: str) -> DataFrame:
    """Return ``id, v, norm`` with whole components and squared length, for usable rows."""
    whole = F.transform(F.col(vector_col), lambda x: F.floor(x.cast("double") * SCALE))
    usable = F.forall(vector_col, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    rows = vectors.where(F.col(id_col).isNotNull() & F.col(vector_col).isNotNull() & F.coalesce(usable, F.lit(False)))
    rows = rows.select(F.col(id_col).cast("long").alias("id"), whole.alias("v"))
    common = rows.groupBy(F.size("v").alias("n")).count().orderBy(F.desc("count"), "n").first()
    rows = rows.where(F.size("v") == (common["n"] if common else 0))
    return rows.withColumn("norm", F.aggregate("v", F.lit(0).cast("long"), lambda a, x: a + x * x))


def _matrix(column: pa.Array) -> np.ndarray:
    flat = column.flatten().to_numpy(zero_copy_only=False)
    return flat.reshape(len(column), -1).astype(np.float64) if len(column) else np.zeros((0, 0))


def _level(v: np.ndarray, longest: float) -> np.ndarray:
    """Add the component that makes every vector ``longest`` long (given squared)."""
    return np.column_stack([v, np.sqrt(np.maximum(longest - (v * v).sum(axis=1), 0))])


def choose_pivots(sample: np.ndarray) -> np.ndarray:
    """Pick vectors that are far from each other, one after another."""
    chosen = [0]
    away = ((sample - sample[0]) ** 2).sum(axis=1)
    while len(chosen) < min(PIVOTS, len(sample)) and away.max() > 0:
        chosen.append(int(away.argmax()))
        away = np.minimum(away, ((sample - sample[chosen[-1]]) ** 2).sum(axis=1))
    return sample[chosen]


def _distances(points: np.ndarray, pivots: np.ndarray) -> np.ndarray:
    squares = (points**2).sum(axis=1)[:, None] + (pivots**2).sum(axis=1) - 2 * points @ pivots.T
    return np.sqrt(np.maximum(squares, 0))


def key_vectors(rows: DataFrame, pivots: np.ndarray, longest: float, width: float) -> DataFrame:
    """Append each vector's ``cell`` (nearest pivot), ``away`` (distance to it) and ``ring``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not len(batch):
                continue
            away = _distances(_level(_matrix(batch.column("v")), longest), pivots)
            cell = away.argmin(axis=1)
            nearest = away[np.arange(len(cell)), cell]
            ring = np.minimum(nearest / width, RINGS - 1).astype(np.int64)
            yield pa.RecordBatch.from_arrays(
                [batch.column("id"), batch.column("v"), pa.array(cell), pa.array(nearest), pa.array(ring)],
                ["id", "v", "cell", "away", "ring"],
            )

    return rows.mapInArrow(run, "id long, v array<long>, cell long, away double, ring long")


def plan_queries(queries: DataFrame, pivots: np.ndarray, longest: float, rings: list, k: int, first: bool) -> DataFrame:
    """Return each query once for every ring that it has to search: ``cell, ring, id, v, floor``.

    Queries come with ``floor``, the score to beat. The first search takes the nearest rings
    that hold over ``k`` vectors; the second one takes all others that may reach ``floor``.
    """
    cells = np.array([r["cell"] for r in rings], np.int64)
    low, high = (np.array([r[name] for r in rings]) for name in ("low", "high"))
    sizes = np.array([r["size"] for r in rings], np.int64)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not len(batch):
                continue
            v = _matrix(batch.column("v"))
            away = _distances(np.column_stack([v, np.zeros(len(v))]), pivots)[:, cells]
            gap = np.maximum(np.maximum(away - high, low - away) - 1e-6, 0)
            best = ((v * v).sum(axis=1)[:, None] + longest - gap**2) / 2 + 1e-3
            order = np.argsort(gap, axis=1, kind="stable")
            before = np.cumsum(sizes[order], axis=1) - sizes[order]
            near = np.zeros(gap.shape, bool)
            np.put_along_axis(near, order, before <= k, axis=1)
            floor = batch.column("floor").to_numpy(zero_copy_only=False)
            query, ring = np.nonzero(near if first else ~near & (best >= floor[:, None]))
            yield pa.RecordBatch.from_arrays(
                [pa.array(ring), batch.column("id").take(pa.array(query)), batch.column("v").take(pa.array(query)), pa.array(floor[query])],
                ["place", "id", "v", "floor"],
            )

    return queries.mapInArrow(run, "place long, id long, v array<long>, floor double")


def search(planned: DataFrame, vectors: DataFrame, k: int, groups: int) -> DataFrame:
    """Score planned queries against the blocks of their rings: ``query_id, vec_id, score``."""
    group = F.pmod(F.xxhash64("id"), F.lit(groups))
    asked = planned.withColumn("group", group)
    blocks = vectors.select("place", "block").distinct()
    asked = asked.join(F.broadcast(blocks) if groups == 1 else blocks, "place")
    by = ["place", "block", "group"]
    # New names, or the grouping below can't tell the two sides' columns apart.
    wanted = asked.select(*(F.col(c).alias(f"to_{c}") for c in by)).distinct()
    meets = (F.col("place") == F.col("to_place")) & (F.col("block") == F.col("to_block"))
    candidates = vectors.join(wanted, meets).select("to_place", "to_block", "to_group", "id", "v")

    def score(queries: pa.Table, found: pa.Table) -> pa.Table:
        names = ["query_id", "vec_id", "score"]
        if not len(queries) or not len(found):
            return pa.table([pa.array([], pa.int64())] * 3, names)
        ids = found.column("id").to_numpy()
        order = np.argsort(ids, kind="stable")
        ids = ids[order]
        scores = _matrix(queries.column("v").combine_chunks()) @ _matrix(found.column("v").combine_chunks())[order].T
        own, floor = queries.column("id").to_numpy(), queries.column("floor").to_numpy()
        out = []
        for row, name, least in zip(scores, own, floor):
            at = np.flatnonzero((row >= least) & (ids != name))
            at = at[np.argsort(-row[at], kind="stable")[:k]]
            out.append((np.full(len(at), name), ids[at], row[at].astype(np.int64)))
        return pa.table([pa.array(np.concatenate(c)) for c in zip(*out)], names)

    return (
        asked.groupBy(*by)
        .cogroup(candidates.groupBy(*(f"to_{c}" for c in by)))
        .applyInArrow(score, "query_id long, vec_id long, score long")
    )


def top_inner_products(
    vectors: DataFrame, is_query: Column, k: int = 20, id_col: str = "vec_id", vector_col: str = "embedding"
) -> DataFrame:
    """Return the ``k`` best ``vec_id`` of each query with rank and score, ties by smaller id."""
    storage_root(vectors.sparkSession)
    rows = whole_vectors(vectors, id_col, vector_col).checkpoint()
    queries = rows.join(vectors.where(is_query).select(F.col(id_col).cast("long").alias("id")).distinct(), "id", "left_semi")
    queries = queries.dropDuplicates(["id"]).withColumn("floor", F.lit(float("-inf")))
    longest = float(rows.agg(F.max("norm")).first()[0] or 0)
    picked = rows.orderBy(F.xxhash64("id"), "id").limit(SAMPLE).select("v").toArrow().column("v").combine_chunks()
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    if not len(picked):
        empty = rows.select(F.col("id").alias("query_id"), F.col("id").alias("vec_id"), F.col("norm").alias("score"))
        return empty.withColumn("rank", F.row_number().over(best)).select("query_id", "rank", "vec_id", "score")
    sample = _level(_matrix(picked), longest)
    pivots = choose_pivots(sample)
    width = max(float(_distances(sample, pivots).min(axis=1).max()) / RINGS, 1e-9)
    keyed = key_vectors(rows, pivots, longest, width).checkpoint()
    rings = keyed.groupBy("cell", "ring").agg(F.min("away").alias("low"), F.max("away").alias("high"), F.count(F.lit(1)).alias("size"))
    rings = rings.orderBy("cell", "ring").collect()
    place, parts = F.lit(None).cast("long"), F.lit(1)
    for number, ring in enumerate(rings):
        here = (F.col("cell") == ring["cell"]) & (F.col("ring") == ring["ring"])
        place = F.when(here, F.lit(number).cast("long")).otherwise(place)
        parts = F.when(here, F.lit(-(-ring["size"] // BLOCK_ROWS))).otherwise(parts)
    placed = keyed.select("id", "v", place.alias("place"), F.pmod(F.xxhash64("id"), parts).alias("block"))
    groups = max(1, -(-queries.count() // QUERY_ROWS))
    first = search(plan_queries(queries, pivots, longest, rings, k, True), placed, k, groups).checkpoint()
    ranked = first.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
    floors = ranked.groupBy("query_id").agg(F.when(F.count(F.lit(1)) >= k, F.min("score")).cast("double").alias("reached"))
    raised = queries.join(floors, F.col("id") == F.col("query_id"), "left").select(
        "id", "v", F.coalesce("reached", "floor").alias("floor")
    )
    rest = search(plan_queries(raised, pivots, longest, rings, k, False), placed, k, groups)
    found = first.union(rest).withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
    return found.select("query_id", "rank", "vec_id", "score")
