"""Mine hard negatives: vectors of other labels that score nearly as high as a positive.

For each anchor, the positives are the vectors of its own label with the highest inner product.
A positive opens a window of scores from ``low`` to 100 per cent of its own, and the highest
scores of other labels within the window are its hard negatives.

Both searches use Fagin's threshold algorithm. Vectors lie in blocks of one label, and each block
sorts its vectors once per dimension. An anchor reads every list from the end that its
component's sign prefers, a run of entries at a time, and scores each vector it meets for the
first time in full. The entries reached give a threshold that no unseen vector can exceed. A
search ends once the threshold is strictly below the last score needed in every window, so that
ties at that score have all been seen, or below all that a window may hold.

Components are whole numbers, floor(256 * x), and scores exact as long as sums of products fit
into 64 bits. Rows without id or label, and those whose vector is null, holds a null or non-finite
component or differs in length from most, take no part. A repeated id is one row, the one with
the smallest label and vector. Ties go to the smaller id.
"""

from __future__ import annotations

from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tablelens.sources.storage import storage_root

SCALE = 256.0
BLOCK_ROWS = 4096
ANCHOR_ROWS = 512
# Entries read from every list before the threshold is looked at; doubled each time.
FIRST_RUN = 16
NO_SCORE = np.iinfo(np.int64).min


def labelled_vectors(vectors: DataFrame, id_col: str, vector_col: str, label_col: str) -> DataFrame:
    """Return ``id, label, v`` with whole components, one row for each usable id."""
    whole = F.transform(F.col(vector_col), lambda x: F.floor(x.cast("double") * SCALE))
    usable = F.forall(vector_col, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    known = reduce(lambda a, b: a & b, (F.col(c).isNotNull() for c in (id_col, vector_col, label_col)))
    rows = vectors.where(known & F.coalesce(usable, F.lit(False)))
    rows = rows.select(F.col(id_col).cast("long").alias("id"), F.col(label_col).alias("label"), whole.alias("v"))
    common = rows.groupBy(F.size("v").alias("n")).count().orderBy(F.desc("count"), "n").first()
    rows = rows.where(F.size("v") == (common["n"] if common else 0))
    return rows.groupBy("id").agg(F.min(F.struct("label", "v")).alias("row")).select("id", "row.label", "row.v")


def _matrix(column: pa.ChunkedArray) -> np.ndarray:
    return column.combine_chunks().flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)


class SortedLists:
    """The vectors of a block with one sorted list for each dimension."""

    def __init__(self, ids: np.ndarray, v: np.ndarray):
        order = np.argsort(ids)
        self.ids, self.v = ids[order], v[order]
        self.rising = np.argsort(self.v, axis=0, kind="stable")

    def best_in_windows(self, anchor: np.ndarray, own: int, windows: np.ndarray, k: int) -> list[np.ndarray]:
        """For each window (lowest and highest score), the places of its ``k`` best vectors and their scores."""
        size = len(self.ids)
        seen = self.ids == own
        places, scores = np.zeros(0, np.int64), np.zeros(0, np.int64)
        dimensions = np.flatnonzero(anchor)
        falling = anchor[dimensions] > 0
        read, run = 0, FIRST_RUN
        while True:
            until = min(read + run, size) if len(dimensions) else size
            depth = np.arange(read, until)[:, None]
            met = self.rising[np.where(falling, size - 1 - depth, depth), dimensions] if len(dimensions) else depth
            fresh = np.zeros(size, bool)
            fresh[met.ravel()] = True
            fresh = np.flatnonzero(fresh & ~seen)
            seen[fresh] = True
            places = np.concatenate([places, fresh])
            scores = np.concatenate([scores, self.v[fresh] @ anchor])
            best = []
            for low, high in windows:
                inside = np.flatnonzero((scores >= low) & (scores <= high))
                inside = inside[np.lexsort((places[inside], -scores[inside]))[:k]]
                best.append((places[inside], scores[inside]))
            if until == size:
                return best
            last = met[-1]
            threshold = int(self.v[last, dimensions] @ anchor[dimensions])
            if all(threshold < (found[-1] if len(found) == k else low) for (_, found), (low, _) in zip(best, windows)):
                return best
            read, run = until, run * 2


def search_windows(asked: DataFrame, vectors: DataFrame, k: int, same_label: bool) -> DataFrame:
    """Return ``id, window, found, score``: the ``k`` best vectors in each window of each anchor.

    ``asked`` has ``id, label, v`` and ``windows``, an array of (name, low, high). ``vectors`` are
    those of the anchor's label, or else all others, and come in blocks of one label.
    """
    anchors = max(1, -(-asked.count() // ANCHOR_ROWS))
    labels = vectors.groupBy("label").agg(F.count(F.lit(1)).alias("size"))
    blocks = labels.select(F.col("label").alias("in_label"), F.ceil(F.col("size") / BLOCK_ROWS).alias("blocks"))
    spread = vectors.join(blocks, F.col("label") == F.col("in_label")).select(
        "in_label", F.pmod(F.xxhash64("id"), F.col("blocks")).alias("block"), "id", "v"
    )
    meets = F.col("label") == F.col("in_label") if same_label else F.col("label") != F.col("in_label")
    wanted = (
        asked.join(blocks, meets)
        .withColumn("block", F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)))
        .select("in_label", "block", F.pmod(F.xxhash64("id"), F.lit(anchors).cast("long")).alias("part"), "id", "v", "windows")
    )
    # New names for all columns, or Spark can't tell the two sides apart. The keys' types must
    # agree, or equal keys go to different tasks.
    every_part = F.explode(F.sequence(F.lit(0).cast("long"), F.lit(anchors - 1).cast("long"))).alias("of_part")
    copied = spread.select(F.col("in_label").alias("of_label"), F.col("block").alias("of_block"), every_part, F.col("id").alias("of_id"), F.col("v").alias("of_v"))

    def search(anchors: pa.Table, found: pa.Table) -> pa.Table:
        names = ["id", "window", "found", "score"]
        out = [np.zeros((4, 0), np.int64)]
        if len(anchors) and len(found):
            lists = SortedLists(found.column("of_id").to_numpy(), _matrix(found.column("of_v")))
            for own, v, windows in zip(anchors.column("id").to_pylist(), _matrix(anchors.column("v")), anchors.column("windows").to_pylist()):
                limits = np.array([(w["low"], w["high"]) for w in windows], np.int64)
                for window, (places, scores) in zip(windows, lists.best_in_windows(v, own, limits, k)):
                    out.append(np.stack([np.full(len(places), own), np.full(len(places), window["name"]), lists.ids[places], scores]))
        return pa.table([pa.array(c) for c in np.concatenate(out, axis=1)], names)

    found = wanted.groupBy("in_label", "block", "part").cogroup(copied.groupBy("of_label", "of_block", "of_part"))
    best = Window.partitionBy("id", "window").orderBy(F.desc("score"), "found")
    found = found.applyInArrow(search, "id long, window long, found long, score long")
    return found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)


def hard_negatives(
    vectors: DataFrame,
    is_anchor: Column,
    positives: int = 5,
    negatives: int = 5,
    low: int = 80,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
    label_col: str = "label",
) -> DataFrame:
    """Return the best ``negatives`` of each anchor and positive that reach ``low`` per cent of its score.

    ``is_anchor`` is a condition on ``id_col``. A positive with a negative score has an empty window.
    """
    storage_root(vectors.sparkSession)
    rows = labelled_vectors(vectors, id_col, vector_col, label_col).checkpoint()
    anchors = rows.withColumnRenamed("id", id_col).where(is_anchor).withColumnRenamed(id_col, "id")
    window = lambda name, least, most: F.struct(name.alias("name"), least.alias("low"), most.alias("high"))
    whole = window(F.lit(0).cast("long"), F.lit(int(NO_SCORE)).cast("long"), F.lit(int(np.iinfo(np.int64).max)).cast("long"))
    nearest = search_windows(anchors.withColumn("windows", F.array(whole)), rows, positives, same_label=True).checkpoint()
    # The smallest whole score that is at least low per cent of the positive's.
    least = F.ceil(F.col("score").cast("decimal(38,0)") * low / 100).cast("long")
    open_windows = (
        nearest.where("score >= 0")
        .groupBy(F.col("id").alias("anchor_id"))
        .agg(F.collect_list(window(F.col("found"), least, F.col("score"))).alias("windows"))
    )
    asked = anchors.join(open_windows, F.col("id") == F.col("anchor_id")).select("id", "label", "v", "windows")
    mined = search_windows(asked, rows, negatives, same_label=False)
    scores = nearest.select(F.col("id").alias("anchor_id"), F.col("found").alias("positive_id"), F.col("score").alias("positive_score"))
    matches = (F.col("id") == F.col("anchor_id")) & (F.col("window") == F.col("positive_id"))
    return mined.join(scores, matches).select(
        "anchor_id", "positive_id", "rank", F.col("found").alias("negative_id"), "positive_score", F.col("score").alias("negative_score")
    )
