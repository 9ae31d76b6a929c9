"""Group texts whose sets of word shingles are nearly equal.

Texts with equal sets form a class, and one of each class goes on. A sketch of its set has
a fixed number of coordinates that rounds of hashed placement fill: each round puts every
shingle into a random coordinate, and after as many rounds as there are coordinates each
further round fills one of them for certain. Bands of coordinates give buckets in which a
pair of the wanted similarity meets but for ``MISS_RATE``.

A bucket can be huge, so its pairs are never listed: its most central set, the hub, is
compared with every member, and the links found join most of a group at once. What remains
are similar sets that no hub joins. They share one of their rarest shingles, so sets with a
bucket in common with another are dealt to those, and only pairs that aren't connected yet
are compared. Links are confirmed on full sets.

Null or blank texts have empty sets and link with nothing. Rows without an id are kept and
belong to no group. Repeated rows fall into one class.
"""

from __future__ import annotations

import math
import uuid
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablelens.llm.batches import small_batches
from tablelens.llm.shingles import U, mix, shingle_hashes, word_hashes
from tablelens.sources.storage import remove_folder, storage_root

MISS_RATE = 1e-6
BAND_ROWS = 5
# Hashed counters that tell frequent shingles from rare ones; they order work, no more.
COUNTERS = 1 << 18
FREQUENT = 200
CLASS_RATIO = 1.02


def band_count(percent: int, rows: int = BAND_ROWS) -> int:
    """Bands of ``rows`` coordinates that miss a pair at ``percent`` at most at MISS_RATE."""
    return math.ceil(math.log(MISS_RATE) / math.log(1 - (percent / 100) ** rows))


def sketch(shingles: np.ndarray, size: int) -> np.ndarray:
    """Fill ``size`` coordinates, each with its earliest round and least hash.

    For n distinct shingles about size * log(size) / n rounds are enough; later rounds can't
    change a filled coordinate.
    """
    filled = np.full(size, np.iinfo(np.uint64).max, np.uint64)
    done, at_once = 0, max(1, math.ceil(size * (math.log(size) + 3) / len(shingles)))
    while done < 2 * size and filled.max() == np.iinfo(np.uint64).max:
        rounds = np.arange(done, min(done + at_once, 2 * size), dtype=np.uint64)[:, None]
        value = mix(shingles[None, :] + (rounds + U(1)) * U(0xD6E8FEB86659FD93))
        place = np.where(rounds < size, (value >> U(40)) % U(size), rounds % U(size))
        key = (rounds << U(48)) | (value & U((1 << 48) - 1))
        np.minimum.at(filled, place.ravel().astype(np.int64), key.ravel())
        done += at_once
    return filled


def _set_key(shingles: np.ndarray) -> bytes:
    """16 bytes that stand for a set of shingle hashes."""
    a, b = mix(shingles + U(1)), mix(shingles ^ U(0xA5A5A5A5A5A5A5A5))
    return np.array([a.sum() + U(len(a)), b.sum()], np.uint64).tobytes()


def sketch_texts(docs: DataFrame, id_col: str, text_col: str, bands: int, width: int) -> DataFrame:
    """Return ``id, mark, n, key, bands``: a hash of the text, the set's size, its key and a hash per band."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = np.arange(bands, dtype=np.uint64)
        for batch in small_batches(batches):
            sizes, keys, found = [], [], []
            for words in word_hashes(batch.column("text").to_pylist()):
                shingles = np.unique(shingle_hashes(words, width))
                sizes.append(len(shingles))
                keys.append(_set_key(shingles) if len(shingles) else None)
                if len(shingles):
                    rows = sketch(shingles, bands * BAND_ROWS).reshape(bands, BAND_ROWS)
                    total = names.copy()
                    for k in range(BAND_ROWS):
                        total = mix(total + rows[:, k])
                    found.append(total.view(np.int64))
            ends = np.concatenate([[0], np.cumsum([bands * (k is not None) for k in keys])])
            flat = np.concatenate(found) if found else np.zeros(0, np.int64)
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column("id"),
                    batch.column("mark"),
                    pa.array(sizes, pa.int64()),
                    pa.array(keys, pa.binary()),
                    pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(flat)),
                ],
                ["id", "mark", "n", "key", "bands"],
            )

    texts = docs.select(F.col(id_col).alias("id"), F.xxhash64(text_col).alias("mark"), F.col(text_col).alias("text"))
    kind = texts.schema["id"].dataType.simpleString()
    return texts.mapInArrow(run, f"id {kind}, mark long, n long, key binary, bands array<long>")


def shingle_sets(docs: DataFrame, wanted: DataFrame, id_col: str, text_col: str, width: int) -> DataFrame:
    """Return ``key, shingles`` (sorted) for the texts of the ids in ``wanted``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches):
            sets = [np.unique(shingle_hashes(w, width)) for w in word_hashes(batch.column("text").to_pylist())]
            sets = [s for s in sets if len(s)]
            yield pa.RecordBatch.from_arrays(
                [
                    pa.array([_set_key(s) for s in sets], pa.binary()),
                    pa.array([s.tobytes() for s in sets], pa.binary()),
                ],
                ["key", "shingles"],
            )

    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    chosen = texts.join(wanted, "id", "left_semi").select("text")
    return chosen.mapInArrow(run, "key binary, shingles binary").dropDuplicates(["key"])


def shingle_counts(sets: DataFrame) -> np.ndarray:
    """Count shingles in ``COUNTERS`` hashed counters; the driver gets one number for each."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(COUNTERS, np.int64)
        for batch in small_batches(batches):
            own = np.frombuffer(b"".join(batch.column("shingles").to_pylist()), np.uint64)
            total += np.bincount(_counter(own), minlength=COUNTERS)
        used = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(total[used])], ["at", "n"])

    counted = sets.select("shingles").mapInArrow(run, "at long, n long").groupBy("at").agg(F.sum("n").alias("n"))
    found, rows = np.zeros(COUNTERS, np.int64), counted.toPandas()
    found[rows["at"].to_numpy(np.int64)] = rows["n"]
    return found


def _counter(shingles: np.ndarray) -> np.ndarray:
    return (shingles % U(COUNTERS)).astype(np.int64)


def centrality(sets: DataFrame, counts: np.ndarray) -> DataFrame:
    """Return ``key, central``: high for sets of shingles that many others have too."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        weight = np.log1p(counts)
        for batch in small_batches(batches):
            sets = (np.frombuffer(s, np.uint64) for s in batch.column("shingles").to_pylist())
            central = [float(weight[_counter(s)].mean()) for s in sets]
            yield pa.RecordBatch.from_arrays([batch.column("key"), pa.array(central, pa.float64())], ["key", "central"])

    return sets.mapInArrow(run, "key binary, central double")


def confirm(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Keep the pairs ``a, b`` whose full sets reach ``percent``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches):
            linked = []
            for own, other in zip(batch.column("own").to_pylist(), batch.column("other").to_pylist()):
                own, other = np.frombuffer(own, np.uint64), np.frombuffer(other, np.uint64)
                at = np.minimum(np.searchsorted(other, own), len(other) - 1)
                shared = int((other[at] == own).sum())
                linked.append(100 * shared >= percent * (len(own) + len(other) - shared))
            yield pa.RecordBatch.from_arrays([batch.column("a"), batch.column("b")], ["a", "b"]).filter(pa.array(linked, pa.bool_()))

    joined = pairs.join(sets.select(F.col("key").alias("b"), F.col("shingles").alias("own")), "b").join(
        sets.select(F.col("key").alias("a"), F.col("shingles").alias("other")), "a"
    )
    return joined.select("a", "b", "own", "other").mapInArrow(run, "a binary, b binary")


def rare_shingles(sets: DataFrame, counts: np.ndarray, percent: int) -> DataFrame:
    """Deal each set to its rarest shingles, where it meets every set that is similar.

    Returns ``node, label, n, shingle, at, frequent``; ``at`` is the shingle's place from the
    rarest on. Of two similar sets' common shingles, the first one stands so early in both
    that the rest could still hold the needed intersection.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches):
            rows, parts, sizes = [], [], []
            for number, own in enumerate(batch.column("shingles").to_pylist()):
                own = np.frombuffer(own, np.uint64)
                n, count = len(own), counts[_counter(own)]
                order = np.lexsort((own, count))[: n - -(-percent * n // 100) + 1]
                rows.append(np.full(len(order), number))
                sizes.append(np.full(len(order), n))
                parts.append((own[order].view(np.int64), np.arange(len(order)), count[order] > FREQUENT))
            if not rows:
                continue
            row = pa.array(np.concatenate(rows))
            shingle, at, frequent = (pa.array(np.concatenate(column)) for column in zip(*parts))
            yield pa.RecordBatch.from_arrays(
                [batch.column("node").take(row), batch.column("label").take(row), pa.array(np.concatenate(sizes)), shingle, at, frequent],
                ["node", "label", "n", "shingle", "at", "frequent"],
            )

    return sets.mapInArrow(run, "node long, label long, n long, shingle long, at long, frequent boolean")


def list_by_size(dealt: DataFrame, percent: int) -> DataFrame:
    """Say where the sets of a shingle look for each other: add ``class`` and ``larger``.

    The smaller of two sets is listed under its few earliest shingles, and the larger one looks
    there. For frequent shingles the lists are kept by the smaller set's size, which tells how
    early the shingle must stand. A set is in several lists, so this comes after all shingles
    have gone that can't link anything.
    """
    size_class = lambda n: F.floor(F.log(n) / math.log(CLASS_RATIO) + 1e-9)
    needed = lambda n, other: F.expr(f"({percent} * ({n} + {other}) + {99 + percent}) div {100 + percent}")
    smallest = F.expr(f"({percent} * n + 99) div 100")
    own = F.when(F.col("frequent"), size_class(F.col("n"))).otherwise(F.lit(-1).cast("long"))
    smaller = dealt.where(F.col("at") <= F.col("n") - needed("n", "n")).withColumns({"class": own, "larger": F.lit(False)})
    reached = F.when(F.col("frequent"), F.sequence(size_class(smallest), size_class(F.col("n")))).otherwise(F.array(F.lit(-1).cast("long")))
    larger = dealt.withColumn("class", F.explode(reached)).withColumn("least", F.greatest(F.floor(F.pow(F.lit(CLASS_RATIO), F.col("class"))), F.lit(1)))
    larger = larger.where(~F.col("frequent") | (F.col("at") <= F.col("n") - needed("n", "least")))
    return smaller.unionByName(larger.drop("least").withColumn("larger", F.lit(True)))


def _in_several_groups(dealt: DataFrame, by: list[str]) -> DataFrame:
    """Keep the rows of ``by`` whose sets aren't all connected already."""
    mixed = dealt.groupBy(*by).agg(F.min("label").alias("low"), F.max("label").alias("high")).where("low != high")
    return dealt.join(mixed.select(*by), by, "left_semi")


def open_pairs(dealt: DataFrame, percent: int) -> DataFrame:
    """Return the nodes ``a, b`` of ``rare_shingles`` that may be similar and aren't connected."""
    by = ["shingle", "class"]
    dealt = _in_several_groups(list_by_size(_in_several_groups(dealt, ["shingle"]), percent), by)
    a = dealt.where(~F.col("larger")).select(*by, *(F.col(c).alias(f"{c}_a") for c in ("node", "label", "n", "at")))
    b = dealt.where("larger").select(*by, *(F.col(c).alias(f"{c}_b") for c in ("node", "label", "n", "at")))
    needed = F.expr(f"({percent} * (n_a + n_b) + {99 + percent}) div {100 + percent}")
    joined = a.join(b, by).where(
        (F.col("label_a") != F.col("label_b"))
        & ((F.col("n_a") < F.col("n_b")) | (F.col("n_a") == F.col("n_b")) & (F.col("node_a") < F.col("node_b")))
        & (100 * F.col("n_a") >= percent * F.col("n_b"))
        & (F.col("at_a") <= F.col("n_a") - needed)
        & (F.col("at_b") <= F.col("n_b") - needed)
    )
    return joined.select(F.col("node_a").alias("a"), F.col("node_b").alias("b")).distinct()


def find_groups(nodes: DataFrame, docs: DataFrame, id_col: str, text_col: str, percent: int, width: int) -> list[DataFrame]:
    """Return tables ``key, label`` that lead from classes to groups of similar ones, one after another.

    ``nodes`` has ``key, id, bands``, one row per class.
    """
    # Ids are shorter than keys; a band's hash holds its number, so bands don't mix.
    placed = nodes.select("id", F.explode("bands").alias("bucket"))
    shared = placed.groupBy("bucket").agg(F.count(F.lit(1)).alias("size")).where("size > 1").drop("size")
    placed = placed.join(shared, "bucket").checkpoint()
    wanted = placed.select("id").distinct()
    sets = shingle_sets(docs, wanted, id_col, text_col, width).withColumn("node", F.monotonically_increasing_id()).checkpoint()
    counts = shingle_counts(sets)
    placed = placed.join(nodes.select("id", "key"), "id").join(centrality(sets, counts), "key")
    hubs = placed.groupBy("bucket").agg(F.max(F.struct("central", "key")).alias("hub"))
    pairs = placed.join(hubs, "bucket").select(F.col("hub.key").alias("a"), F.col("key").alias("b"))
    links = confirm(pairs.where("a != b").distinct(), sets, percent).checkpoint()
    labels = connect(links).withColumnRenamed("node", "key")
    # Sets and labels go by numbers here, as each is listed under many shingles.
    labelled = sets.join(labels, "key", "left").withColumn("label", F.xxhash64(F.coalesce("label", "key")))
    # A columnar table takes a fraction of a checkpoint's space. It is read for the last time below.
    spark = docs.sparkSession
    path = f"{storage_root(spark)}/shingles-{uuid.uuid4().hex}"
    rare_shingles(labelled, counts, percent).write.parquet(path)
    pairs = open_pairs(spark.read.parquet(path), percent)
    for end in ("a", "b"):
        named = sets.select(F.col("node").alias(end), F.col("key").alias(f"key_{end}"))
        pairs = pairs.join(named, end)
    pairs = pairs.select(F.col("key_a").alias("a"), F.col("key_b").alias("b"))
    further = confirm(pairs, sets, percent).checkpoint()
    remove_folder(spark, path)
    if further.isEmpty():
        return [labels]
    # Few links are left by now, so they join whole groups instead of going through all links again.
    groups = labels.select(F.col("key").alias("member"), F.col("label").alias("group"))
    for end in ("a", "b"):
        further = further.join(groups, F.col(end) == F.col("member"), "left").withColumn(end, F.coalesce("group", end)).drop("member", "group")
    return [labels, connect(further).withColumnRenamed("node", "key")]


def connect(links: DataFrame) -> DataFrame:
    """Label each linked node with the least node it can reach: ``node, label``.

    Alternates two steps that hang a node's neighbours on its least neighbour, first the
    larger ones and then the others, until nothing moves.
    """
    edges = links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a != b").distinct().checkpoint()
    summary = lambda df: df.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("a", "b"))).first()
    before = summary(edges)
    while True:
        both = edges.select(F.inline(F.array(F.struct("a", "b"), F.struct(F.col("b").alias("a"), F.col("a").alias("b")))))
        least = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("m"))
        larger = both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()
        down = larger.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a != b")
        least = down.groupBy("a").agg(F.min("b").alias("m"))
        # The least neighbour's own link stays; the other neighbours are hung on it.
        hung = F.when(F.col("b") == F.col("m"), F.col("a")).otherwise(F.col("b"))
        moved = down.join(least, "a").select(hung.alias("a"), F.col("m").alias("b")).distinct().checkpoint()
        after = summary(moved)
        if after == before:
            return moved.groupBy("a").agg(F.min("b").alias("label")).withColumnRenamed("a", "node")
        edges, before = moved, after


def classify(docs: DataFrame, id_col: str, text_col: str, percent: int, width: int) -> DataFrame:
    """Return ``id, mark, n, key, component_id, main`` for each document.

    ``mark`` is a hash of the text, and ``main`` tells whether the document has the one set of its
    group that stays: the smallest id's, and of several with that id the one with the least key.
    """
    storage_root(docs.sparkSession)
    rows = sketch_texts(docs, id_col, text_col, band_count(percent), width).checkpoint()
    # Band hashes are the larger part of a row, so they aren't stored again with the classes.
    nodes = (
        rows.where("key IS NOT NULL AND id IS NOT NULL").groupBy("key").agg(F.min("id").alias("id"), F.any_value("bands").alias("bands"))
    )
    labelled = nodes.select("key", "id", F.col("key").alias("label"))
    for step in find_groups(nodes, docs, id_col, text_col, percent, width):
        step = step.select(F.col("key").alias("from"), F.col("label").alias("to"))
        labelled = labelled.join(step, F.col("label") == F.col("from"), "left").select("key", "id", F.coalesce("to", "label").alias("label"))
    least = labelled.groupBy("label").agg(F.min(F.struct("id", "key")).alias("first"))
    classes = labelled.join(least, "label").select("key", "first")
    return rows.drop("bands").join(classes, "key", "left").select(
        "id", "mark", "n", "key",
        F.when(F.col("id").isNotNull(), F.coalesce("first.id", "id")).alias("component_id"),
        F.coalesce((F.col("id") == F.col("first.id")) & (F.col("key") == F.col("first.key")), F.lit(True)).alias("main"),
    )


def group_near_duplicates(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", percent: int = 80, width: int = 5
) -> DataFrame:
    """Return ``id, n_shingles, component_id, kept`` for each document.

    Documents are linked when their shingle sets' intersection is at least ``percent`` per
    cent of their union. ``component_id`` is the smallest id that links reach.
    """
    return classify(docs, id_col, text_col, percent, width).select(
        F.col("id").alias(id_col),
        F.col("n").alias("n_shingles"),
        "component_id",
        F.coalesce(F.col("id") == F.col("component_id"), F.lit(True)).alias("kept"),
    )


def drop_near_duplicates(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", percent: int = 80, width: int = 5
) -> DataFrame:
    """Keep one document of each group, that with the smallest id; rows without an id stay.

    Rows are told apart by id and text, so different texts that share an id each have their own
    fate. Of rows with equal id and text one stays.
    """
    found = classify(docs, id_col, text_col, percent, width)
    dropped = found.where("id IS NOT NULL AND NOT main").select("id", "mark").distinct()
    # Rows without an id are told apart by a number.
    own = F.when(F.col(id_col).isNull(), F.monotonically_increasing_id())
    rows = docs.select(F.struct("*").alias("row"), F.col(id_col).alias("id"), F.xxhash64(text_col).alias("mark"), own.alias("own"))
    return rows.join(dropped, ["id", "mark"], "left_anti").dropDuplicates(["id", "mark", "own"]).select("row.*")
