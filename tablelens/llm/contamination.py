"""Find benchmark items that leaked into texts.

For each length that an item has, windows of that many words slide over a text. A window's
fingerprint is a 64-bit SimHash of its word shingles, weighted by how few items have them.
Items of that length whose fingerprints differ in at most ``RADIUS`` bits are candidates. They
are looked up by blocks of bits: if each block differed by more than its share of the radius, the
whole would lie outside, so every item within the radius is met in some block. At a similarity of
0.8 fewer than one pair in a thousand differs in more bits. Candidates are then verified by the
exact weighted similarity of their shingles, in which those that the item lacks count in full.

A window can't reach the wanted similarity unless that share of its shingles is known from
some item, so only such windows get a fingerprint. Null texts, blank texts and items without words match nothing. A repeated item
is found under each of its ids, a repeated document under each of its rows.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tablelens.llm.batches import small_batches
from tablelens.llm.shingles import U, mix, shingle_hashes, word_hashes
from tablelens.sources.storage import storage_root

RADIUS = 21
BITS = 64
BLOCKS = 8
# Items searched for in one pass over the texts; a larger benchmark takes several passes.
ITEMS_AT_ONCE = 20_000
# Windows fingerprinted at a time within a task.
WINDOWS_AT_ONCE = 4096
# Pairs of fingerprints that blocks may bring up at a time.
PAIRS_AT_ONCE = 1 << 20


def _block_masks(radius: int = RADIUS) -> tuple[np.ndarray, np.ndarray]:
    """Block numbers and the differences each may show; the blocks' limits plus one sum to ``radius`` + 1."""
    least, more = divmod(radius + 1, BLOCKS)
    bits = np.bitwise_count(np.arange(256))
    return np.nonzero(bits < least + (np.arange(BLOCKS)[:, None] < more))


MASK_BLOCKS, MASKS = _block_masks()


@dataclass
class ItemIndex:
    """Items of one length in words, with their fingerprints.

    ``blocks`` has the items in order of each block's value, and where each value of each block starts.
    """

    length: int
    width: int
    ids: np.ndarray
    shingles: list[np.ndarray]
    prints: np.ndarray
    blocks: tuple[np.ndarray, np.ndarray]


@dataclass
class Benchmark:
    """The item indexes, and each shingle's weight in ascending order of shingle."""

    by_length: list[ItemIndex]
    shingles: np.ndarray
    weights: np.ndarray
    default: float


def _words(texts: list[str | None]) -> Iterator[np.ndarray]:
    """Word hashes without regard to case in any alphabet."""
    return word_hashes([text and text.lower() for text in texts])


def _signs(shingles: np.ndarray) -> np.ndarray:
    bits = mix(shingles + U(7))[:, None] >> np.arange(BITS, dtype=np.uint64) & U(1)
    return bits.astype(np.float32) * 2 - 1


def _pack(sums: np.ndarray) -> np.ndarray:
    return ((sums > 0).astype(np.uint64) << np.arange(BITS, dtype=np.uint64)).sum(axis=1, dtype=np.uint64)


def _weights(benchmark: Benchmark, shingles: np.ndarray) -> np.ndarray:
    at = np.minimum(np.searchsorted(benchmark.shingles, shingles), len(benchmark.shingles) - 1)
    return np.where(benchmark.shingles[at] == shingles, benchmark.weights[at], benchmark.default)


def _bytes(prints: np.ndarray) -> np.ndarray:
    """The blocks of each fingerprint, one a column."""
    return prints.view(np.uint8).reshape(-1, BLOCKS).astype(np.int64)


def _sort_blocks(prints: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    values = (_bytes(prints) + 256 * np.arange(BLOCKS)).ravel()
    order = np.argsort(values, kind="stable")
    return order // BLOCKS, np.searchsorted(values[order], np.arange(256 * BLOCKS + 1))


def shared_shingles(items: DataFrame, width: int = 5) -> DataFrame:
    """Return ``part, shingle, n`` for shingles of several items: ``n`` items of all parts have it."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches):
            sets = [np.unique(shingle_hashes(w, width)) for w in _words(batch.column("text").to_pylist())]
            flat = np.concatenate([np.zeros(0, np.uint64), *sets]).view(np.int64)
            part = np.repeat(batch.column("part").to_numpy(zero_copy_only=False), [len(s) for s in sets])
            yield pa.RecordBatch.from_arrays([pa.array(part, pa.int64()), pa.array(flat)], ["part", "shingle"])

    dealt = items.select("part", "text").mapInArrow(run, "part long, shingle long")
    counted = dealt.groupBy("shingle", "part").agg(F.count(F.lit(1)).alias("n"))
    return counted.withColumn("n", F.sum("n").over(Window.partitionBy("shingle"))).where("n > 1")


def index_items(
    items: list[tuple[int, str | None]], width: int = 5, total: int | None = None, shared: dict[str, np.ndarray] | None = None
) -> Benchmark | None:
    """Index items by length; None when no item has words.

    When they are part of a larger benchmark, ``total`` is its number of items with words and
    ``shared`` has their ``shingle`` and ``n`` from ``shared_shingles``, so weights don't depend on the part.
    """
    by_length: dict[int, list[tuple[int, np.ndarray]]] = {}
    for (item, _), words in zip(items, _words([text for _, text in items])):
        if len(words):
            by_length.setdefault(len(words), []).append((item, shingle_hashes(words, width)))
    if not by_length:
        return None
    sets = [np.unique(s) for group in by_length.values() for _, s in group]
    shingles, n = np.unique(np.concatenate(sets), return_counts=True)
    total = total or len(sets)
    if shared is not None:
        n = np.ones(len(shingles))
        n[np.searchsorted(shingles, shared["shingle"].astype(np.int64).view(np.uint64))] = shared["n"]
    benchmark = Benchmark([], shingles, np.log(1 + total / n).astype(np.float32), float(np.log(1 + total)))
    for length, group in sorted(by_length.items()):
        prints = np.concatenate([_pack((_signs(s) * _weights(benchmark, s)[:, None]).sum(axis=0)[None]) for _, s in group])
        names, shingle_lists = np.array([i for i, _ in group]), [s for _, s in group]
        benchmark.by_length.append(ItemIndex(length, min(width, length), names, shingle_lists, prints, _sort_blocks(prints)))
    return benchmark


def _similarity(benchmark: Benchmark, a: np.ndarray, b: np.ndarray) -> float:
    """Weighted Jaccard similarity of a window's and an item's bags of shingles."""
    (a, n_a), (b, n_b) = (np.unique(x, return_counts=True) for x in (a, b))
    shared, at_a, at_b = np.intersect1d(a, b, assume_unique=True, return_indices=True)
    weights = np.full(len(a), benchmark.default)
    weights[at_a] = _weights(benchmark, shared)
    both = (weights[at_a] * np.minimum(n_a[at_a], n_b[at_b])).sum()
    return float(both / ((weights * n_a).sum() + (_weights(benchmark, b) * n_b).sum() - both))


def _near(index: ItemIndex, prints: np.ndarray) -> Iterator[tuple[int, int]]:
    """Window and item numbers of all fingerprints within the radius."""
    n, (order, starts) = len(index.prints), index.blocks
    step = max(1, PAIRS_AT_ONCE // n)
    for first in range(0, len(prints), step):
        some = prints[first : first + step]
        values = (_bytes(some)[:, MASK_BLOCKS] ^ MASKS) + 256 * MASK_BLOCKS
        start, size = starts[values], starts[values + 1] - starts[values]
        window = np.repeat(np.arange(len(some)), size.sum(axis=1))
        start, size = start.ravel(), size.ravel()
        place = np.arange(len(window)) + np.repeat(start - np.cumsum(size) + size, size)
        windows, items = np.divmod(np.unique(window * n + order[place]), n)
        near = np.bitwise_count(some[windows] ^ index.prints[items]) <= RADIUS
        yield from zip((windows[near] + first).tolist(), items[near].tolist())


def find_items(benchmark: Benchmark, words: np.ndarray, least: float, width: int = 5) -> list[tuple[int, int, int, float]]:
    """Return the best ``(item, first word, end, similarity)`` of each item found in a text."""
    best: dict[int, tuple[int, int, int, float]] = {}
    hashed = {w: shingle_hashes(words, w) for w in {i.width for i in benchmark.by_length} if len(words) >= w}
    known = {}
    for w, shingles in hashed.items():
        at = np.minimum(np.searchsorted(benchmark.shingles, shingles), len(benchmark.shingles) - 1)
        known[w] = np.flatnonzero(benchmark.shingles[at] == shingles)
    if not any(len(hits) for hits in known.values()):
        return []
    for index in benchmark.by_length:
        hits = known.get(index.width, ())
        # A text a little shorter than an item is one window.
        span = min(index.length, len(words)) - index.width + 1
        if not len(hits) or span < 1:
            continue
        shingles = hashed[index.width]
        # Known shingles weigh less than others, so their number bounds the similarity.
        enough = max(1, int(np.ceil(least * span - 1e-9)))
        if len(hits) < enough:
            continue
        tight = np.flatnonzero(hits[enough - 1 :] - hits[: len(hits) - enough + 1] < span)
        starts = np.unique((hits[tight][:, None] - np.arange(span - enough + 1)).ravel())
        starts = starts[(starts >= 0) & (starts + span <= len(shingles))]
        if not len(starts):
            continue
        for part in np.array_split(starts, -(-len(starts) // WINDOWS_AT_ONCE)):
            inside = np.unique((part[:, None] + np.arange(span)).ravel())
            signed = _signs(shingles[inside]) * _weights(benchmark, shingles[inside])[:, None]
            sums = np.concatenate([np.zeros((1, BITS)), np.cumsum(signed, axis=0, dtype=np.float64)])
            first = np.searchsorted(inside, part)
            for window, item in _near(index, _pack(sums[first + span] - sums[first])):
                start = int(part[window])
                score = _similarity(benchmark, shingles[start : start + span], index.shingles[item])
                name = int(index.ids[item])
                if score >= least and (name not in best or score > best[name][3]):
                    best[name] = (name, start, start + span + index.width - 1, score)
    return sorted(best.values())


def find_contamination(
    docs: DataFrame,
    items: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    item_col: str = "item_id",
    item_text_col: str = "text",
    least: float = 0.8,
) -> DataFrame:
    """Append ``leaks``: the benchmark items in each text, with their words and similarity."""
    storage_root(docs.sparkSession)
    listed = items.select(F.col(item_col).cast("long").alias("id"), F.col(item_text_col).alias("text"))
    listed = listed.where(F.col("id").isNotNull() & F.col("text").rlike(r"[^\x20\x09-\x0D]"))
    size = listed.count()
    passes = max(1, -(-size // ITEMS_AT_ONCE))
    listed = listed.withColumn("part", F.pmod(F.xxhash64("id", "text"), F.lit(passes)))
    shared = shared_shingles(listed).checkpoint()
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    kind = texts.schema["id"].dataType.simpleString()
    found = None
    for number in range(passes):
        own = [(r["id"], r["text"]) for r in listed.where(F.col("part") == number).collect()]
        counts = shared.where(F.col("part") == number).select("shingle", "n").toPandas()
        benchmark = index_items(own, total=size, shared={c: counts[c].to_numpy() for c in counts})

        def run(batches: Iterator[pa.RecordBatch], benchmark: Benchmark | None = benchmark) -> Iterator[pa.RecordBatch]:
            for batch in small_batches(batches):
                rows = []
                if benchmark:
                    for name, words in zip(batch.column("id").to_pylist(), _words(batch.column("text").to_pylist())):
                        rows += [(name, *leak) for leak in find_items(benchmark, words, least)]
                columns = list(zip(*rows)) if rows else [[]] * 5
                types = (batch.schema.field("id").type, pa.int64(), pa.int64(), pa.int64(), pa.float64())
                yield pa.RecordBatch.from_arrays(
                    [pa.array(c, t) for c, t in zip(columns, types)], ["id", "item", "first_word", "end_word", "similarity"]
                )

        one = texts.mapInArrow(run, f"id {kind}, item long, first_word long, end_word long, similarity double")
        found = one if found is None else found.union(one)
    return found.withColumnsRenamed({"id": id_col, "item": item_col})


def drop_contaminated(docs: DataFrame, items: DataFrame, id_col: str = "doc_id", **options) -> DataFrame:
    """Return the documents in which no benchmark item is found; rows without an id stay."""
    leaked = find_contamination(docs, items, id_col, **options).select(id_col).distinct()
    return docs.join(leaked, id_col, "left_anti").select(*docs.columns)
