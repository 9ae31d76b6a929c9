"""Pack tokenised documents into as few training sequences of a fixed length as possible.

Each document's token ids, closed by an end id, are cut into pieces only where they are longer
than a sequence. What a sequence can hold depends on lengths alone, so the driver plans with
the histogram of piece lengths, which has at most ``capacity`` entries for any corpus:

1. Long pieces are put into classes of similar length. A linear program chooses how often to
   use each configuration, a set of classes that fits one sequence. Multiplicative weights
   solve it: classes covered least weigh most, and a knapsack by dynamic programming prices
   the next configuration.
2. Counts of configurations are rounded down and filled with real pieces, the fullest first. Of
   several shares of the solution, the one that leads to the fewest sequences is kept.
3. The pieces left over and the short ones go where they fit best, longest first.

The plan lists runs of equal pieces, and every piece finds its place by its number among those
of its length. Pieces are numbered within tasks and never meet in one place.

Null texts count as empty: they give one piece that holds the end id alone. Repeated documents
and documents without an id are packed like all others. An empty table gives an empty table.
"""

from __future__ import annotations

import os
from array import array
from collections import defaultdict
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, IntegerType, LongType, StructType
from tokenizers import Tokenizer

from tablelens.llm.batches import small_batches
from tablelens.sources.storage import storage_root

CAPACITY = 4096
END_ID = 1
# Pieces above capacity / MOST_PER_CONFIGURATION take part in the linear program.
MOST_PER_CONFIGURATION = 10
CLASSES = 32
STEP = 0.25
# How much of the linear program's solution to keep, fullest sequences first; the best plan counts.
SHARES = (1.0, 0.9, 0.75, 0.5, 0.25, 0.1, 0.0)
# Words that a worker remembers before it starts afresh; bounds its memory only.
REMEMBERED_WORDS = 1_000_000
# Bits for the number of a piece among those of its length.
NUMBER_BITS = 48


class WordEncoder:
    """Encodes texts word by word, remembering the ids of words as packed 32-bit integers.

    The vocabulary ignores case and white space, and no token crosses from a letter to a
    punctuation mark, so texts in lower case with a space put there have the same ids. An
    apostrophe is left in place, because English endings such as 's are tokens' borders too.
    """

    def __init__(self, path: str):
        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.encode_special_tokens = True  # their names in a text are plain text
        self.known: dict[str, bytes] = {}

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Token ids of all texts end to end, and where each text's ids begin and end."""
        plain = pc.replace_substring(pc.fill_null(texts, "").cast(pa.large_string()), "\n", " ")
        # A mark may join a capital otherwise than the small letter.
        plain = pc.if_else(pc.match_substring_regex(plain, r"\p{M}"), plain, pc.ascii_lower(plain))
        plain = pc.replace_substring_regex(plain, r"([a-zß-öø-ÿ])([!-&(-/:-@])", r"\1 \2")
        words = pc.split_pattern(plain, " ")
        distinct = words.flatten().dictionary_encode()
        names = distinct.dictionary.to_numpy(zero_copy_only=False).tolist()
        if len(self.known) > REMEMBERED_WORDS:
            self.known.clear()
        new = [w for w in names if w not in self.known]
        for word, found in zip(new, self.tokenizer.encode_batch_fast(new, add_special_tokens=False)):
            self.known[word] = array("I", found.ids).tobytes()
        packed = [self.known[w] for w in names]
        table = np.frombuffer(b"".join(packed), np.uint32)
        sizes = np.array([len(ids) // 4 for ids in packed], np.int64)
        first = np.cumsum(sizes) - sizes
        used = distinct.indices.to_numpy()
        ends = np.concatenate([[0], np.cumsum(sizes[used])])
        at = np.repeat(first[used] - ends[:-1], sizes[used]) + np.arange(ends[-1])
        cuts = words.offsets.to_numpy()
        return table[at], ends[cuts - cuts[0]]


@lru_cache(maxsize=2)
def _encoder(path: str) -> WordEncoder:
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    return WordEncoder(path)


def encode_pieces(
    docs: DataFrame, tokenizer_file: str, capacity: int = CAPACITY, end_id: int = END_ID, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Return ``id_col, piece, start, length, ids``: ids are unsigned 32-bit little-endian integers."""
    schema = StructType([docs.schema[id_col]]).add("piece", IntegerType()).add("start", LongType())
    schema = schema.add("length", LongType()).add("ids", BinaryType())

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _encoder(tokenizer_file)
        for batch in small_batches(batches):
            ids, cuts = encoder.encode(batch.column(1))
            ids = np.insert(ids, cuts[1:], end_id).astype("<u4")
            cuts = cuts + np.arange(len(cuts))
            pieces = -(-np.diff(cuts) // capacity)
            row = np.repeat(np.arange(len(batch)), pieces)
            piece = np.arange(len(row)) - np.repeat(np.cumsum(pieces) - pieces, pieces)
            start = piece * capacity
            length = np.minimum(np.diff(cuts)[row] - start, capacity)
            begin = cuts[row] + start
            packed = [ids[a : a + n].tobytes() for a, n in zip(begin, length)]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).take(pa.array(row)), pa.array(piece.astype(np.int32)), pa.array(start), pa.array(length), pa.array(packed, pa.binary())],
                schema.names,
            )

    return docs.select(id_col, text_col).mapInArrow(run, schema)


def _best_configuration(sizes: np.ndarray, worth: np.ndarray, most: np.ndarray, capacity: int) -> np.ndarray:
    """How many pieces of each class to put together for the highest total worth (a bounded knapsack)."""
    best, bundles, taken = np.zeros(capacity + 1), [], []
    for kind, (size, value, left) in enumerate(zip(sizes, worth, most)):
        copies = 1
        while left:
            copies = min(copies, left)
            room = copies * size
            better = best[:-room] + copies * value
            taken.append(np.concatenate([np.zeros(room, bool), better > best[room:]]))
            best = np.concatenate([best[:room], np.maximum(best[room:], better)])
            bundles.append((kind, copies, room))
            left, copies = left - copies, copies * 2
    chosen, free = np.zeros(len(sizes), np.int64), capacity
    for (kind, copies, room), take in zip(reversed(bundles), reversed(taken)):
        if take[free]:
            chosen[kind] += copies
            free -= room
    return chosen


def solve_configurations(sizes: np.ndarray, demand: np.ndarray, capacity: int) -> dict[tuple, float]:
    """How often to use each configuration so that all classes are covered with few sequences."""
    most = np.minimum(capacity // sizes, demand)
    covered, enough = np.zeros(len(sizes)), np.log(len(sizes) + 1) / STEP**2
    used: dict[tuple, float] = defaultdict(float)
    while covered.min() < enough:
        worth = np.exp(-STEP * (covered - covered.min())) / demand
        chosen = _best_configuration(sizes, worth, most, capacity)
        times = (demand[chosen > 0] / chosen[chosen > 0]).min()
        used[tuple(chosen)] += times
        covered += chosen * times / demand
    return {chosen: times / covered.min() for chosen, times in used.items()}


class _Plan:
    """Runs of equal pieces in sequences, and the sequences that still have room."""

    def __init__(self, counts: np.ndarray):
        self.capacity = len(counts) - 1
        self.left = counts.astype(np.int64)
        self.placed = np.zeros_like(self.left)
        self.sequences = 0
        self.runs: list[tuple[int, int, int, int, int]] = []
        self.open: dict[int, list[tuple[int, int]]] = defaultdict(list)

    def put(self, length: int, base: int, sequences: int, free: int, copies: int = 1) -> None:
        """Put ``copies`` pieces into each of ``sequences`` sequences from ``base`` on."""
        number = int(self.placed[length])
        self.runs.append(((length << NUMBER_BITS) + number, number, base, copies, self.capacity - free))
        self.placed[length] += sequences * copies
        self.left[length] -= sequences * copies

    def use(self, configuration: list[range], times: int) -> None:
        """Fill ``times`` new sequences with a piece from each range of lengths, longest first."""
        waiting = [(self.sequences, times, self.capacity, 0)]
        self.sequences += times
        while waiting:
            base, sequences, free, at = waiting.pop()
            if at == len(configuration):
                self.open[free].append((base, sequences))
                continue
            # The last piece may be any that fits, so that little room stays free.
            wanted = range(configuration[at][0], free + 1) if at == len(configuration) - 1 else configuration[at]
            length = next((n for n in reversed(wanted) if self.left[n]), 0)
            here = min(sequences, int(self.left[length])) if length else sequences
            if here < sequences:
                waiting.append((base + here, sequences - here, free, at))
            if length:
                self.put(length, base, here, free)
            waiting.append((base, here, free - length, at + 1))

    def fit_rest(self) -> None:
        """Put each piece left, longest first, where the least room stays free."""
        for length in np.flatnonzero(self.left)[::-1].tolist():
            for free in sorted(f for f in self.open if f >= length):
                while self.open[free] and self.left[length]:
                    base, sequences = self.open[free].pop()
                    self._fill(length, base, sequences, free)
                if not self.open[free]:
                    del self.open[free]
                if not self.left[length]:
                    break
            if self.left[length]:
                each = self.capacity // length
                base, more = self.sequences, -(-int(self.left[length]) // each)
                self.sequences += more
                self._fill(length, base, more, self.capacity)

    def _fill(self, length: int, base: int, sequences: int, free: int) -> None:
        each = free // length
        full = min(sequences, int(self.left[length]) // each)
        if full:
            self.put(length, base, full, free, each)
            self.open[free - each * length].append((base, full))
        rest = int(self.left[length]) if full < sequences else 0
        if rest:
            self.put(length, base + full, 1, free, rest)
            self.open[free - rest * length].append((base + full, 1))
        if sequences > full + (rest > 0):
            self.open[free].append((base + full + (rest > 0), sequences - full - (rest > 0)))


def plan_sequences(counts: np.ndarray) -> tuple[np.ndarray, int]:
    """Plan sequences for ``counts[n]`` pieces of each length n; the last length fills a sequence.

    Returns runs and the number of sequences. A run has its length and first number as one key,
    its first number, its first sequence, the pieces in each sequence, and their offset.
    """
    capacity, counts = len(counts) - 1, counts.astype(np.int64)
    long = np.flatnonzero(counts[:capacity])
    long = long[long > capacity // MOST_PER_CONFIGURATION]
    groups, solved = [], {}
    if len(long):
        before = np.cumsum(counts[long]) - counts[long]
        kind = before * min(CLASSES, len(long)) // counts[long].sum()
        groups = [long[kind == k] for k in np.unique(kind)]
        sizes, demand = np.array([g[-1] for g in groups]), np.array([counts[g].sum() for g in groups])
        solved = solve_configurations(sizes, demand, capacity)
        fullest_first = sorted(solved, key=lambda chosen: (-int(np.dot(chosen, sizes)), chosen))
        solved = {chosen: solved[chosen] for chosen in fullest_first}
    # Classes hide small differences in length, so loose configurations may be worse than a good fit.
    plans = [_round_down(counts, groups, solved, share) for share in SHARES]
    plan = min(plans, key=lambda plan: plan.sequences)
    return np.array(sorted(plan.runs), np.int64).reshape(-1, 5), plan.sequences


def _round_down(counts: np.ndarray, groups: list[np.ndarray], solved: dict[tuple, float], share: float) -> _Plan:
    """Use whole numbers of the first configurations, up to ``share`` of all, and fit in the rest."""
    plan, wanted = _Plan(counts), share * sum(solved.values())
    for chosen, times in solved.items():
        available = min(int(plan.left[g].sum()) // n for g, n in zip(groups, chosen) if n)
        times = min(int(min(times, wanted)), available)
        if times:
            plan.use([range(g[0], g[-1] + 1) for g, n in reversed(list(zip(groups, chosen))) for _ in range(n)], times)
        wanted -= times
    plan.fit_rest()
    return plan


def _number_pieces(pieces: DataFrame, capacity: int) -> DataFrame:
    """Append the task as ``_part`` and each piece's number among those of its length there."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, seen = TaskContext.get().partitionId(), np.zeros(capacity + 1, np.int64)
        for batch in batches:
            length = batch.column("length").to_numpy()
            order = np.argsort(length, kind="stable")
            counts = np.bincount(length, minlength=capacity + 1)
            number = np.empty(len(length), np.int64)
            number[order] = np.arange(len(length)) - np.repeat(np.cumsum(counts) - counts, counts)
            number += seen[length]
            seen += counts
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(np.full(len(length), part)), pa.array(number)], [*batch.schema.names, "_part", "_number"])

    schema = StructType(list(pieces.schema.fields)).add("_part", LongType()).add("_number", LongType())
    return pieces.mapInArrow(run, schema)


def place_pieces(pieces: DataFrame, capacity: int = CAPACITY) -> DataFrame:
    """Append ``sequence_id`` and ``offset`` to pieces that have a ``length`` of at most ``capacity``."""
    storage_root(pieces.sparkSession)
    # Stored, because the numbers must stay the same in the count and in the result.
    numbered = _number_pieces(pieces, capacity).checkpoint()
    counts = numbered.groupBy("_part", "length").agg(F.count(F.lit(1)).alias("_count"))
    earlier = Window.partitionBy("length").orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    bases = counts.withColumn("_before", F.coalesce(F.sum("_count").over(earlier), F.lit(0))).drop("_count")
    histogram = np.zeros(capacity + 1, np.int64)
    for row in counts.groupBy("length").agg(F.sum("_count").alias("n")).collect():
        histogram[row["length"]] = row["n"]
    runs, _ = plan_sequences(histogram)
    schema = StructType(list(pieces.schema.fields)).add("sequence_id", LongType()).add("offset", LongType())

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            length, number = batch.column("length").to_numpy(), batch.column("_number").to_numpy() + batch.column("_before").to_numpy()
            _, first, base, copies, offset = runs[np.searchsorted(runs[:, 0], (length << NUMBER_BITS) + number, "right") - 1].T
            later = number - first
            placed = [pa.array(base + later // copies), pa.array(offset + later % copies * length)]
            yield pa.RecordBatch.from_arrays([*(batch.column(n) for n in schema.names[:-2]), *placed], schema.names)

    return numbered.join(bases, ["_part", "length"]).mapInArrow(run, schema)


def packed_sequences(placed: DataFrame) -> DataFrame:
    """Join placed pieces to ``sequence_id, ids``, the packed ids of each whole sequence."""
    pieces = placed.groupBy("sequence_id").agg(F.sort_array(F.collect_list(F.struct("offset", "ids"))).alias("pieces"))
    joined = F.aggregate("pieces", F.lit(b""), lambda done, piece: F.concat(done, piece["ids"]))
    return pieces.select("sequence_id", joined.alias("ids"))


def packing_report(docs: DataFrame, tokenizer_file: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Return where each piece of each document is packed, with a checksum of its ids."""
    pieces = encode_pieces(docs, tokenizer_file, id_col=id_col, text_col=text_col)
    summed = pieces.select(id_col, "piece", "start", "length", F.crc32("ids").alias("ids_crc32"))
    return place_pieces(summed)
