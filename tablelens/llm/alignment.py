"""Align the tokens of two tokenizers over the same texts and count which ids meet.

Tokenizer A is a byte-level BPE and reads a space and the text; tokenizer B is a sentencepiece
model, which adds that space itself. Both then cover the same bytes. All tokens of both are
sorted by start, and a running maximum of their ends shows where both end together: there one
group stops and the next begins. Within a group, each start opens one overlap of an A token with
a B token, a link.

Neither vocabulary has a token that goes on after a space, so texts are cut into words, each with
the white space before it, and each distinct word of a chunk of documents is aligned once. How
often two ids are linked in the whole corpus is summed over the words of each chunk, and only the
counts of pairs that a chunk holds go back to it.

A text that is null or empty, or whose tokens of either kind don't spell the space and the text,
has no tokens: its numbers are 0 and its digest is empty. Special tokens' names in a text are plain
text. Repeated documents and documents without an id count like all others.
"""

from __future__ import annotations

import hashlib
import os
import re
import uuid
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType, LongType, StringType, StructField, StructType
from tokenizers import Tokenizer

from tablelens.llm.byte_bpe import byte_characters
from tablelens.sources.storage import storage_root

WORD_START = re.compile(r"(?<=\S)(?= )")
# Words that a worker remembers before it starts afresh, and the text of a chunk in bytes, whose
# last document may be longer. Both bound memory only.
REMEMBERED_WORDS = 250_000
CHUNK_BYTES = 2_000_000


class TokenPair:
    """Both tokenizers, the bytes of their tokens, and the ids of the words met so far."""

    def __init__(self, byte_file: str, piece_file: str):
        self.a = Tokenizer.from_file(byte_file)
        self.a.encode_special_tokens = True
        self.b = sentencepiece.SentencePieceProcessor(model_file=piece_file)
        byte_of = {c: b for b, c in byte_characters().items()}
        names = map(self.a.id_to_token, range(self.a.get_vocab_size()))
        self.a_bytes = [bytes(byte_of.get(c, 63) for c in name or "") for name in names]
        pieces = [(i, self.b.id_to_piece(i)) for i in range(self.b.get_piece_size())]
        self.b_bytes = [bytes([int(p[3:5], 16)]) if self.b.is_byte(i) else p.replace("▁", " ").encode() for i, p in pieces]
        self.sizes = [np.array([len(t) for t in tokens], np.int64) for tokens in (self.a_bytes, self.b_bytes)]
        self.labels = [pa.array([f"{i}{end}".encode() for end in ends for i in range(len(tokens))], pa.large_binary()) for tokens, ends in ((self.a_bytes, ",|"), (self.b_bytes, ",;"))]
        self.space = self.b.piece_to_id("▁")
        self.known: dict[str, tuple[bytes, bytes] | None] = {}

    def encode(self, words: list[str]) -> list[tuple[bytes, bytes] | None]:
        """Packed ids of each word by A and by B; None where either doesn't spell the word."""
        if len(self.known) > REMEMBERED_WORDS:
            self.known.clear()
        new = [w for w in words if w not in self.known]
        by_a = self.a.encode_batch_fast(new, add_special_tokens=False)
        by_b = self.b.encode([w[1:] for w in new], num_threads=1)  # it adds the first space
        for word, a, b in zip(new, by_a, by_b):
            a, b, spelt = a.ids, b or [self.space], word.encode()  # no space is added to an empty text
            right = b"".join([self.a_bytes[i] for i in a]) == spelt == b"".join([self.b_bytes[i] for i in b])
            self.known[word] = (np.array(a, np.int32).tobytes(), np.array(b, np.int32).tobytes()) if right else None
        return [self.known[w] for w in words]


@lru_cache(maxsize=2)
def _token_pair(byte_file: str, piece_file: str) -> TokenPair:
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    return TokenPair(byte_file, piece_file)


def _packed(parts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Ids of all words end to end, and how many each word has."""
    return np.frombuffer(b"".join(parts), np.int32), np.array([len(p) // 4 for p in parts], np.int64)


def coalesce_intervals(a_end: np.ndarray, b_end: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Group and link two runs of tokens that cover the same bytes, given where each token ends.

    Returns the group of each A and each B token, and for each link its A token, B token and start.
    """
    kind = np.repeat([0, 1], [len(a_end), len(b_end)])
    end = np.concatenate([a_end, b_end])
    start = np.concatenate([[0], a_end[:-1], [0], b_end[:-1]])[: len(end)] if len(end) else end
    order = np.lexsort((kind, start))
    start, kind = start[order], kind[order]
    reached = np.maximum.accumulate(end[order])
    group = np.concatenate([[0], np.cumsum(start[1:] >= reached[:-1])])[: len(order)]
    a, b = np.cumsum(kind == 0) - 1, np.cumsum(kind == 1) - 1
    opened = np.append(start[1:] != start[:-1], True)[: len(order)]
    return group[kind == 0], group[kind == 1], a[opened], b[opened], start[opened]


def align_words(pair: TokenPair, words: list[tuple[bytes, bytes]]) -> dict[str, np.ndarray | list[bytes]]:
    """Align words that both tokenizers spell: counts, id pairs and the text of the groups for each."""
    (a, n_a), (b, n_b) = (_packed([w[side] for w in words]) for side in (0, 1))
    a_end, b_end = np.cumsum(pair.sizes[0][a]), np.cumsum(pair.sizes[1][b])
    a_group, b_group, link_a, link_b, start = coalesce_intervals(a_end, b_end)
    borders = np.concatenate([[0], a_end])[np.concatenate([[0], np.cumsum(n_a)])]
    n_links = np.diff(np.searchsorted(start, borders))
    # The text of the groups: A's ids, then B's, each with the mark that follows it.
    last = [np.append(g[1:] != g[:-1], True)[: len(g)] for g in (a_group, b_group)]
    labels = [table.take(pa.array(ids + ends * (len(table) // 2))) for table, ids, ends in zip(pair.labels, (a, b), last)]
    order = np.argsort(np.concatenate([a_group * 2, b_group * 2 + 1]), kind="stable")
    text = pa.concat_arrays(labels).take(pa.array(order))
    ends = np.frombuffer(text.buffers()[1], np.int64, len(text) + 1)[np.concatenate([[0], np.cumsum(n_a + n_b)])]
    data = text.buffers()[2].to_pybytes() if len(text) else b""
    n_groups = np.diff(np.concatenate([[0], np.cumsum(last[0])])[np.concatenate([[0], np.cumsum(n_a)])])
    return {
        "n_a": n_a, "n_b": n_b, "n_groups": n_groups, "n_links": n_links,
        "pairs": a[link_a].astype(np.int64) << 32 | b[link_b],
        "text": [data[i:j] for i, j in zip(ends[:-1], ends[1:])],
    }


def _chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Cut record batches so that the texts of each slice have few bytes, or there is one text."""
    for batch in batches:
        sizes = pc.fill_null(pc.binary_length(batch.column(1)), 0).to_numpy(zero_copy_only=False)
        start, held = 0, 0
        for row, size in enumerate(sizes.tolist()):
            if held and held + size > CHUNK_BYTES:
                yield batch.slice(start, row - start)
                start, held = row, 0
            held += size
        if start < len(batch):
            yield batch.slice(start)


COUNTS = ("n_a", "n_b", "n_groups", "n_links")


def align_documents(docs: DataFrame, byte_file: str, piece_file: str, id_col: str, text_col: str) -> DataFrame:
    """Return each document's counts, digest and words, numbered within its chunk of documents.

    The first document of a chunk also holds what the chunk's words are made of: their number of
    links, the links as places in a list of id pairs, and the pairs with their number of links.
    """
    chunk = [("pairs", LongType()), ("times", LongType()), ("links", IntegerType()), ("n_word_links", IntegerType())]
    schema = StructType([StructField("chunk", LongType()), docs.schema[id_col]])
    for name in COUNTS:
        schema = schema.add(name, LongType())
    schema = schema.add("groups_sha256", StringType()).add("words", ArrayType(IntegerType()))
    for name, kind in chunk:
        schema = schema.add(name, ArrayType(kind))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pair = _token_pair(byte_file, piece_file)
        first = TaskContext.get().partitionId() << 32
        for number, batch in enumerate(_chunks(batches)):
            texts = [WORD_START.split(" " + t) if t else [] for t in batch.column(1).to_pylist()]
            place = {w: i for i, w in enumerate(dict.fromkeys(w for t in texts for w in t))}
            encoded = pair.encode(list(place))
            wrong = {i for i, ids in enumerate(encoded) if ids is None}
            found = align_words(pair, [ids or (b"", b"") for ids in encoded])
            words = [np.fromiter(map(place.__getitem__, t), np.int32, len(t)) for t in texts]
            if wrong:
                words = [w[:0] if wrong.intersection(w.tolist()) else w for w in words]
            counts = [np.array([found[name][w].sum() for w in words], np.int64) for name in COUNTS]
            text = found["text"]
            digests = [hashlib.sha256(b"".join([text[i] for i in w.tolist()])[:-1]).hexdigest() if len(w) else "" for w in words]
            flat = np.concatenate(words)
            pairs, links = np.unique(found["pairs"], return_inverse=True)
            repeats = np.repeat(np.bincount(flat, minlength=len(place)), found["n_links"])
            times = np.bincount(links, repeats, len(pairs)).astype(np.int64)
            once = lambda values, kind: pa.array([values.astype(kind), *[None] * (len(batch) - 1)], pa.list_(pa.from_numpy_dtype(kind)))
            columns = [
                pa.array(np.full(len(batch), first + number)), batch.column(0), *map(pa.array, counts), pa.array(digests, pa.string()),
                pa.ListArray.from_arrays(pa.array(np.cumsum([0, *map(len, words)]), pa.int32()), pa.array(flat)),
                once(pairs, np.int64), once(times, np.int64), once(links, np.int32), once(found["n_links"], np.int32),
            ]
            yield pa.RecordBatch.from_arrays(columns, schema.names)

    return docs.select(id_col, text_col).mapInArrow(run, schema)


def count_pairs(aligned: DataFrame) -> DataFrame:
    """Return ``pair, links, best``: links of an A and a B id in all texts, and whether its B id has none with more.

    A pair is a number, A's id times 2**32 plus B's. A window holds at most the vocabulary of A.
    """
    held = aligned.where("pairs IS NOT NULL").select(F.explode(F.arrays_zip("pairs", "times")).alias("p"))
    counts = held.groupBy(F.col("p.pairs").alias("pair")).agg(F.sum("p.times").alias("links")).where("links > 0")
    of_b = Window.partitionBy(F.col("pair").bitwiseAND(F.lit(2**32 - 1)))
    return counts.withColumn("best", F.col("links") == F.max("links").over(of_b))


def alignment_report(docs: DataFrame, byte_file: str, piece_file: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Return each document's tokens, groups and links, and how common its links are in all texts.

    ``n_best`` counts links whose pair is the commonest of its B id, ``count_sum`` adds up how
    often the pair of each link occurs.
    """
    spark = docs.sparkSession
    stored = f"{storage_root(spark)}/alignment-{uuid.uuid4().hex}"
    align_documents(docs, byte_file, piece_file, id_col, text_col).write.option("compression", "zstd").parquet(stored)
    aligned = spark.read.parquet(stored)
    held = aligned.where("pairs IS NOT NULL").select(F.col("chunk").alias("of_chunk"), F.posexplode("pairs").alias("place", "held"))
    counted = held.join(count_pairs(aligned), F.col("held") == F.col("pair")).select("of_chunk", "place", "links", "best")
    report = StructType([aligned.schema[n] for n in (id_col, *COUNTS)]).add("n_best", LongType())
    report = report.add("count_sum", LongType()).add("groups_sha256", StringType())

    def add_up(documents: pa.Table, pairs: pa.Table) -> pa.Table:
        head = documents.filter(pc.is_valid(documents.column("pairs")))
        (links,), (sizes,) = (head.column(n).combine_chunks().to_numpy(zero_copy_only=False) for n in ("links", "n_word_links"))
        word = np.repeat(np.arange(len(sizes)), sizes)
        known = np.zeros((2, len(head.column("pairs")[0])), np.int64)
        known[:, pairs.column("place").to_numpy()] = pairs.column("best").to_numpy(), pairs.column("links").to_numpy()
        words = documents.column("words").combine_chunks()
        cuts = np.concatenate([[0], np.cumsum(pc.list_value_length(words).to_numpy())])
        sums = []
        for values in known:
            of_word = np.zeros(len(sizes), np.int64)
            np.add.at(of_word, word, values[links])
            total = np.concatenate([[0], np.cumsum(of_word[words.flatten().to_numpy()])])
            sums.append(pa.array(np.diff(total[cuts])))
        plain = [documents.column(n) for n in (id_col, *COUNTS)]
        return pa.table([*plain, *sums, documents.column("groups_sha256")], report.names)

    return aligned.groupBy("chunk").cogroup(counted.groupBy("of_chunk")).applyInArrow(add_up, report)
