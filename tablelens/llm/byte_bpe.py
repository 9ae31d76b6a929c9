"""Byte-level BPE: encode texts to token ids and decode them again.

A rank file names each token's bytes and its rank. The ``tokenizers`` library works on
characters, so every byte stands for one printable character; decoding reverses that
table. Texts are cut by the split pattern first, and each distinct piece is encoded once
per worker and looked up afterwards, which gives the same ids as encoding in place because
no merge crosses a cut.

Null texts count as empty and give no ids. Special tokens are never produced.
"""

from __future__ import annotations

import base64
import os
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, IntegerType, StructType
from tokenizers import Tokenizer, models, pre_tokenizers

from tablelens.llm.batches import small_batches

SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
# Pieces that a worker remembers before it starts afresh; bounds its memory only.
REMEMBERED_PIECES = 150_000


def byte_characters() -> dict[int, str]:
    """The printable character that stands for each byte in byte-level vocabularies."""
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in set(printable)]
    return {b: chr(b) for b in printable} | {b: chr(256 + i) for i, b in enumerate(others)}


def read_ranks(path: str) -> dict[bytes, int]:
    """Read a rank file: one base64 token and its rank a line."""
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}


def build_tokenizer(ranks: dict[bytes, int]) -> Tokenizer:
    """Turn ranks into a BPE model whose merges apply in the order of their result's rank."""
    table = byte_characters()
    name = {token: "".join(table[b] for b in token) for token in ranks}
    merges = []
    for token in sorted(ranks, key=ranks.get):
        cuts = [(token[:i], token[i:]) for i in range(1, len(token))]
        pairs = [pair for pair in cuts if pair[0] in ranks and pair[1] in ranks]
        merges += [(name[a], name[b]) for a, b in sorted(pairs, key=lambda p: (ranks[p[0]], ranks[p[1]]))]
    tokenizer = Tokenizer(models.BPE(vocab={name[t]: r for t, r in ranks.items()}, merges=merges))
    tokenizer.pre_tokenizer = pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False)
    return tokenizer


class _Encoder:
    """Encodes texts, remembering the ids of pieces as packed 32-bit integers."""

    def __init__(self, model: str):
        self.tokenizer = Tokenizer.from_str(model)
        self.pattern = regex.compile(SPLIT_PATTERN)
        self.known: dict[str, bytes] = {}

    def encode(self, texts: list[str | None]) -> pa.ListArray:
        packed, ends = [], [0]
        for text in texts:
            pieces = self.pattern.findall(text or "")
            new = list(set(pieces).difference(self.known))
            if new:
                if len(self.known) + len(new) > REMEMBERED_PIECES:
                    self.known.clear()
                    new = list(set(pieces))
                for piece, found in zip(new, self.tokenizer.encode_batch_fast(new, add_special_tokens=False)):
                    self.known[piece] = np.array(found.ids, np.int32).tobytes()
            packed.append(b"".join(map(self.known.__getitem__, pieces)))
            ends.append(ends[-1] + len(packed[-1]) // 4)
        ids = pa.array(np.frombuffer(b"".join(packed), np.int32))
        return pa.ListArray.from_arrays(pa.array(ends, pa.int32()), ids)


@lru_cache(maxsize=2)
def _encoder(model: str) -> _Encoder:
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    return _Encoder(model)


def _token_bytes(tokenizer: Tokenizer) -> pa.Array:
    """The bytes of each id, from the characters that stand for them in the vocabulary."""
    values = {character: byte for byte, character in byte_characters().items()}
    vocabulary = tokenizer.get_vocab()
    tokens = [b""] * (max(vocabulary.values()) + 1)
    for name, token in vocabulary.items():
        tokens[token] = bytes(map(values.__getitem__, name))
    return pa.array(tokens, pa.large_binary())


def _flat(ids: pa.ListArray) -> tuple[pa.Array, np.ndarray]:
    """All ids of a batch, and where each row's ids begin and end; null rows are empty."""
    flat = ids.flatten()
    sizes = np.array([0 if n is None else n for n in pa.compute.list_value_length(ids).to_pylist()], np.int64)
    return flat, np.concatenate([[0], np.cumsum(sizes)])


def _joined(tokens: pa.Array, flat: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Bytes of a run of tokens end to end, and where each token begins in them."""
    taken = tokens.take(flat)
    starts = np.frombuffer(taken.buffers()[1], np.int64, len(flat) + 1) if len(flat) else np.zeros(1, np.int64)
    data = taken.buffers()[2]
    return np.frombuffer(data, np.uint8)[: starts[-1]] if data else np.zeros(0, np.uint8), starts


def encode_texts(df: DataFrame, rank_file: str, text_col: str = "text", ids_col: str = "ids") -> DataFrame:
    """Append the token ids of ``text_col`` as an array of integers."""
    model = build_tokenizer(read_ranks(rank_file)).to_str()
    schema = StructType([f for f in df.schema.fields if f.name != ids_col]).add(ids_col, ArrayType(IntegerType()))
    kept = [n for n in df.columns if n != ids_col]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _encoder(model)
        for batch in small_batches(batches):
            ids = encoder.encode(batch.column(text_col).to_pylist())
            yield pa.RecordBatch.from_arrays([*(batch.column(n) for n in kept), ids], [*kept, ids_col])

    return df.mapInArrow(run, schema)


def decode_ids(df: DataFrame, rank_file: str, ids_col: str = "ids", bytes_col: str = "decoded") -> DataFrame:
    """Append the bytes that the ids stand for; null ids give no bytes.

    The bytes of all ids of a text are its UTF-8 form. A part of them may begin or end
    within a character: see ``whole_characters``.
    """
    tokens = _token_bytes(build_tokenizer(read_ranks(rank_file)))
    kept = [n for n in df.columns if n != bytes_col]
    schema = StructType([f for f in df.schema.fields if f.name != bytes_col]).add(bytes_col, BinaryType())

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches):
            flat, rows = _flat(batch.column(ids_col))
            data, starts = _joined(tokens, flat)
            cuts = starts[rows]
            decoded = pa.array([data[a:b].tobytes() for a, b in zip(cuts[:-1], cuts[1:])], pa.binary())
            yield pa.RecordBatch.from_arrays([*(batch.column(n) for n in kept), decoded], [*kept, bytes_col])

    return df.mapInArrow(run, schema)


def token_offsets(df: DataFrame, rank_file: str, ids_col: str = "ids", offsets_col: str = "offsets") -> DataFrame:
    """Append the character at which each token begins.

    A token that begins within a character, because the character's bytes are split over
    several tokens, gets that character's position.
    """
    tokens = _token_bytes(build_tokenizer(read_ranks(rank_file)))
    kept = [n for n in df.columns if n != offsets_col]
    schema = StructType([f for f in df.schema.fields if f.name != offsets_col])
    schema = schema.add(offsets_col, ArrayType(IntegerType()))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches):
            flat, rows = _flat(batch.column(ids_col))
            data, starts = _joined(tokens, flat)
            character = np.cumsum((data & 0xC0) != 0x80) - 1
            first = starts[rows[:-1]]
            base = character[np.minimum(first, max(len(data) - 1, 0))] if len(data) else first
            offsets = character[starts[:-1]] - np.repeat(base, np.diff(rows)) if len(flat) else np.zeros(0, np.int64)
            column = pa.ListArray.from_arrays(pa.array(rows, pa.int32()), pa.array(offsets.astype(np.int32)))
            yield pa.RecordBatch.from_arrays([*(batch.column(n) for n in kept), column], [*kept, offsets_col])

    return df.mapInArrow(run, schema)


def whole_characters(part: bytes) -> str:
    """Text of a part of a decoded sequence, without the characters cut at either end."""
    start = 0
    while start < min(3, len(part)) and part[start] & 0xC0 == 0x80:
        start += 1
    for back in range(1, min(4, len(part) - start) + 1):
        lead = part[-back]
        if lead & 0xC0 != 0x80:
            size = 1 if lead < 0x80 else 2 if lead < 0xE0 else 3 if lead < 0xF0 else 4
            return part[start : len(part) - back if size > back else len(part)].decode("utf-8", "replace")
    return part[start:].decode("utf-8", "replace")


def round_trip_report(docs: DataFrame, rank_file: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Return each document's token count and digests of its ids and of the decoded bytes."""
    encoded = encode_texts(docs.select(id_col, text_col), rank_file, text_col).drop(text_col)
    return decode_ids(encoded, rank_file).select(
        id_col,
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join("ids", ",").cast("binary"), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )
