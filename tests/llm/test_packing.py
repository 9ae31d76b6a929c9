"""Packing keeps every token, fills sequences without gaps and needs few of them."""

from __future__ import annotations

import os
import zlib
from collections import defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

from tablelens.llm import packing


@pytest.fixture(scope="module")
def word_file():
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def test_words_encode_like_whole_texts(word_file):
    texts = [
        "Don't  STOP, it's O'Neill's!\n\nNew\tline", "á T̈, Á! İ, Été.", "", "x<|endoftext|>y <|startoftext|>",
        "one,two;three...'s (four) 5,6 $7", "ΟΔΟΣ क़, Kß. \x1c a\x85b c", "word" * 3000,
    ]
    whole = Tokenizer.from_file(word_file)
    whole.encode_special_tokens = True
    ids, cuts = packing.WordEncoder(word_file).encode(packing.pa.array([*texts, None]))
    for text, start, end in zip([*texts, ""], cuts[:-1], cuts[1:]):
        assert ids[start:end].tolist() == whole.encode(text, add_special_tokens=False).ids


@pytest.mark.parametrize("seed", range(6))
def test_plans_place_every_piece_once(seed):
    draw = np.random.default_rng(seed)
    capacity = 120
    lengths = draw.integers(1, [capacity + 1, 60, 20, 121, 70, 100][seed], [500, 3000, 40, 1, 700, 0][seed])
    counts = np.bincount(lengths, minlength=capacity + 1)
    runs, sequences = packing.plan_sequences(counts)
    placed = defaultdict(list)
    starts = {(int(key) >> packing.NUMBER_BITS, int(first)): rest for key, first, *rest in runs}
    for length in np.flatnonzero(counts).tolist():
        run = None
        for number in range(counts[length]):
            run = (number, starts[length, number]) if (length, number) in starts else run
            first, (base, copies, offset) = run
            placed[int(base + (number - first) // copies)].append((int(offset + (number - first) % copies * length), length))
    assert len(placed) == sequences
    for pieces in placed.values():
        ends = np.cumsum([0, *(n for _, n in sorted(pieces))])
        assert [start for start, _ in sorted(pieces)] == ends[:-1].tolist() and ends[-1] <= capacity
    # Best-fit packing needs at most about 11/9 of the fewest sequences; this bound is tighter.
    assert sequences <= -(-int(lengths.sum()) // capacity) * 1.06 + 1


def test_pieces_that_only_fit_in_threes_are_put_together():
    # Longest-first fitting would pair the longest pieces and leave gaps.
    counts = np.zeros(101, np.int64)
    counts[[44, 32, 24]] = 600
    assert packing.plan_sequences(counts)[1] <= 606


def test_documents_are_packed_whole(spark, word_file):
    texts = [(i, f"number {i} " * (i % 7) + "tail") for i in range(200)]
    texts += [(200, None), (201, ""), (202, "again and " * 700), (203, "again and " * 700), (None, "no id"), (3, texts[3][1])]
    docs = spark.createDataFrame([(i, t, 1) for i, t in texts], "doc_id long, text string, length int").repartition(5)
    pieces = packing.encode_pieces(docs, word_file, capacity=256)
    placed = packing.place_pieces(pieces, capacity=256).cache()
    whole = {r["sequence_id"]: np.frombuffer(r["ids"], "<u4") for r in packing.packed_sequences(placed).collect()}
    found = defaultdict(list)
    for row in placed.collect():
        ids = np.frombuffer(row["ids"], "<u4")
        assert whole[row["sequence_id"]][row["offset"] : row["offset"] + row["length"]].tolist() == ids.tolist()
        found[row["doc_id"]].append((row["piece"], row["start"], ids.tolist()))
    assert sum(map(len, whole.values())) == sum(len(p[2]) for pieces in found.values() for p in pieces)
    tokenizer = Tokenizer.from_file(word_file)
    for doc_id, text in texts[:3] + texts[4:-1]:
        expected = tokenizer.encode(text or "", add_special_tokens=False).ids + [1]
        pieces = sorted(found[doc_id])
        assert sum((p[2] for p in pieces), []) == expected
        assert [p[:2] for p in pieces] == [(i, 256 * i) for i in range(-(-len(expected) // 256))]
    assert len(found[3]) == 2
    report = packing.packing_report(docs.where("doc_id = 200"), word_file).collect()
    assert [(r["length"], r["ids_crc32"], r["offset"]) for r in report] == [(1, zlib.crc32(b"\1\0\0\0"), 0)]
    assert packing.packing_report(docs.limit(0), word_file).count() == 0
