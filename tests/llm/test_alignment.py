"""Token alignment against a walk over both token sequences of each whole text."""

from __future__ import annotations

import hashlib
import os
from collections import Counter

import pytest

from tablelens.llm import alignment


@pytest.fixture(scope="module")
def files():
    return [os.path.join(os.environ["TOKENIZER_DIR"], name) for name in ("byte_bpe_50k.json", "piece_bpe_32k.model")]


def walked(text, pair):
    """Groups and links of a text by stepping through both sequences, or nothing if they differ."""
    if not text:
        return [], []
    a, b = pair.a.encode(f" {text}", add_special_tokens=False).ids, pair.b.encode(text)
    spelt = [pair.a_bytes[i] for i in a], [pair.b_bytes[i] for i in b]
    if not b"".join(spelt[0]) == b"".join(spelt[1]) == f" {text}".encode():
        return [], []
    groups, links, i, j = [([], [])], [], 0, 0
    a_end = b_end = 0
    while i < len(a) or j < len(b):
        if a_end == b_end and a_end:
            groups.append(([], []))
        low = min(a_end, b_end)
        if a_end == low:
            groups[-1][0].append(a[i])
            a_end, i = a_end + len(spelt[0][i]), i + 1
        if b_end == low:
            groups[-1][1].append(b[j])
            b_end, j = b_end + len(spelt[1][j]), j + 1
        links.append((a[i - 1], b[j - 1]))
    return groups, links


def test_report_matches_a_walk_over_whole_texts(spark, files):
    texts = [
        "a  b\n\n c", " lead", "trail  ", "\n x", "a▁b", "<s> <|endoftext|> x", "\x1c a \x1f b !\x1c c", "é ñ", "  ", "\t", "a    d", "don't  STOP",
        None, "", "x" * 5000, "a\r\n b\r c  \r\n  d", "ﬁ ① \U0001f600 \U0001f468‍\U0001f469", "\x00 a", " \n \n  a \n\n\n b", "don't  STOP", "the cat " * 300,
    ]
    docs = spark.createDataFrame([(i, t, 7) for i, t in enumerate(texts)], "doc_id long, text string, chunk int").repartition(3)
    pair = alignment.TokenPair(*files)
    parts = [walked(t, pair) for t in texts]
    counts = Counter(link for _, links in parts for link in links)
    best = {b: max(n for (_, other), n in counts.items() if other == b) for _, b in counts}
    expected = []
    for i, (groups, links) in enumerate(parts):
        text = ";".join(",".join(map(str, a)) + "|" + ",".join(map(str, b)) for a, b in groups)
        sizes = [sum(len(g[side]) for g in groups) for side in (0, 1)]
        known = sum(counts[x] == best[x[1]] for x in links), sum(counts[x] for x in links)
        expected.append((i, *sizes, len(groups), len(links), *known, hashlib.sha256(text.encode()).hexdigest() if groups else ""))
    assert sorted(map(tuple, alignment.alignment_report(docs, *files).collect())) == expected
    assert expected[4][1:] == (0, 0, 0, 0, 0, 0, "")
    assert alignment.alignment_report(docs.limit(0), *files).count() == 0


def test_chunks_do_not_change_the_report(spark, files, monkeypatch):
    docs = spark.createDataFrame([(i % 50, f"word {i % 9} and {'more ' * (i % 4)}") for i in range(120)], "doc_id long, text string")
    whole = sorted(map(tuple, alignment.alignment_report(docs.coalesce(1), *files).collect()))
    assert sorted(map(tuple, alignment.alignment_report(docs.repartition(9), *files).collect())) == whole
    assert len(whole) == 120
