"""Hard negatives against a search that scores every pair."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from tablelens.llm import negatives


def every_pair(ids, labels, vectors, anchors, low=80):
    found = set()
    whole = np.floor(256 * vectors).astype(np.int64)
    for at in np.flatnonzero(np.isin(ids, anchors)):
        scores = whole @ whole[at]
        order = np.lexsort((ids, -scores))
        for positive in [i for i in order if i != at and labels[i] == labels[at]][:5]:
            top = scores[positive]
            inside = [i for i in order if labels[i] != labels[at] and low * top <= 100 * scores[i] <= 100 * top][:5]
            found |= {(ids[at], ids[positive], rank + 1, ids[i], top, scores[i]) for rank, i in enumerate(inside)}
    return {tuple(map(int, row)) for row in found}


@pytest.mark.parametrize("block", [4096, 40])
def test_hard_negatives_match_every_pair(spark, monkeypatch, block):
    monkeypatch.setattr(negatives, "BLOCK_ROWS", block)
    monkeypatch.setattr(negatives, "ANCHOR_ROWS", 16)
    draw = np.random.default_rng(5)
    vectors = draw.normal(size=(600, 8)) / 4
    vectors[100:180] = vectors[100]  # ties
    vectors[200] = 0
    labels = np.where(np.arange(600) % 3 == 0, 1, draw.integers(0, 4, 600))
    rows = [(i, int(label), v.tolist(), "x") for i, (label, v) in enumerate(zip(labels, vectors))]
    odd = [(10, None, [1.0] * 8), (1001, 1, None), (1010, 1, [float("nan")] * 8), (1003, 1, [None] * 8), (1004, 1, [1.0]), (None, 1, [1.0] * 8)]
    table = spark.createDataFrame(rows + [(*r, "x") for r in odd] + rows[:3], "vec_id long, label int, embedding array<double>, score string")
    found = negatives.hard_negatives(table.repartition(7), F.col("vec_id") % 10 == 0).collect()
    assert len(found) == len(set(found))
    assert {tuple(r) for r in found} == every_pair(np.arange(600), labels, vectors, np.arange(0, 600, 10))


def test_tables_without_rows_or_other_labels(spark):
    table = spark.createDataFrame([(0, 1, [1.0, 0.5]), (1, 1, [1.0, 0.25])], "vec_id long, label int, embedding array<double>")
    assert negatives.hard_negatives(table, F.col("vec_id") == 0).count() == 0
    assert negatives.hard_negatives(table.limit(0), F.col("vec_id") == 0).count() == 0


def test_search_stops_before_it_has_read_all():
    ids = np.arange(5000)
    v = np.stack([ids, ids], axis=1).astype(np.int64)
    lists = negatives.SortedLists(ids, v)
    lists.v = np.where(np.arange(5000)[:, None] < 2000, np.iinfo(np.int64).max // 4, v)  # would win if it were scored
    ((places, _),) = lists.best_in_windows(np.array([1, 1]), -1, np.array([[0, 10**9]]), 3)
    assert places.tolist() == [4999, 4998, 4997]
