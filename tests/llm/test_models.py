"""Search, conversations and the toxicity network against brute force and hand cases."""

from __future__ import annotations

import random

import numpy as np
from pyspark.sql import functions as F

from tablelens.llm import nearest, quotations, toxicity


def test_top_inner_products_match_brute_force(spark):
    draw = np.random.default_rng(3)
    vectors = draw.normal(size=(400, 6))
    vectors[50:90] = vectors[50]
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)]
    rows += [(1000, None), (1001, [float("nan")] * 6), (1002, [1.0, None, 1.0, 1.0, 1.0, 1.0]), (1003, [1.0])]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    found = {(r["query_id"], r["rank"]): (r["vec_id"], r["score"]) for r in nearest.top_inner_products(table, F.col("vec_id") % 20 == 0, k=7).collect()}
    whole = np.floor(64 * vectors)
    for query in range(0, 400, 20):
        scores = whole @ whole[query]
        order = [i for i in np.lexsort((np.arange(400), -scores)) if i != query][:7]
        assert [found[query, k + 1] for k in range(7)] == [(i, int(scores[i])) for i in order]
    assert len(found) == 20 * 7
    assert nearest.top_inner_products(table.limit(0), F.col("vec_id") % 20 == 0).count() == 0


def test_conversations_follow_quotes(spark):
    # Made-up mails.
    mails = [
        ("list", 1, "Shall we meet?\nOn Monday"),
        ("list", 2, "> shall  we meet?\nYes"),
        ("list", 3, "> Shall we meet?\n> On Monday\nNo"),
        ("list", 4, "> > Shall we meet?\n> Yes\n\nFine"),
        ("other", 5, "> Shall we meet?\nWho asks?"),
        ("list", 6, None),
        ("list", 6, None),
        (None, 7, "lost"),
    ]
    table = spark.createDataFrame(mails, "conv_id string, turn long, text string")
    found = {r["turn"]: (r["reply_to"], r["path"], r["text"]) for r in quotations.rebuild_conversations(table).collect()}
    assert found == {
        1: (None, [1], "Shall we meet?\nOn Monday"),
        2: (1, [1, 2], "Yes"),
        3: (1, [1, 3], "No"),
        4: (2, [1, 2, 4], "Fine"),
        5: (None, [5], "Who asks?"),
        6: (None, [6], None),
    }


def test_messages_that_share_a_number_or_have_none_are_kept(spark):
    # Made-up mails.
    mails = [("list", 1, "One"), ("list", 1, "Two"), ("list", 1, "Two"), ("list", 1, None), ("list", None, "> One\nLate"), ("list", 2, "> Two\nYes")]
    found = quotations.rebuild_conversations(spark.createDataFrame(mails, "conv_id string, turn long, text string")).collect()
    assert sorted((r["turn"] or 0, r["text"] or "", r["path"]) for r in found) == [
        (0, "Late", [None]), (1, "", [1]), (1, "One", [1]), (1, "Two", [1]), (2, "Yes", [1, 2])
    ]
    by_text = {r["text"]: r for r in found}
    assert by_text["Yes"]["source"] == by_text["Two"]["message"] and len({r["message"] for r in found}) == 5


def test_repeated_answers_and_missing_messages(spark):
    # Made-up mails.
    mails = [
        (1, "Tea?"),
        (2, "Yes\n> Tea?"),
        (3, "Cake?"),
        (4, "Yes\n> Cake?"),
        (5, "Good\n> Yes"),
        (6, "Fine\n> Yes\n> > Tea?"),
        (7, "Sure\n> Lost words\n> > Cake?"),
        (8, "Both\n> Good\n> Tea?\n> Cake?"),
    ]
    table = spark.createDataFrame([("list", *m) for m in mails], "conv_id string, turn long, text string")
    found = {r["turn"]: r["reply_to"] for r in quotations.rebuild_conversations(table).collect()}
    assert found == {1: None, 2: 1, 3: None, 4: 3, 5: 4, 6: 2, 7: 3, 8: 5}


def test_network_gradients():
    net = {name: w.astype(np.float64) for name, w in toxicity.new_network().items()}
    inputs = np.random.default_rng(0).normal(size=(70, toxicity.INPUTS))
    first, length, toxic = np.array([0, 20, 60]), np.array([32, 32, 5]), np.array([1, 0, 1])

    def loss():
        p = toxicity.forward(net, inputs, first, length)
        return -np.mean(toxic * np.log(p) + (1 - toxic) * np.log(1 - p))

    found = toxicity.gradients(net, inputs, first, length, toxic)
    for name, weights in net.items():
        at = np.unravel_index(weights.size // 2, weights.shape)
        kept, step = weights[at], 1e-5
        weights[at] = kept + step
        up = loss()
        weights[at] = kept - step
        down = loss()
        weights[at] = kept
        assert abs((up - down) / (2 * step) - found[name][at]) < 1e-6


def test_toxicity_finds_held_out_insults(spark):
    draw = random.Random(8)
    words = ["".join(draw.choices("abcdefgh", k=5)) for _ in range(300)]
    rows = []
    for i in range(400):
        text = draw.choices(words, k=draw.randrange(20, 120))
        # Made-up insults mark the toxic texts.
        for _ in range(3 * (i % 5 == 0)):
            text.insert(draw.randrange(len(text)), draw.choice(["zonk", "zonker", "vrump"]))
        rows.append((i, " ".join(text), int(i % 5 == 0)))
    docs = spark.createDataFrame([r[:2] for r in rows] + [(900, None), (901, "")], "doc_id long, text string")
    labels = spark.createDataFrame([(r[0], r[2]) for r in rows] + [(None, 1), (3, None)], "doc_id long, toxic int")
    found = [r for r in toxicity.toxicity_report(docs, labels).collect()]
    held = [r for r in found if r["held_out"] and r["doc_id"] < 900]
    right = sum(r["predicted"] == int(r["doc_id"] % 5 == 0) for r in held)
    assert right >= 0.95 * len(held)
    assert all(r["predicted"] == 0 for r in found if r["doc_id"] >= 900)
    nothing = toxicity.toxicity_report(docs, labels.limit(0)).collect()
    assert all(r["score"] == 0 for r in nothing)
