"""Score texts for toxicity with a small recurrent network, trained here with numpy.

Each word is read at two levels: how much more often toxic texts use the word itself, and
how much more often they use its four-letter sequences, which also covers words never seen.
A gated recurrent network runs over a window of words in both directions, attention pools
its states, and a text's score is that of its worst window. Windows overlap by half, so each
short passage is seen whole.

Null texts and texts without letters get the share of toxic labels as their score, and so
does every text when the labels aren't of both kinds; without labels it is 0.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablelens.llm.batches import small_batches
from tablelens.llm.language import held_out, letters

WINDOW = 32
STRIDE = 16
HIDDEN = 8
INPUTS = 4
TABLE_LOG2 = 18
PRIOR_WEIGHT = 5.0
EPOCHS = 12
FOLDS = 8
# Characters read, and windows scored, at a time within a task; bounds its memory only.
CHARACTERS_AT_ONCE = 1_000_000
WINDOWS_AT_ONCE = 4096


def _spread(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(31))) * np.uint64(0x9E3779B97F4A7C15)
    return ((x ^ (x >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9)) >> np.uint64(64 - TABLE_LOG2)


@dataclass
class Words:
    """Hashes of the words of several texts and of the letter sequences in them."""

    words: np.ndarray
    sequences: np.ndarray
    first: np.ndarray
    text: np.ndarray


def read_words(texts: list[str | None]) -> Words:
    """Cut texts into runs of letters, in lower case, and hash them at both levels."""
    lowered = [(t or "").lower() for t in texts]
    codes = np.frombuffer(("\0\0\0" + "\0".join(lowered) + "\0").encode("utf-32-le", "surrogatepass"), np.uint32)
    is_letter = letters()[codes]
    at = np.flatnonzero(is_letter)
    held = np.where(is_letter, codes, 0).astype(np.uint64)
    starts = np.flatnonzero(~is_letter[at - 1])
    # The four letters up to each one; those before the word's start count as 0.
    place = np.arange(len(at)) - np.repeat(starts, np.diff(np.append(starts, len(at))))
    total = held[at]
    for back in range(1, 4):
        total = total * np.uint64(0x100000001B3) + np.where(place >= back, held[at - np.minimum(back, at)], 0)
    sequences = _spread(total).astype(np.int64)
    letter = (held[at] + place.astype(np.uint64) * np.uint64(0xD6E8FEB86659FD93)) * np.uint64(0x94D049BB133111EB)
    letter ^= letter >> np.uint64(32)
    words = np.add.reduceat(letter, starts) if len(starts) else letter
    ends = np.cumsum([len(t) + 1 for t in lowered]) + 2
    return Words(_spread(words).astype(np.int64), sequences, starts, np.searchsorted(ends, at[starts], side="right"))


def count_texts(read: Words, toxic: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Count in how many texts of each label every hashed word and sequence occurs."""
    size = 1 << TABLE_LOG2
    counts = []
    letters_text = np.repeat(read.text, np.diff(np.append(read.first, len(read.sequences))))
    for hashes, text in ((read.words, read.text), (read.sequences, letters_text)):
        seen = np.unique(text * size + hashes)
        label = toxic[seen // size]
        counts.append(np.stack([np.bincount(seen[label == v] % size, minlength=size) for v in (0, 1)]))
    return counts[0], counts[1]


def evidence(counts: np.ndarray, share: float) -> np.ndarray:
    """Smoothed log-odds of toxic use, 0 for what hasn't been seen."""
    odds = (counts[1] + PRIOR_WEIGHT * share) / (counts[0] + PRIOR_WEIGHT * (1 - share))
    return np.log(odds * (1 - share) / share).astype(np.float32)


def word_inputs(read: Words, words: np.ndarray, sequences: np.ndarray) -> np.ndarray:
    """Inputs of each word: its own evidence, its sequences' highest and mean, and a 1."""
    inputs = np.ones((len(read.words), INPUTS), np.float32)
    if len(read.words):
        found = sequences[read.sequences]
        inputs[:, 0] = words[read.words]
        inputs[:, 1] = np.maximum.reduceat(found, read.first)
        inputs[:, 2] = np.add.reduceat(found, read.first) / np.diff(np.append(read.first, len(found)))
    return inputs


def windows_of(text: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """First word, length and text of each window; texts without words get one of length 0."""
    n = np.bincount(text, minlength=size)
    begin = np.cumsum(n) - n
    number = np.maximum(1, -(-(n - WINDOW) // STRIDE) + 1)
    owner = np.repeat(np.arange(size), number)
    step = np.arange(len(owner)) - np.repeat(np.cumsum(number) - number, number)
    return begin[owner] + step * STRIDE, np.minimum(WINDOW, n[owner] - step * STRIDE), owner


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 * np.tanh(0.5 * x) + 0.5


def new_network(seed: int = 7) -> dict[str, np.ndarray]:
    draw = np.random.default_rng(seed)
    weights = {}
    for side in ("forward", "backward"):
        weights[f"{side}_in"] = draw.normal(0, 0.4, (INPUTS, 3 * HIDDEN))
        weights[f"{side}_state"] = draw.normal(0, 0.3, (HIDDEN, 3 * HIDDEN))
    weights |= {"attend": draw.normal(0, 0.3, 2 * HIDDEN), "out": draw.normal(0, 0.3, 2 * HIDDEN), "bias": np.zeros(1)}
    return {name: w.astype(np.float32) for name, w in weights.items()}


def _gather(inputs: np.ndarray, first: np.ndarray, length: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Rows of each window, step by step, and which steps hold a word."""
    steps = np.arange(WINDOW)[:, None]
    inside = steps < length
    at = np.where(inside, first + steps, len(inputs))
    return np.concatenate([inputs, np.zeros((1, inputs.shape[1]), inputs.dtype)])[at], inside


def _run_side(entering: np.ndarray, state: np.ndarray, order: range, keep: list | None) -> np.ndarray:
    """States of a gated recurrent layer at each step; ``keep`` gets what training needs."""
    h = np.zeros((entering.shape[1], HIDDEN), entering.dtype)
    states = np.empty((len(entering), *h.shape), entering.dtype)
    for t in order:
        gates = _sigmoid(entering[t, :, : 2 * HIDDEN] + h @ state[:, : 2 * HIDDEN])
        update, reset = gates[:, :HIDDEN], gates[:, HIDDEN:]
        fresh = np.tanh(entering[t, :, 2 * HIDDEN :] + (reset * h) @ state[:, 2 * HIDDEN :])
        if keep is not None:
            keep.append((t, h, update, reset, fresh))
        h = h + update * (fresh - h)
        states[t] = h
    return states


def forward(
    net: dict[str, np.ndarray], inputs: np.ndarray, first: np.ndarray, length: np.ndarray, keep: dict | None = None
) -> np.ndarray:
    """Probability that each window is toxic."""
    sides = []
    for side, order in (("forward", range(WINDOW)), ("backward", range(WINDOW - 1, -1, -1))):
        entering, inside = _gather(inputs @ net[f"{side}_in"], first, length)
        steps = None if keep is None else keep.setdefault(side, [])
        sides.append(_run_side(entering, net[f"{side}_state"], order, steps))
    states = np.concatenate(sides, axis=2)
    heed = np.where(inside, states @ net["attend"], -1e4)
    heed = np.exp(heed - heed.max(axis=0))
    heed /= heed.sum(axis=0)
    pooled = np.einsum("tb,tbh->bh", heed, states)
    result = _sigmoid(pooled @ net["out"] + net["bias"][0])
    if keep is not None:
        keep |= {"states": states, "heed": heed, "pooled": pooled}
    return result


def gradients(
    net: dict[str, np.ndarray], inputs: np.ndarray, first: np.ndarray, length: np.ndarray, toxic: np.ndarray
) -> dict[str, np.ndarray]:
    """Gradient of the mean cross-entropy by back-propagation through time."""
    kept: dict = {}
    error = (forward(net, inputs, first, length, kept) - toxic) / len(toxic)
    states, heed = kept["states"], kept["heed"]
    pooled = error[:, None] * net["out"]
    pull = np.einsum("tbh,bh->tb", states, pooled)
    pull = heed * (pull - (heed * pull).sum(axis=0))
    into = heed[:, :, None] * pooled + pull[:, :, None] * net["attend"]
    grads = {"out": kept["pooled"].T @ error, "bias": error.sum(keepdims=True), "attend": np.einsum("tb,tbh->h", pull, states)}
    read, _ = _gather(inputs, first, length)
    for number, side in enumerate(("forward", "backward")):
        state = net[f"{side}_state"]
        grads[f"{side}_in"], grads[f"{side}_state"] = np.zeros_like(net[f"{side}_in"]), np.zeros_like(state)
        carried = np.zeros((len(error), HIDDEN), np.float32)
        for t, h, update, reset, fresh in reversed(kept[side]):
            carried = carried + into[t, :, number * HIDDEN : (number + 1) * HIDDEN]
            to_fresh = carried * update * (1 - fresh**2)
            through = to_fresh @ state[:, 2 * HIDDEN :].T
            to_update = carried * (fresh - h) * update * (1 - update)
            to_reset = through * h * reset * (1 - reset)
            gates = np.concatenate([to_update, to_reset], axis=1)
            grads[f"{side}_in"] += read[t].T @ np.concatenate([gates, to_fresh], axis=1)
            grads[f"{side}_state"][:, : 2 * HIDDEN] += h.T @ gates
            grads[f"{side}_state"][:, 2 * HIDDEN :] += (reset * h).T @ to_fresh
            carried = carried * (1 - update) + through * reset + gates @ state[:, : 2 * HIDDEN].T
    return grads


@dataclass
class Model:
    """Evidence tables and network weights; ``net`` is None where nothing could be learned."""

    words: np.ndarray
    sequences: np.ndarray
    net: dict[str, np.ndarray] | None
    share: float


def train(texts: list[str | None], toxic: np.ndarray, seed: int = 7) -> Model:
    """Learn from labelled texts.

    Evidence for a training text comes from the other folds, so that the network sees
    it as it will be for new texts. Each text trains by the window with the most evidence.
    """
    share = float(toxic.mean()) if len(toxic) else 0.0
    empty = np.zeros(1 << TABLE_LOG2, np.float32)
    if share in (0.0, 1.0):
        return Model(empty, empty, None, share)
    fold = np.arange(len(texts)) % FOLDS
    parts, words, sequences = [], 0, 0
    for chosen in (np.flatnonzero(fold == number) for number in range(min(FOLDS, len(texts)))):
        read = read_words([texts[i] for i in chosen])
        own = count_texts(read, toxic[chosen])
        words, sequences = words + own[0], sequences + own[1]
        parts.append((read, toxic[chosen], own))
    examples = []
    for read, labels, own in parts:
        inputs = word_inputs(read, evidence(words - own[0], share), evidence(sequences - own[1], share))
        first, length, owner = windows_of(read.text, len(labels))
        strength = np.concatenate([[0], np.cumsum(np.maximum(inputs[:, :2], 0).sum(axis=1) ** 2)])
        order = np.lexsort((-(strength[first + length] - strength[first]), owner))
        best = order[np.unique(owner[order], return_index=True)[1]]
        rows, _ = _gather(inputs, first[best], length[best])
        examples.append((rows.swapaxes(0, 1).reshape(-1, INPUTS), length[best], labels))
    inputs, length, labels = (np.concatenate(parts) for parts in zip(*examples))
    first = np.arange(len(labels)) * WINDOW
    net, draw = new_network(seed), np.random.default_rng(seed)
    mean, square = ({name: np.zeros_like(w) for name, w in net.items()} for _ in range(2))
    step = 0
    batch = min(128, max(16, len(labels) // 16))
    for _ in range(max(EPOCHS, 600 * batch // len(labels))):
        for part in np.array_split(draw.permutation(len(labels)), max(1, len(labels) // batch)):
            step += 1
            rows = inputs.reshape(-1, WINDOW, INPUTS)[part].reshape(-1, INPUTS)
            found = gradients(net, rows, first[: len(part)], length[part], labels[part])
            for name, g in found.items():
                mean[name] = 0.9 * mean[name] + 0.1 * g
                square[name] = 0.99 * square[name] + 0.01 * g * g
                move = mean[name] / (1 - 0.9**step) / (np.sqrt(square[name] / (1 - 0.99**step)) + 1e-8)
                net[name] = (net[name] - 0.01 * move).astype(np.float32)
    return Model(evidence(words, share), evidence(sequences, share), net, share)


def score_texts(model: Model, texts: list[str | None]) -> np.ndarray:
    """Score of each text's worst window."""
    result = np.full(len(texts), model.share)
    if model.net is None:
        return result
    start = 0
    while start < len(texts):
        stop, size = start, 0
        while stop < len(texts) and (stop == start or size + len(texts[stop] or "") <= CHARACTERS_AT_ONCE):
            size += len(texts[stop] or "")
            stop += 1
        read = read_words(texts[start:stop])
        inputs = word_inputs(read, model.words, model.sequences)
        first, length, owner = windows_of(read.text, stop - start)
        worst = np.zeros(stop - start)
        for at in range(0, len(first), WINDOWS_AT_ONCE):
            part = slice(at, at + WINDOWS_AT_ONCE)
            low, high = first[part].min(), (first[part] + length[part]).max()
            np.maximum.at(worst, owner[part], forward(model.net, inputs[low:high], first[part] - low, length[part]))
        # A text without words has nothing to judge: it keeps the share of toxic labels.
        result[start:stop] = np.where(np.bincount(read.text, minlength=stop - start) > 0, worst, model.share)
        start = stop
    return result


def learn_toxicity(
    docs: DataFrame, labels: DataFrame, id_col: str, text_col: str, label_col: str, sample_rows: int = 6000
) -> Model:
    """Train on about ``sample_rows`` labelled documents, chosen by a hash of their id."""
    known = labels.where(F.col(label_col).isNotNull() & F.col(id_col).isNotNull() & ~held_out(F.col(id_col)))
    known = known.groupBy(F.col(id_col).alias("id")).agg(F.max(label_col).alias("label"))
    reach = int(1_000_003 * min(1.0, sample_rows / max(1, known.count())))
    chosen = known.where(F.pmod(F.xxhash64("id"), F.lit(1_000_003)) < reach)
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    # The sample's size is bounded, so it may go to every task.
    rows = texts.join(F.broadcast(chosen), "id").select("id", "text", "label").toPandas().sort_values(["id", "text"])
    return train(rows["text"].tolist(), (rows["label"].to_numpy() > 0).astype(np.int64))


def toxicity_report(
    docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text", label_col: str = "toxic"
) -> DataFrame:
    """Return ``id, held_out, score, predicted`` for each document."""
    model = learn_toxicity(docs, labels, id_col, text_col, label_col)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches):
            score = score_texts(model, batch.column("text").to_pylist())
            yield pa.RecordBatch.from_arrays([batch.column("id"), pa.array(score.astype(np.float64))], ["id", "score"])

    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    scored = texts.mapInArrow(run, f"id {texts.schema['id'].dataType.simpleString()}, score double")
    return scored.select(
        F.col("id").alias(id_col),
        held_out(F.col("id")).alias("held_out"),
        "score",
        (F.col("score") >= 0.5).cast("int").alias("predicted"),
    )
