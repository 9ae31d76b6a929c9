"""Infer the mixture of languages in each text.

Every word gets a likelihood under each language from the three-letter sequences around
its letters. A document is a mixture of languages that emit its words, whose shares
expectation-maximisation estimates. Languages are added to a document's set, largest share
first, as long as the penalised likelihood (BIC) rises.

Texts that are null or hold no letters get the language ``und``, score 0 and no shares.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablelens.llm.batches import small_batches

UNKNOWN = "und"
BINS_LOG2 = 16
SMOOTHING = 0.1
STEPS = 12
# Characters that are scored at a time within a task; bounds its memory only.
CHARACTERS_AT_ONCE = 1_000_000


def held_out(id_col: Column, folds: int = 5) -> Column:
    """True for ids of the fold that learning leaves out, and for null ids."""
    return F.coalesce(F.crc32(id_col.cast("string").cast("binary")) % folds == 0, F.lit(True))


@lru_cache(maxsize=1)
def letters() -> np.ndarray:
    """Whether each code point is a letter."""
    return np.fromiter((chr(c).isalpha() for c in range(0x110000)), np.bool_, 0x110000)


def _sequences(texts: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Bin of the sequence around each letter, where each word begins, and its text."""
    lowered = [t.lower() for t in texts]
    codes = np.frombuffer(("\0" + "\0".join(lowered) + "\0").encode("utf-32-le", "surrogatepass"), np.uint32)
    is_letter = letters()[codes]
    held = np.where(is_letter, codes, 0).astype(np.uint64)
    at = np.flatnonzero(is_letter)
    mixed = held[at - 1] * np.uint64(0x9E3779B97F4A7C15)
    mixed += held[at] * np.uint64(0xC2B2AE3D27D4EB4F)
    mixed += held[at + 1] * np.uint64(0x165667B19E3779F9)
    mixed ^= mixed >> np.uint64(29)
    mixed *= np.uint64(0xBF58476D1CE4E5B9)
    bins = (mixed >> np.uint64(64 - BINS_LOG2)).astype(np.int64)
    words = np.flatnonzero(held[at - 1] == 0)
    ends = np.cumsum([len(t) + 1 for t in lowered])
    return bins, words, np.searchsorted(ends, at[words], side="right")


def _slices(texts: list[str]) -> Iterator[tuple[int, int]]:
    start = size = 0
    for i, text in enumerate(texts):
        if size and size + len(text) > CHARACTERS_AT_ONCE:
            yield start, i
            start, size = i, 0
        size += len(text)
    if start < len(texts):
        yield start, len(texts)


def learn_languages(
    docs: DataFrame, text_col: str, lang_col: str, id_col: str, rows_per_language: int = 2000
) -> tuple[list[str], np.ndarray]:
    """Return the languages and a table of log-likelihoods, one row per sequence bin.

    Learning reads about ``rows_per_language`` documents of each language, chosen by a hash
    of their id; the driver receives the counts of 65,536 bins per language.
    """
    known = docs.select(F.col(text_col).alias("text"), F.col(lang_col).alias("lang"), F.col(id_col).alias("id")).where(
        F.col("lang").isNotNull() & F.col("text").isNotNull() & (F.col("lang") != UNKNOWN)
    )
    sizes = {r["lang"]: r["n"] for r in known.groupBy("lang").agg(F.count(F.lit(1)).alias("n")).collect()}
    if not sizes:
        return [], np.zeros((1 << BINS_LOG2, 0), np.float32)
    languages = sorted(sizes)
    share = F.coalesce(
        *(F.when(F.col("lang") == name, F.lit(min(1.0, rows_per_language / sizes[name]))) for name in languages)
    )
    chosen = known.where(F.pmod(F.xxhash64("id"), F.lit(1_000_003)) < share * 1_000_003)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals: dict[str, np.ndarray] = {}
        for batch in small_batches(batches):
            texts = batch.column("text").to_pylist()
            for text, name in zip(texts, batch.column("lang").to_pylist()):
                bins, _, _ = _sequences([text])
                totals.setdefault(name, np.zeros(1 << BINS_LOG2, np.int64))
                totals[name] += np.bincount(bins, minlength=1 << BINS_LOG2)
        for name, counts in totals.items():
            used = np.flatnonzero(counts)
            yield pa.RecordBatch.from_arrays(
                [pa.array([name] * len(used), pa.string()), pa.array(used), pa.array(counts[used])],
                ["lang", "bin", "n"],
            )

    counted = (
        chosen.mapInArrow(count, "lang string, bin long, n long").groupBy("lang", "bin").agg(F.sum("n").alias("n"))
    ).toPandas()
    table = np.full((1 << BINS_LOG2, len(languages)), SMOOTHING)
    column = counted["lang"].map({name: i for i, name in enumerate(languages)}).to_numpy(np.int64)
    table[counted["bin"].to_numpy(np.int64), column] += counted["n"].to_numpy()
    return languages, np.log(table / table.sum(axis=0)).astype(np.float32)


def _fit(likelihood: np.ndarray, doc: np.ndarray, first: np.ndarray, n: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Shares of each column per document, and the log-likelihood they reach."""
    shares = np.full((len(n), likelihood.shape[1]), 1 / likelihood.shape[1], np.float32)
    for _ in range(STEPS):
        joint = likelihood * shares[doc]
        joint /= joint.sum(axis=1, keepdims=True)
        shares = np.add.reduceat(joint, first, axis=0) / n[:, None]
    reached = np.log(np.maximum((likelihood * shares[doc]).sum(axis=1), 1e-30))
    return shares, np.add.reduceat(reached, first)


def infer_mixture(likelihood: np.ndarray, doc: np.ndarray, size: int) -> np.ndarray:
    """Shares of the languages selected for each of ``size`` documents, from word likelihoods.

    ``doc`` gives each word's document in ascending order; documents without words stay 0.
    """
    result = np.zeros((size, likelihood.shape[1]), np.float32)
    if not len(doc):
        return result
    present, first, n = np.unique(doc, return_index=True, return_counts=True)
    local = np.repeat(np.arange(len(present)), n)
    full, _ = _fit(likelihood, local, first, n)
    order = np.argsort(-full, axis=1, kind="stable")
    top = order[:, :1]
    reached = np.add.reduceat(np.log(np.maximum(likelihood[np.arange(len(local)), top[local, 0]], 1e-30)), first)
    result[present, top[:, 0]] = 1
    open_docs = np.arange(len(present))
    for k in range(2, likelihood.shape[1] + 1):
        taken = np.isin(local, open_docs)
        n_open = n[open_docs]
        doc_open = np.repeat(np.arange(len(open_docs)), n_open)
        first_open = np.concatenate([[0], np.cumsum(n_open)[:-1]])
        columns = order[open_docs, :k]
        part = np.take_along_axis(likelihood[taken], columns[doc_open], axis=1)
        shares, better = _fit(part, doc_open, first_open, n_open)
        gains = better - reached[open_docs] > 0.5 * np.log(n_open + 1) + 1
        if not gains.any():
            break
        open_docs, shares, columns = open_docs[gains], shares[gains], columns[gains]
        reached[open_docs] = better[gains]
        result[present[open_docs]] = 0
        np.put_along_axis(rows := result[present[open_docs]], columns, shares, axis=1)
        result[present[open_docs]] = rows
    return result


# No word rules a language out: a mixture without its language would have no likelihood at all.
LEAST_LIKELIHOOD = 1e-20


def _score(texts: list[str], table: np.ndarray) -> np.ndarray:
    shares = np.zeros((len(texts), table.shape[1]), np.float32)
    for start, stop in _slices(texts):
        bins, words, doc = _sequences(texts[start:stop])
        if not len(words):
            continue
        logs = np.add.reduceat(table[bins], words, axis=0)
        logs -= logs.max(axis=1, keepdims=True)
        shares[start:stop] = infer_mixture(np.maximum(np.exp(logs), LEAST_LIKELIHOOD), doc, stop - start)
    return shares


def identify_languages(docs: DataFrame, languages: list[str], table: np.ndarray, text_col: str = "text") -> DataFrame:
    """Append ``lang_pred``, ``score`` (the share of that language) and ``lang_shares``."""
    added = "lang_pred string, score double, lang_shares array<struct<lang:string,share:float>>"
    names = [n for n in docs.columns if n not in ("lang_pred", "score", "lang_shares")]
    schema = docs.select(names).schema
    for field in docs.sparkSession.createDataFrame([], added).schema:
        schema = schema.add(field)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches):
            shares = _score([t or "" for t in batch.column(text_col).to_pylist()], table)
            best = shares.argmax(axis=1) if languages else np.zeros(len(shares), np.int64)
            score = shares.max(axis=1, initial=0).astype(np.float64)
            pred = [languages[b] if s > 0 else UNKNOWN for b, s in zip(best, score)]
            found = [
                [{"lang": languages[i], "share": float(row[i])} for i in np.argsort(-row, kind="stable") if row[i] > 0]
                for row in shares
            ]
            columns = [pa.array(pred, pa.string()), pa.array(score), pa.array(found, _SHARES)]
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(n) for n in names), *columns], [*names, "lang_pred", "score", "lang_shares"]
            )

    return docs.mapInArrow(run, schema)


_SHARES = pa.list_(pa.struct([("lang", pa.string()), ("share", pa.float32())]))


def language_report(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", lang_col: str = "lang") -> DataFrame:
    """Learn from the documents outside the held-out fold and predict every document."""
    languages, table = learn_languages(docs.where(~held_out(F.col(id_col))), text_col, lang_col, id_col)
    return identify_languages(
        docs.select(id_col, text_col, held_out(F.col(id_col)).alias("held_out")), languages, table, text_col
    ).select(id_col, "held_out", "lang_pred", "score", "lang_shares")


def keep_identified(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", lang_col: str = "lang") -> DataFrame:
    """Drop the documents whose language can't be told, and fill ``lang_col`` where it is null."""
    languages, table = learn_languages(docs.where(~held_out(F.col(id_col))), text_col, lang_col, id_col)
    # Numbered names, so that columns called like a result keep their values.
    names = {c: f"c{i}" for i, c in enumerate(docs.columns)}
    found = identify_languages(docs.toDF(*names.values()), languages, table, names[text_col]).where(F.col("lang_pred") != UNKNOWN)
    filled = F.coalesce(names[lang_col], "lang_pred")
    return found.select(*((filled if c == lang_col else F.col(n)).alias(c) for c, n in names.items()))
