"""Hash the words and word shingles of many texts at once with numpy.

Words are runs of bytes other than ASCII white space, with A-Z in lower case.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

U = np.uint64
MIX_A, MIX_B = U(0xBF58476D1CE4E5B9), U(0x94D049BB133111EB)
# Bytes that are hashed at a time within a task; a longer text is a run of its own.
BYTES_AT_ONCE = 1 << 20
SPACES = bytes(range(9, 14))
FOLD = bytes.maketrans(SPACES + bytes(range(65, 91)), b" " * 5 + bytes(range(97, 123)))
_ODD = np.random.default_rng(20_240_601)
BYTE_VALUES = _ODD.integers(1, 1 << 63, 256, np.uint64)
STEP = U(0x9E3779B97F4A7C15)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly (the finaliser of splitmix64)."""
    x = (x ^ (x >> U(30))) * MIX_A
    x = (x ^ (x >> U(27))) * MIX_B
    return x ^ (x >> U(31))


def word_hashes(texts: list[str | None]) -> Iterator[np.ndarray]:
    """Yield the word hashes of each text; none for null texts."""
    batch: list[bytes] = []
    size = 0
    for text in texts:
        data = (text or "").encode("utf-8", "surrogatepass").translate(FOLD)
        if batch and size + len(data) > BYTES_AT_ONCE:
            yield from _hash_words(batch)
            batch, size = [], 0
        batch.append(data)
        size += len(data)
    if batch:
        yield from _hash_words(batch)


def _hash_words(batch: list[bytes]) -> list[np.ndarray]:
    data = np.frombuffer(b" " + b" ".join(batch) + b" ", np.uint8)
    space = data == 32
    edges = np.flatnonzero(space[1:] != space[:-1]) + 1
    starts, ends = edges[0::2], edges[1::2]
    if not len(starts):
        return [np.zeros(0, np.uint64) for _ in batch]
    lengths = ends - starts
    # A byte's value is mixed with its place in the word; a word's hash is the sum of them.
    place = np.arange(len(data), dtype=np.uint64)
    place -= np.repeat(np.concatenate([[0], starts]).astype(np.uint64), np.diff(np.concatenate([[0], starts, [len(data)]])))
    held = (BYTE_VALUES[data] + place * STEP) * MIX_A
    held ^= held >> U(32)
    held *= MIX_B
    held[space] = 0
    words = mix(np.add.reduceat(held, starts) + lengths.astype(np.uint64))
    cuts = np.searchsorted(starts, np.cumsum([len(b) + 1 for b in batch]), side="right")
    return np.split(words, cuts[:-1])


def shingle_hashes(words: np.ndarray, width: int = 5) -> np.ndarray:
    """Hash each run of ``width`` words in order; fewer words make one shorter run."""
    if not len(words):
        return words
    width = min(width, len(words))
    total = np.full(len(words) - width + 1, width, np.uint64)
    for k in range(width):
        total = (total ^ (total >> U(29))) * MIX_A + words[k : k + len(total)]
    return mix(total)
