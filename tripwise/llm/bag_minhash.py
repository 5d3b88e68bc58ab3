"""Weighted MinHash signatures of word shingles (BagMinHash).

A text is a bag: each run of five words weighs as often as it occurs. Every shingle
carries Poisson processes of points in time, one for each range of weight levels:
[0, 1), [1, 2), [2, 4), [4, 8) and so on, so that a heavy shingle needs few of them.
A point counts if its level is below the shingle's weight, and it falls on one of
the registers by chance. The first point on each register is the signature. Two
texts agree in a register with exactly the probability of their weighted Jaccard
similarity, as a shared point comes first with that probability.

Points are generated for all texts of a run at once, and only up to a time by which
nearly every register has been hit; texts with open registers go on to a later time.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

SHINGLE_WORDS = 5
REGISTERS = 80

ID_BITS = 48            # of a shingle; the upper 16 bits of a number name the text in its run
MOST_TEXTS = 2 ** 16


def mix(x: np.ndarray) -> np.ndarray:
    """Well-mixed 64-bit numbers from any 64-bit numbers."""
    x = x + np.uint64(0x9E3779B97F4A7C15)
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def fraction(x: np.ndarray) -> np.ndarray:
    """Numbers above 0, up to 1."""
    return ((x >> np.uint64(11)).astype(np.float64) + 1) * 2.0 ** -53


def hashed_words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Text number and 64-bit hash of all words, which are separated by white space."""
    split = pc.utf8_split_whitespace(texts)
    text = np.repeat(np.arange(len(texts)), split.value_lengths().to_numpy())
    pieces = split.flatten().dictionary_encode()
    words = pieces.dictionary.to_numpy(zero_copy_only=False).tolist()
    hashes = np.array([xxhash.xxh3_64_intdigest(w) if w else 0 for w in words], np.uint64)
    word = hashes[pieces.indices.to_numpy()]
    return text[word != 0], word[word != 0]


def shingle_bags(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Text number, shingle and weight of all different shingles, in this order.

    A text of fewer than five words is one shingle; one without words has none. At
    most ``MOST_TEXTS`` texts.
    """
    text, word = hashed_words(texts)
    if not len(word):
        return np.empty(0, np.int64), np.empty(0, np.uint64), np.empty(0, np.int64)
    sizes = np.bincount(text, minlength=len(texts))
    # After each text lie as many zeros as a shingle may reach beyond it.
    padded = np.zeros(len(word) + SHINGLE_WORDS * len(texts), np.uint64)
    padded[np.arange(len(word)) + SHINGLE_WORDS * text] = word
    place = np.arange(len(word)) - (np.cumsum(sizes) - sizes)[text]
    begins = (place == 0) | (place <= sizes[text] - SHINGLE_WORDS)
    at = (np.arange(len(word)) + SHINGLE_WORDS * text)[begins]
    value = np.zeros(len(at), np.uint64)
    for k in range(SHINGLE_WORDS):
        value = (value ^ padded[at + k]) * np.uint64(0x9FB21C651E98DF25)
        value ^= value >> np.uint64(32)
    both = np.sort((text[begins].astype(np.uint64) << np.uint64(ID_BITS)) | (value >> np.uint64(64 - ID_BITS)))
    first = np.flatnonzero(np.concatenate([[True], both[1:] != both[:-1]]))
    return ((both[first] >> np.uint64(ID_BITS)).astype(np.int64), both[first] & np.uint64(2 ** ID_BITS - 1),
            np.diff(np.append(first, len(both))))


def signatures(text: np.ndarray, shingle: np.ndarray, weight: np.ndarray, n_texts: int) -> np.ndarray:
    """One row of ``REGISTERS`` 64-bit numbers for each text; zeros without shingles."""
    result = np.zeros((n_texts, REGISTERS), np.uint64)
    total = np.bincount(text, weight, n_texts)
    # One process for each range of levels that begins below the weight.
    ranges = np.where(weight == 1, 1, np.ceil(np.log2(weight)).astype(np.int64) + 1)
    element = np.repeat(np.arange(len(text)), ranges)
    level = np.arange(len(element)) - np.repeat(np.cumsum(ranges) - ranges, ranges)
    low = np.where(level == 0, 0, 2.0 ** (level - 1))
    width = np.where(level == 0, 1, 2.0 ** (level - 1))
    seed = mix(shingle[element] + (level.astype(np.uint64) << np.uint64(ID_BITS)))
    text, limit = text[element], weight[element]
    until = REGISTERS * (math.log(REGISTERS) + 4) / np.maximum(total, 1)
    while len(text):
        points = []
        now = np.arange(len(text))
        state, time = seed, np.zeros(len(text))
        while len(now):
            state = mix(state)
            time = time - np.log(fraction(state)) / width[now]
            alive = time <= until[text[now]]
            now, state, time = now[alive], state[alive], time[alive]
            other = mix(~state)
            counts = low[now] + width[now] * fraction(other) <= limit[now]
            register = (mix(other) % np.uint64(REGISTERS)).astype(np.int64)
            points.append((text[now][counts] * REGISTERS + register[counts], time[counts], state[counts]))
        place, when, value = (np.concatenate(x) for x in zip(*points))
        order = np.lexsort((when, place))
        place = place[order]
        first = np.concatenate([[True], place[1:] != place[:-1]])[:len(place)]
        result.reshape(-1)[place[first]] = value[order][first]
        hit = np.bincount(place[first] // REGISTERS, minlength=n_texts)
        again = hit[text] < REGISTERS
        until = until * 2
        text, seed, width, low, limit = text[again], seed[again], width[again], low[again], limit[again]
    return result
