"""Similarity joins, resampling and lexical search against brute force, on rows that the tests make up."""

from __future__ import annotations

import hashlib
import math
import random
import re
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from tripwise.llm import importance, lexical_search, ngram_join, set_links

# Extra columns have the names that the operators use inside.
SCHEMA = ("doc_id long, text string, id string, group string, bucket int, size int, component string, "
          "elements string, weight int, score int, rank int, item string, hit boolean")
CAPITALS = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
BASE = " ".join(f"word{i * i % 97}" for i in range(120))
ODD = [
    (1, "one small text"), (2, "ONE small\ttext"), (2, "one small text"), (3, None), (4, ""), (None, "no id here"),
    (None, "one small text"), (5, " \n\x0b "), (6, "two words"), (7, "Two  words"), (8, "ünï 中文 Ünï, x"), (9, "a" * 3000),
    (10, BASE), (11, BASE + " end"), (12, "begin " + BASE), (13, " ".join(str(i) for i in range(30_000))), (14, "\x00 \x1c,;"),
]


def table(spark, rows, parts=3):
    return spark.createDataFrame([(i, t, *[None] * 11) for i, t in rows], SCHEMA).repartition(parts)


def ngrams(text, n=3):
    words = re.findall(r"[^\x20\x09-\x0D]+", (text or "").translate(CAPITALS))
    return set(zip(*(words[k:] for k in range(n)))) if len(words) >= n else {tuple(words)} - {()}


def terms(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").translate(CAPITALS))


def components(rows, percent):
    """The smallest id that each row is linked with, by comparing all pairs."""
    sets, first = [ngrams(t) for _, t in rows], list(range(len(rows)))
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if a and b and first[i] != first[j] and 100 * len(a & b) >= percent * len(a | b):
                first = [first[j] if f == first[i] else f for f in first]
    ids = {f: min((i for (i, _), g in zip(rows, first, strict=True) if g == f and i is not None), default=None) for f in set(first)}
    return [ids[f] for f in first]


def edited_copies():
    """Groups of texts with up to nine changed words, and of short texts that differ by one word."""
    rng, rows = random.Random(1), []
    for family in range(8):
        base = [f"w{rng.randrange(400)}" for _ in range(rng.choice([12, 25, 60, 150]))]
        for _ in range(15):
            text = list(base)
            for _ in range(rng.randint(0, 9)):
                text[rng.randrange(len(text))] = f"e{rng.randrange(99)}"
            rows.append((len(rows), " ".join(text)))
            rows.append((len(rows), " ".join(base + [f"e{rng.randrange(9)}"])))
    return rows


@pytest.mark.parametrize("block", [1024, 7])
def test_ngram_join_equals_all_pairs(spark, monkeypatch, block):
    monkeypatch.setattr(set_links, "BLOCK_SETS", block)
    rows = edited_copies()
    result = {r.doc_id: r for r in ngram_join.linked_documents(table(spark, rows)).collect()}
    assert [result[i].component_id for i, _ in rows] == components(rows, 90)
    assert [result[i].n_shingles for i, _ in rows] == [len(ngrams(t)) for _, t in rows]


def test_ngram_join_of_odd_rows(spark):
    result = ngram_join.linked_documents(table(spark, ODD)).collect()
    wanted = Counter((i, len(ngrams(t)), c) for (i, t), c in zip(ODD, components(ODD, 90), strict=True))
    assert Counter(tuple(r) for r in result) == wanted
    assert ngram_join.linked_documents(table(spark, [])).count() == 0


def test_cells_keep_every_link():
    # Sets that differ as much as linked sets may, at all small sizes.
    rng = np.random.default_rng(2)
    for percent in (90, 80, 50):
        for size in [*range(1, 60), 500]:
            common = rng.integers(0, 2 ** 63, size, dtype=np.uint64)
            more = rng.integers(0, 2 ** 63, size * 100 // percent - size, dtype=np.uint64)
            cut = rng.integers(0, len(more) + 1)
            sets = [np.unique(np.concatenate([common, part])) for part in (more[:cut], more[cut:])]
            text = np.repeat([0, 1], [len(s) for s in sets])
            owner, key = ngram_join.cell_keys(text, np.concatenate(sets), 2, percent)
            assert set(key[owner == 0]) & set(key[owner == 1])


def test_overlaps_in_tiles(monkeypatch):
    monkeypatch.setattr(set_links, "TILE", 8)
    rng = random.Random(3)
    sets = [{rng.randrange(40) for _ in range(30)} for _ in range(30)] + [set(range(40)), set(range(1, 40)), {99}]
    row = np.array([i for i, s in enumerate(sets) for _ in s])
    for percent in (50, 60, 75, 97):
        alike = set_links.overlapping(row, np.array([x for s in sets for x in s], np.uint64), len(sets), percent)
        assert alike.tolist() == [[a is not b and 100 * len(a & b) >= percent * len(a | b) for b in sets] for a in sets]


def test_resampling_equals_brute_force(spark):
    rng = random.Random(4)
    rows = [(i, " ".join(rng.choice(["The", "river", "x1", "é", f"w{rng.randrange(300)}"]) for _ in range(rng.randint(0, 60))))
            for i in range(300)] + ODD
    target = [(i, "the RIVER, and the é") for i in range(5)]
    for longest in (1, 2, 3):
        def hashed(text):
            words = terms(text)
            runs = [" ".join(words[i:i + n]) for n in range(1, longest + 1) for i in range(len(words) - n + 1)]
            return [zlib.crc32(r.encode()) % 500 for r in runs]
        s, t = (Counter(b for _, text in part for b in hashed(text)) for part in (rows, target))
        gain = [math.floor(1000 * math.log((t[b] + 1) * (s.total() + 500) / ((s[b] + 1) * (t.total() + 500)))) for b in range(500)]
        wanted = []
        for i, text in rows:
            noise = int(hashlib.sha256(f"7:{'' if i is None else i}".encode()).hexdigest()[:8], 16)
            weight = sum(gain[b] for b in hashed(text))
            wanted.append((i, len(hashed(text)), weight, weight + math.floor(-1000 * math.log(-math.log((noise + 0.5) / 2 ** 32)))))
        result = importance.resample(table(spark, rows), table(spark, target), 25, 20, longest, 500, 7).collect()
        assert Counter((r.doc_id, r.n_features, r.weight, r.score) for r in result) == Counter(wanted)
        fit = sorted((-score, i is None, i or 0) for (i, text), (_, _, _, score) in zip(rows, wanted, strict=True) if len(terms(text)) >= 20)
        drawn = sorted((r["rank"], -r.score, r.doc_id is None, r.doc_id or 0) for r in result if r["rank"] is not None)
        assert drawn == [(k + 1, *row) for k, row in enumerate(fit[:len(fit) // 4])]


def test_resampling_of_empty_tables(spark):
    none = table(spark, [])
    assert importance.resample(none, none).count() == 0
    rows = importance.resample(table(spark, ODD), none, longest=2).collect()
    assert len(rows) == len(ODD) and all(r.n_features == 0 for r in rows if not r.n_words)


def search_all(documents, items, k):
    words = [Counter(terms(t)) for _, t in documents]
    n, total = sum(1 for w in words if w), sum(w.total() for w in words)
    df = Counter(t for w in words for t in w)
    found = []
    for item, text in items:
        scores = []
        for (i, _), w in zip(documents, words, strict=True):
            length = 10 + 90 * w.total() * n // max(1, total)
            score = sum(math.floor(1000 * math.log((2 * n + 2) / (2 * df[t] + 1))) * (10 ** 9 * w[t] // (1000 * w[t] + 8 * length))
                        for t in set(terms(text)) & set(w))
            scores += [(-score, i is None, i)] if score > 0 else []
        found += [(item, r + 1, i, -s) for r, (s, _, i) in enumerate(sorted(scores, key=lambda x: (x[0], x[1], x[2] or 0))[:k])]
    return Counter(found)


def test_search_equals_brute_force(spark, monkeypatch):
    rng = random.Random(5)
    documents = [(i // 2, " ".join(f"w{min(rng.randrange(200), rng.randrange(200))}" for _ in range(rng.randint(0, 30))))
                 for i in range(400)] + [(1000 + i, "same Text w3") for i in range(30)] + ODD
    items = [(i, " ".join(f"W{rng.randrange(200)}" for _ in range(12))) for i in range(20)]
    items += [(20, "same text"), (20, "same text"), (21, None), (22, "nowhere-to-be-found"), (None, "w3 w4"), (23, "ünï Ünï")]
    queries = spark.createDataFrame([(i, t, 0, 0) for i, t in items], "item_id int, text string, rank int, score int")
    for name, value in [("TILE_ITEMS", 7), ("TILE_TERMS", 16), ("TILE_DOCUMENTS", 25)]:
        monkeypatch.setattr(lexical_search, name, value)
    wanted = search_all(documents, items, 10)
    assert Counter(map(tuple, lexical_search.search(table(spark, documents), queries).collect())) == wanted
    monkeypatch.setattr(lexical_search, "ITEM_BYTES", 300)
    assert Counter(map(tuple, lexical_search.search(table(spark, documents, 5), queries).collect())) == wanted


def test_search_in_and_for_nothing(spark):
    queries = spark.createDataFrame([("a", "one text")], "item_id string, text string")
    assert lexical_search.search(table(spark, []), queries).count() == 0
    assert lexical_search.search(table(spark, ODD), queries.limit(0)).count() == 0


def test_words_of_a_slice():
    from tripwise.llm.words import LETTERS_AND_DIGITS, split_words
    text, word, words = split_words(pa.array(["skipped", "Ab-ab", "", "éX ab"]).slice(1), LETTERS_AND_DIGITS)
    assert [(t, words[int(w)].as_py()) for t, w in zip(text.tolist(), word, strict=True)] == [(0, "ab"), (0, "ab"), (2, "éx"), (2, "ab")]
