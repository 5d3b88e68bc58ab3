"""Corpus operators against brute-force versions, on small rows that each test makes up."""

from __future__ import annotations

import hashlib
import os
import random
import re
import tracemalloc
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from tripwise.llm import (bag_minhash, bpe, components, exact_dedup, fingerprints, mixing, near_dedup, preferences,
                          pseudo_likelihood, set_links, token_files, toxicity, url_rules)

# Extra columns have the names that the operators use inside.
SCHEMA = ("doc_id long, text string, source string, sha string, row int, key string, hit boolean, copies int, "
          "text_id string, place int, _block int, component string, document string")


def words(seed: int, n: int) -> str:
    rng = random.Random(seed)
    return " ".join("".join(rng.choice("abcdeilnorst") for _ in range(rng.randint(1, 8))) for _ in range(n))


BASE = words(1, 200)
ODD = [
    (1, "one text", "a"), (2, "one text", "b"), (2, "one text", "b"), (3, None, None), (4, "", "a"),
    (None, "no id", "c"), (5, words(2, 60_000), "a"), (6, "  white \t space\n\n", ""), (7, BASE, "a"),
    (8, BASE + " end", "b"), (9, "short " + BASE, None), (10, "Ünïcode ß 中文 🙂 <|endoftext|> x", "b"),
    (11, "a" * 500, "a"), (11, "same id, other text", "a"),
]


def table(spark, rows):
    return spark.createDataFrame([(i, t, s, *[None] * 10) for i, t, s in rows], SCHEMA).repartition(3)


@pytest.fixture(scope="module")
def odd(spark):
    return table(spark, ODD).cache()


@pytest.fixture(scope="module")
def none(spark):
    return table(spark, [])


def test_exact_duplicates(odd, none):
    rows = exact_dedup.exact_duplicates(odd).collect()
    groups = defaultdict(list)
    for i, t, _ in ODD:
        groups[hashlib.sha256((t or "").encode()).hexdigest()].append(i)
    assert len(rows) == len(ODD)
    for r in rows:
        ids = groups[r.text_sha256]
        assert r.group_size == len(ids)
        assert r.keep_id == max((i for i in ids if i is not None), default=None)
    assert Counter(r.text_sha256 for r in rows if r.kept) == Counter(list(groups))
    assert exact_dedup.exact_duplicates(none).count() == 0


def test_drop_exact_duplicates_keeps_all_columns(odd, none):
    left = exact_dedup.drop_exact_duplicates(odd)
    assert left.columns == odd.columns
    assert Counter(r.text or "" for r in left.collect()) == Counter({t or "" for _, t, _ in ODD})
    assert exact_dedup.drop_exact_duplicates(none).count() == 0


def test_bpe_equals_the_library(odd, none):
    library = Tokenizer.from_file(bpe.tokenizer_path())
    rng = random.Random(3)
    signs = "aaaabbee  \n\t \u00a0\u3000\x1c\x85's'll.,!?0123éñ中🙂the"
    texts = ["".join(rng.choice(signs) for _ in range(rng.randint(0, 60))) for _ in range(2000)]
    texts += ["a" * n for n in range(40)] + [t or "" for _, t, _ in ODD]
    texts += ["".join(rng.choice("aehinorst") for _ in range(n)) for n in (200, 1000, 20_000)] + ["-" * 3000, "=" * 999 + "e" * 999]
    with open(bpe.tokenizer_path(), encoding="utf-8") as f:
        vocabulary = bpe.Vocabulary(f.read())
    for text, ids in zip(texts, vocabulary.encode_run(pa.array(texts)), strict=True):
        wanted = library.encode(text, add_special_tokens=False).ids
        assert np.frombuffer(ids, "<u4").tolist() == wanted
        assert vocabulary.decode(ids) == library.decode(wanted, skip_special_tokens=False)
    some = np.array(rng.choices(range(50_000), k=300), "<u4")      # not the ids of any text
    assert vocabulary.decode(some.tobytes()) == library.decode(some.tolist(), skip_special_tokens=False)
    digests = bpe.encode_and_decode(odd, bpe.tokenizer_path()).collect()
    assert sorted(r.decoded_sha256 for r in digests) == sorted(hashlib.sha256((t or "").encode()).hexdigest() for _, t, _ in ODD)
    assert bpe.encode_and_decode(none, bpe.tokenizer_path()).count() == 0


def test_loaded_vocabulary_stays_small():
    file = bpe.TokenizerFile(bpe.tokenizer_path())
    tracemalloc.start()
    try:
        assert len(file.vocabulary.ids) > 49_000
        held, _ = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    assert held < 40e6      # every worker holds one


def test_token_files_round_trip(spark, odd, none, out_dir):
    path = bpe.tokenizer_path(token_files.TOKENIZER_FILE)
    library = Tokenizer.from_file(path)
    token_files.write_token_files(odd, path, out_dir)
    rows = token_files.read_token_files(spark, out_dir).orderBy("start").collect()
    wanted = Counter((i, tuple(library.encode(t or "", add_special_tokens=False).ids) + (1,)) for i, t, _ in ODD)
    assert Counter((r.doc_id, tuple(np.frombuffer(r.ids, "<u4").tolist())) for r in rows) == wanted
    sizes = [len(r.ids) // 4 for r in rows]
    assert [r.start for r in rows] == [sum(sizes[:i]) for i in range(len(rows))]
    assert [r.doc_id or -1 for r in rows] == sorted(i or -1 for i, _, _ in ODD)
    token_files.write_token_files(none, path, out_dir + "-empty")
    assert token_files.read_token_files(spark, out_dir + "-empty").count() == 0


def test_words_that_end_in_a_mark_when_lower_case():
    path = bpe.tokenizer_path(token_files.TOKENIZER_FILE)
    library = Tokenizer.from_file(path)
    rng = random.Random(5)
    texts = ["".join(rng.choice("aBİıΣσé\u0307\u0301,. ,.") for _ in range(rng.randint(0, 12))) for _ in range(3000)]
    ids = token_files.TokenizerFile(path).tokenizer.encode_run(pa.array(texts + ["ALİ, x.", "AL\u0130."]))
    for text, found in zip(texts + ["ALİ, x.", "AL\u0130."], ids, strict=True):
        assert np.frombuffer(found, "<u4").tolist() == library.encode(text, add_special_tokens=False).ids, text


def test_words_are_encoded_once_and_few_at_a_time(monkeypatch):
    monkeypatch.setattr(token_files, "KEPT_BYTES", 100_000)
    path = bpe.tokenizer_path(token_files.TOKENIZER_FILE)
    words = token_files.TokenizerFile(path).tokenizer
    library, sizes = words.tokenizer, []

    class Watched:
        def encode_batch_fast(self, texts, **options):
            sizes.append(sum(map(len, texts)))
            return library.encode_batch_fast(texts, **options)

    words.tokenizer = Watched()
    rng = random.Random(6)
    names = ["".join(rng.choices("aeiklmnorstuÉß", k=7)) for _ in range(20_000)]
    texts = [" ".join(w + rng.choice(["", ",", ".", "'s", "9"]) for w in rng.choices(names, k=100)) for _ in range(500)]
    for part in (texts[:250], texts[250:], texts[:250], [], texts[:250]):
        sizes.clear()
        for text, found in zip(part, words.encode_run(pa.array(part, pa.string())), strict=True):
            assert np.frombuffer(found, "<u4").tolist() == library.encode(text, add_special_tokens=False).ids, text
        assert max(sizes, default=0) < 12 * token_files.WORDS_AT_ONCE
    words.learn(pa.array(sorted(set(texts[0].split()))))
    sizes.clear()
    list(words.encode_run(pa.array(texts[:1])))
    assert not sum(sizes)


def test_token_blocks_round_trip():
    ids = np.random.default_rng(0).integers(0, 2 ** 32, 100_000, dtype=np.uint32)
    assert (token_files.unpack_block(token_files.pack_block(ids), 0) == ids).all()
    with pytest.raises(ValueError):
        token_files.read_index(b"something else entirely\n")


def test_mixing_meets_its_targets(spark, odd, none):
    rng = random.Random(4)
    rows = [(i, words(i, rng.randint(0, 90)), rng.choice(["x", "x", "x", "y", "é", None, ""])) for i in range(900)]
    documents = table(spark, rows)
    result = mixing.mixed_words(documents).collect()
    sizes, weights = Counter(), {}
    for _, text, source in rows:
        sizes[source] += len(re.findall(mixing.WORD, text))
    for n, source in enumerate(sorted(sizes, key=lambda s: (s is None, s or ""))):
        weights[source] = mixing.WEIGHTS[n % 3]
    targets, free, left = {}, set(sizes), 1.5 * sum(sizes.values())
    while True:
        level = left / sum(weights[s] for s in free)
        full = {s for s in free if weights[s] * level > 2 * sizes[s]}
        if not full:
            break
        targets |= {s: 2 * sizes[s] for s in full}
        left, free = left - sum(2 * sizes[s] for s in full), free - full
    targets |= {s: weights[s] * level for s in free}
    source_of = {i: s for i, _, s in rows}
    taken = Counter()
    for r in result:
        assert r.target == pytest.approx(targets[source_of[r.doc_id]])
        assert r.source_size == sizes[source_of[r.doc_id]] and 0 <= r.taken <= 2 * r.size
        taken[source_of[r.doc_id]] += r.taken
    assert all(abs(taken[s] - t) <= 1 for s, t in targets.items())
    assert sorted(result) == sorted(mixing.mixed_words(documents.repartition(7)).collect())
    assert mixing.mixed_words(odd).count() == len(ODD) and mixing.mixed_words(none).count() == 0
    copies = mixing.mixed_documents(odd)
    assert copies.columns == odd.columns and {"", "  white \t space\n\n"} & {r.text for r in copies.collect()}
    assert mixing.mixed_documents(none).count() == 0


def test_schedule_is_even_everywhere(spark):
    targets = spark.createDataFrame([("a", 600.0), ("b", 300.0), ("c", 100.0), ("d", 0.001)], "source_key string, target double")
    slots = [r.source_key for r in mixing.slot_schedule(targets, 1000, 4).orderBy("slot").collect()]
    assert slots[-1] == "d"
    for at in range(0, 900, 100):
        assert abs(slots[at:at + 100].count("a") - 60) <= 3


def test_toxicity_is_learned_and_restored(spark, none):
    # Made up for the test: "blargh" and "snorf" mark toxic texts.
    rng = random.Random(5)
    rows, labels = [], []
    for i in range(1200):
        bad = i % 6 == 0
        text = words(i, 60).split()
        if bad:
            text.insert(rng.randrange(60), rng.choice(["blargh", "snorf"]))
        rows.append((i, " ".join(text), "a"))
        labels.append((i, int(bad)))
    documents = table(spark, rows)
    marked = spark.createDataFrame(labels, "doc_id long, toxic int")
    result = {r.doc_id: r for r in toxicity.score_documents(documents, marked).collect()}
    held = [(result[i].predicted, t) for i, t in labels if result[i].held_out]
    assert len(held) > 300 and sum(p != t for p, t in held) <= 2
    model = toxicity.fit_toxicity(documents, marked)
    disguised = ["you bl4rgh", "b.l.a.r.g.h", "see b l a r g h now", "SNORF!!!", "snooooorf", "$norf"]
    assert (model.score_run(pa.array(disguised)) > 0.7).all()
    assert (model.score_run(pa.array(["", "plain text", "call 555 1234", "a b c d e", "%%% ***"])) < 0.5).all()
    assert toxicity.drop_toxic(documents, marked).columns == documents.columns
    assert toxicity.score_documents(none, marked).count() == 0
    scores = toxicity.score_documents(table(spark, ODD), marked.limit(0)).collect()     # nothing to learn from
    assert len(scores) == len(ODD) and not any(r.predicted for r in scores)


def test_all_disguises_are_decoded():
    # Made up for the test: "blargh" and "zug" are the toxic words.
    x = toxicity.letters("  blargh  zug  some  plain  text  " * 50).astype(int)
    counts = np.bincount((x[:-2] * 27 + x[1:-1]) * 27 + x[2:], minlength=27 ** 3).reshape(27, 27, 27)
    model = toxicity.ToxicityModel.of_letters(counts)
    model.markers, model.heads, model.unmarked = {"blargh$": -5.0, "zug$": -5.0}, {"bla", "zug"}, -0.1
    disguised = ["b_l_a_r_g_h", "b/l/a/r/g/h", "b,l,a,r,g,h", "b~l~a~r~g~h", "blaargh", "blar.gh", "some b  l  a  r  g  h text",
                 "b\tl\ta\tr\tg\th", "some z u g text", "some\nblargh\ttext"]
    scores = model.score_run(pa.array([*disguised, "some plain text", "", " "]))
    assert [d for d, s in zip(disguised, scores) if s < 0.7] == [] and (scores[len(disguised):] < 0.5).all()


def test_url_rules(spark):
    urls = [None, "", "no scheme", "http://example.org/es/x", "HTTPS://A.EXAMPLE.ORG/en/12?q", "x://org", "x://org/",
            "http://badexample.org/es/", "http://m.site.com/de/1", "http://site.com/fr/#a", "a://b.com://c/de/", "http://com?x/de/"]
    pages = spark.createDataFrame([(i, u, "h") for i, u in enumerate(urls + urls)], "page_id long, url string, rule string")
    rules = spark.createDataFrame(url_rules.SITE_RULES, "host string, path string, verdict string")
    for r in url_rules.judge_urls(pages, rules).collect():
        rest = (urls + urls)[r.page_id] or ""
        host, path = re.match(r"([^/?#]*)([^?#]*)", rest.split("://", 1)[1] if "://" in rest else "").groups()
        fitting = [(len(h + p), h + p, v) for h, p, v in url_rules.SITE_RULES
                   if f".{host.lower()}".endswith(f".{h}") and path.startswith(p)]
        assert (r.host, r.path, r.rule, r.verdict) == (host.lower(), path, *max(fitting, default=(0, None, "allow"))[1:])
    assert url_rules.judge_urls(pages, rules.limit(0)).where("verdict = 'allow'").count() == len(pages.collect())
    assert url_rules.judge_urls(pages.limit(0), rules).count() == 0


def test_preferences_join_to_whole_conversations(spark):
    # Chat turns made up for the test.
    schema = "conv_id long, turn long, role string, text string"
    chosen = [(1, 0, "user", "hi"), (1, 1, "assistant", "hello"), (1, 2, "user", "more"), (1, 3, "assistant", "good"),
              (2, 0, "user", "x"), (3, 0, None, None), (None, 0, "user", "who"), (4, 0, "user", "only here")]
    rejected = [*chosen[:3], (1, 3, "assistant", "bad"), (2, 0, "user", "y"), (3, 0, None, None), (3, 1, "assistant", "z"),
                (None, 0, "user", "who")]
    rows = preferences.format_preferences(spark.createDataFrame(chosen, schema), spark.createDataFrame(rejected, schema)).collect()
    by_id = {r.conv_id: r for r in rows}
    assert set(by_id) == {1, 2, 3, None}
    first = by_id[1]
    assert (first.shared_turns, first.prompt.count("<|user|>")) == (3, 2)
    assert [s.text for s in first.chosen if s.trained] == ["good<|end|>\n"]
    assert [s.text for s in first.rejected if s.trained] == ["bad<|end|>\n"]
    assert by_id[2].shared_turns == 0 and not any(s.trained for s in by_id[2].chosen)
    assert by_id[3].chosen == [] and by_id[3].shared_turns == 1 and len(by_id[3].rejected) == 2
    assert by_id[None].chosen == by_id[None].rejected == []


def bag(text: str) -> Counter:
    w = text.split()
    return Counter(tuple(w[i:i + 5]) for i in range(max(1, len(w) - 4))) if w else Counter()


def weighted_jaccard(a: str, b: str) -> float:
    x, y = bag(a), bag(b)
    return sum((x & y).values()) / max(1, sum((x | y).values()))


def test_signatures_estimate_weighted_similarity():
    rng, errors = random.Random(6), []
    for seed in range(150):
        left = words(seed, rng.randint(5, 200)).split() * rng.choice([1, 1, 4])
        right = list(left)
        for _ in range(rng.randint(0, 6)):
            right[rng.randrange(len(right))] = "new"
        texts = [" ".join(left), " ".join(right)]
        signed = bag_minhash.signatures(*bag_minhash.shingle_bags(pa.array(texts)), 2)
        errors.append((signed[0] == signed[1]).mean() - weighted_jaccard(*texts))
    assert abs(np.mean(errors)) < 0.02 and np.std(errors) < 0.07


def test_near_duplicates_equal_brute_force(spark, odd, none):
    rng, rows = random.Random(7), []
    for family in range(12):
        base = words(family, 150).split()
        for _ in range(12):
            text = list(base)
            for _ in range(rng.randint(0, 6)):
                text[rng.randrange(150)] = "edit" + str(rng.randrange(1000))
            rows.append((len(rows), " ".join(text), "a"))
    links = {i: {i} for i, _, _ in rows}
    for i, a, _ in rows:
        for j, b, _ in rows[:i]:
            if weighted_jaccard(a, b) >= 0.8 and links[i] is not links[j]:
                links[i] |= links[j]
                for k in links[i]:
                    links[k] = links[i]
    result = near_dedup.near_duplicates(table(spark, rows)).collect()
    assert {r.doc_id: r.class_id for r in result} == {i: min(group) for i, group in links.items()}
    assert all(r.kept == (r.doc_id == r.class_id) for r in result)

    result = near_dedup.near_duplicates(odd).collect()
    assert len(result) == len(ODD) and {r.class_id for r in result if r.doc_id in (7, 8, 9)} == {7}
    left = near_dedup.drop_near_duplicates(odd)
    assert left.columns == odd.columns
    assert {8, 9}.isdisjoint(r.doc_id for r in left.collect())
    assert near_dedup.near_duplicates(none).count() == near_dedup.drop_near_duplicates(none).count() == 0


def test_near_duplicates_of_a_bucket_are_all_found(spark, monkeypatch):
    # All texts share one bucket, in which most are like one other text only.
    monkeypatch.setattr(near_dedup, "band_keys", lambda texts: pa.array([[1]] * len(texts), pa.list_(pa.int64())))
    monkeypatch.setattr(set_links, "BLOCK_SETS", 4)
    texts = [words(i, 100) for i in range(20)] + [words(99, 100) + f" end {i}" for i in range(15)]
    rows = [(2 * i + more, text + " more" * more, "a") for i, text in enumerate(texts) for more in (0, 1)]
    result = near_dedup.near_duplicates(table(spark, rows)).collect()
    assert {r.doc_id: r.class_id for r in result} == {i: min(i // 2 * 2, 40) for i, _, _ in rows}


@pytest.mark.parametrize("at_once", [1_000_000, 0])
def test_components_of_long_and_wide_groups(spark, monkeypatch, at_once):
    monkeypatch.setattr(components, "TASK_LINKS", at_once)
    links = [(i, i + 1) for i in range(60)] + [(100, i) for i in range(101, 160)] + [(159, 300), (500, 500)]
    found = components.connected_components(spark.createDataFrame(links, "a long, b long")).collect()
    assert {r.id: r.component for r in found} == {i: 0 for i in range(61)} | {i: 100 for i in [*range(100, 160), 300]}


def test_fingerprints(odd, none):
    ordered = sorted(((i, t or "") for i, t, _ in ODD if i not in (2, 11, None)), reverse=True)
    result = {r.doc_id: r for r in fingerprints.compare_edited(odd).collect()}
    for (i, text), (j, after) in zip(ordered, ordered[1:]):
        if {i, j} & {1, 3, 10}:
            continue        # their neighbours share an id
        half = len(text) // 2
        edited = text[:len(text) - half] + after[:half]
        assert result[i].edited_sha256 == hashlib.sha256(edited.encode()).hexdigest()
    assert fingerprints.compare_edited(odd).count() == len(ODD) and fingerprints.compare_edited(none).count() == 0
    assert result[8].near_next > 0.9 and result[9].near_next > 0.9 and result[5].near_next == 0
    assert 0.4 < result[5].near_edited < 1


def test_anchors_do_not_depend_on_their_surroundings():
    passage = words(8, 300)
    alone, inside = fingerprints.fingerprints([passage, words(9, 50) + passage + words(10, 70)])
    assert set(alone["hash"]) <= set(inside["hash"])
    assert [len(f) for f in fingerprints.fingerprints(["", "short"])] == [0, 1]


def test_short_and_much_edited_texts_share_anchors():
    for seed in range(200):
        text = words(seed, 40)[:120]
        own, half = fingerprints.fingerprints([text, text[:60] + words(seed + 1000, 40)[:60]])
        assert fingerprints.likeness(own, half, 120) > 0
    text = words(3, 1000)
    edited = "".join(text[i:i + 59] + "#" for i in range(0, len(text), 60))    # no 71 characters are left alone
    assert fingerprints.likeness(*fingerprints.fingerprints([text, edited]), len(text)) > 0.3


def test_language_model_prefers_real_order(spark, odd, none):
    # A made-up language in which each word is followed by the next of a fixed cycle.
    cycle = words(11, 40).split()
    texts = [" ".join((cycle * 4)[i % 40:i % 40 + 80]) for i in range(400)]
    documents = table(spark, [(i, t, "a") for i, t in enumerate(texts)])
    model = pseudo_likelihood.fit_masked_model(documents)
    rng = random.Random(12)
    mixed_up = [" ".join(rng.sample(t.split(), 80)) for t in texts[:50]]
    real, wrong = (model.score_run(pa.array(x))[1] for x in (texts[:50], mixed_up))
    assert (real > wrong).all()
    assert real.mean() / 80 > -0.1      # the next word is certain, so training must get close to 0
    rows = pseudo_likelihood.score_documents(odd, model).collect()
    assert len(rows) == len(ODD)
    assert all((r.mean_log_likelihood is None) == (r.n_words == 0) for r in rows)
    assert pseudo_likelihood.score_documents(none, pseudo_likelihood.fit_masked_model(none)).count() == 0


def test_pipeline_stages_keep_the_columns(spark, sf001):
    pipeline = pytest.importorskip("corpus_pipeline")
    documents = spark.read.parquet(os.path.join(sf001, "documents.parquet"))
    for _, stage in pipeline.STAGES[:-1]:
        assert stage(spark, documents, sf001).columns == documents.columns
    ids = pipeline.STAGES[-1][1](spark, documents, sf001)
    assert ids.where("decodes").count() == documents.count()
