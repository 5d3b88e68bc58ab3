"""Toxicity scores for texts, also when toxic words are disguised.

Words may be written with digits and signs for letters, with repeated letters, or
letter by letter with white space or signs between. This is treated as a noisy channel:
every observed sign has a few possible readings, each with a cost, which together
form a lattice, and a character language model of the corpus picks the likeliest
path through it (Viterbi decoding). A word of plain letters, none of them doubled,
has one path only and needs no decoding.

The restored text is scored with a short list of markers: words and word
beginnings that occur in toxic texts and hardly in others. The markers are learned
from a bounded sample of labelled documents; the language model counts the letters
of all documents.
"""

from __future__ import annotations

import math
import re
import unicodedata
import zlib
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tripwise.llm.bpe import runs
from tripwise.sources.tables import read_table

FIT_ROWS = 12_000           # labelled documents that the markers are learned from, at most
LEAST_PURITY = 0.9          # share of toxic texts among those with a marker
CHANCE = 0.01               # probability that any marker of a fit is a coincidence
PREFIXES = range(3, 9)      # lengths of word beginnings that can be markers
THRESHOLD = 0.7
CACHED = 300_000

# What a sign may stand for besides itself.
READINGS = {
    "0": "o", "1": "il", "3": "e", "4": "a", "5": "s", "6": "g", "7": "t", "8": "b", "9": "g",
    "@": "a", "$": "s", "!": "i", "|": "il", "+": "t", "(": "c", "€": "e", "*": "aeiou",
}
# Log-probabilities of the channel: a sign for a letter, a sign or repeated letter
# without meaning, and a break between words at a separator or at such a sign.
SIGN_COST, DROP_COST, BREAK_COST, LOST_SIGN_COST = -1.5, -0.5, -2.0, -12.0

SEPARATORS = set(" .,:;-_~*'\"/")

LETTERS = 27                # a to z, and 0 for whatever is between words
DOUBLED = re.compile(r"(.)\1")
SPELLED = re.compile(r"(?<!\S)\S(?:\s+\S){2,}(?!\S)")
WORD = re.compile(r"[^\W\d_]+")


@lru_cache(maxsize=1)
def letter_table() -> np.ndarray:
    """The letter number of each code point up to U+FFFF, accents taken off."""
    table = np.zeros(65_536, np.uint8)
    for point in range(65_536):
        base = unicodedata.normalize("NFD", chr(point).lower())[:1]
        if "a" <= base <= "z":
            table[point] = ord(base) - 96
    return table


def letters(text: str) -> np.ndarray:
    points = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), "<u4")
    return letter_table()[np.where(points < 65_536, points, 0)]


def count_letters(documents: DataFrame) -> np.ndarray:
    """How often each three letters follow each other in all documents.

    The driver gets at most one number for each of the 27^3 combinations.
    """
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(LETTERS ** 3, np.int64)
        for batch in batches:
            for run in runs(batch.column(0).drop_null()):
                x = letters(" " + "  ".join(run.to_pylist()) + " ").astype(np.int32)
                total += np.bincount((x[:-2] * LETTERS + x[1:-1]) * LETTERS + x[2:], minlength=LETTERS ** 3)
        seen = np.flatnonzero(total)
        yield pa.RecordBatch.from_pydict({"letters": seen, "n": total[seen]})

    counts = np.zeros(LETTERS ** 3)
    for row in documents.select("text").mapInArrow(count, "letters long, n long").groupBy("letters").sum("n").collect():
        counts[row[0]] = row[1]
    return counts.reshape(LETTERS, LETTERS, LETTERS)


@dataclass
class ToxicityModel:
    """A letter model and markers, each with the log-probability that it is no sign of toxicity."""

    letter_scores: np.ndarray
    markers: dict[str, float] = field(default_factory=dict)
    unmarked: float = math.log(0.5)
    heads: set[str] = field(default_factory=set)        # first three letters of the markers
    seen: dict[str, float] = field(default_factory=dict)

    @classmethod
    def of_letters(cls, counts: np.ndarray) -> ToxicityModel:
        smooth = counts + 0.1
        return cls(np.log(smooth / smooth.sum(axis=2, keepdims=True)))

    def restore(self, text: str) -> str:
        """The likeliest reading of a disguised text, in lower case."""
        score, table = self.letter_scores, letter_table()
        paths = {(0, 0): (0.0, "")}     # by the last two letters
        before = ""
        for sign in text.lower():
            own = int(table[ord(sign)]) if sign <= "\uffff" else 0
            readings = [(own, sign, 0.0)] if own else [
                *((ord(c) - 96, c, SIGN_COST) for c in READINGS.get(sign, "")),
                (0, " ", LOST_SIGN_COST if sign in READINGS else BREAK_COST)]
            # Signs between letters may mean nothing, and so may a letter that is repeated.
            drop = DROP_COST if sign == before or sign in SEPARATORS else None
            after: dict[tuple[int, int], tuple[float, str]] = {}
            for (a, b), (total, path) in paths.items():
                for letter, written, cost in readings:
                    if letter or b:
                        new = total + cost + score[a, b, letter], path + written
                    else:
                        new = total + cost, path
                    if (b, letter) not in after or new > after[b, letter]:
                        after[b, letter] = new
                if drop is not None and ((a, b) not in after or (total + drop, path) > after[a, b]):
                    after[a, b] = total + drop, path
            paths, before = after, sign
        return max((total + score[a, b, 0] * (b > 0), path) for (a, b), (total, path) in paths.items())[1].strip()

    def words(self, piece: str) -> list[str]:
        """The words of a piece without spaces, and those of its restored form."""
        bare = piece.lower()
        if bare.isalpha():
            return [bare, *WORD.findall(self.restore(bare))] if DOUBLED.search(bare) else [bare]
        bare = bare.strip("\"'!.,;:?)*%#")
        if piece[:1] in READINGS and bare[:1] not in READINGS:
            bare = piece[0] + bare      # "!diot" begins with a letter, "idiot!" ends with none
        found = WORD.findall(bare)
        return found if bare.isalpha() and not DOUBLED.search(bare) else found + WORD.findall(self.restore(bare))

    def innocence(self, words: list[str]) -> float:
        """Sum of the log-probabilities that the markers among the words mean nothing."""
        total = 0.0
        for word in words:
            if word[:3] in self.heads:
                total += min((self.markers[m] for m in marks(word) if m in self.markers), default=0.0)
        return total

    def piece_innocence(self, piece: str) -> float:
        known = self.seen.get(piece)
        if known is None:
            known = self.innocence(self.words(piece))
            if len(piece) < 50:
                if len(self.seen) >= CACHED:
                    self.seen.clear()
                self.seen[piece] = known
        return known

    def score_run(self, texts: pa.Array) -> np.ndarray:
        """Scores of texts without NULLs; each different piece is judged once."""
        split = pc.utf8_split_whitespace(texts)
        sizes = split.value_lengths().to_numpy()
        starts = np.cumsum(sizes) - sizes
        pieces = split.flatten().dictionary_encode()
        words, word = pieces.dictionary.to_numpy(zero_copy_only=False).tolist(), pieces.indices.to_numpy()
        total = np.add.reduceat(np.array([self.piece_innocence(w) for w in words])[word], starts)
        # Texts that spell a word letter by letter have single signs in a row.
        single = np.array([len(w) == 1 for w in words])[word]
        row = single.copy()
        for step in (1, 2):
            row[:-step] &= single[step:]
            row[-step:] = False
        for i in np.flatnonzero(np.logical_or.reduceat(row, starts)):
            for m in SPELLED.finditer(texts[int(i)].as_py()):
                total[i] += self.innocence(WORD.findall(self.restore(" ".join(m[0].split()))))
        return -np.expm1(total + self.unmarked)


def marks(word: str) -> list[str]:
    """What can be a marker in a word: its beginnings, and the whole word with its end."""
    return [*(word[:n] for n in PREFIXES if n <= len(word)), word + "$"]


def learn_markers(model: ToxicityModel, sample: pa.Table) -> None:
    """Set the markers of ``model`` from labelled documents (toxic, different words).

    A marker occurs almost only in toxic documents, and in too many to be a
    coincidence. Copies of one text count once, or all of its rare words would
    become markers: documents with the same rare word (that of the smallest hash)
    are taken for copies.
    """
    is_toxic = pc.greater(sample["toxic"], 0)
    toxic = sample["words"].filter(is_toxic)
    n_toxic, n_clean = len(toxic), len(sample) - len(toxic)
    if not n_toxic or not n_clean:
        model.unmarked = math.log1p(-(n_toxic + 0.5) / (len(sample) + 1))
        return
    support = Counter()
    for words in toxic:
        support.update({m for w in words.as_py() for m in marks(w)})
    support = Counter({m: n for m, n in support.items() if n >= 3})
    least = max(3, math.ceil(math.log(CHANCE / (len(support) + 1)) / math.log(n_toxic / len(sample))))
    # Clean documents stay in Arrow's memory; only one word at a time becomes an object.
    clean, common = Counter(), set()
    for found in pc.value_counts(pc.list_flatten(sample["words"].filter(pc.invert(is_toxic)))):
        word, n = found["values"].as_py(), found["counts"].as_py()
        if n > n_clean / 100:
            common.add(word)
        for m in marks(word):
            if m in support:
                clean[m] += n
    texts: dict[str, set[int]] = {
        m: set() for m, n in support.items() if n >= max(least, LEAST_PURITY * (n + clean[m]))}
    for i, words in enumerate(toxic):
        words = words.as_py()
        rare = sorted((zlib.crc32(w.encode()), w) for w in words if w not in common)
        for m in {m for w in words for m in marks(w) if m in texts}:
            texts[m].add(next((key for key, w in rare if not w.startswith(m.rstrip("$"))), -1 - i))
    kept = {m: support[m] for m, different in texts.items() if len(different) >= max(least, support[m] / 2)}
    for m, n in kept.items():
        # Of beginnings that cover the same words the longest is the most exact.
        if not any(longer.startswith(m) and longer != m and kept[longer] >= 0.9 * n for longer in kept):
            model.markers[m] = math.log((clean[m] + 0.5) / (n + clean[m] + 1))
    model.heads = {m.rstrip("$")[:3] for m in model.markers}
    missed = sum(model.innocence(words.as_py()) == 0 for words in toxic)
    model.unmarked = math.log1p(-(missed + 0.5) / (missed + n_clean + 1))


def fit_toxicity(documents: DataFrame, labels: DataFrame, fit_rows: int = FIT_ROWS) -> ToxicityModel:
    """Learn from ``documents`` and from ``labels`` (doc_id, toxic) of some of them.

    At most ``fit_rows`` labelled documents are used, chosen by a hash of their id.
    A document with several labels counts as toxic if one of them says so.
    """
    model = ToxicityModel.of_letters(count_letters(documents))
    chosen = (labels.where("doc_id is not null and toxic is not null").groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
              .orderBy(F.xxhash64("doc_id"), "doc_id").limit(fit_rows))

    def words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [sorted({w for piece in set(text.split()) for w in model.words(piece)})
                     for text in batch.column(1).to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column(0).cast(pa.int32()), pa.array(found, pa.list_(pa.string()))],
                                             ["toxic", "words"])

    sample = (documents.join(F.broadcast(chosen), "doc_id")     # at most fit_rows small rows
              .select("toxic", F.coalesce("text", F.lit("")).alias("text"))
              .mapInArrow(words, "toxic int, words array<string>").toArrow())
    learn_markers(model, sample)
    # Arrow keeps the memory of freed tables, here most of what Python holds on the driver.
    del sample
    pa.default_memory_pool().release_unused()
    return model


def toxicity_score(spark: SparkSession, model: ToxicityModel, text: str) -> Column:
    """Scores from 0 to 1 of a text column; NULL counts as the empty text."""
    shared = spark.sparkContext.broadcast(model)

    @F.arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        scores = [shared.value.score_run(run) for run in runs(texts.fill_null(""))]
        return pa.array(np.concatenate(scores) if scores else [], pa.float64())

    return score(text)


def held_out(doc_id: str = "doc_id") -> Column:
    """A fixed third of the documents whose labels are never learned from."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string")) % 3 == 1, F.lit(False))


def score_documents(documents: DataFrame, labels: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
    """One row per document: doc_id, held_out, score, predicted (1 from ``threshold`` on)."""
    model = fit_toxicity(documents, labels.where(~held_out()))
    return (documents.select("doc_id", held_out().alias("held_out"),
                             toxicity_score(documents.sparkSession, model, "text").alias("score"))
            .withColumn("predicted", (F.col("score") >= threshold).cast("int")))


def drop_toxic(documents: DataFrame, labels: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
    """``documents`` without those that score ``threshold`` or more, all columns kept."""
    model = fit_toxicity(documents, labels.where(~held_out()))
    return documents.where(toxicity_score(documents.sparkSession, model, "text") < threshold)


def document_toxicity(spark: SparkSession, root: str) -> DataFrame:
    """How likely each document is toxic, learned from the labelled ones."""
    return score_documents(read_table(spark, root, "documents"), read_table(spark, root, "labels"))
