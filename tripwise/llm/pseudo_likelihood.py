"""Scoring documents with a masked language model.

Each word of a text is hidden in turn and predicted from the two words before and the
two words after it. The sum of the log-probabilities is the text's pseudo-likelihood;
fluent texts score higher for each word than shuffled or garbled ones.

Words are numbered by a hash. The most frequent ones have a class each, the others
share classes. A small network predicts the class from both sides, and the word counts
of the whole corpus give the probability of the word within its class. The network is
trained on all documents, one part of them in each round: each task starts from the
same weights, learns from every word of its texts, and the weights of all tasks are
averaged. Once all parts have had their turn, rounds go on until texts that were kept
aside are no longer predicted better; a last round takes in these texts too.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripwise.llm.bag_minhash import hashed_words
from tripwise.llm.bpe import runs
from tripwise.sources.tables import read_table

WORDS = 2 ** 20         # different numbers that words are hashed to
FREQUENT = 63           # words with a class of their own
CLASSES = 128
OUTSIDE = CLASSES - 1   # what lies before and after a text
SIDE = 2                # words on either side
WIDTH = 32              # of the hidden layer
UNSEEN = 50             # one text in so many is kept aside to see when to stop
PARTS = 4               # of the texts; weights are averaged after each
SETTLED = 0.005         # gain in a word's mean log-probability that calls for another round
BATCH = 4096
RATE = 0.1


@dataclass
class MaskedModel:
    """Class of each word, its log-probability within the class, and the network.

    ``weights`` has rows of ``WIDTH``: for each place of the window one for each class
    that may stand there, then one for each class that may be predicted. ``squares``
    sums up how much each weight has moved.
    """

    word_class: np.ndarray
    in_class: np.ndarray
    weights: np.ndarray
    squares: np.ndarray

    @classmethod
    def of_counts(cls, counts: np.ndarray) -> MaskedModel:
        shared = CLASSES - FREQUENT - 1
        word_class = (FREQUENT + np.arange(WORDS) % shared).astype(np.uint8)
        word_class[np.argsort(-counts, kind="stable")[:FREQUENT]] = np.arange(FREQUENT)
        smooth = counts + 0.5
        in_class = np.log(smooth / np.bincount(word_class, smooth, CLASSES)[word_class])
        start = np.random.default_rng(0).normal(0, 0.1, ((2 * SIDE + 1) * CLASSES, WIDTH))
        return cls(word_class, in_class.astype(np.float32), start.astype(np.float32),
                   np.zeros(start.shape, np.float32))

    def windows(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Text number, word, class and surrounding classes of all words."""
        text, word = hashed_words(texts)
        word = (word % np.uint64(WORDS)).astype(np.int64)
        at = np.arange(len(word)) + SIDE * (text + 1)
        line = np.full(len(word) + SIDE * (len(texts) + 1), OUTSIDE, np.int64)
        line[at] = self.word_class[word]
        around = np.stack([line[at + k] for k in range(-SIDE, SIDE + 1) if k], 1)
        return text, word, line[at], around

    def hidden(self, around: np.ndarray) -> np.ndarray:
        total = self.weights[around[:, 0]]
        for place in range(1, 2 * SIDE):
            total = total + self.weights[place * CLASSES + around[:, place]]
        return np.tanh(total)

    def class_scores(self, hidden: np.ndarray) -> np.ndarray:
        """The logarithms of numbers in proportion to the class probabilities.

        They stay far below 88, where float32 exponentials end, as hidden values are
        at most 1 and weights are small.
        """
        return hidden @ self.weights[2 * SIDE * CLASSES:].T

    def learn(self, target: np.ndarray, around: np.ndarray) -> None:
        """One step of gradient descent, slower for weights that have moved much (Adagrad)."""
        hidden = self.hidden(around)
        error = np.exp(self.class_scores(hidden))
        error /= error.sum(axis=1, keepdims=True)
        error[np.arange(len(target)), target] -= 1
        slope = np.empty_like(self.weights)
        slope[2 * SIDE * CLASSES:] = error.T @ hidden
        back = (error @ self.weights[2 * SIDE * CLASSES:]) * (1 - hidden * hidden)
        for place in range(2 * SIDE):
            chosen = np.zeros((CLASSES, len(target)), np.float32)
            chosen[around[:, place], np.arange(len(target))] = 1
            slope[place * CLASSES:(place + 1) * CLASSES] = chosen @ back
        slope /= len(target)
        self.squares += slope * slope
        self.weights -= RATE * slope / (np.sqrt(self.squares) + 1e-6)

    def score_run(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Number of words and summed log-probability of each text."""
        text, word, target, around = self.windows(texts)
        found = self.in_class[word].astype(np.float64)
        for at in range(0, len(word), BATCH):
            part = slice(at, at + BATCH)
            scores = self.class_scores(self.hidden(around[part]))
            found[part] += scores[np.arange(len(scores)), target[part]] - np.log(np.exp(scores).sum(axis=1))
        return np.bincount(text, minlength=len(texts)), np.bincount(text, found, len(texts))


def count_words(texts: DataFrame) -> np.ndarray:
    """How often each word number occurs in all texts (at most ``WORDS`` rows reach the driver)."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(WORDS, np.int64)
        for batch in batches:
            for run in runs(batch.column(0)):
                total += np.bincount((hashed_words(run)[1] % np.uint64(WORDS)).astype(np.int64), minlength=WORDS)
        seen = np.flatnonzero(total)
        yield pa.RecordBatch.from_pydict({"word": seen, "n": total[seen]})

    found = texts.mapInArrow(count, "word long, n long").groupBy("word").agg(F.sum("n").alias("n")).toArrow()
    counts = np.zeros(WORDS)
    counts[found["word"].to_numpy()] = found["n"].to_numpy()
    return counts


def train_round(texts: DataFrame, model: MaskedModel, turn: int) -> None:
    """Train in every task on its own texts and set ``model`` to the average."""
    shared = texts.sparkSession.sparkContext.broadcast(model)

    def train(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        start = shared.value
        own = MaskedModel(start.word_class, start.in_class, start.weights.copy(), start.squares.copy())
        seen = 0
        for batch in batches:
            for run in runs(batch.column(0)):
                _, word, target, around = own.windows(run)
                chosen = np.random.default_rng((turn, len(word))).permutation(len(word))
                for at in range(0, len(chosen), BATCH):
                    part = chosen[at:at + BATCH]
                    own.learn(target[part], around[part])
                seen += len(chosen)
        if seen:
            yield pa.RecordBatch.from_pydict({
                "row": np.arange(len(own.weights)), "seen": np.full(len(own.weights), float(seen)),
                "weights": pa.array(list(np.hstack([own.weights, own.squares])), pa.list_(pa.float32()))})

    def average(rows: pa.Table) -> pa.Table:
        seen = rows["seen"].to_numpy()
        weights = np.stack(rows["weights"].to_numpy())
        mean = (weights * (seen / seen.sum())[:, None]).sum(axis=0).astype(np.float32)
        return pa.table({"row": rows["row"][:1], "weights": pa.array([mean], pa.list_(pa.float32()))})

    # Each row of the weights is averaged for itself, so no task gets whole networks.
    found = (texts.mapInArrow(train, "row long, seen double, weights array<float>")
             .groupBy("row").applyInArrow(average, "row long, weights array<float>").toArrow())
    if len(found):
        order = np.argsort(found["row"].to_numpy())
        model.weights, model.squares = np.hsplit(np.stack(found["weights"].to_numpy())[order], 2)
    shared.unpersist()


def mean_score(texts: DataFrame, model: MaskedModel) -> float | None:
    """Mean log-probability of all words; None without words."""
    scores = score_documents(texts.withColumn("doc_id", F.lit(0)), model)
    return scores.agg(F.sum("log_likelihood") / F.nullif(F.sum("n_words"), F.lit(0))).first()[0]


def fit_masked_model(documents: DataFrame) -> MaskedModel:
    """Count the words of all documents and train the network on them until it has settled."""
    texts = documents.select(F.coalesce("text", F.lit("")).alias("text"))
    model = MaskedModel.of_counts(count_words(texts))
    aside = F.pmod(F.xxhash64("text"), F.lit(UNSEEN)) == 0
    judged = texts.where(aside)
    score = mean_score(judged, model)
    if score is None:       # too few texts to keep any aside
        judged, score = texts, mean_score(texts, model)
    part = F.pmod(F.xxhash64("text", F.lit("part")), F.lit(PARTS))
    turn, gain = 0, SETTLED
    while score is not None and (turn < PARTS or gain >= SETTLED):
        train_round(texts.where(~aside & (part == turn % PARTS)), model, turn)
        new = mean_score(judged, model)
        turn, gain, score = turn + 1, new - score, new
    train_round(texts.where(aside), model, turn)
    return model


def score_documents(documents: DataFrame, model: MaskedModel) -> DataFrame:
    """One row per document: doc_id, n_words, log_likelihood and mean_log_likelihood.

    NULL counts as the empty text. A text without words has a sum of 0 and no mean.
    """
    shared = documents.sparkSession.sparkContext.broadcast(model)

    @F.arrow_udf("struct<n_words: long, log_likelihood: double>")
    def score(texts: pa.Array) -> pa.Array:
        found = [shared.value.score_run(run) for run in runs(texts.fill_null(""))]
        sizes, sums = (np.concatenate(x) for x in zip(*found)) if found else ([], [])
        return pa.StructArray.from_arrays([pa.array(sizes, pa.int64()), pa.array(sums, pa.float64())],
                                          ["n_words", "log_likelihood"])

    return (documents.select("doc_id", score("text").alias("score")).select("doc_id", "score.*")
            .withColumn("mean_log_likelihood",
                        F.when(F.col("n_words") > 0, F.col("log_likelihood") / F.col("n_words"))))


def document_likelihood(spark: SparkSession, root: str) -> DataFrame:
    """How likely the words of each document are, given the words around them."""
    documents = read_table(spark, root, "documents")
    return score_documents(documents, fit_masked_model(documents))
