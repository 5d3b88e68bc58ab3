"""Byte-pair encoding and decoding of whole texts.

The encoder never replays merges. An Aho-Corasick automaton finds every
vocabulary token inside a word; from the left the longest one is taken whose
boundary with the token before it is one that merging would leave open, and a
token is taken back if nothing can follow it. Two neighbours are compatible if no
merge across their boundary comes before the merges that built their edges, and a
sequence of compatible neighbours is exactly what merging produces. No position is
tried twice with the same token, so the work is linear in the text.

Decoding copies byte ranges out of one table of all tokens, found by offset.

``encode_texts`` reads a byte-level BPE file of the tokenizers library. Ids are
little-endian unsigned 32-bit integers in a binary column.
"""

from __future__ import annotations

import json
import os
import struct
from collections.abc import Iterator, Sequence
from functools import cached_property

import ahocorasick
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tripwise.sources.tables import read_table

TOKENIZER_FILE = "byte_bpe_50k.json"

# Words of byte-level BPE: contractions, then letters, digits or other signs with
# one space before them, then white space up to the last one before a word.
WORDS = regex.compile(
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\p{White_Space}\p{L}\p{N}]+"
    r"|\p{White_Space}+(?!\P{White_Space})|\p{White_Space}+")

RUN_BYTES = 4_000_000       # texts are taken in runs of about this size unless told otherwise
ENCODED_BYTES = 1_000_000   # texts encoded at once; their words and ids take up to 30 times as much memory
CACHED = 150_000            # words and token pairs remembered by a worker


def byte_letters() -> dict[str, int]:
    """The letter that stands for each byte in vocabulary files.

    Printable Latin-1 characters stand for themselves; the other bytes take the
    characters from U+0100 on, in order.
    """
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in set(plain)]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(others)}


class Vocabulary:
    """Tokens, merge order and offset table of one tokenizer file.

    Byte strings are handled as text with one character for each byte.
    """

    def __init__(self, content: str):
        stated = json.loads(content)
        letters, model = byte_letters(), stated["model"]

        def as_bytes(token: str) -> str:
            return "".join(chr(letters[c]) for c in token)

        self.ids = {as_bytes(t): i for t, i in model["vocab"].items()}
        self.special = {t["content"]: t["id"] for t in stated["added_tokens"]}
        self.specials = regex.compile("|".join(map(regex.escape, sorted(self.special, key=len, reverse=True))) or r"(?!)")
        self.merge_rank: dict[tuple[int, int], int] = {}
        self.parts: dict[int, tuple[int, int, int]] = {}    # what each token is merged from, and when
        for rank, merge in enumerate(model["merges"]):
            left, right = (as_bytes(x) for x in (merge.split(" ") if isinstance(merge, str) else merge))
            pair = self.ids[left], self.ids[right]
            self.merge_rank[pair] = rank
            self.parts.setdefault(self.ids[left + right], (*pair, rank))
        self.length = {i: len(t) for t, i in self.ids.items()}
        self.longest = max(self.length.values())
        self.automaton = ahocorasick.Automaton()
        for token, i in self.ids.items():
            self.automaton.add_word(token, i)
        self.automaton.make_automaton()
        # The next shorter token that begins a token.
        self.shorter = {i: next((self.ids[t[:n]] for n in range(len(t) - 1, 0, -1) if t[:n] in self.ids), None)
                        for t, i in self.ids.items()}
        self.compatible: dict[tuple[int, int], bool] = {}
        self.encoded: dict[str, bytes] = {}

        known = {i: t.encode("latin-1") for t, i in self.ids.items()} | {i: t.encode() for t, i in self.special.items()}
        ordered = [known.get(i, b"") for i in range(max(known) + 1)]
        self.token_bytes = np.frombuffer(b"".join(ordered), np.uint8)
        self.sizes = np.array([len(t) for t in ordered])
        self.offsets = np.cumsum(self.sizes) - self.sizes

    def _edge(self, token: int, side: int) -> list[tuple[int, float]]:
        """The tokens that lie at one edge while ``token`` is built, each with the
        rank of the merge that takes it up (infinity for the token itself).

        Edges of all tokens would take more memory than the rest of the vocabulary.
        """
        edge, taken = [(token, float("inf"))], self.parts.get(token)
        while taken:
            edge.append((taken[side], taken[2]))
            taken = self.parts.get(taken[side])
        return edge

    def fits(self, left: int, right: int) -> bool:
        """Whether merging leaves the boundary between two tokens open."""
        known = self.compatible.get((left, right))
        if known is None:
            # A merge across the boundary happens if it comes before both sides are
            # taken up by others; among equal merges the leftmost comes first.
            left_edge = self._edge(right, 0)
            known = not any(
                (rank := self.merge_rank.get((a, b))) is not None and rank < a_until and rank <= b_until
                for a, a_until in self._edge(left, 1) for b, b_until in left_edge)
            if len(self.compatible) >= CACHED:
                self.compatible.clear()
            self.compatible[left, right] = known
        return known

    def encode_word(self, word: str) -> list[int]:
        """Ids of one word, given with one character for each byte."""
        whole = self.ids.get(word)
        if whole is not None:
            return [whole]
        known, shorter, length = self.compatible, self.shorter, self.length
        found: list[int] = []
        last, at = None, 0
        reach = self.longest
        while at < len(word):
            # The search gets short parts of a word, as it copies what it is given at every restart.
            base, part = at, word[at:at + 4 * reach]
            for end, token in self.automaton.iter_long(part):
                if at + reach > base + len(part) < len(word):
                    break       # a longer token may lie across the end of this part
                end += base
                fits = last is None or known.get((last, token))
                if fits is None:
                    fits = self.fits(last, token)
                if fits:
                    at = end + 1
                else:
                    token = shorter[token]
                    while token is None or last is not None and not self.fits(last, token):
                        if token is None:       # nothing can follow the last token: take it back
                            token = found.pop()
                            at -= length[token]
                            last = found[-1] if found else None
                        token = shorter[token]
                    at += length[token]
                found.append(token)
                last = token
                if not fits:
                    break
        return found

    def encode_part(self, text: str) -> bytes:
        """Ids of a text without special tokens that begins and ends with whole words."""
        plain = text[1:].isalpha() and (text[0] == " " or text[0].isalpha())
        words = [text] if plain else WORDS.findall(text)
        encoded = []
        for word in words:
            ids = self.encoded.get(word)
            if ids is None:
                ids = pack_ids(self.encode_word(word.encode().decode("latin-1")))
                if len(word) < 50:
                    if len(self.encoded) >= CACHED:
                        self.encoded.clear()
                    self.encoded[word] = ids
            encoded.append(ids)
        return encoded[0] if len(encoded) == 1 else b"".join(encoded)

    def encode_any(self, text: str) -> bytes:
        """Ids of any text; the strings of special tokens become those tokens."""
        ids, at = [], 0
        for m in self.specials.finditer(text):
            ids += [self.encode_part(text[at:m.start()]), pack_ids([self.special[m[0]]])]
            at = m.end()
        return b"".join([*ids, self.encode_part(text[at:])])

    def encode_run(self, texts: pa.Array) -> list[bytes]:
        """Ids of each text.

        A space before a word always begins that word, so texts are cut there and
        each different piece is encoded once.
        """
        split = pc.split_pattern(texts, " ")
        sizes = split.value_lengths().to_numpy()
        starts = np.cumsum(sizes) - sizes
        pieces = split.flatten().dictionary_encode()
        words, word = pieces.dictionary.to_numpy(zero_copy_only=False).tolist(), pieces.indices.to_numpy()
        spaced = np.ones(len(word), bool)
        spaced[starts] = False
        # Where the space is followed by more white space or by nothing, or where a
        # special token may be, the cut would be wrong.
        open_end = np.array([not w or w[0].isspace() for w in words])
        apart = np.logical_or.reduceat(open_end[word] & spaced, starts)
        for token in self.special:
            apart |= pc.match_substring(texts, token).to_numpy(zero_copy_only=False)
        code = 2 * word + spaced
        place = np.zeros(2 * len(words), np.int64)
        place[code] = 1
        used = np.flatnonzero(place)
        place[used] = np.arange(len(used))
        encoded = [self.encode_part(" " + words[c >> 1] if c & 1 else words[c >> 1]) for c in used.tolist()]
        sizes = np.array([len(e) // 4 for e in encoded])
        ids = copy_ranges(np.frombuffer(b"".join(encoded), "<u4"), sizes, place[code])
        counts = np.add.reduceat(sizes[place[code]], starts)
        ends = np.cumsum(counts)
        return [self.encode_any(texts[i].as_py()) if apart[i] else ids[ends[i] - counts[i]:ends[i]].tobytes()
                for i in range(len(texts))]

    def decode(self, ids: bytes) -> str:
        """The text of ids; bytes that aren't UTF-8 become replacement characters."""
        wanted = np.frombuffer(ids, "<u4")
        return copy_ranges(self.token_bytes, self.sizes, wanted, self.offsets).tobytes().decode("utf-8", "replace")


def pack_ids(ids: list[int]) -> bytes:
    return struct.pack(f"<{len(ids)}I", *ids)


def copy_ranges(values: np.ndarray, sizes: np.ndarray, chosen: np.ndarray, offsets: np.ndarray | None = None) -> np.ndarray:
    """The chosen ranges of ``values`` one after another."""
    if offsets is None:
        offsets = np.cumsum(sizes) - sizes
    size = sizes[chosen]
    ends = np.cumsum(size)
    if not len(ends) or not ends[-1]:
        return values[:0]
    return values[np.repeat(offsets[chosen] - (ends - size), size) + np.arange(ends[-1])]


def runs(texts: pa.Array, most: int = RUN_BYTES) -> Iterator[pa.Array]:
    """``texts`` in runs of about ``most`` bytes, at least one text each."""
    ends = np.cumsum(pc.binary_length(texts).to_numpy().astype(np.int64))
    at = 0
    while at < len(texts):
        done = ends[at - 1] if at else 0
        to = max(at + 1, int(np.searchsorted(ends, done + most, "right")))
        yield texts.slice(at, to - at)
        at = to


class TokenizerFile:
    """A tokenizer file as it is sent to workers, which parse it at first use.

    A worker forgets it, with all words remembered, once its tasks no longer need it.
    """

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as f:
            self.content = f.read()

    @cached_property
    def vocabulary(self) -> Vocabulary:
        # A worker may still hold what the batches of earlier stages took.
        pa.default_memory_pool().release_unused()
        return Vocabulary(self.content)


def tokenizer_path(name: str = TOKENIZER_FILE) -> str:
    """A tokenizer file in the folder that the environment names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def encode_texts(documents: DataFrame, path: str, keep: Sequence[str] = ("doc_id",)) -> DataFrame:
    """The columns ``keep`` of each row, the ids of its text, the text decoded from them, and whether both are equal.

    The new columns are ids, decoded and exact. NULL counts as the empty text, which
    has no ids. Every row is encoded once, and results leave a task a few at a time.
    """
    shared = documents.sparkSession.sparkContext.broadcast(TokenizerFile(path))
    added = StructType().add("ids", "binary").add("decoded", "string").add("exact", "boolean")
    schema = StructType(documents.select(*keep).schema.fields + added.fields)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            vocabulary, at = shared.value.vocabulary, 0
            for run in runs(batch.column(len(keep)).fill_null(""), ENCODED_BYTES):
                ids = vocabulary.encode_run(run)
                decoded = pa.array([vocabulary.decode(x) for x in ids], pa.string())
                kept = batch.slice(at, len(run)).columns[:len(keep)]
                yield pa.RecordBatch.from_arrays(
                    [*kept, pa.array(ids, pa.binary()), decoded, pc.equal(decoded, run)], schema.names)
                at += len(run)

    return documents.select(*keep, "text").mapInArrow(encode, schema)


def encode_and_decode(documents: DataFrame, path: str) -> DataFrame:
    """Digests of the ids of each document and of the text decoded from them.

    One row per document: doc_id, n_tokens, ids_sha256, decoded_sha256. Only
    ``doc_id`` and ``text`` are read; repeated rows are encoded each for itself.
    """
    return encode_texts(documents, path).select(
        "doc_id", (F.length("ids") / 4).cast("long").alias("n_tokens"), F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2(F.col("decoded").cast("binary"), 256).alias("decoded_sha256"))


def document_tokens(spark: SparkSession, root: str) -> DataFrame:
    """Token counts and digests of all documents, encoded and decoded again."""
    return encode_and_decode(read_table(spark, root, "documents"), tokenizer_path())
