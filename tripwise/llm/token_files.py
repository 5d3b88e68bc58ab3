"""Token ids of a corpus in compressed binary files.

Documents are written in order of ``doc_id``, one file for each range of ids. The
ids of a file form one stream that is cut into blocks of ``BLOCK_IDS``. A block is
transposed into four byte planes, so that the nearly constant high bytes lie
together, and each plane is compressed with zstandard. The end of the file holds
the index: where each block begins, and the id and length of each document.

    block    4 x (length: u32, zstandard data), then a line feed
    index    zstandard data of: number of blocks, number of documents: u64,
             block offsets: i64 each, doc_ids: i64 each, lengths in ids: i64 each
    end      length of the index: u32, MAGIC, then a line feed

All numbers are little-endian. Spark's own writer commits the files, so a lost
executor leaves no partial file behind, and any file system that Spark reaches
will do. The line feeds come from that writer.
"""

from __future__ import annotations

import os
import struct
from collections.abc import Iterable, Iterator
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tripwise.llm.bpe import copy_ranges, runs, tokenizer_path
from tripwise.operators.lookup import bounded_broadcast
from tripwise.session import new_output_dir
from tripwise.sources.tables import read_table

TOKENIZER_FILE = "word_bpe_49k.json"
END_ID = 1
BLOCK_IDS = 65_536
MAGIC = b"IDPLANES"
NO_DOC_ID = -2 ** 63        # stands for a NULL doc_id
FILE_BYTES = 32_000_000     # of text for each file
RUN_BYTES = 8_000_000       # of text that is encoded at once
KEPT_BYTES = 8_000_000      # of pieces; beyond it, only those of the latest texts are kept
WORDS_AT_ONCE = 1000
PIECES_AT_ONCE = 200_000


def pack_block(ids: np.ndarray) -> bytes:
    """Byte planes of ids, each compressed for itself."""
    planes = np.ascontiguousarray(ids.astype("<u4").view(np.uint8).reshape(-1, 4).T)
    compress = zstandard.ZstdCompressor(level=3).compress
    return b"".join(struct.pack("<I", len(data)) + data for data in map(compress, (p.tobytes() for p in planes)))


def unpack_block(content: bytes, at: int) -> np.ndarray:
    """The ids of the block that begins at ``at``."""
    planes = []
    for _ in range(4):
        (size,) = struct.unpack_from("<I", content, at)
        planes.append(np.frombuffer(zstandard.decompress(content[at + 4:at + 4 + size]), np.uint8))
        at += 4 + size
    return np.ascontiguousarray(np.stack(planes, 1)).view("<u4").ravel()


def pack_file(documents: Iterable[tuple[int | None, bytes]]) -> Iterator[bytes]:
    """The lines of one file, from (doc_id, ids) in order; none without documents."""
    offsets, doc_ids, sizes, written, waiting = [], [], [], 0, bytearray()

    def blocks(least: int) -> Iterator[bytes]:
        nonlocal written
        while len(waiting) >= least:
            block = pack_block(np.frombuffer(bytes(waiting[:4 * BLOCK_IDS]), "<u4"))
            del waiting[:4 * BLOCK_IDS]
            offsets.append(written)
            written += len(block) + 1
            yield block

    for doc_id, ids in documents:
        doc_ids.append(NO_DOC_ID if doc_id is None else doc_id)
        sizes.append(len(ids) // 4)
        waiting += ids
        yield from blocks(4 * BLOCK_IDS)
    yield from blocks(4)
    if doc_ids:
        index = zstandard.compress(struct.pack("<QQ", len(offsets), len(doc_ids))
                                   + b"".join(np.array(x, "<i8").tobytes() for x in (offsets, doc_ids, sizes)))
        yield index + struct.pack("<I", len(index)) + MAGIC


def read_index(content: bytes) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Block offsets, doc_ids and lengths of one file."""
    end = len(content) - 1 - len(MAGIC)
    if content[end:-1] != MAGIC:
        raise ValueError("not a file of token planes, or cut off")
    (size,) = struct.unpack_from("<I", content, end - 4)
    index = zstandard.decompress(content[end - 4 - size:end - 4])
    n_blocks, n_docs = struct.unpack_from("<QQ", index)
    numbers = np.frombuffer(index, "<i8", offset=16)
    return numbers[:n_blocks], numbers[n_blocks:n_blocks + n_docs], numbers[n_blocks + n_docs:]


def unpack_file(content: bytes) -> Iterator[tuple[int | None, int, bytes]]:
    """(doc_id, ids before it in this file, ids) of each document in order."""
    offsets, doc_ids, sizes = read_index(content)
    blocks = (unpack_block(content, at) for at in offsets.tolist())
    block, used, start = np.empty(0, "<u4"), 0, 0
    for doc_id, size in zip(doc_ids.tolist(), sizes.tolist(), strict=True):
        parts, missing = [], size
        while missing:
            if used == len(block):
                block, used = next(blocks), 0
            part = block[used:used + missing]
            parts.append(part.tobytes())
            used, missing = used + len(part), missing - len(part)
        yield None if doc_id == NO_DOC_ID else doc_id, start, b"".join(parts)
        start += size


class WordTokenizer:
    """A tokenizer of lower-case words, with white space dropped and signs apart from
    letters, so that each different piece of texts between white space is encoded once.

    Pieces and their ids are kept for later texts, in arrays, as these take little room.
    Words of letters are encoded many at a time, with commas between them.
    """

    def __init__(self, content: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"      # Spark runs one task for each core
        self.tokenizer = Tokenizer.from_str(content)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        (self.comma,) = self.tokenizer.encode(",", add_special_tokens=False).ids
        self.pieces = pa.array([], pa.string())
        self.ids, self.sizes = np.empty(0, "<u4"), np.empty(0, np.int64)

    def encode_each(self, texts: pa.Array, at_once: int = 1) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts, one after the other, and how many each has."""
        ids, sizes = [np.empty(0, "<u4")], [np.empty(0, np.int64)]
        # What the tokenizer returns takes many times the room of the ids.
        for at in range(0, len(texts), at_once):
            encoded = self.tokenizer.encode_batch_fast(texts[at:at + at_once].to_pylist(), add_special_tokens=False)
            found = [np.array(e.ids, "<u4") for e in encoded]
            ids.append(np.concatenate(found))
            sizes.append(np.array([len(f) for f in found], np.int64))
        return np.concatenate(ids), np.concatenate(sizes)

    def encode_pieces(self, pieces: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The ids of different pieces, one after the other, and how many each has."""
        # Commas and full stops are words of their own after letters. But the lower case of one
        # letter ends in a mark that joins the sign after it. Such words are encoded as they are written.
        bare = pc.utf8_rtrim(pieces, ",.")
        plain = pc.and_not(pc.utf8_is_alpha(bare), pc.match_substring(bare, "İ"))
        words = pc.utf8_lower(bare.filter(plain)).dictionary_encode()
        cuts = pa.array([*range(0, len(words.dictionary), WORDS_AT_ONCE), len(words.dictionary)], pa.int32())
        lines = pc.binary_join(pa.ListArray.from_arrays(cuts, words.dictionary), ",")
        joined, _ = self.encode_each(pc.binary_join_element_wise(lines, "", ","))
        commas = np.flatnonzero(joined == self.comma)
        signs = pc.if_else(plain, pc.replace_substring_regex(pieces, "^[^,.]+", ""), pieces).dictionary_encode()
        sign_ids, sign_sizes = self.encode_each(signs.dictionary, WORDS_AT_ONCE)
        # Each word, then its comma, then all other pieces and signs, then nothing are ranges of ids.
        sizes = np.ones(2 * len(commas), np.int64)
        sizes[::2] = np.diff(commas, prepend=-1) - 1
        ranges = np.full((len(pieces), 2), len(sizes) + len(sign_sizes))
        ranges[plain.to_numpy(zero_copy_only=False), 0] = 2 * words.indices.to_numpy()
        ranges[:, 1] = len(sizes) + signs.indices.to_numpy()
        sizes = np.concatenate([sizes, sign_sizes, [0]])
        return copy_ranges(np.concatenate([joined, sign_ids]), sizes, ranges.ravel()), sizes[ranges].sum(axis=1)

    def learn(self, pieces: pa.Array) -> np.ndarray:
        """Where each of different pieces stands among those known, to which new ones are added."""
        found = pc.index_in(pieces, self.pieces)
        if self.pieces.nbytes > KEPT_BYTES:
            kept = found.drop_null()
            self.ids = copy_ranges(self.ids, self.sizes, kept.to_numpy())
            self.sizes, self.pieces = self.sizes[kept.to_numpy()], self.pieces.take(kept)
            found = pc.index_in(pieces, self.pieces)
        new = found.is_null().to_numpy(zero_copy_only=False)
        place = found.fill_null(0).to_numpy().astype(np.int64)
        place[new] = len(self.pieces) + np.arange(new.sum())
        added = pieces.filter(found.is_null())
        ids, sizes = self.encode_pieces(added)
        self.pieces = pa.concat_arrays([self.pieces, added])
        self.ids, self.sizes = np.concatenate([self.ids, ids]), np.concatenate([self.sizes, sizes])
        return place

    def encode_run(self, texts: pa.Array) -> Iterator[bytes]:
        """The ids of each text as little-endian unsigned 32-bit integers."""
        split = pc.ascii_split_whitespace(texts)
        pieces = split.flatten().dictionary_encode()
        ends = np.cumsum(split.value_lengths().to_numpy())
        del split
        place = self.learn(pieces.dictionary)
        ids, sizes, offsets = self.ids, self.sizes, np.cumsum(self.sizes) - self.sizes
        word = pieces.indices.to_numpy()
        # Copying takes several times the room of the ids, so it goes by a few texts at a time.
        done = at = 0
        while at < len(ends):
            to = max(at + 1, int(np.searchsorted(ends, done + PIECES_AT_ONCE, "right")))
            part = place[word[done:ends[to - 1]]]
            encoded = copy_ranges(ids, sizes, part, offsets)
            per_text = np.add.reduceat(sizes[part], np.concatenate([[done], ends[at:to - 1]]) - done)
            for end, n in zip(np.cumsum(per_text).tolist(), per_text.tolist(), strict=True):
                yield encoded[end - n:end].tobytes()
            done, at = int(ends[to - 1]), to


class TokenizerFile:
    """A tokenizer file as it is sent to workers, which forget it once their tasks no longer need it."""

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as f:
            self.content = f.read()

    @cached_property
    def tokenizer(self) -> WordTokenizer:
        return WordTokenizer(self.content)


def write_token_files(documents: DataFrame, tokenizer_file: str, folder: str, end_id: int = END_ID) -> None:
    """Encode all texts and write their ids to the new ``folder`` in order of doc_id.

    Each document ends with ``end_id``. NULL counts as the empty text. NULL ids
    come first; rows that share an id are ordered by a hash of their text.
    The tokenizer must be of the kind that ``WordTokenizer`` describes.
    """
    shared = documents.sparkSession.sparkContext.broadcast(TokenizerFile(tokenizer_file))
    size = documents.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    end = struct.pack("<I", end_id)

    def encoded(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[int | None, bytes]]:
        tokenizer = shared.value.tokenizer
        for batch in batches:
            doc_ids = iter(batch.column(0).to_pylist())
            for run in runs(batch.column(1), RUN_BYTES):
                for ids in tokenizer.encode_run(run):
                    yield next(doc_ids), ids + end

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for line in pack_file(encoded(batches)):
            yield pa.RecordBatch.from_arrays([pa.array([line], pa.binary())], ["line"])

    (documents.select(F.col("doc_id").cast("long"), F.coalesce("text", F.lit("")).alias("text"))
     .withColumn("tie", F.xxhash64("text"))
     .repartitionByRange(size // FILE_BYTES + 1, "doc_id", "tie").sortWithinPartitions("doc_id", "tie").select("doc_id", "text")
     .mapInArrow(pack, "line binary")
     # The text writer copies the bytes of a string as they are.
     .select(F.col("line").cast("string")).write.text(folder))


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """All documents of a folder of token files: doc_id, start and ids.

    ``start`` counts the ids of all documents before; ``ids`` holds little-endian
    unsigned 32-bit integers.
    """
    files = spark.read.format("binaryFile").load(folder).where("length > 0").select("path", "content")

    def totals(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path, content in zip(batch.column(0), batch.column(1), strict=True):
                total = int(read_index(content.as_py())[2].sum())
                yield pa.RecordBatch.from_pydict({"path": [path.as_py()], "total": [total]})

    def unpack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        schema = pa.schema([("path", pa.string()), ("doc_id", pa.int64()), ("place", pa.int64()), ("ids", pa.binary())])
        for batch in batches:
            for path, content in zip(batch.column(0), batch.column(1), strict=True):
                rows, size = [], 0
                for row in unpack_file(content.as_py()):
                    rows.append((path.as_py(), *row))
                    size += len(row[2])
                    if size > 4_000_000:
                        yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), schema.types)], schema=schema)
                        rows, size = [], 0
                if rows:
                    yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), schema.types)], schema=schema)

    # Part files are numbered in the order of their ranges.
    number = F.regexp_extract("path", r"part-(\d+)[^/]*$", 1).cast("long")
    before = (files.mapInArrow(totals, "path string, total long")
              .select("path", F.coalesce(F.sum("total").over(
                  Window.orderBy(number).rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("before")))
    return (files.mapInArrow(unpack, "path string, doc_id long, place long, ids binary")
            .join(bounded_broadcast(before), "path")
            .select("doc_id", (F.col("before") + F.col("place")).alias("start"), "ids"))


def corpus_token_index(spark: SparkSession, root: str) -> DataFrame:
    """Write the ids of all documents to token files; where each document lies in them."""
    folder = new_output_dir(spark, "token-files")
    write_token_files(read_table(spark, root, "documents"), tokenizer_path(TOKENIZER_FILE), folder)
    return read_token_files(spark, folder).select(
        "doc_id", "start", (F.length("ids") / 4).cast("long").alias("n_tokens"), F.crc32("ids").alias("ids_crc32"))
