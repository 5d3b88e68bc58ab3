"""Words of many texts at once.

Texts are split byte by byte, which is exact for UTF-8: all bytes of a character
beyond ASCII are 128 or more. Only the letters A to Z are lower-cased.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tripwise.llm.bpe import runs


def _table(separates: Callable[[str], bool]) -> np.ndarray:
    """What each byte becomes: separators turn into spaces, A-Z into a-z."""
    table = np.arange(256, dtype=np.uint8)
    table[ord("A"):ord("Z") + 1] += 32
    table[[b for b in range(128) if separates(chr(b))]] = ord(" ")
    return table


BETWEEN_SPACES = _table(lambda sign: sign in " \t\n\v\f\r")      # signs belong to words
LETTERS_AND_DIGITS = _table(lambda sign: not sign.isalnum())     # as does everything beyond ASCII


def text_runs(texts: pa.Array, most_bytes: int, most_texts: int) -> Iterator[pa.Array]:
    """``texts`` in runs of bounded size; a longer text is a run of its own."""
    for run in runs(texts, most_bytes):
        for at in range(0, len(run), most_texts):
            yield run.slice(at, most_texts)


def split_words(texts: pa.Array, table: np.ndarray) -> tuple[np.ndarray, np.ndarray, pa.Array]:
    """Text number and word number of all words in order, and the different words.

    ``texts`` must not hold NULLs.
    """
    if not len(texts):
        return np.empty(0, np.int64), np.empty(0, np.int64), pa.array([], pa.string())
    offsets = np.frombuffer(texts.buffers()[1], np.int32)[texts.offset:texts.offset + len(texts) + 1]
    data = texts.buffers()[2]
    signs = np.frombuffer(data, np.uint8)[offsets[0]:offsets[-1]] if data else np.empty(0, np.uint8)
    lowered = pa.Array.from_buffers(pa.string(), len(texts), [
        None, pa.py_buffer(offsets - offsets[0]), pa.py_buffer(table[signs])])
    split = pc.ascii_split_whitespace(lowered)
    text = np.repeat(np.arange(len(texts)), split.value_lengths().to_numpy())
    coded = split.flatten().dictionary_encode()
    word = coded.indices.to_numpy()
    real = word != pc.index(coded.dictionary, "").as_py()
    return text[real], word[real], coded.dictionary
