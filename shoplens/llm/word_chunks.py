"""Encode texts by their distinct chunks.

Byte-level tokenizers never let a token run from a visible character over a space into the
next word.  So a text can be cut before every space that stands alone between two visible
characters, and each distinct chunk needs to be encoded only once per batch of texts.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator, Sequence
from itertools import islice

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

_LONE_SPACE = re.compile(r"(?<!\s) (?!\s)")
_WIDE_SPACES = ("  ", " \n", "\n ")
# White space but spaces and line ends.
_OTHER_SPACE = re.compile("[\t\v\f\r\x1c-\x1f\x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000]")
# Texts in which some space may not stand alone.
_UNUSUAL_SPACES = rf"\A | \z|  | \n|\n |{_OTHER_SPACE.pattern}"
# Bytes of chunks remembered by one Python worker before it starts afresh, characters encoded in
# one go, and rows handled at a time; all bound its memory.
REMEMBERED_BYTES = 96 << 20
SLICE_CHARS = 1 << 21
FEW_ROWS = 1000
# What a remembered chunk takes besides its characters: the string, its number and its place.
_CHUNK_BYTES = 180

# Token ids of many strings: all ids in order, and how many belong to each string.
Encoded = tuple[np.ndarray, np.ndarray]


def chunks_of(text: str) -> list[str]:
    """The chunks of a text, in order; joined by one space they give the text."""
    return text.split(" ") if _has_lone_spaces(text) else _LONE_SPACE.split(text)


def _has_lone_spaces(text: str) -> bool:
    """Whether every space stands alone between two visible characters; may miss rare such texts."""
    return not (
        text[:1] == " "
        or text[-1:] == " "
        or any(map(text.__contains__, _WIDE_SPACES))
        or _OTHER_SPACE.search(text)
    )


def distinct_chunks(texts: pa.Array) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """The distinct chunks of all texts, with the space before them if there is one.

    Also the number of each chunk of the texts, in order, and how many chunks there are up to the
    end of each text.  Null counts as empty; an empty text is one empty chunk.
    """
    texts = pc.fill_null(texts, "")
    unusual = pc.match_substring_regex(texts, _UNUSUAL_SPACES)
    lists = pc.split_pattern(texts.filter(pc.invert(unusual)), " ")
    if pc.any(unusual).as_py():
        others = [_LONE_SPACE.split(text) for text in texts.filter(unusual).to_pylist()]
        order = np.argsort(np.argsort(unusual.to_numpy(zero_copy_only=False), kind="stable"))
        lists = pa.concat_arrays([lists, pa.array(others, lists.type)]).take(pa.array(order))
    ends = np.cumsum(pc.list_value_length(lists).to_numpy(), dtype=np.int64)
    chunks = lists.flatten()
    starts = np.append(0, ends[:-1])
    first, later = chunks.take(pa.array(starts)).dictionary_encode(), chunks.dictionary_encode()
    which = later.indices.to_numpy().copy()
    which[starts] = first.indices.to_numpy() + len(later.dictionary)
    spaced = pc.binary_join_element_wise("", later.dictionary, " ")
    return pa.concat_arrays([spaced, first.dictionary]), which, ends


def take(encoded: Encoded, which: np.ndarray) -> Encoded:
    """The ids of the chosen strings, in the order chosen."""
    ids, lengths = encoded
    ends = np.cumsum(lengths)
    return _gather(ids, (ends - lengths)[which], lengths[which])


def _gather(ids: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> Encoded:
    ends = np.cumsum(lengths)
    source = np.arange(ends[-1] if len(ends) else 0) + np.repeat(starts - (ends - lengths), lengths)
    return ids[source], lengths


def few_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The same rows in smaller batches."""
    for batch in batches:
        for at in range(0, batch.num_rows, FEW_ROWS):
            yield batch.slice(at, FEW_ROWS)


class Places(dict):
    """Numbers strings in the order in which they are first looked up."""

    def __missing__(self, text: str) -> int:
        self[text] = number = len(self)
        return number


class ChunkCache:
    """Token ids of whole texts, from an encoder of distinct chunks.

    The first chunk of a text has no space before it, all others do.
    """

    def __init__(self, encode: Callable[[list[str]], Encoded]):
        self.encode = encode
        self._forget()

    def _forget(self) -> None:
        self.place = Places()
        self.bytes = 0
        self.ids = np.empty(0, np.int32)
        self.starts = np.zeros(1, np.int64)

    def encode_texts(self, texts: Sequence[str | None]) -> Iterator[Encoded]:
        """The ids of all texts, a slice of the texts at a time."""
        first, chars = 0, 0
        for end, text in enumerate(texts, 1):
            chars += len(text or "")
            if chars >= SLICE_CHARS or end == len(texts):
                yield self._encode_slice(texts[first:end])
                first, chars = end, 0

    def _encode_slice(self, texts: Sequence[str | None]) -> Encoded:
        if self.bytes > REMEMBERED_BYTES:
            self._forget()
        place, known = self.place, len(self.place)
        order, n_chunks = [np.empty(0, np.int64)], np.zeros(len(texts), np.int64)
        for row, text in enumerate(texts):
            if text:
                first, *rest = chunks_of(text)
                chunks = [first, *[" " + chunk for chunk in rest]]
                order.append(np.fromiter(map(place.__getitem__, chunks), np.int64, len(chunks)))
                n_chunks[row] = len(chunks)
        if len(place) > known:
            new = list(islice(place, known, None))
            ids, lengths = self.encode(new)
            self.bytes += sum(map(len, new)) + _CHUNK_BYTES * len(new)
            self.ids = np.concatenate([self.ids, ids.astype(np.int32, copy=False)])
            self.starts = np.concatenate([self.starts, self.starts[-1] + np.cumsum(lengths)])
        which = np.concatenate(order)
        ids, lengths = _gather(self.ids, self.starts[which], self.starts[which + 1] - self.starts[which])
        sums = np.concatenate([[0], np.cumsum(lengths)])[np.concatenate([[0], np.cumsum(n_chunks)])]
        return ids, np.diff(sums)
