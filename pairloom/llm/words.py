"""Words and word shingles of whole Arrow text columns, as numpy arrays.

Tasks of the text operators read documents in Arrow batches. Working on the
UTF-8 bytes of a batch at once costs a few nanoseconds a byte, against some
hundred for each word handled as a Python string. A text is never shortened:
long ones are read piece by piece, cut between words.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

PIECE_BYTES = 1 << 18  # bytes worked on at once, few enough for the arrays to stay in cache
SLICE_BYTES = 1 << 19  # text looked at at once where each text stands alone; working arrays take up to sixty times as much
_ODD = np.uint64(0x9E3779B97F4A7C15)


def byte_class(separators: str) -> np.ndarray:
    """For each byte value, whether it belongs to a word; bytes of non-ASCII characters always do."""
    inside = np.ones(256, dtype=bool)
    inside[list(separators.encode("ascii"))] = False
    return inside


SPACES = byte_class("\t\n\x0b\x0c\r ")  # words are runs of anything but ASCII white space
ALPHANUMERIC = byte_class("".join(chr(c) for c in range(128) if not chr(c).isalnum() or chr(c).isupper()))
LOWER = np.arange(256, dtype=np.uint8)  # lower-cases A-Z and leaves every other byte
LOWER[ord("A") : ord("Z") + 1] += 32


@dataclass
class Words:
    """Word hashes of some texts: those of text i are ``hashes[offsets[i]:offsets[i + 1]]``."""

    hashes: np.ndarray
    offsets: np.ndarray

    def counts(self) -> np.ndarray:
        return np.diff(self.offsets)

    def sets(self) -> list[np.ndarray]:
        """The distinct hashes of each text, sorted."""
        return [np.unique(self.hashes[start:end]) for start, end in zip(self.offsets[:-1], self.offsets[1:])]


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of a string column and its n + 1 offsets; a null is an empty text."""
    texts = pc.fill_null(texts.cast(pa.large_string()), "")
    _, offsets, data = texts.buffers()
    ends = np.frombuffer(offsets, dtype=np.int64)[texts.offset : texts.offset + len(texts) + 1]
    everything = np.frombuffer(data, dtype=np.uint8) if data is not None else np.zeros(0, np.uint8)
    return everything[ends[0] : ends[-1]], ends - ends[0]


def _powers(count: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of an odd number modulo 2^64, and of its inverse."""
    inverse = np.uint64(pow(int(_ODD), -1, 1 << 64))
    both = []
    for base in (_ODD, inverse):
        row = np.full(count, base, dtype=np.uint64)
        row[0] = 1
        both.append(np.multiply.accumulate(row))
    return both[0], both[1]


_POWERS = _powers(PIECE_BYTES + 1)


def mix(values: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values, so that any of their bits can be used as a hash."""
    values = (values ^ (values >> np.uint64(33))) * np.uint64(0xFF51AFD7ED558CCD)
    values = (values ^ (values >> np.uint64(33))) * np.uint64(0xC4CEB9FE1A85EC53)
    return values ^ (values >> np.uint64(33))


def _pieces(data: np.ndarray, inside: np.ndarray) -> Iterator[tuple[int, int]]:
    """Ranges of about PIECE_BYTES that end at a separator (or at the end of the data)."""
    start = 0
    while start < len(data):
        end = min(start + PIECE_BYTES, len(data))
        while end < len(data):
            gaps = np.flatnonzero(~inside[data[end : end + PIECE_BYTES]])
            if len(gaps):
                end += int(gaps[0])
                break
            end = min(end + PIECE_BYTES, len(data))
        yield start, end
        start = end


def hash_words(texts: pa.Array, inside: np.ndarray, fold: np.ndarray = LOWER) -> Words:
    """A 64-bit hash of every word of every text, in order.

    A word is a maximal run of bytes that ``inside`` marks, its bytes mapped by
    ``fold`` (ASCII lower case by default, so that words differing only in the
    case of A-Z are equal).
    """
    data, bounds = text_bytes(texts)
    folded = fold[data]
    first_of_text = np.zeros(len(data) + 1, dtype=bool)
    first_of_text[bounds] = True
    starts_all, hashes = [np.zeros(0, np.int64)], [np.zeros(0, np.uint64)]
    for start, end in _pieces(folded, inside):
        piece = folded[start:end]
        is_word = np.zeros(len(piece) + 2, dtype=bool)
        is_word[1:-1] = inside[piece]
        cut = first_of_text[start : end + 1]
        begins = np.flatnonzero(is_word[1:-1] & (~is_word[:-2] | cut[:-1]))
        ends = np.flatnonzero(is_word[1:-1] & (~is_word[2:] | cut[1:])) + 1
        up, down = _POWERS if len(piece) <= PIECE_BYTES else _powers(len(piece) + 1)
        sums = np.zeros(len(piece) + 1, dtype=np.uint64)
        np.cumsum((piece.astype(np.uint64) + np.uint64(1)) * up[: len(piece)], out=sums[1:])
        hashes.append(mix((sums[ends] - sums[begins]) * down[begins]))
        starts_all.append(begins + start)
    starts = np.concatenate(starts_all)
    return Words(np.concatenate(hashes), np.searchsorted(starts, bounds))


def shingles(words: Words, size: int, whole_if_shorter: bool = True) -> Words:
    """Hashes of all runs of ``size`` words, in order of their first word, repeats included.

    A text of fewer words has one shingle of all its words, or none if
    ``whole_if_shorter`` is False. A text without words has none.
    """
    n, counts = len(words.hashes), words.counts()
    runs = words.hashes.copy()
    for step in range(1, size):
        runs[: n - step] = runs[: n - step] * _ODD + words.hashes[step:]
    made = np.maximum(counts - size + 1, 0)
    short = (made == 0) & (counts > 0)
    if whole_if_shorter:
        made[short] = 1
    offsets = np.concatenate([[0], np.cumsum(made)])
    places = np.repeat(words.offsets[:-1] - offsets[:-1], made) + np.arange(offsets[-1])
    result = runs[places]
    if whole_if_shorter:
        for text in np.flatnonzero(short):
            whole = int(counts[text])
            for word in words.hashes[words.offsets[text] : words.offsets[text + 1]]:
                whole = (whole * int(_ODD) + int(word)) % (1 << 64)
            result[offsets[text]] = whole
    return Words(mix(result), offsets)


def row_slices(texts: pa.Array, most_bytes: int = 1 << 22) -> Iterator[slice]:
    """Slices of a text column of about ``most_bytes`` each, of at least one text, to bound a task's memory."""
    lengths = pc.fill_null(pc.binary_length(texts), 0).to_numpy(zero_copy_only=False).astype(np.int64)
    part = np.cumsum(lengths) // most_bytes
    edges = np.flatnonzero(np.diff(part)) + 1
    for start, end in zip([0, *edges], [*edges, len(texts)]):
        if end > start:
            yield slice(int(start), int(end))
