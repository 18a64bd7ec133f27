"""Numpy views of a text column: word boundaries and hashes for whole blocks of documents.

Texts arrive as Arrow string arrays, whose bytes lie side by side in one buffer.
Everything here works on that buffer at once instead of looping over words, in
blocks of about ``BLOCK_BYTES`` so that the temporary arrays stay in the CPU cache
and memory does not depend on the batch size. A document is never cut: one that
is longer than a block forms a block of its own.

Word classes are sets of UTF-8 bytes. Every byte of a non-ASCII character is 0x80
or more, so a class that treats all non-ASCII characters alike is exact on bytes.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

BLOCK_BYTES = 1 << 18

#: Words of letters, digits and non-ASCII characters, compared without regard to A-Z case.
ALNUM = "alnum"
#: Words of anything but the space and the control characters tab to carriage return.
SPACED = "spaced"

_BYTE = np.arange(256)
_LOWER = np.where((_BYTE >= 65) & (_BYTE <= 90), _BYTE + 32, _BYTE).astype(np.uint8)
_IS_WORD = {
    ALNUM: (_BYTE >= 128) | ((_LOWER >= 97) & (_LOWER <= 122)) | ((_BYTE >= 48) & (_BYTE <= 57)),
    SPACED: ~((_BYTE == 32) | ((_BYTE >= 9) & (_BYTE <= 13))),
}
_STEP = 0x9E3779B97F4A7C15  # odd, so it has an inverse modulo 2**64
_INVERSE = pow(_STEP, -1, 1 << 64)
_CODES = np.random.default_rng(7).integers(1, 1 << 63, 256, dtype=np.uint64)[_LOWER]


def _powers(base: int, n: int) -> np.ndarray:
    out = np.full(n, base, dtype=np.uint64)
    out[0] = 1
    return np.multiply.accumulate(out)


_tables = [_powers(_STEP, BLOCK_BYTES + 1), _powers(_INVERSE, BLOCK_BYTES + 1)]


def _power_tables(n: int) -> list[np.ndarray]:
    """Powers for positions below ``n``; those of the usual block sizes are kept."""
    if n <= len(_tables[0]):
        return _tables
    grown = [_powers(_STEP, n), _powers(_INVERSE, n)]
    if n <= 8 * BLOCK_BYTES:
        _tables[:] = grown
    return grown


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit hashes (a bijection, so it makes no collisions)."""
    x = (x ^ (x >> np.uint64(33))) * np.uint64(0xFF51AFD7ED558CCD)
    x = (x ^ (x >> np.uint64(33))) * np.uint64(0xC4CEB9FE1A85EC53)
    return x ^ (x >> np.uint64(33))


@dataclass
class Block:
    """Consecutive documents of a batch: rows ``first`` to ``last`` (exclusive)."""

    first: int
    last: int
    data: np.ndarray
    offsets: np.ndarray  # of each document in data, and the end

    def text(self, row: int) -> bytes:
        """The bytes of one of the block's documents, counted from 0."""
        return self.data[self.offsets[row] : self.offsets[row + 1]].tobytes()


def blocks(texts: pa.Array | pa.ChunkedArray, block_bytes: int = BLOCK_BYTES) -> Iterator[Block]:
    """Cut a text column into blocks; a null text counts as empty."""
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    texts = pc.fill_null(texts.cast(pa.large_string()), "")
    if not len(texts):
        return
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
    held = texts.buffers()[2]
    data = np.frombuffer(held, np.uint8) if held is not None and held.size else np.zeros(0, np.uint8)
    first = 0
    while first < len(texts):
        last = int(np.searchsorted(offsets, offsets[first] + block_bytes, "right")) - 1
        last = min(max(last, first + 1), len(texts))
        yield Block(first, last, data[offsets[first] : offsets[last]], offsets[first : last + 1] - offsets[first])
        first = last


@dataclass
class Words:
    """The words of a block: byte ranges in ``data`` and, per document, positions in these arrays."""

    starts: np.ndarray
    ends: np.ndarray
    offsets: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.offsets)

    def left(self) -> np.ndarray:
        """For each word, the number of words from it to its document's end, itself included."""
        return np.repeat(self.offsets[1:], self.counts) - np.arange(len(self.starts))


def find_words(block: Block, kind: str) -> Words:
    """All words of a block; a word never runs from one document into the next."""
    inside = np.zeros(len(block.data) + 2, bool)
    inside[1:-1] = _IS_WORD[kind][block.data]
    starts, ends = inside[1:] & ~inside[:-1], inside[:-1] & ~inside[1:]
    edges = block.offsets[1:-1]
    edges = edges[inside[edges] & inside[edges + 1]]
    starts[edges] = ends[edges] = True
    starts, ends = np.flatnonzero(starts), np.flatnonzero(ends)
    return Words(starts, ends, np.searchsorted(starts, block.offsets))


def hash_words(block: Block, words: Words) -> np.ndarray:
    """A 64-bit hash for each word, the same wherever the word stands; A-Z count as a-z."""
    n = len(block.data)
    up, down = _power_tables(n + 1)
    sums = np.zeros(n + 1, np.uint64)
    np.cumsum(_CODES[block.data] * up[:n], out=sums[1:])
    return mix((sums[words.ends] - sums[words.starts]) * down[words.starts])


def hash_windows(hashes: np.ndarray, length: int) -> np.ndarray:
    """A hash of each run of ``length`` consecutive words; runs may cross documents, so mask them."""
    n = max(0, len(hashes) - length + 1)
    out = np.zeros(n, np.uint64)
    for k in range(length):
        out = out * np.uint64(_STEP) + hashes[k : k + n]
    return mix(out)


def shingle_sets(block: Block, kind: str, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Each document's distinct shingles of ``length`` words, sorted, and their offsets by document.

    A document of fewer words, but not none, has all of them as its one shingle.
    """
    words = find_words(block, kind)
    hashes, counts = hash_words(block, words), words.counts
    windows, short = hash_windows(hashes, length), np.flatnonzero((counts > 0) & (counts < length))
    sets = []
    one = {int(i): hash_windows(hashes[words.offsets[i] : words.offsets[i + 1]], int(counts[i])) for i in short}
    for i, n in enumerate(counts):
        found = one[i] if i in one else windows[words.offsets[i] : words.offsets[i] + max(0, n - length + 1)]
        found = np.sort(found)
        sets.append(found[np.concatenate(([True], found[1:] != found[:-1]))] if len(found) else found)
    sizes = np.fromiter(map(len, sets), np.int64, len(sets))
    return np.concatenate(sets), np.concatenate(([0], np.cumsum(sizes)))


_LETTER = (_LOWER >= 97) & (_LOWER <= 122)
_MARK = ((_BYTE >= 33) & (_BYTE <= 126)) & ~_LETTER & ~((_BYTE >= 48) & (_BYTE <= 57))
_AFTER_LETTER, _BEFORE_LETTER = _MARK, _MARK & (_BYTE != ord("'"))


def find_pieces(block: Block) -> Words:
    """Words without white space, cut further where a letter A-Z meets an ASCII punctuation mark.

    An apostrophe stays with the letters after it, since the two may form one token.
    """
    words = find_words(block, SPACED)
    if not len(block.data):
        return words
    letter = _LETTER[block.data]
    cut = (letter[:-1] & _AFTER_LETTER[block.data[1:]]) | (_BEFORE_LETTER[block.data[:-1]] & letter[1:])
    edges = np.zeros(len(block.data) + 1, bool)
    edges[1:-1] = cut
    starts, ends = edges.copy(), edges
    starts[words.starts] = True
    ends[words.ends] = True
    starts = np.flatnonzero(starts)
    return Words(starts, np.flatnonzero(ends), np.searchsorted(starts, block.offsets))
