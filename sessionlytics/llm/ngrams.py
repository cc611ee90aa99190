"""Word and shingle hashes of Arrow text columns, computed for whole blocks of
texts at a time with numpy.

Words are runs of bytes other than space and ASCII 9-13 of the UTF-8 text,
with A-Z lower-cased. Each word gets a 64-bit hash; a shingle's hash combines
those of its words in order.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

# Texts are hashed in blocks of about this many bytes, which bounds the memory
# of the 8-byte arrays made for each byte.
BLOCK_BYTES = 1 << 20

_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_SPACE = np.zeros(256, dtype=bool)
_SPACE[[9, 10, 11, 12, 13, 32]] = True
_BYTE = np.random.default_rng(7).integers(1, 1 << 63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_BYTE[_SPACE] = 0
_BASE = 0x9E3779B97F4A7C15  # odd, so it has an inverse modulo 2**64
_PLACE = np.random.default_rng(11).integers(1, 1 << 63, 16, dtype=np.uint64) * np.uint64(2) + np.uint64(1)

_powers: list[np.ndarray] = []


def _power_tables(n: int) -> list[np.ndarray]:
    """Powers 0..n-1 of the base and of its inverse, modulo 2**64."""
    if not _powers or len(_powers[0]) < n:
        size = max(n, BLOCK_BYTES + (1 << 18))
        _powers[:] = []
        for base in (_BASE, pow(_BASE, -1, 1 << 64)):
            table = np.full(size, base, dtype=np.uint64)
            table[0] = 1
            _powers.append(np.multiply.accumulate(table))
    return _powers


def mix(h: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that every bit depends on all others."""
    h = (h ^ (h >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    h = (h ^ (h >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return h ^ (h >> np.uint64(32))


def text_blocks(texts: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Blocks of consecutive texts: first row, their bytes, and the offset of
    each text in these (one more than there are texts). Null texts are empty.
    """
    texts = texts.fill_null("").cast(pa.large_string())
    if not len(texts):
        return
    _, offsets, data = texts.buffers()
    ends = np.frombuffer(offsets, np.int64)[texts.offset : texts.offset + len(texts) + 1]
    raw = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    row = 0
    while row < len(texts):
        last = int(np.searchsorted(ends, ends[row] + BLOCK_BYTES, "right")) - 1
        last = min(max(last, row + 1), len(texts))
        yield row, raw[ends[row] : ends[last]], ends[row : last + 1] - ends[row]
        row = last


def word_hashes(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hash of each word, and the number of the text that holds it."""
    word = ~_SPACE[data]
    first = word.copy()
    first[1:] &= ~word[:-1]
    heads = offsets[:-1][offsets[:-1] < len(data)]
    first[heads] = word[heads]
    starts = np.flatnonzero(first)
    if not len(starts):
        return np.zeros(0, np.uint64), np.zeros(0, np.int64)
    power, inverse = _power_tables(len(data))
    sums = np.add.reduceat(_BYTE[_LOWER[data]] * power[: len(data)], starts)
    return mix(sums * inverse[starts]), np.searchsorted(offsets, starts, "right") - 1


def shingle_hashes(
    words: np.ndarray, text: np.ndarray, size: int, whole_if_short: bool = False
) -> tuple[np.ndarray, np.ndarray]:
    """Hash of each run of ``size`` words within one text, and that text's
    number. With ``whole_if_short`` a text of fewer words gives its whole
    sequence as one shingle.
    """
    n = len(words)
    if not n:
        return words, text
    total = words * _PLACE[0]
    full = np.ones(n, bool)
    for j in range(1, size):
        if j >= n:
            full[:] = False
            break
        same = text[j:] == text[:-j]
        total[:-j] += np.where(same, words[j:] * _PLACE[j], np.uint64(0))
        full[:-j] &= same
        full[n - j :] = False
    if whole_if_short:
        head = np.ones(n, bool)
        head[1:] = text[1:] != text[:-1]
        full |= head
    return mix(total[full]), text[full]


def distinct_per_text(hashes: np.ndarray, text: np.ndarray, texts: int) -> list[np.ndarray]:
    """The distinct hashes of each of ``texts`` texts, in ascending order."""
    at = np.searchsorted(text, np.arange(texts + 1))
    out = []
    for a, b in zip(at[:-1], at[1:], strict=True):
        own = np.sort(hashes[a:b])
        if b - a > 1:
            own = own[np.concatenate(([True], own[1:] != own[:-1]))]
        out.append(own)
    return out


def shingle_sets(texts: pa.Array, size: int) -> Iterator[np.ndarray]:
    """Each text's set of distinct ``size``-word shingles as sorted hashes. A text
    with fewer words has its whole word sequence as its only shingle; one
    without words has none.
    """
    for _, data, offsets in text_blocks(texts):
        hashes, text = shingle_hashes(*word_hashes(data, offsets), size, whole_if_short=True)
        yield from distinct_per_text(hashes, text, len(offsets) - 1)
