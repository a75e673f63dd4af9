"""Hashes of all words and word windows of a slice of texts at once.

Works on the bytes of an Arrow string column with numpy, so a word costs tens of
nanoseconds and no Python object.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

MULTIPLIER = 0x9E3779B97F4A7C15
PIECE = 1 << 20


def byte_table(letters_only: bool) -> np.ndarray:
    """What each byte counts as inside a word; 0 for bytes between words.

    The plain table keeps every byte but the six ASCII white-space characters.
    With ``letters_only``, ASCII letters lose their case and all other ASCII
    characters but digits also separate words.
    """
    table = np.arange(1, 257, dtype=np.uint64)
    table[[32, *range(9, 14)]] = 0
    if letters_only:
        for code in range(128):
            char = chr(code)
            table[code] = ord(char.lower()) + 1 if char.isalnum() else 0
    return table


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All bytes of a string column in one array, and where each text starts and ends."""
    texts = pc.fill_null(texts.cast(pa.large_string()), "")
    bounds = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = texts.buffers()[2]
    data = np.frombuffer(data, np.uint8)[bounds[0] : bounds[-1]] if data else np.empty(0, np.uint8)
    return data, bounds - bounds[0]


def mixed(values: np.ndarray) -> np.ndarray:
    """Spread the information of 64-bit values over all their bits."""
    values = values ^ (values >> np.uint64(30))
    values *= np.uint64(0xBF58476D1CE4E5B9)
    values ^= values >> np.uint64(27)
    values *= np.uint64(0x94D049BB133111EB)
    values ^= values >> np.uint64(31)
    return values


def hash_words(
    data: np.ndarray, bounds: np.ndarray, table: np.ndarray, stem: int = 0
) -> tuple[np.ndarray, np.ndarray, np.ndarray | None]:
    """(word hashes, word bounds per text, hashes of each word's first ``stem`` bytes).

    The words of text ``i`` are ``hashes[bounds[i]:bounds[i + 1]]`` of the
    returned bounds.
    """
    filled = table[data] != 0
    starts = filled.copy()
    starts[1:] &= ~filled[:-1]
    ends = filled.copy()
    ends[:-1] &= ~filled[1:]
    inner = bounds[(bounds > 0) & (bounds < len(data))]
    starts[inner] = filled[inner]
    ends[inner - 1] = filled[inner - 1]
    first, last = np.flatnonzero(starts), np.flatnonzero(ends) + 1
    words = np.empty(len(first), np.uint64)
    stems = np.empty(len(first), np.uint64) if stem else None
    # Words in runs of about PIECE bytes, so memory does not follow the longest text.
    cuts = np.searchsorted(first, np.arange(0, len(data) + PIECE, PIECE))
    for low, high in zip(cuts, cuts[1:]):
        if low == high:
            continue
        begin, lengths = first[low:high], last[low:high] - first[low:high]
        at = np.cumsum(lengths) - lengths
        place = np.arange(lengths.sum()) - np.repeat(at, lengths)
        powers = np.cumprod(np.full(int(lengths.max()), MULTIPLIER, np.uint64))
        terms = table[data[place + np.repeat(begin, lengths)]] * powers[place]
        words[low:high] = np.add.reduceat(terms, at)
        if stems is not None:
            terms[place >= stem] = 0
            stems[low:high] = np.add.reduceat(terms, at)
    counts = np.searchsorted(first, bounds)
    return mixed(words), counts, mixed(stems) if stems is not None else None


def word_windows(words: np.ndarray, bounds: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all runs of ``size`` words, and their bounds per text.

    A text with fewer words, but at least one, has a single window of all of them.
    """
    n = np.diff(bounds)
    gap = size - 1
    padded = np.zeros(len(words) + gap * (len(n) + 1), np.uint64)
    padded[np.arange(len(words)) + gap * np.repeat(np.arange(len(n)), n)] = words
    many = np.where(n > 0, np.maximum(n - gap, 1), 0)
    ends = np.concatenate([[0], np.cumsum(many)])
    begin = np.arange(ends[-1]) + np.repeat(bounds[:-1] + gap * np.arange(len(n)) - ends[:-1], many)
    out = np.zeros(len(begin), np.uint64)
    for step in range(size):
        out = out * np.uint64(MULTIPLIER) + padded[begin + step]
    return mixed(out), ends


def sums(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Sum of ``values`` (rows) for each text; 0 for texts without any."""
    total = np.zeros((len(bounds) - 1, *values.shape[1:]), np.float64)
    some = np.flatnonzero(np.diff(bounds))
    if len(some):
        total[some] = np.add.reduceat(values, bounds[some], axis=0, dtype=np.float64)
    return total


def byte_ngrams(
    data: np.ndarray, bounds: np.ndarray, size: int, bits: int, table: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """(bucket of the ``size`` bytes from every position on, positions that begin no n-gram).

    Runs of bytes that leave their text or the slice fall under the second array,
    which callers blank out.  Bytes with the same number in ``table`` are alike.
    """
    codes = np.concatenate([table.astype(np.uint32)[data], np.zeros(size - 1, np.uint32)])
    hashes = codes[: len(data)].copy()
    for step in range(1, size):
        hashes *= np.uint32(0x01000193)
        hashes += codes[step : step + len(data)]
    hashes *= np.uint32(0x9E3779B1)
    hashes >>= np.uint32(32 - bits)
    ends = bounds[1:][np.diff(bounds) > 0]
    tail = (ends[:, None] - np.arange(1, size)[None, :]).ravel()
    owner = np.repeat(bounds[:-1][np.diff(bounds) > 0], size - 1)
    return hashes, tail[tail >= owner]
