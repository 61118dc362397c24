"""Words of many texts at once, as numpy arrays of hashes.

Works on the UTF-8 bytes of an Arrow column, a few megabytes at a time, so
that no Python object is made per word.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

_PART_BYTES = 4_000_000
_BASE = np.uint64(0x9E3779B97F4A7C15)
_INVERSE = np.uint64(pow(0x9E3779B97F4A7C15, -1, 1 << 64))
# Letters and digits; every byte of a non-ASCII character counts as a letter,
# so ``spaced_words`` must have made other characters spaces.
_WORD_BYTE = np.array([b >= 128 or chr(b).isalnum() for b in range(256)])


def mixed(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit numbers (a one-to-one mapping)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def text_parts(texts: pa.Array) -> Iterator[tuple[int, int]]:
    """Row ranges of ``texts`` of about ``_PART_BYTES``, one row at least."""
    sizes = np.cumsum(pc.fill_null(pc.binary_length(texts), 0).to_numpy(zero_copy_only=False))
    start = 0
    while start < len(texts):
        before = sizes[start - 1] if start else 0
        end = max(start + 1, int(np.searchsorted(sizes, before + _PART_BYTES, "right")))
        yield start, end
        start = end


# Non-ASCII characters that are no letters, digits or marks, and characters of
# scripts that put no spaces between words.
_NO_WORD = r"[^\x00-\x7F\p{L}\p{N}\p{M}]+"
_UNSPACED = r"[\p{Han}\p{Hiragana}\p{Katakana}\p{Thai}\p{Lao}\p{Khmer}\p{Myanmar}]"


def spaced_words(texts: pa.Array) -> pa.Array:
    """``texts`` in lower case, with spaces for non-ASCII punctuation and
    around every character of scripts without spaces: each counts as a word."""
    texts = pc.replace_substring_regex(pc.utf8_lower(texts), _NO_WORD, " ")
    if pc.any(pc.match_substring_regex(texts, _UNSPACED)).as_py():
        texts = pc.replace_substring_regex(texts, f"({_UNSPACED})", r" \1 ")
    return texts


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The texts' bytes, each text followed by a space, and where each one
    starts, with the total length at the end."""
    spaced = pc.binary_join_element_wise(pc.fill_null(texts, ""), "", " ").cast(pa.large_string())
    _, offsets, data = spaced.buffers()
    starts = np.frombuffer(offsets, np.int64)[spaced.offset:spaced.offset + len(spaced) + 1]
    return np.frombuffer(data, np.uint8)[starts[0]:starts[-1]], starts - starts[0]


def word_hashes(data: np.ndarray, starts: np.ndarray, is_word: np.ndarray = _WORD_BYTE,
                ) -> tuple[np.ndarray, np.ndarray]:
    """The hash of each word of ``text_bytes``, and where each text's words
    start among them, with the number of words at the end."""
    if not len(data):
        return np.empty(0, np.uint64), np.zeros(len(starts), np.int64)
    inside = is_word[data]
    edges = np.diff(np.concatenate([[False], inside]).astype(np.int8))
    first, end = np.flatnonzero(edges == 1), np.flatnonzero(edges == -1)
    powers = np.full(len(data), _BASE)
    powers[0] = 1
    np.multiply.accumulate(powers, out=powers)
    sums = np.concatenate([[np.uint64(0)], np.cumsum((data + np.uint64(1)) * powers)])
    # A word's polynomial, shifted back to where every word begins.
    shifts = np.full(len(data), _INVERSE)
    shifts[0] = 1
    np.multiply.accumulate(shifts, out=shifts)
    return mixed((sums[end] - sums[first]) * shifts[first]), np.searchsorted(first, starts)


def shingle_hashes(words: np.ndarray, starts: np.ndarray, size: int = 5,
                   ) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of every ``size`` words in a row, per text; a text with fewer
    words has one shingle of all its words, one without words has none.
    Returned like ``word_hashes``, repeats included."""
    counts = np.diff(starts)
    n = np.where(counts == 0, 0, np.maximum(counts - size + 1, 1))
    ends = np.cumsum(n)
    first = np.repeat(starts[:-1] - (ends - n), n) + np.arange(ends[-1] if len(ends) else 0)
    limit = np.repeat(starts[1:], n)
    total = np.zeros(len(first), np.uint64)
    padded = np.concatenate([words, np.zeros(size, np.uint64)])
    for k in range(size):
        own = np.where(first + k < limit, padded[first + k], np.uint64(0))
        total = mixed(total * _BASE + own + np.uint64(k))
    return total, np.concatenate([[0], ends])
