"""Word shingles and MinHash signatures of many texts at once, in numpy.

Texts come as Arrow arrays.  Their bytes lie in one buffer, so words are found and
hashed for a whole slice of texts without a Python loop over words.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa

#: Words in a shingle.
WINDOW = 5
#: Texts are worked on in slices of about this many bytes, which bounds memory.
SLICE_BYTES = 1 << 20

SPACE = np.isin(np.arange(256), [9, 10, 11, 12, 13, 32])
BASE = np.uint64(0x9E3779B97F4A7C15)


def mixed(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit numbers (the finaliser of a common 64-bit hash)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


BYTE_CODES = mixed(np.arange(1, 257, dtype=np.uint64))


@lru_cache(maxsize=8)
def powers(base: int, count: int) -> np.ndarray:
    """``base`` to the power of 0 to ``count`` - 1, modulo 2 ** 64."""
    steps = np.full(count, base, np.uint64)
    steps[0] = 1
    return np.multiply.accumulate(steps)


def power_table(base: int, count: int) -> np.ndarray:
    return powers(base, 1 << max(20, int(count).bit_length()))[:count]


def slices(texts: pa.Array, most: int = SLICE_BYTES) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """The bytes of a few texts at a time, and the offsets where each begins and the last ends.

    A null text is an empty one.  A text longer than a slice comes alone and whole.
    """
    texts = texts.cast(pa.large_string()).fill_null("")
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)
    first = 0
    while first < len(texts):
        last = max(first + 1, int(np.searchsorted(offsets, offsets[first] + most, "right")) - 1)
        yield data[offsets[first] : offsets[last]], offsets[first : last + 1] - offsets[first]
        first = last


def runs(inside: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Starts and ends of the runs of marked bytes; none crosses from one text into the next."""
    joined = np.zeros(len(inside) + 1, bool)
    joined[1:-1] = inside[:-1] & inside[1:]
    joined[offsets] = False
    return np.flatnonzero(inside & ~joined[:-1]), np.flatnonzero(inside & ~joined[1:]) + 1


def prefix_sums(data: np.ndarray) -> np.ndarray:
    """Sums of byte codes times powers of the base, from which any span's hash follows."""
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(BYTE_CODES[data] * power_table(int(BASE), len(data)), out=sums[1:])
    return sums


def span_hashes(sums: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    inverse = power_table(pow(int(BASE), -1, 1 << 64), len(sums))
    return mixed((sums[ends] - sums[starts]) * inverse[starts])


def window_hashes(sums: np.ndarray, width: int) -> np.ndarray:
    """The hashes of all spans of one width, as ``span_hashes`` gives them."""
    inverse = power_table(pow(int(BASE), -1, 1 << 64), len(sums))
    return mixed((sums[width:] - sums[:-width]) * inverse[: len(sums) - width])


def word_hashes(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words of a slice, and where each text's words begin and the last's end."""
    starts, ends = runs(~SPACE[data], offsets)
    return span_hashes(prefix_sums(data), starts, ends), np.searchsorted(starts, offsets)


def shingle_hashes(data: np.ndarray, offsets: np.ndarray, window: int = WINDOW) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all windows of words, and where each text's begin and the last's end.

    A text with fewer words than a window is one shingle; a text without words has none.
    """
    words, bounds = word_hashes(data, offsets)
    counts = np.diff(bounds)
    padded = np.concatenate([words, np.zeros(window, np.uint64)])
    text = np.repeat(np.arange(len(counts)), counts)
    left = bounds[1:][text] - np.arange(len(words))  # words from here to the end of the text
    total = np.zeros(len(words), np.uint64)
    for k in range(window):
        total = total * BASE + np.where(left > k, padded[k : k + len(words)], np.uint64(0))
    whole = (left >= window) | (left == counts[text])
    kept = np.concatenate([[0], np.cumsum(whole)])
    return mixed(total[whole]), kept[bounds]


def signatures(texts: pa.Array, permutations: int, window: int = WINDOW) -> Iterator[np.ndarray]:
    """The MinHash signature of each text: its least shingle under each of many universal hashes.

    The hashes are x -> (a x + b) mod 2 ** 64, of which the upper 32 bits count.  A text
    without words gets a signature of zeros.
    """
    generator = np.random.default_rng(1)
    factors, offsets_of = generator.integers(0, 1 << 63, (2, permutations), np.uint64)
    factors = factors * np.uint64(2) + np.uint64(1)
    for data, offsets in slices(texts):
        hashes, bounds = shingle_hashes(data, offsets, window)
        full = np.flatnonzero(np.diff(bounds))
        signature = np.zeros((len(offsets) - 1, permutations), np.uint32)
        for k in range(permutations if len(full) else 0):
            values = ((hashes * factors[k] + offsets_of[k]) >> np.uint64(32)).astype(np.uint32)
            signature[full, k] = np.minimum.reduceat(values, bounds[full])
        yield from signature


#: Bytes that separate tokens: white space, digits and punctuation.  Letters are folded to lower case.
BREAK = np.array([c < 128 and not chr(c).isalpha() for c in range(256)])
LOWER = np.array([c + 32 if 65 <= c <= 90 else c for c in range(256)], np.uint8)
STEM_BYTES = 6


def token_hashes(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hashes of all runs of letters and of their first bytes, and where each text's begin."""
    starts, ends = runs(~BREAK[data], offsets)
    sums = prefix_sums(LOWER[data])
    return (
        span_hashes(sums, starts, ends),
        span_hashes(sums, starts, np.minimum(starts + STEM_BYTES, ends)),
        np.searchsorted(starts, offsets),
    )
