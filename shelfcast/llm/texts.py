"""Words of whole texts, as NumPy codes, for operators that run inside tasks.

A word is a run of characters other than space, tab, line feed, vertical tab,
form feed and carriage return.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

#: Bytes of text that are taken apart at a time; a longer text is a slice of its own.
SLICE_BYTES = 16 << 20


def slices(batches: Iterator[pa.RecordBatch], column: str, size: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """The batches cut so that a slice holds about ``size`` bytes of text, or one text."""
    for batch in batches:
        sizes = pc.fill_null(pc.binary_length(batch[column]), 0).to_numpy(zero_copy_only=False).astype(np.int64)
        part = np.cumsum(sizes) // size
        cuts = [0, *(np.flatnonzero(np.diff(part)) + 1).tolist(), batch.num_rows]
        for start, end in zip(cuts, cuts[1:]):
            if end > start:
                yield batch.slice(start, end - start)


def words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, pa.Array]:
    """Codes of all words in order, where each text's codes begin and end, and the distinct words.

    Text ``i`` has ``codes[bounds[i]:bounds[i + 1]]``; a null text has no words.
    """
    split = pc.ascii_split_whitespace(pc.fill_null(texts.cast(pa.large_string()), ""))
    bounds = split.offsets.to_numpy().astype(np.int64)
    coded = split.flatten().dictionary_encode()
    codes = coded.indices.to_numpy()
    full = np.concatenate([[0], np.cumsum(pc.binary_length(coded.dictionary).to_numpy()[codes] > 0)])
    kept = np.diff(full).astype(bool)
    return codes[kept], full[bounds - bounds[0]], coded.dictionary


def word_hashes(dictionary: pa.Array) -> np.ndarray:
    """A 64-bit hash of each word, the same in every task."""
    digest = xxhash.xxh3_64_intdigest
    return np.fromiter((digest(word) for word in dictionary.cast(pa.large_binary()).to_numpy(zero_copy_only=False)),
                       np.uint64, len(dictionary))


def window_hashes(hashes: np.ndarray, size: int) -> np.ndarray:
    """A hash of ``size`` consecutive words from each word on; the last ``size - 1`` words start none."""
    count = max(len(hashes) - size + 1, 0)
    mixed = np.zeros(count, np.uint64)
    for step in range(size):
        mixed *= np.uint64(0x9E3779B97F4A7C15)
        mixed += hashes[step:step + count]
    mixed ^= mixed >> np.uint64(29)
    mixed *= np.uint64(0xBF58476D1CE4E5B9)
    mixed ^= mixed >> np.uint64(32)
    return mixed


def window_starts(bounds: np.ndarray, size: int) -> np.ndarray:
    """Whether ``size`` words from each window start on belong to one text; for ``window_hashes``."""
    total = int(bounds[-1])
    inside = np.ones(max(total - size + 1, 0), bool)
    ends = np.unique(bounds[1:-1])
    for back in range(1, size):
        at = ends - back
        inside[at[(at >= 0) & (at < len(inside))]] = False
    return inside


def take_ragged(values: np.ndarray, starts: np.ndarray, sizes: np.ndarray, codes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The value lists of ``codes`` end to end, and the running total of their sizes."""
    picked = sizes[codes]
    ends = np.cumsum(picked)
    total = int(ends[-1]) if len(ends) else 0
    return values[np.repeat(starts[codes] - ends + picked, picked) + np.arange(total)], ends
