"""Words of Arrow text columns as numpy arrays, for use inside Spark tasks.

Words are runs of characters other than space, tab, line feed, vertical tab,
form feed and carriage return. Null texts have no words.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

BATCH_BYTES = 4 << 20


def slices(batches, text_col: str, most_bytes: int = BATCH_BYTES) -> Iterator[pa.RecordBatch]:
    """Cuts record batches so that each holds about ``most_bytes`` of text, or one longer text."""
    for batch in batches:
        sizes = pc.fill_null(pc.binary_length(batch.column(text_col)), 0).to_numpy(zero_copy_only=False)
        part = np.cumsum(sizes, dtype=np.int64) // most_bytes
        cuts = [0, *(np.flatnonzero(np.diff(part)) + 1), batch.num_rows]
        for start, end in zip(cuts, cuts[1:]):
            if end > start:
                yield batch.slice(start, end - start)


def split_words(texts: pa.Array) -> tuple[np.ndarray, pa.Array]:
    """(row of each word, words) in the order of the texts."""
    split = pc.ascii_split_whitespace(texts)
    words, rows = pc.list_flatten(split), pc.list_parent_indices(split)
    real = pc.greater(pc.binary_length(words), 0)
    return pc.filter(rows, real).to_numpy(zero_copy_only=False).astype(np.int64), pc.filter(words, real)


def word_codes(words: pa.Array) -> np.ndarray:
    """A 64-bit hash of each word, the same in every task."""
    coded = pc.dictionary_encode(words)
    distinct = coded.dictionary.to_numpy(zero_copy_only=False)
    table = np.fromiter(map(xxhash.xxh3_64_intdigest, distinct), np.uint64, len(distinct))
    return table[coded.indices.to_numpy(zero_copy_only=False)] if len(table) else table


def mix(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Hashes ordered pairs of 64-bit codes into one code each."""
    out = left * np.uint64(0x9E3779B97F4A7C15) + right * np.uint64(0xC2B2AE3D27D4EB4F)
    out ^= out >> np.uint64(32)
    out *= np.uint64(0xD6E8FEB86659FD93)
    out ^= out >> np.uint64(32)
    return out


def window_codes(codes: np.ndarray, size: int) -> np.ndarray:
    """A code for each run of ``size`` consecutive words; shorter input has none."""
    if len(codes) < size:
        return codes[:0]
    out, span, done = None, codes, 0
    width = 1
    while width <= size:
        if size & width:
            piece = span[done : done + len(codes) - size + 1]
            out = piece if out is None else mix(out, piece)
            done += width
        span, width = mix(span[:-width], span[width:]) if len(span) > width else span[:0], width * 2
    return out
