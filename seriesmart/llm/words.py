"""Words of whole texts as Arrow and numpy arrays, a few megabytes at a time."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLICE_BYTES = 2 << 20
#: Features of words are numbered below this.
FEATURES = 1 << 17
NGRAM_BYTES = 5


def text_slices(
    batches: Iterator[pa.RecordBatch], text_of: Callable[[pa.RecordBatch], pa.Array] = lambda batch: batch.column("text")
) -> Iterator[pa.RecordBatch]:
    """Cut record batches so that a slice holds about 2 MB of text, or one longer text."""
    for batch in batches:
        if not batch.num_rows:
            continue
        ends = np.cumsum(pc.binary_length(text_of(batch)).fill_null(0).to_numpy(zero_copy_only=False).astype(np.int64))
        start = 0
        while start < batch.num_rows:
            before = ends[start - 1] if start else 0
            stop = max(start + 1, int(np.searchsorted(ends, before + SLICE_BYTES, side="right")))
            yield batch.slice(start, stop - start)
            start = stop
        pa.default_memory_pool().release_unused()  # two tasks and a JVM share an executor's memory


def split_words(texts: pa.Array) -> tuple[np.ndarray, pa.Array]:
    """Runs of characters other than ASCII white space: row offsets and the flat words. Null has none."""
    lists = pc.ascii_split_whitespace(texts.fill_null(""))
    flat = lists.flatten()
    filled = pc.greater(pc.binary_length(flat), 0)
    seen = np.concatenate(([0], np.cumsum(filled.to_numpy(zero_copy_only=False))))
    offsets = lists.offsets.to_numpy(zero_copy_only=False).astype(np.int64)
    return seen[offsets - offsets[0]], flat.filter(filled)


def codes_of(values: pa.Array) -> tuple[np.ndarray, pa.Array]:
    """Number the distinct values: the number of each value, and the distinct values."""
    coded = values.dictionary_encode()
    if isinstance(coded, pa.ChunkedArray):
        coded = coded.combine_chunks()
    return coded.indices.to_numpy(zero_copy_only=False).astype(np.int64), coded.dictionary


def row_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum of ``values`` between neighbouring offsets."""
    return np.diff(np.concatenate(([0], np.cumsum(values)))[offsets])


def rows_of(offsets: np.ndarray) -> np.ndarray:
    """Row number of each flat element."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def word_features(words: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Feature numbers of lower-cased letter words with the word that each belongs to: n-grams by length, then whole words."""
    edged = pc.binary_join_element_wise("^", words, "$", "").cast(pa.binary())
    lengths = pc.binary_length(edged).to_numpy(zero_copy_only=False).astype(np.int64)
    data = np.frombuffer(pc.binary_join(pa.ListArray.from_arrays([0, len(edged)], edged), b"")[0].as_py(), np.uint8)
    starts = np.cumsum(lengths) - lengths
    owner = np.repeat(np.arange(len(words), dtype=np.int32), lengths)
    number = lambda mixed: (mixed * np.uint64(0x9E3779B97F4A7C15) >> np.uint64(47)).astype(np.int32)
    rolling = np.zeros(len(data), np.uint64)
    for order in range(1, NGRAM_BYTES + 1):
        rolling = rolling[: len(data) - order + 1] * np.uint64(0x100000001B3) + data[order - 1 :] + np.uint64(order)
        fits = owner[: len(rolling)] == owner[order - 1 :]
        yield number(rolling[fits]), owner[: len(rolling)][fits]
    if len(words):
        position = np.arange(len(data), dtype=np.uint64) - np.repeat(starts, lengths).astype(np.uint64)
        salted = (data + np.uint64(1)) * ((position + np.uint64(3)) * np.uint64(0x9E3779B97F4A7C15) | np.uint64(1))
        salted ^= salted >> np.uint64(31)
        yield number(np.add.reduceat(salted * np.uint64(0xBF58476D1CE4E5B9), starts)), np.arange(len(words), dtype=np.int32)


def letters_of(words: pa.Array) -> pa.Array:
    """Words in lower case, reduced to their letters."""
    return pc.replace_substring_regex(pc.utf8_lower(words), r"[^\pL]+", "")
