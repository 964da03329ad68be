"""Quality rules from lines that many documents of one host repeat.

Every line is lower-cased, its white space is squeezed, and its hash is counted
over the distinct documents of a host. Lines above the limit are page furniture
(menus, licences, notices): they are removed, and a document that loses most of
its words with them is rejected.

Copies of a document do not make its lines common. A line that many texts hold is common
only if these texts are otherwise different, and they are told apart by text of their own:
lines that few texts hold and that are no altered copies of what many hold. Altered copies
are recognised by min-hashes of a line's three-word windows, of which they share some.

Defined results: a null or empty text has no words and is rejected by the base
rules; a null host is a host of its own; equal rows get equal verdicts; an empty
table gives an empty result; other columns are left alone.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from seriesmart.llm.storage import saved, text_key
from seriesmart.llm.words import codes_of, row_sums, rows_of, split_words, text_slices

PROFILE = (
    "row_key bigint, doc_id bigint, site bigint, n_words bigint, word_chars bigint, "
    "n_symbols bigint, n_dup_lines bigint, n_repeat_words bigint, "
    "lines array<struct<line: bigint, marks: array<int>, position: int, words: int, first: boolean>>"
)
#: Min-hashes of a line. An altered copy that keeps most windows misses all of them once in 100,000 times.
MARKS = 8
#: Words of its own that tell a text apart; fewer can be a date, a counter or an altered short line.
OWN_WORDS = 10


def _hashes(values: pa.Array) -> np.ndarray:
    return np.fromiter((xxhash.xxh64_intdigest(v) for v in values.cast(pa.binary()).to_pylist()), np.uint64, len(values))


def _window_counts(codes: np.ndarray, offsets: np.ndarray, distinct: int) -> tuple[np.ndarray, np.ndarray]:
    """Start of every three-word window, and how often its row holds the same three words."""
    rows = rows_of(offsets)
    starts = np.flatnonzero(rows[2:] == rows[:-2]) if len(codes) > 2 else np.empty(0, np.int64)
    pair, _ = pd.factorize((rows[starts] * distinct + codes[starts]) * distinct + codes[starts + 1])
    window, _ = pd.factorize(pair * distinct + codes[starts + 2])
    return starts, np.bincount(window, minlength=1)[window] if len(starts) else starts


def _marks(hashes: np.ndarray, starts: np.ndarray, words: np.ndarray) -> pa.ListArray:
    """Min-hashes of the three-word windows inside each line (given by its number of words); none for shorter lines."""
    line = np.repeat(np.arange(len(words)), words)
    starts = starts[line[starts] == line[starts + 2]] if len(starts) else starts
    mixed = hashes[starts] * np.uint64(0x9E3779B97F4A7C15) + hashes[starts + 1] * np.uint64(0xC2B2AE3D27D4EB4F)
    mixed = (mixed ^ (mixed >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9) + hashes[starts + 2]
    begins = np.flatnonzero(np.diff(line[starts], prepend=-1))
    least = np.empty((len(begins), MARKS), np.uint64)
    for k in range(MARKS if len(begins) else 0):
        mixed = (mixed ^ (mixed >> np.uint64(32))) * np.uint64(0x94D049BB133111EB) + np.uint64(k)
        least[:, k] = np.minimum.reduceat(mixed, begins)
    sizes = np.where(words > 2, MARKS, 0)
    ends = np.concatenate(([0], np.cumsum(sizes))).astype(np.int32)
    return pa.ListArray.from_arrays(pa.array(ends), pa.array(least.astype(np.uint32).view(np.int32).ravel()))


def _lines(texts: pa.Array, hashes: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, pa.ListArray]:
    """Repeated lines of each row, and the rows' lines that hold a word."""
    lists = pc.split_pattern(texts.fill_null(""), "\n")
    offsets = lists.offsets.to_numpy(zero_copy_only=False).astype(np.int64)
    offsets -= offsets[0]
    rows, position = rows_of(offsets), np.arange(offsets[-1]) - np.repeat(offsets[:-1], np.diff(offsets))
    codes, distinct = codes_of(lists.flatten())
    word_offsets, _ = split_words(distinct)
    words = np.diff(word_offsets)[codes]
    keep = words > 0
    rows, position, codes, words = rows[keep], position[keep], codes[keep], words[keep]
    repeats = np.bincount(rows, minlength=len(lists)) - np.bincount(
        pd.unique(rows * len(distinct) + codes) // max(len(distinct), 1), minlength=len(lists)
    )
    plain = pc.replace_substring_regex(pc.utf8_trim_whitespace(pc.utf8_lower(distinct)), r"\s+", " ")
    line = _hashes(plain).view(np.int64)[codes]
    first = ~pd.DataFrame({"row": rows, "line": line}).duplicated().to_numpy()
    structs = pa.StructArray.from_arrays(
        [pa.array(line), _marks(hashes, starts, words), pa.array(position.astype(np.int32)), pa.array(words.astype(np.int32)), pa.array(first)],
        ["line", "marks", "position", "words", "first"],
    )
    ends = np.concatenate(([0], np.cumsum(np.bincount(rows, minlength=len(lists))))).astype(np.int32)
    return repeats, pa.ListArray.from_arrays(pa.array(ends), structs)


def _profiles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in text_slices(batches):
        texts = batch.column("text")
        offsets, words = split_words(texts)
        codes, distinct = codes_of(words)
        chars = pc.utf8_length(distinct).to_numpy(zero_copy_only=False)[codes]
        symbols = pc.count_substring_regex(distinct, "[#*$%&|<>]").to_numpy(zero_copy_only=False)[codes]
        starts, counts = _window_counts(codes, offsets, max(len(distinct), 1))
        repeated = np.zeros(len(codes), bool)
        for shift in range(3):
            repeated[starts[counts > 1] + shift] = True
        dup_lines, lines = _lines(texts, _hashes(distinct)[codes], starts)
        yield pa.RecordBatch.from_arrays(
            [
                batch.column("row_key"),
                batch.column("doc_id"),
                batch.column("site"),
                *(
                    pa.array(np.asarray(x, np.int64))
                    for x in (np.diff(offsets), row_sums(chars, offsets), row_sums(symbols, offsets), dup_lines, row_sums(repeated, offsets))
                ),
                lines,
            ],
            ["row_key", "doc_id", "site", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "lines"],
        )


def _common_lines(profile: DataFrame, max_documents: int) -> DataFrame:
    """Lines (``site``, ``line``) that more than ``max_documents`` different documents of a site hold."""
    one_each = profile.groupBy("row_key").agg(F.min("row").alias("row"))
    texts = saved(profile.select("row", "site", "lines").join(one_each, "row", "left_semi"))
    lines = texts.select("row", "site", F.inline("lines")).filter("first")
    wide = saved(lines.groupBy("site", "line").agg(F.count(F.lit(1)).alias("texts")).filter(F.col("texts") > max_documents).drop("texts"))
    familiar = (
        texts.select("site", F.explode(F.array_distinct(F.flatten("lines.marks"))).alias("mark"))
        .groupBy("site", "mark")
        .agg(F.count(F.lit(1)).alias("texts"))
        .filter(2 * F.col("texts") > max_documents)
    )
    rare = lines.filter(F.size("marks") > 0).join(wide, ["site", "line"], "left_anti")
    altered = rare.select("row", "site", "line", F.explode("marks").alias("mark")).join(familiar, ["site", "mark"], "left_semi")
    own = (
        rare.join(altered.select("row", "line"), ["row", "line"], "left_anti")
        .groupBy("row")
        .agg(F.sum("words").alias("own_words"), F.min(F.col("marks")[0]).alias("signature"))
        .filter(F.col("own_words") >= OWN_WORDS)
    )
    return (
        lines.select("row", "site", "line")
        .join(wide, ["site", "line"])
        .join(own, "row")
        .groupBy("site", "line", "signature")
        .agg(F.count(F.lit(1)).alias("texts"))
        .groupBy("site", "line")
        .agg(F.count(F.lit(1)).alias("different"))
        .filter(F.col("different") > max_documents)
        .select("site", "line")
    )


def line_quality(docs: DataFrame, max_documents: int = 20, max_loss: float = 0.5, host: str = "source") -> DataFrame:
    """Word and line statistics of every document, and whether it is kept.

    A line is removed if more than ``max_documents`` different documents of its host hold it,
    however many copies there are besides. A document is rejected if it has under 50 words, if
    over half of its words repeat, or if more than ``max_loss`` of its words stand on removed
    lines. ``removed_lines`` lists the positions of those lines.
    """
    profile = saved(
        docs.select(text_key(host, "text").alias("row_key"), F.col("doc_id").cast("bigint"), text_key(host).alias("site"), "text")
        .mapInArrow(_profiles, PROFILE)
        .withColumn("row", F.monotonically_increasing_id())
    )
    removed = (
        profile.select("row", "site", F.inline("lines"))
        .select("row", "site", "line", "words", "position")
        .join(_common_lines(profile, max_documents), ["site", "line"])
        .groupBy("row")
        .agg(F.sum("words").alias("removed_words"), F.array_sort(F.collect_list("position")).alias("removed_lines"))
    )
    base_failed = (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    removed_words = F.coalesce("removed_words", F.lit(0).cast("bigint"))
    return (
        profile.drop("lines", "site")
        .join(removed, "row", "left")
        .select(
            "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
            base_failed.alias("base_failed"),
            (~base_failed & (removed_words <= max_loss * F.col("n_words"))).alias("kept"),
            removed_words.alias("removed_words"),
            F.coalesce("removed_lines", F.array().cast("array<int>")).alias("removed_lines"),
            "row_key",
        )
    )


def clean_documents(docs: DataFrame, **limits) -> DataFrame:
    """The kept documents, with their columns as they were and the common lines cut from their texts."""
    verdict = (
        line_quality(docs, **limits)
        .filter("kept")
        .select(F.col("doc_id").alias("_id"), F.col("row_key").alias("_key"), F.col("removed_lines").alias("_removed"))
        .dropDuplicates(["_id", "_key"])
    )
    host = limits.get("host", "source")
    left = F.array_join(F.filter(F.split("text", "\n", -1), lambda line, i: ~F.array_contains("_removed", i)), "\n")
    return (
        docs.join(verdict, (text_key(host, "text") == F.col("_key")) & F.col("doc_id").cast("bigint").eqNullSafe(F.col("_id")))
        .withColumn("text", F.when(F.size("_removed") > 0, left).otherwise(F.col("text")))
        .select(*docs.columns)
    )
