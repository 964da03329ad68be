"""Jobs over a folder of Parquet tables, one for each corpus operator.

Each takes the session and the folder, reads the whole table it is meant for and
returns one result row for each document, piece, page or query.
"""

from __future__ import annotations

import hashlib
import os
import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from seriesmart.llm import (
    disclosure,
    hard_negatives,
    hash_ring,
    language,
    line_quality,
    merge_automaton,
    page_text,
    sequence_packing,
    simhash_groups,
    token_alignment,
    token_files,
    toxicity,
    vector_search,
)
from seriesmart.llm.storage import shared_folder

#: Documents of this remainder (of the CRC-32 of the id) are kept out of training.
HELD_OUT = "crc32(cast(doc_id as string)) % 4 = 2"


def _table(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{source_dir.rstrip('/')}/{name}.parquet")


def _tokenizer(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def document_quality(spark: SparkSession, source_dir: str) -> DataFrame:
    """Word and line statistics of every document, and whether the quality rules keep it."""
    return line_quality.line_quality(_table(spark, source_dir, "documents")).drop("row_key", "removed_lines")


def document_languages(spark: SparkSession, source_dir: str) -> DataFrame:
    """Predicted language of every document, by a model that has not seen the held-out ones."""
    docs = _table(spark, source_dir, "documents")
    model = language.fit_word_chain(language.sample_windows(docs.filter(~F.expr(HELD_OUT))))
    found = docs.select("doc_id", F.expr(HELD_OUT).alias("held_out"), language.language_of(model).alias("found"))
    return found.select("doc_id", "held_out", "found.lang_pred", "found.score")


def personal_data_spans(spark: SparkSession, source_dir: str) -> DataFrame:
    """Where every document holds personal data: counts by kind, and digests of the spans."""
    spans = disclosure.span_lists(_table(spark, source_dir, "documents")).withColumn("spans", F.coalesce("spans", F.array()))
    base = F.filter("spans", lambda x: x["kind"] != "term")
    named = lambda listed: F.array_join(F.transform(listed, lambda x: F.concat_ws(":", x["kind"], x["start"], x["end"])), ",")
    count = lambda kind: F.size(F.filter("spans", lambda x: x["kind"] == kind)).cast("bigint").alias(f"n_{kind}")
    counts = [count(kind) for kind in disclosure.PATTERNS]
    return spans.select("doc_id", *counts, F.sha2(named(base), 256).alias("base_sha256"), named(F.col("spans")).alias("spans"))


def near_copy_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """SimHash fingerprint of every document and the smallest id of its group of near copies."""
    return simhash_groups.near_copy_groups(_table(spark, source_dir, "documents")).drop("row_key")


def packed_sequences(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every document's token pieces, by checksum of their ids, with their places in training sequences."""

    def sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch.column("ids")
            own, ends = ids.values.to_numpy().astype("<i4", copy=False), ids.offsets.to_numpy()
            found = [zlib.crc32(own[a:b]) for a, b in zip(ends[:-1], ends[1:], strict=True)]
            yield pa.RecordBatch.from_arrays([*batch.columns[:-1], pa.array(found, pa.int64())], [*batch.schema.names[:-1], "ids_crc32"])

    packed = sequence_packing.pack_documents(_table(spark, source_dir, "documents"), _tokenizer("byte_bpe_50k.json"))
    names = ["doc_id", "start", "length", "doc_tokens", "sequence_id", "offset"]
    kinds = ", ".join(f"{c} {packed.schema[c].dataType.simpleString()}" for c in names)
    summed = packed.select(*names, "ids").mapInArrow(sums, f"{kinds}, ids_crc32 bigint")
    return summed.select("doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset")


def document_shards(spark: SparkSession, source_dir: str) -> DataFrame:
    """Shard and slot of every document; shards differ by one document at most."""
    shards = hash_ring.shard_documents(_table(spark, source_dir, "documents"))
    text = F.coalesce("text", F.lit(""))
    return shards.select(
        "doc_id",
        (F.octet_length(text) + 8).cast("bigint").alias("size"),
        F.crc32(text.cast("binary")).alias("text_crc32"),
        "shard",
        "slot",
        F.lit("rows").alias("law"),
        F.lit(None).cast("int").alias("grown_shard"),
    )


def nearest_vectors(spark: SparkSession, source_dir: str) -> DataFrame:
    """The five nearest vectors of every fiftieth vector."""
    return vector_search.nearest_vectors(_table(spark, source_dir, "embeddings"), F.col("vec_id") % 50 == 0)


def token_file_checksums(spark: SparkSession, source_dir: str) -> DataFrame:
    """Write all documents as compressed token files, and check every document's ids as read back."""
    path = shared_folder(spark)
    token_files.write_token_files(_table(spark, source_dir, "documents"), path, _tokenizer("word_bpe_49k.json"))
    return token_files.token_checksums(spark.read.schema(token_files.FILE_ROWS).parquet(path))


def page_main_texts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Main text of every web page."""
    pages = _table(spark, source_dir, "pages")
    return page_text.main_texts(pages, page_text.fit_labeller(*page_text.sample_texts(pages)))


def token_round_trips(spark: SparkSession, source_dir: str) -> DataFrame:
    """Digests of every document's token ids and of the text decoded from them."""
    return merge_automaton.token_digests(_table(spark, source_dir, "documents"), _tokenizer("byte_bpe_50k.json"))


def document_toxicity(spark: SparkSession, source_dir: str) -> DataFrame:
    """Toxicity of every document, by a model that has not seen the labels of the held-out ones."""
    docs, labels = _table(spark, source_dir, "documents"), _table(spark, source_dir, "labels")
    net = toxicity.fit_toxicity(*toxicity.sample_labelled(docs, labels.filter(~F.expr(HELD_OUT))))
    found = docs.select("doc_id", F.expr(HELD_OUT).alias("held_out"), toxicity.toxicity_of(net).alias("found"))
    return found.select("doc_id", "held_out", "found.score", (F.col("found.score") >= 0.3).cast("int").alias("predicted"))


def training_negatives(spark: SparkSession, source_dir: str) -> DataFrame:
    """Hard negatives of every hundredth vector, with every seventh label moved on by one."""
    label = F.when(F.col("vec_id") % 7 == 0, (F.col("label") + 1) % 10).otherwise(F.col("label"))
    return hard_negatives.hard_negatives(_table(spark, source_dir, "embeddings"), F.col("vec_id") % 100 == 0, label)


def aligned_tokens(spark: SparkSession, source_dir: str) -> DataFrame:
    """How the tokens of two tokenizers correspond in every document, with a digest of the groups."""
    paths = _tokenizer("byte_bpe_50k.json"), _tokenizer("piece_bpe_32k.model")
    found = token_alignment.align_documents(_table(spark, source_dir, "documents"), *paths, lambda groups: hashlib.sha256(groups).hexdigest())
    return found.withColumnRenamed("groups", "groups_sha256")
