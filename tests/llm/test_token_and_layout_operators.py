"""Token ids, token files, packing, sharding and vector search."""

import random
import time
import zlib

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from seriesmart.llm import hash_ring, merge_automaton, queries, sequence_packing, storage, token_files, vector_search
from seriesmart.llm.token_ids import TextEncoder

PIECES = ["Mot,", "don't", "aaaaaa", "====", "B ", "  ", "\n", "\t", " \n ", "é", "12", "!?", " ", "<|endoftext|>", "ñ", "日本", "  y", "😀", "the"]


@pytest.mark.parametrize(
    ("kind", "name"),
    [(TextEncoder, "byte_bpe_50k.json"), (TextEncoder, "word_bpe_49k.json"), (merge_automaton.AutomatonEncoder, "byte_bpe_50k.json")],
)
def test_ids_equal_the_tokenizer(kind, name, tokenizer, odd_texts):
    rng = random.Random(1)
    texts = [*odd_texts, *("".join(rng.choices(PIECES, k=rng.randrange(12))) for _ in range(3000))]
    encoder = kind(tokenizer(name))
    offsets, ids = encoder.encode(pa.array(texts))
    plain = Tokenizer.from_file(tokenizer(name))
    for text, a, b in zip(texts, offsets[:-1], offsets[1:], strict=True):
        assert ids[a:b].tolist() == plain.encode(text or "", add_special_tokens=False).ids
        if kind is merge_automaton.AutomatonEncoder:
            assert encoder.decode(ids[a:b]).decode() == (text or "")


def test_very_long_words_take_seconds(tokenizer):
    plain, encoder = Tokenizer.from_file(tokenizer("byte_bpe_50k.json")), merge_automaton.AutomatonEncoder(tokenizer("byte_bpe_50k.json"))
    texts, start = ["=" * 20_001, "x" * 300_000, "ab" * 5_000, "é" * 3_000], time.monotonic()
    offsets, ids = encoder.encode(pa.array(texts))
    assert time.monotonic() - start < 30
    for text, a, b in zip(texts, offsets[:-1], offsets[1:], strict=True):
        assert ids[a:b].tolist() == plain.encode(text, add_special_tokens=False).ids


def test_coded_blocks_round_trip():
    rng = np.random.default_rng(0)
    blocks = np.vstack([rng.integers(0, 65536, (5, 700)), np.zeros((2, 700)), np.tile(np.arange(4), (3, 175)), np.full((1, 700), 65535)])
    coded = token_files.encode_blocks(blocks.astype(np.uint32))
    assert (token_files.decode_blocks(coded, 700) == blocks).all()
    assert len(coded[5]) < 200 < 1300 < len(coded[0])


def test_token_files_hold_all_documents(spark, make_docs, odd_texts, tokenizer):
    path = storage.shared_folder(spark)
    token_files.write_token_files(make_docs(odd_texts), path, tokenizer("word_bpe_49k.json"))
    files = spark.read.schema(token_files.FILE_ROWS).parquet(path)
    plain, start = Tokenizer.from_file(tokenizer("word_bpe_49k.json")), 0
    rows = token_files.token_checksums(files).orderBy("doc_id").collect()
    for row, text in zip(rows, odd_texts, strict=True):
        ids = np.array(plain.encode(text or "", add_special_tokens=False).ids + [2], "<u4")
        assert (row.start, row.n_tokens, row.ids_crc32) == (start, len(ids), zlib.crc32(ids.tobytes()))
        start += len(ids)


def test_patterns_meet_the_demand_with_little_waste():
    rng = np.random.default_rng(0)
    for count in (0, 3, 20_000):
        demand = np.bincount(np.minimum(rng.lognormal(3, 0.9, count).astype(int), 127), minlength=128)
        plan = sequence_packing.cutting_patterns(demand)
        held = sum((pattern * times for pattern, times in plan), np.zeros(128, int))
        assert (held == demand).all() and all((p * np.arange(1, 129)).sum() <= 128 for p, _ in plan)
        assert sum(times for _, times in plan) <= (demand * np.arange(1, 129)).sum() / 128 * 1.01 + 2


def test_packed_pieces_fill_sequences_without_gaps(make_docs, odd_texts, tokenizer):
    rows = sequence_packing.pack_documents(make_docs(odd_texts * 5), tokenizer("byte_bpe_50k.json")).toPandas()
    for _, part in rows.sort_values("offset").groupby("sequence_id"):
        assert (part.offset == part.length.cumsum() - part.length).all() and part.length.sum() <= 2048
    assert (rows.groupby("doc_id").length.sum() == rows.groupby("doc_id").doc_tokens.first()).all()
    plain = Tokenizer.from_file(tokenizer("byte_bpe_50k.json"))
    for doc_id, part in rows.sort_values("start").groupby("doc_id"):
        text = (odd_texts * 5)[doc_id] or ""
        assert np.concatenate(part.ids.tolist()).tolist() == plain.encode(text, add_special_tokens=False).ids + [1]
    assert sequence_packing.pack_documents(make_docs([]), tokenizer("byte_bpe_50k.json")).count() == 0


def test_packed_pieces_are_listed_by_checksum(spark, make_docs, odd_texts, tokenizer, tmp_path, monkeypatch):
    monkeypatch.setenv("TOKENIZER_DIR", tokenizer(""))
    make_docs(odd_texts).write.parquet(f"{tmp_path}/documents.parquet")
    plain = Tokenizer.from_file(tokenizer("byte_bpe_50k.json"))
    for row in queries.packed_sequences(spark, str(tmp_path)).collect():
        ids = plain.encode(odd_texts[row.doc_id] or "", add_special_tokens=False).ids + [1]
        assert row.ids_crc32 == zlib.crc32(np.array(ids[row.start : row.start + row.length], "<u4").tobytes())


def test_shards_are_level_and_move_little(make_docs, odd_texts):
    docs = make_docs(odd_texts * 40)
    found = hash_ring.shard_documents(docs, 7).toPandas()
    sizes = found.groupby("shard").slot.agg(["count", "max"])
    assert sizes["count"].max() - sizes["count"].min() <= 1 and (sizes["max"] + 1 == sizes["count"]).all()
    before, after = (hash_ring.shard_documents(docs, n, slack=0.25).toPandas().set_index("doc_id").shard.sort_index() for n in (7, 8))
    assert (before == after).mean() > 0.6 and after.value_counts().max() <= np.ceil(1.25 * len(before) / 8)
    assert hash_ring.shard_documents(make_docs([])).count() == 0


def test_shards_hold_whole_documents(spark):
    rows = [(None, "a", "x"), (None, "b", "y"), (1, "c", None), (1, None, "z"), (1, "c", None)]
    found = hash_ring.shard_documents(spark.createDataFrame(rows, "doc_id bigint, text string, source string"), 2).collect()
    assert sorted(map(str, rows)) == sorted(str((r.doc_id, r.text, r.source)) for r in found)
    assert len({(r.shard, r.slot) for r in found}) == 5


def test_shards_of_a_table_with_clashing_columns(spark):
    rows = [(i if i % 3 else None, f"text {i}", i, -i, i, "x") for i in range(300)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, Shard int, slot int, _cell int, `a.b` string")
    found = hash_ring.shard_documents(docs, 7)
    assert found.columns == ["doc_id", "text", "_cell", "a.b", "shard", "slot"]
    placed = found.toPandas()
    assert sorted(placed._cell) == list(range(300)) and (placed.text == "text " + placed._cell.astype(str)).all()
    for _, slots in placed.groupby("shard").slot:
        assert sorted(slots) == list(range(len(slots))) and len(slots) in (42, 43)


def test_ring_places_rows_as_one_by_one():
    rng = np.random.default_rng(2)
    cells, shards = np.sort(rng.integers(0, 1 << hash_ring.CELL_BITS, 2000)), 5
    nodes, room = hash_ring.ring_nodes(shards, 8), hash_ring.bounds(2000, shards, 0.1)
    counts = {int(c): int(n) for c, n in zip(*np.unique(cells, return_counts=True), strict=True)}
    plan = hash_ring.ring_plan(counts, nodes, room)
    got = sorted((cell, shard) for cell, first, end, shard, _ in plan for _ in range(first, end))
    left, expected, over = list(room), [], []
    owner = lambda cell: next((k for k, (place, _) in enumerate(nodes) if place >= cell), 0)
    for cell in cells.tolist():  # own shard first, then clockwise for those that found it full
        shard = nodes[owner(cell)][1]
        (expected if left[shard] else over).append((cell, shard))
        left[shard] -= left[shard] > 0
    for cell, _ in over:
        at = next(k % len(nodes) for k in range(owner(cell), owner(cell) + len(nodes)) if left[nodes[k % len(nodes)][1]])
        expected.append((cell, nodes[at][1]))
        left[nodes[at][1]] -= 1
    assert got == sorted(expected)


def test_nearest_vectors(spark):
    rng = np.random.default_rng(0)
    centres = rng.standard_normal((8, 16)) * 2
    vectors = [(centres[i % 8] + rng.standard_normal(16)).astype(np.float32).tolist() for i in range(1500)] + [[1.0] * 16] * 500
    odd = [None, [0.0] * 16, [float("nan")] * 16, [None] * 16, [1.0]]
    table = spark.createDataFrame(list(enumerate(vectors + odd)), "vec_id bigint, embedding array<float>")
    got = vector_search.nearest_vectors(table, F.col("vec_id") % 20 == 0).toPandas().sort_values(["query_id", "rank"])
    own = np.array(vectors)
    units, hits = own / np.linalg.norm(own, axis=1, keepdims=True), 0
    for query, found in got.groupby("query_id"):
        scores = np.round(units @ units[query], 12)
        scores[query] = -2
        best = np.lexsort((np.arange(len(own)), -scores))[:5]
        hits += len(set(best) & set(found.vec_id))
        if query >= 1500:
            assert found.vec_id.tolist() == best.tolist()  # ties go to the smaller id
    assert got["rank"].value_counts().to_dict() == dict.fromkeys(range(1, 6), 100) and hits >= 450
    assert vector_search.nearest_vectors(table.limit(0), F.lit(True)).count() == 0
