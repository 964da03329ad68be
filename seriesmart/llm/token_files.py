"""Token-id files compressed by an adaptive context-mixing range coder.

A file row holds whole documents: their ids run on and are cut into blocks of 2048. Each block
starts with a fresh model, carries its own checksum and can be decoded alone. Before each id the
model mixes three predictions into one distribution: the id that last followed the two ids
before (order 2), the one that last followed the id before (order 1), each with a share learned
from how often such predictions came true, and for the rest a learned distribution of id sizes
(order 0). A range coder turns the id's interval into 16-bit words.

All blocks of a row advance together, one id a step, as numpy arrays over blocks; encoder and
decoder run the same model.

Defined results: a null or empty text is the end id alone; rows are ordered by id, nulls first;
a damaged block raises an error; an empty table gives empty files.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from seriesmart.llm.token_ids import text_encoder
from seriesmart.llm.words import text_slices

BLOCK = 2048
ROW_IDS = 6 << 20
SLOTS = 1024  # remembered contexts of a block, for each order
TOTAL = 1 << 24
MOST = TOTAL * 3 // 8  # largest share of one prediction
WEIGHTS = 4096
#: Id sizes of the order-0 distribution: each power of two is cut into halves, so every size spans a power of two.
EDGES = np.array([0, 1, 2, 3] + [(2 + half) << k for k in range(1, 15) for half in (0, 1)])
SHIFTS = np.array([0, 0, 0, 0] + [k for k in range(1, 15) for _ in (0, 1)])
SIZE_OF = np.repeat(np.arange(len(EDGES)), 1 << SHIFTS)
FILE_ROWS = (
    "part int, chunk int, doc_ids array<bigint>, lengths array<bigint>, "
    "blocks array<struct<ids: int, crc32: bigint, words: binary>>"
)


class _Model:
    """Predictions for the next id of every block."""

    def __init__(self, blocks: int):
        self.base = np.arange(blocks) * SLOTS
        self.lanes = np.arange(blocks)
        self.trusted = self.lanes * 4
        self.memory = [np.zeros(blocks * SLOTS, np.int32) for _ in range(2)]  # id * 4 + trust
        self.trust = [np.full(blocks * 4, TOTAL // 8, np.int64) for _ in range(2)]
        self.seen = np.ones(len(EDGES) * blocks)  # by size, then block
        self.last = np.zeros(blocks, np.int64)
        self.context = [self.base, self.base]
        self.steps = 0

    def predict(self) -> None:
        if self.steps % 32 == 0:
            spread = self.seen.reshape(len(EDGES), -1).cumsum(axis=0)
            free = WEIGHTS - 32 * len(EDGES)  # every size keeps a weight of 32
            ends = (spread * (free / spread[-1])).astype(np.int64) + 32 * np.arange(1, len(EDGES) + 1)[:, None]
            self.ends = np.minimum(ends, WEIGHTS - 1).astype(np.int16)
            self.ends[-1] = WEIGHTS
            self.weights = np.concatenate((np.zeros(len(self.lanes), np.int64), self.ends.ravel()))
        self.guess, self.share, self.key = [], [], []
        for memory, trust, context in zip(self.memory, self.trust, self.context, strict=True):
            entry = memory[context]
            key = self.trusted + (entry & 3)
            self.guess.append(entry >> 2)
            self.key.append(key)
            self.share.append(trust[key])
        self.share[1] = self.share[1] * (self.guess[0] != self.guess[1])
        self.first = self.share[0] + self.share[1]
        self.unit = (TOTAL - self.first) >> 12

    def _by_size(self, size: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        at = size * len(self.lanes) + self.lanes
        start = self.weights[at]
        return self.first + self.unit * start, self.unit * (self.weights[at + len(self.lanes)] - start) >> SHIFTS[size]

    def interval(self, ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Start and width of the ids' intervals."""
        size = SIZE_OF[ids]
        start, width = self._by_size(size)
        start += width * (ids - EDGES[size])
        one, two = ids == self.guess[1], ids == self.guess[0]
        start, width = np.where(one, self.share[0], start), np.where(one, self.share[1], width)
        return np.where(two, 0, start), np.where(two, self.share[0], width)

    def find(self, value: np.ndarray) -> np.ndarray:
        """The ids whose intervals hold the values."""
        rest = np.maximum(value - self.first, 0)
        weight = np.minimum(rest / self.unit, WEIGHTS - 1).astype(np.int16)
        size = (self.ends <= weight).sum(axis=0, dtype=np.uint8).astype(np.int64)
        start, width = self._by_size(size)
        ids = EDGES[size] + np.minimum(np.maximum(value - start, 0) / width, (1 << SHIFTS[size]) - 1).astype(np.int64)
        ids = np.where(value < self.first, self.guess[1], ids)
        return np.where(value < self.share[0], self.guess[0], ids)

    def learn(self, ids: np.ndarray) -> None:
        for order in range(2):
            hit = self.guess[order] == ids
            trust = self.trust[order]
            share = trust[self.key[order]]
            trust[self.key[order]] = share + ((4096 + (MOST - 4096) * hit - share) >> 4)
            known = np.minimum((self.key[order] & 3) + 1, 3) * hit
            self.memory[order][self.context[order]] = ids * 4 + known
        self.seen[SIZE_OF[ids] * len(self.lanes) + self.lanes] += 16
        both = (ids * 40503 + self.last * 30011) >> 4
        self.context = [self.base + (both & (SLOTS - 1)), self.base + (ids & (SLOTS - 1))]
        self.last = ids
        self.steps += 1


def encode_blocks(ids: np.ndarray) -> list[bytes]:
    """Code words of each row of ``ids`` (blocks x ids below 65,536)."""
    blocks, steps = ids.shape
    model, low, width = _Model(blocks), np.zeros(blocks, np.int64), np.full(blocks, 1 << 48)
    words = np.full((2 * steps + 3, blocks), -1, np.int32)
    for step, column in enumerate(np.ascontiguousarray(ids.T).astype(np.int64)):
        model.predict()
        start, share = model.interval(column)
        unit = width >> 24
        low += unit * start
        width = unit * share
        for turn in range(2):
            short = width < 1 << 32
            np.copyto(words[2 * step + turn], low >> 32, where=short, casting="unsafe")
            low = np.where(short, (low & 0xFFFFFFFF) << 16, low)
            width <<= 16 * short
        model.learn(column)
    for turn in range(3):
        words[2 * steps + turn] = low >> 32
        low = (low & 0xFFFFFFFF) << 16
    out = []
    for lane in np.ascontiguousarray(words.T):
        digits = lane[lane >= 0]
        while (over := np.flatnonzero(digits > 0xFFFF)).size:  # a carry belongs to the word before
            digits[over] -= 1 << 16
            digits[over - 1] += 1
        out.append(digits.astype("<u2").tobytes())
    return out


def decode_blocks(coded: list[bytes], steps: int) -> np.ndarray:
    """The ids that ``encode_blocks`` coded, ``steps`` for each block."""
    sizes = np.array([len(c) // 2 for c in coded], np.int64)
    words = np.frombuffer(b"".join(coded) + bytes(8), "<u2").astype(np.int64)
    at = np.cumsum(sizes) - sizes
    value = (words[at] << 32) + (words[at + 1] << 16) + words[at + 2]
    at += 3
    model, width, out = _Model(len(coded)), np.full(len(coded), 1 << 48), np.empty((steps, len(coded)), np.uint32)
    for step in range(steps):
        model.predict()
        unit = width >> 24
        # Below 2**52 a floating-point quotient of whole numbers is exact when cut.
        ids = model.find(np.minimum(value / unit, TOTAL - 1).astype(np.int64))
        start, share = model.interval(ids)
        value -= unit * start
        width = unit * share
        for _ in range(2):
            short = width < 1 << 32
            value = np.where(short, (value << 16) + words[np.minimum(at, len(words) - 1)], value)
            width <<= 16 * short
            at += short
        out[step] = ids
        model.learn(ids)
    return out.T


def write_token_files(docs: DataFrame, path: str, tokenizer_path: str, end_id: int = 2) -> None:
    """Encode all texts, an end id after each, and write them to ``path`` in order of ``doc_id``."""

    def row(chunk: int, doc_ids: list[pa.Array], lengths: list[np.ndarray], ids: list[np.ndarray]) -> pa.RecordBatch:
        flat = np.concatenate(ids)
        padded = np.zeros(-(-len(flat) // BLOCK) * BLOCK, np.uint32)
        padded[: len(flat)] = flat
        coded = encode_blocks(padded.reshape(-1, BLOCK))
        blocks = [
            {"ids": len(part), "crc32": zlib.crc32(part.astype("<u4").tobytes()), "words": words}
            for part, words in zip(np.split(flat, np.arange(BLOCK, len(flat), BLOCK)), coded, strict=True)
        ]
        kind = pa.list_(pa.struct([("ids", pa.int32()), ("crc32", pa.int64()), ("words", pa.binary())]))
        names = pa.concat_arrays(doc_ids).cast(pa.int64())
        columns = [
            pa.array([TaskContext.get().partitionId()], pa.int32()),
            pa.array([chunk], pa.int32()),
            pa.ListArray.from_arrays(pa.array([0, len(names)], pa.int32()), names),
            pa.array([np.concatenate(lengths)], pa.list_(pa.int64())),
            pa.array([blocks], kind),
        ]
        return pa.RecordBatch.from_arrays(columns, ["part", "chunk", "doc_ids", "lengths", "blocks"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, chunk, held = text_encoder(tokenizer_path), 0, []
        for batch in text_slices(batches):
            offsets, ids = encoder.encode(batch.column("text"))
            held.append((batch.column("doc_id"), np.diff(offsets) + 1, np.insert(ids, offsets[1:], end_id)))
            if sum(len(h[2]) for h in held) >= ROW_IDS:
                yield row(chunk, *map(list, zip(*held, strict=True)))
                chunk, held = chunk + 1, []
        if held:
            yield row(chunk, *map(list, zip(*held, strict=True)))

    ordered = docs.select("doc_id", "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text")
    ordered.mapInArrow(run, FILE_ROWS).write.parquet(path)


def read_token_files(files: DataFrame) -> DataFrame:
    """``part``, ``chunk``, ``place`` (in the chunk), ``doc_id`` and ``ids`` of every document in the files."""
    return _decoded(files, "ids array<int>", lambda own: pa.array([x.astype(np.int32) for x in own], pa.list_(pa.int32())))


def token_checksums(files: DataFrame) -> DataFrame:
    """``doc_id``, ``start`` (ids of all documents before it), ``n_tokens`` and ``ids_crc32``, from the files' ids."""
    total = F.aggregate("lengths", F.lit(0).cast("bigint"), lambda a, b: a + b)
    chunks = files.select("part", "chunk", total.alias("total"))
    parts = chunks.groupBy("part").agg(F.sum("total").alias("n"))  # one row for each written partition
    earlier = parts.select("part", (F.sum("n").over(Window.orderBy("part")) - F.col("n")).alias("before_part"))
    in_part = F.sum("total").over(Window.partitionBy("part").orderBy("chunk")) - F.col("total")
    before = chunks.select("part", "chunk", in_part.alias("before_chunk")).join(earlier, "part")
    sums = _decoded(files, "ids_crc32 bigint", lambda own: pa.array([zlib.crc32(x.astype("<u4").tobytes()) for x in own], pa.int64()))
    return sums.join(before, ["part", "chunk"]).select(
        "doc_id", (F.col("before_part") + F.col("before_chunk") + F.col("before")).alias("start"), "n_tokens", "ids_crc32"
    )


def _decoded(files: DataFrame, field: str, column_of) -> DataFrame:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                blocks = batch.column("blocks")[row].as_py()
                ids = decode_blocks([b["words"] for b in blocks], BLOCK)
                for block, own in zip(blocks, ids, strict=True):
                    if zlib.crc32(own[: block["ids"]].astype("<u4").tobytes()) != block["crc32"]:
                        raise ValueError("a block of token ids is damaged")
                doc_ids, lengths = batch.column("doc_ids")[row].values, batch.column("lengths")[row].values.to_numpy()
                ends = np.cumsum(lengths)
                own = np.split(ids.ravel()[: ends[-1]], ends[:-1])
                same = [pa.array(np.full(len(own), batch.column(c)[row].as_py(), np.int32)) for c in ("part", "chunk")]
                numbers = [doc_ids, pa.array(ends - lengths), pa.array(lengths)]
                names = ["part", "chunk", "doc_id", "before", "n_tokens", field.split(" ")[0]]
                yield pa.RecordBatch.from_arrays([*same, *numbers, column_of(own)], names)

    return files.mapInArrow(run, f"part int, chunk int, doc_id bigint, before bigint, n_tokens bigint, {field}")
