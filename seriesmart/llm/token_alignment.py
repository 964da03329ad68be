"""Which tokens of one tokenizer correspond to which of another, text by text and corpus-wide.

Both token sequences of a text cover the same bytes. A token overlaps tokens of the other
sequence, and tokens connected through overlaps form a group; groups lie side by side. They are
labelled by pointer jumping: every token points to the farthest-right token that it overlaps
(itself, if none reaches farther), and all pointers double their reach at once until each token
points to the last token of its group.

All pairs of one token of each side within a group are links. How many documents hold a pair of
ids linked tells common correspondences from chance ones. Texts are aligned a few megabytes at
a time; each such part is stored as one row that names each distinct pair once, so counting
shuffles distinct pairs of parts, not links.

Defined results: a text that is null or empty, or that a tokenizer does not give back byte for
byte, has no tokens, groups or links; an empty table gives an empty result.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from seriesmart.llm.merge_automaton import byte_letters
from seriesmart.llm.storage import saved
from seriesmart.llm.token_ids import TextEncoder
from seriesmart.llm.words import row_sums, text_slices

#: A pair of ids as one number: the first side's id above so many bits, the second side's below.
SIDE_BITS = 20
#: Pieces that each side remembers; a task holds both sides.
KEPT_PIECES = 200_000
_CODEC = pa.Codec("zstd", compression_level=1)


class LiteralEncoder(TextEncoder):
    """Byte-level ids in which the names of special tokens are ordinary text, with the bytes of every id."""

    kept_pieces = KEPT_PIECES

    def _open(self, path: str) -> None:
        super()._open(path)
        self.tokenizer.encode_special_tokens = True
        letter = byte_letters()
        size = self.tokenizer.get_vocab_size()
        self.labels = [bytes(letter.get(c, 0) for c in self.tokenizer.id_to_token(i) or "") for i in range(size)]


class PieceEncoder(TextEncoder):
    """Ids of a sentence-piece model for texts that start with the space which the model adds itself."""

    kept_pieces = KEPT_PIECES
    whole = r"[ ▁][ ▁]|[ ▁]\z"

    def _open(self, path: str) -> None:
        self.model = SentencePieceProcessor(model_file=path)
        name = self.model.id_to_piece
        self.labels = [
            bytes([int(name(i)[1:-1], 16)]) if self.model.is_byte(i) else name(i).replace("▁", " ").encode() for i in range(self.model.vocab_size())
        ]

    def _encode_pieces(self, pieces: list[str]) -> tuple[np.ndarray, np.ndarray]:
        found = self.model.encode([p.removeprefix(" ") for p in pieces], num_threads=1)
        counts = np.fromiter(map(len, found), np.int64, len(found))
        return counts, np.fromiter((i for ids in found for i in ids), np.uint32, int(counts.sum()))


class Labels:
    """Byte strings by number, end to end."""

    def __init__(self, labels: list[bytes]):
        self.sizes = np.array([len(x) for x in labels], np.int64)
        self.starts = np.cumsum(self.sizes) - self.sizes
        self.data = np.frombuffer(b"".join(labels), np.uint8)

    def join(self, numbers: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The bytes of all ``numbers``, and where each one's end."""
        sizes = self.sizes[numbers]
        ends = np.cumsum(sizes)
        return self.data[np.repeat(self.starts[numbers] - (ends - sizes), sizes) + np.arange(int(sizes.sum()))], ends


def group_ends(a_ends: np.ndarray, b_ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each token of two sequences over the same bytes, the last ``b`` token of its group. Ends rise strictly."""
    count = len(b_ends)
    if not count:
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    # The other side's token that holds a token's last byte is the farthest one that it overlaps.
    a_next = np.searchsorted(b_ends, a_ends)
    over = np.searchsorted(a_ends, b_ends)
    b_next = np.where(a_ends[over] > b_ends, count + over, np.arange(count))
    point = np.concatenate([b_next, a_next])  # b tokens first, then a tokens
    while True:
        jumped = point[point]
        if (jumped == point).all():
            return point[count:], point[:count]
        point = jumped


class Aligner:
    """Aligns texts by two tokenizer files, a byte-level one and a sentence-piece model."""

    def __init__(self, literal_path: str, piece_path: str):
        self.sides = [LiteralEncoder(literal_path), PieceEncoder(piece_path)]
        self.labels = [Labels(side.labels) for side in self.sides]
        most = max(len(side.labels) for side in self.sides)
        self.listed = Labels([f"{i}{mark}".encode() for i in range(most) for mark in ",|;"])

    def _tokens(self, texts: pa.Array) -> tuple[list[np.ndarray], list[np.ndarray]]:
        """Ids of both sides and how many each text has; none for texts that a side does not give back."""
        plain = texts.fill_null("")
        spaced = pc.if_else(pc.equal(plain, ""), "", pc.binary_join_element_wise("", plain, " "))
        own = [x.as_py() for x in spaced.cast(pa.binary())]
        coded, sound = [side.encode(spaced) for side in self.sides], np.ones(len(own), bool)
        for labels, (offsets, ids) in zip(self.labels, coded, strict=True):
            data, ends = labels.join(ids)
            ends = np.concatenate(([0], ends))[offsets]
            sound &= [data[a:b].tobytes() == text for a, b, text in zip(ends[:-1], ends[1:], own, strict=True)]
        counts = [np.diff(offsets) for offsets, _ in coded]
        ids = [ids[np.repeat(sound, count)].astype(np.int64) for (_, ids), count in zip(coded, counts, strict=True)]
        return ids, [count * sound for count in counts]

    def align(self, texts: pa.Array) -> dict:
        """Token counts, groups and all links of each text; links name pairs of ids by place in ``pairs``."""
        (a, b), (a_counts, b_counts) = self._tokens(texts)
        a_last, b_last = group_ends(np.cumsum(self.labels[0].sizes[a]), np.cumsum(self.labels[1].sizes[b]))
        last = np.flatnonzero(b_last == np.arange(len(b)))
        a_group, b_group = np.searchsorted(last, a_last), np.searchsorted(last, b_last)
        a_end, b_end = np.searchsorted(a_group, np.arange(len(last)), side="right"), last + 1
        group_row = np.repeat(np.arange(len(texts)), b_counts)[last]
        rows = {"n_a": a_counts, "n_b": b_counts, "n_groups": np.bincount(group_row, minlength=len(texts))}

        listed = np.zeros(len(a) + len(b), np.int64)
        listed[np.arange(len(a)) + np.concatenate(([0], b_end))[a_group]] = a * 3 + np.isin(np.arange(1, len(a) + 1), a_end)
        listed[np.arange(len(b)) + a_end[b_group]] = b * 3 + 2 * np.isin(np.arange(len(b)), last)
        text, ends = self.listed.join(listed)
        ends = np.concatenate(([0], ends))[np.concatenate(([0], np.cumsum(a_counts + b_counts)))]
        rows["groups"] = [text[start : end - 1].tobytes() if end > start else b"" for start, end in zip(ends[:-1], ends[1:], strict=True)]

        # Ids that a group holds repeatedly are paired once and counted.
        (a_ids, a_times, a_from), (b_ids, b_times, b_from) = (_distinct(g, ids, len(last)) for g, ids in ((a_group, a), (b_group, b)))
        each = np.repeat(np.diff(b_from), np.diff(a_from))  # partners of each distinct id of the first side
        first = np.repeat(np.arange(len(a_ids)), each)
        owner = np.repeat(np.arange(len(last)), np.diff(a_from))
        second = np.arange(len(first)) + np.repeat(b_from[owner] - (np.cumsum(each) - each), each)
        pairs, place = np.unique(a_ids[first] << SIDE_BITS | b_ids[second], return_inverse=True)
        links, found = np.unique(group_row[owner[first]] * len(pairs) + place, return_inverse=True)
        times = np.bincount(found, a_times[first] * b_times[second], minlength=len(links)).astype(np.int64)
        row, place = np.divmod(links, max(len(pairs), 1))
        return {"rows": rows, "pairs": pairs, "held": np.bincount(place, minlength=len(pairs)), "row": row, "place": place, "times": times}


def _distinct(groups: np.ndarray, ids: np.ndarray, count: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The distinct ids of each group in turn, how often each occurs, and where each group's start."""
    found, times = np.unique(groups << SIDE_BITS | ids, return_counts=True)
    return found & ((1 << SIDE_BITS) - 1), times, np.searchsorted(found >> SIDE_BITS, np.arange(count + 1))


@lru_cache(maxsize=1)
def aligner(literal_path: str, piece_path: str) -> Aligner:
    """The aligner of this process."""
    return Aligner(literal_path, piece_path)


def _pack(values: np.ndarray) -> bytes:
    return _CODEC.compress(values.astype(np.int64).tobytes(), asbytes=True)


def _unpack(data: bytes, count: int) -> np.ndarray:
    return np.frombuffer(_CODEC.decompress(data, count * 8, asbytes=True), np.int64)


def align_parts(docs: DataFrame, literal_path: str, piece_path: str, describe: Callable[[bytes], str] = bytes.decode) -> DataFrame:
    """All texts aligned, a few megabytes of text in each row: what its texts hold, and their links by place in ``pairs``."""
    kind = docs.schema["doc_id"].dataType.simpleString()
    counts = ["n_a", "n_b", "n_groups", "n_kinds"]
    schema = f"part string, pairs array<bigint>, held array<bigint>, doc_id array<{kind}>, groups array<string>, places binary, times binary, "
    schema += ", ".join(f"{name} array<bigint>" for name in counts)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        task = TaskContext.get().partitionId()
        for number, part in enumerate(text_slices(batches)):
            found = aligner(literal_path, piece_path).align(part.column("text"))
            rows = found["rows"] | {"n_kinds": np.bincount(found["row"], minlength=part.num_rows)}
            groups = [describe(x) if x else "" for x in rows["groups"]]
            one = lambda values: pa.ListArray.from_arrays([0, len(values)], values)
            columns = [pa.array([f"{task}-{number}"]), one(pa.array(found["pairs"])), one(pa.array(found["held"])), one(part.column("doc_id"))]
            columns += [one(pa.array(groups, pa.string())), pa.array([_pack(found["place"])]), pa.array([_pack(found["times"])])]
            columns += [one(pa.array(rows[name].astype(np.int64))) for name in counts]
            yield pa.RecordBatch.from_arrays(columns, [field.split()[0] for field in schema.split(", ")])

    return saved(docs.select("doc_id", "text").mapInArrow(run, schema))


def pair_counts(parts: DataFrame) -> DataFrame:
    """``pair``, ``a_id``, ``b_id``, how many ``documents`` hold them linked, and whether no other ``b_id`` is ``best`` for the ``a_id``."""
    each = parts.select(F.inline(F.arrays_zip("pairs", "held"))).groupBy(F.col("pairs").alias("pair")).agg(F.sum("held").alias("documents"))
    each = saved(each.withColumn("a_id", F.shiftright("pair", SIDE_BITS)))
    top = each.groupBy("a_id").agg(F.max("documents").alias("most"))
    b_id = F.col("pair").bitwiseAND((1 << SIDE_BITS) - 1).alias("b_id")
    return each.join(top, "a_id").select("pair", "a_id", b_id, "documents", (F.col("documents") == F.col("most")).alias("best"))


def align_documents(docs: DataFrame, literal_path: str, piece_path: str, describe: Callable[[bytes], str] = bytes.decode) -> DataFrame:
    """Every document's alignment, with what its links count for in the whole corpus.

    ``groups`` lists the ids of both sides, as in ``a1,a2|b1;a3|b2,b3``, or what ``describe`` makes of that text.
    ``n_links`` links name the pair of ids that most documents hold for its first id ``n_best`` times; ``count_sum`` adds
    up how many documents hold each link's pair.
    """
    parts = align_parts(docs, literal_path, piece_path, describe)
    known = F.struct("place", "documents", "best")
    told = parts.select("part", F.posexplode("pairs").alias("place", "pair")).join(pair_counts(parts), "pair")
    told = told.groupBy("part").agg(F.sort_array(F.collect_list(known)).alias("known"))
    told = told.select("part", F.col("known.documents").alias("documents"), F.transform("known.best", lambda x: x.cast("bigint")).alias("best"))
    counts = ["n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum"]
    kind = parts.schema["doc_id"].dataType.elementType.simpleString()

    def finish(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(batch.num_rows):
                part = {name: batch.column(name)[at] for name in batch.schema.names}
                values = {name: part[name].values.to_numpy(zero_copy_only=False) if part[name].is_valid else np.zeros(0, np.int64) for name in ("n_kinds", "documents", "best")}
                total = int(values["n_kinds"].sum())
                place, times = (_unpack(part[name].as_py(), total) for name in ("places", "times"))
                ends = np.concatenate(([0], np.cumsum(values["n_kinds"])))
                sums = [times, times * values["best"][place], times * values["documents"][place]]
                columns = [part["doc_id"].values, *(part[name].values for name in counts[:3])]
                columns += [pa.array(row_sums(x, ends)) for x in sums]
                yield pa.RecordBatch.from_arrays([*columns, part["groups"].values], ["doc_id", *counts, "groups"])

    rows = parts.drop("pairs", "held").join(told, "part", "left")
    return rows.mapInArrow(finish, f"doc_id {kind}, {', '.join(f'{name} bigint' for name in counts)}, groups string")
