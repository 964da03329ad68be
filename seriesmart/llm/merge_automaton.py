"""Byte-pair encoding by a deterministic automaton compiled from the merge list.

The automaton reads tokens and accepts exactly the token sequences that the merges produce.
It starts with one state and an arc for every byte. Each merge of u and v into w adds a gadget:

- w gets an arc wherever u has one, to the state that v leads to;
- u leads to a copy of its state in which the arc v is missing.

Tokens that lead to the same state share it, and arcs that leave the same states share a row of
the table, which keeps it small. Every prefix of a word has exactly one accepted path, so
a word is encoded from left to right: at each position the tokens that start there are followed
if the state reached so far has their arc. Decoding writes out the bytes of the arcs.

Defined results: a null or empty text has no tokens; the names of special tokens in a text become
those tokens, as the tokenizers library has it.
"""

from __future__ import annotations

import hashlib
import json
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame

from seriesmart.llm.token_ids import TextEncoder, text_encoder
from seriesmart.llm.words import text_slices

#: The byte-level vocabulary's rule for cutting a text into words.
WORDS = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"

#: So many words of one length advance together; fewer go one by one.
FEW_WORDS = 64


def byte_letters() -> dict[str, int]:
    """The byte that each printable character of a byte-level vocabulary stands for."""
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    hidden = [b for b in range(256) if b not in printable]
    return {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(hidden)}


class _Shared:
    """Numbers given out to tokens, with how many tokens hold each."""

    def __init__(self, tokens: int):
        self.of, self.holders = np.zeros(tokens, np.int64), [1]

    def hold(self, token: int, number: int) -> None:
        self.of[token] = number
        self.holders[number] += 1

    def own(self, token: int) -> tuple[int, int]:
        """The token's old number, and a number that it alone holds."""
        old = int(self.of[token])
        if self.holders[old] == 1:
            return old, old
        self.holders[old] -= 1
        self.of[token] = len(self.holders)
        self.holders.append(1)
        return old, len(self.holders) - 1


class MergeAutomaton:
    """States (``state`` after each token) and arcs (``arc`` of each token; bits of ``open`` by arc row and state)."""

    def __init__(self, tokens: int, letters: list[int], merges: list[tuple[int, int, int]]):
        states, arcs = _Shared(tokens), _Shared(tokens)
        states.holders[0] += len(letters)  # and the start, which stays as it is
        arcs.holders[0] += len(letters) - 1
        table = np.zeros((1024, 128), np.uint8)
        table[0, 0] = 1
        for u, v, w in merges:
            if not table[arcs.of[v], states.of[u] >> 3] >> (states.of[u] & 7) & 1:
                raise ValueError(f"tokens {u} and {v} never meet, so they cannot merge")
            states.hold(w, int(states.of[v]))
            old, new = states.own(u)
            if new >> 3 >= table.shape[1]:
                table = np.pad(table, ((0, 0), (0, table.shape[1])))
            if new != old:
                bits = (table[: len(arcs.holders), old >> 3] >> (old & 7) & 1) << (new & 7)
                kept = table[: len(arcs.holders), new >> 3] & (255 ^ (1 << (new & 7)))
                table[: len(arcs.holders), new >> 3] = kept | bits
            old, own = arcs.own(v)
            if own >= len(table):
                table = np.pad(table, ((0, len(table)), (0, 0)))
            if own != old:
                table[own] = table[old]
            table[own, new >> 3] &= 255 ^ (1 << (new & 7))
            arcs.hold(w, int(arcs.of[u]))
        self.state, self.arc = states.of, arcs.of
        self.open = table[: len(arcs.holders), : (len(states.holders) + 7) // 8].copy()

    def follows(self, state: np.ndarray, token: np.ndarray) -> np.ndarray:
        """Whether the arcs ``token`` leave the states."""
        return (self.open[self.arc[token], state >> 3] >> (state & 7).astype(np.uint8) & 1).astype(bool)


class AutomatonEncoder(TextEncoder):
    """Encodes and decodes with the automaton of a byte-level tokenizer file."""

    def _open(self, path: str) -> None:
        with open(path, encoding="utf-8") as file:
            content = json.load(file)
        vocabulary = content["model"]["vocab"]
        pairs = [m.split(" ") if isinstance(m, str) else m for m in content["model"]["merges"]]
        letter = byte_letters()
        self.special = {t["content"]: t["id"] for t in content["added_tokens"]}
        size = max([*vocabulary.values(), *self.special.values()]) + 1
        labels = [b""] * size
        for name, number in vocabulary.items():
            labels[number] = bytes(letter[c] for c in name)
        merges = [(vocabulary[a], vocabulary[b], vocabulary[a + b]) for a, b in pairs]
        self.automaton = MergeAutomaton(size, [vocabulary[c] for c in letter], merges)
        self._grow_trie({labels[vocabulary[name]]: vocabulary[name] for name in [*letter, *(a + b for a, b in pairs)]})
        for name, number in self.special.items():
            labels[number] = name.encode()
        self.label_sizes = np.array([len(x) for x in labels], np.int64)
        self.label_bytes = np.frombuffer(b"".join(labels), np.uint8)
        self.label_starts = np.cumsum(self.label_sizes) - self.label_sizes
        self.sizes = self.label_sizes.tolist()
        tables = (self.automaton.state, self.automaton.arc, self.row, self.token, self.step, self.automaton.open)
        self.plain = [memoryview(np.ascontiguousarray(table)) for table in tables]
        self.words = regex.compile(WORDS)
        self.special_split = regex.compile("(" + "|".join(map(regex.escape, self.special)) + ")") if self.special else None

    def _grow_trie(self, tokens: dict[bytes, int]) -> None:
        """Nodes by first bytes of tokens: ``step[node, byte]`` is the next node (0: none), ``token`` its token (-1: none)."""
        nodes = {b"": 1}
        for label in tokens:
            for end in range(1, len(label) + 1):
                nodes.setdefault(label[:end], len(nodes) + 1)
        inner = {label[:-1] for label in nodes if label}
        row = {label: i + 1 for i, label in enumerate(inner)}
        self.row = np.zeros(len(nodes) + 1, np.int32)
        self.step = np.zeros((len(inner) + 1, 256), np.int32)
        self.token = np.full(len(nodes) + 1, -1, np.int64)
        for label, node in nodes.items():
            self.row[node] = row.get(label, 0)
            self.token[node] = tokens.get(label, -1)
            if label:
                self.step[row[label[:-1]], label[-1]] = node

    def _follow(self, letters: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Token counts and flat tokens of words of one length, given as a matrix of bytes."""
        count, length = letters.shape
        last = np.full((count, length + 1), -1, np.int64)
        for start in range(length):
            if start:
                at = np.flatnonzero(last[:, start] >= 0)
                state = self.automaton.state[last[at, start]]
            else:
                at, state = np.arange(count), np.zeros(count, np.int64)
            node = np.ones(len(at), np.int32)
            for end in range(start, length):
                node = self.step[self.row[node], letters[at, end]]
                alive = node > 0
                at, state, node = at[alive], state[alive], node[alive]
                if not len(at):
                    break
                token = self.token[node]
                fits = np.flatnonzero(token >= 0)
                fits = fits[self.automaton.follows(state[fits], token[fits])]
                last[at[fits], end + 1] = token[fits]
        found, rows, end, at = [], [np.zeros(0, np.int64)], np.full(count, length), np.arange(count if length else 0)
        while len(at):
            token = last[at, end]
            found.append(token)
            rows.append(at)
            end = end - self.label_sizes[token]
            at, end = at[end > 0], end[end > 0]
        rows = np.concatenate(rows[::-1])
        order = np.argsort(rows, kind="stable")
        return np.bincount(rows, minlength=count), np.concatenate([*found[::-1], np.zeros(0, np.int64)])[order]

    def _follow_one(self, letters: bytes) -> list[int]:
        """Tokens of one word, the same way step by step: faster where few words share a length, as long ones do."""
        state, arc, row, token, step, is_open = self.plain
        last = [-1] * (len(letters) + 1)
        for start in range(len(letters)):
            if start and last[start] < 0:
                continue
            at, node = (state[last[start]] if start else 0), 1
            for end in range(start, len(letters)):
                node = step[row[node], letters[end]]
                if not node:
                    break
                found = token[node]
                if found >= 0 and is_open[arc[found], at >> 3] >> (at & 7) & 1:
                    last[end + 1] = found
        tokens, end = [], len(letters)
        while end:
            tokens.append(last[end])
            end -= self.sizes[last[end]]
        return tokens[::-1]

    def _encode_words(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        data = [w.encode() for w in words]
        sizes = np.fromiter(map(len, data), np.int64, len(data))
        letters, starts = np.frombuffer(b"".join(data), np.uint8), np.cumsum(sizes) - sizes
        counts, parts, order = np.zeros(len(data), np.int64), [], np.argsort(sizes, kind="stable")
        for group in np.split(order, np.flatnonzero(np.diff(sizes[order])) + 1):
            if len(group) >= FEW_WORDS:
                counts[group], flat = self._follow(letters[starts[group][:, None] + np.arange(sizes[group[0]])])
                parts.append(flat)
            elif len(group):
                found = [self._follow_one(data[i]) for i in group]
                counts[group] = list(map(len, found))
                parts += [np.array(tokens, np.int64) for tokens in found]
        flat = np.concatenate([*parts, np.zeros(0, np.int64)])
        begin = np.zeros(len(data), np.int64)
        begin[order] = np.cumsum(counts[order]) - counts[order]
        ends = np.cumsum(counts)
        return counts, flat[np.repeat(begin - (ends - counts), counts) + np.arange(len(flat))]

    def _encode_pieces(self, pieces: list[str]) -> tuple[np.ndarray, np.ndarray]:
        split = self.words.findall
        cut = [
            list(chain.from_iterable([s] if s in self.special else split(s) for s in self.special_split.split(p))) if "<|" in p else split(p)
            for p in pieces
        ]
        numbers: dict[str, int] = {}
        word = np.array([numbers.setdefault(w, len(numbers)) for ws in cut for w in ws], np.int64)
        special = np.array([self.special.get(w, -1) for w in numbers], np.int64)
        counts, flat = self._encode_words([w if s < 0 else "" for w, s in zip(numbers, special, strict=True)])
        if (special >= 0).any():
            flat = np.insert(flat, (np.cumsum(counts) - counts)[special >= 0], special[special >= 0])
            counts[special >= 0] = 1
        each, starts = counts[word], np.cumsum(counts) - counts
        ends = np.cumsum(each)
        out = flat[np.repeat(starts[word] - (ends - each), each) + np.arange(each.sum())]
        words = np.fromiter(map(len, cut), np.int64, len(cut))
        total = np.diff(np.concatenate(([0], ends))[np.concatenate(([0], np.cumsum(words)))])
        return total, out.astype(np.uint32)

    def decode(self, ids: np.ndarray) -> bytes:
        """UTF-8 text of the labels of ``ids``; broken characters become U+FFFD."""
        sizes = self.label_sizes[ids]
        ends = np.cumsum(sizes)
        text = self.label_bytes[np.repeat(self.label_starts[ids] - (ends - sizes), sizes) + np.arange(sizes.sum())].tobytes()
        return text.decode("utf-8", "replace").encode()


def encode_and_decode(docs: DataFrame, tokenizer_path: str) -> DataFrame:
    """``doc_id``, ``ids`` and the text ``decoded`` from them, for every row."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = text_encoder(tokenizer_path, AutomatonEncoder)
        for batch in text_slices(batches):
            offsets, ids = encoder.encode(batch.column("text"))
            decoded = [encoder.decode(ids[a:b]).decode() for a, b in zip(offsets[:-1], offsets[1:], strict=True)]
            lists = pa.ListArray.from_arrays(pa.array(offsets.astype(np.int32)), pa.array(ids.astype(np.int32)))
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), lists, pa.array(decoded, pa.string())], ["doc_id", "ids", "decoded"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(run, f"doc_id {kind}, ids array<int>, decoded string")


def token_digests(docs: DataFrame, tokenizer_path: str) -> DataFrame:
    """``doc_id``, ``n_tokens`` and the SHA-256 of the ids (little-endian, 32 bits) and of the decoded text."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = text_encoder(tokenizer_path, AutomatonEncoder)
        for batch in text_slices(batches):
            offsets, ids = encoder.encode(batch.column("text"))
            own = [ids[a:b] for a, b in zip(offsets[:-1], offsets[1:], strict=True)]
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column("doc_id"),
                    pa.array(np.diff(offsets)),
                    pa.array([hashlib.sha256(x.astype("<u4").tobytes()).hexdigest() for x in own]),
                    pa.array([hashlib.sha256(encoder.decode(x)).hexdigest() for x in own]),
                ],
                ["doc_id", "n_tokens", "ids_sha256", "decoded_sha256"],
            )

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(run, f"doc_id {kind}, n_tokens bigint, ids_sha256 string, decoded_sha256 string")
