"""Token ids of whole texts by a public tokenizer, encoding each distinct word once.

Both supported tokenizer families cut a text before a space that follows other
text, so the ids of a text are those of its space-separated pieces. A task keeps
the ids of the pieces it has met. Texts where pieces could interact (a space next
to more white space, or the marks that open special tokens) are encoded whole.
"""

from __future__ import annotations

from functools import lru_cache
from itertools import chain, repeat

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from seriesmart.llm.words import codes_of

#: A task remembers the ids of so many distinct pieces; further ones are encoded each time.
KEPT_PIECES = 500_000
_SPACE = r"[\s\pZ\x{0b}\x{1c}-\x{1f}\x{85}]"
_WHOLE = rf"{_SPACE} {_SPACE}*( |\z)|<\|"


def _strings(values: pa.Array) -> list[str]:
    """The values as Python strings; several times as fast as ``to_pylist``."""
    return values.to_numpy(zero_copy_only=False).tolist()


class TextEncoder:
    """Encodes Arrow string arrays with the tokenizer file at ``path``, without added special tokens."""

    #: Texts in which this pattern occurs are encoded whole.
    whole = _WHOLE
    kept_pieces = KEPT_PIECES

    def __init__(self, path: str):
        self._open(path)
        self.known: dict[str, int] = {}
        self.counts = np.zeros(0, np.int64)
        self.flat = np.zeros(0, np.uint32)

    def _open(self, path: str) -> None:
        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.no_padding()
        self.tokenizer.no_truncation()

    def _encode_pieces(self, pieces: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """How many ids each piece has, and the flat ids."""
        encoded = self.tokenizer.encode_batch_fast(pieces, add_special_tokens=False)
        counts = np.fromiter(map(len, encoded), np.int64, len(encoded))
        return counts, np.fromiter(chain.from_iterable(e.ids for e in encoded), np.uint32, int(counts.sum()))

    def _lookup(self, pieces: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Flat ids with the start and count of each piece's ids there."""
        place = np.fromiter(map(self.known.get, pieces, repeat(-1)), np.int64, len(pieces))
        new = np.flatnonzero(place < 0)
        counts, flat = self._encode_pieces([pieces[i] for i in new])
        place[new] = len(self.counts) + np.arange(len(new))
        counts, flat = np.concatenate((self.counts, counts)), np.concatenate((self.flat, flat))
        if len(self.known) < self.kept_pieces:
            self.known.update(zip([pieces[i] for i in new], place[new].tolist(), strict=True))
            self.counts, self.flat = counts, flat
        return flat, (np.cumsum(counts) - counts)[place], counts[place]

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Row offsets and the flat ids; null is an empty text."""
        texts = texts.fill_null("")
        whole = pc.match_substring_regex(texts, self.whole).to_numpy(zero_copy_only=False)
        lists = pc.split_pattern(pc.if_else(pa.array(whole), "", texts), " ")
        offsets = lists.offsets.to_numpy(zero_copy_only=False).astype(np.int64)
        offsets -= offsets[0]
        codes, distinct = codes_of(lists.flatten())
        codes[offsets[:-1]] += len(distinct)  # a row's first piece has no space before it
        used, codes = np.unique(codes, return_inverse=True)
        spaced = int(np.searchsorted(used, len(distinct)))
        names = distinct.take(pa.array(used % max(len(distinct), 1)))
        spaced_names = pc.binary_join_element_wise("", names[:spaced], " ")
        flat, starts, counts = self._lookup(_strings(spaced_names) + _strings(names[spaced:]))
        each = counts[codes]
        ends = np.concatenate(([0], np.cumsum(each)))
        out = flat[np.repeat(starts[codes] - ends[:-1], each) + np.arange(ends[-1])]
        rows = ends[offsets]
        if not whole.any():
            return rows, out
        counts, flat = self._encode_pieces(texts.filter(pa.array(whole)).to_pylist())
        late = iter(np.split(flat, np.cumsum(counts)[:-1]))
        parts = [next(late) if w else out[a:b] for w, a, b in zip(whole, rows[:-1], rows[1:], strict=True)]
        return np.concatenate(([0], np.cumsum([len(p) for p in parts]))), np.concatenate(parts)


@lru_cache(maxsize=2)
def text_encoder(path: str, kind: type[TextEncoder] = TextEncoder) -> TextEncoder:
    """The encoder of this process for ``path``."""
    return kind(path)
