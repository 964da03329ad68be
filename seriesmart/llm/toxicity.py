"""Toxicity of whole texts by a bidirectional gated recurrent network with attention pooling.

A text is read as windows of 32 words that overlap by half. Each word enters the network as
two vectors side by side: one learned for the whole word, one summed from its character
n-grams. Gated recurrent units read a window in both directions, attention pools what they
saw, and a logistic output gives the chance that the window is toxic.

Only whole texts carry labels, so training treats a text as toxic if any of its windows is.
How much a text's windows say about it depends on how many it has; a small logistic curve,
fitted on labelled texts that the network did not learn from, turns them into the score.

Defined results: a text that is null or has no letter scores 0; equal texts score equally; without
labelled texts of both kinds every text scores 0.
"""

from __future__ import annotations

from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from seriesmart.llm.words import FEATURES, codes_of, letters_of, rows_of, split_words, text_slices, word_features

WINDOW_WORDS = 32
STRIDE = 16
#: Sizes of the word vector, of the character vector and of each direction's state.
WORD_PLACES, CHAR_PLACES, STATE = 8, 8, 8
WAYS = ("ahead", "back")
#: Windows advance together in groups of at most so many.
TOGETHER = 4096


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


def _gate(x: np.ndarray) -> np.ndarray:
    return np.tanh(x * np.float32(0.5)) * np.float32(0.5) + np.float32(0.5)


def _steps(way: str, count: int) -> range:
    return range(count) if way == "ahead" else range(count - 1, -1, -1)


def _by_table(features: list[tuple[np.ndarray, np.ndarray]]) -> list[tuple[str, range, tuple[np.ndarray, np.ndarray]]]:
    """The table and the places of the input vector that each list of features belongs to: whole words come last."""
    chars = range(WORD_PLACES, WORD_PLACES + CHAR_PLACES)
    named = [*(("chars", chars, f) for f in features[:-1]), ("words", range(WORD_PLACES), features[-1])]
    return [(kind, places, (numbers.astype(np.intp), owners)) for kind, places, (numbers, owners) in named if len(numbers)]


def _inputs(words: pa.Array) -> list[tuple[np.ndarray, np.ndarray]]:
    """Features of the distinct words: n-grams of three bytes or more, then whole words."""
    return list(word_features(words))[2:]


@dataclass
class Windows:
    """Texts as windows of word numbers; ``blank`` is the number of the place of a missing word."""

    words: np.ndarray
    text: np.ndarray
    blank: int


def cut_windows(codes: np.ndarray, sizes: np.ndarray, blank: int) -> Windows:
    """All overlapping windows of texts of ``sizes`` words that lie end to end."""
    each = np.where(sizes > 0, np.maximum(-(-(sizes - WINDOW_WORDS) // STRIDE), 0) + 1, 0)
    text = np.repeat(np.arange(len(sizes)), each)
    start = STRIDE * (np.arange(len(text)) - np.repeat(np.cumsum(each) - each, each))
    place = start[:, None] + np.arange(WINDOW_WORDS)
    at = np.minimum(place + (np.cumsum(sizes) - sizes)[text][:, None], max(len(codes) - 1, 0))
    return Windows(np.where(place < sizes[text][:, None], codes[at] if len(codes) else 0, blank), text, blank)


@dataclass
class ToxicityNet:
    """Weights by name, and the curve from a text's windows to its score."""

    weights: dict[str, np.ndarray] = field(default_factory=dict)
    curve: np.ndarray | None = None

    @staticmethod
    def fresh(seed: int) -> ToxicityNet:
        rng = np.random.default_rng(seed)
        places = WORD_PLACES + CHAR_PLACES
        normal = lambda scale, *shape: (rng.standard_normal(shape) * scale).astype(np.float32)
        weights = {"words": normal(0.1, WORD_PLACES, FEATURES), "chars": normal(0.1, CHAR_PLACES, FEATURES)}
        for way in WAYS:  # one matrix for each of the reset gate, the update gate and the new state
            weights[f"{way}_in"] = normal(places**-0.5, 3, places, STATE)
            weights[f"{way}_state"] = normal(STATE**-0.5, 3, STATE, STATE)
            weights[f"{way}_bias"] = np.zeros((3, 1, STATE), np.float32)
            weights[f"{way}_attention"], weights[f"{way}_out"] = normal(0.1, STATE), normal(0.1, STATE)
        return ToxicityNet(weights | {"out_bias": np.full(1, -3, np.float32)})

    def vectors(self, features: list[tuple[np.ndarray, np.ndarray]], count: int) -> np.ndarray:
        """Input vector of each of ``count`` distinct words, then one of zeros for a missing word."""
        out = np.zeros((WORD_PLACES + CHAR_PLACES, count + 1), np.float32)
        for kind, places, (numbers, owners) in _by_table(features):
            first = np.flatnonzero(np.diff(owners, prepend=-1))
            for place, column in zip(places, self.weights[kind], strict=True):
                out[place, owners[first]] += np.add.reduceat(column[numbers], first)
        return np.ascontiguousarray(out.T)

    def read(self, vectors: np.ndarray, words: np.ndarray, blank: int) -> dict:
        """Run the network over windows (rows of word numbers); keeps every step."""
        w, words = self.weights, np.ascontiguousarray(words.T)
        seen, focus = {}, np.where(words == blank, np.float32(-1e9), np.float32(0))
        for way in WAYS:
            resets, updates, news = vectors @ w[f"{way}_in"] + w[f"{way}_bias"]
            to_reset, to_update, to_new = w[f"{way}_state"]
            state = np.zeros((words.shape[1], STATE), np.float32)
            seen[way] = []
            for t in _steps(way, len(words)):
                reset = _gate(resets.take(words[t], axis=0) + state @ to_reset)
                update = _gate(updates.take(words[t], axis=0) + state @ to_update)
                kept = state @ to_new
                new = np.tanh(news.take(words[t], axis=0) + reset * kept)
                after = new + update * (state - new)
                seen[way].append((state, reset, update, new, kept, after))
                focus[t] += after @ w[f"{way}_attention"]
                state = after
        focus = np.exp(focus - focus.max(axis=0))
        seen["focus"] = focus / focus.sum(axis=0)
        seen["logit"] = np.repeat(w["out_bias"], words.shape[1])
        for way in WAYS:
            steps = zip(_steps(way, len(words)), seen[way], strict=True)
            seen[f"{way}_pooled"] = sum(seen["focus"][t][:, None] * step[-1] for t, step in steps)
            seen["logit"] += seen[f"{way}_pooled"] @ w[f"{way}_out"]
        return seen

    def slopes(self, vectors: np.ndarray, words: np.ndarray, seen: dict, error: np.ndarray) -> tuple[dict, np.ndarray]:
        """Slopes of the weights and of the word vectors, given the slope ``error`` of every window's output."""
        w, found, inward, steps = self.weights, {"out_bias": error.sum(keepdims=True)}, np.zeros_like(vectors), words.shape[1]
        pooled = {way: error[:, None] * w[f"{way}_out"] for way in WAYS}
        focus = -sum((seen[f"{way}_pooled"] * pooled[way]).sum(axis=1) for way in WAYS) * np.ones((steps, 1), np.float32)
        for way in WAYS:
            for t, step in zip(_steps(way, steps), seen[way], strict=True):
                focus[t] += (step[-1] * pooled[way]).sum(axis=1)
        focus *= seen["focus"]
        order = np.argsort(words.T, axis=None, kind="stable")
        met = words.T.ravel()[order]
        first = np.flatnonzero(np.diff(met, prepend=-1))
        for way in WAYS:
            found[f"{way}_out"] = error @ seen[f"{way}_pooled"]
            found[f"{way}_attention"] = np.zeros(STATE, np.float32)
            flows, later = np.zeros_like(w[f"{way}_state"]), np.zeros((len(words), STATE), np.float32)
            given = np.zeros((3, steps, len(words), STATE), np.float32)
            for t, (state, reset, update, new, kept, after) in reversed(list(zip(_steps(way, steps), seen[way], strict=True))):
                found[f"{way}_attention"] += focus[t] @ after
                later = later + seen["focus"][t][:, None] * pooled[way] + focus[t][:, None] * w[f"{way}_attention"]
                fresh = later * (1 - update) * (1 - new**2)
                through = [fresh * kept * reset * (1 - reset), later * (state - new) * update * (1 - update), fresh * reset]
                given[0, t], given[1, t], given[2, t] = through[0], through[1], fresh
                later = later * update
                for gate, slope in enumerate(through):
                    flows[gate] += state.T @ slope
                    later = later + slope @ w[f"{way}_state"][gate].T
            inputs = np.zeros((3, len(vectors), STATE), np.float32)
            inputs[:, met[first]] = np.add.reduceat(given.reshape(3, -1, STATE)[:, order], first, axis=1)
            found[f"{way}_state"], found[f"{way}_bias"] = flows, inputs.sum(axis=1, keepdims=True)
            found[f"{way}_in"] = vectors.T @ inputs
            inward += (inputs @ w[f"{way}_in"].transpose(0, 2, 1)).sum(axis=0)
        return found, inward

    def window_chances(self, vectors: np.ndarray, windows: Windows) -> np.ndarray:
        parts = [windows.words[a : a + TOGETHER] for a in range(0, len(windows.words), TOGETHER)]
        return _sigmoid(np.concatenate([np.zeros(0), *(self.read(vectors, part, windows.blank)["logit"] for part in parts)]))


def _evidence(chances: np.ndarray, windows: Windows, texts: int) -> np.ndarray:
    """What a text's windows say about it: the expected number of toxic ones, how many there are, and the surest."""
    total, count, best = np.bincount(windows.text, chances, minlength=texts), np.bincount(windows.text, minlength=texts), np.zeros(texts)
    np.maximum.at(best, windows.text, chances)
    odds = np.log((best + 1e-4) / (1 - best + 1e-4))
    return np.stack([np.ones(texts), np.log(total + 1e-3), np.log(count + 1.0), odds], axis=1)


def _fit_curve(evidence: np.ndarray, truth: np.ndarray) -> np.ndarray:
    """Logistic regression by Newton's method, with a slight pull to zero."""
    curve = np.zeros(evidence.shape[1])
    for _ in range(25):
        chance = _sigmoid(evidence @ curve)
        bend = (evidence * (chance * (1 - chance))[:, None]).T @ evidence + np.eye(len(curve)) * 0.1
        curve += np.linalg.solve(bend, evidence.T @ (truth - chance) - 0.1 * curve)
    return curve


def _words_of(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, pa.Array]:
    """Word numbers of all texts end to end, words in each text, and the distinct words, reduced to their letters."""
    offsets, words = split_words(texts)
    codes, distinct = codes_of(words)
    again, plain = codes_of(letters_of(distinct))
    codes = again[codes]
    keep = pc.greater(pc.binary_length(plain), 0).to_numpy(zero_copy_only=False)[codes]
    return codes[keep], np.bincount(rows_of(offsets)[keep], minlength=len(texts)), plain


def fit_toxicity(texts: list[tuple[str, int]], share: float | None = None, updates: int = 250, seed: int = 11) -> ToxicityNet:
    """Learn from (text, 0 or 1); a fourth of the texts is kept for the curve from windows to score.

    ``share`` is how much of all texts is toxic, where the given ones hold another share.
    """
    net, rng = ToxicityNet.fresh(seed), np.random.default_rng(seed)
    truth = np.array([label for _, label in texts], float)
    if len(set(truth)) < 2:
        return net
    codes, sizes, plain = _words_of(pa.array([text for text, _ in texts], pa.string()))
    features, starts = _inputs(plain), np.cumsum(sizes) - sizes
    by_word = [np.argsort(owners, kind="stable") for _, owners in features]
    edges = [np.searchsorted(owners[order], np.arange(len(plain) + 1)) for order, (_, owners) in zip(by_word, features, strict=True)]
    checked = rng.permutation(len(texts)) % 4 == 3
    fast, slow = ({name: np.zeros_like(w) for name, w in net.weights.items()} for _ in range(2))
    step = 0
    while step < updates:
        for group in np.array_split(rng.permutation(np.flatnonzero(~checked)), max(1, len(texts) // 40)):
            step += 1
            used, own = np.unique(np.concatenate([codes[starts[i] : starts[i] + sizes[i]] for i in group]), return_inverse=True)
            part = []
            for (numbers, _), order, edge in zip(features, by_word, edges, strict=True):
                counts = edge[used + 1] - edge[used]
                at = order[np.repeat(edge[used] - (np.cumsum(counts) - counts), counts) + np.arange(counts.sum())]
                part.append((numbers[at], np.repeat(np.arange(len(used)), counts)))
            windows = cut_windows(own, sizes[group], len(used))
            if not len(windows.words):
                continue
            vectors = net.vectors(part, len(used))
            seen = net.read(vectors, windows.words, windows.blank)
            chance = _sigmoid(seen["logit"])
            # A text is toxic unless none of its windows is.
            none = np.exp(np.bincount(windows.text, np.log1p(-np.minimum(chance, 1 - 1e-6)), minlength=len(group)))
            pull = np.where(truth[group] > 0, -none / np.maximum(1 - none, 1e-6), 1)
            error = (chance * pull[windows.text] / len(group)).astype(np.float32)
            found, inward = net.slopes(vectors, windows.words, seen, error)
            found |= {kind: np.zeros_like(net.weights[kind]) for kind in ("words", "chars")}
            for kind, places, (numbers, owners) in _by_table(part):
                for row, place in enumerate(places):
                    found[kind][row] += np.bincount(numbers, inward[owners, place], minlength=FEATURES)
            for name, slope in found.items():
                fast[name] += 0.1 * (slope - fast[name])
                slow[name] += 0.01 * (slope**2 - slow[name])
                net.weights[name] -= 0.01 * (fast[name] / (1 - 0.9**step)) / (np.sqrt(slow[name] / (1 - 0.99**step)) + 1e-7)
    windows = cut_windows(codes, sizes, len(plain))
    evidence = _evidence(net.window_chances(net.vectors(features, len(plain)), windows), windows, len(texts))
    net.curve = _fit_curve(evidence[checked & (sizes > 0)], truth[checked & (sizes > 0)])
    if share is not None:
        net.curve[0] += np.log(share / (1 - share)) - np.log(truth.mean() / (1 - truth.mean()))
    return net


def sample_labelled(docs: DataFrame, labels: DataFrame, per_kind: int = 1000, longest: int = 20_000) -> tuple[list[tuple[str, int]], float | None]:
    """Labelled texts to learn from, and the toxic share of all labels (null if only one kind is there).

    At most ``per_kind`` texts of each kind, of at most ``longest`` characters, are chosen by a hash of their id.
    """
    known = labels.filter(F.col("toxic").isin(0, 1)).select("doc_id", F.col("toxic").alias("label")).distinct()
    place = F.row_number().over(Window.partitionBy("label").orderBy(F.xxhash64("doc_id"), "doc_id"))
    picked = known.withColumn("place", place).filter(F.col("place") <= per_kind).drop("place")
    texts = docs.filter(F.length("text") <= longest).select("doc_id", "text").join(F.broadcast(picked), "doc_id")
    share = known.agg(F.avg("label")).first()[0]
    return sorted((r.text, r.label) for r in texts.select("text", "label").collect()), share if share and share < 1 else None


def toxicity_of(net: ToxicityNet, text: str = "text") -> Column:
    """A struct for the text: ``score``, and ``word``, where its most toxic window starts (words with letters, from 0; null if none)."""

    def read(texts: pa.Array) -> tuple[np.ndarray, pa.Array]:
        codes, sizes, plain = _words_of(texts)
        if net.curve is None or not len(codes):
            return np.zeros(len(texts)), pa.nulls(len(texts), pa.int64())
        windows = cut_windows(codes, sizes, len(plain))
        chances = net.window_chances(net.vectors(_inputs(plain), len(plain)), windows)
        scores = np.where(sizes > 0, _sigmoid(_evidence(chances, windows, len(texts)) @ net.curve), 0)
        order = np.lexsort((np.arange(len(chances)), -chances, windows.text))
        first = np.cumsum(np.bincount(windows.text, minlength=len(texts))) - np.bincount(windows.text, minlength=len(texts))
        best = order[np.minimum(first, len(order) - 1)] - first
        return scores, pa.array(STRIDE * best, pa.int64(), mask=sizes == 0)

    def score(texts: pa.Array) -> pa.Array:
        parts = [read(part.column("text")) for part in text_slices([pa.record_batch([texts], ["text"])])]
        places = pa.concat_arrays([pa.nulls(0, pa.int64()), *(p for _, p in parts)])
        return pa.StructArray.from_arrays([pa.array(np.concatenate([np.zeros(0), *(s for s, _ in parts)])), places], ["score", "word"])

    return F.arrow_udf(score, "score double, word bigint")(text)
