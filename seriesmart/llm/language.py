"""Language of whole texts by a linear-chain conditional random field over words.

Each word is scored for each language from its byte n-grams (those that touch a
word's edge are its prefixes and suffixes) and from a lexicon entry for the whole
word. Learned transition weights tie neighbouring words together, so a text that
switches language is labelled word by word; forward-backward gives each word's
language probabilities, and a text's language is the one with the largest expected
share of its words.

The model learns from a bounded sample of word windows of labelled documents,
spliced into sequences that switch language, by gradient ascent on the likelihood.

Defined results: a text that is null or holds no letter is ``und`` with score 0;
equal texts get equal answers; if no labelled document exists every text is ``und``.
"""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from seriesmart.llm.words import FEATURES, codes_of, letters_of, rows_of, split_words, text_slices, word_features

WINDOW_WORDS = 64
#: A text is read as chains of so many words, so that long texts do not hold up short ones,
#: and each chain reads so many words of its neighbours as well.
CHAIN_WORDS = 256
SHARED_WORDS = 32


@dataclass
class WordChain:
    """Weights of the field: ``words`` (hashed features x languages) and ``moves`` (language to language)."""

    languages: list[str]
    words: np.ndarray
    moves: np.ndarray


def _emissions(model: WordChain, features: Iterable[tuple[np.ndarray, np.ndarray]], words: int) -> np.ndarray:
    """Score of every word for every language."""
    scores = np.zeros((words, len(model.languages)))
    for numbers, owners in features:
        for column, weights in enumerate(model.words.T):
            scores[:, column] += np.bincount(owners, weights[numbers], minlength=words)
    return scores


def _marginals(scores: np.ndarray, lengths: np.ndarray, moves: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Language probabilities of each word, and the expected moves, of sequences that lie end to end.

    All sequences advance together, longest first, one word a step.
    """
    order = np.argsort(-lengths, kind="stable")
    starts, lengths = (np.cumsum(lengths) - lengths)[order], lengths[order]
    emit = np.exp(scores - scores.max(axis=1, keepdims=True))
    step = np.exp(moves)
    steps = int(lengths[0]) if len(lengths) else 0
    active = np.searchsorted(-lengths, -np.arange(steps), side="left")
    forward, expected = np.empty_like(emit), np.zeros_like(moves)
    state = None
    for t in range(steps):
        at = starts[: active[t]] + t
        state = emit[at] if state is None else (state[: active[t]] @ step) * emit[at]
        state /= state.sum(axis=1, keepdims=True)
        forward[at] = state
    backward = np.ones((0, len(moves)))
    out = forward.copy()
    for t in range(steps - 1, 0, -1):
        at = starts[: active[t]] + t
        backward = np.concatenate([backward, np.ones((active[t] - len(backward), len(moves)))])
        ahead = emit[at] * backward
        pair = forward[at - 1][:, :, None] * step * ahead[:, None, :]
        total = pair.sum(axis=(1, 2), keepdims=True)
        expected += (pair / total).sum(axis=0)
        backward = ahead @ step.T
        backward /= backward.sum(axis=1, keepdims=True)
        out[at - 1] = forward[at - 1] * backward
    return out / out.sum(axis=1, keepdims=True), expected


def fit_word_chain(windows: list[tuple[str, list[str]]], rounds: int = 40, seed: int = 7) -> WordChain:
    """Learn from (language, words) windows, spliced into sequences that switch language."""
    languages = sorted({lang for lang, _ in windows})
    kinds = len(languages)
    model = WordChain(languages, np.zeros((FEATURES, kinds)), np.zeros((kinds, kinds)))
    rng = np.random.default_rng(seed)
    words, labels, lengths = [], [], []
    order = rng.permutation(len(windows))
    for first, second in zip(order, np.roll(order, 1), strict=True):
        cut = int(rng.integers(0, WINDOW_WORDS)) if rng.random() < 0.5 else WINDOW_WORDS
        spliced = [(w, windows[first][0]) for w in windows[first][1][:cut]]
        spliced += [(w, windows[second][0]) for w in windows[second][1][cut:]]
        words += [w for w, _ in spliced]
        labels += [languages.index(lang) for _, lang in spliced]
        lengths.append(len(spliced))
    if not words:
        return model
    codes, distinct = codes_of(letters_of(pa.array(words)))
    features, owners = (np.concatenate(x) for x in zip(*word_features(distinct), strict=True))
    truth = np.eye(kinds)[np.array(labels)]
    sizes = np.array([n for n in lengths if n])
    inner = np.ones(len(words), bool)
    inner[np.cumsum(sizes) - sizes] = False
    seen_moves = np.zeros_like(model.moves)
    np.add.at(seen_moves, (np.array(labels)[:-1][inner[1:]], np.array(labels)[1:][inner[1:]]), 1)
    totals = [np.zeros_like(model.words), np.zeros_like(model.moves)]
    used = np.unique(features)
    for _ in range(rounds):
        scores = _emissions(model, [(features, owners)], len(distinct))[codes]
        shares, expected = _marginals(scores, sizes, model.moves)
        error = truth - shares
        by_word = np.stack([np.bincount(codes, e, minlength=len(distinct)) for e in error.T], axis=1)
        slope = np.stack([np.bincount(features, e[owners], minlength=FEATURES) for e in by_word.T], axis=1)
        for weights, g, total, at in (
            (model.words, slope - 0.1 * model.words, totals[0], used),
            (model.moves, seen_moves - expected - model.moves, totals[1], slice(None)),
        ):
            total[at] += g[at] ** 2
            weights[at] += 0.2 * g[at] / np.sqrt(total[at] + 1e-8)
    return model


def sample_windows(docs: DataFrame, lang: str = "lang", per_language: int = 200) -> list[tuple[str, list[str]]]:
    """At most ``per_language`` windows of 64 words for each language, chosen by hash from its documents."""
    chance = F.xxhash64("text", F.col(lang))
    words = F.split(F.trim(F.regexp_replace("text", "[ \t\n\x0b\f\r]+", " ")), " ")
    picked = (
        docs.filter(F.col(lang).isNotNull() & F.col("text").rlike(r"\p{L}"))
        .select(F.col(lang).alias("language"), "text", chance.alias("chance"))
        .withColumn("place", F.row_number().over(Window.partitionBy("language").orderBy("chance", "text")))
        .filter(F.col("place") <= per_language)
        .withColumn("words", words)
        .withColumn("start", F.pmod("chance", F.greatest(F.size("words") - WINDOW_WORDS, F.lit(0)) + 1).cast("int") + 1)
        .select("language", F.slice("words", F.col("start"), WINDOW_WORDS).alias("words"))
    )
    return sorted((r.language, r.words) for r in picked.collect())


def _chains(sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Words of the chains that texts of these sizes are read as, how long each chain is, and which words are its own.

    A chain also reads the words around its own, so that what lies beyond the cut has its say.
    """
    each = -(-sizes // CHAIN_WORDS)
    text = np.repeat(np.arange(len(sizes)), each)
    start = CHAIN_WORDS * (np.arange(len(text)) - np.repeat(np.cumsum(each) - each, each))
    begin, end = np.maximum(start - SHARED_WORDS, 0), np.minimum(start + CHAIN_WORDS + SHARED_WORDS, sizes[text])
    lengths = end - begin
    place = np.arange(lengths.sum()) + np.repeat(begin - start - (np.cumsum(lengths) - lengths), lengths)
    word = place + np.repeat((np.cumsum(sizes) - sizes)[text] + start, lengths)
    return word, lengths, (place >= 0) & (place < CHAIN_WORDS)


def language_of(model: WordChain, text: str = "text") -> Column:
    """A struct of ``lang_pred`` and ``score`` for the text. Only the text leaves the JVM."""

    def read(texts: pa.Array) -> tuple[list[str], np.ndarray]:
        offsets, words = split_words(texts)
        codes, distinct = codes_of(words)
        plain = letters_of(distinct)
        keep = pc.greater(pc.binary_length(plain), 0).to_numpy(zero_copy_only=False)[codes]
        rows, codes = rows_of(offsets)[keep], codes[keep]
        if not model.languages or not len(rows):
            return ["und"] * len(texts), np.zeros(len(texts))
        sizes = np.bincount(rows, minlength=len(texts))
        at, lengths, own = _chains(sizes)
        marginals, _ = _marginals(_emissions(model, word_features(plain), len(plain))[codes[at]], lengths, model.moves)
        votes = np.stack([np.bincount(rows, m, minlength=len(texts)) for m in marginals[own].T], axis=1)
        scores = np.clip(votes.max(axis=1) / np.maximum(sizes, 1), 0, 1)
        return [model.languages[k] if n else "und" for k, n in zip(votes.argmax(axis=1), sizes, strict=True)], scores

    def label(texts: pa.Array) -> pa.Array:
        parts = [read(part.column("text")) for part in text_slices([pa.record_batch([texts], ["text"])])]
        names = pa.array([name for names, _ in parts for name in names], pa.string())
        return pa.StructArray.from_arrays([names, pa.array(np.concatenate([np.zeros(0), *(s for _, s in parts)]))], ["lang_pred", "score"])

    return F.arrow_udf(label, "lang_pred string, score double")(text)


def in_known_language(docs: DataFrame, model: WordChain, min_score: float = 0.4) -> DataFrame:
    """The documents with letters that are largely in one learned language, with their columns."""
    found = language_of(model)
    return docs.filter((found["lang_pred"] != "und") & (found["score"] >= min_score))
