"""Toxicity, token alignment and hard negatives. Texts, labels and vectors are made up for these tests."""

import os
import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from seriesmart.llm import hard_negatives, token_alignment, toxicity

PIECES = ["Mot,", "don't", "aaaaaa", "B ", "  ", "\n", "é", "12", "!?", "<|endoftext|>", "日本", " y", "😀", "the", "<s>", "▁", "\xa0", "ﬁ"]


def marked_texts(seed, count):
    """Texts of nonsense words; those with label 1 hold a few words that start with the same letters."""
    rng, out = random.Random(seed), []
    for i in range(count):
        own = ["".join(rng.choices("abcdeghi", k=rng.randint(2, 7))) for _ in range(rng.choice([5, 60, 200]))]
        for _ in range(1 + len(own) // 50 if i % 4 == 0 else 0):
            own[rng.randrange(len(own))] = "zuk" + "".join(rng.choices("abcdeghi", k=3))
        out.append((" ".join(own), int(i % 4 == 0)))
    return out


def test_toxic_texts_are_found_among_unseen_ones(make_docs, odd_texts):
    net, unseen = toxicity.fit_toxicity(marked_texts(1, 400)), marked_texts(2, 200)
    texts = [*odd_texts, *(text for text, _ in unseen), unseen[0][0]]
    score = lambda docs: docs.select("doc_id", toxicity.toxicity_of(net).alias("found")).select("doc_id", "found.*")
    got = {r.doc_id: r for r in score(make_docs(texts)).collect()}
    n = len(odd_texts)
    right = [(got[n + i].score >= 0.3) == bool(label) for i, (_, label) in enumerate(unseen)]
    assert np.mean(right) >= 0.95 and len(got) == len(texts)
    assert all(got[i].score == 0 and got[i].word is None for i in range(3))
    assert all(0 <= r.score <= 1 for r in got.values()) and got[n].score == pytest.approx(got[len(texts) - 1].score, abs=1e-5)
    assert score(make_docs([])).count() == 0


def test_the_most_toxic_window_is_named(make_docs):
    net = toxicity.fit_toxicity(marked_texts(1, 400))
    own = marked_texts(3, 2)[1][0].split()[:5] * 60
    own[200:203] = ["zukabc", "zukdeg", "zukhia"]
    word = make_docs([" ".join(own)]).select(toxicity.toxicity_of(net)["word"]).first()[0]
    assert word <= 200 < word + toxicity.WINDOW_WORDS


def test_slopes_equal_small_differences():
    net, rng = toxicity.ToxicityNet.fresh(3), np.random.default_rng(0)
    net.weights = {name: w.astype(float) for name, w in net.weights.items()}
    vectors = np.vstack([rng.standard_normal((6, 16)), np.zeros(16)])
    words, pull = rng.integers(0, 7, (4, 9)), rng.standard_normal(4)
    words[:, 0] = 1
    loss = lambda: float(net.read(vectors, words, 6)["logit"] @ pull)
    found, inward = net.slopes(vectors, words, net.read(vectors, words, 6), pull)
    for values, slope in [*((net.weights[name], slope) for name, slope in found.items()), (vectors[:6], inward[:6])]:
        at = tuple(rng.integers(0, n) for n in values.shape)
        values[at] += 1e-3
        up = loss()
        values[at] -= 2e-3
        assert (up - loss()) / 2e-3 == pytest.approx(slope[at], rel=0.02, abs=1e-3)
        values[at] += 1e-3


def test_labels_of_one_kind_give_no_scores(spark, make_docs):
    docs = make_docs(["a b", "c", None])
    for rows in ([], [(0, 1, 1), (1, 1, 1), (1, 1, None), (None, 1, 0)]):
        labels = spark.createDataFrame(rows, "doc_id bigint, quality int, toxic int")
        net = toxicity.fit_toxicity(*toxicity.sample_labelled(docs, labels))
        assert [r[0] for r in docs.select(toxicity.toxicity_of(net)["score"]).collect()] == [0, 0, 0]


def aligned(text, literal, pieces):
    """Groups of ids found by cutting wherever both sides' byte ends meet."""
    if not text or "▁" in text:
        return []
    ends = []
    for ids, size in ((literal.encode(" " + text, add_special_tokens=False).ids, literal), (pieces.encode(text), pieces)):
        letters = token_alignment.LiteralEncoder if size is literal else token_alignment.PieceEncoder
        labels = LABELS.setdefault(letters, letters(os.path.join(os.environ["TOKENIZER_DIR"], FILES[letters])).labels)
        ends.append((ids, np.cumsum([len(labels[i]) for i in ids]).tolist()))
    cuts = sorted(set(ends[0][1]) & set(ends[1][1]))
    part = lambda side, low, high: [i for i, end in zip(*ends[side], strict=True) if low < end <= high]
    return [(part(0, low, high), part(1, low, high)) for low, high in zip([0, *cuts], cuts, strict=False)]


LABELS = {}
FILES = {token_alignment.LiteralEncoder: "byte_bpe_50k.json", token_alignment.PieceEncoder: "piece_bpe_32k.model"}


def test_alignment_equals_common_cuts(spark, make_docs, odd_texts, tokenizer):
    literal, pieces = Tokenizer.from_file(tokenizer("byte_bpe_50k.json")), SentencePieceProcessor(model_file=tokenizer("piece_bpe_32k.model"))
    literal.encode_special_tokens = True
    rng = random.Random(1)
    texts = [*odd_texts, *("".join(rng.choices(PIECES, k=rng.randrange(12))) for _ in range(300))]
    groups = [aligned(text, literal, pieces) for text in texts]
    links = [[(a, b) for left, right in g for a in left for b in right] for g in groups]
    held = Counter(pair for own in links for pair in set(own))
    most = {}
    for (a, _), count in held.items():
        most[a] = max(most.get(a, 0), count)
    docs = make_docs(texts).withColumn("part", F.lit("x")).withColumn("pairs", F.lit(1)).repartition(3)
    found = token_alignment.align_documents(docs, tokenizer("byte_bpe_50k.json"), tokenizer("piece_bpe_32k.model")).collect()
    assert sorted(r.doc_id for r in found) == list(range(len(texts)))
    for r in found:
        own, counts = groups[r.doc_id], [held[pair] for pair in links[r.doc_id]]
        assert r.groups == ";".join(",".join(map(str, a)) + "|" + ",".join(map(str, b)) for a, b in own)
        assert (r.n_a, r.n_b, r.n_groups) == (sum(len(a) for a, _ in own), sum(len(b) for _, b in own), len(own))
        best = sum(count == most[a] for count, (a, _) in zip(counts, links[r.doc_id], strict=True))
        assert (r.n_links, r.n_best, r.count_sum) == (len(counts), best, sum(counts))
    assert token_alignment.align_documents(make_docs([]), tokenizer("byte_bpe_50k.json"), tokenizer("piece_bpe_32k.model")).count() == 0


def test_products_are_exact():
    rng = np.random.default_rng(0)
    for size, width in ((1, 3), (256, 64), (10**6, 200), (2**24, 130)):
        a, b = rng.integers(-size, size + 1, (20, width)), rng.integers(-size, size + 1, (30, width))
        assert (hard_negatives.exact_products(a, b) == a.astype(object) @ b.T.astype(object)).all()


def test_hard_negatives_equal_brute_force(spark):
    rng = np.random.default_rng(0)
    vectors = [(i, rng.integers(-9, 10, 6).tolist(), int(rng.integers(0, 4))) for i in range(700)]
    vectors += [(i, [3] * 6, i % 3) for i in range(700, 1000)]  # many copies, many ties
    odd = [(1000, None, 1), (1020, [1.0] * 6, None), (1040, [float("nan")] * 6, 1), (1060, [None] * 6, 1), (1080, [1.0], 1), (1100, [1e30] * 6, 1), (None, [1.0] * 6, 1)]
    rows = [(i, [x / 256 for x in v], label, 0) for i, v, label in vectors] + [(*row, 0) for row in odd] + [(5, [v / 256 for v in vectors[5][1]], vectors[5][2], 0)] * 3
    table = spark.createDataFrame(rows, "vec_id bigint, embedding array<double>, label int, rank int")
    got = sorted(map(tuple, hard_negatives.hard_negatives(table, F.col("vec_id") % 20 == 0).collect()))
    expected = []
    for i, v, label in vectors[::20]:
        score = {j: int(np.dot(v, w)) for j, w, _ in vectors}
        order = sorted(score, key=lambda j: (-score[j], j))
        for p in [j for j in order if vectors[j][2] == label and j != i][:5]:
            fits = [j for j in order if vectors[j][2] != label and 30 * score[p] <= 100 * score[j] <= 90 * score[p]]
            expected += [(i, p, rank + 1, j, score[p], score[j]) for rank, j in enumerate(fits[:10])]
    assert got == sorted(expected) and len(got) > 500
    assert hard_negatives.hard_negatives(table.limit(0), F.lit(True)).count() == 0
