"""Main text of web pages by a recurrent labeller of text blocks.

A page is read as the sequence of its text blocks. A block is described by the names on its
path (tags, classes, ids), by hashed words and by its length, links and punctuation. A small
bidirectional LSTM reads the whole sequence both ways, so that each block is judged in the
light of the entire page, and says which blocks belong to the main text.

The network is trained on page layouts composed here: menus, adverts, notices, forms, footers,
reader comments and articles in the usual markup, filled with text of a bounded sample of pages.
Parts around the article get text that stands in such parts of the sample, now and then in plain
markup, so that words alone tell what a block is.

Defined results: a null or empty page has an empty text; repeated rows get equal results; a page
of any length is read whole.
"""

from __future__ import annotations

import re
import zlib
from collections.abc import Iterator
from dataclasses import dataclass, field
from functools import lru_cache
from html.parser import HTMLParser

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from seriesmart.llm.words import text_slices

INLINE = frozenset(
    "a abbr b bdi bdo big br cite code data del dfn em font i img ins kbd mark q s samp small span strike strong sub sup time tt u var wbr".split()
)
EMPTY = frozenset("area base br col embed hr img input link meta param source track wbr".split())
UNSEEN = frozenset("script style template noscript svg iframe object".split())
PATH_SLOTS, NEAR_SLOTS, WORD_SLOTS = 192, 96, 512
INPUTS = PATH_SLOTS + NEAR_SLOTS + WORD_SLOTS + 5
HIDDEN = 24
#: Blocks of a page that are described at a time.
PIECE = 2048

# Usual names of page parts, for composed layouts. A part is a path of elements, written tag.class.
OTHER_PARTS = """nav/ul/li nav.menu/ul/li nav/div header header/div.logo header/nav/ul/li div.header/p div.nav/ul/li div.menu/ul/li
ul.breadcrumb/li ol.breadcrumbs/li div.breadcrumb aside aside/p aside/h3 aside.sidebar/ul/li div.sidebar/p div.sidebar/ul/li
div.widget/h3 div.widget/p section.sidebar/p div.ad div.ads/p div.advert div.advertisement/p div.banner aside.ad/p section.sponsored/p
div.promo/p div.cookie/p div.cookie-notice/p div.consent/p div.notice div.notice/p div.alert div.popup/p div.modal/p div.newsletter/p
section.subscribe/p form/label form/p form/div form/button form.search/label div.login/form/label form/select/option form/fieldset/legend
div.form/p footer footer/p footer/div footer/ul/li div.footer/p div.copyright div.legal/p section.comments/p section.comments/div.comment/p
section.comments/h2 div.comments/div.comment/p div.comments/ul/li/p div#comments/ol/li.comment/p div.comment-list/article.comment/p
div.replies/p div.related/ul/li div.related/h3 section.related/a div.share/ul/li div.social/ul/li div.tags/ul/li div.pagination
div.toolbar/ul/li div.author-box/p div.disclaimer/p""".split()
MAIN_PARTS = "p p p p p p p h1 h2 h3 ul/li ol/li blockquote blockquote/p pre table/tr/td figure/figcaption div section/p section/h2 div/p dl/dd header/h1".split()
MAIN_ROOTS = """article article article article.post main main/article main/div.content div.content div#content div.article div.article-body
div.post div.post-content div.entry-content section.article div.main div.story div.text""".split()
WRAPPERS = "div div.wrapper div.container div.page div#page div.row div.col div.inner section div.layout div.site main".split()
INSIDE_MAIN = """aside/p nav/ul/li div.ad div.ad/p section.comments/p div.comments/p div.comments/div.comment/p div.share/ul/li div.related/ul/li
form/label form/p div.newsletter/p footer/p div.tags/ul/li div.notice/p div.sidebar/p""".split()

PLAIN_PARTS = "p div div/p div/div section/p".split()
#: Names that tell what kind of text an element outside the main text holds.
KINDS = {
    name: kind
    for kind, names in {
        "menu": "nav menu breadcrumb breadcrumbs pagination toolbar",
        "footer": "footer copyright legal disclaimer",
        "form": "form login newsletter subscribe search",
        "advert": "ad ads advert advertisement banner sponsored promo",
        "notice": "cookie consent notice alert popup modal",
        "comment": "comments comment replies",
        "aside": "aside sidebar widget related share social tags",
    }.items()
    for name in names.split()
}


@dataclass(slots=True)
class Block:
    """A run of text between block tags, with the names of the elements around it."""

    path: tuple[str, ...]
    text: str
    linked: int = 0


def _names(tag: str, attributes: list[tuple[str, str | None]]) -> str:
    marks = " ".join(value or "" for key, value in attributes if key in ("class", "id", "role"))
    return " ".join([tag, *(w.lower() for w in re.findall(r"[A-Z]?[a-z]+|[A-Z]+", marks))])


class _Reader(HTMLParser):
    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.blocks: list[Block] = []
        self.open: list[tuple[str, str]] = []
        self.parts: list[str] = []
        self.paths: dict[tuple[str, ...], tuple[str, ...]] = {}  # blocks of one path share it
        self.linked = self.unseen = self.links = 0

    def end_block(self) -> None:
        text = " ".join("".join(self.parts).split())
        if text:
            path = tuple(names for tag, names in self.open if tag not in INLINE)
            self.blocks.append(Block(self.paths.setdefault(path, path), text, min(self.linked, len(text))))
        self.parts, self.linked = [], 0

    def close_to(self, place: int) -> None:
        for tag, _ in self.open[place:]:
            self.links -= tag == "a"
            self.unseen -= tag in UNSEEN
        del self.open[place:]

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag == "br":
            self.parts.append(" ")
        if tag not in INLINE:
            self.end_block()
            own = next((i for i in range(len(self.open) - 1, -1, -1) if self.open[i][0] not in INLINE), -1)
            if own >= 0 and (self.open[own][0] == "p" or self.open[own][0] == tag == "li"):
                self.close_to(own)  # an open paragraph or list item ends here
        if tag not in EMPTY:
            self.open.append((tag, _names(tag, attrs)))
            self.links += tag == "a"
            self.unseen += tag in UNSEEN

    def handle_startendtag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        self.handle_starttag(tag, attrs)
        if any(name == "svg" for name, _ in self.open):  # elsewhere the slash has no meaning
            self.handle_endtag(tag)

    def handle_endtag(self, tag: str) -> None:
        if tag not in INLINE:
            self.end_block()
        place = next((i for i in range(len(self.open) - 1, -1, -1) if self.open[i][0] == tag), -1)
        if place >= 0:
            self.close_to(place)

    def handle_data(self, data: str) -> None:
        if not self.unseen:
            self.parts.append(data)
            self.linked += len(data) if self.links else 0


def page_blocks(html: str | None) -> list[Block]:
    """Text blocks of a page in order, white space squeezed."""
    reader = _Reader()
    reader.feed(html or "")
    reader.close()
    reader.end_block()
    return reader.blocks


def part_kind(path: tuple[str, ...]) -> str | None:
    """Kind of the innermost element with a telling name, if there is one."""
    return next((KINDS[n] for element in reversed(path) for n in element.split() if n in KINDS), None)


@lru_cache(1 << 16)
def _slot(name: str, slots: int) -> int:
    return zlib.crc32(name.encode()) % slots


def block_vectors(blocks: list[Block]) -> np.ndarray:
    """Inputs of the network, one row a block."""
    out = np.zeros((len(blocks), INPUTS), np.float32)
    known: dict[tuple[str, ...], list[int]] = {}
    slots: list[int] = []
    counts = np.zeros(len(blocks), np.int64)
    for row, block in enumerate(blocks):
        if block.path not in known:
            near = " ".join(block.path[-2:]).split()
            known[block.path] = [_slot(n, PATH_SLOTS) for e in block.path for n in e.split()] + [PATH_SLOTS + _slot(n, NEAR_SLOTS) for n in near]
        out[row, known[block.path]] = 1
        words = block.text.lower().split(" ")
        slots += [_slot(word, WORD_SLOTS) for word in words]
        counts[row], size = len(words), len(block.text)
        out[row, -5:] = size, block.linked / size, block.text[-1] in ".!?", len(words) > 8, 1
    places = np.repeat(np.arange(len(blocks)) * WORD_SLOTS, counts) + np.array(slots, np.int64)
    held = np.bincount(places, minlength=len(blocks) * WORD_SLOTS).reshape(-1, WORD_SLOTS)
    out[:, PATH_SLOTS + NEAR_SLOTS : -5] = held / np.sqrt(np.einsum("ij,ij->i", held, held))[:, None]
    out[:, -5] = np.log1p(out[:, -5]) / 8
    return out


@dataclass
class Labeller:
    """Weights of both directions (inputs and state to the four gates) and of the output."""

    gates: list[np.ndarray] = field(default_factory=list)
    out: np.ndarray = field(default_factory=lambda: np.zeros(2 * HIDDEN + 1))


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-x))


def _read(weights: np.ndarray, inputs: np.ndarray, there: np.ndarray) -> tuple[np.ndarray, list]:
    """States of one direction over (step, page, input); ``there`` marks steps that exist."""
    driven = inputs @ weights[:INPUTS]
    state = memory = np.zeros((inputs.shape[1], HIDDEN), np.float32)
    states, trace = np.empty((*inputs.shape[:2], HIDDEN), np.float32), []
    for t in range(len(inputs)):
        total = driven[t] + state @ weights[INPUTS:]
        gates, new = _sigmoid(total[:, : 3 * HIDDEN]), np.tanh(total[:, 3 * HIDDEN :])
        let_in, keep, let_out = np.split(gates, 3, axis=1)
        held = (keep * memory + let_in * new) * there[t][:, None]
        trace.append((state, memory, let_in, keep, let_out, new, held))
        memory = held
        state = let_out * np.tanh(memory)
        states[t] = state
    return states, trace


def _learn(weights: np.ndarray, inputs: np.ndarray, there: np.ndarray, trace: list, slopes: np.ndarray) -> np.ndarray:
    """Gradient of one direction's weights from the gradient of its states."""
    total = np.zeros_like(weights)
    back_state = back_memory = np.zeros((inputs.shape[1], HIDDEN), np.float32)
    for t in range(len(inputs) - 1, -1, -1):
        state, memory, let_in, keep, let_out, new, held = trace[t]
        bent = np.tanh(held)
        slope = slopes[t] + back_state
        at_memory = (back_memory + slope * let_out * (1 - bent**2)) * there[t][:, None]
        at_gates = np.hstack(
            [
                at_memory * new * let_in * (1 - let_in),
                at_memory * memory * keep * (1 - keep),
                slope * bent * let_out * (1 - let_out),
                at_memory * let_in * (1 - new**2),
            ]
        )
        total[:INPUTS] += inputs[t].T @ at_gates
        total[INPUTS:] += state.T @ at_gates
        back_state, back_memory = at_gates @ weights[INPUTS:].T, at_memory * keep
    return total


def _side_by_side(pages: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    longest = max(map(len, pages))
    inputs, there = np.zeros((longest, len(pages), INPUTS), np.float32), np.zeros((longest, len(pages)), np.float32)
    for k, page in enumerate(pages):
        inputs[: len(page), k], there[: len(page), k] = page, 1
    return inputs, there


def _chances(model: Labeller, inputs: np.ndarray, there: np.ndarray) -> tuple[np.ndarray, np.ndarray, list]:
    ahead, trace = _read(model.gates[0], inputs, there)
    behind, back_trace = _read(model.gates[1], inputs[::-1], there[::-1])
    both = np.concatenate([ahead, behind[::-1], np.ones((*ahead.shape[:2], 1), np.float32)], axis=2)
    return _sigmoid(both @ model.out), both, [trace, back_trace]


def page_chances(model: Labeller, pages: list[list[Block]]) -> list[np.ndarray]:
    """Chance of every block of each page to be main text.

    Both directions advance together, one from each end of a page. Blocks are described a piece
    at a time and only one number a block is kept, so a page of any length fits in memory.
    """
    weights, out = np.stack(model.gates), model.out[:-1].reshape(2, 1, HIDDEN)
    weights[..., : 3 * HIDDEN] /= 2  # a sigmoid is a tanh of half the input, so one tanh serves all gates
    from_inputs, from_state = weights[:, :INPUTS], weights[:, INPUTS:].copy()
    longest = max(map(len, pages))
    scores = [np.full(len(page), model.out[-1]) for page in pages]
    state = memory = np.zeros((2, len(pages), HIDDEN), np.float32)
    for start in range(0, longest, PIECE):
        steps = min(PIECE, longest - start)
        driven = np.zeros((steps, 2, len(pages), 4 * HIDDEN), np.float32)
        for k, page in enumerate(pages):
            ahead, left = page[start : start + steps], max(len(page) - start, 0)
            vectors = block_vectors(ahead)
            driven[: len(ahead), 0, k] = vectors @ from_inputs[0]
            if len(page) > steps:
                vectors = block_vectors(page[max(left - steps, 0) : left])
            driven[: len(ahead), 1, k] = (vectors @ from_inputs[1])[::-1]
        states = np.empty((steps, 2, len(pages), HIDDEN), np.float32)
        for t in range(steps):
            bent = np.tanh(driven[t] + state @ from_state)
            gates = bent[..., : 3 * HIDDEN] / 2 + 0.5
            memory = gates[..., HIDDEN : 2 * HIDDEN] * memory + gates[..., :HIDDEN] * bent[..., 3 * HIDDEN :]
            states[t] = state = gates[..., 2 * HIDDEN :] * np.tanh(memory)
        said = (states * out).sum(axis=3)
        for k, score in enumerate(scores):
            left = max(len(score) - start, 0)
            count = min(left, steps)
            score[start : start + count] += said[:count, 0, k]
            score[left - count : left] += said[:count, 1, k][::-1]
    return [_sigmoid(score) for score in scores]


def compose_page(rng: np.random.Generator, texts: list[str], others: dict[str, list[str]]) -> tuple[list[Block], list[bool]]:
    """A layout with its labels: other parts around, and now and then inside, the main text.

    ``others`` holds texts by kind of part; a kind without any is filled with ``texts``.
    """
    pick = lambda options: options[rng.integers(len(options))]
    names = lambda path: tuple(re.sub(r"[.#-]", " ", e) for e in path.split("/"))
    outer = ("html", "body", *(e for _ in range(rng.integers(3)) for e in names(pick(WRAPPERS))))

    def text(longest: int, kind: str | None = None) -> str:
        words = pick(others.get(kind) or texts).split(" ")
        start, count = rng.integers(len(words)), 1 + int(longest ** rng.random())
        own = words[start : start + count]
        if rng.random() < 0.15:  # some texts say the same again and again
            own = (own[: 1 + rng.integers(12)] * count)[: 4 * count]
        return " ".join(own)

    blocks, labels = [], []

    def add(path: tuple[str, ...], longest: int, main: bool) -> None:
        kind = None if main else part_kind(path)
        if main and named and others and rng.random() < 0.04:  # words of a menu can stand in a named article too
            kind = pick(sorted(others))
        elif others.get(kind) and rng.random() < 0.2:
            path = (root if rng.random() < 0.5 else outer) + names(pick(PLAIN_PARTS))
        for _ in range(1 if main else 1 + rng.integers(5)):
            own = text(longest, kind)
            blocks.append(Block(path, own, len(own) if not main and rng.random() < 0.5 else 0))
            labels.append(main)

    if rng.random() < 0.8:
        blocks.append(Block(("html", "head", "title"), text(12)))
        labels.append(False)
    root = outer + names(pick(MAIN_ROOTS))
    named = any(element.split()[0] in ("article", "main") for element in root)
    for _ in range(rng.integers(5)):
        add(outer + names(pick(OTHER_PARTS)), pick([6, 40]), False)
    refrain = rng.random() < 0.15  # some articles repeat whole blocks
    for _ in range(1 + int((200 if rng.random() < 0.05 else 30) ** rng.random())):
        add(root + names(pick(MAIN_PARTS)), pick([10, 150]), True)
        if refrain:
            again = 1 + int(8 ** rng.random())
            blocks += [blocks[-1]] * again
            labels += [True] * again
        if rng.random() < 0.05:
            add(root + names(pick(INSIDE_MAIN)), pick([6, 60]), False)
    if rng.random() < 0.3:
        add(root + names(pick(INSIDE_MAIN)), pick([6, 60]), False)
    for _ in range(rng.integers(5)):
        add(outer + names(pick(OTHER_PARTS)), pick([6, 60]), False)
    return blocks, labels


def fit_labeller(texts: list[str], others: dict[str, list[str]] | None = None, pages: int = 2400, seed: int = 3) -> Labeller:
    """Train on composed layouts filled with ``texts``, and with ``others`` by kind of part."""
    rng = np.random.default_rng(seed)
    scale = (INPUTS - WORD_SLOTS + HIDDEN) ** -0.5
    model = Labeller([(rng.standard_normal((INPUTS + HIDDEN, 4 * HIDDEN)) * scale).astype(np.float32) for _ in range(2)])
    model.out = model.out.astype(np.float32)
    weights = [*model.gates, model.out]
    speed, size = [np.zeros_like(w) for w in weights], [np.zeros_like(w) for w in weights]
    made = [compose_page(rng, texts or ["text"], others or {}) for _ in range(pages)]
    made = sorted(((block_vectors(b).astype(np.float16), np.array(y, np.float32)) for b, y in made), key=lambda x: len(x[1]))
    batches = [made[i : i + 48] for i in range(0, pages, 48)]
    step = 0
    for epoch in range(8):
        for k in rng.permutation(len(batches)):
            inputs, there = _side_by_side([x for x, _ in batches[k]])
            truth = np.zeros_like(there)
            for page, (_, y) in enumerate(batches[k]):
                truth[: len(y), page] = y
            chances, both, (trace, back_trace) = _chances(model, inputs, there)
            error = (chances - truth) * there / there.sum()
            slopes = error[:, :, None] * model.out[:-1]
            gradients = [
                _learn(model.gates[0], inputs, there, trace, slopes[:, :, :HIDDEN]),
                _learn(model.gates[1], inputs[::-1], there[::-1], back_trace, slopes[::-1, :, HIDDEN:]),
                (error[:, :, None] * both).sum(axis=(0, 1)),
            ]
            step += 1
            for w, g, v, s in zip(weights, gradients, speed, size, strict=True):
                v += 0.1 * (g - v)
                s += 0.01 * (g * g - s)
                w -= 0.01 * (1 - epoch / 8) * (v / (1 - 0.9**step)) / (np.sqrt(s / (1 - 0.99**step)) + 1e-7)
    return model


def main_blocks(model: Labeller, pages: list[list[Block]]) -> list[list[str]]:
    """Texts of the main blocks of each page."""
    out: list[list[str]] = [[] for _ in pages]
    order = sorted((k for k, blocks in enumerate(pages) if blocks), key=lambda k: len(pages[k]))
    start = 0
    while start < len(order):  # pages of like length together, within a bound on memory
        stop = start + 1
        while stop < len(order) and (stop + 1 - start) * len(pages[order[stop]]) <= 8000:
            stop += 1
        group = order[start:stop]
        for k, chances in zip(group, page_chances(model, [pages[k] for k in group]), strict=True):
            out[k] = [b.text for b, c in zip(pages[k], chances, strict=True) if c > 0.5]
        start = stop
    return out


def sample_texts(pages: DataFrame, most: int = 200) -> tuple[list[str], dict[str, list[str]]]:
    """Longer block texts of at most ``most`` pages, chosen by hash, and the texts of their other parts by kind."""
    hashed = pages.filter(F.length("html") > 0).select("html", F.xxhash64("html").alias("key"))
    # Only keys are ranked, so that no more than the chosen pages reach the driver.
    keys = [r.key for r in hashed.select("key").distinct().orderBy("key").limit(most).collect()]
    picked = hashed.filter(F.col("key").isin(keys)).groupBy("key").agg(F.min("html").alias("html")).orderBy("key").collect()
    texts: list[str] = []
    others: dict[str, list[str]] = {}
    for block in (b for row in picked for b in page_blocks(row.html)):
        kind = part_kind(block.path)
        if kind:
            others.setdefault(kind, []).append(block.text)
        elif len(block.text) > 100:
            texts.append(block.text)
    return texts[: 20 * most], {kind: found[: 20 * most] for kind, found in others.items()}


def main_texts(pages: DataFrame, model: Labeller) -> DataFrame:
    """``page_id``, ``url``, ``text`` (main blocks, an empty line between them) and ``n_chars``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches, lambda b: b.column("html")):
            found = main_blocks(model, [page_blocks(html) for html in batch.column("html").to_pylist()])
            texts = ["\n\n".join(blocks) for blocks in found]
            columns = [batch.column("page_id"), batch.column("url"), pa.array(texts, pa.string()), pa.array(map(len, texts), pa.int64())]
            yield pa.RecordBatch.from_arrays(columns, ["page_id", "url", "text", "n_chars"])

    kinds = {c: pages.schema[c].dataType.simpleString() for c in ("page_id", "url")}
    return pages.select("page_id", "url", "html").mapInArrow(
        run, f"page_id {kinds['page_id']}, url {kinds['url']}, text string, n_chars bigint"
    )
