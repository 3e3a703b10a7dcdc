"""The main text of web pages, chosen block by block by a recurrent network.

A page becomes the sequence of its text blocks: a block ends where a
block-level element starts or ends.  Each block is described by the tags,
classes and ids that it stands in, by its hashed words, and by its length and
share of link text.  A bidirectional LSTM reads the whole sequence and says of
every block whether it belongs to the article.

``train`` fits the network on pages that are put together from the words of a
bounded sample of pages and from common page parts, so each block's label is
known.  Of a sampled page it reads ``SAMPLE_CHARS`` characters, of a block
``SAMPLE_BLOCK_CHARS``; extraction reads whole pages.  It has a fixed seed: the
same sample gives the same network.

Pages with similar numbers of blocks are read side by side, at most
``GROUP_BLOCKS`` blocks at a time unless one page has more.  Time and memory
grow with a page's length, however deep its tags are nested or left open.

Null and empty pages have no blocks and an empty text.  Unfinished tags at the
end of a cut page are dropped, and so are scripts, styles, drawings and
comments.  A self-closed ``<svg/>`` is an empty element.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field
from functools import lru_cache
from html import unescape

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerline.llm.words import mix, owned_words

TAG_TERMS, WORD_TERMS, HIDDEN = 128, 32, 16
SAMPLE_PAGES, TRAINING_PAGES, EPOCHS = 200, 600, 12
SAMPLE_CHARS, SAMPLE_BLOCK_CHARS = 20_000, 400
CHUNK_PAGES, CHUNK_CHARS, GROUP_BLOCKS = 128, 2_000_000, 16_384

BLOCK_TAGS = frozenset("address article aside blockquote body caption dd details dialog div dl dt fieldset figcaption figure footer form h1 h2 h3 h4 h5 h6 head header hr html legend li main nav ol option p pre section summary table tbody td tfoot th thead title tr ul".split())
VOID_TAGS = frozenset("area base br col embed hr img input link meta source track wbr".split())
_TAG = re.compile(r"""<!--.*?(?:-->|$)|<svg(?=[\s/])(?:"[^"]*"|'[^']*'|[^'">])*/>|<(script|style|noscript|template|svg|textarea|select|iframe)(?=[\s/>])[^>]*>.*?(?:</\1\s*>|$)|<[!?][^>]*(?:>|$)|<(/?)([a-zA-Z][a-zA-Z0-9:-]*)((?:"[^"]*"|'[^']*'|[^'">])*|[^>]*)(?:>|$)""", re.S | re.I)
_NAMES = re.compile(r"""\b(?:class|id|role|itemprop)\s*=\s*("[^"]*"|'[^']*'|[^\s>]+)""", re.I)

# Elements that usually hold an article, and those that hold something else.
ARTICLE_PARTS = ("article", "main", "div class=content", "div class=post-body", "div class=entry-content", "section class=story", "div id=article-text", "div itemprop=articleBody")
OTHER_PARTS = (
    "nav", "header", "footer", "aside", "form", "ul class=menu", "div class=ad", "div class=advert", "div class=ad-banner", "div class=sponsored", "div class=sidebar", "div class=cookie-notice", "div class=notice", "div class=banner",
    "div class=comments", "section id=comments", "div class=comment", "div class=comment-body", "ol class=comment-list", "div class=related", "div class=share", "div class=newsletter", "div class=breadcrumb", "div id=footer", "div id=header", "div class=nav", "div role=navigation", "div role=complementary",
)


@dataclass
class Block:
    """A run of text between block-level tags; ``terms`` has a bit for each term of the tags around it."""

    text: str
    terms: int
    linked: int


def blocks(html: str) -> list[Block]:
    """The text blocks of a page in order."""
    found, text, linked, last = [], [], 0, 0
    path: list[tuple[str, int]] = []  # open tags, each with the terms of all tags down to it
    frames: list[int] = []  # where in the path block-level tags stand
    opened: Counter[str] = Counter()

    def close() -> None:
        nonlocal linked
        joined = " ".join(unescape("".join(text)).split())
        if joined:
            found.append(Block(joined, path[-1][1] if path else 0, linked))
        text.clear()
        linked = 0

    def leave(depth: int) -> None:
        while len(path) > depth:
            opened[path.pop()[0]] -= 1
        while frames and frames[-1] >= depth:
            frames.pop()

    for tag in _TAG.finditer(html):
        if tag.start() > last:
            text.append(piece := html[last : tag.start()])
            linked += len(piece) if opened["a"] else 0
        last = tag.end()
        name = (tag[3] or "").lower()
        if not name:
            continue
        if name in BLOCK_TAGS:
            close()
        elif name == "br":
            text.append(" ")
        if tag[2]:
            if opened[name]:
                leave(next(k for k in range(len(path) - 1, -1, -1) if path[k][0] == name))
        elif name not in VOID_TAGS:
            # A new block ends an open paragraph, a new item an open item.
            around = path[frames[-1]][0] if frames else ""
            if around == "p" and name in BLOCK_TAGS or around == name == "li":
                leave(frames[-1])
            if name in BLOCK_TAGS:
                frames.append(len(path))
            path.append((name, (path[-1][1] if path else 0) | _tag_terms(name, " ".join(_NAMES.findall(tag[4])))))
            opened[name] += 1
    text.append(html[last:])
    close()
    return found


@lru_cache(20_000)
def _tag_terms(name: str, names: str) -> int:
    """A bit for each hashed term of a tag: its name and the words of its class, id, role and itemprop."""
    terms = {name, *("." + word.lower() for word in re.findall(r"[A-Z]?[a-z]+|[A-Z]+", names))}
    codes = np.array([int.from_bytes(term.encode()[:8].ljust(8), "little") + len(term) for term in terms], np.uint64)
    return sum({1 << int(code) for code in mix(codes) % np.uint64(TAG_TERMS)})


def features(page: list[Block]) -> np.ndarray:
    """What the network reads: a row for each block."""
    rows = np.zeros((len(page), TAG_TERMS + WORD_TERMS + 3), np.float32)
    hashes, counts = owned_words([block.text.encode("utf-8", "replace") for block in page])
    np.add.at(rows, (np.repeat(np.arange(len(page)), counts), TAG_TERMS + (hashes % np.uint64(WORD_TERMS)).astype(np.int64)), 1)
    rows[:, TAG_TERMS:-3] /= np.maximum(counts, 1)[:, None]
    terms = np.frombuffer(b"".join(block.terms.to_bytes(TAG_TERMS // 8, "little") for block in page), np.uint8)
    rows[:, :TAG_TERMS] = np.unpackbits(terms.reshape(len(page), -1), axis=1, bitorder="little")
    for row, block in zip(rows, page):
        row[-3:] = np.log1p(len(block.text)) / 8, min(1, block.linked / len(block.text)), block.text[-1] in ".!?"
    return rows


@dataclass
class Network:
    """A bidirectional LSTM with one output per block."""

    weights: dict[str, np.ndarray] = field(default_factory=dict)

    @classmethod
    def fresh(cls, rng: np.random.Generator) -> Network:
        inputs = TAG_TERMS + WORD_TERMS + 3
        draw = lambda *shape: (rng.standard_normal(shape) / np.sqrt(shape[0])).astype(np.float32)
        weights = {"out": draw(2 * HIDDEN, 1), "bias": np.zeros(1, np.float32)}
        for way in ("ahead", "back"):
            weights |= {f"{way}_in": draw(inputs, 4 * HIDDEN), f"{way}_state": draw(HIDDEN, 4 * HIDDEN), f"{way}_bias": np.zeros(4 * HIDDEN, np.float32)}
            weights[f"{way}_bias"][HIDDEN : 2 * HIDDEN] = 1
        return cls(weights)

    def _run(self, way: str, x: np.ndarray, there: np.ndarray, keep_steps: bool = True) -> tuple[np.ndarray, list]:
        """States over time, and what gradients need of each step; where no block is ``there``, the state stays."""
        w, steps = self.weights, []
        gates_in = x @ w[f"{way}_in"] + w[f"{way}_bias"]
        h = c = np.zeros((x.shape[1], HIDDEN), np.float32)
        states = np.empty((*x.shape[:2], HIDDEN), np.float32)
        for t in range(len(x)) if way == "ahead" else range(len(x) - 1, -1, -1):
            z = gates_in[t] + h @ w[f"{way}_state"]
            i, f, o = (1 / (1 + np.exp(-z[:, k * HIDDEN : (k + 1) * HIDDEN])) for k in range(3))
            g, m = np.tanh(z[:, 3 * HIDDEN :]), there[t][:, None]
            new = f * c + i * g
            if keep_steps:
                steps.append((t, i, f, o, g, c, np.tanh(new), h, m))
            c, h = np.where(m, new, c), np.where(m, o * np.tanh(new), h)
            states[t] = h
        return states, steps

    def scores(self, pages: list[np.ndarray]) -> list[np.ndarray]:
        """For each page the chance of every block to be article text."""
        x, there = _padded(pages)
        both = np.concatenate([self._run(way, x, there, keep_steps=False)[0] for way in ("ahead", "back")], 2)
        out = 1 / (1 + np.exp(-(both @ self.weights["out"] + self.weights["bias"])[..., 0]))
        return [out[: len(page), k] for k, page in enumerate(pages)]

    def gradients(self, pages: list[np.ndarray], labels: list[np.ndarray]) -> dict[str, np.ndarray]:
        """Of the mean log loss over all blocks."""
        x, there = _padded(pages)
        y = _padded([label[:, None].astype(np.float32) for label in labels])[0][..., 0]
        runs = {way: self._run(way, x, there) for way in ("ahead", "back")}
        both = np.concatenate([states for states, _ in runs.values()], 2)
        out = 1 / (1 + np.exp(-(both @ self.weights["out"] + self.weights["bias"])[..., 0]))
        error = ((out - y) * there / there.sum())[..., None].astype(np.float32)
        slopes = {"out": np.einsum("tbh,tbo->ho", both, error), "bias": error.sum((0, 1))}
        for k, (way, (_, steps)) in enumerate(runs.items()):
            outer = error @ self.weights["out"][k * HIDDEN : (k + 1) * HIDDEN].T
            state, dh, dc = self.weights[f"{way}_state"], 0, 0
            dz, before = np.zeros((*x.shape[:2], 4 * HIDDEN), np.float32), np.zeros((*x.shape[:2], HIDDEN), np.float32)
            for t, i, f, o, g, c, tanh, h, m in reversed(steps):
                dh = dh + outer[t]
                inner = m * (dc + dh * o * (1 - tanh**2))
                dz[t] = np.hstack((inner * g * i * (1 - i), inner * c * f * (1 - f), m * dh * tanh * o * (1 - o), inner * i * (1 - g**2)))
                before[t] = h
                dh, dc = np.where(m, 0, dh) + dz[t] @ state.T, np.where(m, inner * f, dc)
            slopes |= {f"{way}_in": np.einsum("tbx,tbz->xz", x, dz, optimize=True), f"{way}_state": np.einsum("tbh,tbz->hz", before, dz, optimize=True), f"{way}_bias": dz.sum((0, 1))}
        return slopes


def _padded(pages: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """Pages side by side, time first, and where they have blocks."""
    most = max(map(len, pages), default=0)
    x, there = np.zeros((most, len(pages), pages[0].shape[1]), np.float32), np.zeros((most, len(pages)), bool)
    for k, page in enumerate(pages):
        x[: len(page), k], there[: len(page), k] = page, True
    return x, there


def made_page(rng: np.random.Generator, texts: list[str]) -> tuple[list[Block], np.ndarray]:
    """A page of common parts filled with given texts, and which of its blocks are article text."""
    text = lambda: texts[rng.integers(len(texts))]
    short = lambda: " ".join(text().split()[: rng.integers(1, 5)]) or "x"
    parts, labels = ["<html><head><title>", short(), "</title></head><body>"], [0]

    def other() -> None:
        part = OTHER_PARTS[rng.integers(len(OTHER_PARTS))]
        parts.append(f"<{part}>")
        kind = rng.integers(4)
        for _ in range(1 if kind == 3 else rng.integers(1, 7)):
            parts.append((f"<li><a href=x>{short()}</a></li>", f"<p>{text()}</p>", f"<div>{short()}</div>", text())[kind])
            labels.append(0)
        parts.append(f"</{part.split()[0]}>")

    for _ in range(rng.integers(0, 4)):
        other()
    part = ARTICLE_PARTS[0 if rng.random() < 0.4 else rng.integers(len(ARTICLE_PARTS))]
    parts.append(f"<{part}>")
    if rng.random() < 0.8:
        parts.append(f"<h1>{short()}</h1>")
        labels.append(1)
    for _ in range(rng.integers(1, 9)):
        parts.append((f"<p>{text()}</p>", f"<p><b>{text()}<br>", f"<h2>{short()}</h2>", f"<ul><li>{text()}</li></ul>", f"<p>{short()}</p>")[rng.choice(5, p=(0.6, 0.15, 0.1, 0.05, 0.1))])
        labels.append(1)
        if rng.random() < 0.08:
            other()
    parts.append(f"</{part.split()[0]}>")
    for _ in range(rng.integers(0, 4)):
        other()
    page = blocks("".join(parts))
    return (page, np.array(labels)) if len(page) == len(labels) else made_page(rng, texts)


def train(pages: DataFrame, html: str = "html", sample: int = SAMPLE_PAGES) -> Network:
    """Fit a network for ``pages``; the words come from the ``sample`` pages of lowest hash."""
    rows = pages.where(F.length(html) > 0).select(F.xxhash64(html).alias("order"), F.substring(html, 1, SAMPLE_CHARS).alias("html")).orderBy("order", "html").limit(sample).collect()
    texts = [part for row in rows for block in blocks(row["html"]) if (part := block.text[:SAMPLE_BLOCK_CHARS].strip().replace("<", " ").replace("&", " ").strip())] or ["x"]
    rng = np.random.default_rng(3)
    network = Network.fresh(rng)
    made = [made_page(rng, texts) for _ in range(TRAINING_PAGES)]
    read, labels = [features(page) for page, _ in made], [label for _, label in made]
    mean, square, step = {k: 0 for k in network.weights}, {k: 0 for k in network.weights}, 0
    for _ in range(EPOCHS):
        order = rng.permutation(len(read))
        for k in range(0, len(order), 32):
            part, step = order[k : k + 32], step + 1
            for name, slope in network.gradients([read[p] for p in part], [labels[p] for p in part]).items():  # Adam
                mean[name] = 0.9 * mean[name] + 0.1 * slope
                square[name] = 0.99 * square[name] + 0.01 * slope**2
                network.weights[name] = (network.weights[name] - 0.01 * mean[name] / (1 - 0.9**step) / (np.sqrt(square[name] / (1 - 0.99**step)) + 1e-8)).astype(np.float32)
    return network


def _groups(sizes: list[int]) -> Iterator[list[int]]:
    """Numbers of the pages to read side by side, longest first; pages without blocks are left out."""
    group: list[int] = []
    for k in sorted((k for k, size in enumerate(sizes) if size), key=lambda k: -sizes[k]):
        if group and (len(group) + 1) * sizes[group[0]] > GROUP_BLOCKS:
            yield group
            group = []
        group.append(k)
    if group:
        yield group


def main_texts(pages: list[str], network: Network) -> list[str]:
    """The article text of each page: its blocks, two line ends between them."""
    found = [blocks(page) for page in pages]
    texts = [""] * len(pages)
    for group in _groups([len(page) for page in found]):
        for k, scores in zip(group, network.scores([features(found[k]) for k in group])):
            texts[k] = "\n\n".join(block.text for block, score in zip(found[k], scores) if score >= 0.5)
    return texts


def main_text(html: Column, network: Network) -> Column:
    """The article text of a column of pages."""

    @F.arrow_udf("string")
    def extract(pages: pa.Array) -> pa.Array:
        out, held, size = [], [], 0
        for page in pages:
            held.append(page.as_py() or "")
            size += len(held[-1])
            if len(held) >= CHUNK_PAGES or size >= CHUNK_CHARS:
                out += main_texts(held, network)
                held, size = [], 0
        return pa.array(out + main_texts(held, network), pa.string())

    return extract(html)
