"""Extract a web page's main text with a recurrent block labeller.

A page becomes the sequence of its text blocks.  Each block is described by
the elements around it, its words and its links; a small bidirectional LSTM
reads the whole sequence and keeps the blocks that belong to the article.

The labeller learns from layouts that are put together from usual page parts
and texts of the pages at hand, and from pages that name their article.
"""

from __future__ import annotations

import html
import math
import re
import zlib
from collections import Counter
from collections.abc import Iterable, Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from venue_analytics.llm.workers import ship_package

#: Pages that texts and labels for training are drawn from, and layouts made of them.
SAMPLE_PAGES, LAYOUTS = 300, 1500
#: Hashed places for surrounding elements and for words, numbers about a block, and width of each direction's state.
PATH_PLACES, WORD_PLACES, NUMBERS, STATE = 192, 64, 4, 20

#: Elements that do not end a block.
INLINE = frozenset("a abbr b bdi bdo big br cite code data del dfn em font i img ins kbd mark q s samp small span "
                   "strike strong sub sup time tt u var wbr".split())
#: Elements without content or end tag.
VOID = frozenset("area base col embed hr input link meta param source track".split())
#: Elements that end when the next of their kind starts.
ONE_AT_A_TIME = frozenset("p li dt dd tr td th option".split())
#: Names that mark an article, and names that mark what is not part of one.
ARTICLE_NAMES = frozenset("article main content post entry story".split())
OTHER_NAMES = frozenset("nav menu header footer aside sidebar ad ads advert banner cookie notice comment comments "
                        "related share form promo newsletter head".split())

_TOKEN = re.compile(
    r"<!--.*?(?:-->|\Z)|<(script|style|noscript|template|textarea|select|svg|iframe|object)\b[^>]*>.*?(?:</\1\s*>|\Z)"
    r"|<(/?)([a-z][a-z0-9:-]*)((?:\"[^\"]*\"|'[^']*'|[^'\">])*)(?:>|\Z)|<[!?/][^>]*(?:>|\Z)", re.S | re.I)
_NAMES = re.compile(r"\b(?:class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+))", re.I)
_PART = re.compile(r"[a-z]+")


def page_blocks(page: str | None) -> list[tuple[frozenset[str], str, float]]:
    """Blocks of a page in order: names of the elements around it, its text, and the share of the text in links.

    Character references are decoded and white space is one space.  Scripts,
    styles, comments and blocks without text are left out; cut-off markup at
    the end of a page ends there.
    """
    blocks: list[tuple[frozenset[str], str, float]] = []
    open_: list[tuple[str, frozenset[str]]] = []
    texts: list[str] = []
    linked, in_link, at = 0, False, 0

    def close() -> None:
        nonlocal linked
        text = " ".join(html.unescape("".join(texts)).split())
        if text:
            blocks.append((frozenset().union(*[names for _, names in open_]), text, min(1.0, linked / len(text))))
        texts.clear()
        linked = 0

    page = page or ""
    for token in _TOKEN.finditer(page):
        piece = page[at:token.start()]
        at = token.end()
        if piece:
            texts.append(piece)
            linked += len(piece) * in_link
        tag = (token[3] or "").lower()
        if tag in INLINE:
            in_link = not token[2] if tag == "a" else in_link
            if tag == "br":
                texts.append(" ")
            continue
        if not tag:
            continue
        close()
        if token[2]:
            places = [i for i, (name, _) in enumerate(open_) if name == tag]
            if places:
                del open_[places[-1]:]
        elif tag not in VOID:
            if tag in ONE_AT_A_TIME and open_ and open_[-1][0] == tag:
                open_.pop()
            names = {part for found in _NAMES.findall(token[4]) for part in _PART.findall("".join(found).lower())}
            open_.append((tag, frozenset({tag, *names})))
    texts.append(page[at:])
    close()
    return blocks


@lru_cache(100_000)
def _word_place(word: str) -> int:
    return zlib.crc32(word.encode()) % WORD_PLACES


def _features(blocks: list[tuple[frozenset[str], str, float]]) -> np.ndarray:
    """One row for each block: hashed element names and words, length, links and marks."""
    table = np.zeros((len(blocks), PATH_PLACES + WORD_PLACES + NUMBERS), np.float32)
    for row, (names, text, linked) in zip(table, blocks):
        row[[zlib.crc32(n.encode()) % PATH_PLACES for n in names]] = 1
        words = Counter(_PART.findall(text.lower()))
        if words:
            np.add.at(row, [PATH_PLACES + _word_place(w) for w in words], [math.sqrt(n / words.total()) for n in words.values()])
            row[PATH_PLACES:-NUMBERS] /= np.linalg.norm(row[PATH_PLACES:-NUMBERS])
        row[-NUMBERS:] = min(len(text), 1000) ** 0.5 / 16, linked, text[-1:] in ".!?…\"", len(text) > 80
    return table


class BlockLabeller:
    """Bidirectional LSTM over block features with a logistic output."""

    def __init__(self, seed: int = 0):
        random = np.random.default_rng(seed)
        width = PATH_PLACES + WORD_PLACES + NUMBERS
        self.weights = {f"{side}{name}": (random.standard_normal(shape) * scale).astype(np.float32) for side in "fb" for
                        name, shape, scale in (("x", (width, 4 * STATE), 0.1), ("h", (STATE, 4 * STATE), 0.2),
                                               ("0", (4 * STATE,), 0.0))}
        self.weights["out"] = (random.standard_normal(2 * STATE + 1) * 0.1).astype(np.float32)

    @staticmethod
    def _gates(z: np.ndarray) -> np.ndarray:
        gates = 1 / (1 + np.exp(-z))
        gates[:, 3 * STATE:] = 2 / (1 + np.exp(-2 * z[:, 3 * STATE:])) - 1
        return gates

    def _states(self, side: str, x: np.ndarray, live: np.ndarray) -> tuple[np.ndarray, list]:
        """States of one direction; ``x`` is (pages, blocks, features), ``live`` marks blocks that exist."""
        pages, steps, _ = x.shape
        inputs = x @ self.weights[side + "x"] + self.weights[side + "0"]
        h = c = np.zeros((pages, STATE), np.float32)
        out, kept = np.zeros((pages, steps, STATE), np.float32), []
        for t in range(steps) if side == "f" else range(steps - 1, -1, -1):
            gates = self._gates(inputs[:, t] + h @ self.weights[side + "h"])
            i, f, o, g = np.split(gates, 4, axis=1)
            on = live[:, t, None]
            before, c = c, on * (f * c + i * g)
            kept.append((t, gates, before, np.tanh(c), h))
            h = on * o * np.tanh(c)
            out[:, t] = h
        return out, kept

    def scores(self, x: np.ndarray, live: np.ndarray) -> np.ndarray:
        """Probability of each block to belong to the article."""
        both = np.concatenate([self._states("f", x, live)[0], self._states("b", x, live)[0]], 2)
        return 1 / (1 + np.exp(-(both @ self.weights["out"][:-1] + self.weights["out"][-1])))

    def gradients(self, x: np.ndarray, live: np.ndarray, wanted: np.ndarray) -> dict[str, np.ndarray]:
        """Gradients of the mean log-loss, back through all steps."""
        passes = {side: self._states(side, x, live) for side in "fb"}
        both = np.concatenate([passes["f"][0], passes["b"][0]], 2)
        score = 1 / (1 + np.exp(-(both @ self.weights["out"][:-1] + self.weights["out"][-1])))
        wrong = (score - wanted) * live / live.sum()
        found = {"out": np.append((both * wrong[:, :, None]).sum((0, 1)), wrong.sum())}
        for side, part in (("f", slice(0, STATE)), ("b", slice(STATE, 2 * STATE))):
            from_out = wrong[:, :, None] * self.weights["out"][part]
            dz = np.zeros((*x.shape[:2], 4 * STATE), np.float32)
            dh = dc = np.zeros((len(x), STATE), np.float32)
            within = np.zeros_like(self.weights[side + "h"])
            for t, gates, before, bent, h in reversed(passes[side][1]):
                i, f, o, g = np.split(gates, 4, axis=1)
                on = live[:, t, None]
                dh = (dh + from_out[:, t]) * on
                dc = (dc + dh * o * (1 - bent ** 2)) * on
                dz[:, t] = np.concatenate([dc * g * i * (1 - i), dc * before * f * (1 - f), dh * bent * o * (1 - o),
                                           dc * i * (1 - g ** 2)], 1)
                within += h.T @ dz[:, t]
                dh, dc = dz[:, t] @ self.weights[side + "h"].T, dc * f
            found |= {side + "x": np.tensordot(x, dz, ((0, 1), (0, 1))), side + "h": within, side + "0": dz.sum((0, 1))}
        return found

    def fit(self, pages: list[tuple[np.ndarray, np.ndarray]], rounds: int = 12, seed: int = 0) -> BlockLabeller:
        """Adam over shuffled batches of pages; each is its features and labels."""
        random, step = np.random.default_rng(seed), 0
        mean = {k: np.zeros_like(w) for k, w in self.weights.items()}
        square = {k: np.zeros_like(w) for k, w in self.weights.items()}
        for _ in range(rounds):
            order = random.permutation(len(pages))
            for start in range(0, len(pages), 16):
                x, live, wanted = _padded([pages[i] for i in order[start:start + 16]])
                step += 1
                for k, g in self.gradients(x, live, wanted).items():
                    mean[k] = 0.9 * mean[k] + 0.1 * g
                    square[k] = 0.99 * square[k] + 0.01 * g * g
                    self.weights[k] -= (0.01 * mean[k] / (1 - 0.9 ** step) / (
                        np.sqrt(square[k] / (1 - 0.99 ** step)) + 1e-7)).astype(np.float32)
        return self


def _padded(pages: list[tuple[np.ndarray, np.ndarray]]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    steps = max(len(x) for x, _ in pages)
    x = np.zeros((len(pages), steps, PATH_PLACES + WORD_PLACES + NUMBERS), np.float32)
    live, wanted = np.zeros((2, len(pages), steps), np.float32)
    for i, (features, labels) in enumerate(pages):
        x[i, : len(features)], live[i, : len(features)], wanted[i, : len(labels)] = features, 1, labels
    return x, live, wanted


def _named_article(blocks: list[tuple[frozenset[str], str, float]]) -> np.ndarray:
    """Blocks inside an element that is named as an article and in none that is named otherwise."""
    return np.array([bool(names & ARTICLE_NAMES) and not names & OTHER_NAMES for names, _, _ in blocks], np.float32)


#: Usual dresses of page parts: opening tags of which a layout takes one.
PARTS = {
    "menu": ("<nav>", "<div class=menu>", "<ul id=nav>", "<div class='navbar top'>", "<div role=navigation>"),
    "header": ("<header>", "<div class=header>", "<div id=masthead>"),
    "notice": ("<div class=cookie-notice>", "<div class=notice>", "<div id=banner>", "<div class=alert>", "<dialog>"),
    "advert": ("<div class=ad>", "<div class=ads>", "<aside class=advert>", "<div class=sponsored>", "<div class=promo>"),
    "article": ("<article>", "<article>", "<article class=post>", "<main>", "<main><article>", "<div class=content>", "<div id=content>",
                "<div class=post>", "<div class=entry-content>", "<section class=story>", "<div class=article-body>", "<div id=main>"),
    "comments": ("<section class=comments>", "<div id=comments>", "<ol class=comment-list>", "<div class=replies>"),
    "sidebar": ("<aside>", "<div class=sidebar>", "<div class=related>", "<div class=widget>"),
    "form": ("<form>", "<form class=newsletter>", "<div class=subscribe><form>"),
    "footer": ("<footer>", "<div class=footer>", "<div id=footer>", "<div class=copyright>"),
}


#: What parts of a page usually say, whatever elements they are in.
USUAL_TEXTS = {
    "menu": ("Home", "About us", "About", "Contact", "Contact us", "News", "Products", "Services", "Login", "Sign in", "Register",
             "Search", "FAQ", "Help", "Blog", "Archive", "Gallery", "Shop", "Cart", "Next", "Previous", "Back to top"),
    "footer": ("Copyright 2019 {}. All rights reserved.", "© 2021 {}", "(c) 2015 {}, all rights reserved", "Privacy policy",
               "Terms of use", "Powered by {}", "Imprint", "Legal notice"),
    "notice": ("This site uses cookies.", "We use cookies to improve your experience. Accept", "Please enable JavaScript."),
    "advert": ("Advertisement", "Sponsored: {}", "Buy now: {}"),
}


def _layout(random: np.random.Generator, texts: list[str]) -> str:
    """A page of usual parts in a usual order; the article's blocks start with U+0001."""
    pick = lambda options: options[int(random.integers(len(options)))]

    def part(kind: str, inside: str) -> str:
        opened = pick(PARTS[kind])
        return opened + inside + "".join(f"</{tag}>" for tag in reversed(re.findall(r"<(\w+)", opened)))

    short = lambda: html.escape(pick(texts)[: int(random.integers(4, 60))])
    long = lambda: html.escape(pick(texts)[: int(random.integers(20, 900))])
    links = lambda: "".join(f"<li><a href=/>{short()}</a></li>" for _ in range(random.integers(2, 8)))
    some = lambda kind, make, chance: part(kind, make()) if random.random() < chance else ""
    usual = lambda kind: pick(USUAL_TEXTS[kind]).format(short()[:20])
    plain = lambda: pick(("{}", "<p>{}</p>", "<div>{}</div>")).format(short())
    comments = lambda: "".join(f"<p>{long()}</p>" for _ in range(random.integers(1, 6)))
    form = lambda: f"<label>{short()}</label><button>{short()}</button>"
    body = f"<h1>\1{short()}</h1>" if random.random() < 0.8 else ""
    for _ in range(random.integers(0, 14)):
        body += pick(("<p>\1{}</p>",) * 8 + ("<p><b>\1{}<br>", "<h2>\1{}</h2>", "<ul><li>\1{}</li></ul>", "<blockquote>\1{}</blockquote>",
                                            "<div>\1{}</div>", "<table><tr><td>\1{}</td></tr></table>")).format(long())
        body += some("advert", plain, 0.05) + some("form", form, 0.02) + some("notice", plain, 0.02)
    if random.random() < 0.25:  # nothing is named: the words, links and places of blocks must tell
        menu = pick((" | ", " ", "<br>", "</p><p>")).join(f"<a href=/>{usual('menu')}</a>" for _ in range(random.integers(2, 8)))
        body = re.sub("<(nav|header|aside|form|div|dialog)[^>]*>.*?</\\1>", "", body) or f"<p>\1{long()}</p>"
        above = "".join(f"<p>{usual(kind)}</p>" for kind in ("notice", "advert") if random.random() < 0.2)
        below = "".join(f"<p>{usual('footer')}</p>" for _ in range(random.integers(0, 3)))
        head = f"<html><head><title>{short()}</title></head><body>"
        return head + pick((f"{above}<p>{menu}</p>{body}{below}",
                            f"{above}<table><tr><td>{menu}</td><td>{body}</td></tr></table>{below}",
                            f"<table><tr><td>{menu}</td></tr><tr><td>{body}</td></tr><tr><td>{below}</td></tr></table>",
                            f"{body}{below}"))
    return ("<html><head><title>" + short() + "</title></head><body>" + some("notice", plain, 0.3) + some("header", plain, 0.5)
            + some("menu", links, 0.9) + some("advert", plain, 0.5) + some("sidebar", links, 0.2) + part("article", body)
            + some("advert", plain, 0.2) + some("form", form, 0.3) + some("comments", comments, 0.4)
            + some("sidebar", lambda: links() + plain(), 0.4) + some("footer", plain, 0.9))


def learn_labeller(pages: DataFrame, html_col: str = "html") -> BlockLabeller:
    """A labeller trained on layouts with texts of about ``SAMPLE_PAGES`` pages, and on those of them that name an article."""
    markup = pages.select(F.col(html_col).alias("html")).where("html IS NOT NULL")
    total = max(markup.count(), 1)
    drawn = markup.where(F.pmod(F.xxhash64("html"), F.lit(1 << 30)) <= SAMPLE_PAGES / total * (1 << 30)).select(
        "html").distinct()
    sample = [page_blocks(row.html) for row in sorted(drawn.collect())]
    texts = [text for blocks in sample for _, text, _ in blocks] or ["Some text of a page."]
    random, examples = np.random.default_rng(1), []
    for _ in range(LAYOUTS):
        blocks = page_blocks(_layout(random, texts))
        labels = np.array([text.startswith("\1") for _, text, _ in blocks], np.float32)
        examples.append((_features([(n, t.lstrip("\1"), k) for n, t, k in blocks]), labels))
    named = [(_features(blocks), _named_article(blocks)) for blocks in sample]
    return BlockLabeller().fit(examples + [(x, y) for x, y in named if y.any()])


def main_text(page: Column, labeller: BlockLabeller) -> Column:
    """The article's blocks, one a line; empty for null or empty pages and pages without an article."""
    ship_package()

    def kept(pages: list[list[tuple[frozenset[str], str, float]]]) -> Iterable[str]:
        ready = [(_features(blocks), np.zeros(0)) for blocks in pages]
        x, live, _ = _padded(ready)
        for blocks, scores in zip(pages, labeller.scores(x, live)):
            yield "\n".join(text for (_, text, _), score in zip(blocks, scores) if score >= 0.5)

    @F.pandas_udf("string")
    def extract(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in batches:
            blocks = [page_blocks(p) for p in batch]
            out = [""] * len(blocks)
            order = sorted((i for i, b in enumerate(blocks) if b), key=lambda i: len(blocks[i]))
            while order:  # pages of like length together, about 4,000 blocks at once
                size = max(1, 4000 // len(blocks[order[min(len(order), 128) - 1]]))
                now, order = order[:size], order[size:]
                for i, text in zip(now, kept([blocks[i] for i in now])):
                    out[i] = text
            yield pd.Series(out)

    return extract(page)


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Main text of every crawled page."""
    pages = spark.read.parquet(f"{data_dir}/pages.parquet").select("page_id", "url", "html")
    return pages.select("page_id", "url", main_text(F.col("html"), learn_labeller(pages)).alias("text")).withColumn(
        "n_chars", F.char_length("text").cast("long"))
