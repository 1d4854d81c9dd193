"""Main text of web pages, by boosted trees over the nodes of the page's element tree.

Each element is judged on whether its whole subtree is boilerplate: menus, headers, footers, sidebars,
notices, adverts, forms or reader comments. The features describe the subtree (text, links, density), the
words in the attributes of the element and of those around it, its depth and its siblings. Single
judgements may contradict each other, so they are decoded together: an element is dropped with all below
it or kept with its ancestors, whichever set of choices is most probable as a whole.

The classifier is trained on text of the pages themselves, set into varied layouts whose parts are known."""

from __future__ import annotations

import html
import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimcast.llm.vectors import hashed_sample
from claimcast.ml.boosting import BoostedTrees, fit_trees

# What may stand in a head. Its end tag is optional: anything else, text included, ends it.
_HEAD_PARTS = "|".join([
    r"\s+", r"<!--.*?(?:-->|$)", *(rf"<{tag}\b[^>]*>.*?(?:</{tag}\s*>|$)" for tag in ("title", "script", "style", "noscript", "template")),
    r"</?(?:base|basefont|bgsound|link|meta)\b(?:(?:[^>\"']|\"[^\"]*\"|'[^']*')*+>|[^>]*>)",
])
MARKUP = re.compile(
    rf"<!--.*?(?:-->|$)|<head(?:\s[^>]*)?>(?:{_HEAD_PARTS})*+(?:</head\s*>)?|<svg\b(?:[^>\"']|\"[^\"]*\"|'[^']*')*(?<=/)>"
    r"|<(script|style|noscript|template|svg)\b[^>]*>.*?(?:</\1\s*>|$)|<(/?)([a-zA-Z][^\s/>]*)((?:[^>\"']|\"[^\"]*\"|'[^']*')*)>|<[!?][^>]*>",
    re.S | re.I,
)
ATTRIBUTE_WORDS = re.compile(r"(?:class|id|role|itemprop|aria-label)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+))", re.I)
WORD_PARTS = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
SPACE = re.compile(r"\s+")

VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
# Elements inside a block of text; all others begin and end blocks.
INLINE = frozenset("a abbr b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q s samp small span strike strong sub sup time tt u var wbr".split())
# An opening tag in a group closes an open one of the group that is not shut off by a container.
CLOSES = {"p": "p", "li": "li", "dt": "dt dd", "dd": "dt dd", "tr": "tr td th", "td": "td th", "th": "td th", "option": "option"}
CONTAINER = frozenset("ul ol dl table div section article main aside nav header footer body form blockquote select".split())
CLOSE_P = frozenset("address article aside blockquote div dl fieldset footer form h1 h2 h3 h4 h5 h6 header hr main nav ol p pre section table ul".split())
TAGS = "body div section article main p h1 h2 h3 h4 h5 h6 ul ol li dl dt dd table tr td th blockquote pre figure figcaption nav header footer aside form button select textarea label iframe dialog address details summary span".split()
TAG_CODE = {tag: i + 1 for i, tag in enumerate(TAGS)}
# Words of class names and ids, by what they usually say about an element.
WORD_GROUPS = {
    "content": "article articlebody body content entry main post prose story text",
    "menu": "breadcrumb breadcrumbs menu nav navbar navigation pager pagination tabs toc toolbar",
    "head": "banner branding head header logo masthead topbar",
    "foot": "bottom colophon copyright foot footer legal",
    "side": "aside rail related recommended sidebar widget widgets more popular trending",
    "comment": "comment comments commentlist disqus discussion reader replies reply respond response responses",
    "notice": "alert consent cookie cookies disclaimer gdpr message modal notice overlay popup privacy warning",
    "advert": "ad ads adsense advert advertisement advertising promo promoted promotion sponsor sponsored",
    "form": "contact form login newsletter search signin signup subscribe subscription",
    "share": "author byline meta share sharing social tags",
}
GROUP_OF = {word: i for i, words in enumerate(WORD_GROUPS.values()) for word in words.split()}
GROUPS = len(WORD_GROUPS)


@dataclass
class Node:
    tag: str
    parent: int
    depth: int
    words: int  # bit per word group of the own attributes
    label: bool = False
    end: int = 0  # one past the last node of the subtree


def parse(page: str) -> tuple[list[Node], list[tuple[int, str, bool]]]:
    """The block elements of a page in order, and its text as (node, text, is in a link). Text of inline
    elements belongs to the block around them. Unclosed and misplaced tags are closed as browsers do."""
    nodes, texts, open_nodes, links, at = [Node("body", -1, 0, 0)], [], [0], 0, 0

    def close(upto: int) -> None:
        for i in open_nodes[upto:]:
            nodes[i].end = len(nodes)
        del open_nodes[upto:]

    for match in MARKUP.finditer(page):
        if match.start() > at:
            texts.append((open_nodes[-1], page[at : match.start()], links > 0))
        at, tag = match.end(), (match[3] or "").lower()
        if not tag:
            continue
        if tag in INLINE:
            links = (0 if match[2] else 1) if tag == "a" else links
            if tag == "br":
                texts.append((open_nodes[-1], " ", False))
        elif match[2]:
            depth = next((d for d in range(len(open_nodes) - 1, 0, -1) if nodes[open_nodes[d]].tag == tag), 0)
            if depth:
                close(depth)
                links = 0
        elif tag not in ("html", "head", "body"):
            links = 0
            for group in (["p"] if tag in CLOSE_P else []) + ([CLOSES[tag]] if tag in CLOSES else []):
                for d in range(len(open_nodes) - 1, 0, -1):
                    if nodes[open_nodes[d]].tag in group.split():
                        close(d)
                        break
                    if nodes[open_nodes[d]].tag in CONTAINER:
                        break
            found = " ".join(x for parts in ATTRIBUTE_WORDS.findall(match[4]) for x in parts) if match[4] else ""
            bits = 0
            for word in WORD_PARTS.findall(found):
                if (g := GROUP_OF.get(word.lower())) is not None:
                    bits |= 1 << g
            nodes.append(Node(tag, open_nodes[-1], len(open_nodes), bits, "data-main-text" in match[4]))
            if tag in VOID or match[4].endswith("/") and tag not in TAG_CODE:
                nodes[-1].end = len(nodes)
            else:
                open_nodes.append(len(nodes) - 1)
    if at < len(page):
        texts.append((open_nodes[-1], page[at:], links > 0))
    close(0)
    return nodes, texts


FEATURES = 17 + 2 * GROUPS
#: Features that are names, not amounts.
UNORDERED = np.array([True, True] + [False] * (FEATURES - 2))


def _steps(values: np.ndarray) -> np.ndarray:
    """Amounts in steps of half a doubling."""
    return np.round(2 * np.log2(1 + values))


def features(nodes: list[Node], texts: list[tuple[int, str, bool]]) -> np.ndarray:
    """Codes from 0 to 255 for each node."""
    n = len(nodes)
    parent, end = np.array([x.parent for x in nodes]), np.array([x.end for x in nodes])
    own = np.zeros((n + 1, 4))  # characters, characters in links, sentence marks, pieces of text
    for node, text, linked in texts:
        size = len(text) - text.count(" ") if text.strip() else 0
        own[node + 1] += (size, size * linked, text.count(". ") + text.count(", ") + text.rstrip().endswith((".", "!", "?")), size > 0)
    sums = np.cumsum(own, axis=0)
    chars, linked, marks, pieces = (sums[end] - sums[:n]).T
    below = end - np.arange(n)
    up = np.maximum(parent, 0)
    siblings = np.bincount(up, minlength=n)
    place = np.zeros(n)
    seen: dict[int, int] = {}
    words, path = np.array([x.words for x in nodes]), np.zeros(n, np.int64)
    tag = np.array([TAG_CODE.get(x.tag, 0) for x in nodes])
    around = np.zeros(n, np.int64)  # the nearest sectioning element above
    sections = {TAG_CODE[t] for t in ("article", "main", "nav", "header", "footer", "aside", "form")}
    for i in range(1, n):
        p = parent[i]
        place[i] = seen[p] = seen.get(p, -1) + 1
        path[i] = path[p] | words[p]
        around[i] = tag[p] if tag[p] in sections else around[p]
    total = max(chars[0], 1)
    amounts = [
        _steps(chars), _steps(own[1:, 0]), 20 * linked / np.maximum(chars, 1), _steps(chars / below), _steps(marks),
        20 * chars / total, 20 * chars / np.maximum(chars[up], 1), np.minimum(pieces, 50), np.minimum(below, 100),
        [min(x.depth, 30) for x in nodes], np.minimum(place, 40), np.minimum(siblings[up], 40),
        20 * place / np.maximum(siblings[up], 1), 20 * sums[:n, 0] / total, _steps(chars[up]),
    ]
    bits = 1 << np.arange(GROUPS)
    table = np.column_stack([tag, around, *amounts, (words[:, None] & bits) > 0, (path[:, None] & bits) > 0])
    return np.clip(table, 0, 255).astype(np.uint8)


def decode(nodes: list[Node], dropped: np.ndarray) -> np.ndarray:
    """Which nodes stay, given each one's log-odds of being boilerplate throughout. A dropped node takes
    its subtree along; a kept one has kept ancestors. The most probable such choice is found bottom up."""
    log_drop, log_keep = -np.logaddexp(0, -dropped), -np.logaddexp(0, dropped)
    all_dropped, best = log_drop.copy(), log_keep.copy()
    for i in range(len(nodes) - 1, 0, -1):
        all_dropped[nodes[i].parent] += all_dropped[i]
        best[nodes[i].parent] += max(all_dropped[i], best[i])
    stays = np.zeros(len(nodes), bool)
    stays[0] = True
    for i in range(1, len(nodes)):
        stays[i] = stays[nodes[i].parent] and best[i] >= all_dropped[i]
    return stays


def main_text(nodes: list[Node], texts: list[tuple[int, str, bool]], stays: np.ndarray) -> str:
    """The text of the remaining nodes: character references decoded, white space inside a block turned
    into one space, one block a line."""
    blocks, last, last_end = [], None, None
    for node, text, _ in texts:
        if stays[node]:
            if node != last or last_end != nodes[node].end:
                blocks.append([])
            blocks[-1].append(text)
        last, last_end = node, nodes[node].end
    lines = (SPACE.sub(" ", html.unescape("".join(b))).strip() for b in blocks)
    return "\n".join(line for line in lines if line)


def extract(pages: list[str | None], model: BoostedTrees) -> list[str]:
    """The main text of each page; empty for a null or empty page."""
    parsed = [parse(page or "") for page in pages]
    tables = [features(*p) for p in parsed]
    odds = model.margins(np.concatenate(tables)) if tables else np.zeros(0)
    ends = np.cumsum([len(t) for t in tables])
    return [main_text(*p, decode(p[0], odds[e - len(p[0]) : e])) for p, e in zip(parsed, ends, strict=True)]


# Layouts for training. Each part is (its text, possible wrappers); {} takes the part's blocks.
MAIN_WRAPPERS = (
    "<article>{}</article>", "<main><article>{}</article></main>", "<main>{}</main>", '<div class="content">{}</div>',
    '<div id="main-content"><div class="post">{}</div></div>', '<div class="entry-content">{}</div>', "<div>{}</div>",
    '<section class="story-body">{}</section>', '<div itemprop="articleBody">{}</div>', "<div><div>{}</div></div>", "<section>{}</section>",
)
BOILERPLATE = {
    "links": (
        "<nav><ul>{}</ul></nav>", '<div class="menu"><ul>{}</ul></div>', '<ul id="nav">{}</ul>', '<div class="breadcrumbs"><ul>{}</ul></div>',
        '<aside class="sidebar"><h3>More</h3><ul>{}</ul></aside>', '<div class="related"><ul>{}</ul></div>', "<div><ul>{}</ul></div>", "<aside><ul>{}</ul></aside>",
        '<div class="social-share"><ul>{}</ul></div>', "<header><ul>{}</ul></header>",
    ),
    "short": (
        '<div class="ad">{}</div>', '<div class="advertisement">{}</div>', '<div class="promo-box">{}</div>', "<footer>{}</footer>",
        '<div id="footer">{}</div>', "<header>{}</header>", '<div class="site-header">{}</div>', '<div class="cookie-notice">{}<button>OK</button></div>',
        '<div class="popup-modal">{}</div>', '<form class="newsletter">{}<input name="mail"><button>Send</button></form>', "<form><label>{}</label><input></form>",
        '<div role="alert">{}</div>', '<div class="sponsored">{}</div>', "<aside>{}</aside>", '<dialog>{}</dialog>', '<div class="notice">{}</div>',
    ),
    "long": (
        '<div class="comments"><h3>Comments</h3>{}</div>', '<section id="comments">{}</section>', '<ol class="commentlist"><li class="comment">{}</li></ol>',
        '<div class="reader-responses"><div class="reply">{}</div></div>', "<aside>{}</aside>", '<div class="sidebar"><div class="widget">{}</div></div>',
        '<footer>{}</footer>', '<div class="disclaimer">{}</div>',
    ),
}


def made_up_layouts(paragraphs: list[str], pages: int, seed: int = 7) -> Iterator[str]:
    """Pages for training: given paragraphs in layouts drawn at random. Blocks of the main text carry an
    attribute that says so, which the features do not see."""
    random = np.random.default_rng(seed)
    pick = lambda options: options[random.integers(len(options))]
    clip = lambda n: html.escape(" ".join(pick(paragraphs).split()[:n]), quote=False)

    def boilerplate(kind: str) -> str:
        count = int(random.integers(2, 9))
        if kind == "links":
            inner = "".join(f'<li><a href="/{i}">{clip(int(random.integers(1, 7)))}</a></li>' for i in range(count))
        elif kind == "short":
            inner = clip(int(random.integers(2, 30)))
            inner = f"<p>{inner}</p>" if random.random() < 0.4 else inner
        else:
            inner = "".join(f"<p>{clip(int(random.integers(5, 80)))}</p>" for _ in range(count // 2 + 1))
        return pick(BOILERPLATE[kind]).format(inner)

    for _ in range(pages):
        blocks = ["<h1 data-main-text>" + clip(int(random.integers(2, 14))) + "</h1>"] if random.random() < 0.8 else []
        for _ in range(int(random.integers(1, 14))):
            tag = pick(("p",) * 12 + ("h2", "li", "blockquote", "pre", "td"))
            words = int(random.integers(1, pick((8, 40, 160))))
            block = f"<{tag} data-main-text>{clip(words)}</{tag}>"
            blocks.append({"li": f"<ul>{block * 2}</ul>", "td": f"<table><tr>{block}{block}</tr></table>"}.get(tag, block))
            if random.random() < 0.04:
                blocks.append(boilerplate(pick(("short", "links"))))
        kinds = ("links", "short", "short", "long")
        before = [boilerplate(pick(kinds[:3])) for _ in range(int(random.integers(0, 4)))]
        after = [boilerplate(pick(kinds)) for _ in range(int(random.integers(0, 5)))]
        body = "".join(before) + pick(MAIN_WRAPPERS).format("".join(blocks)) + "".join(after)
        yield f"<html><body>{f'<div class=wrapper>{body}</div>' if random.random() < 0.3 else body}</body></html>"


def train_extractor(pages: DataFrame, sample_pages: int = 300, layouts: int = 1000, trees: int = 60) -> BoostedTrees:
    """Trains on at most ``sample_pages`` pages' paragraphs (the first by a hash of the page, copies counted
    once), in ``layouts`` made-up layouts. Only the chosen pages' paragraphs reach the driver."""
    texts = F.regexp_extract_all("html", F.lit(r"<p[^>]*>([^<]{20,2000})"), F.lit(1))
    chosen = hashed_sample(pages.where("html is not null").select("html"), "html", sample_pages)
    paragraphs_of = chosen.groupBy(F.xxhash64("html").alias("h")).agg(F.first(F.slice(texts, 1, 20)).alias("texts"))
    sample = sorted(paragraphs_of.collect(), key=lambda row: row["h"])
    paragraphs = [html.unescape(t) for row in sample for t in row["texts"]] or ["Text of a page."]
    tables, labels = [], []
    for page in made_up_layouts(paragraphs, layouts):
        nodes, parts = parse(page)
        main = np.cumsum([0, *(x.label for x in nodes)])
        tables.append(features(nodes, parts))
        labels += [main[x.end] == main[i] for i, x in enumerate(nodes)]
    return fit_trees(np.concatenate(tables), np.array(labels, float), UNORDERED, trees=trees, rate=0.2, depth=5)


def extract_main_text(pages: DataFrame) -> DataFrame:
    """``page_id, url, text, n_chars`` for every row. A null or empty page, or one without main text, has
    an empty text; repeated rows are extracted alike; an empty table gives an empty result."""
    model = train_extractor(pages)

    @F.pandas_udf("string")
    def of(column: pd.Series) -> pd.Series:
        # A few pages at a time keep the node tables small.
        texts = column.tolist()
        return pd.Series([t for a in range(0, len(texts), 200) for t in extract(texts[a : a + 200], model)], dtype=object)

    extracted = pages.select("page_id", "url", of("html").alias("text"))
    return extracted.withColumn("n_chars", F.length("text").cast("long"))
