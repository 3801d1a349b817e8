"""Main text of web pages: a minimum cut separates content blocks from boilerplate."""

from __future__ import annotations

import re
from collections import Counter, deque
from collections.abc import Iterator
from html.parser import HTMLParser

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Elements that start and end a block of text.
BLOCK_TAGS = frozenset("""address article aside blockquote body button caption center dd details dialog div dl dt fieldset
figcaption figure footer form h1 h2 h3 h4 h5 h6 header hr html iframe label legend li main menu nav ol option p pre
section select summary table tbody td textarea tfoot th thead tr ul""".split())
#: Elements without readable text.
SILENT_TAGS = frozenset("head noscript object script style svg template title".split())
#: Elements that never hold the article, and those that usually do.
OUTSIDE_TAGS = frozenset("aside button dialog footer form header iframe menu nav option select textarea".split())
ARTICLE_TAGS = frozenset(("article", "main"))
#: Elements without an end tag.
VOID_TAGS = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: What may stand in a head; anything else ends it, as its end tag is optional.
HEAD_TAGS = frozenset("base head html link meta noscript script style template title".split())
_LIST_ENDS = BLOCK_TAGS - {"address", "div", "p"}
_TABLE_PARTS = frozenset("tbody tfoot thead".split())
#: Elements with an optional end tag: which open ones a new one ends, and which elements keep it from looking further out.
ENDED_BY = {"li": ({"li"}, _LIST_ENDS), "dt": ({"dt", "dd"}, _LIST_ENDS), "dd": ({"dt", "dd"}, _LIST_ENDS),
            "option": ({"option"}, {"select"}), "optgroup": ({"option", "optgroup"}, {"select"}),
            "td": ({"td", "th"}, {"tr", "table"}), "th": ({"td", "th"}, {"tr", "table"}),
            "tr": ({"tr"}, {"table"}), **{t: (_TABLE_PARTS, {"table"}) for t in _TABLE_PARTS}}
#: Last words of a class, id or role that name parts around an article, or the article.
OUTSIDE_NAMES = re.compile(r"ads?|advert\w*|banner|breadcrumbs?|comments?|consent|contentinfo|cookies?|disqus|footer|form|"
                           r"masthead|menu|nav\w*|newsletter|notice|popup|promo\w*|related|replies|search|share|sharing|"
                           r"sidebar|social|sponsor\w*|subscribe|widget")
ARTICLE_NAMES = re.compile("article|content|entry|main|post|story")
#: Words after those that only say what kind of box an element is.
BOX_WORDS = frozenset("area bar block box buttons container inner item items links list panel section top wrap wrapper".split())

#: Costs in log odds of giving different labels to neighbours in the page, and to blocks of the same parent.
NEIGHBOUR, SIBLING = 0.6, 0.4
#: Weights before any training: bias, outside, article, share of link text, length, ends a sentence, heading, table or list.
PRIOR = np.array([-0.5, -8.0, 3.0, -4.0, 1.0, 1.0, 0.5, -0.5])


def named_part(names: str) -> tuple[bool, bool]:
    """Whether the names of an element put it outside the article, and whether they mark the article.

    The last word of a name says what it is: ``main-nav`` is navigation and
    ``share-enabled`` neither.  A name that marks the article outweighs the others.
    """
    outside = article = False
    for name in names.split():
        words = [w for w in re.split(r"[^a-z]+", re.sub("(?<=[a-z])(?=[A-Z])", "-", name).lower()) if w]
        while len(words) > 1 and words[-1] in BOX_WORDS:
            words.pop()
        if words:
            outside |= bool(OUTSIDE_NAMES.fullmatch(words[-1]))
            article |= bool(ARTICLE_NAMES.fullmatch(words[-1]))
    return outside and not article, article


class _Blocks(HTMLParser):
    """Collects blocks of text with what is known of their elements."""

    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.open: list[tuple[str, int, bool, bool]] = [("", 0, False, False)]
        self.count = Counter()
        self.made, self.silent, self.links = 0, 0, 0
        self.text: list[str] = []
        self.link_chars = 0
        self.blocks: list[tuple[str, int, bool, bool, int, str]] = []

    def end_block(self):
        text = " ".join("".join(self.text).split())
        if text:
            tag, parent, outside, article = next((o for o in reversed(self.open) if o[0] in BLOCK_TAGS), self.open[0])
            self.blocks.append((text, parent, outside, article, self.link_chars, tag))
        self.text, self.link_chars = [], 0

    def close_last(self, tags, within=()):
        """End the innermost open element of ``tags`` and all in it, unless one of ``within`` is nearer."""
        if not any(self.count[t] for t in tags):
            return
        for at in range(len(self.open) - 1, 0, -1):
            if self.open[at][0] in tags:
                for tag, *_ in self.open[at:]:
                    self.count[tag] -= 1
                    self.silent -= tag in SILENT_TAGS
                    self.links -= tag == "a"
                del self.open[at:]
                return
            if self.open[at][0] in within:
                return

    def handle_starttag(self, tag, attrs):
        if tag == "body" or self.open[-1][0] == "head" and tag not in HEAD_TAGS:
            self.close_last(("head",))
        if tag in BLOCK_TAGS:
            self.end_block()
            if self.open[-1][0] == "p":
                self.close_last(("p",))
        elif tag == "br":
            self.text.append(" ")
        if tag in ENDED_BY:
            self.close_last(*ENDED_BY[tag])
        if tag in VOID_TAGS:
            return
        names = " ".join(v for k, v in attrs if v and k in ("class", "id", "role"))
        _, _, outside, article = self.open[-1]
        root = tag in ("html", "body")
        around, within = named_part(names) if names and not root else (False, False)
        headline = tag == "header" and article  # an article's own header holds its title
        outside = outside or around or tag in OUTSIDE_TAGS and not headline
        article = article or within or tag in ARTICLE_TAGS
        self.made += 1
        self.open.append((tag, self.made if tag in BLOCK_TAGS else self.open[-1][1], outside, article))
        self.count[tag] += 1
        self.silent += tag in SILENT_TAGS
        self.links += tag == "a"

    def handle_endtag(self, tag):
        if tag in BLOCK_TAGS:
            self.end_block()
        self.close_last((tag,))

    def handle_data(self, data):
        if self.open[-1][0] == "head" and data.strip():
            self.close_last(("head",))
        if not self.silent:
            self.text.append(data)
            if self.links:
                self.link_chars += len(data)


def page_blocks(html: str) -> list[tuple[str, int, bool, bool, int, str]]:
    """Blocks in page order: (text, parent element, outside, article, characters in links, tag)."""
    parser = _Blocks()
    parser.feed(html)
    parser.close()
    parser.end_block()
    return parser.blocks


def block_features(blocks: list[tuple]) -> np.ndarray:
    return np.array([(1.0, outside, article and not outside, min(1.0, linked / len(text)),
                      min(1.0, len(text) / 200), text[-1] in ".!?\"'", tag[:1] == "h" and tag[1:].isdigit(),
                      tag in ("li", "td", "th", "dt", "label"))
                     for text, _, outside, article, linked, tag in blocks], float).reshape(-1, len(PRIOR))


def train_weights(features: np.ndarray, labels: np.ndarray, pull: float = 20.0, steps: int = 25) -> np.ndarray:
    """Logistic regression by Newton steps, drawn towards ``PRIOR`` with the strength of ``pull`` blocks."""
    w = PRIOR.copy()
    for _ in range(steps):
        p = 1 / (1 + np.exp(-np.clip(features @ w, -30, 30)))
        slope = features.T @ (p - labels) + pull * (w - PRIOR)
        bend = (features * (p * (1 - p))[:, None]).T @ features + pull * np.eye(len(w))
        w = w - np.linalg.solve(bend, slope)
    return w


def content_side(odds: list[float], edges: list[tuple[int, int, float]]) -> list[bool]:
    """The cheapest labelling: which blocks are content.

    A block costs its log odds if labelled against them, and an edge costs its
    weight if its ends differ.  Minimum cut equals maximum flow: flow goes from
    blocks inclined to content to those inclined to boilerplate, along shortest
    paths, until none is open.  What can still be reached from a surplus is
    content.
    """
    left = [abs(x) for x in odds]
    ways: list[list[list]] = [[] for _ in odds]
    for a, b, weight in edges:
        there, back = [b, weight, None], [a, weight, None]
        there[2], back[2] = back, there
        ways[a].append(there)
        ways[b].append(back)
    while True:
        depth = {i: 0 for i, x in enumerate(odds) if x > 0 and left[i] > 1e-9}
        queue, ends = deque(depth), False
        while queue:
            i = queue.popleft()
            if odds[i] <= 0 and left[i] > 1e-9:
                ends = True
                continue
            for j, room, _ in ways[i]:
                if room > 1e-9 and j not in depth:
                    depth[j] = depth[i] + 1
                    queue.append(j)
        if not ends:
            return [i in depth for i in range(len(odds))]
        tried = [0] * len(odds)
        for start in [i for i, d in depth.items() if d == 0]:
            path, at = [], start
            while left[start] > 1e-9:
                if odds[at] <= 0 and left[at] > 1e-9:
                    flow = min(left[start], left[at], *(way[1] for way in path))
                    left[start] -= flow
                    left[at] -= flow
                    for way in path:
                        way[1] -= flow
                        way[2][1] += flow
                    path, at = [], start
                    continue
                while tried[at] < len(ways[at]):
                    way = ways[at][tried[at]]
                    if way[1] > 1e-9 and depth.get(way[0], -1) == depth[at] + 1:
                        break
                    tried[at] += 1
                if tried[at] < len(ways[at]):
                    path.append(ways[at][tried[at]])
                    at = path[-1][0]
                elif path:
                    at = path.pop()[2][0]
                    tried[at] += 1
                else:
                    break


def main_text(html: str, weights: np.ndarray = PRIOR) -> str:
    """Content blocks of a page in order, joined by single spaces."""
    blocks = page_blocks(html)
    if not blocks:
        return ""
    odds = (block_features(blocks) @ weights).tolist()
    edges, last = [], {}
    for i, block in enumerate(blocks):
        if i:
            edges.append((i - 1, i, NEIGHBOUR))
        if block[1] in last:
            edges.append((last[block[1]], i, SIBLING))
        last[block[1]] = i
    return " ".join(b[0] for b, keep in zip(blocks, content_side(odds, edges)) if keep)


def extract_main_text(pages: DataFrame, id_col: str = "page_id", html_col: str = "html",
                      training_pages: int = 500) -> DataFrame:
    """``pages`` with ``text``, the article without what surrounds it; empty if there is none.

    Costs come from a logistic classifier of blocks.  It starts from fixed
    weights and learns from at most ``training_pages`` pages, chosen by a hash
    of their id, whose blocks say what they are: inside an article element, or
    inside navigation, footers and the like.  Null and empty pages have no
    text.  Every page is handled whole and on its own.
    """
    html = F.coalesce(F.col(html_col), F.lit(""))
    sample = pages.orderBy(F.xxhash64(id_col), id_col).select(html.alias("html")).limit(training_pages)

    def learn(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for page in batch["html"]:
                blocks = page_blocks(page)
                known = [b for b in blocks if b[2] or b[3]]
                rows = pd.DataFrame(block_features(known)).assign(y=[float(not b[2]) for b in known])
                yield rows.groupby(list(rows.columns), as_index=False).size().set_axis(
                    [f"x{i}" for i in range(len(PRIOR))] + ["y", "n"], axis=1).astype(float)

    columns = [f"x{i}" for i in range(len(PRIOR))]
    seen = sample.mapInPandas(learn, ", ".join(f"{c} double" for c in [*columns, "y", "n"])).toArrow().to_pandas()
    seen = seen.loc[seen.index.repeat(seen["n"].astype(int))]
    weights = train_weights(seen[columns].to_numpy(float), seen["y"].to_numpy(float))

    @F.pandas_udf("string")
    def text(column: pd.Series) -> pd.Series:
        return column.map(lambda page: main_text(page, weights))

    return pages.withColumn("text", text(html))
