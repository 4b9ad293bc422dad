"""The main text of web pages: the best-scoring stretch of words and tags."""

from __future__ import annotations

import html
import math
import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_TOKEN = re.compile(
    r"<!--.*?(?:-->|\Z)"
    r"|<(?P<raw>script|style|title|textarea|noscript|template|iframe|svg|select)\b[^>]*>.*?(?:</(?P=raw)\s*>|\Z)"
    r"|<(?P<close>/?)(?P<name>[a-z][^\s/>]*)(?P<rest>(?:[^>\"']++|\"[^\"]*+\"|'[^']*+')*+)>"
    r"|<[a-z/!?][^>]*(?:>|\Z)"
    r"|(?P<text>[^<]+|<)",
    re.IGNORECASE | re.DOTALL,
)
_LABELS = re.compile(r"\b(?:class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+))", re.IGNORECASE)
_LABEL_WORD = re.compile(r"[a-z]+")

#: Elements that flow within a block; all others end it.
INLINE = frozenset(
    "a abbr b bdi bdo big cite code data del dfn em font i img ins kbd label mark q s samp small span strike strong sub "
    "sup time tt u var wbr".split()
)
#: Elements without an end tag, or whose end tag is often left out.
UNNESTED = INLINE | frozenset("area base br col embed hr html input link meta p param source track h1 h2 h3 h4 h5 h6".split())
#: Elements and words of class, id or role that speak against main text; labelled pages add others.
BOILERPLATE = frozenset(
    "nav header footer aside form menu dialog button ad ads advert advertisement adverts banner breadcrumb breadcrumbs comment comments "
    "complementary contentinfo cookie cookies consent disqus login masthead navbar navigation newsletter notice "
    "notification pagination popup promo promoted related replies respond search share sharing sidebar signup social "
    "sponsor sponsored subscribe toolbar widget".split()
)
#: Elements that hold the main text by their definition.
CONTENT = frozenset(("article", "main"))
#: Elements that say nothing about what they hold; only their classes, ids and roles do.
NEUTRAL = frozenset("html body div section ul ol li dl dt dd table thead tbody tfoot tr td th center figure details".split())
#: Elements whose classes, ids and roles describe the page, such as its layout, and not what they hold.
PAGE_WIDE = CONTENT | {"html", "body"}
#: Least score that a tag takes away, and most that a word under a label of other matter does: a long box amid an article mustn't split it.
TAG_COST = 0.01
#: Weight of a known label before labelled pages say more, and the weight below which a label speaks against main text.
KNOWN_WEIGHT, LEAST_WEIGHT = -2.0, -1.0
#: What a word without such a label, and one in an element like ``nav``, counts when a labelled element is held against its surroundings.
PLAIN_SHARE, NAMED_SHARE = 4, 0.05
#: Known labels that the page's text itself may have around it. The others never hold it if nothing else is in the name.
WRAPPERS = frozenset(("form", "widget", "promoted", "sponsored"))


@dataclass(eq=False, slots=True)
class _Element:
    """An open element: its own labels, and those of all elements around it and its own."""

    name: str
    own: tuple[str, ...] = ()
    labels: tuple[str, ...] = ()
    parent: _Element | None = None


def _tokens(page: str) -> Iterator[tuple[str, str, _Element]]:
    """``(tag name or "", text, innermost open element)`` for each tag and text of a page.

    Labels are the words of classes, ids and roles, and the names of elements that aren't neutral. An end tag closes
    all that was opened within its element; one without a start tag closes nothing.
    """
    stack = [_Element("")]
    for token in _TOKEN.finditer(page):
        if text := token["text"]:
            yield "", text, stack[-1]
        elif name := (token["name"] or "").lower():
            if name not in UNNESTED:
                if not token["close"]:
                    if not token["rest"].endswith("/"):
                        own = () if name in NEUTRAL else (name,)
                        if name not in PAGE_WIDE:
                            own += tuple(_LABEL_WORD.findall(" ".join("".join(m) for m in _LABELS.findall(token["rest"])).lower()))
                        stack.append(_Element(name, own, (*stack[-1].labels, *own), stack[-1]))
                elif any(name == opened.name for opened in stack):
                    while stack.pop().name != name:
                        pass
            yield name, "", stack[-1]


def fit_weights(pages: DataFrame, max_pages: int = 2000) -> dict[str, float]:
    """Weights of labels and tags, from pages that label their main text with an ``article`` element.

    At most ``max_pages`` of such pages are read, those whose rows have the least hashes; only
    hashes are sorted, not pages, and of fully equal rows one counts. A label's weight is the
    log-odds that a word under it belongs to the main text; a tag's weight (key ``<name``) is the share of its uses outside. Only what several pages have
    counts. A known label of other matter within an article says nothing about that label, as
    articles hold forms and adverts too. Without labelled pages the result is empty, and the
    known names alone decide.
    """
    labelled = pages.where("html ILIKE '%<article%'").select(F.xxhash64("*").alias("digest"), "html")
    picked = labelled.select("digest").distinct().orderBy("digest").limit(max_pages)
    sample = labelled.join(F.broadcast(picked), "digest").dropDuplicates(["digest"]).select("html")

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            inside, outside, seen = Counter(), Counter(), Counter()
            for page in batch.column("html").to_pylist():
                keys = set()
                for name, text, element in _tokens(page):
                    labels = element.labels
                    begin = labels.index("article") if "article" in labels else len(labels)
                    found = {f"<{name}"} if name else {*labels[:begin], *(x for x in labels[begin:] if x not in BOILERPLATE)}
                    (inside if begin < len(labels) else outside).update(dict.fromkeys(found, len(text.split()) or 1))
                    keys |= found
                seen.update(keys)
            names = list(seen)
            yield pa.RecordBatch.from_pydict(
                {"label": names, "inside": [inside[k] for k in names], "outside": [outside[k] for k in names], "pages": [seen[k] for k in names]}
            )

    counts = sample.repartition(8).mapInArrow(count, "label string, inside long, outside long, pages long")
    rows = counts.groupBy("label").agg(F.sum("inside"), F.sum("outside"), F.sum("pages").alias("pages")).where("pages >= 5")
    return {
        label: outside / (inside + outside) if label[0] == "<" else math.log((inside + 1) / (outside + 1))
        for label, inside, outside, _ in rows.collect()
    }


@dataclass(eq=False, slots=True)
class _Area:
    """What elements with the same labels of other matter hold, or the page itself.

    ``never`` says that the labels name nothing but other matter. ``plain`` counts the words that
    aren't in a further such element, and ``total`` all. ``value`` is 1 for an area that can be
    main text, and else from -1 to 0.
    """

    outer: _Area | None = None
    share: float = 1.0
    never: bool = False
    plain: float = 0.0
    total: float = 0.0
    value: float = 1.0

    def weigh(self) -> None:
        """Hold the area against what else is in the one around it."""
        others = self.outer.total - self.total + (PLAIN_SHARE - 1) * self.outer.plain
        if self.total <= others or not self.total:
            self.value = (self.total - others) / (self.total + others) if others else -1.0
        if self.never:
            self.value = min(self.value, -NAMED_SHARE)
        self.value = min(self.value, self.outer.value)


def main_text(page: str, weights: dict[str, float]) -> str:
    """Main text of one page: its blocks, one in a line.

    Words score positive and tags negative. Words outside the page's ``article`` or ``main``
    element, if it has one, score negative too, and so do those under a label of other matter,
    like a form inside the article: the more, the less of the text around it the labelled element
    holds. One that holds nearly all of it is a wrapper, and its label doesn't count, unless its
    labels name nothing but other matter, as those of a menu do. Boxes with the same labels side
    by side are weighed together. One scan finds the contiguous stretch with the highest sum; its
    blocks are the text, without those under labels that count.
    """

    def is_other(label: str) -> bool:
        return weights.get(label, 0) + (KNOWN_WEIGHT if label in BOILERPLATE else 0) < LEAST_WEIGHT and label not in CONTENT

    tokens = [(name, text, len(text.split()), element) for name, text, element in _tokens(page)]
    areas = [_Area()]
    alike: dict[tuple[_Area, tuple[str, ...]], _Area] = {}
    places: dict[_Element | None, tuple[_Area, bool]] = {None: (areas[0], False)}
    for _, _, _, element in tokens:
        if element not in places:
            area, content = places.get(element.parent, places[None])
            if any(map(is_other, element.own)):
                named = element.name in BOILERPLATE and element.name != "form"
                if (area, element.own) not in alike:
                    known = [x in BOILERPLATE - WRAPPERS and is_other(x) for x in element.own]
                    never = all(known) or (named and known[0])
                    alike[area, element.own] = _Area(area, NAMED_SHARE if named else area.share, never)
                    areas.append(alike[area, element.own])
                area = alike[area, element.own]
            elif not CONTENT.isdisjoint(element.own):
                content = True
            places[element] = area, content
    marked = any(words and places[element][1] for _, _, words, element in tokens)
    for _, _, words, element in tokens:
        area, content = places[element]
        if content or not marked:
            area.plain += words * area.share
    for area in reversed(areas):
        area.total += area.plain
        if area.outer:
            area.outer.total += area.total
    for area in areas[1:]:
        area.weigh()

    best, best_stretch, score, begin = 0.0, (0, 0), 0.0, 0
    for k, (name, _, words, element) in enumerate(tokens):
        area, content = places[element]
        if area.value <= 0:
            score += TAG_COST * area.value * words
        elif name:
            score -= max(TAG_COST, weights.get(f"<{name}", 0))
        else:
            score += words if content or not marked else -words
        if score <= 0:
            score, begin = 0.0, k + 1
        elif score > best:
            best, best_stretch = score, (begin, k + 1)
    blocks, block = [], []
    for name, text, _, element in tokens[slice(*best_stretch)]:
        if not name:
            if places[element][0].value > 0:
                block.append(text)
        elif name not in INLINE:
            blocks.append(block)
            block = []
    lines = (" ".join(html.unescape("".join(b)).split()) for b in [*blocks, block])
    return "\n".join(line for line in lines if line)


def extract_main_text(pages: DataFrame, weights: dict[str, float]) -> DataFrame:
    """``pages`` with ``text``, the main text of each row's whole ``html``.

    Menus, headers, footers, sidebars, notices, adverts, forms, comments, scripts and styles are
    left out; character references are decoded. Null and empty pages, and pages with nothing but a
    menu, footer, sidebar or comments, have an empty text. An input column named ``text`` is replaced.
    """

    def extract(columns: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for column in columns:
            yield pa.array([main_text(page or "", weights) for page in column.to_pylist()], pa.string())

    return pages.withColumn("text", F.arrow_udf(extract, "string")("html"))
