"""Main text of web pages: the contiguous region of a page with the highest score.

Words score positive, except in links, and tags negative. The weights are log ratios learned from
pages that mark their main part themselves, so a tag that is as common inside the
main part as elsewhere, such as a paragraph, costs nothing.
"""

from __future__ import annotations

import html
import math
import re
from bisect import bisect
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import accumulate

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Elements whose text is never shown as text. Those in RAW hold no tags; without an end tag they run to the end of the page.
RAW = "script style title textarea".split()
UNSEEN = "template noscript svg math iframe object select canvas audio video".split()
#: Void elements that can stand in a page's head; with RAW, noscript and template, that is all a head can hold.
HEAD = {"base", "link", "meta"}
#: Elements that never hold main text, by their meaning.
ASIDE = set("nav footer aside form button dialog menu".split()) | set(UNSEEN)
#: Words that mark an element as something other than main text. A class or id of such words alone says so for sure; one
#: that holds other words too, such as "related-work", can be the subject of a section.
ASIDE_NAMES = set("""ad ads advert adverts advertisement advertising banner breadcrumb breadcrumbs comment commentlist
    comments consent cookie cookies disqus footer masthead menu modal nav navbar navigation newsletter notice
    notification overlay pager pagination popup promo promotion recommended related replies respond share sharing
    sidebar signup social sponsor sponsored subscribe toolbar widget""".split())
ASIDE_ROLES = set("navigation banner contentinfo complementary search dialog alert menu form".split())
#: Elements that mark a page's main part.
MAIN = {"article", "main"}
HEADINGS = set("h1 h2 h3 h4 h5 h6".split())
VOID = set("area base br col embed hr img input link meta param source track wbr".split())
INLINE = set("""a abbr acronym b bdi bdo big cite code data del dfn em font i img ins kbd label mark q rp rt ruby s samp
    small span strike strong sub sup time tt u var wbr""".split())

# The inside of a tag. A quoted value can be of any length and hold < and >; its end shows by what follows it. A quote
# left open has no such end and counts as any other character, so its tag ends at the next >.
_AFTER_VALUE = r"(?=\s|/?>|[\w:-]+=[\"'])"
_INSIDE = rf"""(?:[^<>=]+|=\s*"[^"]*"{_AFTER_VALUE}|=\s*'[^']*'{_AFTER_VALUE}|=)*+"""
_TOKEN = re.compile(
    r"<!--.*?(?:-->|\Z)|<(" + "|".join(RAW) + r")(?=[\s/>])" + _INSIDE + r">(?:.*?</\1\s*>|.*\Z)"
    # Only up to the next tag of that name, so one without an end tag takes nothing with it.
    r"|<(" + "|".join(UNSEEN) + r")(?=[\s/>])" + _INSIDE + r">(?:[^<]+|<(?!/?\2[\s/>]))*+</\2\s*>"
    # What looks like a tag but has no > is matched too, so that no part of it is searched again.
    r"|<(/?)([a-z][^\s/<>]*)(" + _INSIDE + r")(>?)|<[!?][^<>]*>", re.I | re.S)
_NAMES = re.compile(r"""(?<![\w-])(class|id)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>]+))""", re.I)
_ROLE = re.compile(r"""\brole\s*=\s*["']?(\w+)""", re.I)
_HIDDEN = re.compile(r"""(?:^|\s)hidden(?:\s|=|/|$)|aria-hidden\s*=\s*["']?true|display\s*:\s*none""", re.I)
_NAME_PARTS = re.compile(r"[^a-z]+")


@dataclass
class Weights:
    """``word`` is above 0; all tags score 0 or less. A tag that ``tags`` lacks scores as in PLAIN_TAGS, or OTHER."""

    word: float
    tags: dict[str, float]

    def of_tag(self, name: str) -> float:
        return self.tags.get(name, PLAIN_TAGS.get(name, OTHER))


#: Tags that structure prose, and those of lists, tables and quotations.
PLAIN_TAGS = dict.fromkeys("p br b i em strong h1 h2 h3 h4 h5 h6 sub sup".split(), 0.0) | dict.fromkeys(
    "ul ol li dl dt dd blockquote pre code figure figcaption table thead tbody tr th td".split(), -0.5)
OTHER = -1.5
#: For collections in which no page marks its main part.
PLAIN_WEIGHTS = Weights(0.5, {})
#: The share of a region's score that the element around it needs to be taken whole.
WHOLE = 0.7
#: Words that may stand between a page's title and its text, such as a date and the author.
BYLINE_WORDS = 30
#: The lowest weight of a tag: pages of one make say little about what the main part of others can hold.
LOWEST = -2.0


def _elements(page: str) -> tuple[list[tuple[str, str]], list[int], list[tuple[int, str, str]]]:
    """A page as tokens ("text", text) or (tag name, attributes), and its elements.

    For each token: the place after the end of the element that it opens, or 0.
    For each element: place, name, attributes. An end tag closes what is open
    inside its element; one without a start is left out. An element of UNSEEN
    without an end tag of its own holds nothing.
    """
    tokens, ends, elements, open_at, is_open, at, in_head = [], [], [], [], Counter(), 0, False
    for m in _TOKEN.finditer(page):
        if m[4] and not m[6]:
            continue  # text
        if m.start() > at:
            tokens.append(("text", page[at:m.start()]))
            ends.append(0)
        at = m.end()
        name = (m[4] or "").lower()
        if not name:
            continue
        if name == "head":
            in_head = not m[3]
            continue
        in_head = in_head and name in HEAD  # anything else ends a head, with or without an end tag
        if in_head:
            continue
        if m[3]:
            if is_open[name]:
                while open_at:
                    place, n = open_at.pop()
                    is_open[n] -= 1
                    ends[place] = place + 1 if n in UNSEEN and n != name else len(tokens) + 1
                    if n == name:
                        break
        else:
            elements.append((len(tokens), name, m[5]))
            if name not in VOID:
                open_at.append((len(tokens), name))
                is_open[name] += 1
        tokens.append((name, m[5] if not m[3] else ""))
        ends.append(0)
    if at < len(page) and not re.match(r"<[/!a-z]", page[at:], re.I):  # else a tag cut off by the end of the page
        tokens.append(("text", page[at:]))
        ends.append(0)
    for place, n in open_at:
        ends[place] = place + 1 if n in UNSEEN else len(tokens)
    return tokens, ends, elements


def _aside_mark(name: str, attributes: str) -> int:
    """Whether an element says that it holds no main text: 2 for yes, 1 for perhaps, 0 for no."""
    if name in ASIDE:
        return 2
    if name in ("html", "body", "main") or not attributes:
        return 0
    role = _ROLE.search(attributes)
    if role and role[1].lower() in ASIDE_ROLES or _HIDDEN.search(attributes):
        return 2
    mark = 0
    for kind, *values in _NAMES.findall(attributes):
        if name in HEADINGS and kind.lower() == "id":
            continue  # a heading's id repeats its words
        for one in "".join(values).lower().split():
            words = set(_NAME_PARTS.split(one)) - {""}
            if words & ASIDE_NAMES:
                mark = max(mark, 2 if words <= ASIDE_NAMES else 1)
    return mark


def _main_parts(elements: list, ends: list[int]) -> list[tuple[int, int]]:
    """The token ranges of the elements that mark a main part.

    Even a comment can be an article, and says so by its names. If they leave it
    open, an article with a heading is one.
    """
    headings = [at for at, name, _ in elements if name in HEADINGS]
    marks = [(at, ends[at], _aside_mark(name, attributes)) for at, name, attributes in elements if name in MAIN]
    return [(at, end) for at, end, mark in marks
            if not mark or mark == 1 and bisect(headings, at) < bisect(headings, end - 1)]


def _asides(tokens: list, ends: list[int], elements: list, in_link: list[bool]) -> list[tuple[int, int]]:
    """The token ranges of all elements that hold no main text."""
    found, until, main_until = [], 0, 0
    main = dict(_main_parts(elements, ends))
    cores = [at for at, name, _ in elements if name == "h1" or at in main]
    words = [0, *accumulate(len(text.split()) if name == "text" else 0 for name, text in tokens)]
    linked = [0, *accumulate(len(text.split()) if name == "text" and a else 0 for (name, text), a in zip(tokens, in_link))]

    def holds_core(at: int, end: int) -> bool:
        return bisect(cores, at) < bisect(cores, end - 1)

    for at, name, attributes in elements:
        if at < until:
            continue
        end, in_main = ends[at], at < main_until
        if name == "header":  # the header of an article holds its title, the header of a page its menus
            aside = not in_main and not holds_core(at, end)
        elif name in MAIN:
            aside = at not in main
        else:
            mark = _aside_mark(name, attributes)
            if mark == 1 and (in_main or name == "section" or name in HEADINGS):
                mark = 2 * (linked[end] - linked[at]) > words[end] - words[at]
            # A wrapper named after something that it holds besides the title or main part stays.
            aside = mark and (name in ASIDE or not holds_core(at, end))
        if aside and end:
            found.append((at, end))
            until = end
        elif at in main:
            main_until = max(main_until, end)
    return found


def _counts(page: str) -> tuple[Counter, Counter]:
    """Words and tags inside and outside of the part that a page marks as its main part."""
    tokens, ends, elements = _elements(page)
    inside, outside = Counter(), Counter()
    main = next(iter(_main_parts(elements, ends)), (0, 0))
    for i, (name, text) in enumerate(tokens):
        counter = inside if main[0] < i < main[1] - 1 else outside
        if name == "text":
            counter["text"] += len(text.split())
        elif name not in MAIN:
            counter[name] += 1
    return inside, outside


def learn_weights(pages: DataFrame, sample: int = 1000, html_col: str = "html") -> Weights:
    """Weights from at most ``sample`` pages with an ``article`` or ``main`` element.

    Without such pages the weights are PLAIN_WEIGHTS.
    """
    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            inside, outside = Counter(), Counter()
            for page in batch["html"]:
                a, b = _counts(page)
                inside.update(a)
                outside.update(b)
            yield pd.DataFrame([(t, inside[t], outside[t]) for t in {*inside, *outside}], columns=["token", "i", "o"])

    labelled = pages.select(F.col(html_col).alias("html")).where(F.col("html").rlike("(?i)<(article|main)[ >]")).limit(sample)
    # A page can invent any number of tags; those seen once or twice score as unknown ones.
    rows = (labelled.mapInPandas(count, "token string, i long, o long").groupBy("token")
            .agg(F.sum("i").alias("i"), F.sum("o").alias("o")).orderBy(F.desc(F.col("i") + F.col("o")), "token")
            .limit(200).collect())
    all_in, all_out = sum(r["i"] for r in rows), sum(r["o"] for r in rows)
    if not all_in or not all_out:
        return PLAIN_WEIGHTS
    ratio = {r["token"]: math.log((r["i"] + 1) / (all_in + 1) * (all_out + 1) / (r["o"] + 1)) for r in rows}
    return Weights(max(ratio.pop("text", 0.0), 0.1), {t: max(min(v, 0.0), LOWEST) for t, v in ratio.items()})


def _whole(region: tuple[int, int], best: float, elements: list, ends: list[int],
           sums: list[float], prose: list[int], linked: list[int]) -> tuple[int, int]:
    """The element around a region if it belongs to the text too, else the region.

    Short blocks at either end cost more than they add. They belong to the text
    if the element scores nearly as high as the region, or if what it adds is
    prose rather than links.
    """
    around = [(ends[at] - at, at, name) for at, name, _ in elements if at <= region[0] and ends[at] >= region[1]]
    if not around:
        return region
    _, at, name = min(around)
    end = ends[at]

    def added(words: list[int]) -> int:
        return words[end] - words[at] - (words[region[1]] - words[region[0]])

    is_prose = name not in ("html", "body") and 2 * added(linked) <= added(prose) <= prose[region[1]] - prose[region[0]]
    return (at, end) if is_prose or sums[end] - sums[at] >= WHOLE * best else region


def extract(page: str | None, weights: Weights) -> str:
    """The main text of one page: blocks in page order, one a line; empty for null or a page without any."""
    tokens, ends, elements = _elements(page or "")
    in_link, until = [False] * len(tokens), 0
    for at, name, _ in elements:
        if name == "a" and ends[at] > until:
            in_link[max(at, until):ends[at]] = [True] * (ends[at] - max(at, until))
            until = ends[at]
    skipped = [False] * len(tokens)
    for start, end in _asides(tokens, ends, elements, in_link):
        skipped[start:end] = [True] * (end - start)

    # Running sums over the tokens: scores, and words outside and inside of links.
    best, region, lowest, begin, sums, prose, linked = 0.0, (0, 0), 0.0, 0, [0.0], [0], [0]
    for i, (name, text) in enumerate(tokens):
        words = len(text.split()) if name == "text" and not skipped[i] else 0
        prose.append(prose[-1] + (0 if in_link[i] else words))
        linked.append(linked[-1] + (words if in_link[i] else 0))
        score = 0.0 if skipped[i] or name == "text" else weights.of_tag(name)
        sums.append(sums[-1] + score + weights.word * (prose[-1] - prose[-2]))
        if sums[-1] <= lowest:
            lowest, begin = sums[-1], i + 1
        elif sums[-1] - lowest > best:
            best, region = sums[-1] - lowest, (begin, i + 1)

    # The region takes in the rest of every marked part that it reaches, but not the parts around the closest one.
    marked = [(at, ends[at]) for at, name, _ in elements if name in MAIN and not skipped[at]]
    reached = [(a, b) for a, b in marked if a < region[1] and b > region[0]]
    if reached:
        first, last = min(reached, key=lambda s: (max(s[0], region[0]) - min(s[1], region[1]), s[1] - s[0]))
        inner = [(a, b) for a, b in reached if a >= first or b <= first]
        region = (min(region[0], *(a for a, _ in inner)), max(region[1], *(b for _, b in inner)))
    elif best:
        region = _whole(region, best, elements, ends, sums, prose, linked)
        titles = [at for at, name, _ in elements if name == "h1" and not skipped[at]]
        before = bisect(titles, region[0])
        if before and before == bisect(titles, region[1]):
            title = titles[before - 1]
            if (prose[region[0]] + linked[region[0]]) - (prose[ends[title]] + linked[ends[title]]) <= BYLINE_WORDS:
                region = (title, region[1])

    blocks, block = [], []
    for i in range(*region):
        name, text = tokens[i]
        if skipped[i] or name == "br":
            block.append(" ")
        elif name == "text":
            block.append(text)
        elif name not in INLINE:
            blocks.append("".join(block))
            block = []
    blocks.append("".join(block))
    return "\n".join(b for b in (" ".join(html.unescape(b).split()) for b in blocks) if b)


def extract_main_text(pages: DataFrame, weights: Weights | None = None, html_col: str = "html") -> DataFrame:
    """Replace the html of each page by ``text`` and ``n_chars`` (its code points); other columns stay.

    A column that is already named ``text`` or ``n_chars`` is replaced. Null
    html, and a page without main text, give an empty text.
    """
    weights = weights or learn_weights(pages, html_col=html_col)

    @F.pandas_udf("string")
    def text_of(column: pd.Series) -> pd.Series:
        return column.map(lambda page: extract(page, weights))

    return pages.withColumn("text", text_of(html_col)).drop(*({html_col} - {"text"})).withColumn(
        "n_chars", F.length("text").cast("long"))
