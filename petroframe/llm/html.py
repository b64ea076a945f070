"""Main text of web pages by the distribution of text over lines.

Markup is stripped so that every block of a page becomes one line, and elements
that never hold the article are left out. A line weighs as much as it has text
outside links, less the text in links, and weights are summed over a sliding window
of lines. The text surges where such a sum first exceeds a share of the page's usual
sum, and dives where one last does; everything between the two is kept. Menus are
mostly links and notices are short, so both lie outside.

Where the text that surges is inside an article element, that element tells exactly
where it begins and ends.
"""

from __future__ import annotations

import html
import re
from collections import defaultdict
from itertools import accumulate
from statistics import median

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Lines summed at a time.
WINDOW = 3
#: Part of the page's median sum from which text surges.
SURGE = 0.25
#: An article element is kept if it has this part of the text of the page's largest one.
ALSO_ARTICLE = 0.25

# Every quantifier is possessive and a tag may end with the page, so broken tags are read once.
_TAG = re.compile(
    r"""<!--(?:.*?-->|.*+)|<[!?][^>]*+(?:>|\Z)|<(/?)([a-zA-Z][\w:-]*+)((?:[^>=]++|=\s*+(?:"[^"]*+"|'[^']*+')?+)*+)(?:>|\Z)""", re.S)
_TARGET = re.compile(r"\bhref\s*=", re.I)
_COPYRIGHT = re.compile(r"©|copyright\s+(?:©|\d{4})|(?:copyright\s+)?\(c\)\s*\d{4}", re.I)
_NAMES = re.compile(r"""\b(?:class|id|role)\s*+=\s*+(?:"([^"]*)"|'([^']*)'|([^\s>]+))""", re.I)

#: Elements whose content is not text of the page.
RAW = frozenset("script style noscript template svg head title iframe object canvas textarea select".split())
#: Elements that hold menus, headers, footers, sidebars or forms.
AROUND = frozenset("nav header footer aside form menu dialog button".split())
#: Whole class names, ids and roles that mark such a part.
MARKS = frozenset(
    "ad ads alert alerts advert advertisement adverts advertising banner breadcrumb breadcrumbs comment comments complementary "
    "consent contentinfo cookie cookies disqus footer header login masthead menu modal nav navbar navigation "
    "newsletter notice notices pagination popup promo promotion related replies search share sharing sidebar signup "
    "social sponsor sponsored subscribe toolbar widget "
    "ad-banner ad-container ad-slot ad-wrapper comment-list comments-area cookie-banner cookie-consent cookie-notice "
    "main-menu main-nav nav-bar nav-menu related-posts share-buttons site-footer site-header social-links social-share".split()
)
#: Elements that can carry such a mark.
BOXES = frozenset("div section ul ol dl table p span figure details center fieldset".split())
#: Elements that hold the article. A mark on a box around them speaks of the page's layout.
ARTICLE = frozenset(("article", "main"))
#: Elements inside a line of text. Any other element starts a new block.
INLINE = frozenset(
    "a abbr acronym b bdi bdo big br cite code data del dfn em font i img ins kbd label mark math mi mn mo mrow msup msub mtext q rp rt ruby s samp "
    "small span strike strong sub sup time tt u var wbr".split()
)


def _is_marked(name: str, attributes: str) -> bool:
    """Whether an element is a form, or a box whose class, id or role says that it is no part of the article."""
    return name == "form" or name in BOXES and any(MARKS.intersection(v.lower().split()) for m in _NAMES.finditer(attributes) for v in m.groups() if v)


def _tags(page: str) -> list[re.Match[str]]:
    """The page's tags and comments in order, without what only looks like tags in scripts and the like."""
    tags, at, unclosed = [], 0, set()
    while tag := _TAG.search(page, at):
        if tag[2] and not tag[0].endswith(">"):  # the page ends inside it, so it is text
            break
        tags.append(tag)
        at, name = tag.end(), (tag[2] or "").lower()
        if name in RAW and not tag[1] and name not in unclosed:
            end = re.compile(rf"</{name}(?![\w:-])", re.I | re.A).search(page, at)
            if end:
                at = end.start()
            else:
                unclosed.add(name)
    return tags


def _closing(names: list[str], tags: list[re.Match[str]]) -> list[int]:
    """For each tag the number of the one that closes it, or 0."""
    out, opened = [0] * len(tags), defaultdict(list)
    for i, (name, tag) in enumerate(zip(names, tags, strict=True)):
        if not tag[1]:
            opened[name].append(i)
        elif opened[name]:
            out[opened[name].pop()] = i
    return out


def _joined(parts: list[str]) -> str:
    return " ".join(html.unescape("".join(parts)).split())


def _dropped(names: list[str], tags: list[re.Match[str]], closing: list[int]) -> list[bool]:
    """For each tag whether it opens an element that is left out with all it holds.

    What is never closed loses only its tag. Marks on a box around the page's only articles
    speak of its layout, and a header inside an article has its title.
    """
    marked = [bool(end) and _is_marked(name, tag[3]) for name, tag, end in zip(names, tags, closing, strict=True)]
    opens = [name in ARTICLE and not tag[1] for name, tag in zip(names, tags, strict=True)]
    outside, marked_end = False, 0
    for i, end in enumerate(closing):
        outside |= opens[i] and i >= marked_end
        marked_end = max(marked_end, end if marked[i] else 0)
    articles, out, article_end = [0, *accumulate(opens)], [], 0
    for i, (name, end) in enumerate(zip(names, closing, strict=True)):
        if opens[i]:
            article_end = max(article_end, end or len(tags))
        holds_article = bool(end) and articles[end] > articles[i]
        around = name in AROUND and name != "form" and not (name == "header" and i < article_end)
        out.append(bool(end) and (name in RAW or around or marked[i] and (outside or not holds_article)))
    return out


def _lines(page: str) -> list[tuple[str, int, int]]:
    """The page's blocks in order, without what is dropped: text, weight, and the article element it is in, or 0.

    That is the outermost article or main element, as titles can stand between the two. Links
    inside weigh like other text. Copyright lines outside weigh nothing.
    """
    tags = _tags(page)
    names = [(tag[2] or "").lower() for tag in tags]
    closing = _closing(names, tags)
    dropped = _dropped(names, tags, closing)
    lines, text, links = [], [], []
    at, i, link_end = 0, 0, 0
    article, article_end = 0, -1

    def end_line() -> None:
        if line := _joined(text):
            within = article if i <= article_end else 0
            lines.append((line, 0 if not within and _COPYRIGHT.match(line) else len(line) - 2 * len(_joined(links)), within))
        text.clear()
        links.clear()

    while i < len(tags):
        name, tag, end = names[i], tags[i], closing[i]
        text.append(page[at : tag.start()])
        if article_end < i <= link_end:
            links.append(text[-1])
        at = tag.end()
        if name and name not in INLINE and name not in RAW:
            end_line()
        elif name == "br":
            text.append(" ")
        if name in ARTICLE and not tag[1] and i > article_end:
            article, article_end = i + 1, end or len(tags)
        elif name == "a" and _TARGET.search(tag[3]):
            link_end = max(link_end, end)
        if dropped[i]:
            if name not in RAW:  # the text around those goes on
                end_line()
            i, at = end, tags[end].end()
        i += 1
    text.append(page[at:])
    end_line()
    return lines


def main_text(page: str | None) -> str:
    """The article of a page: its blocks, joined by empty lines. Null and empty pages have none.

    A page of nothing but links has no surge and is kept whole.
    """
    lines = _lines(page or "")
    weights = [weight for _, weight, _ in lines]
    sums = [sum(weights[i : i + WINDOW]) for i in range(max(1, len(lines) - WINDOW + 1))]
    surge = SURGE * median([s for s in sums if s > 0] or [0])
    articles: dict[int, int] = defaultdict(int)
    for _, weight, within in lines:
        articles[within] += weight
    articles.pop(0, None)
    largest = max(articles.values(), default=0)
    if largest > 0 and largest >= surge:
        return "\n\n".join(line for line, _, within in lines if within and articles[within] >= ALSO_ARTICLE * largest)
    inside = [
        k for i, total in enumerate(sums) if total > 0 and total >= surge
        for k in range(i, min(i + WINDOW, len(lines))) if weights[k] > 0
    ]
    kept = lines[inside[0] : max(inside) + 1] if inside else lines
    return "\n\n".join(line for line, _, _ in kept)


def extract(pages: Column) -> Column:
    """Main text of a column of pages."""

    @F.arrow_udf("string")
    def article(batch: pa.Array) -> pa.Array:
        return pa.array([main_text(page) for page in batch.to_pylist()], pa.string())

    return article(pages)


def extract_pages(pages: DataFrame) -> DataFrame:
    """page_id, url, text and its length in characters, for every page."""
    text = pages.select("page_id", "url", extract(F.col("html")).alias("text"))
    return text.withColumn("n_chars", F.length("text").cast("long"))
