"""Main text of web pages by two passes of block rules.

A page is cut into blocks of text.  The first pass decides blocks that speak
for themselves: those inside menus, forms, adverts and the like are dropped,
as are blocks made mostly of links; long blocks with a fair share of stop
words are kept.  In the second pass the others, mostly short lines, take the
label of the nearest decided block of the same article.
"""

from __future__ import annotations

import re
from html import unescape

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F

#: Frequent function words of the languages expected in the pages.
STOP_WORDS = frozenset("""
    the of and to in is that it for was on are as with be by at from this an or not have which you
    der die und das den von zu mit sich des auf für ist im dem nicht ein eine als auch es werden
    de la le et les des en un du une que est dans pour qui par plus pas sur au
    el los las una por con para del se su al lo como más y
""".split())
LONG_CHARS = 70
MIN_STOP_DENSITY = 0.1
MAX_LINK_DENSITY = 0.35

#: Elements whose content is markup, code or a control rather than text.
RAW = frozenset("script style title textarea".split())
DROPPED = frozenset("nav footer aside form noscript template select button svg iframe object dialog menu header".split())
CONTAINERS = DROPPED | frozenset("article main section div ul ol table figure details".split())
BLOCKS = CONTAINERS | frozenset("p h1 h2 h3 h4 h5 h6 li dl dt dd tr td th pre blockquote hr body head html figcaption address".split())
#: Words in class names and ids that mark a container as something other than the article.
BOILERPLATE = frozenset("""
    ad ads advert adverts advertisement advertising banner sponsor sponsored promo menu nav navbar navigation
    breadcrumb breadcrumbs sidebar footer header masthead cookie cookies consent notice notices popup modal
    newsletter subscribe signup login search comment comments disqus respond replies share sharing social
    related widget widgets toolbar pagination pager copyright
""".split())

_TOKEN = re.compile(r"""<!--.*?(?:-->|\Z)
                      | <(/?)([a-zA-Z][a-zA-Z0-9:-]*)((?:[^>"']++|"[^"]*+"|'[^']*+'|["'])*+)>
                      | <[!?/][^>]*(?:>|\Z)
                      | <[a-zA-Z][^>]*\Z""", re.S | re.X)
_NAMED = re.compile(r"""\b(?:class|id|role)\s*=\s*("[^"]*"|'[^']*'|[^\s>]+)""", re.I)


def _is_boilerplate(tag: str, attributes: str, in_article: bool) -> bool:
    if tag in DROPPED:
        return not (tag == "header" and in_article)  # an article's own header holds its title
    if tag in ("article", "main") or not attributes:
        return False
    for value in _NAMED.findall(attributes):
        for name in value.strip("\"'").lower().split():
            parts = re.split(r"[^a-z]+", name)
            if parts[0] not in ("has", "with", "no") and not BOILERPLATE.isdisjoint(parts):
                return True
    return False


def _blocks(html: str) -> list[tuple[str, float, int, bool]]:
    """(text, share of it in links, article number, inside boilerplate), in page order."""
    blocks: list[tuple[str, float, int, bool]] = []
    stack: list[tuple[str, bool, int]] = []  # open containers: tag, boilerplate, article number
    words: list[str] = []
    linked = articles = in_link = at = 0

    def close() -> None:
        nonlocal linked
        text = " ".join("".join(words).split())
        if text:
            article = stack[-1][2] if stack else 0
            blocks.append((text, linked / len(text), article, bool(stack) and stack[-1][1]))
        words.clear()
        linked = 0

    def add(text: str) -> None:
        nonlocal linked
        text = unescape(text)
        words.append(text)
        if in_link:
            linked += len(text.strip())

    while match := _TOKEN.search(html, at):
        if match.start() > at:
            add(html[at:match.start()])
        at = match.end()
        tag, ends = (match[2] or "").lower(), match[1] == "/"
        if tag in RAW and not ends:
            end = re.compile(rf"</{tag}\b[^>]*>", re.I).search(html, at)
            at = end.end() if end else len(html)
        elif tag == "a":
            in_link = not ends
        elif tag == "br":
            words.append(" ")
        elif tag in BLOCKS:
            close()
            in_link = False
            if tag in CONTAINERS and not ends:
                _, dropped, article = stack[-1] if stack else ("", False, 0)
                if tag in ("article", "main"):
                    articles += 1
                    article = articles
                stack.append((tag, dropped or _is_boilerplate(tag, match[3], article > 0), article))
            elif tag in CONTAINERS and any(tag == open_tag for open_tag, _, _ in stack):
                while stack.pop()[0] != tag:
                    pass
    if at < len(html):
        add(html[at:])
    close()
    return blocks


def _first_pass(text: str, link_share: float, dropped: bool) -> bool | None:
    if dropped or link_share > MAX_LINK_DENSITY:
        return False
    if len(text) < LONG_CHARS:
        return None
    words = text.lower().split()
    return True if sum(w.strip(".,;:!?") in STOP_WORDS for w in words) >= MIN_STOP_DENSITY * len(words) else None


def main_text(html: str) -> str:
    """The article of one page, one line per block; empty if it has none."""
    blocks = _blocks(html)
    labels = [_first_pass(text, share, dropped) for text, share, _, dropped in blocks]
    # distance to and label of the nearest decided block of the same article, from either side
    nearest: list[list[tuple[int, bool]]] = [[] for _ in blocks]
    for order in (range(len(blocks)), reversed(range(len(blocks)))):
        last: dict[int, tuple[int, bool]] = {}
        for i in order:
            article, dropped = blocks[i][2:]
            if labels[i] is not None and not dropped:
                last[article] = (i, bool(labels[i]))
            elif article in last:
                nearest[i].append((abs(last[article][0] - i), not last[article][1]))
    keep = [label if label is not None else not min(near)[1] if near else True
            for label, near in zip(labels, nearest, strict=True)]
    return "\n".join(block[0] for block, kept in zip(blocks, keep, strict=True) if kept)


def extract_main_text(html: Column) -> Column:
    """Main text of each page; a NULL or empty page gives the empty text.

    Undecided blocks of an article without any decided block are kept.
    """
    @F.pandas_udf("string")
    def extract(pages: pd.Series) -> pd.Series:
        return pd.Series([main_text(page or "") for page in pages], dtype=object)

    return extract(html)
