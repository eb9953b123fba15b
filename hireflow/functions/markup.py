"""One pass over the tags of a web page: its visible text and the links in it."""

from __future__ import annotations

import html
import re
from collections import Counter

HIDDEN_ELEMENTS = frozenset(["script", "style", "nav", "footer", "header"])
#: Elements that stand inside a line; their tags separate no words.
INLINE_ELEMENTS = frozenset("""a abbr acronym b bdi bdo big cite code data del dfn em font i img ins kbd label mark q s samp
                               small span strike strong sub sup time tt u var wbr""".split())
#: Elements without an end tag.
_EMPTY_ELEMENTS = frozenset("area base br col embed hr img input link meta source track wbr".split())

# a comment; a script or style with its content; or a tag with its attributes, in which quotes may hide a '>'
_ATTRIBUTES = r"""(?:=\s*"[^"]*"|=\s*'[^']*'|[^>])*+"""
_MARKUP = re.compile(rf"""<!--.*?(?:-->|\Z)
                        | <(script|style)\b{_ATTRIBUTES}>.*?(?:</\1\b[^>]*>|\Z)
                        | <(/?)([a-z][^\s/>]*)({_ATTRIBUTES})>
                        | <[!?/][^>]*>""", re.I | re.S | re.X)
_ATTRIBUTE = re.compile(r"""([^\s=/]+)(?:\s*=\s*("[^"]*"|'[^']*'|[^\s]+))?""")


def _href(attributes: str) -> str | None:
    """Value of the first attribute that is named ``href``, not merely ends so."""
    for name, value in _ATTRIBUTE.findall(attributes):
        if name.lower() == "href":
            return html.unescape(value[1:-1] if value[:1] in ("'", '"') else value)
    return None


def read_page(page: str) -> tuple[str, list[str]]:
    """(visible text, every ``href`` of an ``a`` element in order).

    The text is that of the body, or of the whole page without one.  Hidden
    elements are left out with all they contain; one that is never closed ends
    with the element around it.  Links count wherever they stand, except in
    comments, scripts and styles.
    """
    parts, links = [], []
    open_names, open_counts, hidden = [], Counter(), 0
    at, in_body, done = 0, False, False
    for markup in _MARKUP.finditer(page):
        if not hidden and not done:
            parts.append(page[at:markup.start()])
        at = markup.end()
        _, closing, name, attributes = markup.groups()
        name = (name or "").lower()
        if name == "a" and not closing:
            if link := _href(attributes):
                links.append(link)
        if not hidden and not done and name not in INLINE_ELEMENTS:
            parts.append(" ")
        if name == "body":
            if closing:
                done = in_body
            elif not in_body:
                parts, in_body, hidden = [], True, 0
                open_names, open_counts = [], Counter()
        elif closing:
            while open_counts[name]:
                last = open_names.pop()
                open_counts[last] -= 1
                hidden -= last in HIDDEN_ELEMENTS
                if last == name:
                    break
        elif name and name not in _EMPTY_ELEMENTS:
            open_names.append(name)
            open_counts[name] += 1
            hidden += name in HIDDEN_ELEMENTS
    if not hidden and not done:
        parts.append(page[at:])
    return " ".join(html.unescape("".join(parts)).split()), links
