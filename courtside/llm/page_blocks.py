"""Web pages as the sequence of their text blocks, each with the elements it lies in.

A block is a run of text between two block-level tags; links, bold print and
line breaks don't end it.  Markup is read as browsers read it: end tags may be
missing, a new paragraph ends the one before, and an unfinished comment or script
runs to the page's end.
"""

from __future__ import annotations

import html
import re
from functools import lru_cache
from typing import NamedTuple

#: Elements that begin and end a block of text.
BLOCK_TAGS = frozenset("""address article aside blockquote body button caption center dd details dialog div dl dt
    fieldset figcaption figure footer form h1 h2 h3 h4 h5 h6 head header hr html legend li main menu nav ol
    optgroup option p pre search section select summary table tbody td tfoot th thead tr ul""".split())
#: Elements whose contents no reader sees as text of the page.
UNSEEN_TAGS = frozenset("iframe math noscript object script style svg template textarea title".split())
EMPTY_TAGS = frozenset(["hr"])
#: Elements that end an open element of the same line.
SIBLINGS = [{"li"}, {"dd", "dt"}, {"tr"}, {"td", "th"}, {"option"}]

_TAG = re.compile(r"""<!--.*?(?:-->|\Z)|<[!?][^>]*>|</?([a-zA-Z][^\s/>]*)((?:[^>"']++|"[^"]*+"|'[^']*+')*+|[^>]*)>""",
                  re.DOTALL)
_UNFINISHED = re.compile("<[a-zA-Z/!?]")
_NAMES = re.compile(r"""\b(?:class|id|role|itemprop)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.IGNORECASE)
_PART = re.compile(r"[A-Z]?[a-z]+|[A-Z]+|[0-9]+")
#: A block's path keeps so many of its outermost and innermost elements.
OUTER, INNER = 8, 16


class Block(NamedTuple):
    """``path`` holds a tuple of names for every element, from the outside in;
    ``linked`` is the number of characters inside links."""
    text: str
    path: tuple[tuple[str, ...], ...]
    linked: int


@lru_cache(maxsize=4096)
def element_names(tag: str, attributes: str) -> tuple[str, ...]:
    """The tag and the words of an element's class, id, role and item property."""
    found = (part.lower() for value in _NAMES.findall(attributes) for part in _PART.findall(" ".join(value)))
    return tag, *dict.fromkeys(found)


def _siblings(tag: str) -> set[str]:
    return next((group for group in SIBLINGS if tag in group), set())


def page_blocks(page: str | None) -> list[Block]:
    """The blocks of a page in order; a null page has none."""
    page = page or ""
    # A tag that the page's end cuts off isn't text.
    unfinished = _UNFINISHED.search(page, page.rfind(">") + 1)
    page = page[:unfinished.start()] if unfinished else page
    blocks: list[Block] = []
    open_tags: list[str] = []
    names: list[tuple[str, ...]] = []
    texts: list[str] = []
    linked = in_link = at = 0

    def finish() -> None:
        nonlocal linked
        text = " ".join("".join(texts).split())
        if text:
            path = names if len(names) <= OUTER + INNER else names[:OUTER] + names[-INNER:]
            blocks.append(Block(text, tuple(path), min(linked, len(text))))
        texts.clear()
        linked = 0

    while at < len(page):
        tag = _TAG.search(page, at)
        end = tag.start() if tag else len(page)
        if end > at:
            texts.append(html.unescape(page[at:end]))
            linked += in_link * len(texts[-1])
        if not tag:
            break
        at = tag.end()
        if tag[1] is None:
            continue
        name, closing = tag[1].lower(), page[tag.start() + 1] == "/"
        if name in UNSEEN_TAGS and not closing:
            if not tag[2].endswith("/"):
                last = re.compile(f"</{name}[^>]*>", re.IGNORECASE).search(page, at)
                at = last.end() if last else len(page)
        elif name == "a":
            in_link = int(not closing)
        elif name == "br":
            texts.append(" ")
        elif name in BLOCK_TAGS:
            finish()
            if closing:
                if name in open_tags:
                    kept = len(open_tags) - 1 - open_tags[::-1].index(name)
                    del open_tags[kept:], names[kept:]
                continue
            if open_tags and (open_tags[-1] == "p" or open_tags[-1] in _siblings(name)):
                open_tags.pop(), names.pop()
            if name not in EMPTY_TAGS:
                open_tags.append(name)
                names.append(element_names(name, tag[2]))
    finish()
    return blocks
