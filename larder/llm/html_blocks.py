"""Splits a web page into its leaf text blocks with their ancestor tags."""

from __future__ import annotations

import html
import re
from collections.abc import Iterator
from dataclasses import dataclass

_TAG = re.compile(r"<(/?)([a-z][^\s/>]*)", re.I)
# The rest of a tag.  A quote only opens a value right after "="; elsewhere it is an ordinary character.
_ATTRIBUTES = re.compile(r"""(?:[^>=]++|=\s*+(?:"[^"]*+"|'[^']*+')?+)*+>""")
# Elements whose content is no markup, and those whose content isn't shown.
RAW = frozenset("script style noscript textarea title iframe".split())
HIDDEN = frozenset("template svg select".split())
_RAW_END = {tag: re.compile(rf"</{tag}(?=[\s/>])[^>]*>?", re.I) for tag in RAW}
_HIDDEN_END = re.compile(r"</(template|svg|select)(?=[\s/>])", re.I)
_NAMES = re.compile(r"\b(?:class|id|role)\s*=\s*(\"[^\"]*\"|'[^']*'|[^\s>]+)", re.I)
_PART = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
INLINE = frozenset("a abbr acronym b bdi bdo big br cite code data del dfn em font i img ins kbd mark q rp rt ruby s "
                   "samp small span strike strong sub sup time tt u var wbr".split())
EMPTY = frozenset("area base br col embed hr img input link meta param source track wbr".split())
# Start tags that close an open element of the given kinds.
_CLOSES = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"},
           "th": {"td", "th"}, "option": {"option"}}


@dataclass(slots=True)
class Block:
    text: str
    path: tuple[str, ...]
    linked: float


def _element(tag: str, attributes: str) -> str:
    """The tag with the words of its class, id and role, for instance ``div.post.body``."""
    if not attributes or "=" not in attributes:
        return tag
    words = [w.lower().removesuffix("s") for names in _NAMES.findall(attributes) for w in _PART.findall(names)]
    return ".".join([tag, *dict.fromkeys(words)])


def parts_of(page: str) -> Iterator[tuple[str, str, str, str]]:
    """Texts and tags in page order as (text, slash of an end tag, tag, attributes); a part is either.

    The scanner only goes forward, so broken markup takes no longer than other text.  A tag
    that never ends is text.
    """
    at, length, quoted = 0, len(page), True
    last_end = {m.group(1).lower(): m.start() for m in _HIDDEN_END.finditer(page)}
    hidden, depth = "", 0
    while at < length:
        start = page.find("<", at)
        if start != at and not hidden:
            yield page[at:start if start >= 0 else length], "", "", ""
        if start < 0:
            return
        if page.startswith("<!--", start):
            at = page.find("-->", start + 2) + 3
            if at < 3:
                return
            continue
        tag = _TAG.match(page, start)
        if not tag and page[start + 1:start + 2] not in ("!", "?", "/"):
            if not hidden:
                yield "<", "", "", ""
            at = start + 1
            continue
        begin = tag.end() if tag else start
        rest = _ATTRIBUTES.match(page, begin) if tag and quoted else None
        if rest:
            at = rest.end()
        else:  # quotes that hide all further ends of tags are wrong, so they are no longer heeded
            quoted = quoted and not tag
            at = page.find(">", begin) + 1
            if not at:
                if not hidden:
                    yield page[start:], "", "", ""
                return
        if not tag:
            continue
        slash, name, attributes = tag.group(1), tag.group(2).lower(), page[begin:at - 1]
        if hidden:
            if name == hidden and not attributes.endswith("/"):
                depth += -1 if slash else 1
                hidden = hidden if depth else ""
        elif name in RAW and not slash:
            end = _RAW_END[name].search(page, at)
            if not end:
                return
            at = end.end()
        elif name in HIDDEN:
            if not slash and not attributes.endswith("/") and last_end.get(name, 0) >= at:
                hidden, depth = name, 1
        else:
            yield "", slash, name, attributes


def blocks_of(page: str) -> list[Block]:
    """Text blocks in page order; references decoded, white space made single, no empty block."""
    blocks: list[Block] = []
    path: list[str] = []
    tags: list[str] = []
    texts: list[str] = []
    in_link, linked = False, 0

    def text(part: str) -> None:
        nonlocal linked
        if "&" in part:
            part = html.unescape(part)
        texts.append(part)
        if in_link:
            linked += len(part)

    def close() -> None:
        nonlocal linked
        if texts:
            whole = " ".join("".join(texts).split())
            if whole:
                blocks.append(Block(whole, tuple(path), min(1.0, linked / len(whole))))
            texts.clear()
        linked = 0

    for part, ended, tag, attributes in parts_of(page):
        if part:
            text(part)
            continue
        if tag in INLINE:
            if tag == "br":
                texts.append(" ")
            elif tag == "a":
                in_link = not ended
            continue
        close()
        in_link = False
        if ended:
            if tag in tags:
                keep = len(tags) - 1 - tags[::-1].index(tag)
                del tags[keep:], path[keep:]
        elif tag not in EMPTY:
            if tags and tags[-1] == "p":
                tags.pop()
                path.pop()
            while tags and tags[-1] in _CLOSES.get(tag, ()):
                tags.pop()
                path.pop()
            tags.append(tag)
            path.append(_element(tag, attributes))
    close()
    return blocks
