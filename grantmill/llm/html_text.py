"""Extract the visible text, title and links from a web page, tolerating malformed HTML."""

import html
import re
from typing import NamedTuple

# The HTML elements that start a new line.
BLOCK_ELEMENTS = (
    """address article aside blockquote body br dd div dl dt fieldset figcaption figure
    footer form h1 h2 h3 h4 h5 h6 header hr li main nav ol option p pre section table td th title tr
    ul""".split()
)

# Failed matches never scan past the next "<", so matching takes linear time on any input.
_TAG_REST = r'(?:[^<>"]*(?:"[^"<]*"[^<>"]*)*|[^<>]*)>'
_HIDDEN = re.compile(
    r"(?is)<(?:!--.*?(?:-->|\Z)|(script|style|template)\b.*?(?:</\1\s*>|\Z))"
)
_BLOCK = re.compile(rf"(?i)</?(?:{'|'.join(BLOCK_ELEMENTS)})(?=[\s/>]){_TAG_REST}")
_TAG = re.compile(rf"<[a-zA-Z/!?]{_TAG_REST}")
_TITLE = re.compile(r"(?i)<title\b[^<>]*>([^<]*)")
_LINK = re.compile(
    r"""(?i)<a(?:\s[^<>]*?)?\shref\s*=\s*(?:"([^"<]*)"|'([^'<]*)'|([^\s<>]+))"""
)
_OVERLONG_ENTITY = re.compile(r"&#\d{20,};?")


class Page(NamedTuple):
    """A parsed page. ``text`` has one line per block element; ``links`` holds unresolved hrefs."""

    text: str
    title: str | None
    links: list[str]


def parse_page(markup: str) -> Page:
    """Strip comments, scripts, styles and tags, decode entities and collapse whitespace."""
    visible = _OVERLONG_ENTITY.sub("\N{REPLACEMENT CHARACTER}", _HIDDEN.sub("", markup))
    lines = (
        _normalize_text(_TAG.sub("", block)) for block in _BLOCK.split(visible) if block
    )
    title = _TITLE.search(visible)
    links = [html.unescape("".join(groups)) for groups in _LINK.findall(visible)]
    return Page(
        "\n".join(filter(None, lines)), title and _normalize_text(title[1]), links
    )


def _normalize_text(text: str) -> str:
    return " ".join(html.unescape(text).split())
