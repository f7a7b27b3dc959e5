"""Extract text and links from HTML. All patterns run in linear time, even on malformed markup."""

import html
import re
from itertools import repeat
from typing import NamedTuple

# Elements whose content is not rendered, and elements that start a new line of text.
_HIDDEN_TAGS = "script|style|noscript|template|svg"
_BLOCK_TAGS = (
    "address article aside blockquote body br dd div dl dt figcaption figure footer form h1 h2 h3 "
    "h4 h5 h6 header hr li main nav ol option p pre section table td th title tr ul"
).split()

_BLOCK_SEPARATORS = dict.fromkeys(_BLOCK_TAGS, "\0")
_WHITESPACE_TO_SPACE = bytes.maketrans(b"\t\n\f\r", b"    ")
_REST_OF_TAG = r'(?:>|[^<>"]*(?:"[^<"]*"[^<>"]*)*>|[^<>]*>)'
_HIDDEN_CONTENT = re.compile(
    rf"<(?:!--.*?(?:-->|\Z)|({_HIDDEN_TAGS})[\s>].*?(?:</\1\s*>|\Z))", re.I | re.S
)
_TAG = re.compile(rf"</?([A-Za-z!?][^\s<>/]*)(?![^\s<>/]){_REST_OF_TAG}")
_INVALID_CHAR_REF = re.compile("&#[0-9]{20,};?")
_TITLE = re.compile(r"<title\b[^<>]*>([^<]*)", re.I)
_LINK = re.compile(
    r"""<([a-z]+)\s(?:[^<>]*?\s)?(?:href|src)\s*=\s*(?:"([^<"]*)|'([^<']*)|([^\s<>]+))""",
    re.I,
)


class Page(NamedTuple):
    """A parsed page. ``text`` has one line per paragraph; ``links`` holds (tag, raw URL) pairs."""

    text: str
    title: str | None
    links: list[tuple[str, str]]


def parse_page(markup: str) -> Page:
    visible_html = _HIDDEN_CONTENT.sub("", markup.replace("\0", ""))
    parts = _TAG.split(visible_html)
    parts[1::2] = map(_BLOCK_SEPARATORS.get, map(str.lower, parts[1::2]), repeat(""))
    title_match = _TITLE.search(visible_html)
    return Page(
        _normalize_text("".join(parts)),
        _normalize_text(title_match[1]) if title_match else None,
        [
            (tag.lower(), _unescape_html("".join(url)))
            for tag, *url in _LINK.findall(visible_html)
        ],
    )


def _normalize_text(text: str) -> str:
    """Unescape entities, collapse whitespace and put each NUL-delimited paragraph on one line."""
    normalized = (
        _unescape_html(text).encode(errors="replace").translate(_WHITESPACE_TO_SPACE)
    )
    while b"  " in normalized:
        normalized = normalized.replace(b"  ", b" ")
    return b"\n".join(filter(None, map(bytes.strip, normalized.split(b"\0")))).decode()


def _unescape_html(text: str) -> str:
    # Replace oversized numeric references first: Python's int() rejects thousands of digits.
    return html.unescape(_INVALID_CHAR_REF.sub("\ufffd", text)) if "&" in text else text
