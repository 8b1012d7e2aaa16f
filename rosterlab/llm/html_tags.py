"""Tokenize HTML into tags and text in a single pass, tolerating malformed input.

Unterminated markup extends to the end of the page, as it does in a browser. As a result, no part of
a page is scanned twice, and a truncated download leaves no partial tag in the text.
"""

import re
from collections.abc import Iterator
from html import unescape

TEXT, START, END = range(3)

# A tag, comment or declaration. Each always matches once its prefix does, avoiding backtracking.
_MARKUP = re.compile(
    r"""< (?P<slash>/?) (?P<tag>[a-zA-Z][^\s/>]*)
          (?P<attributes> (?: [^>=]+ | =\s* (?: "[^"]*"? | '[^']*'? | [^\s>]* ) )* ) >?
      | <!-- (?: -?> | .*? (?: --!?> | \Z ) )
      | <[!?/] [^>]* >?""",
    re.ASCII | re.DOTALL | re.VERBOSE,
)
_ATTRIBUTE = re.compile(
    r"""([^\s/=]+)\s*(?:=\s*(?:"([^"]*)"?|'([^']*)'?|(\S*)))?""", re.ASCII
)
_SELF_CLOSING = re.compile(r"""[\s"']?/""")
# End patterns for raw text elements, whose content is not parsed as markup.
_RAW_TEXT_END_PATTERNS = {
    tag: re.compile(rf"</{tag}[\s/>]|\Z", re.ASCII | re.IGNORECASE)
    for tag in ("iframe", "script", "style", "textarea", "title")
}
# Python rejects very long integer strings. Eight digits already exceed the Unicode range.
_LONG_REFERENCE = re.compile(r"&#0*([0-9]{1,8})[0-9]*")


def tokenize_html(html: str) -> Iterator[tuple[int, str, str]]:
    """Yield `START`, `END` and `TEXT` tokens in document order.

    Each token is a tuple of (token type, lowercase tag, raw attributes or decoded text). Comments,
    declarations and the content of raw text elements such as scripts are skipped.
    """
    position = 0
    while markup := _MARKUP.search(html, position):
        if position < markup.start():
            yield TEXT, "", _decode_entities(html[position : markup.start()])
        position = markup.end()
        slash, tag, attributes = markup.groups()
        if tag is None:
            continue
        tag = tag.lower()
        if not slash:
            yield START, tag, attributes
        if slash or _SELF_CLOSING.fullmatch(attributes[-2:]):
            yield END, tag, ""
        elif tag in _RAW_TEXT_END_PATTERNS:
            position = _RAW_TEXT_END_PATTERNS[tag].search(html, position).start()
    yield TEXT, "", _decode_entities(html[position:])


def parse_attributes(attributes: str) -> dict[str, str]:
    """Parse attributes into a dict keyed by lowercase name, keeping the first of any duplicates."""
    matches = reversed(_ATTRIBUTE.findall(attributes))
    return {
        name.lower(): double or single or unquoted
        for name, double, single, unquoted in matches
    }


def _decode_entities(text: str) -> str:
    return unescape(_LONG_REFERENCE.sub(r"&#\1", text)) if "&" in text else text
