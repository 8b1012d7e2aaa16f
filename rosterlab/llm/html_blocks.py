"""Flatten a web page into text blocks and extract their classification features."""

import re
from collections import Counter, defaultdict
from typing import Any, NamedTuple

import pyarrow as pa
from pyspark.sql.functions import arrow_udf
from pyspark.sql.pandas.types import from_arrow_type

from rosterlab.llm.html_layout import (
    HEADINGS,
    Element,
    resolve_layout,
    is_inline_boilerplate,
)
from rosterlab.llm.html_tags import END, START, parse_attributes, tokenize_html

# HTML tag categories: block-level elements, void elements, and elements whose content is not prose.
_CONTAINERS = set(
    "article aside body center dialog div fieldset footer form header main menu nav section".split()
)
_PARAGRAPHS = set("blockquote caption dd dt figcaption li p pre summary td th".split())
_GROUPINGS = set(
    "address details dl figure hgroup hr ol table tbody tfoot thead tr ul".split()
)
_BLOCKS = _CONTAINERS | set(HEADINGS) | _PARAGRAPHS | _GROUPINGS
_VOID = set(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_SKIPPED_TAGS = set(
    "audio button canvas iframe noscript object script select style svg template textarea title "
    "video".split()
)
_HIDDEN_STYLE = re.compile(
    r"display\s*:\s*none|(?<!-)visibility\s*:\s*hidden", re.IGNORECASE
)

# Scripts without spaces. A word has about two characters in kana and Han, and about four in Thai,
# Lao, Tibetan, Myanmar and Khmer.
_EAST_ASIAN = r"぀-ヿ㐀-鿿豈-﫿\U00020000-\U0003ffff"
_SOUTH_EAST_ASIAN = r"฀-႟ក-៿"
_UNSPACED_WORD = re.compile(rf"[{_EAST_ASIAN}]\S?|[{_SOUTH_EAST_ASIAN}]\S{{0,3}}")

# See `html_layout` for `mark` and `place`. The last two fields describe the marked element.
BLOCK = pa.struct(
    {
        "text": pa.string(),
        "n_words": pa.int32(),
        "link_density": pa.float64(),
        "is_title": pa.bool_(),
        "is_heading": pa.bool_(),
        "is_paragraph": pa.bool_(),
        "mark": pa.int32(),
        "place": pa.int32(),
        "marked_n_words": pa.int32(),
        "marked_link_density": pa.float64(),
    }
)


@arrow_udf(from_arrow_type(pa.list_(BLOCK)))
def extract_text_blocks(pages: pa.Array) -> pa.Array:
    """Extract the `BLOCK`s from each page's HTML in document order. Null gives an empty list."""
    decoded = (
        (page.as_py() or b"").decode(errors="replace")
        for page in pages.cast(pa.binary())
    )
    return pa.array([split_page(page) for page in decoded], pa.list_(BLOCK))


def split_page(html: str) -> list[dict[str, Any]]:
    """Split a page into blocks, decoding character references and collapsing whitespace."""
    reader = _BlockReader()
    reader.read(html)
    resolve_layout(reader.elements)
    return [
        {
            "text": text,
            "n_words": n_words,
            "link_density": n_link_words / n_words,
            "is_title": element.tag == "h1",
            "is_heading": element.tag in HEADINGS,
            "is_paragraph": element.tag == "p",
            "mark": element.mark,
            "place": element.place,
            "marked_n_words": marked_counts["words"],
            "marked_link_density": marked_counts["link_words"]
            / max(marked_counts["words"], 1),
        }
        for text, n_words, n_link_words, element in reader.blocks
        for marked_counts in [element.marked.holds if element.marked else Counter()]
    ]


def _count_words(text: str) -> int:
    """Count whitespace-delimited words, using an estimate for scripts written without spaces."""
    remaining_text, n_unspaced = (
        (text, 0) if text.isascii() else _UNSPACED_WORD.subn(" ", text)
    )
    return n_unspaced + len(remaining_text.split())


class _OpenTag(NamedTuple):
    """An open tag, its nearest block-level element (self or ancestor), and its content flags."""

    name: str
    element: Element
    is_link: bool = False
    is_hidden: bool = False
    is_unread: bool = False


class _BlockReader:
    """Collects blocks in one pass, closing unclosed elements much as a browser does."""

    def __init__(self) -> None:
        self.elements = [Element("body", None)]
        self.blocks: list[tuple[str, int, int, Element]] = []
        self._open = [_OpenTag("", self.elements[0])]
        self._depths: dict[str, list[int]] = defaultdict(list)
        self._text: list[str] = []
        self._link_text: list[str] = []

    def read(self, html: str) -> None:
        for kind, tag, content in tokenize_html(html):
            if kind == START:
                self._start_tag(tag, parse_attributes(content))
            elif kind == END:
                self._end_tag(tag)
            else:
                self._add_text(content)
        self._end_block()

    def _start_tag(self, tag: str, attributes: dict[str, str]) -> None:
        parent_tag = self._open[-1].element.tag
        is_block = (
            tag in _BLOCKS
            or parent_tag in _CONTAINERS
            and is_inline_boilerplate(tag, attributes)
        )
        if is_block and not self._open[-1].is_unread:
            self._end_block()
            if (
                parent_tag == "p"
                or parent_tag == tag != "blockquote"
                and tag in _PARAGRAPHS
            ):
                self._end_tag(parent_tag)
        if tag == "br":
            self._add_text(" ")
        if tag in _VOID:
            return
        _, element, is_link, is_hidden, is_skipped = self._open[-1]
        is_link |= tag == "a" and "href" in attributes
        if "hidden" in attributes or _HIDDEN_STYLE.search(attributes.get("style", "")):
            is_hidden = True
        if is_block and not is_skipped:
            element = Element.of_tag(tag, attributes, element)
            if not is_hidden:
                self.elements.append(element)
        self._depths[tag].append(len(self._open))
        self._open.append(
            _OpenTag(
                tag, element, is_link, is_hidden, is_skipped or tag in _SKIPPED_TAGS
            )
        )

    def _end_tag(self, tag: str) -> None:
        if not self._depths[tag]:
            return
        depth = self._depths[tag][-1]
        parent_element = self._open[depth - 1].element
        matching_tag = self._open[depth]
        if parent_element is not self._open[-1].element:
            if matching_tag.element is parent_element and not matching_tag.is_hidden:
                return
            self._end_block()
        while len(self._open) > depth:
            self._depths[self._open.pop().name].pop()

    def _add_text(self, text: str) -> None:
        current_tag = self._open[-1]
        if not (current_tag.is_hidden or current_tag.is_unread):
            self._text.append(text)
            self._link_text.append(text if current_tag.is_link else " ")

    def _end_block(self) -> None:
        if text := " ".join("".join(self._text).split()):
            element = self._open[-1].element
            n_words = _count_words(text)
            n_link_words = min(n_words, _count_words("".join(self._link_text)))
            element.holds.update(words=n_words, link_words=n_link_words)
            self.blocks.append((text, n_words, n_link_words, element))
        self._text, self._link_text = [], []
