"""Derive markup features for each element of a page. The classifier makes the final decision.

There are two features. `mark` is how strongly an element's tag or names indicate boilerplate.
`place` is its position relative to the article root (`STORY` in the constants), the element that
contains the headline and most of the text.
"""

import re
from collections import Counter
from dataclasses import dataclass, field
from functools import lru_cache
from itertools import product

# Boilerplate signal: none; a keyword among other words; a name of only keywords, or a landmark.
UNMARKED, HINTED, NAMED = range(3)
OUTSIDE_STORY, NO_STORY, IN_STORY, IN_ARTICLE = range(-1, 3)

HEADINGS = ("h1", "h2", "h3", "h4", "h5", "h6")

# Tags and ARIA roles that indicate boilerplate.
_LANDMARKS = {"aside", "dialog", "footer", "form", "header", "menu", "nav"}
_ROLES = set(
    "alertdialog banner complementary contentinfo dialog navigation search".split()
)
# Class and id keywords by category: reader comments, adverts, other boilerplate, ambiguous (either
# boilerplate or a topic), articles, and layout only.
_COMMENT_WORDS = set("comment comments disqus replies reply respond".split())
_ADVERT_WORDS = set("ad ads adsbygoogle advert advertisement adverts sponsored".split())
_BOILERPLATE_WORDS = _COMMENT_WORDS | _ADVERT_WORDS
_BOILERPLATE_WORDS |= set(
    "banner breadcrumb breadcrumbs consent cookie cookies copyright foot footer gdpr header login "
    "masthead menu modal nav navigation newsletter notice pager pagination popup promo related "
    "search share sharing side sidebar signup social sponsor subscribe toolbar topbar "
    "widget".split()
)
_AMBIGUOUS_WORDS = {"alert", "discussion", "feedback", "responses"}
_ARTICLE_WORDS = {"article", "entry", "post", "story"}
_LAYOUT_WORDS = _ARTICLE_WORDS | set(
    "area articles bar block body bottom box buttons col column container content form global "
    "inline inner item left links list main outer page panel posts primary reader right row "
    "secondary section site slot stories text thread top unit user wrap wrapper".split()
)
_HINTS = frozenset(_BOILERPLATE_WORDS | _AMBIGUOUS_WORDS)
_COMPOUNDS = {
    "".join(pair): pair
    for boilerplate_word, layout_word in product(_BOILERPLATE_WORDS, _LAYOUT_WORDS)
    for pair in ((boilerplate_word, layout_word), (layout_word, boilerplate_word))
}


@dataclass(slots=True, eq=False)
class Element:
    """A block-level element.

    `holds` counts its `words` and `link_words`; after `resolve_layout` it has subtree totals.
    `hints` are the hint keywords in its names, and `marked` is the element its `mark` came from.
    """

    tag: str
    parent: "Element | None" = field(default=None, repr=False)
    classes: str = ""
    hints: frozenset[str] = frozenset()
    mark: int = UNMARKED
    is_article: bool = False
    is_comment: bool = False
    in_content: bool = False
    has_id: bool = False
    place: int = NO_STORY
    marked: "Element | None" = field(default=None, repr=False)
    holds: Counter = field(default_factory=Counter)

    @classmethod
    def of_tag(
        cls, tag: str, attributes: dict[str, str], parent: "Element"
    ) -> "Element":
        """Create an element with an initial `mark` derived from its own tag and names."""
        classes, id_, role = (
            attributes.get(name, "") for name in ("class", "id", "role")
        )
        names, ids = (list(map(_words, text.split())) for text in (classes, id_))
        is_article = "article" in (tag, role) or any(
            words & _ARTICLE_WORDS and words <= _LAYOUT_WORDS for words in names + ids
        )
        in_content = parent.in_content or is_article or "main" in (tag, role)
        names += _extract_extra_names(tag, attributes)
        name_words = set().union(*names)
        is_section_or_title = (
            "section" in name_words or tag in HEADINGS and "site" not in name_words
        )
        if in_content or is_section_or_title or name_words & _ARTICLE_WORDS:
            # An article or section header contains the headline, so it is not boilerplate.
            names, ids = (
                [words - {"header"} for words in word_sets]
                for word_sets in (names, ids)
            )
        is_comment = any(
            words & _COMMENT_WORDS and _classify_name_words(words) == NAMED
            for words in names + ids
        )

        # Discount heading ids, section ids and article classes, which are derived from the topic.
        id_penalty = (
            NAMED if tag in HEADINGS else HINTED if tag == "section" else UNMARKED
        )
        mark = max(
            [
                UNMARKED,
                *map(_classify_name_words, names),
                *(_classify_name_words(words) - id_penalty for words in ids),
            ]
        )
        is_headline = tag == "header" and (in_content or parent.tag == "section")
        is_attribution = tag == "footer" and parent.tag == "blockquote"
        is_landmark = tag in _LANDMARKS and not (is_headline or is_attribution)
        if is_landmark or is_comment or role in _ROLES:
            mark = NAMED
        elif is_article and mark == HINTED or tag in ("body", "main"):
            mark = UNMARKED
        is_article &= mark == UNMARKED and tag in ("article", "div", "main", "section")
        hints = _HINTS & set().union(*names, *ids)
        in_content = in_content and tag != "body"
        return cls(
            tag,
            parent,
            classes,
            hints,
            mark,
            is_article,
            is_comment,
            in_content,
            bool(id_),
        )

    @property
    def plain_words(self) -> int:
        return self.holds["words"] - self.holds["link_words"]


def is_inline_boilerplate(tag: str, attributes: dict[str, str]) -> bool:
    """Return whether the names of a non-block element identify it as boilerplate."""
    names = [
        *map(_words, attributes.get("class", "").split()),
        *_extract_extra_names(tag, attributes),
    ]
    boilerplate_names = [
        words for words in names if _classify_name_words(words) == NAMED
    ]
    if "-" in tag:
        return bool(boilerplate_names)
    # Non-advert names on an inline tag may belong to content, e.g. `comment` in highlighted code.
    return tag in ("a", "ins", "span") and any(
        words & _ADVERT_WORDS for words in boilerplate_names
    )


def resolve_layout(elements: list[Element]) -> None:
    """Set the final `mark` and `place` of a page's elements. Parents must precede children."""
    page = elements[0]
    for element in reversed(elements[1:]):
        element.holds["articles"] += element.is_article and element.holds["words"] > 0
        if element.tag in HEADINGS:
            element.holds["h1" if element.tag == "h1" else "subheadings"] += 1
        element.parent.holds.update(element.holds)

    outer_articles = {page: None}
    n_paragraphs = Counter()
    ignored_hints = _find_uninformative_hints(elements)
    for element in elements[1:]:
        parent = element.parent
        outer = outer_articles[element.parent]
        is_uninformative = element.mark == HINTED and element.hints <= ignored_hints
        if is_uninformative or element.mark and _is_wrapper(element, page):
            element.mark = UNMARKED
        # In HTML semantics, a nested article after the outer article's text is a comment on it.
        if (
            element.tag == "article"
            and outer
            and n_paragraphs[outer]
            and not element.holds["h1"]
        ):
            element.mark = NAMED
        outer_articles[element] = outer or (
            element if element.tag == "article" else None
        )
        n_paragraphs[outer] += element.tag == "p"
        element.marked = (
            element if element.mark >= max(parent.mark, HINTED) else parent.marked
        )
        element.mark = max(element.mark, parent.mark)

    article_root = _find_article_root(elements)
    if article_root.holds["words"] < page.holds["words"]:
        page.place, article_root.place = OUTSIDE_STORY, IN_STORY
    for element in elements[1:]:
        if element is not article_root:
            element.place = element.parent.place
        if element.is_article and element.place != OUTSIDE_STORY:
            element.place = IN_ARTICLE


@lru_cache(1 << 12)
def _words(name: str) -> frozenset[str]:
    words = map(str.lower, re.findall("[A-Z]?[a-z]+|[A-Z]+", name))
    return frozenset(part for word in words for part in _COMPOUNDS.get(word, [word]))


def _extract_extra_names(tag: str, attributes: dict[str, str]) -> list[frozenset[str]]:
    """Tokenize a custom tag, `aria-label` and `itemprop`, keeping unambiguous boilerplate names."""
    names = [
        tag if "-" in tag else None,
        attributes.get("aria-label"),
        attributes.get("itemprop"),
    ]
    return [
        words
        for words in map(_words, filter(None, names))
        if _classify_name_words(words) == NAMED
    ]


def _classify_name_words(words: frozenset[str]) -> int:
    non_layout_words = words - _LAYOUT_WORDS
    if non_layout_words and non_layout_words <= _BOILERPLATE_WORDS:
        return NAMED
    return HINTED if non_layout_words & _HINTS else UNMARKED


def _find_uninformative_hints(elements: list[Element]) -> set[str]:
    """Find hints that cover nearly all text and so carry no signal, e.g. page builder classes."""
    active_hints = {None: frozenset()}
    n_words = Counter()
    for element in elements:
        new_hints = (
            element.hints - active_hints[element.parent]
            if element.mark == HINTED
            else frozenset()
        )
        active_hints[element] = active_hints[element.parent] | new_hints
        for hint in new_hints - _COMMENT_WORDS - _AMBIGUOUS_WORDS:
            n_words[hint] += element.plain_words
    return {
        hint for hint, count in n_words.items() if count > 0.8 * elements[0].plain_words
    }


def _is_wrapper(element: Element, page: Element) -> bool:
    """Return whether a marked element wraps the main text, making its mark a false positive."""
    counts = element.holds
    text_fraction = element.plain_words / max(page.plain_words, 1)
    if element.is_comment or element.tag in _LANDMARKS - {"form"}:
        return text_fraction > 0.5 and counts["h1"] > 0 and counts["articles"] > 0
    if counts["articles"]:
        has_all = all(counts[key] == page.holds[key] for key in ("articles", "h1"))
        return text_fraction > 0.5 or has_all
    is_dominant = (
        text_fraction > 0.8 and counts["subheadings"] > 0 and not page.holds["articles"]
    )
    return is_dominant or text_fraction > 0.5 and counts["h1"] > 0


def _find_article_root(elements: list[Element]) -> Element:
    """Find the smallest element containing the headline and most body text, or else the page."""
    page = elements[0]
    n_words = {node: node.plain_words if node.mark < NAMED else 0 for node in elements}
    levels = dict.fromkeys(elements, "none")
    n_excluded = Counter()
    largest_child = {}
    for element in reversed(elements[1:]):
        parent = element.parent
        if element.tag in HEADINGS and element.mark < NAMED and element.holds["words"]:
            levels[element], n_words[element] = element.tag, 0
        n_words[element] = max(0, n_words[element] - n_excluded[element])
        n_excluded[parent] += element.plain_words - n_words[element]
        levels[parent] = min(levels[parent], levels[element])
        largest_child[parent] = max(
            element, largest_child.get(parent, element), key=n_words.get
        )

    titled_articles = [
        node for node in elements if node.tag == "article" and levels[node] == "h1"
    ]
    candidate = page
    total_words = n_words[page] - n_excluded[page]
    if any(map(n_words.get, titled_articles)):
        candidate = max(titled_articles, key=n_words.get)
    else:
        while (
            candidate in largest_child
            and 2 * n_words[largest_child[candidate]] > total_words
        ):
            candidate = largest_child[candidate]

    ancestors = [candidate]
    while ancestors[-1].parent:
        ancestors.append(ancestors[-1].parent)
    articles = [node for node in ancestors if node.is_article]
    with_heading = [
        node for node in ancestors if levels[node] == levels[page] != "none"
    ]
    if levels[page] != "h1":
        # An unwrapped heading of the same level above a section also applies to that section.
        heading_parents = {
            node.parent for node in elements if node.tag == levels[node] == levels[page]
        }
        with_heading = [
            node for node in reversed(with_heading) if node in heading_parents
        ] or with_heading
    root = articles[-1] if articles else with_heading[0] if with_heading else page
    if not articles:
        root = next(
            (node for node in ancestors[ancestors.index(root) :] if node.tag == "main"),
            root,
        )
    siblings = (
        node for node in elements if node.parent is root.parent and node is not root
    )
    has_headline = levels[root] == "h1"
    spans_siblings = any(
        n_words[node] and _is_article_part(root, node, has_headline)
        for node in siblings
    )
    return root.parent if spans_siblings else root


def _is_article_part(root: Element, sibling: Element, has_headline: bool) -> bool:
    """Return whether `sibling` is the article's header or similar enough to be a continuation."""
    if (
        not has_headline
        and sibling.holds["h1"]
        and "header" in f"{sibling.tag} {sibling.classes}"
    ):
        return sibling.mark == UNMARKED
    if root.is_article and sibling.is_article:
        return not (has_headline and root.tag == sibling.tag == "article")
    is_anonymous = not (has_headline or root.is_article or root.has_id)
    has_same_markup = (root.tag, root.classes) == (sibling.tag, sibling.classes)
    return has_same_markup and (
        root.tag == "section" or root.classes != "" or is_anonymous
    )
