"""Synthetic web pages and their main text, used to train the default block classifier.

The classifier only uses structural features, so the text is filler. Pages are assembled from common
components. Half of them have uninformative markup. The rest use semantic tags, descriptive `div`
classes, or misleading classes, so the classifier has to learn how reliable markup is.
"""

import random
from collections.abc import Callable, Iterator

_ANONYMOUS, _SEMANTIC, _NAMED, _MISLEADING = range(4)
_STYLES = [_ANONYMOUS, _SEMANTIC, _ANONYMOUS, _NAMED, _ANONYMOUS, _MISLEADING]


def generate_example_pages(
    n_pages: int = 2400, seed: int = 0
) -> Iterator[tuple[str, str]]:
    """Yield (HTML, main text) pairs. The output is deterministic for the given arguments."""
    rng = random.Random(seed)
    for page_index in range(n_pages):
        page = _Page(rng, _STYLES[page_index % len(_STYLES)])
        yield page.html(), "\n\n".join(page.main_blocks)


class _Page:
    def __init__(self, rng: random.Random, style: int) -> None:
        self._chance, self._style = rng, style
        self._clutter = rng.choice([0, 0.3, 0.6, 0.9])
        self.main_blocks: list[str] = []

    def html(self) -> str:
        top = self._some(
            self._notice, self._masthead, self._menu, self._advert, self._link_row
        )
        content = (
            self._article() if self._style == _ANONYMOUS or self._maybe(0.9) else ""
        )
        content += self._some(self._advert, self._related, self._comments)
        if self._maybe(0.3):
            content = self._part("main", "content", content)
        content += self._some(self._sidebar)
        if self._style == _MISLEADING and self._maybe(0.4):
            content = f'<div class="sidebar-right">{content}</div>'
        return f"<html><body>{top}{content}{self._some(self._form, self._footer)}</body></html>"

    def _article(self) -> str:
        heading_tag = self._chance.choice(["h1", "h1", "h1", "h2", ""])
        headline = heading_tag and f"<{heading_tag}>{self._main(1, 12)}</{heading_tag}>"
        paragraph_tag = "div" if self._maybe(0.2) else "p"
        sections = [
            self._section(paragraph_tag)
            for _ in range(self._chance.choice([1, 1, 2, 3]))
        ]
        if self._style == _MISLEADING:
            class_names = self._chance.choices(
                ["results", "on-search"], k=len(sections)
            )
            sections = map('<div class="{}">{}</div>'.format, class_names, sections)
        elif self._maybe(0.4):
            tag = self._chance.choice(["div", "section"])
            sections = [f"<{tag}>{section}</{tag}>" for section in sections]
        body = "".join(sections)
        layout = self._chance.random()
        if self._style != _ANONYMOUS and self._maybe(0.4):
            body += self._some(self._menu, self._related, self._footer, self._comments)
        if layout < 0.15:
            return headline + self._part("article", "post", body)
        if layout < 0.45:
            return headline + body
        return self._part("article", "post", headline + body)

    def _section(self, tag: str) -> str:
        def build_paragraph(min_words: int, max_words: int) -> str:
            return f"<{tag}>{self._main(min_words, max_words)}</{tag}>"

        builder_weights = {
            lambda: build_paragraph(15, 120): 12,
            lambda: build_paragraph(1, 14): 4,
            lambda: f"<h3>{self._main(1, 8)}</h3>{build_paragraph(8, 80)}": 2,
            lambda: f"<ul><li>{self._main(1, 12)}<li>{self._main(1, 12)}</ul>": 1,
            lambda: f"<blockquote>{self._main(4, 40)}</blockquote>": 1,
            lambda: f"<table><tr><td>{self._main(1, 4)}<td>{self._main(1, 4)}</table>": 1,
            lambda: f'<h3><a href="#">{self._main(1, 8)}</a></h3>{build_paragraph(8, 80)}': 1,
            lambda: f'<p><a href="/">{self._main(1, 12)}</a></p>': 0.5,
            lambda: f"<{tag}>{self._with_link()}</{tag}>": 4,
            lambda: f"<ul><li>{self._with_link()}<li>{self._main(1, 12)}</ul>": 1,
            self._advert: 1,
            self._link_row: 1,
        }
        heading = f"<h2>{self._main(1, 8)}</h2>" if self._maybe(0.4) else ""
        intro = heading + build_paragraph(
            *self._chance.choice([(1, 20), (15, 40), (20, 90)])
        )
        n_extra = self._chance.choice([0, 0, 1, 2, 4, 7])
        builders = self._chance.choices(
            list(builder_weights), builder_weights.values(), k=n_extra
        )
        return intro + "".join(builder() for builder in builders)

    def _with_link(self) -> str:
        parts = (
            self._words(1, self._chance.choice([3, 60])),
            self._words(1, 6),
            self._words(1, 9),
        )
        self.main_blocks.append(" ".join(parts))
        return '{} <a href="/">{}</a> {}'.format(*parts)

    def _notice(self) -> str:
        text = f"{self._words(8, 25)} {self._link()}"
        return self._part("dialog", "cookie-notice", self._line(text))

    def _masthead(self) -> str:
        tag = self._chance.choice(["h1", "h2", "div", "div"])
        site_name = self._chance.choice([self._link(), self._words(1, 4)])
        return self._part(
            "header", "masthead", f"<{tag}>{site_name}</{tag}>{self._words(2, 12)}"
        )

    def _menu(self) -> str:
        return self._part("nav", "menu", self._link_list(2))

    def _advert(self) -> str:
        is_linked = self._style == _ANONYMOUS or self._maybe(0.3)
        max_words = 12 if self._style == _MISLEADING else 60
        return self._part(
            "aside", "ad", self._link(12) if is_linked else self._words(1, max_words)
        )

    def _link_row(self) -> str:
        return f"<div>{self._some(self._label)} {self._link()} {self._link()} {self._link()}</div>"

    def _related(self) -> str:
        return self._part(
            "aside", "related", f"<h3>{self._label()}</h3>{self._link_list(10)}"
        )

    def _comments(self) -> str:
        comments = "".join(
            f"<div><div>{self._link()} {self._label()}</div>{self._chatter()}</div>"
            for _ in range(self._chance.randint(1, 4))
        )
        return self._part("div", "comments", f"<h3>{self._label()}</h3>{comments}")

    def _sidebar(self) -> str:
        teaser = f"<h3>{self._link(8)}</h3>"
        links = self._link_list(5)
        content = (
            self._some(lambda: teaser) + self._chatter() + self._some(lambda: links)
        )
        return self._part("aside", "sidebar", content)

    def _chatter(self) -> str:
        """Generate boilerplate text, which is article-length only if the markup identifies it."""
        if self._style in (_SEMANTIC, _NAMED):
            lines = (
                self._line(self._words(3, 150))
                for _ in range(self._chance.randint(1, 3))
            )
            return "".join(lines)
        return self._line(self._words(3, 40))

    def _form(self) -> str:
        return f"<form><p>{self._words(3, 25)}</p><input><button>{self._label()}</button></form>"

    def _footer(self) -> str:
        text = f"{self._words(1, 16)} {self._some(self._link)}"
        return self._part("footer", "footer", self._line(text))

    def _part(self, tag: str, class_name: str, content: str) -> str:
        if self._style == _SEMANTIC and tag != "div":
            return f"<{tag}>{content}</{tag}>"
        if self._style == _MISLEADING and class_name != "post":
            class_name = f"theme-{class_name}"
        return f'<div class="{"" if self._style == _ANONYMOUS else class_name}">{content}</div>'

    def _some(self, *builders: Callable[[], str]) -> str:
        return "".join(builder() for builder in builders if self._maybe(self._clutter))

    def _maybe(self, probability: float) -> bool:
        return self._chance.random() < probability

    def _line(self, content: str) -> str:
        return self._chance.choice(["<p>{}</p>", "<div>{}</div>"]).format(content)

    def _link_list(self, max_words: int) -> str:
        items = (
            f"<li>{self._link(max_words)}</li>"
            for _ in range(self._chance.randint(2, 6))
        )
        return f"<ul>{''.join(items)}</ul>"

    def _link(self, max_words: int = 3) -> str:
        return f'<a href="/">{self._words(1, max_words)}</a>'

    def _label(self) -> str:
        return self._words(1, 3)

    def _main(self, min_words: int, max_words: int) -> str:
        self.main_blocks.append(self._words(min_words, max_words))
        return self.main_blocks[-1]

    def _words(self, min_words: int, max_words: int) -> str:
        unique_token = f"w{self._chance.getrandbits(40)}"
        return unique_token + " word" * (self._chance.randint(min_words, max_words) - 1)
