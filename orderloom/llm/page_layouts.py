"""Synthetic training pages for the block labeller, built from corpus words in random layouts.

Real pages can only be labelled when their markup identifies the article. Synthetic pages also
include menus, notices, adverts and comments without semantic markup, so the model learns to
recognise them by their text and position.
"""

import html
import random
import string
from collections.abc import Callable, Sequence

# Unicode private-use character that prefixes each block of main text.
MAIN_MARK = chr(0xE000)

_NOTICES = (
    "We use cookies to improve your experience. By continuing you accept our privacy policy.",
    "This site uses cookies. Accept all or manage your settings.",
    "Subscribe to our newsletter and get the latest news in your inbox.",
    "Sign in or create an account to continue.",
)
_FOOTER_TEXTS = (
    "All rights reserved.",
    "© Copyright",
    "Terms of use",
    "Privacy policy",
    "Contact",
)
_PROMPTS = (
    "Advertisement",
    "Sponsored",
    "Related articles",
    "Share this",
    "Read more",
    "Buy now",
)
# Semantic tags and CSS class names that can identify each page section.
_SECTION_MARKUP = {
    "header": (["header"], ["header", "site-header", "masthead", "topbar"]),
    "menu": (["nav"], ["nav", "menu", "navbar", "breadcrumbs", "pagination"]),
    "notice": (["dialog"], ["cookie-notice", "consent", "alert", "popup"]),
    "advert": (["aside"], ["ad", "advert", "sponsored", "promo"]),
    "sidebar": (["aside"], ["sidebar", "widget", "related", "share"]),
    "comments": ([], ["comments", "comment-list", "discussion"]),
    "footer": (["footer"], ["footer", "site-footer", "legal"]),
    "article": (
        ["article", "main"],
        ["post", "entry-content", "story", "content", "main"],
    ),
    "wrapper": (["main"], ["content", "main", "page", "container"]),
}

_HtmlFactory = Callable[[], str]


class PageComposer:
    """Generates HTML pages from a list of words. Output is deterministic for a given seed."""

    def __init__(self, words: Sequence[str], seed: int = 0):
        self._words = words or " ".join(_NOTICES).split()
        self._random = random.Random(seed)
        self._candour = 1.0

    def page(self) -> str:
        """Generate a page whose main text blocks are prefixed with ``MAIN_MARK``."""
        self._candour = self._random.choice([0.0, 0.0, 0.6, 1.0, 1.0])
        maybe = self._maybe
        top = (
            maybe(0.9, self._header),
            maybe(0.3, self._notice),
            maybe(0.4, self._advert),
        )
        middle = maybe(0.3, self._menu) + self._article() + maybe(0.3, self._sidebar)
        middle += maybe(0.5, self._comments) + maybe(0.2, self._form)
        columns = self._shuffled(self._wrapped(middle), maybe(0.6, self._sidebar))
        bottom = (
            maybe(0.2, self._advert)
            + maybe(0.9, self._footer)
            + maybe(0.2, self._notice)
        )
        page = self._shuffled(*top) + self._wrapped(columns) + bottom
        return page if self._random.random() < 0.92 else self._bare_text()

    def _text(self, min_words: int, max_words: int) -> str:
        num_words = round(min_words * (max_words / min_words) ** self._random.random())
        start = self._random.randrange(len(self._words))
        words = (
            self._words[(start + offset) % len(self._words)]
            for offset in range(num_words)
        )
        return html.escape(" ".join(words))

    def _maybe(self, probability: float, factory: _HtmlFactory) -> str:
        return factory() if self._random.random() < probability else ""

    def _several(self, min_count: int, max_count: int, factory: _HtmlFactory) -> str:
        return "".join(
            factory() for _ in range(self._random.randint(min_count, max_count))
        )

    def _shuffled(self, *sections: str) -> str:
        return "".join(self._random.sample(sections, len(sections)))

    def _tagged(self, tags: str, inner_html: str) -> str:
        tag = self._random.choice(tags.split())
        return f"<{tag}>{inner_html}</{tag}>"

    def _part(self, kind: str | None, inner_html: str) -> str:
        """Wrap a section in semantic markup with probability ``_candour``, else generic markup."""
        tags, class_names = _SECTION_MARKUP.get(kind, ([], []))
        if not class_names or self._random.random() >= self._candour:
            class_names = [
                "".join(self._random.choices(string.ascii_lowercase, k=6)),
                "",
            ]
        elif tags and self._random.random() < 0.5:
            return self._tagged(" ".join(tags), inner_html)
        tag = self._random.choice(["div", "div", "div", "section", "td"])
        element = (
            f'<{tag} class="{self._random.choice(class_names)}">{inner_html}</{tag}>'
        )
        return f"<table><tr>{element}</tr></table>" if tag == "td" else element

    def _wrapped(self, inner_html: str) -> str:
        return (
            self._part("wrapper", inner_html)
            if self._random.random() < 0.4
            else inner_html
        )

    def _link(self, max_words: int = 3) -> str:
        return f'<a href="#">{self._text(1, max_words)}</a>'

    def _links(self, max_words: int = 3) -> str:
        if self._random.random() < 0.3:
            sep = self._random.choice([" ", " | ", " › ", "<br>"])
            return self._tagged(
                "div p", self._several(2, 8, lambda: self._link(max_words) + sep)
            )
        return self._tagged(
            "ul", self._several(2, 8, lambda: f"<li>{self._link(max_words)}</li>")
        )

    def _stock(self, phrases: Sequence[str], max_words: int) -> str:
        """Return either a boilerplate phrase or text sampled from the corpus."""
        corpus_text = self._text(1 + max_words // 8, max_words)
        return self._random.choice(
            [corpus_text, corpus_text, self._random.choice(phrases)]
        )

    def _header(self) -> str:
        brand = self._tagged(
            "div h1 p", self._random.choice([self._link(), self._text(1, 8), ""])
        )
        if self._random.random() < 0.3:
            return self._part("header", self._text(1, 8)) + self._menu()
        return self._part("header", brand + self._links())

    def _menu(self) -> str:
        return self._part("menu", self._links())

    def _notice(self) -> str:
        button = self._maybe(0.5, lambda: self._tagged("button a", self._text(1, 2)))
        return self._part(
            "notice", self._tagged("p span", self._stock(_NOTICES, 35)) + button
        )

    def _advert(self) -> str:
        return self._part(
            "advert", self._tagged("p span span a", self._stock(_PROMPTS, 25))
        )

    def _form(self) -> str:
        prompt = self._tagged("p h3 label", self._stock(_NOTICES, 20))
        return f"<form>{prompt}<input><button>{self._text(1, 2)}</button></form>"

    def _sidebar(self) -> str:
        def build_teaser() -> str:
            title = self._tagged("h3 h4 p", self._link(9))
            return self._part(None, f"{title}<p>{self._text(6, 40)}</p>")

        def build_widget() -> str:
            title = self._maybe(
                0.7, lambda: self._tagged("h2 h3 h4", self._stock(_PROMPTS, 4))
            )
            blurb = f"<p>{self._text(6, 50)}</p>"
            return title + self._random.choice(
                [self._links(9), self._several(1, 3, build_teaser), blurb]
            )

        return self._part("sidebar", self._several(1, 2, build_widget))

    def _comments(self) -> str:
        author_tag = self._random.choice(["b", "div", "h4", "a", "p"])
        reply = self._maybe(0.4, lambda: '<a href="#">Reply</a>')

        def build_comment() -> str:
            body = self._several(1, 2, lambda: f"<p>{self._text(3, 80)}</p>")
            return self._part(
                None, self._tagged(author_tag, self._text(1, 4)) + body + reply
            )

        title = self._maybe(
            0.7, lambda: self._tagged("h2 h3", self._stock(["Comments"], 3))
        )
        return self._part("comments", title + self._several(1, 6, build_comment))

    def _footer(self) -> str:
        legal_text = self._tagged("p span div", self._stock(_FOOTER_TEXTS, 30))
        return self._part(
            "footer", self._shuffled(legal_text, self._maybe(0.5, self._links))
        )

    def _main(self, tags: str, min_words: int, max_words: int) -> str:
        link = self._maybe(0.15, lambda: f" {self._link(6)} {self._text(1, 20)}")
        return self._tagged(tags, MAIN_MARK + self._text(min_words, max_words) + link)

    def _bare_text(self) -> str:
        first_block = self._main("span p div", 1, 140)
        return first_block + self._several(0, 3, lambda: self._main("p", 1, 99))

    def _article(self) -> str:
        tag = self._random.choice(["p"] * 6 + ["div"])
        build_block = self._main
        wrapper_tag = self._random.choice([""] * 12 + ["div", "section"])

        def build_paragraph() -> str:
            text = build_block(tag, self._random.choice([2, 8, 20]), 140)
            return self._tagged(wrapper_tag, text) if wrapper_tag else text

        def build_paragraphs() -> str:
            return self._several(1, 4, build_paragraph)

        def build_row() -> str:
            return self._tagged(
                "tr", self._several(2, 3, lambda: build_block("td", 1, 6))
            )

        def build_passage() -> str:
            return build_paragraphs() + self._maybe(
                0.6, self._random.choice(extra_factories)
            )

        extra_factories = [
            lambda: build_block("h2 h3", 1, 8),
            lambda: build_block(tag, 1, 8),
            lambda: build_block("blockquote pre figcaption", 4, 50),
            lambda: self._tagged("section div blockquote", build_paragraphs()),
            lambda: self._tagged(
                "ul ol", self._several(2, 5, lambda: build_block("li", 2, 25))
            ),
            lambda: self._tagged("table", self._several(1, 3, build_row)),
            lambda: self._tagged(tag, MAIN_MARK + self._random.choice(_FOOTER_TEXTS)),
            lambda: self._maybe(self._candour == 1, self._advert),
            lambda: self._part("sidebar", self._links(9)),
            self._form,
        ]
        headline = self._maybe(0.85, lambda: build_block("h1 h1 h1 h2", 2, 14))
        comments = self._maybe(0.25 * (self._candour == 1), self._comments)
        body = self._wrapped(self._several(1, 4, build_passage))
        article = headline + body + comments
        return (
            self._part("article", article) if self._random.random() < 0.9 else article
        )
