"""Parse an HTML page into a sequence of visible text blocks, each with its tag path."""

import html
import re
from collections import Counter
from typing import NamedTuple

# Content cues inferred from an element's tag, role, id or class. FURNITURE marks boilerplate.
FURNITURE = "furniture"
MAIN = "main"
ARTICLE = "article"

_TAG_CUES = {
    "article": ARTICLE,
    "main": MAIN,
    **dict.fromkeys(
        "aside button dialog footer form header label menu nav".split(), FURNITURE
    ),
}
_NAME_CUES = {
    FURNITURE: frozenset(
        """ad ads adsbygoogle advert advertisement advertising adverts alert aside banner breadcrumb
        breadcrumbs byline comment commentlist comments complementary consent contentinfo cookie
        cookies copyright crumbs dialog discussion disqus foot footer gdpr header legal login
        masthead menu meta modal nav navbar navigation newsletter notice pager pagination popup
        promo rail recommended related replies reply search share sharing side sidebar signup
        social sponsor sponsored subscribe tags toolbar topbar trending widget widgets""".split()
    ),
    ARTICLE: frozenset("article articlebody entry post story".split()),
    MAIN: frozenset("content main primary".split()),
}
_BLOCK_TAGS = frozenset(
    """address article aside blockquote button caption center dd details dialog div dl dt fieldset
    figcaption figure footer form h1 h2 h3 h4 h5 h6 header hgroup hr label legend li main menu nav
    ol p pre section summary table tbody td tfoot th thead tr ul""".split()
)
_HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta source track wbr".split()
)
_NON_TEXT_TAGS = frozenset(
    "audio canvas datalist object select svg template video".split()
)
# Open elements that each start tag implicitly closes, in addition to <p>.
_IMPLIED_END_TAGS = {
    "li": {"li"},
    "dd": {"dd", "dt"},
    "dt": {"dd", "dt"},
    "td": {"td", "th"},
    "th": {"td", "th"},
    "tr": {"td", "th", "tr"},
    **dict.fromkeys(_HEADINGS, _HEADINGS),
}
_PATH_LENGTH = 12

_MARKUP = re.compile(
    r"""<(?:
        !--.*?(?:-->|\Z)
      | (script|style|title|textarea|noscript|iframe)(?=[\s/>]).*?(?:</\1(?=[\s/>])[^>]*>?|\Z)
      | (/?)([a-z][^\s/>]*)((?:[^>=]+|=\s*"[^"]*"|=\s*'[^']*'|=)*+)>?
      | [!?/][^>]*>?
    )""",
    re.ASCII | re.DOTALL | re.IGNORECASE | re.VERBOSE,
)
_ATTRIBUTE = re.compile(r"""([^\s=/]+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|(\S*)))?""")
_NAME_PART = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])")
# Class names that describe an element's context or topic rather than the element itself.
_MODIFIER = re.compile(r"(?:has|with|no|tag|category)[-_]")
# Nine digits already exceed the Unicode range, and int() rejects strings with thousands of digits.
_OVERLONG_CHAR_REF = re.compile(r"&#(?=[0-9]{10})0*([0-9]{1,9})[0-9]*")
_HIDDEN_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)


class Element:
    """A block-level element. ``path`` lists its own and its ancestors' names, nearest first.

    ``n_blocks`` and ``prose`` are totals over its subtree. ``box`` is the nearest container with
    multiple blocks, possibly the element itself, and is ``depth`` levels up. The page's *core* is
    the container whose own blocks have the most prose.
    """

    n_blocks = prose = own_prose = depth = 0
    holds_article = is_core = in_core = False

    def __init__(
        self, tag: str, parent: "Element | None", names: list[str], hidden: bool
    ):
        self.tag = tag
        self.parent = parent
        self.cue = _TAG_CUES.get(tag)
        if names and tag != "main":
            name_cue = next(
                (cue for cue, words in _NAME_CUES.items() if words & {*names}), None
            )
            self.cue = name_cue if name_cue == FURNITURE else self.cue or name_cue
        self.is_header = tag == "header" or "header" in names
        self.hidden, self.path, self.inside = hidden, (f"<{tag}", *names), {self.cue}
        if parent:
            self.hidden |= parent.hidden
            self.path = (self.path + parent.path)[:_PATH_LENGTH]
            self.inside |= parent.inside


class Block(NamedTuple):
    """A run of text between block boundaries. ``linked`` counts the characters inside links."""

    text: str
    element: Element
    linked: int

    @property
    def prose(self) -> int:
        """The number of characters outside links, or 0 if the block is inside boilerplate."""
        return (
            0
            if FURNITURE in self.element.inside
            else max(0, len(self.text) - self.linked)
        )


def split_blocks(page: str) -> list[Block]:
    """Return the visible text blocks in document order. Malformed HTML is parsed best-effort.

    Character references are decoded and whitespace is collapsed. A single ``<br>`` counts as
    whitespace, and two in a row end a block.
    """
    parser = _BlockParser()
    parts = _MARKUP.split(page)
    parser.text(parts[0])
    for closing, tag, attributes, text in zip(
        parts[2::5], parts[3::5], parts[4::5], parts[5::5]
    ):
        if closing:
            parser.end(tag.lower())
        elif tag:
            parser.start(tag.lower(), attributes)
        if text:
            parser.text(text)
    parser.flush()
    _drop_false_boilerplate_cues(parser.elements)
    _compute_text_distribution(parser.elements, parser.blocks)
    return parser.blocks


class _BlockParser:
    """Tracks the stack of open elements and buffers the text of the current block."""

    def __init__(self):
        self.elements = [Element("body", None, [], False)]
        self.blocks = []
        self._top = self.elements[0]
        self._open = Counter()
        self._pieces = []
        self._linked = 0
        self._in_link = False
        self._after_break = False

    def text(self, text: str) -> None:
        if not self._top.hidden:
            if "&" in text:
                text = html.unescape(_OVERLONG_CHAR_REF.sub(r"&#\1", text))
            self._pieces.append(text)
            self._linked += len(text.strip()) if self._in_link else 0
            self._after_break = self._after_break and text.isspace()

    def flush(self) -> None:
        if self._pieces:
            if text := " ".join("".join(self._pieces).split()):
                self.blocks.append(Block(text, self._top, self._linked))
            self._pieces, self._linked = [], 0

    def start(self, tag: str, attributes: str) -> None:
        self._in_link |= tag == "a"
        if tag in _BLOCK_TAGS:
            self.flush()
            while self._top.tag == "p" or self._top.tag in _IMPLIED_END_TAGS.get(
                tag, ()
            ):
                self._pop()
            if tag not in _VOID_TAGS:
                self._push(tag, *_parse_attributes(attributes))
        elif tag == "br":
            if self._after_break:
                self.flush()
            self._pieces.append(" ")
            self._after_break = True
        elif self._open[tag] or _is_hidden_inline(tag, attributes):
            self._push(tag, [], True)

    def end(self, tag: str) -> None:
        self._in_link &= tag != "a"
        if tag in _BLOCK_TAGS:
            self.flush()
        if self._open[tag]:
            while self._pop() != tag:
                pass

    def _push(self, tag: str, names: list[str], hidden: bool) -> None:
        self._top = Element(tag, self._top, names, hidden)
        self._open[tag] += 1
        self.elements.append(self._top)

    def _pop(self) -> str:
        tag, self._top = self._top.tag, self._top.parent
        self._open[tag] -= 1
        return tag


def _parse_attributes(attributes: str) -> tuple[list[str], bool]:
    """Return an element's class, id, role and itemprop tokens, and whether it is hidden."""
    names, hidden = [], False
    for name, *values in _ATTRIBUTE.findall(attributes):
        name, value = name.lower(), "".join(values)
        if name in ("class", "id", "role", "itemprop"):
            filtered = " ".join(
                token for token in value.split() if not _MODIFIER.match(token)
            )
            names += [part.lower() for part in _NAME_PART.findall(filtered)]
        hidden |= (
            name == "hidden" or name == "style" and bool(_HIDDEN_STYLE.search(value))
        )
    return names, hidden


def _is_hidden_inline(tag: str, attributes: str) -> bool:
    """Return whether an inline tag opens a hidden or non-text element."""
    if tag in _VOID_TAGS or tag in ("html", "body") or attributes.endswith("/"):
        return False
    maybe_hidden = "hidden" in attributes or "none" in attributes
    return tag in _NON_TEXT_TAGS or maybe_hidden and _parse_attributes(attributes)[1]


def _drop_false_boilerplate_cues(elements: list[Element]) -> None:
    """Clear boilerplate cues that the page structure shows to be false positives.

    This applies to the article's own header and to wrappers around the article, such as a layout
    container named after its sidebar or a form enclosing the whole page.
    """
    headlines = (
        elem for elem in elements if elem.tag == "h1" and elem.inside & {ARTICLE, MAIN}
    )
    main_elements = (elem for elem in elements if elem.tag == "main")
    for element in (next(headlines, None), next(main_elements, None)):
        while element:
            element.holds_article, element = True, element.parent
    for element in elements[1:]:
        in_article = ARTICLE in element.parent.inside
        if element.cue == FURNITURE and (
            element.holds_article or element.is_header and in_article
        ):
            element.cue = ARTICLE if element.tag == "article" else None
        element.inside = element.parent.inside | {element.cue}


def _compute_text_distribution(elements: list[Element], blocks: list[Block]) -> None:
    """Compute text totals, containers and the page's core. Parents must precede their children."""
    for block in blocks:
        block.element.n_blocks += 1
        block.element.prose += block.prose
    for element in elements[:0:-1]:
        element.parent.n_blocks += element.n_blocks
        element.parent.prose += element.prose
    for element in elements:
        if element.n_blocks > 1 or not element.parent:
            element.box = element
        else:
            element.box, element.depth = element.parent.box, element.parent.depth + 1
    for block in blocks:
        block.element.box.own_prose += block.prose
    core = max(elements, key=lambda element: element.own_prose)
    core.is_core = core.in_core = True
    for element in elements[1:]:
        element.in_core |= element.parent.in_core
