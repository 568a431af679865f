"""Parse HTML, including malformed markup, into one line of plain text per text block."""

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache
from html import unescape
from itertools import compress
from typing import NamedTuple

_MARKUP = re.compile(
    r"""<!--.*?(?:-->|\Z)
      | <(?P<raw>script|style|title|textarea|noscript|iframe)(?=[\s>])[^<>]*+(?<!/)>.*?(?:</(?P=raw)\s*>|\Z)
      | <[!?][^>]*+>?
      | <(?P<closes>/?)(?P<name>[a-z][^\s/>]*+)(?P<attributes>(?:[^>=]++|=\s*+(?:"[^"]*+"|'[^']*+')?)*+)>?""",
    re.ASCII | re.IGNORECASE | re.DOTALL | re.VERBOSE,
)
_ATTRIBUTE = re.compile(r"""([^\s=/]++)(?:\s*+=\s*+("[^"]*"|'[^']*'|\S*))?""")
_DECIMAL_REFERENCE = re.compile(r"&#0*([0-9]{1,8})[0-9]*")
_SENTENCE_END = re.compile(r"""\w[.!?…。！？]["')”’»]*\Z""")
_LONG_LINE = 80

_VOID = frozenset(
    "area base br col embed hr img input link meta source track wbr".split()
)
_BLOCKS = frozenset(
    """address article aside blockquote body br caption center dd details dialog div dl dt fieldset figcaption figure
    footer form h1 h2 h3 h4 h5 h6 header hr html li main menu nav ol p pre search section summary table td th tr
    ul""".split()
)
_HEADINGS = ("h1", "h2", "h3", "h4", "h5", "h6")
_IMPLICITLY_CLOSED_TAGS = frozenset("a dd dt li option td th".split())
_BOILERPLATE_TAGS = frozenset(
    "aside audio button canvas dialog footer form header label menu nav object select svg template video".split()
)
# Words in a class, id or role that indicate boilerplate, the main content area or an article. The ambiguous ones
# often have an unrelated meaning, e.g. ``side-effects`` and ``share-price``.
ADVERT_WORDS = frozenset("advert advertisement advertising adverts sponsored".split())
AMBIGUOUS_WORDS = frozenset(
    """alert banner complementary consent dialog foot header menu meta modal notice reply share sharing side social
    widget""".split()
)
_BOILERPLATE_WORDS = (ADVERT_WORDS | AMBIGUOUS_WORDS).union(
    """ad ads adsbygoogle breadcrumb breadcrumbs byline comment comments contentinfo cookie cookies copyright disqus
    footer gdpr masthead nav navbar navigation newsletter pagination popup promo related replies sidebar signup sponsor
    subscribe toolbar topbar""".split()
)
_CONTENT_AREA_WORDS = frozenset(["content", "main"])
_ARTICLE_WORDS = frozenset(["article", "entry", "post", "story"])
# Modifier classes such as ``has-sidebar`` or ``comments-open`` describe an element's features, not its role.
_MODIFIER_CLASS = re.compile(
    r"(?<![a-z])(?:(?:has|with|no|tag|category)[-_]\S*|[a-z]++[-_](?:open|closed|enabled)\b)"
)
# Words are often concatenated without a separator, e.g. ``sitefooter`` and ``commentlist``.
_UNAMBIGUOUS_WORD = "|".join(sorted(_BOILERPLATE_WORDS - AMBIGUOUS_WORDS))
_COMPOUND_NAME = re.compile(
    rf"\b(left|page|right|site|user)?({_UNAMBIGUOUS_WORD})(area|bar|box|list|posts)?\b"
)
_NAME_WORD = re.compile("[A-Z]?[a-z]+|[A-Z]+")
_HIDDEN_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)


@dataclass(slots=True, eq=False)
class Element:
    """An HTML element with its line range and the classification inferred from its tag and attributes.

    ``signs`` holds the hint words that mark it as boilerplate. ``is_doubtful`` is set if they only modify another word,
    as in ``side-effects`` but not ``cookie-notice``. ``outer`` is the nearest boilerplate or content ancestor.
    ``is_article`` implies ``is_content``.
    """

    name: str
    classes: str
    anchor: str
    signs: frozenset[str]
    is_doubtful: bool
    is_content: bool
    is_article: bool
    outer: "Element | None"
    first: int
    stop: int = 0

    @property
    def is_furniture(self) -> bool:
        return bool(self.signs)

    @property
    def area(self) -> "Element | None":
        """This element if it is boilerplate or content, otherwise the nearest such ancestor."""
        return self if self.signs or self.is_content else self.outer

    def surroundings(self) -> Iterator["Element"]:
        """Yield the element's boilerplate and content ancestors, innermost first."""
        element = self
        while element := element.outer:
            yield element


class Line(NamedTuple):
    """A block of text. ``rank`` is the heading level (1-6, or 0 for other text) and ``parent`` a heading's container.

    ``is_mostly_links`` is never set for a sentence, regardless of link count. ``is_item`` marks list or table content.
    """

    text: str
    n_links: int
    is_mostly_links: bool
    is_item: bool
    rank: int
    parent: Element | None
    area: Element | None

    @property
    def is_title(self) -> bool:
        return self.rank == 1

    @property
    def is_long(self) -> bool:
        return len(self.text) >= _LONG_LINE

    @property
    def is_running_text(self) -> bool:
        return not (self.is_mostly_links or self.rank) and (
            self.is_long or bool(_SENTENCE_END.search(self.text))
        )


def tokenize_name(label: str) -> list[str]:
    """Split a class, id or heading into lowercase words."""
    return [word.lower() for word in _NAME_WORD.findall(label)]


@lru_cache(maxsize=1024)
def _hints(
    name: str, labels: str, is_unseen: bool
) -> tuple[frozenset[str], bool, bool, bool]:
    labels = "" if name in ("html", "body", "main") else _MODIFIER_CLASS.sub("", labels)
    labels = _COMPOUND_NAME.sub(
        lambda match: "-".join(filter(None, match.groups())), labels
    )
    words = {name, *tokenize_name(labels)}
    if hints := (
        frozenset(["hidden"])
        if is_unseen
        else _BOILERPLATE_WORDS & words | _BOILERPLATE_TAGS & {name}
    ):
        head_words = {
            name,
            "hidden",
            *[word for label in labels.split() for word in tokenize_name(label)[-1:]],
        }
        return hints, hints.isdisjoint(head_words), False, False
    return (
        hints,
        False,
        bool(words & (_CONTENT_AREA_WORDS | _ARTICLE_WORDS)),
        bool(words & _ARTICLE_WORDS),
    )


def _is_excluded_inline(element: Element) -> bool:
    """Check whether to drop an inline element. Dropping can break a sentence, so it must be unambiguous boilerplate."""
    return element.name in _BOILERPLATE_TAGS or not (
        element.is_doubtful or element.signs <= AMBIGUOUS_WORDS
    )


def _semantic_tag(name: str, role: str | None, in_blockquote: bool) -> str:
    """Map a tag to its semantic equivalent: a search box is a form, and a blockquote footer (attribution) is text."""
    if name == "search" or role in ("form", "search"):
        return "form"
    return "p" if name == "footer" and in_blockquote else name


def _build_element(
    name: str,
    attrs: dict[str, str],
    ancestor: Element | None,
    first_line: int,
    in_blockquote: bool,
) -> Element:
    # Ignore a heading's id, which just repeats its text to serve as a link anchor.
    keys = (
        ("class", "role") if name in _HEADINGS else ("class", "id", "role", "itemprop")
    )
    labels = " ".join([attrs[key] for key in keys if key in attrs])
    is_hidden = (
        "hidden" in attrs or _HIDDEN_STYLE.search(attrs.get("style", "")) is not None
    )
    hints = _hints(
        _semantic_tag(name, attrs.get("role"), in_blockquote), labels, is_hidden
    )
    return Element(
        name, attrs.get("class", ""), attrs.get("id", ""), *hints, ancestor, first_line
    )


class Page:
    """A parsed HTML page: its non-empty text ``lines`` and its block-level ``elements`` in document order."""

    def __init__(self, html: str):
        self.lines: list[Line] = []
        self.elements: list[Element] = []
        self._open, self._open_names = [], Counter()
        self._parts, self._is_link = [], []
        self._muted = offset = 0
        for match in _MARKUP.finditer(html):
            self._add_text(html[offset : match.start()])
            offset = match.end()
            if match["closes"]:
                self._close(match["name"].lower())
            elif match["name"]:
                self._start(match["name"].lower(), match["attributes"])
        self._add_text(html[offset:])
        self._end_line()
        for element in self._open:
            element.stop = len(self.lines)

    def _area(self) -> Element | None:
        return self._open[-1].area if self._open else None

    def _add_text(self, text: str) -> None:
        if text and not self._muted:
            # Truncate references to eight digits (already beyond Unicode): ``unescape`` fails on thousands of digits.
            self._parts.append(unescape(_DECIMAL_REFERENCE.sub(r"&#\1", text)))
            self._is_link.append(self._open_names["a"] > 0)

    def _end_line(self) -> None:
        if text := " ".join("".join(self._parts).split()):
            links = list(compress(self._parts, self._is_link))
            is_item = any(
                self._open_names.get(name) for name in ("li", "dd", "dt", "table")
            )
            link_chars = len(" ".join(" ".join(links).split()))
            is_mostly_links = link_chars > 0.6 * len(text) and not self._is_sentence(
                is_item
            )
            rank = next(
                (
                    rank
                    for rank, name in enumerate(_HEADINGS, 1)
                    if self._open_names.get(name)
                ),
                0,
            )
            parent = self._open[-2] if rank and len(self._open) > 1 else None
            self.lines.append(
                Line(
                    text,
                    len(links),
                    is_mostly_links,
                    is_item,
                    rank,
                    parent,
                    self._area(),
                )
            )
        self._parts, self._is_link = [], []

    def _is_sentence(self, is_item: bool) -> bool:
        """Check for non-link words in a line that ends like a sentence or, outside lists and tables, between links."""
        masked_text = "".join(
            "_" if is_link else part
            for part, is_link in zip(self._parts, self._is_link, strict=True)
        )
        between_links = (
            ""
            if is_item
            else masked_text[masked_text.find("_") : masked_text.rfind("_")]
        )
        return any(
            map(
                str.isalpha,
                (
                    masked_text
                    if _SENTENCE_END.search(masked_text.rstrip())
                    else between_links
                ),
            )
        )

    def _start(self, name: str, raw_attrs: str) -> None:
        if name in _BLOCKS:
            self._end_line()
            if name != "br" and self._open_names["p"]:
                self._close("p")
        if (
            name in _IMPLICITLY_CLOSED_TAGS
            and self._open
            and self._open[-1].name == name
        ):
            self._close(name)
        if name in _VOID or raw_attrs[-2:] in ("/", " /", '"/', "'/"):
            return
        # Inside a code block, classes such as ``comment`` are only used for syntax highlighting.
        attr_pairs = [] if self._open_names["pre"] else _ATTRIBUTE.findall(raw_attrs)
        attrs = {key.lower(): value.strip("\"'") for key, value in attr_pairs}
        if (
            name == "a" and "name" in attrs and "href" not in attrs
        ):  # Named anchors are often left unclosed.
            return
        in_blockquote = bool(self._open) and self._open[-1].name == "blockquote"
        element = _build_element(
            name, attrs, self._area(), len(self.lines), in_blockquote
        )
        self._open.append(element)
        self._open_names[name] += 1
        if name in _BLOCKS:
            self.elements.append(element)
        else:
            self._muted += _is_excluded_inline(element)

    def _close(self, name: str) -> None:
        """Close the innermost open element with this tag name, along with any unclosed descendants."""
        if name in _BLOCKS:
            self._end_line()
        while self._open_names[name]:
            element = self._open.pop()
            self._open_names[element.name] -= 1
            self._muted -= element.name not in _BLOCKS and _is_excluded_inline(element)
            element.stop = len(self.lines)
            if element.name == name:
                break
