"""Split a web page into leaf text blocks, each with the path of its ancestor elements."""

import re
from collections import Counter
from html.parser import HTMLParser
from typing import NamedTuple

# Standard HTML elements: void, inline, and those whose content is not visible page text.
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_INLINE_TAGS = frozenset(
    """a abbr acronym b bdi bdo big cite code data del dfn em font i img ins kbd mark nobr q rb ruby s samp
    small span strike strong sub sup time tt u var wbr""".split()
)
_INVISIBLE_TAGS = frozenset(
    "audio canvas iframe noscript object script select style svg template textarea title video".split()
)
# Maps a start tag to the open elements it implicitly closes, since their end tags are optional.
_IMPLICITLY_CLOSED_BY = {
    tag: group
    for group in (("li",), ("dt", "dd"), ("tr",), ("td", "th"))
    for tag in group
}
_LIST_TAGS = frozenset("dl menu ol table ul".split())
HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())

# Keywords in tags, classes, ids and roles that commonly indicate an element's purpose.
CUES = {
    "article": "article articlebody entry post story",
    "main": "content main",
    "menu": "breadcrumb breadcrumbs menu nav navigation pager pagination toolbar",
    "header": "banner header masthead topbar",
    "footer": "colophon contentinfo copyright foot footer",
    "sidebar": "aside complementary popular recommended related share sharing side sidebar social trending widget",
    "notice": "alert consent cookie cookies dialog disclaimer gdpr legal modal notice notification popup",
    "advert": "ad ads adsbygoogle advert advertisement advertising adverts promo promotion sponsor sponsored",
    "form": "button form login newsletter search signup subscribe",
    "comment": "comment comments discussion disqus replies reply respond",
}
# Affixes that appear concatenated with a cue keyword, as in "topnav" or "cookiebar".
_CUE_PREFIXES = ["", *"global left main page right side site top".split()]
_CUE_SUFFIXES = [
    "",
    *"area banner bar block box list section slot unit wrap wrapper".split(),
]
_CUE_OF_WORD = {
    word: f"cue:{cue}" for cue, words in CUES.items() for word in words.split()
}
_CUE_NAME = re.compile(
    f"(?:{'|'.join(_CUE_PREFIXES)})({'|'.join(_CUE_OF_WORD)})(?:{'|'.join(_CUE_SUFFIXES)})"
)
CONTENT_CUES = frozenset(["cue:article", "cue:main"])
BOILERPLATE_CUES = frozenset([*_CUE_OF_WORD.values(), "cue:hidden"]) - CONTENT_CUES

# Classes such as "has-sidebar" or "tag-advertising" describe a layout or topic, not the element itself.
_DESCRIPTIVE_CLASS = re.compile(
    r"(?<!\S)(?:category|tag)-\S*|(?<![a-z])(?:has|no|with)[-_]\S*"
)
_NAME_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])")
_HIDING_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)
# HTMLParser raises on unknown marked sections and on character references with thousands of digits.
_MARKED_SECTION = re.compile(r"<!\[(?!CDATA\[)")
_LONG_REFERENCE = re.compile(r"&#(?=[0-9]{9})0*([0-9]{1,8})[0-9]*")


class Block(NamedTuple):
    """A run of text between block-level tags.

    ``path`` holds the ``tag:``, ``name:`` and ``cue:`` tokens of its ancestors, ``leaf`` is the
    innermost block-level tag, and ``linked`` is the link density (the fraction of text inside links).
    """

    text: str
    leaf: str
    path: frozenset[str]
    linked: float


class _Element(NamedTuple):
    tag: str
    leaf: str
    path: frozenset[str]
    depth: int
    unseen: bool
    # Index of the outermost enclosing element that is marked as content but nested in boilerplate.
    buried: int | None


def split_blocks(html: str, is_whole_page: bool = True) -> list[Block]:
    """Return a page's blocks in order, with entities decoded and whitespace collapsed. Accepts any string.

    A form wrapping the page, a class like "sidebar-left" or an unclosed menu would make the article
    look like boilerplate. On a whole page, content nested in boilerplate therefore drops its inherited
    cues if it has an ``h1`` and more text than all non-boilerplate blocks combined.
    """
    html = _LONG_REFERENCE.sub(r"&#\1", _MARKED_SECTION.sub("<! [", html))
    parser = _BlockParser(html)
    if is_whole_page and parser.headlined:
        article_index = max(parser.headlined, key=parser.buried_sizes.get)
        if parser.buried_sizes[article_index] > sum(
            len(block.text)
            for block in parser.blocks
            if not block.path & BOILERPLATE_CUES
        ):
            parser = _BlockParser(html, article=article_index)
    return parser.blocks


class _BlockParser(HTMLParser):
    """Parses one page. Elements are indexed in document order, and the one at index ``article`` inherits no cues."""

    def __init__(self, html: str, article: int | None = None) -> None:
        super().__init__()
        self.blocks: list[Block] = []
        self.buried_sizes = Counter()
        self.headlined: list[int] = []
        self._article, self._started = article, 0
        self._open = [_Element("", "body", frozenset(), 0, False, None)]
        self._open_tags = Counter()
        self._texts: list[str] = []
        self._linked = 0
        self._holder: _Element | None = None
        self.feed(html)
        self.close()
        self._end_block()

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if _is_block_boundary(tag) and not self._open[-1].unseen:
            self._end_block()
            if tag not in _VOID_TAGS:
                self._end_implied(tag)
        if tag not in _VOID_TAGS:
            self._start(tag, dict(attrs))

    def handle_endtag(self, tag: str) -> None:
        if _is_block_boundary(tag) and not self._open[-1].unseen:
            self._end_block()
        self._end(tag)

    def handle_data(self, data: str) -> None:
        element = self._open[-1]
        if element.unseen or (
            element.tag in _INLINE_TAGS and "cue:hidden" in element.path
        ):
            return
        self._texts.append(data)
        if not data.isspace():
            self._linked += len(data) if self._open_tags["a"] else 0
            if self._holder is None or element.depth < self._holder.depth:
                self._holder = element

    def _start(self, tag: str, attributes: dict[str, str | None]) -> None:
        parent = self._open[-1]
        tokens = _element_tokens(tag, attributes)
        self._started += 1
        if "main" in (tag, attributes.get("role")) or self._started == self._article:
            path = _build_path(
                frozenset(), tokens - (BOILERPLATE_CUES - {"cue:hidden"})
            )
        elif tag in HEADINGS and parent.path & CONTENT_CUES:
            path = _build_path(parent.path, tokens - {"cue:header"})
        else:
            path = _build_path(parent.path, tokens)
        nested_content_index = parent.buried
        if (
            nested_content_index is None
            and path & BOILERPLATE_CUES
            and "cue:hidden" not in path
        ):
            is_content = tag == "article" or (
                tokens & CONTENT_CUES and not tokens & BOILERPLATE_CUES
            )
            nested_content_index = self._started if is_content else None
        leaf = parent.leaf if tag in _INLINE_TAGS else tag
        self._open.append(
            _Element(
                tag,
                leaf,
                path,
                len(self._open),
                parent.unseen or tag in _INVISIBLE_TAGS,
                nested_content_index,
            )
        )
        self._open_tags[tag] += 1

    def _end_block(self) -> None:
        """Flush the text buffered since the last block-level tag as a block, unless it is blank."""
        if self._holder and (text := " ".join("".join(self._texts).split())):
            self.blocks.append(
                Block(
                    text,
                    self._holder.leaf,
                    self._holder.path,
                    min(self._linked / len(text), 1.0),
                )
            )
            if (nested_content_index := self._holder.buried) is not None:
                self.buried_sizes[nested_content_index] += len(text)
                if self._holder.leaf == "h1":
                    self.headlined.append(nested_content_index)
        self._texts, self._linked, self._holder = [], 0, None

    def _end_implied(self, tag: str) -> None:
        self._end("p")
        if any(
            self._open_tags[sibling_tag]
            for sibling_tag in _IMPLICITLY_CLOSED_BY.get(tag, ())
        ):
            open_tags = (element.tag for element in reversed(self._open))
            nearest_tag = next(
                name
                for name in open_tags
                if name in _LIST_TAGS or name in _IMPLICITLY_CLOSED_BY[tag]
            )
            if nearest_tag not in _LIST_TAGS:
                self._end(nearest_tag)

    def _end(self, tag: str) -> None:
        """Close the innermost open element with this tag, along with its open descendants."""
        target_count = self._open_tags[tag] - 1
        while 0 <= target_count < self._open_tags[tag]:
            self._open_tags[self._open.pop().tag] -= 1


def _is_block_boundary(tag: str) -> bool:
    return tag not in _INLINE_TAGS and tag not in _INVISIBLE_TAGS


def _element_tokens(tag: str, attributes: dict[str, str | None]) -> set[str]:
    """Return the ``tag:``, ``name:`` and ``cue:`` tokens for an element's own tag and attributes."""
    if tag in ("html", "head", "body") or (
        tag in _INLINE_TAGS and attributes.keys() <= {"href"}
    ):
        return set()
    words = _name_words(tag, attributes) if attributes else []
    cues = {
        _CUE_OF_WORD[match[1]]
        for word in (tag, *words)
        if (match := _CUE_NAME.fullmatch(word))
    }
    is_hidden = "hidden" in attributes or _HIDING_STYLE.search(
        attributes.get("style") or ""
    )
    if is_hidden or (
        attributes.get("aria-hidden") == "true" and tag not in _INLINE_TAGS
    ):
        cues.add("cue:hidden")
    return cues.union([f"tag:{tag}"], (f"name:{word}" for word in words))


def _name_words(tag: str, attributes: dict[str, str | None]) -> list[str]:
    """Tokenize naming attributes, skipping multi-word ARIA labels and heading ids, which just repeat the text."""
    name_attrs = {
        name: attributes.get(name) or ""
        for name in ("class", "id", "role", "itemprop", "aria-label")
    }
    free_text_attrs = ("aria-label", "id") if tag in HEADINGS else ("aria-label",)
    name_text = " ".join(
        value
        for name, value in name_attrs.items()
        if name not in free_text_attrs or value.isalpha()
    )
    return [
        word.lower()
        for word in _NAME_WORD.findall(_DESCRIPTIVE_CLASS.sub("", name_text))
    ]


def _build_path(parent_path: frozenset[str], tokens: set[str]) -> frozenset[str]:
    """Build an element's path, inheriting cues from all ancestors but names and tags only from the nearest."""
    if not tokens:
        return parent_path
    if len(parent_path) > 2 * len(CUES) or any(
        token.startswith("name:") for token in tokens
    ):
        parent_path = frozenset(
            token for token in parent_path if token.startswith("cue:")
        )
    return parent_path | tokens
