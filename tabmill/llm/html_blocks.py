"""Split an HTML page into text blocks and classify each block from its markup."""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Callable, Container
from enum import IntEnum
from html.parser import HTMLParser
from itertools import count
from typing import NamedTuple

# HTML tags grouped by their role in text extraction.
_BLOCK_TAGS = set(
    "address article aside blockquote body br caption center dd details dialog div dl dt fieldset "
    "figcaption figure footer form h1 h2 h3 h4 h5 h6 header hgroup hr legend li main menu nav ol p "
    "pre section summary table tbody td tfoot th thead tr ul".split()
)
_VOID_TAGS = set(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_IGNORED_TAGS = set(
    "audio button canvas iframe noscript object script select style svg template textarea title "
    "video".split()
)
_BOILERPLATE_TAGS = set("aside dialog footer header menu nav".split())
_CONTAINER_TAGS = set("article body div main section td".split())
_HEADING_TAGS = set("h1 h2 h3 h4 h5 h6".split())
_SIBLING_CLOSED_TAGS = set("dd dt li td th tr".split())
# Keywords in a class, id or role attribute that commonly indicate boilerplate.
_BOILERPLATE_NAME_RE = re.compile(
    r"(?<![a-z])(?:ads?|advert\w*|banner|breadcrumbs?|comments?|complementary|consent|contentinfo"
    r"|cookies?|footer|masthead|menu|nav|navbar|navigation|newsletter|notice|popup|promo|related"
    r"|replies|share|sidebar|social|sponsor\w*|subscribe|widget)(?![a-z])"
    r"|(?<!\S)(?:(?:site[-_]?)?header|top[-_]?bar)(?!\S)"
)
# Names such as "has-sidebar" describe the surrounding layout and do not indicate boilerplate.
_LAYOUT_NAME_RE = re.compile(r"(?<![a-z])(?:category|has|no|tag|with)[-_]\S*")
_HIDDEN_STYLE_RE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden")
MAX_LINK_DENSITY = 0.7


class BlockRole(IntEnum):
    """Block classification based on markup alone. ``FURNITURE`` denotes boilerplate."""

    FURNITURE = 0
    UNMARKED = 1
    ARTICLE = 2


class TextBlock(NamedTuple):
    """Text with markup stripped, character references decoded and whitespace collapsed."""

    tag: str
    role: int
    text: str


class _ElementContext(NamedTuple):
    """An open element and the state inherited from its ancestors.

    ``container`` and ``article`` are the ids of the nearest elements of those types. ``suspect``
    is the id of the nearest form or element with a boilerplate keyword. Each is 0 if absent.
    """

    tag: str = ""
    block: str = "body"
    container: int = 0
    article: int = 0
    suspect: int = 0
    in_main: bool = False
    article_header: bool = False
    furniture: bool = False
    unseen: bool = False
    link: bool = False


class _RawBlock(NamedTuple):
    place: _ElementContext
    text: str
    mostly_links: bool

    def is_furniture(self, allowed_ids: Container[int]) -> bool:
        ctx = self.place
        is_byline = ctx.article_header and ctx.block not in _HEADING_TAGS
        is_menu = self.mostly_links and not (ctx.article or ctx.in_main)
        return ctx.furniture or is_byline or is_menu or ctx.suspect not in allowed_ids


class _BlockParser(HTMLParser):
    def __init__(self) -> None:
        super().__init__()
        self.open = [_ElementContext()]
        self.open_tags = Counter()
        self.numbers = count(1)
        # Container id -> (parent container id, tag, class/id/role values), in document order.
        self.containers: dict[int, tuple[int, str, str]] = {}
        self.parts: list[str] = []
        self.link_chars = 0
        self.texts: list[_RawBlock] = []

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in _BLOCK_TAGS:
            self.end_block()
            block_tag = self.open[-1].block
            if tag != "br" and (
                block_tag == "p" or block_tag == tag and tag in _SIBLING_CLOSED_TAGS
            ):
                self.handle_endtag(block_tag)
        if tag not in _VOID_TAGS:
            self.open.append(
                self._place_for(tag, {name: value or "" for name, value in attrs})
            )
            self.open_tags[tag] += 1

    def _place_for(self, tag: str, attrs: dict[str, str]) -> _ElementContext:
        parent = self.open[-1]
        element_id = next(self.numbers)
        names = " ".join(
            attrs.get(name, "") for name in ("class", "id", "role")
        ).lower()
        keyword_match = tag not in ("html", "body") and _BOILERPLATE_NAME_RE.search(
            _LAYOUT_NAME_RE.sub("", names)
        )
        is_hidden = "hidden" in attrs or _HIDDEN_STYLE_RE.search(attrs.get("style", ""))
        is_article_header = tag == "header" and (parent.article > 0 or parent.in_main)
        # Treat nested articles as comments on the enclosing article.
        is_boilerplate = (
            tag in _BOILERPLATE_TAGS
            and not is_article_header
            or tag == "article"
            and parent.article
        )
        if tag in _CONTAINER_TAGS:
            self.containers[element_id] = parent.container, tag, names
        return _ElementContext(
            tag,
            tag if tag in _BLOCK_TAGS else parent.block,
            element_id if tag in _CONTAINER_TAGS else parent.container,
            element_id if tag == "article" else parent.article,
            element_id if keyword_match or tag == "form" else parent.suspect,
            parent.in_main or tag == "main" or attrs.get("role") == "main",
            parent.article_header or is_article_header,
            bool(parent.furniture or is_boilerplate),
            bool(
                parent.unseen
                or is_hidden
                or tag in _IGNORED_TAGS
                or keyword_match
                and tag not in _BLOCK_TAGS
            ),
            parent.link or tag == "a" and "href" in attrs,
        )

    def handle_endtag(self, tag: str) -> None:
        if tag in _BLOCK_TAGS:
            self.end_block()
        while self.open_tags[tag]:
            closed_tag = self.open.pop().tag
            self.open_tags[closed_tag] -= 1
            if closed_tag == tag:
                break

    def handle_data(self, data: str) -> None:
        if not self.open[-1].unseen:
            self.parts.append(data)
            self.link_chars += self.open[-1].link * len(data.strip())

    def end_block(self) -> None:
        if text := " ".join("".join(self.parts).split()):
            mostly_links = self.link_chars > MAX_LINK_DENSITY * len(text)
            self.texts.append(_RawBlock(self.open[-1], text, mostly_links))
        self.parts, self.link_chars = [], 0


def _find_element_with_most_text(blocks: list[_RawBlock], field: str) -> int:
    text_lengths: Counter = Counter()
    for ctx, text, _ in blocks:
        text_lengths[getattr(ctx, field)] += len(text)
    return max(text_lengths, key=text_lengths.get, default=0)


def _find_region_containers(
    containers: dict[int, tuple[int, str, str]], first_id: int, second_id: int
) -> set[int]:
    """Return the ids of the lowest common ancestor, its matching siblings and their descendants."""
    while first_id != second_id:
        first_id, second_id = (
            min(first_id, second_id),
            containers[max(first_id, second_id)][0],
        )
    region_ids = {first_id}
    for container_id, signature in containers.items():
        if signature[0] in region_ids or signature == containers.get(first_id):
            region_ids.add(container_id)
    return region_ids


def _build_role_classifier(
    parser: _BlockParser, content: list[_RawBlock]
) -> Callable[[_ElementContext], BlockRole]:
    """Locate the article among non-boilerplate blocks and return a context-to-role function."""
    if article_blocks := [block for block in content if block.place.article]:
        titled_ids = (ctx.article for ctx, *_ in article_blocks if ctx.block == "h1")
        article_id = next(
            titled_ids, _find_element_with_most_text(article_blocks, "article")
        )
        return lambda ctx: (
            BlockRole.ARTICLE if ctx.article == article_id else BlockRole.FURNITURE
        )
    if any(ctx.in_main for ctx, *_ in content):
        return lambda ctx: BlockRole.ARTICLE if ctx.in_main else BlockRole.FURNITURE
    body_id = _find_element_with_most_text(content, "container")
    title_id = next((ctx.container for ctx, *_ in content if ctx.block == "h1"), 0)
    roles = dict.fromkeys(
        _find_region_containers(parser.containers, body_id, title_id),
        BlockRole.UNMARKED,
    )
    roles[body_id] = BlockRole.ARTICLE
    return lambda ctx: roles.get(ctx.container, BlockRole.FURNITURE)


def extract_page_blocks(html: str) -> list[TextBlock]:
    """Return a page's visible text blocks in document order, tolerating malformed HTML.

    The main content is the first ``article`` with an ``h1``, else the longest ``article``, else
    ``main``; everything else is boilerplate. Without these, use the container with the most text
    and leave the rest of the element that encloses both it and the title unmarked.
    """
    parser = _BlockParser()
    parser.feed(html)
    parser.close()
    parser.end_block()

    allowed_ids = {0}
    if all(block.is_furniture(allowed_ids) for block in parser.texts):
        # A suspected boilerplate element that contains the title may wrap the whole page.
        allowed_ids |= {ctx.suspect for ctx, *_ in parser.texts if ctx.block == "h1"}
    classify = _build_role_classifier(
        parser, [block for block in parser.texts if not block.is_furniture(allowed_ids)]
    )
    roles = (
        (
            BlockRole.FURNITURE
            if block.is_furniture(allowed_ids)
            else classify(block.place)
        )
        for block in parser.texts
    )
    return [
        TextBlock(block.place.block, role.value, block.text)
        for block, role in zip(parser.texts, roles)
    ]
