"""Text block extraction from HTML, with markup-based boilerplate removal."""

from __future__ import annotations

import html
import re
from collections import Counter
from dataclasses import dataclass
from functools import lru_cache
from typing import NamedTuple

# HTML tags grouped by category.
_INLINE_TAGS = frozenset(
    "a abbr b bdi bdo big cite code data del dfn em font i ins kbd label mark nobr q ruby s samp "
    "small span strike strong sub sup time tt u var".split()
)
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_RAW_TEXT_TAGS = "iframe noembed noframes noscript script style textarea title".split()
_HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
_PROSE_TAGS = _HEADING_TAGS | frozenset(
    "blockquote caption dd dt figcaption li p pre td th".split()
)
_IMPLIED_END_TAGS = frozenset("a dd dt li option td th tr".split())
_BOILERPLATE_TAGS = frozenset(
    "aside audio button canvas dialog footer form header menu nav object select svg template "
    "video".split()
)
# Keywords in a class, id or role attribute that indicate boilerplate.
_BOILERPLATE_KEYWORDS = frozenset(
    "ad ads adsense advert advertisement advertising adverts alert alertdialog announcement banner "
    "breadcrumb breadcrumbs comment comments complementary consent contentinfo cookie cookies "
    "copyright dialog disclaimer disqus footer gdpr header masthead menu menubar modal nav navbar "
    "navigation newsletter notice pager pagination popup promo recommended related replies reply "
    "share sharing sidebar signup social sponsor sponsored subscribe teaser toolbar topbar "
    "widget".split()
)

_MARKUP_RE = re.compile(
    r"""<(/?)([a-zA-Z][^\s/>]*)((?:[^>=]+|=\s*"[^"]*"|=\s*'[^']*'|=)*)>?"""
    r"|<!--.*?(?:-->|\Z)|<[!?/][^>]*>?",
    re.DOTALL,
)
_RAW_TEXT_END_PATTERNS = {
    name: re.compile(rf"</{name}\b[^>]*>?|\Z", re.IGNORECASE) for name in _RAW_TEXT_TAGS
}
_ATTRIBUTE_RE = re.compile(r"""([^\s=/]+)(?:\s*=\s*("[^"]*"|'[^']*'|\S*))?""")
_NAME_WORD_RE = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])")
_GENERATED_NAME_RE = re.compile(r"\S*\d[a-zA-Z]\S*")
_HIDDEN_STYLE_RE = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)

UNMARKED, IN_MAIN, IN_ARTICLE = range(3)
_CONTENT, _HEADER, _AROUND, _HIDDEN = range(4)


class Block(NamedTuple):
    """A block of page text.

    ``prose`` is true for a paragraph, heading, list or table, and false for a generic container.
    """

    text: str
    prose: bool


@dataclass(slots=True, eq=False)
class _Element:
    name: str
    parent: _Element | None
    region: int = UNMARKED
    role: int = _CONTENT
    block: str = ""
    linked: bool = False
    attributes: str = ""
    chars: int = 0
    has_title: bool = False
    has_main: bool = False


def page_blocks(page: str) -> tuple[list[Block], bool]:
    """Return the candidate article blocks and whether the markup identifies them as main content.

    Character references are decoded and whitespace is collapsed. Malformed HTML is parsed on a
    best-effort basis: unclosed elements end with their parents, and unmatched end tags are ignored.
    """
    elements, raw_blocks = _parse(page)
    total_chars = elements[0].chars
    for element in elements[1:]:
        # Keep layout wrappers that contain the article, such as a form around the whole page.
        wraps_article = element.has_main or (
            element.has_title and 2 * element.chars > total_chars
        )
        if (
            wraps_article
            and element.role == _AROUND
            and element.name not in ("aside", "footer", "nav")
        ):
            element.role = _CONTENT
        element.role = max(element.role, element.parent.role)

    blocks_by_region: dict[int, list[tuple[str, _Element]]] = {}
    for raw_block in raw_blocks:
        content_fragments = [
            (text, node) for text, node in raw_block if _is_content(node)
        ]
        if text := " ".join(
            "".join(html.unescape(text) for text, _ in content_fragments).split()
        ):
            node = content_fragments[0][1]
            non_link_chars = sum(
                len(text.strip()) for text, node in content_fragments if not node.linked
            )
            is_article_text = node.block == "h1" or (
                node.region and node.block in _PROSE_TAGS
            )
            if is_article_text or 4 * non_link_chars > len(text):
                blocks_by_region.setdefault(node.region, []).append((text, node))
    region = max(blocks_by_region, default=UNMARKED)
    candidates = blocks_by_region.get(region, [])
    if region == UNMARKED:
        candidates = _select_article_blocks(candidates, elements)
    return [
        Block(text, node.block in _PROSE_TAGS) for text, node in candidates
    ], region != UNMARKED


def _select_article_blocks(
    blocks: list[tuple[str, _Element]], elements: list[_Element]
) -> list[tuple[str, _Element]]:
    """Select the blocks in the smallest container with a title, multiple paragraphs and most text.

    This excludes user comments that cannot be detected by markup or repetition. A container with a
    sibling of the same tag and attributes is treated as only a section of the article.
    """
    char_counts = Counter()
    paragraph_counts = Counter()
    for text, node in blocks:
        char_counts[node] += len(text)
        paragraph_counts[node] += node.block == "p"
    for element in reversed(elements):
        char_counts[element.parent] += char_counts[element]
        paragraph_counts[element.parent] += paragraph_counts[element]
    sibling_counts = Counter(
        (node.parent, node.name, node.attributes)
        for node in elements
        if char_counts[node]
    )
    for container in reversed(elements):
        is_section = (
            container.name == "section"
            or sibling_counts[container.parent, container.name, container.attributes]
            > 1
        )
        if (
            container.has_title
            and paragraph_counts[container] > 1
            and 2 * char_counts[container] > char_counts[None]
            and not is_section
        ):
            subtree = {container}
            for element in elements:
                if element.parent in subtree:
                    subtree.add(element)
            return [(text, node) for text, node in blocks if node in subtree]
    return blocks


def _is_content(element: _Element) -> bool:
    """Return whether the element is content. Within an article's header, only headings qualify."""
    if element.role == _HEADER:
        return element.region != UNMARKED and element.block in _HEADING_TAGS
    return element.role == _CONTENT


def _parse(page: str) -> tuple[list[_Element], list[list[tuple[str, _Element]]]]:
    """Parse a page into its elements (parents first) and each block's (raw text, element) pairs."""
    current = _Element("", None)
    elements, raw_blocks, open_tag_counts = [current], [[]], Counter()

    def close_element(name: str) -> None:
        nonlocal current
        while open_tag_counts[name]:
            closed, current = current, current.parent
            open_tag_counts[closed.name] -= 1
            current.chars += closed.chars
            current.has_title |= closed.has_title or closed.name == "h1"
            closed.has_main |= closed.name == "main" or (
                closed.name == "article" and closed.has_title
            )
            current.has_main |= closed.has_main
            if closed.name == name:
                return

    position = 0
    while position < len(page):
        tag = _MARKUP_RE.search(page, position)
        if text := page[position : tag.start() if tag else None]:
            raw_blocks[-1].append((text, current))
            current.chars += len(text.strip())
        if not tag:
            break
        position, name = tag.end(), (tag[2] or "").lower()
        if name in _RAW_TEXT_END_PATTERNS:
            if not tag[1] and not tag[3].endswith("/"):
                position = _RAW_TEXT_END_PATTERNS[name].search(page, position).end()
        elif name == "br":
            raw_blocks[-1].append((" ", current))
        elif name == "hr":
            raw_blocks.append([])
        elif name and name not in _VOID_TAGS:
            if name not in _INLINE_TAGS and raw_blocks[-1]:
                raw_blocks.append([])
            if tag[1]:
                close_element(name)
                continue
            if name not in _INLINE_TAGS and current.block == "p":
                close_element("p")
            if name in _IMPLIED_END_TAGS and name in (current.name, current.block):
                close_element(name)
            current = _create_child_element(current, name, tag[3])
            elements.append(current)
            open_tag_counts[name] += 1
            if name == "svg" and tag[3].endswith("/"):
                close_element(name)
    while current.parent:
        close_element(current.name)
    return elements, raw_blocks


def _create_child_element(parent: _Element, name: str, attributes: str) -> _Element:
    region, role = _classify_start_tag(name, attributes)
    block_tag = parent.block if name in _INLINE_TAGS else name
    in_link = parent.linked or name == "a"
    return _Element(
        name, parent, max(region, parent.region), role, block_tag, in_link, attributes
    )


@lru_cache(maxsize=1024)
def _classify_start_tag(name: str, attributes: str) -> tuple[int, int]:
    """Return the region that a start tag opens and the role of its element."""
    parsed_attrs = {
        key.lower(): value.strip("\"'")
        for key, value in _ATTRIBUTE_RE.findall(attributes)
    }
    region_hints = name, parsed_attrs.get("role"), parsed_attrs.get("itemprop")
    region = IN_MAIN if "main" in region_hints else UNMARKED
    if "article" in region_hints or "articleBody" in region_hints:
        region = IN_ARTICLE
    if "hidden" in parsed_attrs or parsed_attrs.get("aria-hidden") == "true":
        return region, _HIDDEN
    if "style" in parsed_attrs and _HIDDEN_STYLE_RE.search(parsed_attrs["style"]):
        return region, _HIDDEN
    boilerplate_hints = {name} & _BOILERPLATE_TAGS
    identifiers = " ".join(
        parsed_attrs[key] for key in ("class", "id", "role") if key in parsed_attrs
    )
    if (
        identifiers
        and name not in ("html", "body", "main")
        and name not in _HEADING_TAGS
    ):
        words = _NAME_WORD_RE.findall(_GENERATED_NAME_RE.sub("", identifiers))
        boilerplate_hints |= _BOILERPLATE_KEYWORDS.intersection(map(str.lower, words))
    if not boilerplate_hints:
        return region, _CONTENT
    return region, _HEADER if boilerplate_hints == {"header"} else _AROUND
