"""Parse an HTML page into text blocks, and hash each element subtree that contains any.

Boilerplate that can be identified from the markup is removed here. Boilerplate that is detectable
only by its repetition across a site is handled by :mod:`carbontally.llm.site_templates`.
"""

import re
from dataclasses import dataclass, field
from html.parser import HTMLParser
from typing import NamedTuple

from xxhash import xxh3_64_intdigest

# HTML tags grouped by role.
_VOID_TAGS = set(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_PROSE_TAGS = set(
    "p h1 h2 h3 h4 h5 h6 blockquote pre li dt dd td th caption figcaption".split()
)
_BLOCK_TAGS = _PROSE_TAGS | set(
    """address article aside body br center details div dl fieldset figure footer form header
    hgroup hr html main nav ol section summary table tbody tfoot thead tr ul""".split()
)
_BOILERPLATE_TAGS = set(
    """aside audio button canvas dialog footer iframe menu nav noscript object script select style
    svg template textarea title video""".split()
)
# Start tag -> (open tags that it implicitly closes, scope boundary tags that stop the search).
_IMPLIED_END_TAGS = {
    "li": ({"li"}, {"ul", "ol", "menu"}),
    "tr": ({"tr"}, {"table"}),
    "a": ({"a"}, _BLOCK_TAGS),
    **dict.fromkeys(("dt", "dd"), ({"dt", "dd"}, {"dl"})),
    **dict.fromkeys(("td", "th"), ({"td", "th"}, {"table"})),
}
# Boilerplate keywords in a class, id or role, excluding names that describe the layout or topic.
_BOILERPLATE_NAME_PATTERN = re.compile(
    r"""(?<!\S)(?!(?:has|with|no|tag|category)[-_])(?:\S*[-_])?
    (?:ad|advert|advertisement|banner|breadcrumb|comment|complementary|consent|contentinfo|cookie
    |dialog|footer|masthead|menu|modal|nav|navbar|navigation|newsletter|notice|pagination|popup
    |promo|related|replies|share|sidebar|social|sponsor|sponsored|subscribe|toolbar)s?(?![a-z])""",
    re.VERBOSE | re.IGNORECASE,
)
_HEADER_NAME_PATTERN = re.compile(
    r"(?<!\S)(?:(?:global|main|page|site|top)[-_]?)?header", re.IGNORECASE
)
_HIDDEN_STYLE_PATTERN = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)
# As in browsers, elements nested deeper than this become siblings. Their text is kept.
_MAX_DEPTH = 200


class Subtree(NamedTuple):
    """An element that spans the text blocks from ``first`` to ``end`` (exclusive).

    ``like_content`` is true if it is a prose element, is inside the marked main content, or
    contains most of the page's text.
    """

    hash: int
    first: int
    end: int
    like_content: bool


@dataclass(slots=True, eq=False)
class _Element:
    """A DOM element. The last four fields aggregate over its subtree, excluding boilerplate."""

    tag: str
    style_class: str = ""
    furniture: bool = False
    suspect: bool = False  # treated as boilerplate unless it wraps the whole page
    main: bool = False
    children: list["_Element | str"] = field(default_factory=list)
    has_title: bool = False
    has_main: bool = False
    chars: int = 0
    link_chars: int = 0


class _TreeBuilder(HTMLParser):
    def __init__(self, html: str):
        super().__init__(convert_charrefs=True)
        self.root = _Element("html")
        self._open = [self.root]
        self.feed(html)
        # Buffered input that starts like a tag or comment is truncated markup, so don't emit it.
        if not re.match("<[A-Za-z/!?]", self.rawdata):
            self.close()
        self._close_from(1)

    def handle_starttag(self, tag, attrs):
        if tag in _BLOCK_TAGS and tag != "br":
            self._end({"p"}, _BLOCK_TAGS)
        if tag in _IMPLIED_END_TAGS:
            self._end(*_IMPLIED_END_TAGS[tag])
        element = self._classified(tag, {name: value or "" for name, value in attrs})
        self._open[-1].children.append(element)
        if tag not in _VOID_TAGS and (
            len(self._open) < _MAX_DEPTH or tag in ("script", "style")
        ):
            self._open.append(element)

    def handle_endtag(self, tag):
        self._end(
            {tag},
            (
                ()
                if tag in _BLOCK_TAGS or tag in _BOILERPLATE_TAGS
                else _BLOCK_TAGS - {"p"}
            ),
        )

    def handle_data(self, data):
        self._open[-1].children.append(data)
        self._open[-1].chars += len(data.strip())

    def parse_marked_section(self, i, report=1):
        """Parse ``<![...>`` as a comment, as HTML specifies. The base class would fail on it."""
        return self.parse_bogus_comment(i, report)

    def _classified(self, tag: str, attrs: dict[str, str]) -> _Element:
        is_main = tag == "main" or attrs.get("role") == "main"
        element = _Element(tag, attrs.get("class", ""), main=is_main, has_main=is_main)
        element.has_title = tag == "h1"
        if tag not in ("html", "body") and not is_main:
            names = " ".join(
                attrs[name] for name in ("class", "id", "role") if name in attrs
            )
            is_header = tag == "header" or _HEADER_NAME_PATTERN.search(names)
            is_site_header = is_header and not any(
                e.main or e.tag == "article" for e in self._open
            )
            is_hidden = "hidden" in attrs or _HIDDEN_STYLE_PATTERN.search(
                attrs.get("style", "")
            )
            element.furniture = bool(
                tag in _BOILERPLATE_TAGS
                or is_hidden
                or is_site_header
                and tag == "header"
            )
            element.suspect = bool(
                tag == "form"
                or is_site_header
                or _BOILERPLATE_NAME_PATTERN.search(names)
            )
        return element

    def _end(self, tags, boundary_tags) -> None:
        for depth in range(len(self._open) - 1, 0, -1):
            if self._open[depth].tag in tags:
                return self._close_from(depth)
            if self._open[depth].tag in boundary_tags:
                return

    def _close_from(self, depth: int) -> None:
        while len(self._open) > depth:
            closed, parent = self._open.pop(), self._open[-1]
            if not closed.furniture:
                parent.chars += closed.chars
                parent.link_chars += (
                    closed.chars if closed.tag == "a" else closed.link_chars
                )
                parent.has_title |= closed.has_title
                parent.has_main |= closed.has_main


class PageOutline:
    """A page's text ``blocks`` in order, with whitespace collapsed, and their ``subtrees``.

    If the page has main or article elements, text is extracted only from those. Otherwise it comes
    from the innermost element that contains the title and most of the text.
    """

    def __init__(self, html: str):
        root = _TreeBuilder(html).root
        self.blocks: list[str] = []
        self.subtrees: list[Subtree] = []
        self._page_chars, self._run = root.chars, []
        main_elements = self._outermost([root], lambda element: element.main)
        articles = self._outermost(
            main_elements or [root], lambda element: element.tag == "article"
        )
        titled_groups = [
            [e for e in group if e.has_title] for group in (articles, main_elements)
        ]
        content_roots = next(
            filter(None, [*titled_groups, articles, main_elements]), []
        )
        for element in content_roots or [self._innermost_wrapper(root)]:
            self._read(element, bool(content_roots))
            self._end_block()

    def _wraps_page(self, element: _Element) -> bool:
        return (
            element.has_title or element.has_main
        ) and 2 * element.chars > self._page_chars

    def _is_furniture(self, element: _Element) -> bool:
        return element.furniture or element.suspect and not self._wraps_page(element)

    def _innermost_wrapper(self, element: _Element) -> _Element:
        """Descend through page wrappers, stopping above one with prose or similar siblings."""
        children = [child for child in element.children if isinstance(child, _Element)]
        children = [
            child for child in children if child.chars and not self._is_furniture(child)
        ]
        inner = next(filter(self._wraps_page, children), None)
        has_direct_text = any(
            isinstance(child, str) and child.strip() for child in element.children
        )
        if (
            inner is None
            or has_direct_text
            or any(child.tag in _PROSE_TAGS for child in children)
        ):
            return element
        similar = [
            e
            for e in children
            if (e.tag, e.style_class) == (inner.tag, inner.style_class)
        ]
        return element if len(similar) > 1 else self._innermost_wrapper(inner)

    def _outermost(self, elements: list, predicate) -> list[_Element]:
        matches = []
        for element in elements:
            if (
                isinstance(element, _Element)
                and element.chars
                and not self._is_furniture(element)
            ):
                matches += (
                    [element]
                    if predicate(element)
                    else self._outermost(element.children, predicate)
                )
        return matches

    def _read(self, element: _Element, in_marked_content: bool) -> str:
        """Collect the element's text, and return its contribution to its parent's hash.

        Attributes are excluded from the hash, since templates vary them from page to page.
        """
        is_block = element.tag in _BLOCK_TAGS
        if is_block:
            self._end_block()
        like_content = (
            in_marked_content
            or element.tag in _PROSE_TAGS
            or 2 * element.chars > self._page_chars
        )
        is_menu = (
            is_block
            and not in_marked_content
            and element.link_chars > 0.8 * element.chars
        )
        if self._is_furniture(element) or is_menu and not element.has_title:
            return ""
        first_block = len(self.blocks)
        hash_parts = [element.tag]
        for child in element.children:
            if isinstance(child, str):
                self._run.append(child)
                hash_parts.append(child.strip())
            else:
                hash_parts.append(self._read(child, in_marked_content))
        digest = xxh3_64_intdigest("\0".join(filter(None, hash_parts))) >> 1
        if is_block:
            self._end_block()
            if len(self.blocks) > first_block:
                self.subtrees.append(
                    Subtree(digest, first_block, len(self.blocks), like_content)
                )
        return f"<{digest}>"

    def _end_block(self) -> None:
        if block := " ".join("".join(self._run).split()):
            self.blocks.append(block)
        self._run.clear()
