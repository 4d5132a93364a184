"""Convert HTML to lines of plain text, with blank lines representing the structural distance between blocks.

Pages are often minified, so source line breaks are ignored. Each block becomes one line, and each layout container
that opens or closes between two blocks adds a blank line. Elements marked as non-content are removed along with their
markup.
"""

import html
import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field
from functools import lru_cache
from itertools import groupby

# HTML tags grouped by how they are handled.
_RAW_TEXT_TAGS = ("script", "style", "title", "textarea", "noscript", "iframe")
_VOID_TAGS = {
    "area",
    "base",
    "br",
    "col",
    "embed",
    "hr",
    "img",
    "input",
    "link",
    "meta",
    "source",
    "track",
    "wbr",
}
_CONTAINER_TAGS = {
    "article",
    "aside",
    "body",
    "center",
    "div",
    "footer",
    "form",
    "header",
    "main",
    "nav",
}
_BLOCK_TAGS = {
    *(
        "address",
        "blockquote",
        "caption",
        "dd",
        "details",
        "dl",
        "dt",
        "figcaption",
        "figure",
        "h1",
        "h2",
        "h3",
        "h4",
    ),
    *(
        "h5",
        "h6",
        "hr",
        "li",
        "ol",
        "p",
        "pre",
        "section",
        "summary",
        "table",
        "td",
        "th",
        "tr",
        "ul",
    ),
}
_IMPLICITLY_CLOSED_TAGS = {"a", "dd", "dt", "li", "option", "td", "th", "tr"}
_NON_CONTENT_TAGS = {
    *(
        "aside",
        "audio",
        "button",
        "canvas",
        "dialog",
        "footer",
        "menu",
        "nav",
        "object",
        "select",
        "svg",
        "template",
    ),
    "video",
}
_HEADING_LEVELS = {f"h{level}": level for level in range(1, 7)}

# ARIA roles, and words in class names and ids, that indicate boilerplate.
_BOILERPLATE_ROLES = {
    "alert",
    "banner",
    "complementary",
    "contentinfo",
    "dialog",
    "navigation",
    "search",
}
_BOILERPLATE_WORDS = {
    *(
        "ad",
        "ads",
        "adsbygoogle",
        "advert",
        "advertisement",
        "adverts",
        "banner",
        "breadcrumb",
        "breadcrumbs",
    ),
    *(
        "comment",
        "commentlist",
        "comments",
        "consent",
        "cookie",
        "cookies",
        "disqus",
        "footer",
        "menu",
        "modal",
        "nav",
    ),
    *(
        "navbar",
        "navigation",
        "newsletter",
        "notice",
        "pagination",
        "popup",
        "promo",
        "related",
        "replies",
        "reply",
    ),
    *(
        "respond",
        "share",
        "sidebar",
        "social",
        "sponsor",
        "sponsored",
        "subscribe",
        "widget",
    ),
}
_HEADER_WORDS = {"header", "masthead"}
# Generic words ignored when matching names: "comments-area" is unambiguous boilerplate, while "comments-open" is not.
_FILLER_WORDS = {
    "area",
    "articles",
    "bar",
    "block",
    "box",
    "container",
    "links",
    "list",
    "posts",
    "section",
    "thread",
}
_COMMENTS_HEADING = re.compile(
    r"(?:\d+ |reader |user )?comments?(?: \(\d+\))?:?|\d+ (?:responses?|repl(?:y|ies))|leave a (?:comment|reply)",
    re.IGNORECASE,
)

_MARKUP = re.compile(
    rf"""<(?:!--.*?(?:-->|\Z)
    |(?P<raw>{"|".join(_RAW_TEXT_TAGS)})(?![^\s/>]).*?(?:</(?P=raw)\s*>|\Z)
    |[!?][^>]*+>?
    |(?P<closes>/?)(?P<name>[a-z][^\s/>]*+)(?P<attributes>(?:[^>=]++|=\s*+(?:"[^"]*+"|'[^']*+')?)*+)>?)""",
    re.ASCII | re.DOTALL | re.IGNORECASE | re.VERBOSE,
)
_ATTRIBUTE = re.compile(r"""([^\s=/]++)(?:\s*+=\s*+("[^"]*+"|'[^']*+'|\S*+))?""")
_OVERLONG_REFERENCE = re.compile(r"&#0*+([0-9]{0,8})[0-9]*+(?<=[0-9]{9})")
_MIN_MENU_LINKS = 3
_MIN_ARTICLE_CHARS = 80


@dataclass(slots=True)
class Line:
    """The text of one block and its position in the page structure.

    ``rank`` is 2 inside an ``<article>``, 1 elsewhere inside ``<main>``, and 0 outside both. ``heading`` is the heading
    level from 1 to 6, or 0. Lines with the same ``container`` are directly inside the same layout element. Lines with
    the same ``region`` are nested at any depth in the same ``<article>``, ``<main>`` or layout cell, or else in the
    same top-level layout element of the body. ``row`` identifies the table row, and is 0 outside table rows.
    """

    text: str = ""
    rank: int = 0
    heading: int = 0
    is_listed: bool = False
    bare_links: int = 0
    container: int = 0
    region: int = 0
    row: int = 0

    @property
    def is_headline(self) -> bool:
        return self.heading == 1


@dataclass(slots=True, eq=False)
class _Element:
    """A parsed HTML element and its boilerplate classification.

    ``suspicion`` is "certain" for definite boilerplate, or "plain", "named" or "header" for likely boilerplate that may
    still wrap the article. ``worst`` is "certain" or "plain" if the element or an ancestor has that classification.
    ``characters`` is the length of its text outside links.
    """

    name: str = ""
    suspicion: str = ""
    rank: int = 0
    in_link: bool = False
    heading: int = 0
    in_code: bool = False
    in_list: bool = False
    in_header: bool = False
    parent: "_Element | None" = field(default=None, repr=False)
    is_container: bool = False
    is_stripped: bool = False
    container: int = 0
    region: int = 0
    row: int = 0
    worst: str = ""
    wraps_article: bool = False
    characters: int = 0


def extract_lines(page: str) -> list[Line]:
    """Return the page's blocks in order, with character references decoded, whitespace collapsed and menus blanked."""
    lines = []
    for _, group in groupby(
        _blocks(_parse(page)), lambda line: (line.bare_links > 0, line.is_listed)
    ):
        group = list(group)
        is_menu = sum(line.bare_links for line in group) >= _MIN_MENU_LINKS
        lines += [Line() for line in group if line.rank < 2] if is_menu else group
    return _strip_comment_section(lines)


def _strip_comment_section(lines: list[Line]) -> list[Line]:
    """Truncate at a comment section heading, unless another section follows in the same container."""
    headline_index = next(
        (index for index, line in enumerate(lines) if line.is_headline), 0
    )
    body_start = next(
        (
            index
            for index in range(headline_index, len(lines))
            if lines[index].text and not lines[index].heading
        ),
        None,
    )
    stop, min_level_by_container = len(lines), {}
    for index in range(
        len(lines) - 1, len(lines) if body_start is None else body_start, -1
    ):
        if (line := lines[index]).heading:
            min_later_level = min_level_by_container.get(
                line.container, len(_HEADING_LEVELS) + 1
            )
            if not _COMMENTS_HEADING.fullmatch(line.text):
                min_level_by_container[line.container] = min(
                    min_later_level, line.heading
                )
            elif line.heading < min_later_level and not line.bare_links:
                stop = index
    return lines[:stop]


def _blocks(events: list[tuple[_Element, str | None]]) -> Iterator[Line]:
    fragments: list[tuple[_Element, str]] = []
    container_boundaries, crossed_block = 0, False
    for element, text in [*events, (_Element("p"), None)]:
        if text is not None:
            if not element.is_stripped and (fragments or text.strip()):
                fragments.append((element, text))
            continue
        if element.parent and element.parent.is_stripped:
            continue
        if fragments:
            yield from (Line() for _ in range(container_boundaries + crossed_block - 1))
            yield _build_line(fragments)
            fragments, container_boundaries, crossed_block = [], 0, False
        if not element.is_container:
            crossed_block = True
        elif not element.is_stripped and element.parent.rank < 2:
            container_boundaries += 1


def _build_line(fragments: list[tuple[_Element, str]]) -> Line:
    first = fragments[0][0]
    link_count = sum(element.in_link for element, _ in fragments)
    if link_count and (
        first.heading == 1
        or any(
            re.search(r"\w", text) for element, text in fragments if not element.in_link
        )
    ):
        link_count = 0
    line_text = " ".join("".join(text for _, text in fragments).split())
    return Line(
        line_text,
        first.rank,
        first.heading,
        first.in_list,
        link_count,
        first.container,
        first.region,
        first.row,
    )


def _parse(page: str) -> list[tuple[_Element, str | None]]:
    """Parse HTML into events: ``(element, text)`` for text fragments and ``(element, None)`` for block boundaries."""
    stack = [_Element()]
    elements = []
    events = []
    open_tag_counts = Counter()

    def close_tag(name: str) -> None:
        while open_tag_counts[name]:
            element = stack.pop()
            open_tag_counts[element.name] -= 1
            if element.name in _BLOCK_TAGS or element.name in _CONTAINER_TAGS:
                events.append((element, None))
            if element.name == name:
                return

    position, after_break = 0, False
    for tag in _MARKUP.finditer(page):
        if text := page[position : tag.start()]:
            events.append((stack[-1], _unescape_html(text)))
            after_break = after_break and text.isspace()
        position, name = tag.end(), (tag["name"] or "").lower()
        if name == "br":
            events.append(
                (_Element("p", parent=stack[-1]), None)
                if after_break
                else (stack[-1], " ")
            )
            after_break = True
        elif name and tag["closes"]:
            close_tag(name)
        elif name:
            is_block = name in _BLOCK_TAGS or name in _CONTAINER_TAGS
            if is_block:
                close_tag("p")
            if name in _IMPLICITLY_CLOSED_TAGS and stack[-1].name == name:
                close_tag(name)
            element = _create_element(name, tag["attributes"], stack[-1])
            elements.append(element)
            if is_block:
                events.append((element, None))
                # A table cell that contains blocks is a layout container; one with only text is a data cell.
                stack[-1].is_container |= stack[-1].name == "td"
            if name not in _VOID_TAGS and not (
                name == "svg" and tag["attributes"].endswith("/")
            ):
                stack.append(element)
                open_tag_counts[name] += 1
    events.append((stack[-1], _unescape_html(page[position:])))

    for element, text in events:
        element.characters += len(text.strip()) if text and not element.in_link else 0
    _strip_boilerplate(stack[0], elements)
    for element_id, element in enumerate(elements, 1):
        element.container = (
            element_id
            if element.is_container and element.parent.rank < 2
            else element.parent.container
        )
        element.region = element_id if _opens_region(element) else element.parent.region
        element.row = element_id if element.name == "tr" else element.parent.row
    return events


def _opens_region(element: _Element) -> bool:
    if element.rank:
        return element.rank > element.parent.rank
    return (
        element.is_container
        and element.name != "body"
        and (element.name == "td" or not element.parent.region)
    )


def _strip_boilerplate(root: _Element, elements: list[_Element]) -> None:
    """Mark suspected boilerplate as stripped, except for elements that wrap the article, regardless of their names.

    The article is located by ``<main>`` and the headline. A headline in an unambiguously named sidebar or comment is
    used only if there is no better signal. If almost no text remains, fall back to the article or headed section with
    the most text.
    """

    def strip_except_wrappers(content_markers: list[_Element]) -> None:
        for element in content_markers:
            while element and not element.wraps_article:
                element.wraps_article, element = True, element.parent
        for element in elements:
            element.is_stripped = element.parent.is_stripped or bool(
                element.suspicion and not element.wraps_article
            )

    candidates = [element for element in elements if element.worst != "certain"]
    headlines = [
        element
        for element in candidates
        if element.name == "h1" and (element.rank or not element.in_header)
    ]
    content_markers = [element for element in headlines if not element.worst]
    if not content_markers and not any(
        element.name == "article" and not element.worst for element in candidates
    ):
        content_markers = headlines[:1]
    strip_except_wrappers(
        content_markers + [element for element in candidates if element.name == "main"]
    )

    remaining_chars = root.characters + sum(
        element.characters for element in elements if not element.is_stripped
    )
    if remaining_chars < _MIN_ARTICLE_CHARS and not any(
        element.rank for element in content_markers
    ):
        for element in reversed(elements):
            element.parent.characters += 0 if element.worst else element.characters
        fallback_markers = [
            element
            for element in candidates
            if element.name in ("article", "h2") and not element.worst
        ]
        sections = [
            marker if marker.name == "article" else marker.parent
            for marker in fallback_markers
        ]
        largest_section = max(
            sections, key=lambda section: section.characters, default=root
        )
        strip_except_wrappers(
            [largest_section]
            if largest_section.characters >= _MIN_ARTICLE_CHARS
            else []
        )


def _create_element(name: str, attributes: str, parent: _Element) -> _Element:
    boilerplate_type, rank, is_home_link = _classify_start_tag(name, attributes)
    # Inside code blocks, class names such as "comment" are only for syntax highlighting.
    if (boilerplate_type == "header" and parent.rank) or (
        boilerplate_type != "certain" and parent.in_code
    ):
        boilerplate_type = ""
    # Following the HTML spec, treat a nested article as a user comment on the outer article.
    if not boilerplate_type and name == "article" and parent.rank == 2:
        boilerplate_type = "named"
    # A heading that only links to the home page is the site name.
    heading = 0 if is_home_link else _HEADING_LEVELS.get(name, parent.heading)
    return _Element(
        name,
        boilerplate_type,
        max(rank, parent.rank),
        in_link=parent.in_link or name == "a",
        heading=heading,
        in_code=parent.in_code or name in ("code", "pre"),
        in_list=parent.in_list or name == "li",
        in_header=parent.in_header or boilerplate_type == "header",
        parent=parent,
        is_container=name in _CONTAINER_TAGS,
        worst=(
            boilerplate_type
            if boilerplate_type in ("certain", "plain") and parent.worst != "certain"
            else parent.worst
        ),
    )


@lru_cache(maxsize=1_024)
def _classify_start_tag(name: str, attributes: str) -> tuple[str, int, bool]:
    """Return a start tag's boilerplate classification, its rank, and whether it links to the home page."""
    attribute_values = {
        key.lower(): value.strip("\"'") for key, value in _ATTRIBUTE.findall(attributes)
    }
    role = attribute_values.get("role", "").lower()
    rank = 2 if "article" in (name, role) else int("main" in (name, role))
    is_home_link = name == "a" and (
        attribute_values.get("href") == "/" or attribute_values.get("rel") == "home"
    )
    return (
        (
            ""
            if name in ("html", "body")
            else _classify_boilerplate(name, role, attribute_values)
        ),
        rank,
        is_home_link,
    )


def _classify_boilerplate(
    name: str, role: str, attribute_values: dict[str, str]
) -> str:
    is_hidden = "hidden" in attribute_values or re.search(
        r"display\s*:\s*none", attribute_values.get("style", "")
    )
    if name in _NON_CONTENT_TAGS or role in _BOILERPLATE_ROLES or is_hidden:
        return "certain"
    class_words = _tokenize_class_names(attribute_values.get("class", ""))
    id_words = _tokenize_class_names(
        attribute_values.get("id", "")
        if name in _CONTAINER_TAGS or name == "section"
        else ""
    )
    if any(
        set() < words - _FILLER_WORDS <= _BOILERPLATE_WORDS
        for words in class_words + id_words
    ):
        return "plain"
    # Ignore other section ids, since they are generated from the heading (e.g. "related-work").
    words = set().union(*class_words, *(id_words if name != "section" else []))
    if name == "form" or words & _BOILERPLATE_WORDS:
        return "named"
    return "header" if name == "header" or words & _HEADER_WORDS else ""


def _tokenize_class_names(attribute_value: str) -> list[set[str]]:
    """Split each class name into words, skipping names such as "has-sidebar" that do not identify the element."""
    names = re.sub(r"\b(?:has|with|no|tag|category)-\S*", "", attribute_value).split()
    return [
        {word.lower() for word in re.findall(r"[A-Z]?[a-z]+|[A-Z]+", name)}
        for name in names
    ]


def _unescape_html(text: str) -> str:
    """Decode HTML character references.

    Python rejects integers with thousands of digits, so overlong references are truncated to an equally invalid value.
    """
    return (
        html.unescape(_OVERLONG_REFERENCE.sub(r"&#0\1", text)) if "&" in text else text
    )
