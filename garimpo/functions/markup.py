"""Parse an HTML page and extract the text that a browser would display.

Spark's built-in XPath functions require well-formed XML and cannot distinguish a missing element
from an empty one. This module parses real-world HTML into an `ElementTree` that can be queried by
path. It closes unclosed elements and drops hidden text. Style sheets are not applied, and
formatting tags that cross a block boundary are not reopened after the block.
"""

import re
from html import entities, unescape
from itertools import pairwise
from urllib.parse import urljoin
from xml.etree.ElementTree import Element, TreeBuilder

_INSIDE_TAG = r"""(?:[^>=]++|=\s*"[^"]*+"?|=\s*'[^']*+'?|=)*+"""
# Matches text followed by a tag, a comment, a non-rendered element, or a truncated tag.
_TOKEN = re.compile(
    rf"""((?:[^<]++|<(?![a-z!?/]))*+)
    (?: <(script|style|title|textarea|noscript|iframe|template)(?=[\s/>]){_INSIDE_TAG}
        .*?(?:</\2(?=[\s/>])[^>]*>?|\Z)
      | <(/?)([a-z][^\s/>]*+)({_INSIDE_TAG})>
      | <!--(?:-?>|.*?(?:--!?>|\Z))
      | </?[a-z].*
      | <[^>]*>?
      | \Z)""",
    re.ASCII | re.DOTALL | re.IGNORECASE | re.VERBOSE,
)
_ATTRIBUTE = re.compile(
    r"""([^\s/=]+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|(\S*)))?""", re.ASCII
)
_ENTITY = re.compile(r"&(#\w+;?|[a-zA-Z0-9]++(?:;|(?!=)))")
# `unescape` fails on numbers with thousands of digits. Eight digits already exceed the Unicode range.
_LONG_NUMERIC_ENTITY = re.compile(r"&#(?=[0-9]{9})0*([0-9]{1,8})[0-9]*")
_DISPLAY_NONE = re.compile(r"(?:^|;)\s*display\s*:\s*none\s*(?:!|;|$)", re.IGNORECASE)
_FOREIGN_ELEMENT = re.compile(
    r"<(svg|math)(?=[\s/>])(?:[^<>]*+(?<=/)>|.*?(?:</\1|\Z))", re.I | re.DOTALL
)
_SELF_CLOSING_HIDDEN_TAG = re.compile(
    r"<(?:script|style|title)(?=[\s/])[^<>]*+(?<=/)>", re.I
)
_PATH_STEP = re.compile(r"((?:\.//)?[^/\[]+(?:\[@[^\]]*\])?)(?:\[(\d+)\])?")

# Sentinel value of `hidden` for elements that inherit it from an ancestor.
_INHERITED = "\0"

# Element categories from the HTML standard.
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta source track wbr".split()
)
_HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
_BLOCK_TAGS = _HEADING_TAGS | frozenset(
    "address article aside blockquote center dd details dialog div dl dt fieldset figcaption "
    "figure footer form header hgroup hr li main menu nav ol p pre section summary table ul".split()
)
_SCOPE_TAGS = frozenset("button caption object table td th".split())
_FORMATTING_TAGS = frozenset(
    "a b big code em font i nobr s small strike strong tt u".split()
)
_FOREIGN_TAGS = frozenset(("math", "svg"))
_STRUCTURAL_TAGS = _BLOCK_TAGS | _SCOPE_TAGS
_LIST_ITEM_SCOPE_TAGS = _STRUCTURAL_TAGS - {"address", "div", "p"}

# Tag -> (open elements it closes, scope boundaries that stop the search).
_CLOSED_BY_START = {
    "li": ({"li"}, _LIST_ITEM_SCOPE_TAGS),
    "a": ({"a"}, _STRUCTURAL_TAGS),
    "tr": ({"tr"}, {"table"}),
    **dict.fromkeys(("dd", "dt"), ({"dd", "dt"}, _LIST_ITEM_SCOPE_TAGS)),
    **dict.fromkeys(("td", "th"), ({"td", "th"}, {"table"})),
}
_CLOSED_BY_END = {
    **{tag: ({tag}, _SCOPE_TAGS) for tag in _STRUCTURAL_TAGS},
    **{tag: ({tag}, {"table"}) for tag in ("table", "tbody", "tfoot", "thead", "tr")},
    **dict.fromkeys(_HEADING_TAGS, (_HEADING_TAGS, _SCOPE_TAGS)),
    "li": ({"li"}, _SCOPE_TAGS | {"ol", "ul"}),
}


def _decode_entity(entity: re.Match) -> str:
    is_known = entity[1] in entities.html5 or entity[1].startswith("#")
    return unescape(entity[0]) if is_known else entity[0]


def _parse_attributes(raw_attributes: str) -> dict[str, str]:
    attributes = {}
    for name, *value in _ATTRIBUTE.findall(raw_attributes):
        attributes.setdefault(name.lower(), _ENTITY.sub(_decode_entity, "".join(value)))
    if "style" in attributes and _DISPLAY_NONE.search(attributes["style"]):
        attributes["hidden"] = ""
    return attributes


def parse(html: str) -> Element:
    """Parse HTML and return the body element.

    Hidden elements are kept without their text and marked `hidden`. `br` becomes "\\n".
    """
    builder = TreeBuilder()
    stack = [builder.start("body", {})]
    html, foreign_count = _FOREIGN_ELEMENT.subn(
        lambda match: _SELF_CLOSING_HIDDEN_TAG.sub("", match[0]), html
    )

    def close_in_scope(tags, boundary_tags) -> bool:
        for depth in range(len(stack) - 1, 0, -1):
            if stack[depth].tag in tags:
                while len(stack) > depth:
                    builder.end(stack.pop().tag)
                return True
            if stack[depth].tag in boundary_tags:
                break
        return False

    def open_element(tag: str, attributes: dict[str, str]) -> None:
        if tag in _CLOSED_BY_START:
            close_in_scope(*_CLOSED_BY_START[tag])
        if tag in _BLOCK_TAGS:
            if foreign_count:
                close_in_scope(_FOREIGN_TAGS, _STRUCTURAL_TAGS | {"foreignobject"})
            close_in_scope(("p",), _STRUCTURAL_TAGS)
            if tag in _HEADING_TAGS and stack[-1].tag in _HEADING_TAGS:
                builder.end(stack.pop().tag)
        element = builder.start(tag, attributes)
        if stack[-1].get("hidden") is not None:
            element.attrib.setdefault("hidden", _INHERITED)
        if tag not in _VOID_TAGS:
            stack.append(element)
            return
        if tag == "br" and element.get("hidden") is None:
            builder.data("\n")
        builder.end(tag)

    def close_formatting_element(tag: str) -> None:
        """Close a formatting element, reparenting any unclosed blocks in it and keeping them open."""
        previous_stack = stack.copy()
        close_in_scope((tag,), _SCOPE_TAGS)
        to_reparent = [
            pair
            for pair in pairwise(previous_stack[len(stack) :])
            if pair[1].tag in _BLOCK_TAGS
        ]
        formatting_attributes = previous_stack[len(stack)].attrib if to_reparent else {}
        for parent, block in to_reparent:
            parent.remove(block)
        for _, block in to_reparent:
            open_element(
                block.tag,
                {name: v for name, v in block.attrib.items() if v != _INHERITED},
            )
            builder.start(tag, formatting_attributes)
            wrapper = builder.end(tag)
            wrapper.text, wrapper[:] = block.text, list(block)

    for text, _, end_slash, tag, raw_attributes in _TOKEN.findall(
        _LONG_NUMERIC_ENTITY.sub(r"&#\1", html)
    ):
        if text and stack[-1].get("hidden") is None:
            builder.data(unescape(text).replace("\n", " "))
        if not tag:
            continue
        tag = tag.lower()
        if tag in ("html", "head", "body"):
            stack[0].attrib.update(_parse_attributes(raw_attributes))
        elif not end_slash or tag == "br":
            open_element(
                tag, _parse_attributes(raw_attributes) if raw_attributes else {}
            )
            if (
                foreign_count
                and raw_attributes.endswith("/")
                and any(node.tag in _FOREIGN_TAGS for node in stack)
            ):
                close_in_scope((tag,), _STRUCTURAL_TAGS)
        elif stack[-1].tag == tag:
            builder.end(stack.pop().tag)
        elif tag in _FORMATTING_TAGS:
            close_formatting_element(tag)
        elif (
            not close_in_scope(*_CLOSED_BY_END.get(tag, ((tag,), _STRUCTURAL_TAGS)))
            and tag == "p"
        ):
            open_element(tag, {})
            builder.end(stack.pop().tag)
    while stack:
        builder.end(stack.pop().tag)
    return builder.close()


def find_all(element: Element, path: str) -> list[Element]:
    """Run `Element.findall` one path step at a time to avoid indexing the page for each `[n]`."""
    matches = [element]
    for step, position in _PATH_STEP.findall(path):
        selection = slice(int(position) - 1, int(position)) if position else slice(None)
        matches = [
            match for parent in matches for match in parent.findall(step)[selection]
        ]
    return matches


def find(element: Element, path: str) -> Element | None:
    """Return the first match for `path`, or the element itself if the path is empty."""
    return next(iter(find_all(element, path)), None) if path else element


def visible_text(element: Element | None) -> str | None:
    """Return the element's text with whitespace collapsed, or None if it is missing or hidden."""
    if element is None or element.get("hidden") is not None:
        return None
    lines = "".join(element.itertext()).split("\n")
    return "\n".join(" ".join(line.split()) for line in lines).strip()


def sibling_texts(
    body: Element, parent_path: str, tag: str, inner: str, first: int
) -> list[str]:
    """Return the texts at `parent_path/tag[j]/inner` from j = `first` until one is missing."""
    matches = {}
    for parent in find_all(body, parent_path):
        for position, sibling in enumerate(parent.findall(tag), 1):
            if matches.get(position) is None:
                matches[position] = find(sibling, inner)
    texts = []
    while (text := visible_text(matches.get(first + len(texts)))) is not None:
        texts.append(text)
    return texts


def link_target(link: Element | None, page_url: str) -> str | None:
    """Resolve a link's URL and drop the fragment. Return None if the link or `href` is missing."""
    href = None if link is None else link.get("href")
    if href is None:
        return None
    try:
        return urljoin(page_url, href.strip()).partition("#")[0]
    except ValueError:
        return href.partition("#")[0]
