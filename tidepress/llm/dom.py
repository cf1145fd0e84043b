"""Parse HTML into a tree of block elements and text, pruning boilerplate identified by markup."""

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field
from typing import Any

from tidepress.sources.markup import (
    VOID_ELEMENTS,
    parse_attributes,
    decode_references,
    tokenize_html,
)

TEXT, ARTICLE, MAIN = "#text", "article", "main"
# Other roles: definite boilerplate, likely boilerplate (based on tag, class or id), and headers.
_ASIDE = "aside"
_SUSPECT = "suspect"
_HEADER = "header"

# HTML tags grouped by their role in a page.
PROSE_TAGS = frozenset(
    f"{TEXT} p h1 h2 h3 h4 h5 h6 pre blockquote ul ol dl figure".split()
)
LAYOUT_TAGS = ("div", "td", "tr", "table")
_CONTAINER_TAGS = (
    "div section table thead tbody tfoot tr td th caption li dt dd figcaption".split()
)
_OTHER_BLOCK_TAGS = "address center details summary hgroup fieldset legend".split()
_NON_CONTENT_TAGS = (
    "title nav aside footer menu dialog noscript template iframe svg canvas object audio video "
    "button select textarea label"
).split()
_TAG_ROLES = {
    **dict.fromkeys([*PROSE_TAGS, *_CONTAINER_TAGS, *_OTHER_BLOCK_TAGS], ""),
    **dict.fromkeys(_NON_CONTENT_TAGS, _ASIDE),
    **{"article": ARTICLE, "main": MAIN, "header": _HEADER, "form": _SUSPECT},
}
_ASIDE_LANDMARKS = (
    "navigation banner contentinfo complementary search dialog alertdialog menu"
)
_ARIA_ROLES = {
    **dict.fromkeys(_ASIDE_LANDMARKS.split(), _ASIDE),
    "article": ARTICLE,
    "main": MAIN,
}
# Words in class names and ids that commonly indicate boilerplate.
_BOILERPLATE_NAMES = frozenset(
    "ad ads advert adverts advertisement advertising sponsor sponsored promo banner nav navbar "
    "navigation menu breadcrumb breadcrumbs pager pagination masthead topbar footer foot copyright "
    "sidebar aside widget related recommended share sharing social cookie cookies consent notice "
    "newsletter subscribe signup login popup modal comment comments reply replies".split()
)
# Open elements that each start tag implicitly closes, in addition to <p>.
_IMPLIED_END_TAGS = {
    "li": ("li",),
    **dict.fromkeys(("dt", "dd"), ("dt", "dd")),
    **dict.fromkeys(("td", "th"), ("td", "th")),
    "tr": ("td", "th", "tr"),
}

_RELEVANT_ATTRIBUTE = re.compile(
    r"\s(?:class|id|role|hidden|style|itemprop)\b", re.IGNORECASE
)
_HIDDEN_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)
_NAME_WORD = re.compile(r"[A-Z]?[a-z0-9]+|[A-Z]+")
_NUMBER = re.compile(r"[0-9]{2,}|(?<=[-_])[0-9]")
# As in browsers, elements nested deeper than this are flattened and their text is preserved.
_MAX_DEPTH = 100


@dataclass(eq=False)
class Node:
    """An element or text node. `linked` is the number of characters of `text` inside links."""

    tag: str
    label: str
    role: str = ""
    children: list["Node"] = field(default_factory=list)
    text: str = ""
    linked: int = 0
    slot: Any = None

    def walk(self) -> Iterator["Node"]:
        """Yield this node and its descendants in document order."""
        stack = [self]
        while stack:
            yield (node := stack.pop())
            stack += reversed(node.children)

    def texts(self) -> list["Node"]:
        return [node for node in self.walk() if node.text]


def parse(html: str) -> tuple[str, Node]:
    """Parse an HTML page and return its title and pruned tree."""
    root = _TreeBuilder().build(html)
    title_nodes = [node for node in root.children if node.tag == "title"]
    title = " ".join(leaf.text for node in title_nodes for leaf in node.texts())
    if "<form" in html or "<FORM" in html:
        _preserve_page_form(root)
    _prune(root, within="")
    return title, root


def _preserve_page_form(root: Node) -> None:
    """Treat a form as a plain container if it wraps the whole page, as it does on some sites."""

    def count_chars(node: Node) -> int:
        return sum(len(leaf.text) for leaf in node.texts())

    form = next((node for node in root.walk() if node.tag == "form"), None)
    if (
        form
        and 5 * count_chars(form) > 4 * count_chars(root)
        and any(c.tag == "div" for c in form.children)
    ):
        form.role = ""


def _prune(node: Node, within: str) -> bool:
    """Remove empty and boilerplate descendants, and return whether to keep `node` itself."""
    # Treat a nested article as a reader comment. Keep headers only inside article or main content.
    if node.role == _ASIDE or (node.role, within) in (
        (ARTICLE, ARTICLE),
        (_HEADER, ""),
    ):
        return False
    if node.role == _SUSPECT and (within == ARTICLE or not _wraps_article(node)):
        return False
    if node.role in (ARTICLE, MAIN) and within != ARTICLE:
        within = node.role
    node.children = [
        child for child in node.children if child.text or _prune(child, within)
    ]
    return bool(node.children)


def _wraps_article(node: Node) -> bool:
    """Return whether an element such as `<div class="has-sidebar">` contains the main content."""
    tags_and_roles = {
        name for descendant in node.walk() for name in (descendant.tag, descendant.role)
    }
    return MAIN in tags_and_roles or {"h1", "p"} <= tags_and_roles


def _classify_element(tag: str, attribute_text: str) -> tuple[str, str] | None:
    """Return an element's label and role, or None if it is only inline formatting."""
    role = _TAG_ROLES.get(tag)
    if not _RELEVANT_ATTRIBUTE.search(attribute_text):
        return None if role is None else (tag, role)
    attributes = parse_attributes(attribute_text)
    names = f"{attributes.get('class', '')} {attributes.get('id', '')}".strip()
    # Heading and section ids are often generated from their text, such as "related-work".
    names_to_check = (
        attributes.get("class", "") if tag in PROSE_TAGS - {"ul", "ol"} else names
    )
    words = {word.lower() for word in _NAME_WORD.findall(names_to_check)}
    if "hidden" in attributes or _HIDDEN_STYLE.search(attributes.get("style", "")):
        role = _ASIDE
    elif attributes.get("role") in _ARIA_ROLES:
        role = _ARIA_ROLES[attributes["role"]]
    elif role not in (_ASIDE, MAIN) and words & _BOILERPLATE_NAMES:
        role = _SUSPECT
    elif role == "" and tag not in PROSE_TAGS and "header" in words:
        role = _HEADER
    return None if role is None else (f"{tag} {_NUMBER.sub('', names)}".strip(), role)


class _TreeBuilder:
    def __init__(self):
        self._open = [Node("body", "body")]
        self._open_counts = Counter()
        self._pieces, self._linked = [], 0

    def build(self, html: str) -> Node:
        in_link = False
        for is_end, tag, attribute_text, is_self_closing, text in tokenize_html(html):
            tag = tag and tag.lower()
            if tag == "a":
                in_link = not is_end and "href" in attribute_text.lower()
            if tag in ("br", "hr"):
                self._pieces.append(" ")
            elif (
                tag and tag not in VOID_ELEMENTS and tag not in ("html", "head", "body")
            ):
                if not is_end:
                    self._start(tag, attribute_text)
                if is_end or is_self_closing:
                    self._end(tag)
            if text:
                self._pieces.append(decode_references(text))
                self._linked += in_link and len(self._pieces[-1])
        self._end_text()
        return self._open[0]

    def _start(self, tag: str, attribute_text: str) -> None:
        classification = _classify_element(tag, attribute_text)
        if not classification and not self._open_counts[tag]:
            return
        self._end_text()
        if tag in _TAG_ROLES and tag not in _NON_CONTENT_TAGS:
            while self._open[-1].tag in ("p", *_IMPLIED_END_TAGS.get(tag, ())):
                self._end(self._open[-1].tag)
        node = Node(tag, *classification or (tag,))
        self._open[min(len(self._open) - 1, _MAX_DEPTH)].children.append(node)
        self._open.append(node)
        self._open_counts[tag] += 1

    def _end(self, tag: str) -> None:
        """Close the innermost open element with this tag, along with its open descendants."""
        if self._open_counts[tag] or tag in _TAG_ROLES:
            self._end_text()
        closed_tag = None
        while closed_tag != tag and self._open_counts[tag]:
            closed_tag = self._open.pop().tag
            self._open_counts[closed_tag] -= 1

    def _end_text(self) -> None:
        if self._pieces and (text := " ".join("".join(self._pieces).split())):
            parent = self._open[min(len(self._open) - 1, _MAX_DEPTH)]
            parent.children.append(
                Node(TEXT, TEXT, text=text, linked=min(self._linked, len(text)))
            )
        self._pieces, self._linked = [], 0
