"""Parse HTML into a tree of the content a browser would render, inferring omitted optional tags."""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Collection
from html import unescape

from triplake.llm.html_styles import Styles

# Element categories defined by the HTML standard.
HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
LISTS = frozenset("dir menu ol ul".split())
CELLS = frozenset("td th".split())
ROW_GROUPS = frozenset("tbody tfoot thead".split())
BLOCKS = (HEADINGS | LISTS).union(
    "address article aside blockquote center dd details dialog div dl dt fieldset figcaption figure footer form header "
    "hgroup hr legend li listing main nav p pre search section summary table xmp".split()
)
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_RAW_TEXT_TAGS = frozenset(
    "iframe noembed noframes noscript script style textarea title xmp".split()
)
_HIDDEN_TAGS = (_RAW_TEXT_TAGS - {"textarea", "xmp"}).union(
    "audio canvas datalist defs desc rp template video".split()
)
_SCOPE_TAGS = CELLS | {"button", "caption", "object", "table", "template"}
_TABLE_PARTS = CELLS | ROW_GROUPS | {"caption", "tr"}

# Maps a start tag to (open tags it implicitly closes, scope boundaries that stop the search).
_IMPLIED_END_TAGS = {
    "li": ({"li"}, _SCOPE_TAGS | LISTS),
    "a": ({"a"}, _SCOPE_TAGS | BLOCKS),
    "option": ({"option"}, _SCOPE_TAGS | {"select"}),
    "optgroup": ({"optgroup"}, _SCOPE_TAGS | {"select"}),
    **dict.fromkeys(("dd", "dt"), ({"dd", "dt"}, _SCOPE_TAGS | {"dl"})),
    **dict.fromkeys(("rp", "rt"), ({"rp", "rt"}, _SCOPE_TAGS | {"ruby"})),
    **dict.fromkeys(HEADINGS, (HEADINGS, _SCOPE_TAGS | BLOCKS)),
}

_MARKUP = re.compile(
    r"""<!--(?:-?>|.*?(?:--!?>|\Z))|<(/?)([a-zA-Z][^\s/>]*)((?:[^>=]+|=\s*"[^"]*"|=\s*'[^']*'|=)*)>?|<[!?/][^>]*>?""",
    re.DOTALL,
)
_ATTRIBUTE = re.compile(r"""([^\s/=]+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|(\S*)))?""")
_EMPTY_STYLES = Styles()
_SCREEN_MEDIA_TYPES = {"", "all", "screen"}
_NUMERIC_CHAR_REF = re.compile(r"&#0*([0-9]{1,8})[0-9]*")
_VISIBILITY = {"visible": True, "hidden": False, "collapse": False}
_MAX_DEPTH = 100
_MAX_LOOKBACK = 512


class Element:
    """An HTML element with its ``attributes``, resolved ``style`` and ``children`` (elements and text nodes)."""

    __slots__ = ("attributes", "children", "style", "tag", "visible")

    def __init__(
        self,
        tag: str,
        raw_attrs: str = "",
        visible: bool = True,
        styles: Styles = _EMPTY_STYLES,
    ):
        self.tag = tag
        self.children = []
        self.attributes = {}
        if raw_attrs:
            self.attributes = {
                name.lower(): "".join(value)
                for name, *value in reversed(_ATTRIBUTE.findall(raw_attrs))
            }
        self.style = styles.of(tag, self.attributes)
        self.visible = _VISIBILITY.get(self.style.get("visibility"), visible)

    def is_shown_in(self, parent: Element) -> bool:
        """Return whether the element takes part in layout. Unlike ``visible``, descendants cannot override this."""
        if self.tag in _HIDDEN_TAGS or (parent.is_folded() and self.tag != "summary"):
            return False
        if "display" in self.style:
            return self.style["display"] != "none"
        return "hidden" not in self.attributes and (
            self.tag != "dialog" or "open" in self.attributes
        )

    def is_folded(self) -> bool:
        """Return whether this is a collapsed ``<details>`` element, which shows only its summary."""
        return self.tag == "details" and "open" not in self.attributes


def parse(html: str) -> Element:
    """Parse a page into a tree of rendered elements and visible text. Malformed markup never raises an error.

    A style sheet also applies to the content before it, so pages with relevant style rules are parsed twice.
    """
    html = (
        html.removeprefix("\ufeff")
        .replace("\r\n", "\n")
        .replace("\r", "\n")
        .replace("\0", "")
    )
    first_pass = _build_tree(html, _EMPTY_STYLES)
    styles = Styles(first_pass.sheets)
    return (_build_tree(html, styles) if styles else first_pass).root


def _build_tree(html: str, styles: Styles) -> _TreeBuilder:
    builder, position = _TreeBuilder(styles), 0
    while token := _MARKUP.search(html, position):
        builder.text(_decode_char_refs(html[position : token.start()]))
        position, (closing, name, raw_attrs) = token.end(), token.groups()
        if not name:
            continue
        tag = name.lower()
        if closing:
            builder.end(tag)
        elif builder.start(tag, raw_attrs) and tag in _RAW_TEXT_TAGS:
            end_match = re.compile(rf"</{tag}(?=[\s/>])|\Z", re.IGNORECASE).search(
                html, position
            )
            raw_text = html[position : end_match.start()]
            position = end_match.start()
            builder.text(_decode_char_refs(raw_text) if tag == "textarea" else raw_text)
    builder.text(_decode_char_refs(html[position:]))
    return builder


def _decode_char_refs(text: str) -> str:
    """Decode character references, truncating decimal ones because Python rejects integers with thousands of digits."""
    return unescape(_NUMERIC_CHAR_REF.sub(r"&#\1", text)) if "&" in text else text


class _TreeBuilder:
    """Maintains the stack of open elements. Non-rendered elements go on the stack but are never added to the tree."""

    def __init__(self, styles: Styles):
        self.root = Element("html")
        self.sheets: list[str] = []
        self._styles = styles
        self._stack = [self.root]
        self._open: Counter[str] = Counter()

    def text(self, text: str) -> None:
        parent = self._stack[-1]
        if parent.tag == "style":
            if (
                not self._open["template"]
                and parent.attributes.get("media", "").lower() in _SCREEN_MEDIA_TYPES
            ):
                self.sheets.append(text)
        elif text and parent.visible and not parent.is_folded():
            parent.children.append(text)

    def start(self, tag: str, raw_attrs: str = "") -> bool:
        """Handle a start tag and return whether it left an element open."""
        if tag in ("html", "head", "body", "colgroup") or (
            tag in _TABLE_PARTS and not self._enter_table(tag)
        ):
            return False
        if tag in BLOCKS and self._open["p"]:
            self._close({"p"}, _SCOPE_TAGS)
        if tag in _IMPLIED_END_TAGS:
            self._close(*_IMPLIED_END_TAGS[tag])
        self._push(Element(tag, raw_attrs, self._stack[-1].visible, self._styles))
        if tag in _VOID_TAGS or (
            raw_attrs.endswith("/") and (self._open["svg"] or self._open["math"])
        ):
            self._pop_to(len(self._stack) - 1)
            return False
        return True

    def end(self, tag: str) -> None:
        if tag == "br":
            self.start(tag)
        elif tag == "p":
            if not self._close({tag}, _SCOPE_TAGS):
                self._stack[-1].children.append(Element(tag))
        elif tag in HEADINGS:
            self._close(HEADINGS, _SCOPE_TAGS)
        elif not self._open[tag]:
            return
        elif tag in _TABLE_PARTS or tag in ("table", "template"):
            self._close({tag}, () if tag == "template" else {"table", "template"})
        elif tag in BLOCKS or tag in _SCOPE_TAGS or tag in _HIDDEN_TAGS:
            self._close(
                {tag}, _SCOPE_TAGS | LISTS if tag == "li" else _SCOPE_TAGS - {"button"}
            )
        elif not self._close({tag}, _SCOPE_TAGS | BLOCKS) and (
            depth := self._find({tag}, _SCOPE_TAGS)
        ):
            self._open[self._stack.pop(depth).tag] -= 1

    def _enter_table(self, tag: str) -> bool:
        """Unwind the stack to this table tag's parent, opening a row if needed. Return False outside a table."""
        parent_tags = {"table"} | (
            ROW_GROUPS
            if tag == "tr"
            else ROW_GROUPS | {"tr"} if tag in CELLS else set()
        )
        depth = self._open["table"] and self._find(parent_tags, {"template"})
        if depth:
            self._pop_to(depth + 1)
            if tag in CELLS and self._stack[-1].tag != "tr":
                self._push(Element("tr", visible=self._stack[-1].visible))
        return bool(depth)

    def _push(self, element: Element) -> None:
        """Open an element. At the depth limit, its content is flattened into the parent after an empty placeholder."""
        parent = self._stack[-1]
        if element.is_shown_in(parent):
            if len(self._stack) < _MAX_DEPTH:
                parent.children.append(element)
            else:
                element.children = parent.children
                element.children.append(Element(element.tag))
        self._stack.append(element)
        self._open[element.tag] += 1

    def _find(self, tags: Collection[str], boundary_tags: Collection[str]) -> int:
        """Return the depth of the innermost open element matching ``tags``, or 0 if none is in scope."""
        for depth in range(
            len(self._stack) - 1, max(0, len(self._stack) - _MAX_LOOKBACK), -1
        ):
            if self._stack[depth].tag in tags:
                return depth
            if self._stack[depth].tag in boundary_tags:
                break
        return 0

    def _close(self, tags: Collection[str], boundary_tags: Collection[str]) -> bool:
        depth = self._find(tags, boundary_tags)
        if depth:
            self._pop_to(depth)
        return bool(depth)

    def _pop_to(self, depth: int) -> None:
        while len(self._stack) > depth:
            element = self._stack.pop()
            self._open[element.tag] -= 1
            if element.children is self._stack[-1].children:
                element.children.append(Element(element.tag))
