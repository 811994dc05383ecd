"""Extract the visible text of web pages with text-mode browser layout: blocks, lists and aligned tables."""

from __future__ import annotations

import re
import string
import unicodedata
from collections import defaultdict
from collections.abc import Iterator
from itertools import accumulate, zip_longest

import pyarrow as pa
from pyspark.sql import Column

from triplake.llm.batches import to_python_strings, apply_text_udf
from triplake.llm.html_tree import (
    BLOCKS,
    CELLS,
    HEADINGS,
    LISTS,
    ROW_GROUPS,
    Element,
    parse,
)

MAX_ALIGNED_WIDTH = 60

_PARAGRAPH_TAGS = (
    HEADINGS
    | LISTS
    | {"blockquote", "dl", "figure", "hr", "listing", "p", "pre", "table", "xmp"}
)
_LINE_BREAK_TAGS = BLOCKS | CELLS | {"caption", "option", "tr"}
_PREFORMATTED_TAGS = {"listing", "pre", "textarea", "xmp"}
_INDENTED_TAGS = {"blockquote", "dd"}
_SPACE_RUNS = re.compile("  +")
_NUMBER = re.compile(r"\s*(-?[0-9]{1,9})")
_BULLET = "- "
_COLUMN_GAP = 2
_MAX_SPAN = 64
# Roman numeral values, covering numbers up to 3,999.
_ROMAN = dict(
    m=1000, cm=900, d=500, cd=400, c=100, xc=90, l=50, xl=40, x=10, ix=9, v=5, iv=4, i=1
)

Cell = tuple[int, int, list[str]]


def extract_visible_text(html: Column | str) -> Column:
    """Convert HTML to plain text, returning an empty string if the page is null or has no visible text.

    Paragraphs, headings, lists and tables are separated by a blank line; other blocks start a new line. List items
    get a dash, number or letter and are indented by level. Table cells are padded into columns, with the width used for
    alignment capped at ``MAX_ALIGNED_WIDTH``. Whitespace is collapsed except in preformatted text. Scripts, templates
    and content unconditionally hidden by an attribute, inline style or embedded style sheet are omitted. External
    style sheets are not fetched. Malformed markup never raises an error.
    """
    return apply_text_udf(
        html,
        lambda pages: pa.array(map(render, to_python_strings(pages)), pa.string()),
        "string",
    )


def render(html: str) -> str:
    """Render a single page as plain text. See ``extract_visible_text`` for the layout rules."""
    return "\n".join(_render_lines(parse(html).children))


def _render_lines(nodes: list[Element | str]) -> list[str]:
    builder = _LineBuilder()
    builder.add(nodes, preformatted=False)
    return builder.finish()


class _LineBuilder:
    """Accumulates output lines, deferring line breaks and spaces until more text follows."""

    def __init__(self):
        self._lines: list[list[str]] = []
        self._breaks, self._space = 1, False
        self._indent, self._marker = "", ""
        self._lists: list[_ListMarkers] = []

    def finish(self) -> list[str]:
        return ["".join(parts).rstrip(" ") for parts in self._lines]

    def add(self, nodes: list[Element | str], preformatted: bool) -> None:
        for node in nodes:
            if not isinstance(node, str):
                self._element(node, preformatted)
            elif preformatted:
                self._verbatim(node.split("\n"))
            else:
                self._collapsed(node)

    def _element(self, element: Element, preformatted: bool) -> None:
        tag, margin = element.tag, self._margin(element)
        if "white-space" in element.style:
            preformatted = element.style["white-space"].startswith("pre")
        elif tag in _PREFORMATTED_TAGS:
            preformatted = True
            if element.children and isinstance(element.children[0], str):
                element.children[0] = element.children[0].removeprefix("\n")
        self._breaks = max(self._breaks, margin)
        if tag == "br":
            self._breaks += 1
        elif tag == "table":
            self._verbatim(_render_table(element))
        elif tag in LISTS:
            self._lists.append(_ListMarkers(element))
            self.add(element.children, preformatted)
            self._lists.pop()
        elif margin and (tag == "li" or tag in _INDENTED_TAGS):
            self._hanging(
                element,
                self._next_marker(element) if tag == "li" else "  ",
                preformatted,
            )
        else:
            self.add(element.children, preformatted)
        self._breaks = max(self._breaks, margin)

    def _margin(self, element: Element) -> int:
        """Return the number of line breaks required before and after the element."""
        display = element.style.get("display", "")
        if display.startswith("inline") and element.tag != "table":
            return 0
        if element.tag in _PARAGRAPH_TAGS:
            return 1 if element.tag in LISTS and self._lists else 2
        return int(
            element.tag in _LINE_BREAK_TAGS
            or display in ("block", "flex", "grid", "list-item")
        )

    def _next_marker(self, item: Element) -> str:
        return self._lists[-1].take(item) if self._lists else _BULLET

    def _hanging(self, element: Element, marker: str, preformatted: bool) -> None:
        """Render an element with a hanging indent, prefixing its first line with ``marker``."""
        indent, outer_marker = self._indent, self._marker
        self._indent, self._marker = (
            indent + " " * len(marker),
            (outer_marker or indent) + marker,
        )
        self.add(element.children, preformatted)
        self._indent, self._marker = indent, self._marker and outer_marker

    def _collapsed(self, text: str) -> None:
        text = _SPACE_RUNS.sub(
            " ", text.replace("\n", " ").replace("\t", " ").replace("\f", " ")
        )
        self._space |= text.startswith(" ")
        self._write(text.strip(" "))
        self._space |= text.endswith(" ")

    def _verbatim(self, lines: list[str]) -> None:
        for index, line in enumerate(lines):
            self._breaks += index > 0
            self._write(line)

    def _write(self, text: str) -> None:
        if not text:
            return
        if self._breaks:
            if self._lines:
                self._lines.extend([] for _ in range(self._breaks - 1))
            self._lines.append([self._marker or self._indent])
        elif self._space:
            self._lines[-1].append(" ")
        self._lines[-1].append(text)
        self._breaks, self._space, self._marker = 0, False, ""


class _ListMarkers:
    """Generates the item markers for one list, following its direction and numbering style."""

    def __init__(self, element: Element):
        self._numerals = (
            element.attributes.get("type", "1") if element.tag == "ol" else None
        )
        self._step, start = 1, 1
        if "reversed" in element.attributes:
            self._step = -1
            start = sum(
                not isinstance(node, str) and node.tag == "li"
                for node in element.children
            )
        self._next = _parse_int_attribute(element, "start", start)

    def take(self, item: Element) -> str:
        if self._numerals is None:
            return _BULLET
        number = _parse_int_attribute(item, "value", self._next)
        self._next = number + self._step
        return f"{_format_numeral(number, self._numerals)}. "


def _format_numeral(number: int, list_type: str) -> str:
    """Format a number as letters (``a``, ``A``) or Roman numerals (``i``, ``I``), falling back to digits."""
    numeral = ""
    if list_type in ("a", "A"):
        while number > 0:
            number, letter_index = divmod(number - 1, 26)
            numeral = string.ascii_lowercase[letter_index] + numeral
    elif list_type in ("i", "I") and 0 < number < 4000:
        for symbol, value in _ROMAN.items():
            count, number = divmod(number, value)
            numeral += symbol * count
    return (numeral.upper() if list_type.isupper() else numeral) or str(number)


def _parse_int_attribute(element: Element, attribute: str, default: int) -> int:
    match = _NUMBER.match(element.attributes.get(attribute, ""))
    return int(match[1]) if match else default


def _render_table(table: Element) -> list[str]:
    """Render a table as aligned columns. The caption and any content outside cells come first, as in a browser."""
    non_cell_nodes: list[Element | str] = []
    rows = list(_layout_cells(_rows(table, non_cell_nodes)))
    starts = _column_starts([cell for row in rows for cell in row])
    lines = _render_lines(non_cell_nodes)
    for row in rows:
        for texts in zip_longest(*(cell_lines for _, _, cell_lines in row)):
            parts, line_width = [], 0
            for (column, _, _), text in zip(row, texts):
                if text:
                    padding = max(
                        starts[column] - line_width, _COLUMN_GAP if parts else 0
                    )
                    parts += [" " * padding, text]
                    line_width += padding + _display_width(text)
            lines.append("".join(parts))
    return lines


def _rows(
    parent: Element, non_cell_nodes: list[Element | str]
) -> Iterator[list[Element]]:
    cells = []
    for node in parent.children:
        tag = None if isinstance(node, str) else node.tag
        if tag in CELLS:
            cells.append(node)
        elif tag == "tr" or tag in ROW_GROUPS:
            yield from _rows(node, non_cell_nodes)
        else:
            non_cell_nodes.append(node)
    if cells:
        yield cells


def _layout_cells(rows: Iterator[list[Element]]) -> Iterator[list[Cell]]:
    """Yield each row's cells as ``(first column, colspan, lines)``, skipping columns occupied by earlier rowspans."""
    next_free_row: dict[int, int] = {}
    for row_index, cells in enumerate(rows):
        column, row_layout = 0, []
        for cell in cells:
            while next_free_row.get(column, 0) > row_index:
                column += 1
            colspan, rowspan = (
                min(max(_parse_int_attribute(cell, name, 1), 1), _MAX_SPAN)
                for name in ("colspan", "rowspan")
            )
            next_free_row.update(
                dict.fromkeys(range(column, column + colspan), row_index + rowspan)
            )
            row_layout.append((column, colspan, _render_lines(cell.children)))
            column += colspan
        yield row_layout


def _column_starts(cells: list[Cell]) -> list[int]:
    """Return each column's start offset. A cell that spans several columns widens the last one if needed."""
    widths: dict[int, int] = defaultdict(int)
    for column, colspan, lines in sorted(cells, key=lambda cell: cell[1]):
        min_width = (
            min(max(map(_display_width, lines)), MAX_ALIGNED_WIDTH) + _COLUMN_GAP
            if lines
            else 0
        )
        widths[column + colspan - 1] += max(
            0, min_width - sum(widths[column + offset] for offset in range(colspan))
        )
    return [0, *accumulate(widths[column] for column in range(max(widths, default=0)))]


def _display_width(text: str) -> int:
    """Return the width of the text in terminal columns."""
    if text.isascii():
        return len(text)
    return sum(
        (
            0
            if unicodedata.combining(char)
            else 1 + (unicodedata.east_asian_width(char) in "WF")
        )
        for char in text
    )
