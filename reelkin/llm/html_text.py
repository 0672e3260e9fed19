"""Layout-preserving conversion of HTML pages to plain text."""

import re
import unicodedata
from collections import defaultdict
from collections.abc import Iterator
from itertools import accumulate
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelkin.llm.frames import with_computed_columns
from reelkin.llm.html_tree import HEADING_TAGS, LIST_TAGS, Box, TreeBuilder, Verbatim
from reelkin.llm.words import split_batches

COLUMN_GAP = 2
# Cap padding so it cannot dominate the output. Wider cells and rows overflow without truncation.
MAX_COLUMN_WIDTH = 80
MAX_ROW_WIDTH = 1000
MAX_COLSPAN = 100

# Block elements that are surrounded by blank lines, and those that are indented.
_SPACED_TAGS = (HEADING_TAGS | LIST_TAGS).union(
    "blockquote dl figure hr p pre table".split()
)
_INDENTED_TAGS = frozenset("blockquote dd".split())

_SPACES = re.compile("  +")
_INTEGER = re.compile(r"\s*(-?[0-9]{1,9})")


class _Cell(NamedTuple):
    first_column: int
    end_column: int
    lines: list[str]
    align: str


def render_pages(pages: DataFrame, html_col: str = "html") -> DataFrame:
    """Add each page's ``title`` and visible ``text``, replacing any columns with those names.

    Block elements start new lines and paragraphs are separated by a blank line. List items get
    markers and hanging indents, table cells are aligned in columns, and preformatted text keeps its
    whitespace. The text excludes scripts, comments, the head, closed dialogs and details, and
    anything hidden by an attribute, an inline style, or a tag, class or id rule in the page's
    embedded style sheets.

    Malformed markup is repaired and never raises an error. A null or empty page produces empty text
    and a null title. Rows are rendered independently, so duplicate rows and all other columns pass
    through.
    """

    def render_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in split_batches(batches, column="html"):
            titles, texts = zip(
                *[render(page or "") for page in chunk["html"].to_pylist()]
            )
            columns = [pa.array(column, pa.string()) for column in (titles, texts)]
            yield pa.record_batch(columns, ["title", "text"])

    return with_computed_columns(
        pages, render_batches, "title string, text string", html=F.col(html_col)
    )


def render(page: str) -> tuple[str | None, str]:
    """Return the title and plain text of an HTML page."""
    tree = TreeBuilder(page)
    return tree.title, "\n".join(_render_box(tree.root)).strip("\n")


def _render_box(box: Box) -> list[str]:
    """Render a box's inline text and child blocks as lines, in document order."""
    if box.tag == "table":
        return _render_table(box)
    lines, inline_nodes, needs_blank_line = [], [], False
    markers = _markers(box)

    def append_lines(new_lines: list[str]) -> None:
        nonlocal needs_blank_line
        if new_lines:
            if needs_blank_line and lines and lines[-1] and new_lines[0]:
                lines.append("")
            lines.extend(new_lines)
            needs_blank_line = False

    for child in box.children:
        if not isinstance(child, Box):
            inline_nodes.append(child)
            continue
        if inline_nodes:
            append_lines(_render_inline_text(inline_nodes))
            inline_nodes = []
        child_lines = _render_box(child)
        if child.tag == "li":
            child_lines = _apply_hanging_indent(next(markers), child_lines)
        elif child.tag in _INDENTED_TAGS or (
            child.tag in LIST_TAGS and box.tag in LIST_TAGS
        ):
            child_lines = _apply_hanging_indent("  ", child_lines)
        is_nested_list = child.tag in LIST_TAGS and (
            box.tag == "li" or box.tag in LIST_TAGS
        )
        has_margin = child.tag in _SPACED_TAGS and not is_nested_list
        needs_blank_line |= has_margin
        append_lines(child_lines)
        needs_blank_line |= has_margin
    if inline_nodes:
        append_lines(_render_inline_text(inline_nodes))
    return lines


def _render_inline_text(inline_nodes: list[str | Verbatim]) -> list[str]:
    """Render inline text as lines, collapsing whitespace except in ``Verbatim`` nodes."""
    parts, pending_text = [], []
    for node in [*inline_nodes, Verbatim("")]:
        if isinstance(node, str):
            pending_text.append(node)
            continue
        text = "".join(pending_text)
        for whitespace_char in "\n\t\r\f":
            text = text.replace(whitespace_char, " ")
        text = _SPACES.sub(" ", text) if "  " in text else text
        at_line_start = not parts or parts[-1].endswith("\n")
        parts += filter(None, [text.lstrip(" ") if at_line_start else text, node.text])
        pending_text = []
    lines = [
        line.rstrip(" ") for line in "".join(parts).replace("\xa0", " ").split("\n")
    ]
    return lines if lines[-1] else lines[:-1]


def _get_int_attribute(box: Box, attribute: str, default: int) -> int:
    match = _INTEGER.match(box.attributes.get(attribute, ""))
    return int(match[1]) if match else default


def _markers(box: Box) -> Iterator[str]:
    """Yield the bullet or number marker for each list item in a box."""
    items = [
        child for child in box.children if isinstance(child, Box) and child.tag == "li"
    ]
    step = -1 if "reversed" in box.attributes else 1
    number = _get_int_attribute(box, "start", 1 if step > 0 else len(items))
    for item in items:
        number = _get_int_attribute(item, "value", number)
        yield f"{number}. " if box.tag == "ol" else "- "
        number += step


def _apply_hanging_indent(marker: str, lines: list[str]) -> list[str]:
    indents = [marker, *[" " * len(marker)] * (len(lines) - 1)]
    return [(indent + line).rstrip(" ") for indent, line in zip(indents, lines)]


def _display_width(line: str) -> int:
    """Return the number of columns a line occupies in a fixed-width font."""
    if line.isascii():
        return len(line)
    num_wide = sum(
        unicodedata.east_asian_width(character) in "WF" for character in line
    )
    return (
        len(line)
        + num_wide
        - sum(unicodedata.combining(character) > 0 for character in line)
    )


def _render_table(table: Box) -> list[str]:
    lines = [
        line
        for child in table.children
        if child.tag != "tr"
        for line in _render_box(child)
    ]
    rows = list(
        _build_cell_grid([child for child in table.children if child.tag == "tr"])
    )
    cells = [cell for row in rows for cell in row]
    widths = [0] * max([cell.end_column for cell in cells], default=0)
    for start_col, end_col, cell_lines, _ in sorted(
        cells, key=lambda cell: cell.end_column
    ):
        required_width = (
            min(max(map(_display_width, cell_lines)), MAX_COLUMN_WIDTH) + COLUMN_GAP
        )
        widths[end_col - 1] += max(required_width - sum(widths[start_col:end_col]), 0)
    offsets = [min(offset, MAX_ROW_WIDTH) for offset in accumulate(widths, initial=0)]

    for row in rows:
        line_parts, line_widths = defaultdict(list), defaultdict(int)
        for start_col, end_col, cell_lines, align in row:
            for line_idx, line in enumerate(cell_lines):
                width = _display_width(line)
                free_width = max(
                    offsets[end_col] - offsets[start_col] - COLUMN_GAP - width, 0
                )
                start = offsets[start_col] + {
                    "right": free_width,
                    "center": free_width // 2,
                }.get(align, 0)
                padding = max(
                    start - line_widths[line_idx],
                    COLUMN_GAP if line_widths[line_idx] else 0,
                )
                line_parts[line_idx] += [" " * padding, line]
                line_widths[line_idx] += padding + width
        lines += ["".join(parts).rstrip(" ") for parts in line_parts.values()]
    return lines


def _build_cell_grid(rows: list[Box]) -> Iterator[list[_Cell]]:
    """Yield each row's non-empty cells, positioned to account for ``rowspan`` and ``colspan``."""
    next_free_row: dict[int, int] = {}
    for row_idx, row in enumerate(rows):
        cells, start_col = [], 0
        for cell in row.children:
            while next_free_row.get(start_col, 0) > row_idx:
                start_col += 1
            end_col = start_col + min(
                max(_get_int_attribute(cell, "colspan", 1), 1), MAX_COLSPAN
            )
            end_row = row_idx + (_get_int_attribute(cell, "rowspan", 1) or len(rows))
            next_free_row |= dict.fromkeys(
                range(start_col, min(end_col, MAX_ROW_WIDTH)), end_row
            )
            if cell_lines := _render_box(cell):
                align = cell.attributes.get("align", row.attributes.get("align", ""))
                cells.append(_Cell(start_col, end_col, cell_lines, align.lower()))
            start_col = end_col
        yield cells
