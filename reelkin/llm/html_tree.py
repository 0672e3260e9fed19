"""Parse HTML into a tree of visible block boxes, handling optional start and end tags.

Inline elements do not create boxes: they only affect the visibility of their text.
"""

import html
import re
from collections import defaultdict
from collections.abc import Iterable
from dataclasses import dataclass
from typing import NamedTuple

# Boxes nested beyond this depth are flattened, preserving only their text and line breaks.
MAX_DEPTH = 96

# Element names by their role in the HTML standard's parsing and rendering rules.
HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
LIST_TAGS = frozenset("dir menu ol ul".split())
CELL_TAGS = frozenset("td th".split())
_TABLE_SECTION_TAGS = frozenset("thead tbody tfoot".split())
_TABLE_PART_TAGS = CELL_TAGS | _TABLE_SECTION_TAGS | {"caption", "tr"}
_PREFORMATTED_TAGS = frozenset("listing plaintext pre textarea xmp".split())
_BLOCK_TAGS = (HEADING_TAGS | LIST_TAGS | _TABLE_PART_TAGS | _PREFORMATTED_TAGS).union(
    "address article aside blockquote center dd details dialog div dl dt fieldset figcaption "
    "figure footer form header hgroup hr legend li main nav option p search section summary "
    "table".split()
)
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_RAW_TEXT_TAGS = (
    "iframe noembed noframes noscript script style textarea title xmp".split()
)
_HIDDEN_TAGS = frozenset(
    "audio canvas datalist defs desc iframe noembed noframes noscript rp script style template "
    "title video".split()
)
_SCOPE_TAGS = ("caption", "table", "td", "th", "template")
# Maps a start tag to (tags it implicitly closes, scope boundaries that stop the search).
_IMPLIED_END_TAGS = {
    "a": (["a"], _BLOCK_TAGS),
    "li": (["li"], (*LIST_TAGS, *_SCOPE_TAGS)),
    **dict.fromkeys(["dd", "dt"], (["dd", "dt"], ("dl", *_SCOPE_TAGS))),
    **dict.fromkeys(["option", "optgroup"], (["option"], ("select", *_SCOPE_TAGS))),
    **dict.fromkeys(["rp", "rt"], (["rp", "rt"], ("ruby", *_SCOPE_TAGS))),
}

_MARKUP = re.compile(
    r"""<(/?)([a-zA-Z][^\s/>]*+)((?:[^>=]++|=\s*+(?:"[^"]*+"?|'[^']*+'?)?)*+)>?"""
    r"|<!--(?:-?>|.*?(?:--!?>|\Z))|<[!?/][^>]*+>?",
    re.DOTALL,
)
_ATTRIBUTE = re.compile(r"""([^\s/=]+)(?:\s*+=\s*+(?:"([^"]*)"|'([^']*)'|(\S*)))?""")
_RAW_TEXT_ENDS = {
    tag: re.compile(rf"</{tag}(?=[\s/>])|\Z", re.IGNORECASE) for tag in _RAW_TEXT_TAGS
}
_STYLE_SHEET = re.compile(
    r"<style\b[^<>]*+>(.*?)(?:</style|\Z)", re.IGNORECASE | re.DOTALL
)
_CSS_COMMENT = re.compile(r"/\*.*?(?:\*/|\Z)", re.DOTALL)
_DECLARATION = re.compile(
    r"(?<![\w-])(display|visibility|white-space|text-align)\s*:\s*([\w-]+)"
)


class Box(NamedTuple):
    """A block box with ordered children: text, :class:`Verbatim` text and nested boxes."""

    tag: str
    attributes: dict[str, str]
    children: list


class Verbatim(NamedTuple):
    """Text whose whitespace is preserved when rendered."""

    text: str


@dataclass(slots=True)
class _Element:
    """An open element. Content goes to ``box``, or to ``outside`` if misplaced in a table."""

    tag: str
    box: Box
    outside: Box | None = None
    depth: int = 0
    last_block: int = 0
    displayed: bool = True
    visible: bool = True
    verbatim: bool = False
    folded: bool = False


class TreeBuilder:
    """Parses one HTML page into ``root`` and ``title`` in linear time."""

    def __init__(self, page: str):
        self.root = Box("body", {}, [])
        self.title: str | None = None
        self._stack = [_Element("", self.root)]
        self._places: dict[str, list[int]] = defaultdict(list)
        self._rules = _parse_style_rules(page)
        self._read(page.lstrip("\ufeff").replace("\r\n", "\n").replace("\0", ""))

    def _read(self, page: str) -> None:
        position = 0
        while markup := _MARKUP.search(page, position):
            if markup.start() > position:
                self._add_text(html.unescape(page[position : markup.start()]))
            position = markup.end()
            closing, tag, attributes = markup.groups()
            tag = (tag or "").lower()
            if closing:
                self._end(tag)
            elif tag:
                self._start(tag, attributes)
                if tag in _PREFORMATTED_TAGS and page.startswith("\n", position):
                    position += 1
                if tag in _RAW_TEXT_ENDS:
                    end = _RAW_TEXT_ENDS[tag].search(page, position).start()
                    self._add_raw_text(tag, page[position:end])
                    position = end
        self._add_text(html.unescape(page[position:]))

    def _add_raw_text(self, tag: str, text: str) -> None:
        if tag == "title" and self.title is None and not self._places["svg"]:
            self.title = " ".join(html.unescape(text).split())
        elif tag in _PREFORMATTED_TAGS:
            self._add_text(html.unescape(text) if tag == "textarea" else text)

    def _add_text(self, text: str) -> None:
        parent = self._stack[-1]
        if parent.displayed and not parent.folded:
            text = text if parent.visible else " "
            box = parent.outside or parent.box
            box.children.append(Verbatim(text) if parent.verbatim else text)

    def _start(self, tag: str, raw_attributes: str) -> None:
        if tag in ("html", "head", "body", "colgroup"):
            return
        if tag in _TABLE_PART_TAGS:
            if not self._make_way_in_table(tag):
                return
        elif tag in _BLOCK_TAGS and tag not in ("option", "textarea"):
            self._close(["p"], ("button", *_SCOPE_TAGS))
        if tag in _IMPLIED_END_TAGS:
            self._close(*_IMPLIED_END_TAGS[tag])
        elif tag in HEADING_TAGS and self._stack[-1].tag in HEADING_TAGS:
            self._close(HEADING_TAGS, ())
        is_foreign = (
            tag in ("svg", "math") or self._places["svg"] or self._places["math"]
        )
        self._open(tag, _parse_attributes(raw_attributes) if raw_attributes else {})
        if tag in _VOID_TAGS or (is_foreign and raw_attributes.endswith("/")):
            self._close_from(len(self._stack) - 1)

    def _make_way_in_table(self, tag: str) -> bool:
        """Apply the end tags and row implied by a table part. Return False outside a table."""
        table_index = self._latest(["table"])
        if table_index <= self._latest(["template"]):
            return False
        parent_tags = (
            [*_TABLE_SECTION_TAGS, "tr"]
            if tag in CELL_TAGS
            else _TABLE_SECTION_TAGS if tag == "tr" else []
        )
        self._close_from(max(table_index, self._latest(parent_tags)) + 1)
        if tag in CELL_TAGS and self._stack[-1].tag != "tr":
            self._open("tr", {})
        return True

    def _open(self, tag: str, attributes: dict[str, str]) -> None:
        parent = self._stack[-1]
        stack_index = len(self._stack)
        style = (
            self._style(tag, attributes) if self._rules or "style" in attributes else {}
        )
        is_hidden = "hidden" in attributes or (
            tag == "dialog" and "open" not in attributes
        )
        default_display = (
            "none" if is_hidden else "block" if tag in _BLOCK_TAGS else "inline"
        )
        display = style.get("display", default_display)
        can_display = parent.displayed and (tag == "summary" or not parent.folded)
        element = _Element(
            tag,
            parent.box if tag in _TABLE_PART_TAGS else parent.outside or parent.box,
            parent.outside if tag == "tr" or tag in _TABLE_SECTION_TAGS else None,
            parent.depth,
            last_block=stack_index if tag in _BLOCK_TAGS else parent.last_block,
            displayed=can_display and display != "none" and tag not in _HIDDEN_TAGS,
            visible=parent.visible,
            verbatim=parent.verbatim or tag in _PREFORMATTED_TAGS,
            folded=tag == "details" and "open" not in attributes,
        )
        if style.get("visibility") in ("visible", "hidden", "collapse"):
            element.visible = style["visibility"] == "visible"
        if "white-space" in style:
            element.verbatim = style["white-space"].startswith(("pre", "break"))
        if "text-align" in style:
            attributes["align"] = style["text-align"]
        self._stack.append(element)
        self._places[tag].append(stack_index)

        if not element.displayed or tag in _TABLE_SECTION_TAGS:
            return
        is_inline = display.startswith(("inline", "contents"))
        if tag == "br":
            element.box.children.append(Verbatim("\n"))
        elif tag == "table" or tag in _TABLE_PART_TAGS or not is_inline:
            self._add_box(element, Box(tag, attributes, []))

    @staticmethod
    def _add_box(element: _Element, box: Box) -> None:
        siblings = element.box.children
        element.depth += 1
        # If a table has a box, its rows and cells get boxes too, even beyond MAX_DEPTH.
        if element.depth > MAX_DEPTH and element.box.tag not in ("table", "tr"):
            siblings.append(Box("div", {}, []))
            return
        if box.tag == "table":
            element.outside = Box("div", {}, [])
            siblings.append(element.outside)
        siblings.append(box)
        element.box = box

    def _end(self, tag: str) -> None:
        if tag == self._stack[-1].tag:
            self._close_from(len(self._stack) - 1)
        elif tag == "br":
            self._start("br", "")
        elif tag == "p":
            if not self._close(["p"], ("button", *_SCOPE_TAGS)):
                self._open("p", {})
                self._end("p")
        elif tag == "table" or tag in _TABLE_PART_TAGS:
            self._close([tag], ("table", "template"))
        elif tag in _BLOCK_TAGS or tag in ("button", "select"):
            self._close(HEADING_TAGS if tag in HEADING_TAGS else [tag], _SCOPE_TAGS)
        elif tag in _HIDDEN_TAGS or self._latest([tag]) > self._stack[-1].last_block:
            self._close([tag], ())

    def _latest(self, tags: Iterable[str]) -> int:
        """Return the stack index of the innermost open element in ``tags``, or 0 if none."""
        indices_by_tag = self._places
        return max(
            [indices_by_tag[tag][-1] for tag in tags if indices_by_tag[tag]], default=0
        )

    def _close(self, tags: Iterable[str], scope: Iterable[str]) -> bool:
        stack_index = self._latest(tags)
        in_scope = stack_index > 0 and stack_index >= self._latest(scope)
        if in_scope:
            self._close_from(stack_index)
        return in_scope

    def _close_from(self, stack_index: int) -> None:
        while len(self._stack) > stack_index:
            element = self._stack.pop()
            self._places[element.tag].pop()
            if element.depth > max(MAX_DEPTH, self._stack[-1].depth):
                (element.outside or element.box).children.append(Box("div", {}, []))

    def _style(self, tag: str, attributes: dict[str, str]) -> dict[str, str]:
        """Merge matching CSS declarations by increasing specificity, with the inline style last."""
        class_selectors = [f".{name}" for name in attributes.get("class", "").split()]
        id_selector = f"#{attributes.get('id', '')}"
        style = {}
        for selectors in (
            [tag],
            class_selectors,
            [tag + name for name in class_selectors],
            [id_selector],
            [tag + id_selector],
        ):
            declarations = [
                item for name in selectors for item in self._rules.get(name, {}).items()
            ]
            style |= {name: value for name, (_, value) in sorted(declarations)}
        return style | dict(_DECLARATION.findall(attributes.get("style", "").lower()))


def _parse_attributes(raw_attributes: str) -> dict[str, str]:
    """Parse a start tag's attributes, keeping the first value of any duplicate name."""
    return {
        name.lower(): "".join(values)
        for name, *values in _ATTRIBUTE.findall(raw_attributes)[::-1]
    }


def _parse_style_rules(page: str) -> dict[str, dict[str, tuple[int, str]]]:
    """Return the last ``(source order, value)`` per selector and property, ignoring at-rules."""
    css = _CSS_COMMENT.sub("", " ".join(_STYLE_SHEET.findall(page)))
    rules, depth, selectors = {}, 0, ""
    parts = re.split("([{}])", css)
    for source_order, (text, brace) in enumerate(zip(parts[0::2], parts[1::2])):
        if brace == "{" and not depth:
            selectors = text.rpartition(";")[2]
        elif brace == "}" and depth == 1:
            for name, value in dict(_DECLARATION.findall(text.lower())).items():
                for selector in selectors.split(","):
                    rules.setdefault(selector.strip(), {})[name] = source_order, value
        depth = max(depth + (1 if brace == "{" else -1), 0)
    return rules
