"""The visible text of web pages, laid out as a browser would show it.

A tree builder supplies the tags that authors leave out. Rendering the tree keeps what is
visible anywhere on the page: paragraphs are set apart by empty lines, list items carry
their marks, and the cells of a table stand in columns.
"""

from __future__ import annotations

import html
import re
from dataclasses import dataclass, field

import pyarrow as pa
from pyspark.sql import DataFrame

from .frames import with_text_columns

#: Elements without content.
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: Elements whose content is not markup.
RAW = frozenset("script style textarea title xmp iframe noembed noframes".split())
#: Elements that a browser does not show.
HIDDEN = frozenset("head script style template noscript title iframe noembed noframes datalist object audio video canvas svg".split())
#: Blocks with an empty line around them, and blocks that only begin a line.
SPACED = frozenset("p h1 h2 h3 h4 h5 h6 blockquote pre table ul ol dl figure hr".split())
BLOCK = SPACED | frozenset("address article aside body dd details dialog div dt fieldset figcaption footer form header hgroup html legend li main menu nav optgroup option search section summary tr caption tbody thead tfoot".split())
#: A start tag closes open elements of these names, but not beyond the given borders.
_CLOSES = {
    "li": ({"li"}, {"ul", "ol", "menu"}),
    "dt": ({"dt", "dd"}, {"dl"}), "dd": ({"dt", "dd"}, {"dl"}),
    "td": ({"td", "th"}, {"table"}), "th": ({"td", "th"}, {"table"}),
    "tr": ({"tr", "td", "th", "caption"}, {"table"}),
    "tbody": ({"thead", "tbody", "tfoot", "tr", "caption"}, {"table"}), "thead": ({"caption"}, {"table"}), "tfoot": ({"thead", "tbody", "tr"}, {"table"}),
    "option": ({"option"}, {"select"}), "optgroup": ({"option", "optgroup"}, {"select"}), "body": ({"head"}, {"html"}),
}
#: Parts of a table that hold only other parts; browsers put other content before the table.
_FRAME = frozenset("table thead tbody tfoot tr".split())
_PARTS = _FRAME | frozenset("caption colgroup col td th".split())
#: What a head may hold; anything else ends it and begins the body.
_IN_HEAD = frozenset("title meta link style script base noscript template basefont bgsound noframes".split())
#: A deeper element becomes a sibling, as in browsers.
MOST_DEPTH = 200
#: A cell wider than this does not widen its column.
WIDEST_COLUMN = 60

_BLANK = " \t\n\r\f"
_SPACE = re.compile(f"[{_BLANK}]+")
_TAG_NAME = re.compile(rf"[a-zA-Z][^{_BLANK}/>]*")
#: White space and slashes before an attribute, its name, and the sign that a value follows.
_ATTRIBUTE = re.compile(rf"[{_BLANK}/]*([^{_BLANK}/>][^{_BLANK}/>=]*)?([{_BLANK}]*=[{_BLANK}]*)?")
_UNQUOTED = re.compile(rf"[^{_BLANK}>]*")
#: Browsers let a cell cover no more columns.
MOST_COLUMNS = 1000


@dataclass
class Element:
    """An element with its children, which are elements or texts."""

    name: str
    visible: bool = True
    children: list = field(default_factory=list)
    columns: int = 1
    rows: int = 1


def _next_tag(page: str, at: int) -> tuple[int, int, bool, str, dict[str, str]]:
    """The next tag from `at` on: where it begins and ends, whether it is an end tag, name and attributes.

    Comments and declarations have no name. What never ends reaches to the end of the
    page. As in browsers a quote opens a value only directly after "=". The scan never
    goes back, so its time grows with the page only.
    """
    size = len(page)
    while (begin := page.find("<", at)) >= 0:
        closing = page.startswith("/", begin + 1)
        name = _TAG_NAME.match(page, begin + 1 + closing)
        if name:
            break
        if closing or page.startswith(("!", "?"), begin + 1):
            mark = "-->" if page.startswith("<!--", begin) else ">"
            end = page.find(mark, begin + 2)
            return begin, size if end < 0 else end + len(mark), False, "", {}
        at = begin + 1
    else:
        return size, size, False, "", {}
    at, attributes = name.end(), {}
    while True:
        found = _ATTRIBUTE.match(page, at)
        at = found.end()
        value = ""
        if found[1] and found[2]:
            if page.startswith(('"', "'"), at):
                end = page.find(page[at], at + 1)
                if end < 0:
                    return begin, size, False, "", {}
                value, at = page[at + 1 : end], end + 1
            else:
                rest = _UNQUOTED.match(page, at)
                value, at = rest[0], rest.end()
        if found[1]:
            attributes.setdefault(found[1].lower(), value)
        elif at >= size:
            return begin, size, False, "", {}
        elif page[at] == ">":
            return begin, at + 1, closing, name[0].lower(), attributes


def _is_invisible(attributes: dict[str, str]) -> bool:
    """Whether the attributes of a start tag hide the element: hidden itself, or its style."""
    rules = (rule.partition(":") for rule in html.unescape(attributes.get("style", "")).lower().split(";"))
    style = {key.strip(): value.replace("!important", "").strip() for key, _, value in rules}
    return "hidden" in attributes or style.get("display") == "none" or style.get("visibility") == "hidden"


def _span(attributes: dict[str, str], name: str, most: int) -> int:
    """How many columns or rows a cell covers; 0 rows are all that follow."""
    digits = re.match(r"\s*(\d{1,9})", attributes.get(name, ""), re.A)
    return min(int(digits[1]) or (most if name == "rowspan" else 1), most) if digits else 1


def _open_table(stack: list[Element]) -> int:
    """Where in `stack` the table stands whose next part may begin; 0 in a cell, a caption or outside tables."""
    for depth in range(len(stack) - 1, 0, -1):
        if stack[depth].name in ("td", "th", "caption"):
            return 0
        if stack[depth].name == "table":
            return depth
    return 0


def _append(stack: list[Element], node: Element | str) -> None:
    """Adds a node to the innermost open element, or before the table if it can't stand in that part of one."""
    part = node.name in _PARTS if isinstance(node, Element) else not node.strip(_BLANK)
    table = 0 if part or stack[-1].name not in _FRAME else _open_table(stack)
    if table:
        stack[table - 1].children.insert(-1, node)
    else:
        stack[-1].children.append(node)


def parse(page: str) -> Element:
    """The element tree of a page. Unknown end tags are ignored, open elements end with their parents."""
    root = Element("#page")
    stack, at = [root], 0
    while at < len(page):
        begin, end, closing, name, attributes = _next_tag(page, at)
        if page_text := html.unescape(page[at:begin]):
            if stack[-1].name == "head" and page_text.strip(_BLANK):
                stack.pop()
            _append(stack, page_text)
        at = end
        if not name:
            continue
        if closing:
            if name == "p" and all(e.name != "p" for e in stack):
                stack[-1].children.append(Element("p"))
            border = {"table"} if name not in ("table", "html", "body") else set()
            for depth in range(len(stack) - 1, 0, -1):
                if stack[depth].name == name:
                    del stack[depth:]
                    break
                if stack[depth].name in border:
                    break
            continue
        if stack[-1].name == "head" and name not in _IN_HEAD:
            stack.pop()
        closes, borders = _CLOSES.get(name, ({"p"}, {"table", "td", "th", "li", "button"}) if name in BLOCK else (set(), set()))
        for depth in range(len(stack) - 1, 0, -1):
            if stack[depth].name in borders:
                break
            if stack[depth].name in closes:
                del stack[depth:]
        if name in _PARTS or name == "form":
            table = _open_table(stack)
            if table and name == "form":
                continue  # it stays empty, and the cells after it belong to the row
            if table and name == "table":
                del stack[table:]
            while table and name != "table" and stack[-1].name not in _FRAME:
                stack.pop()
        if stack[-1].name in _FRAME - {"tr"} and name in ("td", "th"):
            stack[-1].children.append(Element("tr"))
            stack.append(stack[-1].children[-1])
        if len(stack) > MOST_DEPTH:
            stack.pop()
        element = Element(name, name not in HIDDEN and not _is_invisible(attributes))
        if name in ("td", "th"):
            element.columns, element.rows = _span(attributes, "colspan", MOST_COLUMNS), _span(attributes, "rowspan", 65534)
        _append(stack, element)
        if name in RAW:
            end = re.compile(rf"</{name}\s*>", re.I).search(page, at)
            content = page[at : end.start() if end else len(page)]
            element.children.append(html.unescape(content) if name == "textarea" else content)
            at = end.end() if end else len(page)
        elif name not in VOID:
            stack.append(element)
    return root


class _Layout:
    """Lines of text with collapsed white space and pending empty lines."""

    def __init__(self):
        self.lines, self.line, self.gap = [], "", 0

    def text(self, text: str, exact: bool) -> None:
        if exact:
            first, *rest = text.replace("\r\n", "\n").split("\n")
            self._add(first)
            for line in rest:
                self.end(exact=True)
                self._add(line)
            return
        text = _SPACE.sub(" ", text)
        self._add(text.lstrip(" ") if not self.line or self.line.endswith(" ") else text)

    def _add(self, text: str) -> None:
        if text and not self.line and self.gap:
            if self.lines:
                self.lines += [""] * (self.gap - 1)
            self.gap = 0
        self.line += text

    def end(self, spaced: bool = False, exact: bool = False) -> None:
        """Ends the line; `spaced` asks for an empty line before what follows."""
        if self.line.strip() or exact:
            self.lines.append(self.line.rstrip())
            self.gap = 1
        self.line = ""
        self.gap = max(self.gap, 2 if spaced else 1)

    def result(self) -> list[str]:
        self.end()
        return self.lines


def _inside(element: Element, exact: bool = False) -> list[str]:
    layout = _Layout()
    for child in element.children:
        _render(child, layout, exact)
    return layout.result()


def _rows(element: Element) -> list[list[tuple[list[str], int, int]]]:
    """The visible rows of a table, each cell as its lines and the columns and rows that it covers."""
    rows = []
    for child in element.children:
        if isinstance(child, Element) and child.visible:
            if child.name == "tr":
                rows.append([(_inside(c), c.columns, c.rows) for c in child.children if isinstance(c, Element) and c.visible and c.name in ("td", "th")])
            elif child.name in ("thead", "tbody", "tfoot"):
                rows += _rows(child)
            else:
                rows.append([(_inside(child), 1, 1)])
        elif isinstance(child, str) and child.strip():
            rows.append([([_SPACE.sub(" ", child).strip()], 1, 1)])
    return rows


def _table(element: Element) -> list[str]:
    """The lines of a table; a cell stands where its first column begins."""
    placed, widths, taken, lines = [], {}, {}, []
    for number, row in enumerate(_rows(element)):
        column, cells = 0, []
        for cell, across, down in row:
            while taken.get(column, 0) > number:  # a cell above reaches down to here
                column += 1
            cells.append((column, cell))
            own = max((len(x) for x in cell if len(x) <= WIDEST_COLUMN), default=0) if across == 1 else 0
            widths[column] = max(widths.get(column, 0), own)
            if down > 1:
                taken.update((c, number + down) for c in range(column, column + across))
            column += across
        placed.append(cells)
    starts, at = {}, 0
    for column in sorted(widths):
        starts[column], at = at, at + widths[column] + 2
    for cells in placed:
        for level in range(max((len(cell) for _, cell in cells), default=0)):
            line = ""
            for column, cell in cells:
                if level < len(cell) and cell[level]:
                    line = (line + "  " if line else "").ljust(starts[column]) + cell[level]
            lines.append(line.rstrip())
    return lines


def _render(node: Element | str, layout: _Layout, exact: bool) -> None:
    if isinstance(node, str):
        layout.text(node, exact)
    elif node.visible and node.name == "br":
        layout.end(exact=True)
    elif node.visible:
        spaced, block = node.name in SPACED, node.name in BLOCK
        if block:
            layout.end(spaced)
        if node.name == "table":
            layout.text("\n".join(_table(node)), True)
        elif node.name in ("ul", "ol", "menu"):
            number = 0
            for child in node.children:
                if isinstance(child, Element) and child.name == "li" and child.visible:
                    number += 1
                    mark = f"{number}. " if node.name == "ol" else "- "
                    first, *rest = _inside(child) or [""]
                    layout.text("\n".join([mark + first, *(" " * len(mark) + line if line else "" for line in rest)]), True)
                    layout.end()
                else:
                    _render(child, layout, exact)
        else:
            for child in node.children:
                _render(child, layout, exact or node.name in ("pre", "textarea"))
        if block:
            layout.end(spaced)


def page_text(page: str | None) -> str | None:
    """The visible text of a page; null stays null, a page without visible text gives an empty one."""
    return None if page is None else "\n".join(_inside(parse(page))).strip("\n")


def extract_text(pages: DataFrame, page: str = "html") -> DataFrame:
    """`pages` with the column text, which replaces one of that name."""
    compute = lambda column: [pa.array([page_text(x) for x in column.to_pylist()], pa.string())]
    return with_text_columns(pages, "text string", compute, page)
