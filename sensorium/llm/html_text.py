"""Text of web pages as a reader sees it.

Tags open and close elements as in a browser: those that authors leave out are
implied. Every visible text is kept, navigation and notices too; what scripts,
styles, comments or hidden elements hold is not. Blocks start new lines,
paragraphs are set apart, list items carry their marks, and the cells of a table
stand in columns.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from html.parser import HTMLParser

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from sensorium.sources.tables import read_table

#: Elements without content.
VOID = frozenset("area base br col embed hr img input link meta source track wbr".split())
#: Elements that may stand in a head; the start of any other ends it.
IN_HEAD = frozenset("base link meta title style script noscript noframes template".split())
#: Elements whose content is never shown, or not as it stands: of a select, only options are.
UNSEEN = frozenset("head title script style template noscript datalist object audio video canvas iframe select".split())
#: Elements that stand on lines of their own, and those with an empty line around them.
BLOCKS = frozenset("address article aside body center dd details div dl dt fieldset figcaption figure footer form "
                   "header html li main nav section summary tr caption legend".split())
SPACED = frozenset("blockquote h1 h2 h3 h4 h5 h6 hr menu ol p pre table ul".split())
CELLS = frozenset(("td", "th"))
#: Open elements that the start of an element closes, and the elements beyond which it closes none.
CLOSES = {"li": ({"li"}, {"ul", "ol", "menu"}), "dt": ({"dt", "dd"}, {"dl"}), "dd": ({"dt", "dd"}, {"dl"}),
          "td": (CELLS, {"table"}), "th": (CELLS, {"table"}), "tr": ({"tr"}, {"table"}),
          "thead": ({"thead", "tbody", "caption"}, {"table"}), "tbody": ({"thead", "tbody", "caption"}, {"table"}),
          "tfoot": ({"thead", "tbody", "caption"}, {"table"}), "body": ({"head"}, set()),
          "option": ({"option"}, {"select", "datalist"}), "select": ({"select"}, set()), "input": ({"select"}, set()),
          "textarea": ({"select"}, set())}
#: Elements whose white space is kept.
KEPT = frozenset(("pre", "textarea"))
#: Columns and rows that a cell may span, and the longest line that still aligns with other cells.
MOST_COLUMNS, MOST_ROWS, WIDE = 50, 1000, 60
_PARAGRAPH = ({"p"}, {"table", "td", "th", "caption", "button", "select"})
_SPACES = re.compile(r"[ \t\n\r\f]+")
_SEVERAL = re.compile(r"[ \t\n\r\f]*\+?0*([2-9]|1[0-9])")
_NUMBER = re.compile(r"[ \t\n\r\f]*([+-]?[0-9]{1,9})")
_HIDDEN = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.I)


class Column:
    """Lines of text that grow downwards: a page or one cell of a table."""

    def __init__(self) -> None:
        self.lines: list[str] = []
        self.line: list[str] = []
        self.indent: list[str] = []
        self.mark = ""
        self.gap = False

    def write(self, text: str) -> None:
        """Add running text; white space at the start of a line or after other white space is dropped."""
        text = _SPACES.sub(" ", text)
        if text[:1] == " " and (not self.line or self.line[-1][-1:] == " "):
            text = text[1:]
        if text:
            self.line.append(text)

    def end_line(self, gap: bool = False, always: bool = False) -> None:
        text = "".join(self.line).rstrip(" ")
        self.line = []
        if text or always:
            self.put(text)
        self.gap |= gap

    def put(self, line: str) -> None:
        if self.gap and self.lines:
            self.lines.append("")
        self.gap = False
        lead = "".join(self.indent)
        if self.mark:
            lead, self.mark = lead[:-len(self.mark)] + self.mark, ""
        self.lines.append((lead + line).rstrip())


#: A table cell with the columns and rows it spans.
Cell = tuple[Column, int, int]


def number_in(given: dict[str, str | None], name: str, default: int) -> int:
    """The whole number that an attribute starts with."""
    found = _NUMBER.match(given.get(name) or "")
    return int(found[1]) if found else default


class Choice:
    """The options of a select: a list box shows all of them, any other the chosen one."""

    def __init__(self, given: dict[str, str | None], depth: int) -> None:
        self.boxed = "multiple" in given or bool(_SEVERAL.match(given.get("size") or ""))
        self.depth = depth
        self.texts: list[str] = []
        self.labels: list[str] = []
        self.chosen: int | None = None
        self.first: int | None = None
        self.barred = self.within = False

    def start(self, tag: str, given: dict[str, str | None], hidden: bool) -> None:
        if tag == "optgroup":
            self.barred, self.within = "disabled" in given, False
        elif tag == "option":
            self.within = not (self.boxed and hidden)
            if "selected" in given:
                self.chosen = len(self.texts)
            elif self.first is None and not self.barred and "disabled" not in given:
                self.first = len(self.texts)
            self.texts.append("")
            self.labels.append(given.get("label") or "" if self.within else "")

    def end(self, tag: str) -> None:
        if tag in ("option", "optgroup"):
            self.within = False
            self.barred &= tag == "option"

    def shown(self) -> list[str]:
        texts = [label or text for label, text in zip(self.labels, self.texts)]
        at = self.first if self.chosen is None else self.chosen
        return texts if self.boxed else [] if at is None else [texts[at]]


class Page(HTMLParser):
    """Builds the tree of open elements and writes text as it comes."""

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.open: list[str] = []
        self.held: Counter[str] = Counter()  # how often each element is open
        self.unseen = 0
        self.choice: Choice | None = None
        self.columns = [Column()]
        self.tables: list[list[list[Cell]]] = []
        self.counts: list[int | None] = []

    def parse_marked_section(self, i: int, report: int = 1) -> int:
        """A browser takes ``<![...>`` for a comment."""
        return self.parse_bogus_comment(i)

    def end_head(self) -> None:
        """Close a head that has no end tag, once something comes that belongs to the body."""
        while self.open and self.open[-1] == "head":
            self.leave()

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag not in IN_HEAD:
            self.end_head()
        for closed, limit in ([CLOSES[tag]] if tag in CLOSES else []) + [_PARAGRAPH] * (tag in BLOCKS or tag in SPACED):
            self.close_latest(closed, limit)
        given = dict(attrs)
        concealed = "hidden" in given or bool(_HIDDEN.search(given.get("style") or ""))
        hidden = tag in UNSEEN or concealed
        if tag in VOID:
            if not self.unseen and not hidden:
                self.void(tag, given)
            return
        self.open.append(tag)
        self.held[tag] += 1
        if self.choice:
            self.choice.start(tag, given, hidden)
        elif tag == "select" and not self.unseen and not concealed:
            self.choice = Choice(given, len(self.open))
        if self.unseen or hidden:
            self.unseen += 1
            return
        column = self.columns[-1]
        if tag in BLOCKS or tag in SPACED:
            column.end_line(tag in SPACED and not (tag in ("ul", "ol") and self.held["li"] > 0))
        if tag in ("ul", "ol", "menu"):
            self.counts.append(number_in(given, "start", 1) if tag == "ol" else None)
        elif tag == "li":
            number = self.counts[-1] if self.counts else None
            if number is not None:
                number = number_in(given, "value", number)
                self.counts[-1] = number + 1
            column.mark = "- " if number is None else f"{number}. "
            column.indent.append(" " * len(column.mark))
        elif tag in ("blockquote", "dd"):
            column.indent.append("    ")
        elif tag == "table":
            self.tables.append([])
        elif tag == "tr" and self.tables:
            self.tables[-1].append([])
        elif tag in CELLS and self.tables:
            if not self.tables[-1]:
                self.tables[-1].append([])
            self.columns.append(Column())
            across = min(max(number_in(given, "colspan", 1), 1), MOST_COLUMNS)
            down = number_in(given, "rowspan", 1)
            self.tables[-1][-1].append((self.columns[-1], across, min(max(down, 1), MOST_ROWS) if down else MOST_ROWS))

    def void(self, tag: str, given: dict[str, str | None]) -> None:
        if tag == "br":
            self.columns[-1].end_line(always=True)
        elif tag == "hr":
            self.columns[-1].end_line(gap=True)
        elif tag == "input" and (given.get("type") or "").lower() in ("submit", "reset", "button"):
            self.columns[-1].write(f" {given.get('value') or ''} ")

    def handle_endtag(self, tag: str) -> None:
        if self.choice:
            self.choice.end(tag)
        if self.held[tag]:
            self.close_latest({tag}, {"td", "th", "table"} - {tag} if tag not in ("table", "tr", "tbody") else set())

    def close_latest(self, tags: set[str] | frozenset[str], limit: set[str] | frozenset[str]) -> None:
        """Close the innermost open element of ``tags`` and all within it, unless one of ``limit`` is in between."""
        if not any(self.held[tag] for tag in tags):
            return
        for at in range(len(self.open) - 1, -1, -1):
            if self.open[at] in tags:
                while len(self.open) > at:
                    self.leave()
                return
            if self.open[at] in limit:
                return

    def leave(self) -> None:
        """Close the innermost open element."""
        tag = self.open.pop()
        self.held[tag] -= 1
        if self.unseen:
            self.unseen -= 1
            if self.choice and not self.unseen:
                self.choose(self.choice)
                self.choice = None
            return
        column = self.columns[-1]
        if tag in BLOCKS or tag in SPACED or tag in CELLS:
            column.end_line(tag in SPACED and not (tag in ("ul", "ol") and self.held["li"] > 0))
        if tag in ("ul", "ol", "menu"):
            self.counts.pop()
        elif tag in ("li", "blockquote", "dd"):
            column.indent.pop()
            column.mark = ""
        elif tag in CELLS and self.tables:
            self.columns.pop()
        elif tag == "table":
            for line in table_lines(self.tables.pop()):
                self.columns[-1].put(line)
            self.columns[-1].gap = True

    def choose(self, choice: Choice) -> None:
        """Write what a select shows: a list box in lines of its own, a chosen option within the text."""
        column = self.columns[-1]
        if choice.boxed:
            column.end_line()
        for text in choice.shown():
            column.write(f" {text} ")
            if choice.boxed:
                column.end_line()

    def handle_data(self, data: str) -> None:
        if data.strip(" \t\n\r\f"):
            self.end_head()
        if self.unseen:
            if self.choice and self.choice.within and UNSEEN.isdisjoint(self.open[self.choice.depth:]):
                self.choice.texts[-1] += data
            return
        if any(self.held[tag] for tag in KEPT):
            first, *rest = data.split("\n")
            self.columns[-1].line.append(first)
            for line in rest:
                self.columns[-1].end_line(always=True)
                self.columns[-1].line.append(line)
        else:
            self.columns[-1].write(data)

    def text(self) -> str:
        self.close()
        while self.open:
            self.leave()
        self.columns[0].end_line()
        return "\n".join(self.columns[0].lines).strip("\n")


def placed_cells(rows: list[list[Cell]]) -> Iterator[list[tuple[int, Column]]]:
    """The cells of each row with the number of the column they start in, spans of earlier cells respected."""
    taken: dict[int, int] = {}  # last row of a cell above that reaches down in each column
    for r, row in enumerate(rows):
        at, found = 0, []
        for cell, across, down in row:
            while taken.get(at, -1) >= r:
                at += 1
            found.append((at, cell))
            if down > 1:
                taken.update((at + i, r + down - 1) for i in range(across))
            at += across
        yield found


def table_lines(rows: list[list[Cell]]) -> Iterator[str]:
    """The rows of a table with cells aligned in columns.

    The cells of a row with a very long line stand one below the other instead, and
    don't widen any column, so a page laid out by tables does not turn into padding.
    """
    placed = [(row, any(len(line) > WIDE for _, cell in row for line in cell.lines)) for row in placed_cells(rows)]
    widths: dict[int, int] = {}
    for (row, wide), own in zip(placed, rows):
        for (at, cell), (_, across, _) in zip(row, own):
            if not wide and cell.lines and across == 1:
                widths[at] = max(widths.get(at, 0), *map(len, cell.lines))
    starts, start = {}, 0
    for at in sorted(widths):
        starts[at], start = start, start + widths[at] + 2
    for row, wide in placed:
        if wide:
            for _, cell in row:
                yield from cell.lines
            continue
        for k in range(max((len(cell.lines) for _, cell in row), default=0)):
            line = ""
            for at, cell in row:
                if k < len(cell.lines):
                    line = (line + "  " * bool(line)).ljust(starts.get(at, 0)) + cell.lines[k]
            yield line.rstrip()


def visible_text(html: str | None) -> str:
    """The text that a page shows; empty for a null page."""
    page = Page()
    page.feed(html or "")
    return page.text()


def rendered(pages: DataFrame) -> DataFrame:
    """``page_id``, ``url`` and visible ``text`` of every row of ``pages`` (which also has ``html``)."""

    def render(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = pa.array([visible_text(html.as_py()) for html in batch.column(2)], pa.string())
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), texts], ["page_id", "url", "text"])

    return pages.select("page_id", "url", "html").mapInArrow(render, "page_id bigint, url string, text string")


def page_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The visible text of every web page."""
    return rendered(read_table(spark, tables_dir, "pages"))
