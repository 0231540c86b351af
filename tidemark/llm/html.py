"""Visible text of web pages, laid out as a browser would.

Tags are read in order into a tree of boxes. Tags that authors leave out are
implied, as browsers do: a new list item ends the one before, a block ends an
open paragraph. When a box closes, its lines go into the one around it: blocks
on lines of their own, lists with their marks, table cells in aligned columns.
An inline element has no lines of its own: what it holds, blocks too, flows into
the block around it. Hidden elements leave nothing.
"""

from __future__ import annotations

import re
from collections import Counter
from html import unescape
from itertools import zip_longest

from pyspark.sql import DataFrame

from tidemark.functions.shipping import ship_with_tasks
from tidemark.llm.batches import add_column

ship_with_tasks(__name__)

_words = lambda text: frozenset(text.split())

VOID = _words("area base br col embed hr img input link meta source track wbr")
#: Elements whose content is text up to their own end tag.
RAW = _words("script style textarea title xmp iframe noembed noframes")
UNSEEN = _words("head script style template noscript iframe noembed noframes datalist object audio video canvas svg title select")
#: What can stand in a head; any other tag or text ends it.
IN_HEAD = _words("base basefont bgsound link meta title noscript noframes style script template")
#: Blocks with a blank line around them, and those without.
APART = _words("p h1 h2 h3 h4 h5 h6 ul ol menu dl table pre blockquote figure hr form fieldset")
BLOCK = APART | _words("html body div section article aside header footer nav main address li dt dd figcaption details summary tr caption thead tbody tfoot td th center legend")
#: An opening tag ends these, if they are open inside the nearest of the bounds.
ENDS = {
    "li": (_words("li"), _words("ul ol menu")),
    "dt": (_words("dt dd"), _words("dl")), "dd": (_words("dt dd"), _words("dl")),
    "td": (_words("td th"), _words("tr table")), "th": (_words("td th"), _words("tr table")),
    "tr": (_words("tr td th caption"), _words("table")),
    "thead": (_words("thead tbody tfoot tr td th caption"), _words("table")), "tbody": (_words("thead tbody tfoot tr td th caption"), _words("table")), "tfoot": (_words("thead tbody tfoot tr td th caption"), _words("table")),
    "option": (_words("option"), _words("select datalist")),
    "body": (_words("head"), _words("html")),
}
ENDS |= {tag: (_words("p"), _words("td th li table button")) for tag in BLOCK - ENDS.keys() - _words("html caption")}

#: A name, and a value in quotes or up to the next blank. A quote elsewhere is an ordinary character.
_NAME = r"[^\s/>][^\s/>=]*+"
_ATTRIBUTE = re.compile(rf"({_NAME})(?:\s*+=\s*+(?:\"([^\"]*+)\"|'([^']*+)'|([^\s>\"'][^\s>]*+)))?+")
_TAG = re.compile(rf"<(/?)([a-zA-Z][^\s/>]*+)((?:[\s/]++|{_NAME}(?:\s*+=\s*+(?:\"[^\"]*+\"|'[^']*+'|[^\s>\"'][^\s>]*+))?+)*+)>")
#: Comments, declarations and end tags without a name, each up to the end of the page if it isn't ended.
_UNREAD = re.compile(r"<!--(?:-?>|.*?(?:--!?>|\Z))|<(?:[!?]|/(?![a-zA-Z]))[^>]*+(?:>|\Z)", re.DOTALL)
_OPENS = re.compile(r"</?[a-zA-Z]")
_TEXT = re.compile(r"<?[^<]*+")
_NUMBER = re.compile(r"\s*([+-]?\d{1,9})")
_UNSEEN_STYLE = re.compile(r"(?:^|;)\s*(?:display\s*:\s*none|visibility\s*:\s*hidden)\s*(?:$|[;!])", re.IGNORECASE)
_SPACE = re.compile(r"[ \t\n\r\f]+")
#: A cell with a longer line doesn't widen its column.
WIDEST = 200


class Box:
    """An open element with the lines that closed boxes inside have left.

    ``flow`` is the box that takes its content: a block's own, and for an
    inline element that of the block around it.
    """

    __slots__ = ("tag", "hidden", "flow", "lines", "inline", "rows", "number")

    def __init__(self, tag: str, hidden: bool, flow: Box | None = None):
        self.tag, self.hidden, self.flow = tag, hidden, flow or self
        self.lines: list[str] = []
        self.inline: list[str] = []
        self.rows: list[list[list[str]]] = []  # of a table; a row has one, with the lines of its cells
        self.number: int | None = None if tag == "li" else 1  # of a list's next item, or the item's own

    def end_line(self) -> None:
        if self.inline:
            text = "".join(self.inline)
            self.inline = []
            if self.tag == "pre":
                self.lines += text.strip("\n").split("\n")
            else:
                self.lines += [line for part in text.split("\v") if (line := _SPACE.sub(" ", part).strip(" "))]


def _table(rows: list[list[list[str]]]) -> list[str]:
    """Rows of cells as lines, with each column as wide as its longest line."""
    widths: list[int] = []
    for row in rows:
        widths += [0] * (len(row) - len(widths))
        for i, cell in enumerate(row[:-1]):
            widths[i] = max(widths[i], *(len(x) for x in cell if len(x) <= WIDEST), 0)
    out = []
    for row in rows:
        for line in zip_longest(*row, fillvalue=""):
            out.append("  ".join([*(x.ljust(w) for x, w in zip(line[:-1], widths, strict=False)), line[-1]]).rstrip())
    return out


def _attributes(text: str) -> dict[str, str]:
    """A tag's attributes; of a name given twice the first counts, as in browsers."""
    found: dict[str, str] = {}
    for name, *values in _ATTRIBUTE.findall(text):
        found.setdefault(name.lower(), unescape("".join(values)))
    return found


def _number(text: str | None, otherwise: int) -> int:
    m = _NUMBER.match(text or "")
    return int(m[1]) if m else otherwise


def _close(stack: list[Box], opened: Counter[str]) -> None:
    """End the innermost element and give its lines to the one around it."""
    box = stack.pop()
    around = stack[-1].flow
    opened[box.tag] -= 1
    if box.hidden or box.flow is not box:
        return
    box.end_line()
    lines = box.lines
    if box.tag in ("td", "th") and around.tag == "tr":
        around.rows = around.rows or [[]]
        around.rows[0].append([x for x in lines if x] or [""])
        return
    if box.tag in ("tr", "thead", "tbody", "tfoot") and around.tag in ("table", "thead", "tbody", "tfoot"):
        around.rows += box.rows
        around.lines += lines
        return
    if box.rows:
        lines = lines + _table(box.rows)
    if box.tag == "li":
        number = around.number if box.number is None else box.number
        around.number = number + 1
        mark = f"{number}. " if around.tag == "ol" else "- "
        lines = [mark + (lines[0] if lines else ""), *(" " * len(mark) + x if x else x for x in lines[1:])]
    around.end_line()
    if not lines:
        return
    apart = box.tag in APART and not (box.tag in ("ul", "ol", "menu") and around.tag == "li")
    if apart and around.lines and around.lines[-1]:
        around.lines.append("")
    if around.lines:
        around.lines += lines
    else:
        around.lines = lines
    if apart:
        around.lines.append("")


def visible_text(html: str | None) -> str:
    """What a reader of the page sees, from first to last. Null gives an empty text."""
    html = html or ""
    stack, opened = [Box("", False)], Counter()
    at, last = 0, html.rfind(">")
    while at < len(html):
        top = stack[-1]
        if html[at] == "<" and (m := _UNREAD.match(html, at)):
            at = m.end()
            continue
        m = _TAG.match(html, at) if html[at] == "<" and at < last else None
        if m is None:
            if _OPENS.match(html, at):
                last = at  # a tag without an end: no later one has an end either
            m = _TEXT.match(html, at)
            text, at = unescape(m[0]), m.end()
            if top.tag == "head" and _SPACE.sub("", text):
                _close(stack, opened)
                top = stack[-1]
            if not top.hidden:
                top.flow.inline.append(text)
            continue
        at = m.end()
        tag = m[2]
        tag = tag.lower()
        if m[1]:
            depth = next((i for i in range(len(stack) - 1, 0, -1) if stack[i].tag == tag), 0) if opened[tag] else 0
            while depth and len(stack) > depth:
                _close(stack, opened)
            continue
        if top.tag == "head" and tag not in IN_HEAD:
            _close(stack, opened)
            top = stack[-1]
        ended, bounds = ENDS.get(tag, ((), ()))
        if any(opened[x] for x in ended):
            for i in range(len(stack) - 1, 0, -1):
                if stack[i].tag in bounds:
                    break
                if stack[i].tag in ended:
                    while len(stack) > i:
                        _close(stack, opened)
                    if tag not in ("tr", "thead", "tbody", "tfoot"):
                        break
            top = stack[-1]
        if tag in VOID:
            if tag == "br" and not top.hidden:
                top.flow.inline.append("\n" if top.flow.tag == "pre" else "\v")
            elif tag == "hr":
                top.flow.end_line()
            continue
        given = _attributes(m[3]) if m[3] else {}
        hidden = top.hidden or tag in UNSEEN or "hidden" in given or bool(_UNSEEN_STYLE.search(given.get("style", "")))
        if tag in RAW:
            end = re.compile(rf"</{tag}(?=[\s/>])[^>]*+(?:>|\Z)", re.IGNORECASE).search(html, at)
            if not hidden:
                top.flow.inline.append(unescape(html[at : end.start() if end else len(html)]))
            at = end.end() if end else len(html)
            continue
        if tag in BLOCK and not hidden:
            top.flow.end_line()
        box = Box(tag, hidden, None if tag in BLOCK else top.flow)
        if tag == "ol":
            box.number = _number(given.get("start"), 1)
        elif tag == "li" and "value" in given:
            box.number = _number(given["value"], 0) or None
        stack.append(box)
        opened[tag] += 1
    while len(stack) > 1:
        _close(stack, opened)
    stack[0].end_line()
    return "\n".join(stack[0].lines).strip("\n")


def add_visible_text(pages: DataFrame, into: str = "text") -> DataFrame:
    """``pages`` with the visible text of column ``html`` in column ``into``."""
    return add_column(pages, into, "string", lambda: lambda batch: [visible_text(x) for x in batch.column("html").to_pylist()], text="html")


def page_texts(pages: DataFrame) -> DataFrame:
    """Per page: page_id, url and its visible text."""
    return add_visible_text(pages.select("page_id", "url", "html")).select("page_id", "url", "text")
