"""Small HTML helpers that run inside Spark tasks.

Captured pages are untidy: unclosed ``p`` and ``b`` tags, entities, script
blocks that contain closing tags inside strings, comments.  The standard
library's ``html.parser`` tokenizes them; this module builds a light element
tree from the tokens (closing implied ends the way browsers do for the tags
that matter here), evaluates path selectors over it and converts element
blocks to Markdown-style text.

Selectors are plain Python data, not parsed strings: a tuple of ``Step``
values followed by what to take (``TEXT`` for direct text nodes, ``"@name"``
for an attribute, ``NODE`` for the elements themselves)::

    (desc("div", cls="jobDes"), desc("h3"), TEXT)   # //div[@class='jobDes']//h3/text()

Everything here is per-row work called from ``mapInArrow`` batches; the
distribution, joins and aggregation happen in Spark.
"""

from __future__ import annotations

import bisect
import re
from html.parser import HTMLParser
from typing import NamedTuple

VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
# Start tags that close an open <p> (block-level elements in the HTML spec).
CLOSES_P = frozenset(
    "address article aside blockquote div dl fieldset footer form h1 h2 h3 h4 h5 h6 "
    "header hr main nav ol p pre section table ul".split()
)
# For these start tags, an open element of a listed kind is closed first,
# unless a listed boundary element is open in between.
IMPLIED_END = {
    "li": ({"li"}, {"ul", "ol"}),
    "dd": ({"dd", "dt"}, {"dl"}),
    "dt": ({"dd", "dt"}, {"dl"}),
    "td": ({"td", "th"}, {"tr", "table"}),
    "th": ({"td", "th"}, {"tr", "table"}),
    "tr": ({"tr", "td", "th"}, {"table", "tbody", "thead", "tfoot"}),
    "option": ({"option"}, {"select"}),
}
RAW_TEXT = frozenset(("script", "style"))

TEXT = "text()"
NODE = "node()"


class Element:
    """One element.  ``order`` numbers elements in document order; ``end`` is
    the largest number among its descendants, so an element's subtree is
    exactly the elements numbered ``order + 1`` to ``end``."""

    __slots__ = ("tag", "attrs", "children", "parent", "order", "end")

    def __init__(self, tag, attrs, parent, order):
        self.tag = tag
        self.attrs = attrs
        self.children = []
        self.parent = parent
        self.order = order
        self.end = order


class Document(Element):
    """The root of a page; ``index`` lists its elements by tag in document order."""

    __slots__ = ("index",)

    def __init__(self):
        super().__init__("#document", {}, None, 0)
        self.index: dict[str, list[Element]] = {}


class _TreeBuilder(HTMLParser):
    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.root = Document()
        self.stack = [self.root]
        self.count = 0

    def _open(self, tag, attrs):
        self.count += 1
        node = Element(tag, {k: (v if v is not None else "") for k, v in attrs}, self.stack[-1], self.count)
        self.stack[-1].children.append(node)
        self.root.index.setdefault(tag, []).append(node)
        self.root.index.setdefault("*", []).append(node)
        return node

    def _close_to(self, index):
        for node in self.stack[index:]:
            node.end = self.count
        del self.stack[index:]

    def _find_open(self, names, boundary=frozenset()):
        for i in range(len(self.stack) - 1, 0, -1):
            tag = self.stack[i].tag
            if tag in names:
                return i
            if tag in boundary:
                return -1
        return -1

    def handle_starttag(self, tag, attrs):
        if tag in CLOSES_P:
            i = self._find_open({"p"}, {"div", "td", "li", "dd", "article", "section", "table"})
            if i > 0:
                self._close_to(i)
        rule = IMPLIED_END.get(tag)
        if rule:
            i = self._find_open(rule[0], rule[1])
            if i > 0:
                self._close_to(i)
        node = self._open(tag, attrs)
        if tag not in VOID_TAGS:
            self.stack.append(node)

    def handle_startendtag(self, tag, attrs):
        if tag in VOID_TAGS:
            self.handle_starttag(tag, attrs)
        else:
            self.handle_starttag(tag, attrs)
            self.handle_endtag(tag)

    def handle_endtag(self, tag):
        i = self._find_open({tag})
        if i > 0:
            self._close_to(i)

    def handle_data(self, data):
        children = self.stack[-1].children
        if children and isinstance(children[-1], str):
            children[-1] += data
        else:
            children.append(data)


def parse(html: str | None) -> Element | None:
    """Build the element tree of one page; None for a missing page."""
    if html is None:
        return None
    builder = _TreeBuilder()
    builder.feed(html)
    builder.close()
    builder._close_to(0)
    return builder.root


class Step(NamedTuple):
    axis: str  # "child" or "desc"
    tag: str  # element name or "*"
    attrs: tuple  # ((name, value), ...) compared for whole-value equality
    pos: int | None  # 1-based position among matching children of one parent


def child(tag: str, pos: int | None = None, **attrs) -> Step:
    return Step("child", tag, _attrs(attrs), pos)


def desc(tag: str, pos: int | None = None, **attrs) -> Step:
    return Step("desc", tag, _attrs(attrs), pos)


def _attrs(attrs: dict) -> tuple:
    # ``cls`` stands for the reserved word ``class``.
    return tuple(("class" if k == "cls" else k, v) for k, v in attrs.items())


def _matches(node: Element, step: Step) -> bool:
    if step.tag != "*" and node.tag != step.tag:
        return False
    return all(node.attrs.get(k) == v for k, v in step.attrs)


def _document(node: Element) -> Element:
    while node.parent is not None:
        node = node.parent
    return node


def _position(node: Element, step: Step) -> int:
    k = 0
    for c in node.parent.children:
        if isinstance(c, Element) and _matches(c, step):
            k += 1
            if c is node:
                return k
    return k


def _order(e: Element) -> int:
    return e.order


def _descendants_step(nodes: list[Element], step: Step, index: dict) -> list[Element]:
    """Elements matching ``step`` below any context node, in document order.

    Candidates come from the page's tag index, which lists elements in
    document order: the subtree of each context node is one slice of it,
    found by bisection, so no subtree is walked and many context nodes (the
    cards of a listing page) cost a lookup each, not a pass over the page.
    """
    cands = index.get(step.tag, ())
    out = []
    last_end = -1
    for n in sorted(nodes, key=_order):
        if n.end <= last_end:
            continue  # nested in the previous context node: already covered
        lo = bisect.bisect_right(cands, max(n.order, last_end), key=_order)
        hi = bisect.bisect_right(cands, n.end, key=_order)
        last_end = n.end
        for c in cands[lo:hi]:
            if not _matches(c, step):
                continue
            if step.pos is not None and _position(c, step) != step.pos:
                continue
            out.append(c)
    return out


def select_nodes(context: list[Element], steps) -> list[Element]:
    nodes = context
    for step in steps:
        if not nodes:
            return []
        if step.axis == "desc":
            nodes = _descendants_step(nodes, step, _document(nodes[0]).index)
            continue
        out, seen = [], set()
        for p in nodes:
            k = 0
            for c in p.children:
                if isinstance(c, Element) and _matches(c, step):
                    k += 1
                    if (step.pos is None or k == step.pos) and id(c) not in seen:
                        seen.add(id(c))
                        out.append(c)
        out.sort(key=lambda e: e.order)
        nodes = out
    return nodes


def select(root: Element | None, selector) -> list:
    """Evaluate a selector; returns strings for text or attributes, else elements."""
    if root is None:
        return []
    *steps, take = selector
    nodes = select_nodes([root], steps)
    if take == NODE:
        return nodes
    if take == TEXT:
        return [c for n in nodes if n.tag not in RAW_TEXT for c in n.children if isinstance(c, str)]
    name = take[1:]
    return [n.attrs[name] for n in nodes if name in n.attrs]


# --- Markdown-style text --------------------------------------------------

BLOCK_TAGS = frozenset(
    "p div li h1 h2 h3 h4 h5 h6 tr table ul ol dl dt dd blockquote pre section "
    "article header footer nav form address main aside figure figcaption center option fieldset "
    "legend details summary menu dir hr caption thead tbody tfoot".split()
)
HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
_WS = re.compile(r"\s+")


class _TextWriter:
    def __init__(self):
        self.parts: list[str] = []
        self.marked = -1  # number of parts right after a list or heading marker

    def mark(self, marker: str):
        self.parts.append(marker)
        self.marked = len(self.parts)

    def tail(self) -> str:
        for p in reversed(self.parts):
            if p:
                return p
        return ""

    def at_line_start(self) -> bool:
        t = self.tail()
        return t == "" or t.endswith("\n")

    def write_text(self, text: str):
        text = _WS.sub(" ", text)
        if self.at_line_start() or self.tail().endswith(" "):
            text = text.lstrip(" ")
        if text:
            self.parts.append(text)

    def end_block(self):
        while self.parts and self.parts[-1].endswith(" "):
            self.parts[-1] = self.parts[-1].rstrip(" ")
        tail = self.tail()
        if tail == "":
            return
        if tail.endswith("\n\n"):
            return
        self.parts.append("\n" if tail.endswith("\n") else "\n\n")

    def start_block(self):
        if len(self.parts) != self.marked and self.tail() and not self.tail().endswith("\n\n"):
            self.end_block()


def to_markdown(node: Element) -> str:
    """Markdown-style text of one element: blocks end with a blank line, table cells with a space.

    Walks the tree with a list of its own, so nesting may be of any depth.
    """
    out = _TextWriter()
    todo: list = [node]
    while todo:
        item = todo.pop()
        if isinstance(item, str):
            out.write_text(item)
        elif isinstance(item, tuple):
            _close(*item, out)
        elif item.tag == "br":
            out.parts.append("\n")
        elif item.tag not in RAW_TEXT:
            if item.tag in BLOCK_TAGS:
                out.start_block()
            if item.tag in HEADINGS:
                out.mark("#" * int(item.tag[1]) + " ")
            elif item.tag == "li":
                out.mark("* ")
            todo.append((item, len(out.parts)))
            todo.extend(reversed(item.children))
    return "".join(out.parts)


def _close(node: Element, start: int, out: _TextWriter):
    """End an element whose text begins at part ``start``."""
    wrap = {"b": "**", "strong": "**", "i": "_", "em": "_"}.get(node.tag)
    link = node.tag == "a" and "href" in node.attrs
    if wrap or link:
        inner = "".join(out.parts[start:])
        del out.parts[start:]
        core = inner.rstrip(" ")
        if core.strip():
            if wrap:
                core = wrap + core + wrap
            if link:
                core = "[" + core + "](" + node.attrs["href"] + ")"
        out.parts.append(core + inner[len(inner.rstrip(" ")):])
    if node.tag in BLOCK_TAGS:
        out.end_block()
    elif node.tag in ("td", "th"):
        out.write_text(" ")
