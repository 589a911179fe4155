"""Per-page HTML helper used inside ``mapInArrow`` tasks.

Saved pages are rarely well-formed (unclosed ``<p>`` and ``<b>``, ``</p>``
inside scripts), so they cannot go through Spark's XML functions.  This module
reads the markup once into flat lists, the elements and the texts in document
order, and answers the few selector questions the site specs ask from them: the
descendants of an element are the elements that follow it.  Attributes and
texts are decoded only where a selector looks at them.  It is a per-row helper
only: everything after the raw candidate values -- choosing fallbacks, cleaning,
filtering, counting -- happens in Spark expressions.

Markup rules: void elements never open; an end tag closes the nearest open
element of that name (and everything opened inside it) or is ignored; script and
style content, and comments, give no text; text between two pieces of markup is
one string, whatever ``<`` it holds.
"""

from __future__ import annotations

import html as _html
import re
from bisect import bisect_left, bisect_right
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from html.entities import html5 as _ENTITIES

VOID = frozenset("area base br col embed hr img input keygen link meta param source track wbr".split())
RAW_TEXT = frozenset(("script", "style", "template"))

#: A tag, comment or declaration.  Quotes only hide a ``>`` behind an equals sign.
_MARKUP = re.compile(r"""<(?:
    (?P<end>/?)(?P<tag>[a-zA-Z][^\s/>]*+) [^>=]*+ (?:= \s*+ (?:"[^"]*"|'[^']*')?+ [^>=]*+)*+ >
  | !--.*?-->
  | [!?/][^>]*>)""", re.VERBOSE | re.DOTALL)
_SCRIPT_END = {tag: re.compile(rf"</\s*{tag}\s*>", re.IGNORECASE) for tag in ("script", "style")}
_BARE_VALUE_END = re.compile(r"=[^\s\"'>]*/>$")
_ATTRIBUTE = re.compile(r"""([^\s/>=][^\s/>=]*+) (?:\s*+ =++ \s*+ (?:"([^"]*)"|'([^']*)'|([^>\s]*+)))?+""", re.VERBOSE)

_CHARREF = re.compile(r"&(#[0-9]+;?|#[xX][0-9a-fA-F]+;?|[A-Za-z][A-Za-z0-9]*;?)")


def unescape_attribute(value: str) -> str:
    """Decode character references in an attribute value as HTML5 does.

    Unlike text, a named reference without ``;`` stays literal in an
    attribute when the next character is ``=`` or alphanumeric, so
    ``?x=1&regNumber=5`` keeps its ``&reg``.
    """
    def repl(m: re.Match) -> str:
        token = m.group(1)
        if token.startswith("#") or token.endswith(";"):
            return _html.unescape(m.group(0))
        for cut in range(len(token), 1, -1):
            name = token[:cut]
            if name in _ENTITIES:
                after = token[cut:cut + 1] or value[m.end():m.end() + 1]
                if after and (after.isalnum() or after == "="):
                    return m.group(0)
                return _ENTITIES[name] + token[cut:]
        return m.group(0)
    return _CHARREF.sub(repl, value)


def read_attributes(tag_text: str) -> dict[str, str]:
    """Attributes of a start tag's source text; of a repeated name the last value counts."""
    found = {}
    start = re.match(r"<[^\s/>]*", tag_text).end()
    for name, *values in _ATTRIBUTE.findall(tag_text, start):
        value = values[0] or values[1] or values[2]
        found[name.lower()] = unescape_attribute(value) if "&" in value else value
    return found


class Node:
    """An element: its place in the page's list, and that of its last descendant."""

    __slots__ = ("page", "at", "last", "tag", "parent", "start", "inner_start", "inner_end")

    def __init__(self, page, at, tag, parent, start=0, inner_start=0):
        self.page, self.at, self.last, self.tag, self.parent = page, at, at, tag, parent
        self.start, self.inner_start, self.inner_end = start, inner_start, inner_start

    @property
    def attrs(self) -> dict[str, str]:
        return self.page.attributes(self)[0]

    @property
    def classes(self) -> list[str]:
        return self.page.attributes(self)[1]

    @property
    def children(self) -> list:
        """Child elements and texts in document order."""
        nodes, at, inner = self.page.nodes, self.at + 1, []
        while at <= self.last:
            inner.append(nodes[at])
            at = nodes[at].last + 1
        first, end = self.page.texts_of(self)
        own = [(self.page.places[k], self.page.text(k)) for k in range(first, end)]
        own = [(place, text) for place, text in own if not any(n.inner_start <= place < n.inner_end for n in inner)]
        return [x for _, x in sorted([(n.start, n) for n in inner] + own, key=lambda pair: pair[0])]


class Page:
    """Elements and texts of one page in document order."""

    def __init__(self, html: str) -> None:
        self.html = html
        self.nodes: list[Node] = []
        self.places: list[int] = []
        self.ends: list[int] = []
        self.known: dict[str, tuple[dict[str, str], list[str]]] = {}  # by a tag's source: cards repeat their markup
        self.hits: dict[tuple[str, str], bool] = {}  # class patterns by class attribute
        self.tags: dict[str, list[int]] = defaultdict(list)
        self._read()

    def _read(self) -> None:
        html, nodes, tags, find = self.html, self.nodes, self.tags, _MARKUP.search
        root = Node(self, -1, "[document]", None)
        self.root, stack, names, done = root, [root], defaultdict(int), 0
        while found := find(html, done):
            start, end = found.span()
            if start > done and stack[-1].tag not in RAW_TEXT:
                self.places.append(done)
                self.ends.append(start)
            done = end
            tag = found["tag"]
            if tag is None:
                continue
            tag = tag.lower()
            if found["end"]:
                if names[tag]:
                    while True:
                        node = stack.pop()
                        names[node.tag] -= 1
                        node.inner_end, node.last = start, len(nodes) - 1
                        if node.tag == tag:
                            break
                continue
            node = Node(self, len(nodes), tag, stack[-1], start, end)
            tags[tag].append(len(nodes))
            nodes.append(node)
            if tag in VOID or (html[end - 2] == "/" and not _BARE_VALUE_END.search(html, start, end)):
                continue
            stack.append(node)
            names[tag] += 1
            if tag in _SCRIPT_END:
                close = _SCRIPT_END[tag].search(html, end)
                done = close.start() if close else len(html)
        if done < len(html) and stack[-1].tag not in RAW_TEXT:
            self.places.append(done)
            self.ends.append(len(html))
        for node in stack:
            node.inner_end, node.last = len(html), len(nodes) - 1

    def attributes(self, node: Node) -> tuple[dict[str, str], list[str]]:
        """Attributes and class tokens of an element."""
        source = self.html[node.start:node.inner_start]
        found = self.known.get(source)
        if found is None:
            values = read_attributes(source)
            found = self.known[source] = values, values.get("class", "").split()
        return found

    def texts_of(self, node: Node) -> tuple[int, int]:
        return bisect_left(self.places, node.inner_start), bisect_left(self.places, node.inner_end)

    def text(self, k: int) -> str:
        text = self.html[self.places[k]:self.ends[k]]
        return _html.unescape(text) if "&" in text else text


def parse(html: str) -> Node:
    """The root of a page's elements."""
    return Page(html).root


def descendants(node: Node) -> list[Node]:
    """Element descendants in document order."""
    return node.page.nodes[node.at + 1:node.last + 1]


def candidates(node: Node, tags: tuple) -> Iterator[Node]:
    """Descendants of the given tags, or all."""
    if len(tags) != 1:
        return iter(descendants(node))
    places, nodes = node.page.tags.get(tags[0], ()), node.page.nodes
    return (nodes[k] for k in places[bisect_right(places, node.at):bisect_right(places, node.last)])


def strings(node: Node) -> Iterator[str]:
    """Text pieces of a node in document order."""
    return map(node.page.text, range(*node.page.texts_of(node)))


def tight_text(node: Node) -> str:
    """Each text piece stripped, empty ones dropped, joined with nothing."""
    return "".join(s.strip() for s in strings(node) if s.strip())


def loose_text(node: Node) -> str:
    """All text pieces joined, then stripped at both ends."""
    return "".join(strings(node)).strip()


def sole_string(node: Node) -> str | None:
    """The node's only text when it has exactly one child chain ending in text."""
    cur = node
    while len(cur.children) == 1:
        child = cur.children[0]
        if isinstance(child, str):
            return child
        cur = child
    return None


@dataclass(frozen=True)
class Sel:
    """One simple selector.

    ``tags``: allowed tag names (any when empty); ``cls``: a class token;
    ``cls_re``: regex searched in each class token and in the whole class
    attribute; ``attr``: ``(name, value, op)`` with op ``eq``, ``contains``
    or ``exists``; ``text_has``: strings the tight text must all contain
    (``"\\d"`` means any digit); ``string_re``: regex searched in the
    element's sole string.
    """
    tags: tuple = ()
    cls: str | None = None
    cls_re: str | None = None
    attr: tuple | None = None
    text_has: tuple = ()
    string_re: str | None = None

    def __post_init__(self):
        object.__setattr__(self, "_cls_pat", re.compile(self.cls_re) if self.cls_re is not None else None)
        object.__setattr__(self, "_string_pat", re.compile(self.string_re) if self.string_re is not None else None)

    def matches(self, node: Node) -> bool:
        if self.tags and node.tag not in self.tags:
            return False
        if self.cls is not None and self.cls not in node.classes:
            return False
        if self.cls_re is not None:
            whole = node.attrs.get("class")
            if whole is None:
                return False
            hit = node.page.hits.get((self.cls_re, whole))
            if hit is None:
                pat = self._cls_pat
                hit = bool(any(pat.search(c) for c in whole.split()) or pat.search(whole))
                node.page.hits[self.cls_re, whole] = hit
            if not hit:
                return False
        if self.attr is not None:
            name, value, op = self.attr
            if name not in node.attrs:
                return False
            have = node.attrs[name]
            if op == "eq" and have != value or op == "contains" and value not in have:
                return False
        if self.text_has:
            text = tight_text(node)
            for need in self.text_has:
                if need == "\\d":
                    if not re.search(r"\d", text):
                        return False
                elif need not in text:
                    return False
        if self.string_re is not None:
            s = sole_string(node)
            if s is None or not self._string_pat.search(s):
                return False
        return True


def find_all(node: Node, sel: Sel) -> list[Node]:
    return [n for n in candidates(node, sel.tags) if sel.matches(n)]


def find(node: Node, sel: Sel) -> Node | None:
    return next((n for n in candidates(node, sel.tags) if sel.matches(n)), None)


def ancestor(node: Node, sel: Sel) -> Node | None:
    cur = node.parent
    while cur is not None and cur.tag != "[document]":
        if sel.matches(cur):
            return cur
        cur = cur.parent
    return None


def outer_markup(html: str, node: Node) -> str:
    return html[node.start:node.inner_end]


def inner_markup(html: str, node: Node) -> str:
    return html[node.inner_start:node.inner_end]
