"""Reference implementations of HTML tree parsing (on the standard library's tokenizer) and RFC 3986 URL resolution."""

import re
from collections.abc import Iterator
from functools import cache
from html.parser import HTMLParser
from types import SimpleNamespace

from tests.support.tables import Tables

WHITESPACE = " \t\n\f\r"
HEADING_TAGS = ("h1", "h2", "h3", "h4", "h5", "h6")
PARAGRAPH_CLOSING_TAGS = (
    *HEADING_TAGS,
    "p",
    "div",
    "ul",
    "li",
    "section",
    "nav",
    "form",
    "footer",
    "header",
    "figure",
    "article",
)


class Node:
    def __init__(self, tag: str, attributes: dict, parent: "Node | None"):
        self.tag = tag
        self.attributes = attributes
        self.parent = parent
        self.contents = []
        self.classes = re.findall(f"[^{WHITESPACE}]+", attributes.get("class", ""))

    def __getitem__(self, name: str) -> str | None:
        return self.attributes.get(name)

    @property
    def children(self) -> list["Node"]:
        return [item for item in self.contents if isinstance(item, Node)]

    @property
    def ancestors(self) -> list["Node"]:
        return [self.parent, *self.parent.ancestors] if self.parent else []

    @property
    def text(self) -> str:
        return "".join(item for item in self.walk() if isinstance(item, str))

    def walk(self) -> Iterator["Node | str"]:
        for item in self.contents:
            yield item
            if isinstance(item, Node):
                yield from item.walk()

    def find(self, *tags: str) -> list["Node"]:
        return [
            item
            for item in self.walk()
            if isinstance(item, Node) and (not tags or item.tag in tags)
        ]


class Document(HTMLParser):
    def __init__(self, text: str | None):
        super().__init__()
        self.html = Node("html", {}, None)
        self.head, self.body = self.html.contents = [
            Node("head", {}, self.html),
            Node("body", {}, self.html),
        ]
        self.current, self.comments = self.body, []
        self.feed(text or "")
        if self.rawdata.startswith("<!--"):
            # Browsers extend an unclosed comment to the end of the input; the tokenizer would emit it as text.
            self.feed("-->")
        self.close()

    def handle_starttag(self, tag, attrs):
        attributes = {name: value or "" for name, value in reversed(attrs)}
        if tag in ("html", "head", "body"):
            node = getattr(self, tag)
            node.attributes, node.classes = (
                attributes,
                Node(tag, attributes, None).classes,
            )
            self.current = self.head if tag == "head" else self.body
            return
        if tag in PARAGRAPH_CLOSING_TAGS:
            self.handle_endtag("p")
        if tag in ("li", "option") and self.current.tag == tag:
            self.handle_endtag(tag)
        node = Node(tag, attributes, self.current)
        self.current.contents.append(node)
        if tag not in ("meta", "link", "img", "input", "br"):
            self.current = node

    def handle_startendtag(self, tag, attrs):
        self.handle_starttag(tag, attrs)

    def handle_endtag(self, tag):
        for node in [self.current, *self.current.ancestors][:-2]:
            if node.tag == tag:
                self.current = node.parent
                return

    def handle_data(self, data):
        if self.current.tag not in ("script", "style"):
            self.current.contents.append(data)

    def handle_comment(self, data):
        self.comments.append(data)


@cache
def hosted_pages(tables: Tables) -> list[SimpleNamespace]:
    """Return the HTML page rows, each with its parsed ``document`` and ``html`` root node."""
    pages = [row for row in tables.rows("site_files") if row.path.endswith(".html")]
    for page in pages:
        page.document = Document(page.content)
        page.html = page.document.html
    return pages


def collapse_whitespace(text: str) -> str:
    return re.sub(f"[{WHITESPACE}]+", " ", text).strip(" ")


def resolve_url(base: str, url: str) -> str | None:
    url = url.strip(WHITESPACE)
    if re.match(r"[A-Za-z][A-Za-z0-9+.-]*:|//", url):
        return None
    path = re.split("[?#]", url)[0]
    if not path:
        return base
    remaining = (
        path if path.startswith("/") else f"/{base}".rpartition("/")[0] + "/" + path
    )
    resolved = ""
    while remaining:
        segment = re.match("/[^/]*", remaining)[0]
        remaining = remaining[len(segment) :]
        if segment in ("/.", "/.."):
            remaining = remaining or "/"
            resolved = resolved.rpartition("/")[0] if segment == "/.." else resolved
        else:
            resolved += segment
    return (resolved + "index.html" if resolved.endswith("/") else resolved)[1:]
