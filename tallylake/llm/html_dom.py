"""Parse HTML into a simplified DOM tree of block-level elements, with text nodes as leaves."""

import re
from collections import Counter
from dataclasses import dataclass
from html import unescape

ROOT, TEXT = "#root", "#text"

BLOCK_TAGS = frozenset("""
    address article aside blockquote button caption center dd details dialog div dl dt fieldset figcaption figure
    footer form h1 h2 h3 h4 h5 h6 header hgroup label legend li main menu nav ol p pre search section summary table
    td th tr ul
    """.split())
VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
# Browsers do not render the content of these elements as page text.
NON_TEXT_TAGS = frozenset(
    "audio canvas datalist object select svg template video".split()
)
# Maps a start tag to the elements it implicitly closes when they are innermost, in addition to an open <p>.
IMPLIED_END_TAGS = {
    "li": {"li"},
    "dd": {"dd", "dt"},
    "dt": {"dd", "dt"},
    "td": {"td", "th"},
    "th": {"td", "th"},
    "tr": {"td", "th", "tr"},
}

_MARKUP = re.compile(
    r"""<(?: !--(?:-?>|.*?(?:--!?>|\Z))
           | [!?][^>]*+>?
           | (?P<raw>script|style|title|textarea|noscript|iframe)(?=[\s/>]).*?(?:</(?P=raw)\b[^>]*+>?|\Z)
           | (?P<end>/?)(?P<tag>[a-z][^\s/>]*+)(?P<attributes>(?:[^>=]++|=\s*+"[^"]*+"|=\s*+'[^']*+'|=)*+)>?
         )""",
    re.ASCII | re.DOTALL | re.IGNORECASE | re.VERBOSE,
)
_ATTRIBUTE = re.compile(r"""([^\s=/]+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|(\S*)))?""")
_INVISIBLE_STYLE = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)
_OVERLONG_REFERENCE = re.compile(r"&#[0-9]{64,};?")


@dataclass(slots=True)
class Node:
    """A DOM node. Nodes are stored in document order, so descendants follow their node up to ``end`` (exclusive)."""

    tag: str
    parent: int
    end: int = 0
    # Space-separated values of the class, id, role and itemprop attributes.
    names: str = ""
    text: str = ""
    link_chars: int = 0
    inline_tags: int = 0


def parse_html(html: str) -> list[Node]:
    """Parse any string as HTML. Unclosed elements are closed as in a browser, and unmatched end tags are ignored."""
    builder, position = _DomBuilder(), 0
    for markup in _MARKUP.finditer(html):
        if markup.start() > position:
            builder.add_text(html[position : markup.start()])
        position = markup.end()
        _, is_end, tag, attributes = markup.groups()
        if is_end:
            builder.end_tag(tag.lower())
        elif tag:
            builder.start_tag(tag.lower(), attributes)
    builder.add_text(html[position:])
    builder.end_text()
    builder.close(ROOT)
    return builder.nodes


class _DomBuilder:
    def __init__(self) -> None:
        self.nodes = [Node(ROOT, 0)]
        # Stack of open elements as (tag, node index). The index is None for hidden elements.
        self.open: list[tuple[str, int | None]] = [(ROOT, 0)]
        self.open_tags = Counter([ROOT])
        self.current = 0
        self.run: list[str] = []
        self.link_chars = 0
        self.link_depth = 0

    def add_text(self, text: str) -> None:
        if self.open[-1][1] is not None:
            self.run.append(
                unescape(_OVERLONG_REFERENCE.sub("\ufffd", text))
                if "&" in text
                else text
            )
            self.link_chars += len(self.run[-1]) if self.link_depth else 0

    def end_text(self) -> None:
        if self.run:
            if text := " ".join("".join(self.run).split()):
                link_chars = min(self.link_chars, len(text))
                self.nodes.append(
                    Node(
                        TEXT,
                        self.current,
                        len(self.nodes) + 1,
                        text=text,
                        link_chars=link_chars,
                    )
                )
            self.run, self.link_chars = [], 0

    def start_tag(self, tag: str, raw_attributes: str) -> None:
        attributes = {
            name.lower(): "".join(values)
            for name, *values in _ATTRIBUTE.findall(raw_attributes)
        }
        if tag in BLOCK_TAGS or tag == "hr":
            self._end_visible_text()
            while self.open[-1][0] == "p" or self.open[-1][0] in IMPLIED_END_TAGS.get(
                tag, ()
            ):
                self.close(self.open[-1][0])
        if tag == "br":
            self.add_text(" ")
        elif (
            tag in VOID_TAGS
            or tag in ("html", "body")
            or tag not in BLOCK_TAGS
            and raw_attributes.endswith("/")
        ):
            self.nodes[self.current].inline_tags += 1
        elif (
            self.open[-1][1] is None
            or tag in NON_TEXT_TAGS
            or attributes
            and _is_hidden(attributes)
        ):
            self._open(tag, None)
        elif tag in BLOCK_TAGS:
            names = " ".join(
                attributes[name]
                for name in ("class", "id", "role", "itemprop")
                if name in attributes
            )
            self.nodes.append(Node(tag, self.current, names=names))
            self.current = len(self.nodes) - 1
            self._open(tag, self.current)
        else:
            self.nodes[self.current].inline_tags += 1
            if tag == "a":
                self.link_depth = len(self.open) if "href" in attributes else 0

    def end_tag(self, tag: str) -> None:
        if tag in BLOCK_TAGS:
            self._end_visible_text()
        if self.open_tags.get(tag):
            self.close(tag)
        elif tag == "a":
            self.link_depth = 0

    def close(self, tag: str) -> None:
        """Close the innermost element with this tag, along with any elements still open inside it."""
        closed_tag = None
        while closed_tag != tag:
            closed_tag, node_index = self.open.pop()
            self.open_tags[closed_tag] -= 1
            if node_index is not None:
                self.end_text()
                self.nodes[node_index].end, self.current = (
                    len(self.nodes),
                    self.nodes[node_index].parent,
                )
        if self.link_depth > len(self.open):
            self.link_depth = 0

    def _open(self, tag: str, node_index: int | None) -> None:
        self.open.append((tag, node_index))
        self.open_tags[tag] += 1

    def _end_visible_text(self) -> None:
        if self.open[-1][1] is not None:
            self.end_text()


def _is_hidden(attributes: dict[str, str]) -> bool:
    return "hidden" in attributes or bool(
        _INVISIBLE_STYLE.search(attributes.get("style", ""))
    )
