"""Parse HTML into a simplified DOM tree of block elements and their text.

The parser makes a single linear pass and tolerates unclosed and unmatched tags. Inline elements
are flattened into their parent. Siblings with the same tag, id and class share one node, which
keeps the tree small regardless of the number of paragraphs or list items.
"""

import re
from collections import Counter
from dataclasses import dataclass, field
from html import unescape

MARKUP_PATTERN = re.compile(
    r"""<!--.*?(?:-->|\Z)
      | <(script|style|title|textarea|noscript|iframe)(?=[\s/>]).*?(?:</\1[^>]*+>?|\Z)
      | <(/?)([a-z][^\s/>]*+)((?:[^>=]++|=\s*+"[^"]*+"|=\s*+'[^']*+'|=)*+)(?:>|\Z)
      | <[!?][^>]*+>?""",
    re.DOTALL | re.IGNORECASE | re.VERBOSE | re.ASCII,
)
ATTRIBUTE_PATTERN = re.compile(
    r"""([^\s=/]++)(?:\s*+=\s*+(?:"([^"]*+)"|'([^']*+)'|(\S*+)))?"""
)
OVERLONG_CHARREF_PATTERN = re.compile(r"&#0*+[0-9]{8,}+|(&#)0++(?=[1-9])|(&#0)0++")

# HTML tags grouped by their role in the tree.
HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
PROSE_TAGS = HEADING_TAGS | set(
    "blockquote caption dd dl dt figcaption figure li ol p pre ul".split()
)
CONTAINER_TAGS = frozenset(
    """address article aside audio button canvas center details dialog div fieldset footer form
    header hgroup main menu nav object section select summary svg table tbody td template tfoot th
    thead tr video""".split()
)
BREAK_TAGS = frozenset({"br", "hr"})
INLINE_CONTAINER_TAGS = frozenset(
    "audio button canvas object select svg template video".split()
)
# Elements identified by sibling position when they have no id or class.
POSITIONAL_TAGS = frozenset("div table td tr".split())
# Open elements implicitly closed by each start tag, in addition to <p>.
IMPLIED_END_TAGS = {
    "li": {"li"},
    "dd": {"dd", "dt"},
    "dt": {"dd", "dt"},
    "td": {"td", "th"},
    "th": {"td", "th"},
    "tr": {"td", "th", "tr"},
}


@dataclass
class Element:
    """A DOM node. ``label`` is unique among siblings; ``style`` lists child labels in order."""

    parent: int
    tag: str
    label: str
    attributes: dict[str, str]
    style: list[str] = field(default_factory=list)
    link_chars: int = 0


class ParsedPage:
    """A parsed HTML page.

    ``elements`` lists parents before their children. ``blocks`` holds ``(element_index, text)``
    pairs in document order.
    """

    def __init__(self, html: str) -> None:
        self.elements = [Element(-1, "", "", {})]
        self.blocks: list[tuple[int, str]] = []
        self._index: dict[tuple[int, str], int] = {}
        self._open: list[tuple[int, dict[str, int]]] = [(0, {})]
        self._open_tags: Counter[str] = Counter()
        self._pending: list[str] = []
        self._in_link = False

        position = 0
        for match in MARKUP_PATTERN.finditer(html):
            if match.start() > position:
                self._add_text(html[position : match.start()])
            position = match.end()
            _, closing_slash, tag, raw_attrs = match.groups()
            if tag is not None:
                self._add_tag(tag.lower(), bool(closing_slash), raw_attrs)
        self._add_text(html[position:])
        self._end_block()

    def _add_text(self, text: str) -> None:
        if "&" in text:
            text = unescape(OVERLONG_CHARREF_PATTERN.sub(_normalize_charref, text))
        self._pending.append(text)
        if self._in_link:
            self._current.link_chars += len(text.strip())

    def _add_tag(self, tag: str, is_end_tag: bool, raw_attrs: str) -> None:
        if tag == "a":
            self._in_link = not is_end_tag and "href" in raw_attrs.lower()
        elif tag in BREAK_TAGS:
            self._end_block()
        elif tag in PROSE_TAGS or tag in CONTAINER_TAGS:
            self._end_block()
            if is_end_tag:
                while self._open_tags[tag] and self._close() != tag:
                    pass
            elif not (tag == "svg" and raw_attrs.endswith("/")):
                self._start(tag, raw_attrs)

    def _start(self, tag: str, raw_attrs: str) -> None:
        tags_to_close = IMPLIED_END_TAGS.get(tag, ())
        while tag not in INLINE_CONTAINER_TAGS and (
            self._current.tag == "p" or self._current.tag in tags_to_close
        ):
            self._close()
        parent, sibling_counts = self._open[-1]
        attributes = {
            name.lower(): "".join(value)
            for name, *value in ATTRIBUTE_PATTERN.findall(raw_attrs)
        }
        if "id" in attributes or "class" in attributes:
            selector = f"{attributes.get('id', '')}.{attributes.get('class', '')}"
            label = f"{tag}#{re.sub('[0-9]{2,}|(?<=[-_])[0-9]', '', selector)}"
        elif tag in POSITIONAL_TAGS:
            sibling_counts[tag] = sibling_counts.get(tag, 0) + 1
            label = f"{tag}:{sibling_counts[tag]}"
        else:
            label = tag
        if attributes:
            label += attributes.get("role", "") + "!" * is_hidden(attributes)

        index = self._index.setdefault((parent, label), len(self.elements))
        if index == len(self.elements):
            self.elements.append(Element(parent, tag, label, attributes))
        self.elements[parent].style.append(label)
        self._open.append((index, {}))
        self._open_tags[tag] += 1

    def _close(self) -> str:
        tag = self.elements[self._open.pop()[0]].tag
        self._open_tags[tag] -= 1
        self._in_link = False
        return tag

    def _end_block(self) -> None:
        if self._pending:
            if text := " ".join("".join(self._pending).split()):
                self.blocks.append((self._open[-1][0], text))
            self._pending.clear()

    @property
    def _current(self) -> Element:
        return self.elements[self._open[-1][0]]


def is_hidden(attributes: dict[str, str]) -> bool:
    style = attributes.get("style", "").replace(" ", "").lower()
    return (
        "hidden" in attributes
        or "display:none" in style
        or "visibility:hidden" in style
    )


def _normalize_charref(reference: re.Match) -> str:
    """Shorten a numeric character reference to stay within Python's int conversion digit limit."""
    return reference[1] or reference[2] or "&#65533"
