"""Remove boilerplate from a page layout using node statistics from the site style tree.

Importance follows Yi, Liu and Li, "Eliminating noisy information in web pages for data mining"
(2003). Content importance measures how much a node's content varies across a site's pages,
presentation importance measures how much its children vary, and a subtree's score combines the two.
Entropy is uninformative for single-page sites and mistakes reader comments for content, so it is
weighted by markup hints: link text and boilerplate elements get zero weight.
"""

import re
from collections.abc import Sequence
from typing import NamedTuple

from coachyard.llm.dom import (
    HEADING_TAGS,
    PROSE_TAGS,
    INLINE_CONTAINER_TAGS,
    Element,
    is_hidden,
)

# NAMED_TEXT is a paragraph or list whose id or class distinguishes it from the body text.
CONTAINER, TEXT, NAMED_TEXT, HEADLINE, ARTICLE, FURNITURE = range(6)

# Tags, ARIA roles and id/class keywords that mark an element as boilerplate (FURNITURE).
BOILERPLATE_TAGS = INLINE_CONTAINER_TAGS | {"aside", "dialog", "footer", "menu", "nav"}
BOILERPLATE_ROLES = frozenset(
    """alert alertdialog banner complementary contentinfo dialog form menu menubar navigation
    search""".split()
)
BOILERPLATE_KEYWORDS = frozenset(
    """ad ads advert advertisement adverts banner breadcrumb breadcrumbs comment comments consent
    cookie cookies footer masthead menu modal nav navbar navigation newsletter notice pagination
    popup promo related replies reply share sidebar social sponsor sponsored subscribe toolbar
    topbar widget""".split()
)
TABLE_TAGS = frozenset("table tbody td tfoot th thead tr".split())

# Per-style decay in the weight of a node's children relative to its own presentation importance.
ATTENUATION = 0.9
# Importance floor for text that is identical on all pages, in case a site has no other text.
MIN_IMPORTANCE = 0.02
# A subtree is noise if its importance is below this fraction of the main content's importance.
NOISE_THRESHOLD = 0.3
# Outside the article, a subtree below this fraction of its heaviest sibling's weight is peripheral.
FRAME_SHARE = 0.5


class Node(NamedTuple):
    """A layout element with the statistics of its node in the site style tree."""

    parent: int
    role: int
    styles: int
    presentation: float
    content: float
    chars: float
    link_chars: float


def classify_elements(elements: Sequence[Element]) -> list[int]:
    """Assign a role to each element based on its markup."""
    subtree_tags: list[set[str]] = [{element.tag} for element in elements]
    for index in range(len(elements) - 1, 0, -1):
        subtree_tags[elements[index].parent] |= subtree_tags[index]

    roles, in_article = [CONTAINER], [False]
    for element, tags in zip(elements[1:], subtree_tags[1:]):
        roles.append(_classify_element(element, tags, in_article[element.parent]))
        in_article.append(
            in_article[element.parent] or element.tag in ("article", "main")
        )
    return roles


def _classify_element(
    element: Element, subtree_tags: set[str], in_article: bool
) -> int:
    tag, attributes = element.tag, element.attributes
    if (
        tag in BOILERPLATE_TAGS
        or attributes.get("role") in BOILERPLATE_ROLES
        or is_hidden(attributes)
    ):
        return FURNITURE
    if tag == "header" and not in_article:
        return FURNITURE
    id_and_class = f"{attributes.get('id', '')} {attributes.get('class', '')}"
    words = {word.lower() for word in re.findall("[A-Z]?[a-z]+|[A-Z]+", id_and_class)}
    has_hint = (
        tag == "form"
        or words & BOILERPLATE_KEYWORDS
        or ("header" in words and not in_article)
    )
    # Exempt full-page wrappers, which are often forms or have names like "with-sidebar".
    if has_hint and not ("main" in subtree_tags or {"h1", "p"} <= subtree_tags):
        return FURNITURE
    if tag == "article" or attributes.get("itemprop") == "articleBody":
        return ARTICLE
    if tag == "h1":
        return HEADLINE
    if tag in PROSE_TAGS - HEADING_TAGS and words:
        return NAMED_TEXT
    return (
        TEXT if tag in PROSE_TAGS or (tag in TABLE_TAGS and in_article) else CONTAINER
    )


def kept_nodes(nodes: Sequence[Node]) -> list[bool]:
    """Return whether each node's own text is main content. Parents must precede their children."""
    tree = _SubtreeStats(nodes)
    *ancestors, body = tree.way_to_body()
    noise_level = NOISE_THRESHOLD * tree.content[tree.heaviest_text(body)]
    # The article extends from the body up to the nearest container with a headline.
    with_headline = [
        index for index in (*ancestors, body) if tree.headline[index] > noise_level
    ]
    article = {
        index for index in ancestors if index >= max(with_headline, default=body)
    }
    sections = {child for index in article for child in tree.children[index]}
    if ancestors and nodes[body].role != ARTICLE:
        sections.update(filter(tree.is_prose, tree.children[ancestors[-1]]))
    ancestors = set(ancestors)
    skip_text = ancestors - {
        index for index in article if tree.own_importance(index) >= noise_level
    }

    retained, peripheral = [True], [False]
    for index, node in enumerate(nodes[1:], 1):
        in_wrapper = node.parent in ancestors
        is_minor = (
            tree.weight[index] < FRAME_SHARE * tree.weight[tree.main[node.parent]]
        )
        peripheral.append(
            peripheral[node.parent]
            or (in_wrapper and is_minor and index not in sections)
        )
        if peripheral[index]:
            # A low-weight subtree outside the body may contain the headline if the body has none.
            is_relevant = tree.headline[index] > noise_level and not tree.headline[body]
        else:
            # Keep body text even if it repeats across pages, such as an "Introduction" heading.
            is_body_text = node.role in (TEXT, HEADLINE) and not in_wrapper
            is_relevant = is_body_text or tree.peak[index] >= noise_level
        retained.append(retained[node.parent] and is_relevant)
    return [
        retained[index]
        and index not in skip_text
        and (node.role == HEADLINE or not peripheral[index])
        for index, node in enumerate(nodes)
    ]


class _SubtreeStats:
    """Statistics for the subtree rooted at each node, excluding boilerplate.

    ``peak`` is its maximum composite importance, since a subtree is noise only if all its nodes
    are. ``weight`` is its importance-weighted character count, ``main`` is its highest-weight
    child, and ``headline`` is its maximum headline importance.
    """

    def __init__(self, nodes: Sequence[Node]) -> None:
        self.nodes = nodes
        self.content = [max(node.content, MIN_IMPORTANCE) for node in nodes]
        self.children: list[list[int]] = [[] for _ in nodes]
        for index, node in enumerate(nodes[1:], 1):
            self.children[node.parent].append(index)

        self.peak, self.weight, self.headline = ([0.0] * len(nodes) for _ in range(3))
        importance = [0.0] * len(nodes)
        chars = [0.0] * len(nodes)
        for index in reversed(range(len(nodes))):
            node, children = nodes[index], self.children[index]
            own_weight = self.content[index] * max(node.chars - node.link_chars, 0)
            weight = own_weight + sum(self.weight[child] for child in children)
            if node.role == FURNITURE or weight == 0:
                continue
            chars[index] = node.chars + sum(chars[child] for child in children)
            mean_importance = (
                own_weight + sum(importance[c] * chars[c] for c in children)
            ) / chars[index]
            decay = ATTENUATION**node.styles if children else 1.0
            importance[index] = (
                1 - decay
            ) * node.presentation + decay * mean_importance
            own_headline = self.content[index] * (node.role == HEADLINE)
            self.weight[index] = weight
            self.peak[index] = max(
                [importance[index], *(self.peak[child] for child in children)]
            )
            self.headline[index] = max(
                [own_headline, *(self.headline[child] for child in children)]
            )
        get_weight = self.weight.__getitem__
        self.main = [
            max(children, key=get_weight, default=None) for children in self.children
        ]

    def way_to_body(self) -> list[int]:
        """Return the path to the content body, descending while one container holds most weight."""
        path = [0]
        while (
            self.nodes[current := path[-1]].role != ARTICLE
            and (main := self.main[current]) is not None
        ):
            texts = [
                c
                for c in self.children[current]
                if self.nodes[c].role in (TEXT, NAMED_TEXT)
            ]
            prose_weight = sum(self.weight[child] for child in texts)
            role = self.nodes[main].role
            total = self.weight[current]
            is_wrapper = role == ARTICLE or (
                role == CONTAINER and prose_weight <= total / 10
            )
            if not is_wrapper or self.weight[main] <= total / 2:
                break
            path.append(main)
        return path

    def is_prose(self, root: int) -> bool:
        """Return whether the node or its highest-weight child is a paragraph, list or similar."""
        candidates = (index for index in (root, self.main[root]) if index is not None)
        return any(self.nodes[index].role in (TEXT, NAMED_TEXT) for index in candidates)

    def own_importance(self, index: int) -> float:
        """Return the importance of a node's own text, excluding its descendants."""
        node = self.nodes[index]
        return (
            self.content[index] * (1 - node.link_chars / node.chars)
            if node.chars
            else 0.0
        )

    def heaviest_text(self, index: int) -> int:
        """Follow highest-weight children to the first node whose own text no child outweighs."""
        while (main := self.main[index]) is not None:
            own_weight = self.weight[index] - sum(
                self.weight[child] for child in self.children[index]
            )
            if self.weight[main] <= own_weight:
                break
            index = main
        return index
