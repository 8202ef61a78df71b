"""Language-independent DOM node features for the content extraction model."""

from collections import Counter
from collections.abc import Iterator, Sequence
from itertools import chain

import numpy as np

from reviewtide.llm.dom import BLOCK_TAGS, HINTS, TEXT, Node, Page
from reviewtide.llm.tasks import lengths_to_offsets
from reviewtide.llm.tree_model import ForestFeatures, Forest

EDGE_KINDS = 3
_VALUES_PER_SLOT = 512
_MAX_SLOTS = 32
FEATURES = _VALUES_PER_SLOT * _MAX_SLOTS

# Semantic HTML tags, mapped to the hints that other elements express through class names.
_HINT_OF_TAG = {
    "article": "content",
    "main": "content",
    "nav": "menu",
    "menu": "menu",
    "header": "header",
    "footer": "footer",
    "aside": "sidebar",
    "dialog": "notice",
    "form": "form",
}
_BIT_OF_HINT = {name: 1 << bit for bit, name in enumerate(HINTS)}
_BITS_OF_TAG = np.array(
    [_BIT_OF_HINT.get(_HINT_OF_TAG.get(tag), 0) for tag in BLOCK_TAGS]
)
_CONTENT_MASK = _BIT_OF_HINT["content"]
_BOILERPLATE_MASK = sum(_BIT_OF_HINT.values()) & ~_CONTENT_MASK
_TEXT, _PARAGRAPH, _H1, _H2, _H3 = map(BLOCK_TAGS.index, (TEXT, "p", "h1", "h2", "h3"))
_LENGTH_BIN_EDGES = (1, 15, 40, 100, 250, 600)
_RATIO_BIN_EDGES = (0.01, 0.2, 0.5, 0.9)


class PageBatch:
    """The DOM nodes of a batch of pages as one forest. `text_nodes` is aligned with the pages' concatenated blocks.

    Many features are relative to the page's spine, defined as the path from the root to the headline.
    """

    def __init__(self, pages: Sequence[Page]):
        sizes = np.array([len(page.nodes) for page in pages])
        values = np.fromiter(
            chain.from_iterable(chain.from_iterable(page.nodes for page in pages)),
            np.int64,
        )
        self._node = node = Node(*values.reshape(-1, len(Node._fields)).T)
        self._numbers = np.arange(sizes.sum())
        self._roots = np.repeat(lengths_to_offsets(sizes)[:-1], sizes)
        self._parents = self._roots + np.maximum(node.parent, 0)
        self.forest = Forest(np.where(node.parent < 0, -1, self._parents), node.depth)
        self.text_nodes = np.flatnonzero(node.tag == _TEXT)

        self._headlines = self._roots + np.repeat(
            [_find_headline(page) for page in pages], sizes
        )
        self._on_spine = self.forest.subtree_sums(self._numbers == self._headlines) > 0
        self._prose = self.forest.subtree_sums(node.characters - node.linked)
        self._blocks = self.forest.subtree_sums(node.tag == _TEXT)
        self._shape = np.digitize(self._blocks, (1, 2, 4))

    def evidence(self) -> ForestFeatures:
        """Build the feature indices, with separate weights for text nodes, spine elements and other elements."""
        role = np.where(self._on_spine, 2, self._node.tag == _TEXT)
        # A single-child wrapper has the same text as its child, so mask its text features to avoid double counting.
        is_wrapper = (
            np.bincount(self._parents[self._node.parent >= 0], minlength=len(role)) == 1
        )
        text_features = (
            np.where(is_wrapper, 0, 1 + values) for values in self._text_features()
        )
        slots = [*text_features, *self._naming_features(), *self._position_features()]
        features = (
            np.stack(slots, axis=1) * EDGE_KINDS
            + role[:, None]
            + np.arange(len(slots)) * _VALUES_PER_SLOT
        )
        return ForestFeatures(self.forest, features, role)

    def _text_features(self) -> Iterator[np.ndarray]:
        """Yield binned text length, mean block length and link density features for each node's subtree."""
        char_counts = self.forest.subtree_sums(self._node.characters)
        link_density = np.digitize(
            1 - self._prose / np.maximum(char_counts, 1), _RATIO_BIN_EDGES
        )
        yield np.digitize(char_counts, _LENGTH_BIN_EDGES)
        yield np.digitize(char_counts / np.maximum(self._blocks, 1), _LENGTH_BIN_EDGES)
        yield link_density * 4 + self._shape
        yield link_density * 5 + link_density[self._parents]

    def _naming_features(self) -> Iterator[np.ndarray]:
        """Yield features from the tags and name hints of each node, its ancestors and its siblings."""
        forest, node = self.forest, self._node
        yield node.tag
        yield node.tag[self._parents]

        # Boilerplate hints on the spine, such as "has-sidebar", describe the whole page and are not inherited.
        hints = node.hints | _BITS_OF_TAG[node.tag]
        inherited = forest.ancestor_flags(
            np.where(self._on_spine, hints & _CONTENT_MASK, hints & _BOILERPLATE_MASK)
        )
        for bit in _BIT_OF_HINT.values():
            yield (hints & bit > 0) * 2 + (inherited & bit > 0)

        # The innermost spine element with a content hint, if any, delimits the article.
        is_content = self._on_spine & (hints & _CONTENT_MASK > 0)
        content_counts = forest.subtree_sums(is_content)
        in_article = forest.ancestor_flags(is_content & (content_counts == 1))
        is_boilerplate = (hints | inherited) & _BOILERPLATE_MASK > 0
        yield (in_article * 2 + (content_counts[self._roots] > 0)) * 2 + is_boilerplate

        # Comments and teasers appear as repeated sibling elements with several blocks each.
        sibling_key = (self._parents * len(BLOCK_TAGS) + node.tag) * 2 + (
            self._blocks > 1
        )
        _, group_ids, counts = np.unique(
            sibling_key << 24 ^ node.names >> 8, return_inverse=True, return_counts=True
        )
        is_repeated = (
            (counts[group_ids] > 1)
            & (self._blocks > 1)
            & ~self._on_spine[self._parents]
        )
        yield is_repeated * 2 + forest.ancestor_flags(is_repeated)

    def _position_features(self) -> Iterator[np.ndarray]:
        """Yield features for where a node branches off the spine and whether the article text starts deeper in it."""
        forest = self.forest
        node = self._node
        on_spine = self._on_spine
        side = np.select(
            [self._headlines == self._roots, on_spine, self._numbers < self._headlines],
            range(3),
            3,
        )
        prose_ratio = np.digitize(
            self._prose / np.maximum(self._prose[self._roots], 1), _RATIO_BIN_EDGES
        )
        yield prose_ratio * 4 + side

        spine_child = self._numbers.copy()
        spine_child[self._parents[on_spine]] = self._numbers[on_spine]
        spine_sibling = spine_child[self._parents]
        prose_offsets = lengths_to_offsets(node.characters - node.linked)
        inner_chars = (
            prose_offsets[spine_sibling]
            + self._prose[spine_sibling]
            - prose_offsets[self._headlines + 1]
        )
        has_same_names = (
            (node.names != 0)
            & (node.names == node.names[spine_sibling])
            & (spine_sibling != self._roots)
        )
        is_branch_root = on_spine[self._parents] & ~on_spine

        def propagate_from_branch_root(values: np.ndarray) -> np.ndarray:
            return is_branch_root * values + forest.ancestor_flags(
                is_branch_root * values
            )

        branch_type = propagate_from_branch_root(
            np.where(has_same_names, 5, 1 + np.digitize(inner_chars, (1, 60, 250)))
        )
        yield (branch_type * 4 + side) * 2 + is_branch_root
        yield (branch_type * 4 + side) * 5 + propagate_from_branch_root(prose_ratio)
        yield is_branch_root * (
            (branch_type * 4 + self._shape) * 2 + (node.tag == _PARAGRAPH)
        )


def _find_headline(page: Page) -> int:
    """Return the headline's text node index: a title match or an `h1`, falling back to `_find_first_paragraph`."""
    title = " ".join(page.title.split())
    text_nodes = (
        (index, node) for index, node in enumerate(page.nodes) if node.tag == _TEXT
    )
    best_index, best_rank = 0, ()
    for (index, node), text in zip(text_nodes, page.blocks):
        tag = page.nodes[node.parent].tag
        is_in_title = title.startswith(text) or title.endswith(text)
        is_most_of_title = is_in_title and 2 * len(text) > len(title)
        if (
            tag == _H1
            or (is_in_title and tag in (_H2, _H3))
            or (is_most_of_title and not node.linked)
        ):
            # The site name may also be a heading, but it appears earlier and usually links to the home page.
            rank = (
                not node.linked,
                tag in (_H1, _H2, _H3),
                is_most_of_title,
                is_in_title,
                len(text),
            )
            if rank > best_rank:
                best_index, best_rank = index, rank
    return best_index or _find_first_paragraph(page)


def _find_first_paragraph(page: Page) -> int:
    """Return the first paragraph text node of the non-boilerplate element with the most prose, or the root if none."""
    first_nodes, prose_lengths = {}, Counter()
    for index, node in enumerate(page.nodes):
        if (
            node.tag == _TEXT
            and page.nodes[node.parent].tag == _PARAGRAPH
            and node.characters > 2 * node.linked
        ):
            container = page.nodes[node.parent].parent
            if (
                not (
                    page.nodes[container].hints
                    | _BITS_OF_TAG[page.nodes[container].tag]
                )
                & _BOILERPLATE_MASK
            ):
                prose_lengths[first_nodes.setdefault(container, index)] += (
                    node.characters - node.linked
                )
    return max(prose_lengths, key=prose_lengths.get, default=0)
