"""Per-node DOM features for the main text extraction model."""

import re
from collections.abc import Mapping
from functools import lru_cache

import numpy as np

from tallylake.llm.arrays import lengths_to_offsets
from tallylake.llm.html_dom import TEXT, parse_html

# One-hot encoded tag categories. Other tags are represented only by how often they contained main text in training.
TAG_KINDS = {
    "text": {TEXT},
    "paragraph": {"p", "blockquote", "pre"},
    "title": {"h1"},
    "heading": {"h2", "h3", "h4", "h5", "h6"},
    "list": {"ul", "ol", "dl"},
    "item": {"li", "dd", "dt", "tr", "td", "th"},
    "box": {"div", "section"},
    "article": {"article", "main"},
    "control": {"form", "button", "label"},
}

_TOKEN = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])")
# Modifiers such as "has-sidebar" describe an element's children or siblings rather than the element itself.
_MODIFIER = re.compile(r"(?<![a-z])(has|with|without|no)[-_]\S*")


@lru_cache(maxsize=4096)
def name_tokens(names: str) -> frozenset[str]:
    """Split attribute values into lowercase tokens, e.g. ``"postBody ad-slot_2"`` into post, body, ad and slot."""
    return frozenset(
        token.lower() for token in _TOKEN.findall(_MODIFIER.sub(r"\1", names))
    )


class DomForest:
    """DOM trees of multiple pages, flattened into arrays so that subtree and path sums need no recursion."""

    def __init__(self, pages: list[str]):
        dom_trees = [parse_html(html) for html in pages]
        self.nodes = [node for nodes in dom_trees for node in nodes]
        self.offsets = lengths_to_offsets([len(nodes) for nodes in dom_trees])
        self.root = np.repeat(self.offsets[:-1], np.diff(self.offsets))
        self.parent = self.root + [node.parent for node in self.nodes]
        self.end = self.root + [node.end for node in self.nodes]

    def over_subtree(self, values: np.ndarray | list[int]) -> np.ndarray:
        """Sum ``values`` over each node and its descendants."""
        prefix_sums = lengths_to_offsets(values)
        return prefix_sums[self.end] - prefix_sums[:-1]

    def over_path(self, values: np.ndarray) -> np.ndarray:
        """Sum ``values`` over each node and its ancestors."""
        return np.cumsum(values - np.bincount(self.end, values, len(values) + 1)[:-1])

    def features(self, token_scores: Mapping[str, float]) -> np.ndarray:
        """Build the feature matrix, with one row per node.

        ``token_scores`` maps each token and ``<tag>`` to a score from -1 (boilerplate) to 1 (main text).
        """
        tag_masks = self._kinds()
        chars = self.over_subtree([len(node.text) for node in self.nodes])
        non_link_chars = chars - self.over_subtree(
            [node.link_chars for node in self.nodes]
        )
        content_features = self._content(
            tag_masks, chars, non_link_chars
        ) | self._names(token_scores)
        parent_features = {
            f"parent_{name}": values[self.parent]
            for name, values in content_features.items()
        }
        columns = (
            tag_masks
            | content_features
            | parent_features
            | self._place(tag_masks, chars, non_link_chars)
        )
        return np.column_stack(list(columns.values())).astype(np.float32)

    def _kinds(self) -> dict[str, np.ndarray]:
        tag_to_id: dict[str, int] = {}
        tag_ids = np.array(
            [tag_to_id.setdefault(node.tag, len(tag_to_id)) for node in self.nodes]
        )
        return {
            kind: np.array([tag in members for tag in tag_to_id])[tag_ids]
            for kind, members in TAG_KINDS.items()
        }

    def _content(
        self,
        tag_masks: dict[str, np.ndarray],
        chars: np.ndarray,
        non_link_chars: np.ndarray,
    ) -> dict[str, np.ndarray]:
        block_counts = self.over_subtree(tag_masks["text"])
        return {
            "chars": chars,
            "blocks": block_counts,
            "chars_per_block": chars / np.maximum(block_counts, 1),
            "chars_per_tag": chars
            / self.over_subtree([node.inline_tags + 1 for node in self.nodes]),
            "link_density": 1 - non_link_chars / np.maximum(chars, 1),
            "share_of_page": non_link_chars / np.maximum(non_link_chars[self.root], 1),
            "paragraphs": self.over_subtree(tag_masks["paragraph"]),
            "titles": self.over_subtree(tag_masks["title"]),
            "articles": self.over_subtree(tag_masks["article"]),
            "controls": self.over_subtree(tag_masks["control"]),
        }

    def _names(self, token_scores: Mapping[str, float]) -> dict[str, np.ndarray]:
        @lru_cache(maxsize=None)
        def score_node(tag: str, names: str) -> tuple[float, float, float]:
            scores = [
                token_scores[token]
                for token in name_tokens(names)
                if token in token_scores
            ] or [0.0]
            return token_scores.get(f"<{tag}>", 0.0), min(scores), max(scores)

        node_scores = np.array(
            [score_node(node.tag, node.names) for node in self.nodes]
        )
        return dict(zip(("tag_leaning", "worst_token", "best_token"), node_scores.T))

    def _place(
        self,
        tag_masks: dict[str, np.ndarray],
        chars: np.ndarray,
        non_link_chars: np.ndarray,
    ) -> dict[str, np.ndarray]:
        num_nodes = len(self.nodes)
        is_child = np.arange(num_nodes) != self.root
        max_child_chars = np.zeros(num_nodes, np.int64)
        np.maximum.at(max_child_chars, self.parent, non_link_chars * is_child)
        title_offsets = lengths_to_offsets(tag_masks["title"])
        char_offsets = lengths_to_offsets(chars * tag_masks["text"])
        return {
            "depth": self.over_path(np.ones(num_nodes)),
            "enclosing_articles": self.over_path(tag_masks["article"])
            - tag_masks["article"],
            "articles_in_page": self.over_subtree(tag_masks["article"])[self.root],
            "titles_before": title_offsets[:-1] - title_offsets[self.root],
            "titles_after": title_offsets[self.end[self.root]]
            - title_offsets[self.end],
            "sibling_chars_before": char_offsets[:-1] - char_offsets[self.parent],
            "sibling_chars_after": char_offsets[self.end[self.parent]]
            - char_offsets[self.end],
            "siblings": np.bincount(self.parent, is_child & (chars > 0), num_nodes)[
                self.parent
            ],
            "sibling_paragraphs": np.bincount(
                self.parent, tag_masks["paragraph"], num_nodes
            )[self.parent],
            "share_of_parent": non_link_chars
            / np.maximum(non_link_chars[self.parent], 1),
            "share_of_largest_sibling": non_link_chars
            / np.maximum(max_child_chars[self.parent], 1),
        }
