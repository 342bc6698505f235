"""Prune low-importance subtrees from a page, using node importance scores from the site's style tree."""

from collections.abc import Iterable
from dataclasses import dataclass

from almoner.llm.page_outline import MarkupHint

# Multipliers for a container's importance, based on its position relative to the article.
IN_ARTICLE = 3.0
UNDECIDED = 1.0
BESIDE_ARTICLE = 0.2
FURNITURE = 0.0

_DIVISIONS = {"div", "section"}
_CELLS = {"td", "th", "tr"}
_STRUCTURED_CONTENT_TAGS = {"blockquote", "dl", "figure", "ol", "pre", "table", "ul"}


@dataclass
class Page:
    """A page as parallel lists: per-container fields (parents before children), then per-block fields."""

    parents: list[int]
    labels: list[str]
    marks: list[int]
    titled: list[bool]
    importances: list[float]
    holders: list[int]
    texts: list[str]
    link_shares: list[float]

    def _own_sums(self, block_values: Iterable[float]) -> list[float]:
        sums = [0.0] * len(self.parents)
        for node, value in zip(self.holders, block_values):
            sums[node] += value
        return sums

    def _branch_sums(self, container_values: Iterable[float]) -> list[float]:
        sums = list(container_values)
        for node in range(len(sums) - 1, 0, -1):
            sums[self.parents[node]] += sums[node]
        return sums

    def _branches(self, roots: Iterable[int]) -> set[int]:
        """Return the given containers and all their descendants."""
        subtree_nodes = set(roots)
        for node, parent in enumerate(self.parents):
            if parent in subtree_nodes:
                subtree_nodes.add(node)
        return subtree_nodes

    def _marked(self, hint: MarkupHint) -> set[int]:
        return {node for node, node_hint in enumerate(self.marks) if node_hint == hint}

    def _tagged(self, tags: set[str]) -> set[int]:
        return {
            node
            for node, label in enumerate(self.labels)
            if label.partition(".")[0] in tags
        }

    def _furniture(self, scores: list[float]) -> set[int]:
        """Return the containers that markup identifies as boilerplate.

        An article's own header is not boilerplate; a nested article is treated as a user comment.
        """
        articles = self._marked(MarkupHint.ARTICLE)
        mains = self._marked(MarkupHint.MAIN)
        subtree_scores = self._branch_sums(scores)
        content_signals = self._branch_sums(
            has_title or node in mains for node, has_title in enumerate(self.titled)
        )
        if not content_signals[0] and len(articles) == 1:
            content_signals = self._branch_sums(
                node in articles for node in range(len(subtree_scores))
            )
        suspects = {
            node
            for node in self._marked(MarkupHint.SUSPECT)
            if not (
                content_signals[node] and 2 * subtree_scores[node] > subtree_scores[0]
            )
        }
        article_nodes = self._branches(articles)
        nested_articles = {
            node
            for node in articles
            if self.parents[node] in article_nodes and not content_signals[node]
        }
        page_headers = (
            self._marked(MarkupHint.HEADER) - article_nodes - self._branches(mains)
        )
        return self._branches(
            self._marked(MarkupHint.FURNITURE)
            | suspects
            | nested_articles
            | page_headers
        )

    def _afterthoughts(
        self, main_path: list[int], char_counts: list[float]
    ) -> set[int]:
        """Return the div and section subtrees that follow the end of the body text, such as unmarked comments."""
        block_counts = self._own_sums(1 for _ in self.holders)
        subtree_chars = self._branch_sums(char_counts)
        avg_block_chars = char_counts[main_path[0]] / max(block_counts[main_path[0]], 1)
        body_path = main_path if block_counts[main_path[0]] > 1 else main_path[1:]
        body_by_parent = {
            self.parents[node]: node
            for node in body_path
            if self.labels[node].startswith("div")
        }
        later_siblings = sorted(
            node
            for node in self._tagged(_DIVISIONS)
            if node > body_by_parent.get(self.parents[node], node)
        )
        article_nodes = self._branches(self._marked(MarkupHint.ARTICLE))
        structured_nodes = self._branches(self._tagged(_STRUCTURED_CONTENT_TAGS))
        structured_chars = self._branch_sums(
            n_chars * (node in structured_nodes)
            for node, n_chars in enumerate(char_counts)
        )

        def is_body_text(node: int) -> bool:
            resembles_body = 2 * char_counts[node] > max(
                subtree_chars[node], avg_block_chars * block_counts[node]
            )
            return (
                resembles_body
                or self.labels[node]
                == self.labels[body_by_parent[self.parents[node]]]
                != "div"
            )

        def is_article_content(node: int) -> bool:
            return (
                2 * structured_chars[node] > subtree_chars[node]
                or node in article_nodes
                and self.labels[node] != "div"
            )

        last_body_by_parent = {
            self.parents[node]: node
            for node in later_siblings
            if self.marks[node] == MarkupHint.NONE and is_body_text(node)
        }
        return self._branches(
            node
            for node in later_siblings
            if node > last_body_by_parent.get(self.parents[node], 0)
            and not is_article_content(node)
        )

    def _weights(
        self, scores: list[float], char_counts: list[float]
    ) -> tuple[list[float], list[int]]:
        """Return each container's weight and the path from the top-scoring container to the root.

        The article is taken from the markup if declared there; otherwise it is the smallest subtree
        that contains both the top-scoring container and a title.
        """
        nodes = range(len(self.parents))
        boilerplate = self._furniture(scores)
        title_counts = self._branch_sums(
            has_title and node not in boilerplate
            for node, has_title in enumerate(self.titled)
        )
        articles = self._marked(MarkupHint.ARTICLE) - boilerplate
        titled_articles = {node for node in articles if title_counts[node]}
        declared_nodes = self._branches(
            titled_articles or articles or self._marked(MarkupHint.MAIN) - boilerplate
        )
        contains_article = self._branch_sums(
            bool(title_counts[node]) or node in articles for node in nodes
        )
        ambiguous_nodes = self._branches(
            node
            for node in self._marked(MarkupHint.DOUBTFUL)
            if not contains_article[node]
        )

        def assign_weights(
            article_nodes: set[int], undecided_nodes: set[int]
        ) -> list[float]:
            """Weight each container. An ambiguous name lowers it one tier, which high importance can offset."""
            weights = dict.fromkeys(
                undecided_nodes - ambiguous_nodes | article_nodes, UNDECIDED
            )
            weights |= dict.fromkeys(article_nodes - ambiguous_nodes, IN_ARTICLE)
            return [
                FURNITURE if node in boilerplate else weights.get(node, BESIDE_ARTICLE)
                for node in nodes
            ]

        initial_weights = assign_weights(declared_nodes, set())
        # Importance counts for more than length here, so that a long notice does not outweigh a short article.
        ranking_scores = [
            initial_weights[node] * scores[node] * self.importances[node] ** 2
            for node in nodes
        ]
        main_path = [
            max(
                nodes,
                key=lambda node: (
                    ranking_scores[node],
                    initial_weights[node] * char_counts[node],
                ),
            )
        ]
        while main_path[-1]:
            main_path.append(self.parents[main_path[-1]])
        trailing_nodes = self._afterthoughts(main_path, char_counts)
        if main_path[0] in declared_nodes:
            return assign_weights(declared_nodes - trailing_nodes, set()), main_path
        article_root = next(
            (
                node
                for node in main_path
                if title_counts[node] and not self.labels[node].startswith("section")
            ),
            0,
        )
        return (
            assign_weights(
                declared_nodes | self._branches(main_path[:1]),
                self._branches([article_root]) - trailing_nodes,
            ),
            main_path,
        )

    def main_text(self, threshold: float) -> str:
        """Return the page text after pruning subtrees whose weighted importance is below the cutoff.

        The cutoff is ``threshold`` times the per-character score of the top-scoring container.
        """
        char_counts = self._own_sums(map(len, self.texts))
        non_link_chars = self._own_sums(
            len(text) * (1 - link_density)
            for text, link_density in zip(self.texts, self.link_shares)
        )
        scores = [
            n_chars * importance
            for n_chars, importance in zip(non_link_chars, self.importances)
        ]
        weights, main_path = self._weights(scores, char_counts)
        cutoff = threshold * scores[main_path[0]] / max(char_counts[main_path[0]], 1)
        # Each container's margin above the cutoff; a subtree with a negative total is pruned as a whole.
        margins = [
            weight and weight * score - cutoff * n_chars
            for weight, score, n_chars in zip(weights, scores, char_counts)
        ]
        # Keep or drop an article's table as a unit, even though its headers may repeat on every page.
        table_cells = self._tagged(_CELLS) & self._branches(
            self._marked(MarkupHint.ARTICLE)
        )
        below_cutoff = (
            {node for node, total in enumerate(self._branch_sums(margins)) if total < 0}
            - set(main_path)
            - table_cells
        )
        pruned_nodes = self._branches(
            below_cutoff
            | {node for node, weight in enumerate(weights) if weight == FURNITURE}
        )
        keep_mask = [
            node not in pruned_nodes and (margin >= 0 or node in table_cells)
            for node, margin in enumerate(margins)
        ]
        return "\n".join(
            text for node, text in zip(self.holders, self.texts) if keep_mask[node]
        )
