"""Prune boilerplate subtrees from a page layout using node statistics from the site style tree.

The *main* leaf is the one with the most important text, and the *article* is the subtree containing
it and the title. Each node in the article is scored in log-odds: evidence from the subtree's
composite importance, plus a prior. Markup that suggests boilerplate lowers the prior, but enough
page-specific text overrides it. Headings, paragraphs, lists and cells in the middle of the article
are never pruned individually. A run of similar records that follows the article's prose, with no
further prose after it, is treated as a comment thread.
"""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Iterable, Iterator, Sequence
from itertools import accumulate
from typing import NamedTuple

from yieldmart.llm.html_outline import ARTICLE, IN_CLASS, OUTRIGHT
from yieldmart.llm.page_layout import BRANCH, FLOW, HEADING, PARAGRAPH, TITLE

# For a node with l styles, children are weighted by this to the power l, presentation by the rest.
_ATTENUATION = 0.9
# Log-odds penalty for a subtree with zero importance, and the cap on evidence from novel text at
# the article boundaries, where comments are equally novel.
_AGAINST, _IN_FAVOUR = 2.0, 3.0
# Priors for a branch inside the article and for flow content at its boundaries.
_INNER_BRANCH, _OUTER_FLOW = 1.0, 1.25
# Character thresholds for a phrase, a sentence, and body text longer than a lead paragraph.
_PHRASE, _SENTENCE, _BODY = 25, 80, 250
# A node that is a record on this fraction of the site's pages counts as one even when it is alone.
_RECORD_PAGES = 0.3


class Node(NamedTuple):
    """A layout node. Fields from ``pages`` onward are statistics from the site style tree."""

    parent: int
    kind: int
    hint: float
    declared: int
    is_part: bool
    pages: int
    styles: int
    presentation: float
    novelty: float
    links: float
    ownership: float
    size: float
    records: float
    signed: float

    @property
    def content(self) -> float:
        """The importance of a leaf's text: novelty discounted by link density."""
        return self.novelty * (1 - self.links) + 1e-6

    def support(self, n_chars: float) -> float:
        """Return the log-odds for ``n_chars`` of novel text, discounted if seen on few pages."""
        return math.log1p(n_chars / _PHRASE) * self.pages / (self.pages + 2)


class Layout:
    """A page's ``nodes`` in document order. Subtrees below ``min_importance`` count as noise."""

    def __init__(self, nodes: Sequence[Node], min_importance: float) -> None:
        self._nodes, self._least = nodes, min_importance
        self._ends = list(range(1, len(nodes) + 1))
        for idx in range(len(nodes) - 1, 0, -1):
            parent = nodes[idx].parent
            self._ends[parent] = max(self._ends[parent], self._ends[idx])
        self._sizes = self._totals(node.size for node in nodes)
        title_counts = self._totals(node.kind == TITLE for node in nodes)
        story_roots = self._stories(title_counts)
        self._hints = [0.0]
        self._doubts = [0.0]
        self._in_story = [False]
        for idx, node in enumerate(nodes[1:], 1):
            is_page_wrapper = (
                title_counts[idx] and 2 * self._sizes[idx] > self._sizes[0]
            )
            is_story = idx in story_roots
            self._hints.append(0.0 if is_page_wrapper or is_story else node.hint)
            self._doubts.append(
                min(self._doubts[node.parent] * (not is_story), self._hints[-1])
            )
            self._in_story.append(is_story or self._in_story[node.parent])
        self._has_story = bool(story_roots)
        self._masses = [self._mass(idx) for idx in range(len(nodes))]

    def kept(self) -> list[bool]:
        """Return a boolean mask of the nodes to keep."""
        if not any(self._masses):
            return [False] * len(self._nodes)
        self._weigh_against(self._nodes[self._heaviest()])
        title_idx = self._title()
        threads = set(self._threads(title_idx))
        for thread in threads:
            self._masses[thread : self._ends[thread]] = [0.0] * (
                self._ends[thread] - thread
            )
        main_idx = self._heaviest()
        protected = {*self._lineage(main_idx), *self._lineage(title_idx)}
        article = self._article(main_idx, title_idx)
        keep_mask = self._standing(protected, article, threads, range(0))
        leaves = [
            idx for idx, node in enumerate(self._nodes) if keep_mask[idx] and node.size
        ]
        cum_prose = [
            0,
            *accumulate(self._prose(idx) * keep for idx, keep in enumerate(keep_mask)),
        ]
        trailing = {
            thread
            for thread in threads
            if cum_prose[self._ends[self._nodes[thread].parent]] - cum_prose[thread]
            < _SENTENCE
        }
        return self._standing(
            protected, article, trailing, self._span(leaves, title_idx, article)
        )

    def _totals(self, values: Iterable[float]) -> list[float]:
        """Sum ``values`` over each node's subtree."""
        prefix_sums = list(accumulate(values, initial=0))
        return [
            prefix_sums[end] - prefix_sums[idx] for idx, end in enumerate(self._ends)
        ]

    def _lineage(self, idx: int) -> Iterator[int]:
        while idx >= 0:
            yield idx
            idx = self._nodes[idx].parent

    def _stories(self, title_counts: list[float]) -> set[int]:
        """Return the roots of declared content subtrees with a title or the page's first prose.

        When two are nested, use the inner one unless the outer has its own body text before it.
        """
        offsets = [
            0,
            *accumulate(
                node.size * (node.content >= self._least) for node in self._nodes
            ),
        ]
        story_roots = []
        for idx, (node, end) in enumerate(zip(self._nodes, self._ends)):
            has_first_prose = offsets[idx] < _BODY <= offsets[end] - offsets[idx]
            if node.declared and (title_counts[idx] or has_first_prose):
                if not story_roots or idx >= self._ends[story_roots[-1]]:
                    story_roots.append(idx)
                elif offsets[idx] - offsets[story_roots[-1]] < _BODY:
                    story_roots[-1] = idx
        return set(story_roots)

    def _mass(self, idx: int) -> float:
        """Score a candidate main leaf. Overriding a markup penalty requires style tree evidence."""
        node = self._nodes[idx]
        penalty = self._doubts[idx]
        is_outside = self._has_story and not self._in_story[idx]
        if penalty and (
            is_outside or node.support(node.content * node.size) < penalty / OUTRIGHT
        ):
            return 0.0
        return node.content * node.size * 2 ** (penalty + OUTRIGHT * is_outside)

    def _heaviest(self) -> int:
        def rank_key(idx: int) -> tuple[bool, float]:
            score = self._masses[idx]
            return score > 0 and self._nodes[idx].kind < HEADING, score

        return max(range(len(self._nodes)), key=rank_key)

    def _weigh_against(self, main: Node) -> None:
        """Compute each node's composite importance and novelty relative to the main leaf."""
        self._novelty = [
            min(1, (n.novelty + 1e-6) / (main.novelty + 1e-6)) for n in self._nodes
        ]
        self._importance = [
            min(1, node.content / main.content)
            * min(1, node.ownership / main.ownership)
            for node in self._nodes
        ]
        weighted_sums = [
            score * node.size for score, node in zip(self._importance, self._nodes)
        ]
        child_max = [0.0] * len(weighted_sums)
        sibling_score = [0.0] * len(weighted_sums)
        for idx in range(len(self._nodes) - 1, 0, -1):
            node, mean_score = self._nodes[idx], weighted_sums[idx] / self._sizes[idx]
            weight = _ATTENUATION**node.styles
            score = max(
                mean_score, (1 - weight) * node.presentation + weight * mean_score
            )
            # A table or list scores at least as high as its best child, despite repeated labels.
            score = self._importance[idx] = max(
                score, child_max[idx] * (node.kind == FLOW)
            )
            child_max[node.parent] = max(child_max[node.parent], score)
            # Likewise, a recurring heading does not lower the score of its section.
            sibling_score[node.parent] = max(
                score, sibling_score[node.parent] * (node.kind == HEADING)
            )
            weighted_sums[node.parent] += sibling_score[node.parent] * self._sizes[idx]

    def _title(self) -> int:
        """Return the index of the top heading that is not the site name, or the root if none."""
        candidates = [
            idx
            for idx, node in enumerate(self._nodes)
            if node.kind == TITLE
            and (self._novelty[idx] >= self._least or self._in_story[idx])
            and (
                not self._doubts[idx] or self._doubts[idx] > IN_CLASS and node.pages > 2
            )
        ]
        return max(
            candidates, key=lambda i: (self._in_story[i], self._doubts[i]), default=0
        )

    def _prose(self, idx: int) -> float:
        node = self._nodes[idx]
        is_prose = node.kind < HEADING and self._importance[idx] >= self._least
        return node.size if is_prose and self._masses[idx] else 0.0

    def _threads(self, title_idx: int) -> Iterator[int]:
        """Yield the roots of candidate comment threads: runs of records that follow prose.

        Unsigned records may just be the paragraphs after a lead, so they must have their own
        subtree and follow body text that is longer than one record and not made of similar records.
        """
        nodes, runs = self._nodes, {}
        prose_sizes = [
            self._prose(idx) * (idx > title_idx) for idx in range(len(nodes))
        ]
        body_sizes = defaultdict(prose_sizes.copy)
        for idx, node in enumerate(nodes):
            if node.records >= _RECORD_PAGES:
                runs.setdefault((node.parent, node.kind), []).append(idx)
                body_sizes[node.kind][idx] = 0.0
        cum_prose = [0, *accumulate(prose_sizes)]
        cum_body = {kind: [0, *accumulate(sizes)] for kind, sizes in body_sizes.items()}
        for (_, kind), run in runs.items():
            first = thread_root = run[0]
            if cum_prose[first] < _SENTENCE:
                continue
            while cum_prose[first] - cum_prose[nodes[thread_root].parent] < _SENTENCE:
                thread_root = nodes[thread_root].parent
            run_size = sum(self._sizes[idx] for idx in run)
            min_body_size = max(
                _BODY, run_size / len(run) if title_idx else run_size / 2
            )
            if nodes[first].signed >= _RECORD_PAGES:
                yield from run if thread_root == first else [thread_root]
            elif thread_root != first and cum_body[kind][first] >= min_body_size:
                yield thread_root

    def _article(self, main_idx: int, title_idx: int) -> range:
        """Return the index range of the innermost declared article.

        Fall back to the smallest subtree that contains the title and most of the text.
        """
        scores = self._totals(self._masses)
        fallback = None
        for idx in self._lineage(main_idx):
            node, end = self._nodes[idx], self._ends[idx]
            has_title = idx <= title_idx < end
            has_most_text = 2 * scores[idx] > scores[0]
            if node.declared and (has_title or has_most_text and not node.is_part):
                declared_range = range(min(idx, title_idx or idx), end)
                return (
                    declared_range
                    if node.declared == ARTICLE
                    else fallback or declared_range
                )
            if fallback is None and has_title and has_most_text and not node.is_part:
                fallback = range(idx, end)
        return fallback or range(len(self._nodes))

    def _span(self, leaves: list[int], title_idx: int, article: range) -> range:
        """Return the range from the first kept leaf to the last, including their headings."""
        first, last = leaves[0], leaves[-1]
        for idx in range(first - 1, max(article.start, title_idx), -1):
            if self._nodes[idx].size and self._nodes[idx].kind != HEADING:
                break
            first = idx
        tail = [node for node in self._nodes[last + 1 : article.stop] if node.size]
        return range(
            first, article.stop if all(n.kind == HEADING for n in tail) else last + 1
        )

    def _standing(
        self, protected: set, article: range, threads: set, span: range
    ) -> list[bool]:
        keep_mask = [True]
        for idx, node in enumerate(self._nodes[1:], 1):
            in_flow = (
                self._nodes[node.parent].kind != BRANCH and node.parent not in protected
            )
            if idx in protected:
                keep_mask.append(True)
            elif not keep_mask[node.parent] or idx not in article or idx in threads:
                keep_mask.append(False)
            elif self._hints[idx]:
                evidence = self._evidence(idx, self._importance[idx])
                evidence = evidence if idx in span else min(evidence, _IN_FAVOUR)
                keep_mask.append(evidence + self._hints[idx] > 0)
            elif node.kind != BRANCH and (in_flow or idx in span):
                keep_mask.append(True)
            else:
                # If the article is not distinct from the page, use importance with no prior.
                has_article = article.start > 0
                prior = has_article * (
                    _INNER_BRANCH if node.kind == BRANCH else _OUTER_FLOW
                )
                allow_links = has_article and node.kind >= PARAGRAPH and node.size
                importance = (self._novelty if allow_links else self._importance)[idx]
                keep_mask.append(self._evidence(idx, importance) + prior >= 0)
        return keep_mask

    def _evidence(self, idx: int, importance: float) -> float:
        if importance <= self._least:
            return _AGAINST * (importance / self._least - 1)
        support = self._nodes[idx].support(self._sizes[idx])
        return support * (importance - self._least) / (1 - self._least)
