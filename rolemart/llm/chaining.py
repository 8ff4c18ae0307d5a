"""Collinear chaining of seed matches between two documents, and word-level alignment along a chain."""

from bisect import bisect_left
from collections.abc import Iterator
from difflib import SequenceMatcher
from itertools import pairwise

# A seed match: (document position, source position).
Anchor = tuple[int, int]

# Penalty per word skipped in either text. Each word covered by a seed scores 1.
_GAP_PENALTY = 0.05
# Chains are split at gaps longer than this, which bounds the cost of aligning a single gap.
_MAX_GAP = 150
# X-drop threshold: a passage ends when more than this many edits are not offset by matches, to exclude new sentences.
_MAX_CONSECUTIVE_EDITS = 10


class MaxFenwickTree:
    """A prefix-maximum Fenwick tree that returns the highest score before an index, along with its item id."""

    def __init__(self, size: int):
        self._nodes = [(-float("inf"), -1)] * (size + 1)

    def offer(self, index: int, score: float, item_id: int) -> None:
        node = index + 1
        while node < len(self._nodes):
            self._nodes[node] = max(self._nodes[node], (score, item_id))
            node += node & -node

    def best_before(self, index: int) -> tuple[float, int]:
        best = self._nodes[0]
        while index:
            best = max(best, self._nodes[index])
            index &= index - 1
        return best


def chain_anchors(anchors: list[Anchor], seed_words: int) -> list[list[Anchor]]:
    """Group anchors into collinear chains, highest score first. Anchors must be sorted and have distinct positions.

    Nearby anchors on the same diagonal are first merged into fragments. The gap cost separates into one term per
    endpoint, so a fragment's best predecessor is a prefix maximum over the source positions of earlier fragments.
    Chains whose seeds all overlap are dropped because they provide no more evidence than a single seed.
    """
    fragments = [[anchor] for anchor in anchors[:1]]
    for (x0, y0), (x1, y1) in pairwise(anchors):
        if not x1 - x0 == y1 - y0 <= _MAX_GAP:
            fragments.append([])
        fragments[-1].append((x1, y1))

    source_ends = sorted({fragment[-1][1] for fragment in fragments})
    tree = MaxFenwickTree(len(source_ends))
    scores = []
    predecessors = []
    for index, fragment in enumerate(fragments):
        (x0, y0), (x1, y1) = fragment[0], fragment[-1]
        best_score, predecessor = tree.best_before(bisect_left(source_ends, y0))
        prefix_score = best_score - _GAP_PENALTY * (x0 + y0)
        if (
            prefix_score <= 0
            or max(
                x0 - fragments[predecessor][-1][0], y0 - fragments[predecessor][-1][1]
            )
            > _MAX_GAP
        ):
            prefix_score, predecessor = 0, None
        scores.append(prefix_score + x1 - x0 + seed_words)
        predecessors.append(predecessor)
        tree.offer(
            bisect_left(source_ends, y1), scores[-1] + _GAP_PENALTY * (x1 + y1), index
        )

    chains, unused = [], set(range(len(fragments)))
    for index in sorted(unused, key=lambda index: -scores[index]):
        reversed_chain = []
        while index in unused:
            unused.remove(index)
            reversed_chain += reversed(fragments[index])
            index = predecessors[index]
        if (
            reversed_chain
            and reversed_chain[0][0] - reversed_chain[-1][0] >= seed_words
        ):
            chains.append(reversed_chain[::-1])
    return chains


def find_aligned_passages(
    words: list[int],
    source: list[int],
    chain: list[Anchor],
    min_words: int,
    min_identity: float,
) -> Iterator[tuple[int, int]]:
    """Yield spans of at least ``min_words`` that align with the source, searching up to ``min_words`` beyond the chain.

    Each span starts and ends with a match, and its identity, matches / (matches + edits), is at least ``min_identity``.
    """
    (first_x, first_y), (last_x, last_y) = chain[0], chain[-1]
    start = (max(first_x - min_words, 0), max(first_y - min_words, 0))
    runs = _find_matching_runs(
        words, source, [start, *chain, (last_x + min_words, last_y + min_words)]
    )
    first = 0
    while first < len(runs):
        score = best_score = (1 - min_identity) * runs[first][2]
        last = first
        for index in range(first + 1, len(runs)):
            (x0, y0, prev_length), (x1, y1, length) = runs[index - 1], runs[index]
            score -= min_identity * (max(x1 - x0, y1 - y0) - prev_length)
            if score < max(0, best_score - min_identity * _MAX_CONSECUTIVE_EDITS):
                break
            score += (1 - min_identity) * length
            if score >= best_score:
                best_score, last = score, index
        if (end := runs[last][0] + runs[last][2]) - runs[first][0] >= min_words:
            yield runs[first][0], end
        first = last + 1


def _find_matching_runs(
    words: list[int], source: list[int], anchors: list[Anchor]
) -> list[list[int]]:
    """Align words between consecutive anchors and return ``[position, source position, length]`` per matching run."""
    runs: list[list[int]] = []
    for (x0, y0), (x1, y1) in pairwise(anchors):
        span, source_span = words[x0:x1], source[y0:y1]
        blocks = (
            [(0, 0, len(span))]
            if span == source_span
            else SequenceMatcher(None, span, source_span, False).get_matching_blocks()
        )
        for x, y, length in blocks:
            if runs and x0 + x - runs[-1][0] == y0 + y - runs[-1][1] == runs[-1][2]:
                runs[-1][2] += length
            elif length:
                runs.append([x0 + x, y0 + y, length])
    return runs
