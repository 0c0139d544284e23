"""Chain seed matches between a query and a target text into aligned passages.

All positions and lengths are measured in words.
"""

import heapq
import math
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from itertools import accumulate, pairwise
from typing import NamedTuple

from forecourt.llm.words import edit_distance

# Penalty per word that a chain skips in either text. Each matched word scores 1.
GAP_COST = 0.25

# A gap with more edits than this is treated as new text and ends a passage of any length.
MAX_GAP_EDITS = 10

# Number of matching words needed to extend an alignment across a gap beyond the ends of a chain.
RESUME_WORDS = 3


@dataclass(frozen=True)
class RepeatCriteria:
    """Minimum length and identity (fraction of unedited words) for a passage to be a repeat."""

    min_words: int = 50
    min_identity: float = 0.8

    @property
    def reach(self) -> int:
        """Search radius around a seed. Any longer passage has a half with at least its identity."""
        return 2 * self.min_words

    def allows(self, n_words: int, edits: int) -> bool:
        """Return whether a span qualifies as a repeat. Arrays are evaluated element-wise."""
        return (n_words >= self.min_words) & (
            n_words - edits >= self.min_identity * n_words
        )

    def most_edits(self, n_words: int) -> int:
        """Return the maximum number of edits allowed in a repeat of this length."""
        return n_words - math.ceil(self.min_identity * n_words)


class Match(NamedTuple):
    """An exact match of ``length`` words, at ``ours`` in the query and ``theirs`` in the target."""

    ours: int
    theirs: int
    length: int


class Passage(NamedTuple):
    """The query span ``[start, end)`` and the number of edits that align it with the target."""

    start: int
    end: int
    edits: int


def merge_seed_runs(seeds: Iterable[tuple[int, int, int]]) -> list[Match]:
    """Merge overlapping or adjacent seeds on each diagonal into runs, sorted by query position.

    A run is dropped if its neighbours cover the same query words. Otherwise periodic text would
    produce one run per word.
    """
    runs: list[Match] = []
    diagonal = start = end = None
    for seed_diagonal, pos, length in [
        *sorted((y - x, x, n) for x, y, n in seeds),
        (math.inf, 0, 0),
    ]:
        if seed_diagonal != diagonal or pos > end:
            if diagonal is not None:
                runs.append(Match(start, start + diagonal, end - start))
            diagonal, start, end = seed_diagonal, pos, pos
        end = max(end, pos + length)

    selected: list[Match] = []
    for run in sorted(runs, key=lambda run: (run.ours, -run.length, run.theirs)):
        if (
            not selected
            or run.ours + run.length > selected[-1].ours + selected[-1].length
        ):
            if (
                len(selected) > 1
                and selected[-2].ours + selected[-2].length >= run.ours
            ):
                selected.pop()
            selected.append(run)
    return selected


def chains(runs: Sequence[Match], seed_words: int) -> list[list[Match]]:
    """Partition sorted ``runs`` into collinear chains, with the highest-scoring chain first.

    A run may follow any run whose last seed starts before it in both texts. The gap cost separates
    into one term per run, so a sweep over the query finds each best predecessor as a prefix maximum
    over target positions.
    """
    if len(runs) == 1:
        return [list(runs)]
    last_seeds = [(x + n - seed_words, y + n - seed_words) for x, y, n in runs]
    pending = sorted(range(len(runs)), key=last_seeds.__getitem__, reverse=True)
    tree = _PrefixMaxTree(max(y for _, y in last_seeds) + 1)
    scores, predecessors = [], []
    for run in runs:
        while last_seeds[pending[-1]][0] < run.ours:
            x, y, length = runs[candidate := pending.pop()]
            adjusted_score = scores[candidate] + GAP_COST * (x + y + 2 * length)
            tree.offer(last_seeds[candidate][1], (adjusted_score, candidate))
        adjusted_score, predecessor = tree.below(run.theirs)
        gain = adjusted_score - GAP_COST * (run.ours + run.theirs)
        scores.append(run.length + max(gain, 0))
        predecessors.append(predecessor if gain > 0 else None)

    result, visited = [], {None}
    for run_idx in sorted(range(len(runs)), key=scores.__getitem__, reverse=True):
        chain = []
        while run_idx not in visited:
            visited.add(run_idx)
            chain.append(runs[run_idx])
            run_idx = predecessors[run_idx]
        if chain:
            result.append(chain[::-1])
    return result


def aligned(
    query: list[int],
    target: list[int],
    chain: Sequence[Match],
    min_words: int,
    min_identity: float,
) -> Iterator[Passage]:
    """Align the texts along a chain and yield spans that meet the length and identity thresholds.

    A span with too many edits is split at its worst gap, so an exact match within it is never lost.
    """
    matches = _extend_matches(query, target, chain)
    first, last = matches[0], matches[-1]
    reversed_prefix = query[max(first.ours - 2 * first.theirs, 0) : first.ours][::-1]
    leading = _find_matches_after_gaps(
        reversed_prefix, target[: first.theirs][::-1], 0, 0
    )
    matches[:0] = [
        Match(first.ours - x - n, first.theirs - y - n, n) for x, y, n in leading[::-1]
    ]
    matches += _find_matches_after_gaps(
        query, target, last.ours + last.length, last.theirs + last.length
    )
    if matches[-1].ours + matches[-1].length - matches[0].ours < min_words:
        return

    gap_edits = [
        edit_distance(query[x + n : right.ours], target[y + n : right.theirs])
        for (x, y, n), right in pairwise(matches)
    ]
    cumulative_edits = [0, *accumulate(gap_edits)]
    breaks = [i + 1 for i, edits in enumerate(gap_edits) if edits > MAX_GAP_EDITS]
    spans = [(low, high - 1) for low, high in pairwise([0, *breaks, len(matches)])]
    while spans:
        low, high = spans.pop()
        start = matches[low].ours
        end = matches[high].ours + matches[high].length
        edits = cumulative_edits[high] - cumulative_edits[low]
        if end - start < min_words:
            continue
        if end - start - edits >= min_identity * (end - start):
            yield Passage(start, end, edits)
        else:
            worst_gap = max(
                range(low, high), key=lambda i: (gap_edits[i], min(i - low, high - i))
            )
            spans += [(low, worst_gap), (worst_gap + 1, high)]


def find_passage_through(
    query: list[int], target: list[int], x: int, y: int, criteria: RepeatCriteria
) -> Passage | None:
    """Return the repeat that aligns query word ``x`` with target word ``y``, or None.

    If several qualify, choose the one that maximizes matching words minus edits, then the longest.
    """
    left_lengths = _aligned_lengths_by_edits(
        query[:x][::-1], target[:y][::-1], criteria
    )
    right_lengths = _aligned_lengths_by_edits(query[x:], target[y:], criteria)
    passages = (
        Passage(x - left_len, x + right_len, left_edits + right_edits)
        for left_edits, left_len in left_lengths.items()
        for right_edits, right_len in right_lengths.items()
        if criteria.allows(left_len + right_len, left_edits + right_edits)
    )
    return max(
        passages,
        key=lambda p: (p.end - p.start - 2 * p.edits, p.edits, p),
        default=None,
    )


def _aligned_lengths_by_edits(
    query: list[int], target: list[int], criteria: RepeatCriteria
) -> dict[int, int]:
    """Map each edit count to the number of query words that align from the start of both texts.

    An alignment may pass through matches of any length, but can only end on one that is long enough
    relative to the preceding gap. It is pruned once its excess edits exceed the total edit budget
    of a passage of ``criteria.reach`` words.
    """
    max_edits = criteria.most_edits(criteria.reach)
    edit_rate = 1 - criteria.min_identity
    ends = {0: common_prefix_length(query, target, 0, 0)}
    heap, furthest = [(0, ends[0], ends[0], 0.0)], {}
    while heap:
        edits, x, y, excess = heapq.heappop(heap)
        if furthest.get(y - x, -1) >= x:
            continue
        furthest[y - x] = x
        window = target[y : y + MAX_GAP_EDITS + 1]
        for query_skip, word in enumerate(query[x : x + MAX_GAP_EDITS + 1]):
            if word not in window:
                continue
            for target_skip in (i for i, other in enumerate(window) if other == word):
                gap = max(query_skip, target_skip)
                new_excess = excess + gap - edit_rate * query_skip
                if (
                    new_excess > max_edits
                    or furthest.get(y + target_skip - x - query_skip, -1)
                    > x + query_skip
                ):
                    continue
                length = common_prefix_length(
                    query, target, x + query_skip, y + target_skip
                )
                end = x + query_skip + length
                new_excess = max(new_excess - edit_rate * length, 0)
                heapq.heappush(
                    heap, (edits + gap, end, y + target_skip + length, new_excess)
                )
                if length * MAX_GAP_EDITS >= gap * RESUME_WORDS:
                    ends[edits + gap] = max(end, ends.get(edits + gap, 0))
    return ends


class _PrefixMaxTree:
    """A sparse Fenwick tree that finds the maximum value below a position in logarithmic time."""

    NOTHING = (-math.inf, -1)

    def __init__(self, size: int) -> None:
        self.size = size
        self.nodes: dict[int, tuple[float, int]] = {}

    def offer(self, position: int, value: tuple[float, int]) -> None:
        node = position + 1
        while node <= self.size and value > self.nodes.get(node, self.NOTHING):
            self.nodes[node] = value
            node += node & -node

    def below(self, position: int) -> tuple[float, int]:
        best = self.NOTHING
        node = min(position, self.size)
        while node:
            best = max(best, self.nodes.get(node, self.NOTHING))
            node &= node - 1
        return best


def _extend_matches(
    query: list[int], target: list[int], chain: Sequence[Match]
) -> list[Match]:
    """Trim overlaps between the chain's matches and extend each one while the words are equal."""
    matches, query_end, target_end = [], 0, 0
    for x, y, length in chain:
        start = max(query_end - x, target_end - y, 0)
        if start >= length:
            continue
        min_start = max(query_end - x, target_end - y)
        while start > min_start and query[x + start - 1] == target[y + start - 1]:
            start -= 1
        length += common_prefix_length(query, target, x + length, y + length)
        matches.append(Match(x + start, y + start, length - start))
        query_end, target_end = x + length, y + length
    return matches


def _find_matches_after_gaps(
    query: list[int], target: list[int], x: int, y: int
) -> list[Match]:
    """Greedily find successive matches from the given positions, each after a short gap."""
    matches = []
    while True:
        query_skips, target_skips = _build_skip_index(query, x), _build_skip_index(
            target, y
        )
        candidates = [
            (query_skips[ngram], target_skips[ngram])
            for ngram in query_skips
            if ngram in target_skips
        ]
        if not candidates:
            return matches
        query_skip, target_skip = min(candidates, key=max)
        length = common_prefix_length(query, target, x + query_skip, y + target_skip)
        matches.append(Match(x + query_skip, y + target_skip, length))
        x = x + query_skip + length
        y = y + target_skip + length


def _build_skip_index(words: list[int], start: int) -> dict[tuple[int, ...], int]:
    """Map each n-gram in the lookahead window to its smallest offset from ``start``."""
    window = words[start : start + MAX_GAP_EDITS + RESUME_WORDS]
    ngrams = list(zip(*(window[step:] for step in range(RESUME_WORDS))))
    return {ngrams[skip]: skip for skip in reversed(range(len(ngrams)))}


def common_prefix_length(query: list[int], target: list[int], x: int, y: int) -> int:
    length = 0
    max_length = min(len(query) - x, len(target) - y)
    while length < max_length and query[x + length] == target[y + length]:
        length += 1
    return length
