"""A hierarchical softmax tree with one leaf per word, stored without enumerating the words.

Words with the same symbol and count have consecutive ids and form a run. A path goes through nested
classes to a symbol, then follows a Huffman code to one of that symbol's runs. Words in a run are
equally frequent, so the rest of the path is computed from the word id alone. Only the runs are
stored, and their number grows at most with the square root of the token count.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import batched, pairwise

import numpy as np

from oddslens.llm.arrays import mix64, lengths_to_offsets

# Branching factor. The cost per word scales with WIDTH / log(WIDTH), so small values are cheaper.
WIDTH = 8
N_SYMBOLS = WIDTH**4

# Row `n` has a one for each of the first `n` branches.
_PRECEDING_BRANCH_MASK = np.tri(WIDTH, k=-1, dtype=np.float32)


@dataclass(frozen=True)
class WordTree:
    """A softmax tree where run `r` has symbol `symbols[r]` and ids `[borders[r], borders[r + 1])`.

    `shares` holds the branch probabilities of each node above the runs, with the root last. The
    parent branch of each run and node is encoded as `parent * WIDTH + outcome`, or -1 for the root.
    """

    symbols: np.ndarray
    borders: np.ndarray
    shares: np.ndarray
    run_branches: np.ndarray
    node_branches: np.ndarray

    @classmethod
    def of(
        cls, symbols: np.ndarray, frequencies: np.ndarray, sizes: np.ndarray
    ) -> WordTree:
        """Build a tree from runs sorted by symbol, each with `sizes` words of equal frequency."""
        branches, node_probs = [-1] * len(sizes), []

        def add_node(children: list[tuple[float, int]]) -> tuple[float, int]:
            child_weights = np.zeros(WIDTH)
            for outcome, (weight, child) in enumerate(children):
                child_weights[outcome], branches[child] = (
                    weight,
                    len(node_probs) * WIDTH + outcome,
                )
            node_probs.append(child_weights / (child_weights.sum() or 1))
            branches.append(-1)
            return float(child_weights.sum()), len(branches) - 1

        def build_huffman_tree(start: int, end: int) -> tuple[float, int]:
            weights = frequencies[start:end] * sizes[start:end]
            heap = sorted(zip(weights.tolist(), range(start, end)))
            while len(heap) > 1:
                n_children = 2 + (len(heap) - 2) % (WIDTH - 1)
                heapq.heappush(
                    heap, add_node([heapq.heappop(heap) for _ in range(n_children)])
                )
            return heap[0] if heap else add_node([])

        spans = pairwise(np.searchsorted(symbols, np.arange(N_SYMBOLS + 1)))
        classes = [build_huffman_tree(*span) for span in spans]
        while len(classes) > 1:
            classes = [add_node(members) for members in batched(classes, WIDTH)]
        run_branches, node_branches = np.split(np.array(branches), [len(sizes)])
        return cls(
            symbols,
            lengths_to_offsets(sizes),
            np.float32(node_probs),
            run_branches,
            node_branches,
        )

    @property
    def n_words(self) -> int:
        return int(self.borders[-1])

    @property
    def dtype(self) -> np.dtype:
        """The smallest integer dtype that can hold any word id."""
        return np.min_scalar_type(self.n_words)

    @property
    def _first_class(self) -> int:
        """Index of the first class node. Class nodes are stored last, lowest level first."""
        return len(self.shares) - (N_SYMBOLS - 1) // (WIDTH - 1)

    def runs_of(self, word_ids: np.ndarray) -> np.ndarray:
        return np.searchsorted(self.borders, word_ids, side="right") - 1

    def class_decisions(self, symbols: np.ndarray) -> Iterator[tuple[np.ndarray, ...]]:
        """Yield the decisions on the paths between the root and `symbols`, one level at a time.

        Each item holds the node keys, the weights of all branches, and the branches taken.
        """
        n_classes = N_SYMBOLS // WIDTH
        level_start = self._first_class
        while n_classes:
            symbols, outcomes = symbols // WIDTH, symbols & (WIDTH - 1)
            nodes = level_start + symbols
            yield nodes.view(np.uint64), self.shares.take(nodes, axis=0), outcomes
            level_start = level_start + n_classes
            n_classes = n_classes // WIDTH

    def word_decisions(self, word_ids: np.ndarray, runs: np.ndarray) -> Iterator[tuple]:
        """Like `class_decisions`, from symbols to words; each item starts with input indices."""
        indices = np.arange(len(word_ids))
        branches = self.run_branches[runs]
        while len(active := np.flatnonzero(branches < self._first_class * WIDTH)):
            indices = indices[active]
            branches = branches[active]
            nodes = branches // WIDTH
            outcomes = branches & (WIDTH - 1)
            yield indices, nodes.view(np.uint64), self.shares.take(
                nodes, axis=0
            ), outcomes
            branches = self.node_branches[nodes]

        # Within a run, each node assigns its words to branches round-robin.
        run_starts = self.borders[runs]
        ranks = word_ids - run_starts
        sizes = self.borders[runs + 1] - run_starts
        stride = 1
        indices = np.flatnonzero(sizes > 1)
        while len(indices):
            local_ranks, min_ranks = np.divmod(ranks[indices], stride)
            per_branch, remainder = np.divmod(sizes[indices], WIDTH)
            weights = (
                _PRECEDING_BRANCH_MASK.take(remainder, axis=0)
                + per_branch.astype(np.float32)[:, None]
            )
            outcomes = local_ranks % WIDTH
            yield indices, mix64(run_starts[indices] + min_ranks) + np.uint64(
                stride
            ), weights, outcomes
            sizes[indices] = per_branch + (outcomes < remainder)
            indices = indices[sizes[indices] > 1]
            stride = stride * WIDTH
