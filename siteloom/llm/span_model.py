"""A semi-Markov conditional random field over the tokens of a line (Sarawagi and Cohen, 2004).

A line is split into segments: entities of bounded length and single non-entity tokens. A segmentation's score is the
sum of its entities' feature weights and the transition weights between adjacent labels. Label 0 is the outside label.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import cached_property
from itertools import batched

import numpy as np

from siteloom.llm.span_features import (
    END_FEATURES,
    FEATURE_BITS,
    MAX_TOKENS,
    START_FEATURES,
    CandidateSpans,
    TokenSequence,
)

# A span is (entity type, start, exclusive end) in code points; an example is a line with its labelled spans.
Span = tuple[str, int, int]
Example = tuple[str, Sequence[Span]]

_LINES_PER_UPDATE = 32
_CANDIDATES_PER_STEP = 2**14
_BOUNDS_PER_STEP = 2**16
# Tolerance well above the floating-point error from summing the same weights in a different order.
_ROUNDING = 0.01
_LEARNING_RATE = 0.7


@dataclass(frozen=True)
class SpanModel:
    """A semi-Markov CRF: entity types (``kinds``), ``weights`` per feature bucket and type, and label ``transitions``."""

    kinds: tuple[str, ...]
    weights: np.ndarray
    transitions: np.ndarray

    @classmethod
    def fit(cls, examples: Sequence[Example], epochs: int = 3) -> SpanModel:
        """Train a model by maximizing the conditional likelihood of the examples with AdaGrad.

        Raise ValueError if a span does not cover 1 to ``MAX_TOKENS`` whole tokens within a single line.
        """
        kinds = tuple(sorted({kind for _, spans in examples for kind, _, _ in spans}))
        model = cls(
            kinds,
            np.zeros((2**FEATURE_BITS, len(kinds)), np.float32),
            np.zeros((len(kinds) + 1,) * 2),
        )
        lattices = [
            SegmentationLattice(batch, kinds)
            for batch in batched(examples, _LINES_PER_UPDATE)
        ]
        weight_grad_sq = np.ones_like(model.weights)
        transition_grad_sq = np.ones_like(model.transitions)
        for lattice in lattices * epochs:
            _, marginals, expected_transitions = lattice.expectations(
                model.scores(lattice.candidates), model.transitions
            )
            buckets, gradient = _sum_errors_by_bucket(
                lattice.candidates.features, lattice.true_spans - marginals
            )
            weight_grad_sq[buckets] += gradient**2
            model.weights[buckets] += (
                _LEARNING_RATE * gradient / np.sqrt(weight_grad_sq[buckets])
            )
            gradient = lattice.true_transitions - expected_transitions
            # Pin the outside-to-outside transition at zero, since non-entity text is the baseline for all scores.
            gradient[0, 0] = 0
            transition_grad_sq += gradient**2
            model.transitions[:] += (
                _LEARNING_RATE * gradient / np.sqrt(transition_grad_sq)
            )
        return model

    def scores(self, candidates: CandidateSpans) -> np.ndarray:
        """Return each candidate's score for each entity type."""
        return self._weigh(candidates.features)

    def _weigh(self, features: Sequence[np.ndarray]) -> np.ndarray:
        return sum(self.weights.take(buckets, axis=0) for buckets in features)

    @cached_property
    def _top_weights(self) -> np.ndarray:
        return self.weights.max(axis=1)

    def _bound(self, features: Sequence[np.ndarray]) -> np.ndarray:
        """Return an upper bound on the score contribution of ``features`` across all entity types."""
        return sum(self._top_weights.take(buckets) for buckets in features)

    def decode(self, lines: Sequence[str]) -> list[list[Span]]:
        """Return the entities in the highest-scoring segmentation of each line."""
        entities = [[] for _ in lines]
        if lines and self.kinds:
            tokens = TokenSequence(lines)
            for start, end, label in viterbi_decode(
                self._promising_segments(tokens), self.transitions.tolist()
            ):
                line_id = (
                    np.searchsorted(
                        tokens.line_starts, tokens.char_starts[start], side="right"
                    )
                    - 1
                )
                offsets = (
                    np.array([tokens.char_starts[start], tokens.char_ends[end - 1]])
                    - tokens.line_starts[line_id]
                )
                entities[line_id].append((self.kinds[label - 1], *offsets.tolist()))
        return entities

    def _promising_segments(
        self, tokens: TokenSequence
    ) -> Iterator[tuple[int, int, int, float]]:
        """Yield scored segments, pruning those that cannot beat the outside label even with best-case transitions."""
        trans = self.transitions
        max_gain = (trans[:, 1:] - trans[:, :1]).max(axis=0) + (
            trans[1:] - trans[:1]
        ).max(axis=1)
        valid_starts = tokens.possible_starts()
        start_range = (
            range(valid_starts[0], valid_starts[-1] + 1)
            if len(valid_starts)
            else range(0)
        )
        min_score = -max_gain.max().item() - _ROUNDING
        for offset in range(0, len(start_range), _BOUNDS_PER_STEP):
            spans = np.hstack(
                [
                    *self._contenders(
                        tokens,
                        start_range[offset : offset + _BOUNDS_PER_STEP],
                        min_score,
                    )
                ]
            )
            start_order = np.argsort(spans[0], stable=True)
            for i in range(0, len(start_order), _CANDIDATES_PER_STEP):
                first, last, *form_features = spans.take(
                    start_order[i : i + _CANDIDATES_PER_STEP], axis=1
                )
                candidates = tokens.with_edges(first, last, form_features)
                scores = self.scores(candidates)
                rows, kind_ids = np.nonzero(scores + max_gain > 0)
                columns = (
                    candidates.starts[rows],
                    candidates.ends[rows],
                    kind_ids + 1,
                    scores[rows, kind_ids],
                )
                yield from zip(*[column.tolist() for column in columns])

    def _contenders(
        self, tokens: TokenSequence, starts: range, min_score: float
    ) -> Iterator[np.ndarray]:
        """For each span length, yield the spans at ``starts`` whose score upper bound exceeds ``min_score``.

        Each span is a column holding its first token index, last token index and form features.
        """
        start_bounds, end_bounds = self._edge_bounds(
            tokens, range(starts.start, starts.stop + MAX_TOKENS - 1)
        )
        thresholds = min_score - start_bounds[: len(starts)]
        for offset, (form_ids, features) in enumerate(tokens.forms(starts)):
            # Append a sentinel bound for form id -1, which marks spans that cross a line boundary.
            bounds = np.append(self._bound(features), np.float32(-np.inf))
            selected = np.flatnonzero(
                bounds.take(form_ids) + end_bounds[offset : offset + len(starts)]
                > thresholds
            )
            first, selected_form_ids = starts.start + selected, form_ids[selected]
            yield np.array(
                [
                    first,
                    first + offset,
                    *[buckets[selected_form_ids] for buckets in features],
                ],
                np.int32,
            )

    def _edge_bounds(
        self, tokens: TokenSequence, positions: range
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return upper bounds on the score contributions of starting and of ending a span at each of ``positions``."""
        context_ids, features = tokens.borders(positions)
        start_bounds, end_bounds = (
            self._weigh(features[side]).max(axis=1)[context_ids]
            for side in (START_FEATURES, END_FEATURES)
        )
        indices = np.arange(positions.start, positions.stop)
        last_word, prev_word = tokens.word_features(indices, indices)
        return start_bounds + self._bound([prev_word]), end_bounds + self._bound(
            [last_word]
        )


def viterbi_decode(
    segments: Iterator[tuple[int, int, int, float]], transitions: list[list[float]]
) -> list[tuple]:
    """Return the non-overlapping segments with the highest total score as (start, end, label).

    ``segments`` must be sorted by start. This is the semi-Markov Viterbi recursion, visiting only the positions at
    which a segment begins or ends.
    """
    backpointers = []
    # Per label, the maximum transition advantage of a path ending in that label over one ending in the outside label.
    max_gains = [
        max(weight - baseline for weight, baseline in zip(row, transitions[0]))
        for row in transitions
    ]
    # Score and last segment of the best path that has returned to the outside label, and a heap of paths yet to do so.
    best_outside, active = (0.0, -1), []
    for start, end, label, score in segments:
        while active and active[0][0] < start:
            _, total, last_label, index = heapq.heappop(active)
            best_outside = max(
                best_outside, (total + transitions[last_label][0], index)
            )
        adjacent = [
            (total + transitions[last][label], index)
            for pos, total, last, index in active
            if pos == start
        ]
        total, prev_index = max(
            [(best_outside[0] + transitions[0][label], best_outside[1]), *adjacent]
        )
        if total + score + max_gains[label] > best_outside[0] - _ROUNDING:
            heapq.heappush(active, (end, total + score, label, len(backpointers)))
            backpointers.append(((start, end, label), prev_index))
    _, index = max(
        [
            best_outside,
            *[
                (total + transitions[last][0], index)
                for _, total, last, index in active
            ],
        ]
    )
    best_path = []
    while index >= 0:
        segment, index = backpointers[index]
        best_path.append(segment)
    return best_path[::-1]


class SegmentationLattice:
    """All segmentations of a batch of labelled lines padded with outside tokens, plus the ground-truth counts."""

    def __init__(self, examples: Sequence[Example], kinds: tuple[str, ...]):
        tokens = TokenSequence([line for line, _ in examples])
        starts, ends, _ = self.candidates = tokens.candidates(tokens.possible_starts())
        line_token_starts = np.searchsorted(tokens.char_starts, tokens.line_starts)
        line_ids = np.searchsorted(line_token_starts, starts, side="right") - 1
        self._places = starts - line_token_starts[line_ids], ends - starts - 1, line_ids
        self._shape = (
            np.diff(line_token_starts).max(),
            MAX_TOKENS,
            len(examples),
            len(kinds) + 1,
        )
        self.true_spans = np.zeros((len(starts), len(kinds)))
        char_starts = tokens.char_starts[starts]
        char_ends = tokens.char_ends[ends - 1]
        for offset, (_, spans) in zip(tokens.line_starts, examples):
            for kind, start, end in spans:
                is_span = (char_starts == offset + start) & (char_ends == offset + end)
                if not (tokens.line_starts[line_ids[is_span]] == offset).any():
                    raise ValueError(
                        f"The {kind} at {start}:{end} is not 1 to {MAX_TOKENS} whole tokens of one line"
                    )
                self.true_spans[is_span, kinds.index(kind)] = 1
        rows, kind_ids = np.nonzero(self.true_spans)
        from_labels, to_labels = np.zeros((2, len(tokens.char_starts)), int)
        from_labels[ends[rows]] = to_labels[starts[rows]] = kind_ids + 1
        self.true_transitions = np.zeros((len(kinds) + 1,) * 2)
        np.add.at(self.true_transitions, (from_labels, to_labels), 1)

    def expectations(
        self, scores: np.ndarray, transitions: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Run forward-backward to get each line's log partition function, span marginals and expected transitions."""
        n_tokens, _, n_lines, n_labels = self._shape
        starts, offsets, line_ids = self._places
        transition_potentials = np.exp(transitions)
        potentials = np.zeros(self._shape)
        potentials[:, 0, :, 0] = 1
        potentials[starts, offsets, line_ids, 1:] = np.exp(scores, dtype=float)
        # Forward sums at each position by last label (alpha) and by next label (alpha_next), and backward sums (beta).
        alpha, alpha_next, beta = np.zeros(
            (3, n_tokens + MAX_TOKENS + 1, n_lines, n_labels)
        )
        alpha[0, :, 0] = beta[n_tokens] = 1
        alpha_log_scale, beta_log_scale = np.zeros((2, n_tokens + 1, n_lines, 1))
        for pos in range(n_tokens):
            alpha_next[pos] = alpha[pos] @ transition_potentials
            alpha[pos + 1 : pos + 1 + MAX_TOKENS] += alpha_next[pos] * potentials[pos]
            alpha_log_scale[pos + 1] = alpha_log_scale[pos] + _rescale(
                alpha[pos + 1 : pos + 1 + MAX_TOKENS]
            )
        for pos in reversed(range(n_tokens)):
            potentials[pos] *= beta[pos + 1 : pos + 1 + MAX_TOKENS]
            beta[pos] = potentials[pos].sum(axis=0) @ transition_potentials.T
            beta_log_scale[pos] = beta_log_scale[pos + 1] + _rescale(
                beta[pos : pos + MAX_TOKENS]
            )
        log_partition = beta_log_scale[0] + np.log(beta[0, :, :1])
        scale = np.exp(alpha_log_scale[:-1] + beta_log_scale[1:] - log_partition)
        marginals = (
            alpha_next[starts, line_ids, 1:]
            * potentials[starts, offsets, line_ids, 1:]
            * scale[starts, line_ids]
        )
        pair_sums = np.tensordot(
            alpha[:n_tokens] * scale, potentials.sum(axis=1), axes=([0, 1], [0, 1])
        )
        return log_partition.ravel(), marginals, transition_potentials * pair_sums


def _rescale(sums: np.ndarray) -> np.ndarray:
    """Divide each line's ``sums`` in place by their maximum to avoid overflow on long lines; return the log maximum."""
    max_sums = sums.max(axis=0).max(axis=1, keepdims=True)
    sums /= max_sums
    return np.log(max_sums)


def _sum_errors_by_bucket(
    features: np.ndarray, errors: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the feature buckets of candidates with non-negligible error, and the summed error per bucket."""
    has_error = np.abs(errors).max(axis=1, initial=0) > 1e-4
    buckets, bucket_indices = np.unique(features[:, has_error], return_inverse=True)
    sums = np.zeros((len(buckets), errors.shape[1]))
    np.add.at(sums, bucket_indices, errors[has_error])
    return buckets, sums
