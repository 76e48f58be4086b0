"""Semi-Markov conditional random field (Sarawagi and Cohen, 2004) that segments lines into entities and other tokens.

Label 0 marks a non-entity token and scores 0. An entity's score is the sum of its segment's feature weights for its
label, plus a transition weight if it directly follows another entity.
"""

from bisect import bisect_left
from collections.abc import Sequence
from dataclasses import dataclass
from operator import attrgetter, itemgetter
from typing import NamedTuple

import numpy as np

from boothplan.llm.pii_patterns import KINDS, Span
from boothplan.llm.pii_segments import FEATURE_BITS, MAX_TOKENS, CandidateSegments

Example = tuple[str, Sequence[Span]]

_NUM_LABELS = len(KINDS) + 1
_IMPOSSIBLE_SCORE = -1e9
_LINES_PER_STEP = 64


class _Path(NamedTuple):
    """Viterbi state: the best segmentation whose last entity is ``span``, ending at token ``stop`` (exclusive)."""

    score: float
    stop: int
    label: int
    span: Span | None
    earlier: "_Path | None"


def _log_sum_exp(values: np.ndarray, axis: int) -> np.ndarray:
    max_values = values.max(axis=axis, keepdims=True)
    return np.log(
        np.exp(np.maximum(values - max_values, -50)).sum(axis=axis)
    ) + max_values.squeeze(axis)


def _gold_counts(
    segments: CandidateSegments, examples: Sequence[Example]
) -> tuple[np.ndarray, np.ndarray]:
    """Return each candidate's gold label as a one-hot row, and the gold label transition counts."""
    gold_kinds = {
        (line, *span[1:]): span.kind
        for line, (_, spans) in enumerate(examples)
        for span in spans
    }
    labels = np.zeros((len(segments.firsts), _NUM_LABELS))
    transition_counts = np.zeros((_NUM_LABELS, _NUM_LABELS))
    label_by_end = {}
    for index, key in enumerate(
        zip(segments.lines.tolist(), segments.starts.tolist(), segments.ends.tolist())
    ):
        if key in gold_kinds:
            label = KINDS.index(gold_kinds[key]) + 1
            first_token = segments.firsts[index]
            labels[index, label] = 1
            transition_counts[label_by_end.get((key[0], first_token), 0), label] += 1
            label_by_end[key[0], first_token + segments.sizes[index]] = label
    return labels, transition_counts


@dataclass(frozen=True)
class SemiCrf:
    """Model with parameters ``weights[feature, label]`` and ``transitions[previous, next]``, both 0 for label 0."""

    weights: np.ndarray
    transitions: np.ndarray

    def scores(self, segments: CandidateSegments) -> np.ndarray:
        """Return the score of every candidate segment for every label."""
        return sum(self.weights[feature] for feature in segments.features.T)

    def expectations(
        self, segments: CandidateSegments
    ) -> tuple[np.ndarray, np.ndarray]:
        """Run forward-backward to compute each candidate's label marginals and the expected transition counts."""
        lengths = np.diff(segments.line_bounds)
        max_length = lengths.max(initial=0)
        lines = np.arange(len(lengths))
        first_tokens = segments.firsts - segments.line_bounds[segments.lines]
        scores = self.scores(segments)
        scores[:, 0] = _IMPOSSIBLE_SCORE
        lattice = np.full(
            (max_length, MAX_TOKENS, _NUM_LABELS, len(lines)), _IMPOSSIBLE_SCORE
        )
        lattice[first_tokens, segments.sizes - 1, :, segments.lines] = scores
        lattice[:, 0, 0] = np.where(
            np.arange(max_length)[:, None] < lengths, 0, _IMPOSSIBLE_SCORE
        )

        # Forward (alpha) and backward (beta) log scores at segment ends and starts, by token boundary, label and line.
        alpha_end, alpha_start, beta_end, beta_start = np.full(
            (4, max_length + MAX_TOKENS, _NUM_LABELS, len(lines)), _IMPOSSIBLE_SCORE
        )
        transitions = self.transitions[:, :, None]
        alpha_end[0, 0] = 0
        for token in range(max_length):
            alpha_start[token] = _log_sum_exp(
                alpha_end[token, :, None] + transitions, axis=0
            )
            offsets = np.arange(min(token + 1, MAX_TOKENS))
            alpha_end[token + 1] = _log_sum_exp(
                alpha_start[token - offsets] + lattice[token - offsets, offsets], axis=0
            )
        beta_end[lengths, :, lines] = 0
        for token in reversed(range(max_length)):
            beta_start[token] = _log_sum_exp(
                lattice[token] + beta_end[token + 1 : token + 1 + MAX_TOKENS], axis=0
            )
            beta_end[token] = np.where(
                token == lengths,
                0,
                _log_sum_exp(transitions + beta_start[token], axis=1),
            )

        log_partition = beta_end[0, 0]
        outside_scores = (
            alpha_start[first_tokens, :, segments.lines]
            + beta_end[first_tokens + segments.sizes, :, segments.lines]
        )
        transition_log_probs = (
            alpha_end[:max_length, :, None]
            + transitions
            + beta_start[:max_length, None]
            - log_partition
        )
        marginals = np.exp(
            outside_scores + scores - log_partition[segments.lines, None]
        )
        return marginals, np.exp(np.maximum(transition_log_probs, -50)).sum(axis=(0, 3))

    @classmethod
    def fit(
        cls, examples: Sequence[Example], epochs: int = 3, learning_rate: float = 1.0
    ) -> "SemiCrf":
        """Maximise the likelihood of annotated lines with AdaGrad. Spans that are not candidates cannot be learnt."""
        model = cls(
            np.zeros((1 << FEATURE_BITS, _NUM_LABELS)),
            np.zeros((_NUM_LABELS, _NUM_LABELS)),
        )
        weight_sq_grads = np.full_like(model.weights, 0.1)
        transition_sq_grads = np.ones_like(model.transitions)
        batches = [
            examples[start : start + _LINES_PER_STEP]
            for start in range(0, len(examples), _LINES_PER_STEP)
        ]
        candidates = [
            CandidateSegments([line for line, _ in batch], gated=False)
            for batch in batches
        ]
        steps = [
            (segments, *_gold_counts(segments, batch))
            for segments, batch in zip(candidates, batches)
        ]
        for segments, gold_labels, gold_transitions in steps * epochs:
            expected_labels, expected_transitions = model.expectations(segments)
            active_features, inverse = np.unique(segments.features, return_inverse=True)
            errors = np.repeat(
                (gold_labels - expected_labels).T, segments.features.shape[1], axis=1
            )
            gradient = np.column_stack(
                [
                    np.bincount(inverse.ravel(), error, len(active_features))
                    for error in errors
                ]
            )
            weight_sq_grads[active_features] += gradient**2
            model.weights[active_features] += (
                learning_rate * gradient / np.sqrt(weight_sq_grads[active_features])
            )
            transition_sq_grads += (gold_transitions - expected_transitions) ** 2
            model.transitions[1:, 1:] += (
                learning_rate
                * (gold_transitions - expected_transitions)
                / np.sqrt(transition_sq_grads)
            )[1:, 1:]
        return model

    def decode(self, lines: Sequence[str], gated: bool = True) -> list[list[Span]]:
        """Return the entities in each line's highest-scoring segmentation. Ties go to the first one found.

        A candidate whose score is not positive even with the best transitions on both sides cannot improve a
        segmentation, so it is pruned and Viterbi only visits the few that remain.
        """
        segments = CandidateSegments(lines, gated)
        scores = self.scores(segments)
        is_viable = (
            scores[:, 1:]
            + self.transitions.max(axis=0)[1:]
            + self.transitions.max(axis=1)[1:]
            > 0
        )
        candidates_by_line = [[] for _ in lines]
        for index, kind in np.argwhere(is_viable).tolist():
            candidates_by_line[segments.lines[index]].append((index, kind + 1))
        return [
            self._best_path(segments, scores, candidates)
            for candidates in candidates_by_line
        ]

    def _best_path(
        self,
        segments: CandidateSegments,
        scores: np.ndarray,
        candidates: list[tuple[int, int]],
    ) -> list[Span]:
        """Run Viterbi over one line's labelled candidates, which must be sorted by end position."""
        start = _Path(0.0, -1, 0, None, None)
        paths, best_so_far = [start], [start]
        for index, label in candidates:
            first_token = segments.firsts[index]
            adjacent_start, adjacent_end = (
                bisect_left(paths, stop, key=attrgetter("stop"))
                for stop in (first_token, first_token + 1)
            )
            predecessors = [
                (best_so_far[adjacent_start - 1].score, best_so_far[adjacent_start - 1])
            ]
            predecessors += (
                (path.score + self.transitions[path.label, label], path)
                for path in paths[adjacent_start:adjacent_end]
            )
            score, previous = max(predecessors, key=itemgetter(0))
            span = Span(
                KINDS[label - 1], int(segments.starts[index]), int(segments.ends[index])
            )
            paths.append(
                _Path(
                    score + scores[index, label],
                    first_token + segments.sizes[index],
                    label,
                    span,
                    previous,
                )
            )
            best_so_far.append(max(best_so_far[-1], paths[-1], key=attrgetter("score")))
        spans, path = [], best_so_far[-1]
        while path.span:
            spans.append(path.span)
            path = path.earlier
        return spans[::-1]
