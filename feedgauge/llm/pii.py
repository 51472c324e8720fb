"""Detect personal data (PII) without manual labels, using weak supervision (Ratner et al., 2016).

Strict patterns detect email addresses, IP addresses, card numbers and international phone numbers directly. Looser
patterns generate candidate spans, on which pattern, gazetteer and context labelers vote. Expectation-maximization
estimates each labeler's accuracy from the votes across the corpus, and the resulting probabilistic labels train one
logistic classifier per span kind, which makes the final decision.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    concat,
    inline,
    lit,
    transform,
    when,
    zip_with,
)

from feedgauge.llm.batches import apply_text_udf
from feedgauge.llm.logistic import fit_logistic, sigmoid
from feedgauge.llm.pii_rules import (
    BASE_FINDERS,
    CANDIDATE_FINDERS,
    KINDS,
    LABELERS,
    Span,
    traits,
)
from feedgauge.scratch import materialize

_CANDIDATE_SPANS_SCHEMA = "spans array<struct<kind string, start long, end long, base boolean, votes array<int>, traits array<int>>>"
_CONTEXT_CHARS = 40
_PRIOR_ACCURACY, _PRIOR_VOTES = 0.85, 20
_NO_VOTE_PROBABILITY = 0.1
_EM_TOLERANCE = 1e-6
_RIDGE = 0.01


@dataclass(frozen=True)
class SpanClassifier:
    """Estimated labeler accuracies and, per span kind, an intercept and a weight for each vote and trait."""

    accuracies: dict[str, float]
    coefficients: dict[str, list[float]]

    def accepts(self, span: Column) -> Column:
        """Return whether a span is PII. Base spans are always accepted; candidates of an unseen kind are rejected."""
        features = concat(array(lit(1)), span["votes"], span["traits"])
        is_pii = when(span["base"], True)
        for kind, weights in self.coefficients.items():
            terms = zip_with(
                features, lit(weights), lambda feature, weight: feature * weight
            )
            is_pii = is_pii.when(
                span["kind"] == kind,
                aggregate(terms, lit(0.0), lambda acc, x: acc + x) > 0,
            )
        return is_pii.otherwise(False)


def find_personal_data(docs: DataFrame) -> DataFrame:
    """Return ``doc_id`` and the PII ``spans`` in each row's full text, sorted by kind (in ``KINDS`` order) and start.

    Each span has a ``kind``, a ``start`` and an exclusive ``end`` in code points, and a ``base`` flag that is set if a
    strict pattern matched it. Spans of the same kind never overlap, and candidate spans never overlap a base span. Null
    and empty texts have no spans. Every input row is returned, including those with a null or duplicate id.
    """
    candidates = materialize(propose_spans(docs), "proposed-spans")
    accepted = F.filter("spans", fit_span_classifier(candidates).accepts)
    return candidates.withColumn(
        "spans", transform(accepted, lambda span: span.dropFields("votes", "traits"))
    )


def propose_spans(docs: DataFrame) -> DataFrame:
    """Return ``doc_id`` and all ``spans`` matched by a pattern, each with its labeler ``votes`` and ``traits``."""
    return docs.select(
        "doc_id",
        apply_text_udf(_propose, _CANDIDATE_SPANS_SCHEMA)["spans"].alias("spans"),
    )


def fit_span_classifier(candidates: DataFrame) -> SpanClassifier:
    """Fit the classifier on all proposed spans. Only counts per feature combination are collected to the driver."""
    group_cols = ["kind", "base", "votes", "traits"]
    groups = sorted(
        candidates.select(inline("spans")).groupBy(group_cols).count().collect()
    )
    kinds, is_base, votes, span_traits, counts = (
        np.array([row[name] for row in groups]) for name in (*group_cols, "count")
    )
    accuracies, probabilities = estimate_labeler_accuracies(
        votes.reshape(-1, len(LABELERS)), counts, is_base
    )
    coefficients = {}
    for kind in sorted({row.kind for row in groups if not row.base}):
        mask = (kinds == kind) & ~is_base
        features = np.column_stack([np.ones(len(groups)), votes, span_traits])[mask]
        coefficients[kind] = fit_logistic(
            features, probabilities[mask], counts[mask], _RIDGE
        ).tolist()
    return SpanClassifier(
        {labeler.__name__: float(x) for labeler, x in zip(LABELERS, accuracies)},
        coefficients,
    )


def estimate_labeler_accuracies(
    votes: np.ndarray, counts: np.ndarray, is_known_pii: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Estimate each labeler's accuracy (excluding abstentions) and the PII probability of each row of votes.

    Assumes that labelers make independent errors and are no worse than random. ``is_known_pii`` marks known positives.
    """
    accuracies = np.full(votes.shape[1], _PRIOR_ACCURACY)
    while True:
        probabilities = np.where(
            is_known_pii, 1.0, sigmoid(votes @ np.log(accuracies / (1 - accuracies)))
        )
        correct_votes = (counts * probabilities) @ (votes > 0) + (
            counts * (1 - probabilities)
        ) @ (votes < 0)
        updated = (
            (correct_votes + _PRIOR_VOTES * _PRIOR_ACCURACY)
            / (counts @ (votes != 0) + _PRIOR_VOTES)
        ).clip(0.5)
        if np.abs(updated - accuracies).max() < _EM_TOLERANCE:
            return updated, np.where(
                votes.any(axis=1) | (probabilities == 1),
                probabilities,
                _NO_VOTE_PROBABILITY,
            )
        accuracies = updated


def _propose(texts: pa.Array) -> dict[str, list]:
    hints = sorted({finder.hint for finder in BASE_FINDERS + CANDIDATE_FINDERS})
    hint_flags = zip(
        *(pc.match_substring_regex(texts, hint).to_pylist() for hint in hints)
    )
    hints_per_text = (
        {hint for hint, found in zip(hints, row) if found} for row in hint_flags
    )
    return {
        "spans": [
            _find_spans(text.as_py(), text_hints) if text_hints else []
            for text, text_hints in zip(texts, hints_per_text)
        ]
    }


def _find_spans(text: str, hints: set[str]) -> list[tuple]:
    spans, base_mask = [], np.zeros(len(text), bool)
    for is_base, finders in ((True, BASE_FINDERS), (False, CANDIDATE_FINDERS)):
        active_finders = (finder for finder in finders if finder.hint in hints)
        for finder, match in (
            (finder, match)
            for finder in active_finders
            for match in finder.pattern.finditer(text)
        ):
            start, end = match.span()
            if finder.valid(match[0]) and (is_base or not base_mask[start:end].any()):
                base_mask[start:end] = is_base
                span = Span(
                    finder.kind, match[0], text[max(start - _CONTEXT_CHARS, 0) : start]
                )
                spans.append(
                    (
                        finder.kind,
                        start,
                        end,
                        is_base,
                        [labeler(span) for labeler in LABELERS],
                        traits(span),
                    )
                )
    return sorted(spans, key=lambda span: (KINDS.index(span[0]), span[1]))
