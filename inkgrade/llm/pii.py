"""Detect and redact personally identifiable information (PII) with weak supervision.

Exact rules detect email addresses, IP addresses, card numbers and phone numbers. Looser patterns
generate additional candidates, which regex, gazetteer and context labelers vote on. A single
aggregation counts the vote patterns across the corpus. Expectation-maximisation uses these counts
to estimate each labeler's reliability and train a logistic span classifier, which is applied as a
Spark expression. All text processing is row-level Spark SQL, and no text is shuffled unless the
gazetteers are too large to inline in the query plan.

Offsets are zero-based code point positions with exclusive ends. Null or empty text has no spans.
Duplicate rows get identical results, empty input gives empty output, and other columns pass through
unless their name collides with an output column.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from inkgrade.frames import aggregate
from inkgrade.functions.sql import Sql, array, let, literal, literal_array
from inkgrade.llm.expressions import TEXT, named_struct, running, with_struct_fields
from inkgrade.llm.gazetteers import Gazetteers, load_default_gazetteers
from inkgrade.llm.pii_labelers import (
    CANDIDATE_DETECTORS,
    EXACT_DETECTORS,
    PII_KINDS,
    LABELERS,
    SHAPE_FEATURES,
    SpanDetector,
)
from inkgrade.llm.weak_supervision import LabelModel, fit_classifier

_CONTEXT_CHARS = 32
_EMPTY_LOOKUPS: Sql = "CAST(array() AS ARRAY<STRUCT<key: STRING, vote: INT>>)"


def _extract_spans(finder: SpanDetector) -> Sql:
    """Build SQL for a detector's spans in ``body``, as structs that sort by start, then longest first.

    Offsets are cumulative sums of the lengths of the matches and the gaps between them.
    """
    pattern = literal(finder.pattern)
    span = named_struct(
        start="ends[n] - length(value)",
        minus_end="-ends[n]",
        added=str(finder.votes is not None),
        kind=str(PII_KINDS.index(finder.kind)),
        votes=array(finder.votes or ["0"] * len(LABELERS)),
        lookups=f"concat({', '.join([_EMPTY_LOOKUPS, *finder.lookups])})",
        shapes=(
            array(f"int({shape})" for shape in SHAPE_FEATURES)
            if finder.votes
            else "array(0)"
        ),
    )
    left_context = f"lower(right(gaps[n], {_CONTEXT_CHARS}))"
    validated_span = let("before", left_context, f"if({finder.valid}, {span}, NULL)")
    spans = f"filter(transform(found, (value, n) -> {validated_span}), span -> span IS NOT NULL)"
    segment_lengths = "transform(found, (value, n) -> length(gaps[n]) + length(value))"
    end_offsets = let("steps", segment_lengths, running("steps", "{} + {}"))
    spans_with_offsets = let(
        "gaps", f"split(body, {pattern})", let("ends", end_offsets, spans)
    )
    matches = f"if({finder.gate}, regexp_extract_all(body, {pattern}, 0), array())"
    return let("found", matches, f"if(size(found) > 0, {spans_with_offsets}, array())")


def _generate_candidate_spans(
    docs: DataFrame, detectors: tuple[SpanDetector, ...], gazetteers: Gazetteers
) -> tuple[DataFrame, Sql]:
    """Return a DataFrame and an expression over it for the detected spans with all labeler votes."""
    spans = f"concat({', '.join(map(_extract_spans, detectors))})"
    spans = let("body", TEXT, let("has_digit", "body RLIKE '[0-9]'", spans))
    fields = {
        name: f"span.{name}"
        for name in ("start", "minus_end", "added", "kind", "shapes")
    }
    votes = "array(span.votes[0], coalesce(listed, span.votes[1]), span.votes[2])"
    return gazetteers.vote(docs, spans, named_struct(**fields, votes=votes))


@dataclass(frozen=True)
class SpanClassifier:
    """A label model and logistic weights for each of ``PII_KINDS``, plus the gazetteers used."""

    label_models: tuple[LabelModel, ...]
    weights: tuple[np.ndarray, ...]
    gazetteers: Gazetteers

    @classmethod
    def fit(
        cls, docs: DataFrame, gazetteer_entries: DataFrame | None = None
    ) -> SpanClassifier:
        """Fit on the candidate spans in ``text``. A kind with no candidates keeps its priors.

        ``gazetteer_entries`` has ``list_name`` and ``entry`` columns and defaults to the result of
        ``load_default_gazetteers``.
        """
        gazetteers = Gazetteers.of(
            load_default_gazetteers(docs.sparkSession)
            if gazetteer_entries is None
            else gazetteer_entries
        )
        docs, spans = _generate_candidate_spans(docs, CANDIDATE_DETECTORS, gazetteers)
        candidates = docs.selectExpr(f"inline({spans})")
        patterns = sorted(
            aggregate(candidates, "kind", "votes", "shapes", n="count(*)").collect()
        )
        models, weights = [], []
        for kind in range(len(PII_KINDS)):
            kind_patterns = [row for row in patterns if row.kind == kind]
            votes = np.array([row.votes for row in kind_patterns], float).reshape(
                -1, len(LABELERS)
            )
            shapes = np.array([row.shapes for row in kind_patterns], float).reshape(
                -1, len(SHAPE_FEATURES)
            )
            counts = np.array([row.n for row in kind_patterns], float)
            models.append(LabelModel.fit(votes, counts))
            weights.append(fit_classifier(models[-1], votes, shapes, counts))
        return cls(tuple(models), tuple(weights), gazetteers)

    def reliabilities(self) -> dict[str, dict[str, float]]:
        """Return the estimated vote accuracy by PII kind and labeler."""
        by_kind = zip(PII_KINDS, self.label_models)
        return {
            kind: dict(zip(LABELERS, model.reliability.tolist()))
            for kind, model in by_kind
        }

    def probability(self) -> Sql:
        """Build SQL for the probability that the candidate bound to ``span`` is PII."""
        weights = f"{array(map(literal_array, self.weights))}[span.kind]"
        terms = f"zip_with(concat(array(1), span.votes, span.shapes), {weights}, (x, w) -> x * w)"
        return f"1 / (1 + exp(-aggregate({terms}, 0D, (total, term) -> total + term)))"


def find_spans(
    docs: DataFrame, classifier: SpanClassifier, threshold: float = 0.5
) -> DataFrame:
    """Add ``spans``, an array of (kind, start, end, added, probability) ordered by start.

    Exact-rule spans are always kept, even when different kinds overlap. A candidate is ``added`` if
    a labeler votes for it, its probability is above ``threshold``, and no other span contains it.
    Spans with the same start are ordered longest first, with ties going to the exact-rule span.
    """
    probability = f"if(span.added, {classifier.probability()}, 1D)"
    is_supported = (
        f"array_contains(span.votes, 1) AND {probability} > {literal(float(threshold))}"
    )
    docs, candidates = _generate_candidate_spans(
        docs, EXACT_DETECTORS + CANDIDATE_DETECTORS, classifier.gazetteers
    )
    accepted = f"filter({candidates}, span -> NOT span.added OR ({is_supported}))"
    keep_condition = "n = 0 OR NOT span.added OR span.minus_end < minus_reach[n - 1]"
    neg_max_ends = running("accepted.minus_end", "least({}, {})")
    retained = let(
        "minus_reach", neg_max_ends, f"filter(accepted, (span, n) -> {keep_condition})"
    )
    output_span = named_struct(
        kind=f"{literal_array(PII_KINDS)}[span.kind]",
        start="span.start",
        end="-span.minus_end",
        added="span.added",
        probability=probability,
    )
    spans = let(
        "accepted",
        f"sort_array({accepted})",
        f"transform({retained}, span -> {output_span})",
    )
    return with_struct_fields(docs, named_struct(spans=spans)).drop("_listed")


def redact(docs_with_spans: DataFrame) -> DataFrame:
    """Replace the ``spans`` from ``find_spans`` in ``text`` with placeholders such as ``[EMAIL]``.

    Overlapping spans are merged and use the first span's placeholder. Text without spans is unchanged.
    """
    placeholder = "'[' || upper(span.kind) || ']'"
    gap = "array_join(slice(letters, reach[n] + 1, span.start - reach[n]), '')"
    parts = f"transform(spans, (span, n) -> if(span.start < reach[n], '', {gap} || {placeholder}))"
    redacted = f"array_join({parts}, '') || substring(text, element_at(reach, -1) + 1)"
    max_ends = f"concat(array(0), {running('spans.end', 'greatest({}, {})')})"
    redacted = let("letters", "split(text, '')", let("reach", max_ends, redacted))
    return docs_with_spans.withColumn(
        "text", expr(f"if(size(spans) > 0, {redacted}, text)")
    )


def listed(spans: Sql) -> Sql:
    """Format spans as comma-separated ``kind:start:end``, in ``PII_KINDS`` order and then by start."""
    kind_order = f"array_position({literal_array(PII_KINDS)}, span.kind)"
    entry = named_struct(
        order=kind_order, start="span.start", end="span.end", kind="span.kind"
    )
    sorted_entries = f"sort_array(transform({spans}, span -> {entry}))"
    return f"array_join(transform({sorted_entries}, e -> concat_ws(':', e.kind, e.start, e.end)), ',')"
