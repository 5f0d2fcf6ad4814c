"""Personal data, found by weak supervision in built-in expressions only.

Broad patterns propose candidate spans, and regex, gazetteer and context labelers vote on each (see
``pii_labelers``). Expectation-maximisation over the votes of the whole corpus estimates how far
each labeler can be trusted on each kind of data. The resulting soft labels train a logistic
classifier, which decides.

The texts are read once and never shuffled; only the histogram of vote patterns is.
"""

import json
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from keelstream.functions.arrays import let
from keelstream.llm import weak_supervision
from keelstream.llm.joins import quoted
from keelstream.llm.pii_labelers import KINDS, LABELERS, apply_labelers
from keelstream.llm.workspace import Workspace

_CONTEXT_CHARS = 40

# What the classifier sees besides the votes, with the number of values that each can have.
_FEATURE_CARDINALITIES = {"length_class": 4, "lead_class": 3}


def _prefix_sums(values: Column) -> Column:
    """0 and the sum of every prefix. Each pass doubles the stretch that a total covers."""

    def widen(totals: Column, power: Column) -> Column:
        reach = F.call_function("shiftleft", F.lit(1), power)
        return F.transform(
            totals,
            lambda total, at: total + F.coalesce(F.get(totals, at - reach), F.lit(0)),
        )

    powers = F.sequence(F.lit(0), F.log2(F.size(values) + 1).cast("int"))
    return F.aggregate(powers, F.concat(F.array(F.lit(0)), values), widen)


def _candidates_of_kind(number: int, text: Column) -> Column:
    """One kind's matches, or null. Splitting at the same pattern gives their places and context."""
    kind = KINDS[number]

    def describe(value: Column, end: Column, before: Column, after: Column) -> Column:
        passes = kind.check(value) if kind.check else F.lit(True)
        lead = F.when(before.rlike(r"[:=][\s\"']*\z"), 0).when(
            before.rlike(r"(\A|\n)\z"), 1
        )
        return F.struct(
            (end - F.length(value)).alias("start"),
            F.lit(number).alias("kind"),
            end.alias("end"),
            (passes if kind.base else F.lit(None).cast("boolean")).alias("base"),
            apply_labelers(kind, value, before, after).alias("votes"),
            F.least(F.floor(F.length(value) / 8), F.lit(3))
            .cast("int")
            .alias("length_class"),
            lead.otherwise(2).alias("lead_class"),
        )

    def locate(values: Column, gaps: Column) -> Column:
        def with_ends(ends: Column) -> Column:
            def one(value: Column, at: Column) -> Column:
                after = F.substring(gaps[at + 1], 1, 1)
                before = F.right(gaps[at], F.lit(_CONTEXT_CHARS))
                return let(
                    before, lambda near: describe(value, ends[at + 1], near, after)
                )

            return F.transform(values, one)

        steps = F.transform(
            values, lambda value, at: F.length(gaps[at]) + F.length(value)
        )
        return let(let(steps, _prefix_sums), with_ends)

    def if_any(values: Column) -> Column:
        located = let(F.split(text, kind.search), lambda gaps: locate(values, gaps))
        return F.when(F.size(values) > 0, located)

    return let(F.regexp_extract_all(text, F.lit(kind.search), 0), if_any)


def find_candidate_spans(text: Column) -> Column:
    """A text's candidate spans with their votes, in order of start and then of kind."""

    def joined(parts: list[Column]) -> Column:
        return F.flatten(F.array_compact(F.array(*parts)))

    groups = []
    for needs in dict.fromkeys(kind.needs for kind in KINDS):
        numbers = [number for number, kind in enumerate(KINDS) if kind.needs == needs]
        found = joined([_candidates_of_kind(number, text) for number in numbers])
        groups.append(F.when(text.rlike(needs), found) if needs else found)
    return F.sort_array(joined(groups))


def _fit_kind(patterns: list[Row]) -> tuple[np.ndarray, np.ndarray]:
    """The labelers' accuracies and the classifier's weights, from one kind's histogram.

    Each pattern is also shown with one labeler silenced. The classifier thus learns to rely on the
    other votes and on the span's own traits where a labeler has no knowledge.
    """
    cast = np.array([row["votes"] for row in patterns], float).reshape(
        -1, len(LABELERS)
    )
    counts = np.array([row["count"] for row in patterns], float)
    accuracies = weak_supervision.estimate_accuracies(cast, counts)

    traits = [
        np.eye(size)[[row[name] for row in patterns]]
        for name, size in _FEATURE_CARDINALITIES.items()
    ]
    masks = [np.ones(len(LABELERS)), *(1 - np.eye(len(LABELERS)))]
    shares = [1, *[1 / len(LABELERS)] * len(LABELERS)]
    weights = weak_supervision.fit_logistic(
        np.vstack([np.hstack([cast * mask, *traits]) for mask in masks]),
        np.tile(weak_supervision.posterior(cast, accuracies), len(masks)),
        np.concatenate([counts * share for share in shares]),
    )
    return accuracies, weights


@dataclass(frozen=True)
class SpanClassifier:
    """Per kind, the labelers' estimated reliabilities and the weights that they trained."""

    reliabilities: dict[str, dict[str, float]]
    weights: list[list[float]]

    @classmethod
    def fit(cls, spans: DataFrame) -> "SpanClassifier":
        """Learn from all candidates, one per row. No true label is needed."""
        patterns = sorted(
            spans.groupBy("kind", "votes", *_FEATURE_CARDINALITIES).count().collect()
        )
        reliabilities, weights = {}, []
        for number, kind in enumerate(KINDS):
            accuracies, fitted = _fit_kind(
                [row for row in patterns if row["kind"] == number]
            )
            reliabilities[kind.name] = dict(zip(LABELERS, accuracies.tolist()))
            weights.append(fitted.tolist())
        return cls(reliabilities, weights)

    def probability(self, span: Column) -> Column:
        """How likely a candidate is to be personal data."""
        weights = F.from_json(F.lit(json.dumps(self.weights)), "array<array<double>>")[
            span["kind"]
        ]
        log_odds = sum(span["votes"][at] * weights[at] for at in range(len(LABELERS)))
        first = len(LABELERS)
        for name, size in _FEATURE_CARDINALITIES.items():
            log_odds += weights[span[name] + first]
            first += size
        return 1 / (1 + F.exp(-log_odds))

    def accepted(self, spans: Column, threshold: float = 0.6) -> Column:
        """Of a text's candidates, the spans: structs of kind, start, end, base and probability.

        Base spans always stay, and base matches that failed their check always go. Any other
        candidate needs a labeler's vote and the classifier's, and must not lie inside a base span.
        """

        def stays(span: Column, at: Column) -> Column:
            # A base span that holds this one is among the few candidates just before it.
            nearby = F.slice(
                spans, F.greatest(at + 1 - len(KINDS), F.lit(1)), len(KINDS)
            )
            covered = F.exists(
                nearby, lambda other: _is_base(other) & _contains_span(other, span)
            )
            believed = F.array_contains(span["votes"], 1) & (
                self.probability(span) >= threshold
            )
            return F.coalesce(span["base"], believed & ~covered)

        def result(span: Column) -> Column:
            return F.struct(
                F.lit([kind.name for kind in KINDS])[span["kind"]].alias("kind"),
                span["start"].alias("start"),
                span["end"].alias("end"),
                _is_base(span).alias("base"),
                self.probability(span).alias("probability"),
            )

        return F.transform(F.filter(spans, stays), result)


def _is_base(span: Column) -> Column:
    return span["base"].eqNullSafe(True)


def _contains_span(outer: Column, inner: Column) -> Column:
    return (outer["start"] <= inner["start"]) & (inner["end"] <= outer["end"])


def find_personal_data(
    docs: DataFrame,
    threshold: float = 0.6,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """One row per document: doc_id and ``spans``, in order of start and then of ``KINDS``.

    Places count code points, and ends are exclusive. A null or empty text has no spans, and a long
    one is searched whole. Null ids and repeated rows keep their own rows. Other columns are
    ignored, and an empty table gives an empty result.
    """
    found = docs.select(
        quoted(id_column).alias("doc_id"),
        find_candidate_spans(quoted(text_column).cast("string")).alias("candidates"),
    )
    found = Workspace(docs.sparkSession, "personal-data").save("candidates", found)
    classifier = SpanClassifier.fit(found.select(F.inline("candidates")))
    spans = classifier.accepted(F.col("candidates"), threshold)
    return found.select("doc_id", spans.alias("spans"))
