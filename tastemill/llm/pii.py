"""PII detection using weak supervision (Ratner et al. 2016), in pure Spark SQL.

Regular expressions extract candidates, and the labeling functions in `pii_labelers` vote on them. Spark counts each
combination of votes and features across the corpus. From that table, whose size is independent of the corpus,
expectation-maximisation estimates each labeler's accuracy, and a logistic classifier is trained on the resulting
probabilistic labels. The classifier is then applied on the cluster as a column expression.
"""

from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tastemill.llm import pii_labelers
from tastemill.llm.fitting import fit_logistic, sigmoid
from tastemill.llm.pii_labelers import PII_KINDS
from tastemill.sources.scratch import materialize

CONTEXT_CHARACTERS = 32
# Prior on each labeler's accuracy, and its strength as a pseudo-count of votes.
PRIOR_ACCURACY = 0.85
PRIOR_VOTES = 20
# Clip accuracies so that no labeler is treated as worse than chance or as perfect.
ACCURACY_RANGE = (0.5, 0.99)
EM_STEPS = 200


@dataclass(frozen=True)
class SpanModel:
    """Estimated labeler accuracies and classifier coefficients (votes first, then features)."""

    accuracies: np.ndarray
    coefficients: np.ndarray

    def probability(self) -> Column:
        """Return a column with the probability that a candidate is PII."""
        terms = (
            f"{weight:.6f}D * signals[{i}]"
            for i, weight in enumerate(self.coefficients)
        )
        return F.expr(f"1 / (1 + exp(-({' + '.join(terms)})))")


def find_personal_data(docs: DataFrame, threshold: float = 0.6) -> DataFrame:
    """Return ``doc_id`` and the detected PII ``spans`` for each row of ``docs(doc_id, text)``.

    Each span has ``kind``, ``start`` and ``end`` (code point offsets, end exclusive), ``probability`` and ``certain``.
    Spans are sorted by kind in `PII_KINDS` order, then by start. Well-formed emails, IPv4 addresses, card numbers and
    international phone numbers are marked certain; malformed ones are never reported. A local phone number, social
    security number, street address, secret or name is reported if it overlaps no certain span, gets at least one
    positive vote and has a probability of at least ``threshold``. Within a kind, candidates are the leftmost
    non-overlapping matches.

    Null or empty texts have no spans, and long texts are not truncated. IDs may be null or duplicated, as each row is
    searched independently. Other columns are ignored, and empty input returns no rows.
    """
    doc_matches = materialize(_extract_candidates(docs))
    candidates = materialize(_label_candidates(_compute_span_offsets(doc_matches)))
    scored = candidates.withColumn(
        "probability", fit_span_model(candidates).probability()
    )
    accepted = scored.filter(
        F.col("certain") | (F.col("supported") & (F.col("probability") >= threshold))
    )
    sorted_spans = "sort_array(collect_list(struct(number, struct(kind, start, end, probability, certain) AS span))).span"
    spans = accepted.groupBy("row").agg(F.expr(f"{sorted_spans} AS spans"))
    return doc_matches.join(spans, "row", "left").selectExpr(
        "doc_id", "coalesce(spans, array()) AS spans"
    )


def fit_span_model(candidates: DataFrame) -> SpanModel:
    """Fit the label model and the classifier on the ``signals`` (votes, then features) of all candidates.

    Collects at most one row per combination of signals: 3^2 * 2^5 votes, times 9 kinds, times 2^4 other features.
    """
    n_labelers = len(pii_labelers.labeler_votes())
    n_features = len(pii_labelers.candidate_features())
    histogram = sorted(
        [*row["signals"], row["count"]]
        for row in candidates.groupBy("signals").count().collect()
    )
    histogram = np.array(histogram, float).reshape(-1, n_labelers + n_features + 1)
    histogram = histogram[histogram[:, :n_labelers].any(axis=1)]
    signals = histogram[:, :-1]
    counts = histogram[:, -1]
    accuracies, pii_probs = estimate_accuracies(signals[:, :n_labelers], counts)
    # Log-scale the counts so that frequent non-PII matches, such as capitalised words, don't outweigh rare combinations.
    return SpanModel(
        accuracies,
        fit_logistic(signals, pii_probs, ridge=0.01, weights=1 + np.log(counts)),
    )


def estimate_accuracies(
    votes: np.ndarray, counts: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Estimate labeler accuracies and the PII probability of each row of votes by EM, without ground-truth labels."""
    accuracies = np.full(votes.shape[1], PRIOR_ACCURACY)
    for _ in range(EM_STEPS):
        pii_probs = sigmoid(votes @ np.log(accuracies / (1 - accuracies)))
        expected_correct = (counts * pii_probs) @ (votes > 0) + (
            counts * (1 - pii_probs)
        ) @ (votes < 0)
        accuracies = (expected_correct + PRIOR_ACCURACY * PRIOR_VOTES) / (
            counts @ (votes != 0) + PRIOR_VOTES
        )
        accuracies = np.clip(accuracies, *ACCURACY_RANGE)
    return accuracies, pii_probs


def _extract_candidates(docs: DataFrame) -> DataFrame:
    """Extract regex ``matches``, each with its preceding gap, and assign a unique ``row`` ID.

    This is the only pass over the texts.
    """
    text = F.col("text")
    flagged = docs.select(
        "doc_id",
        text,
        *(
            flag.alias(name)
            for name, flag in pii_labelers.build_prefilters(text).items()
        ),
    )
    extracted = flagged.withColumns(
        {
            kind.name: F.when(
                F.col(kind.needed), F.regexp_extract_all(text, F.lit(kind.pattern), 0)
            )
            for kind in PII_KINDS
        }
    )

    def with_gaps(kind_index: int, kind: pii_labelers.PiiKind) -> Column:
        def build_match(value: Column, gap: Column) -> Column:
            before = F.right(gap, F.lit(CONTEXT_CHARACTERS)).alias("before")
            return F.struct(
                F.lit(kind_index).alias("number"),
                value.alias("value"),
                F.length(gap).alias("gap"),
                before,
            )

        count = F.array_size(kind.name)
        gaps = F.slice(F.split(text, kind.pattern), 1, count)
        return F.when(count > 0, F.zip_with(kind.name, gaps, build_match)).otherwise(
            F.array()
        )

    matches = F.concat(
        *(with_gaps(kind_index, kind) for kind_index, kind in enumerate(PII_KINDS))
    )
    return extracted.select("doc_id", matches.alias("matches")).withColumn(
        "row", F.monotonically_increasing_id()
    )


def _compute_span_offsets(doc_matches: DataFrame) -> DataFrame:
    """Explode to one row per candidate, computing offsets as a running sum of gap and match lengths per kind."""
    exploded = doc_matches.selectExpr(
        "row", "posexplode(matches) AS (turn, match)"
    ).select("row", "turn", "match.*")
    end = "int(sum(gap + length(value)) OVER (PARTITION BY row, number ORDER BY turn))"
    spans = exploded.repartition("row").withColumn("end", F.expr(end))
    return spans.withColumns(
        {
            "start": F.col("end") - F.length("value"),
            "kind": F.lit([kind.name for kind in PII_KINDS])[F.col("number")],
            "digits": F.regexp_replace("value", "[^0-9]+", ""),
        }
    )


def _label_candidates(spans: DataFrame) -> DataFrame:
    """Drop candidates of non-certain kinds that overlap a ``certain`` span, and add ``signals`` to the rest."""
    is_certain_kind = F.col("kind").isin(
        [kind.name for kind in PII_KINDS if kind.certain]
    )
    validated = spans.withColumn("well_formed", pii_labelers.is_well_formed())
    validated = validated.withColumn("certain", is_certain_kind & F.col("well_formed"))
    overlaps_prev = (
        "max(if(certain, end, NULL)) OVER (PARTITION BY row ORDER BY start) > start"
    )
    overlaps_next = "min(if(certain, start, NULL)) OVER (PARTITION BY row ORDER BY start DESC) < end"
    filtered = validated.withColumn(
        "free", F.expr(f"({overlaps_prev} OR {overlaps_next}) IS NOT TRUE")
    ).filter(is_certain_kind | F.col("free"))
    with_votes = filtered.withColumn(
        "votes", F.array(*pii_labelers.labeler_votes().values())
    )
    return with_votes.select(
        *"row number kind start end certain".split(),
        (~is_certain_kind & F.array_contains("votes", 1)).alias("supported"),
        F.concat("votes", F.array(*pii_labelers.candidate_features().values())).alias(
            "signals"
        ),
    )
