"""Filter documents by quality using two fixed rules followed by a decision list learned from labelled documents."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flightmart.llm.decision_lists import first_match, learn_rules
from flightmart.llm.staging import bounded_sample, lookup
from flightmart.llm.text_statistics import RATIOS, text_statistics

BASE_RULES = ("n_words < 50", "100 * n_repeat_words > 50 * n_words")
FEATURES = (*RATIOS, "n_words")


def learn_quality_rules(
    docs: DataFrame, labels: DataFrame, max_labelled: int = 50_000
) -> list[str]:
    """Learn SQL predicates over ``text_statistics`` that reject low-quality documents missed by ``BASE_RULES``.

    ``labels`` provides a ``quality`` of 0 or 1 for a subset of ``doc_id`` values. Rules are fitted on a uniform sample
    of at most ``max_labelled`` of them. Null labels are ignored, and conflicting labels resolve to the lower value.
    Returns no rules unless both classes are present.
    """
    doc_labels = (
        labels.filter("quality IS NOT NULL")
        .groupBy("doc_id")
        .agg((F.min("quality") == 0).alias("is_poor"))
    )
    sampled_labels = lookup(bounded_sample(doc_labels, "doc_id", max_labelled))
    examples = (
        text_statistics(docs.select("doc_id", "text").join(sampled_labels, "doc_id"))
        .filter(first_match(BASE_RULES).isNull())
        .groupBy(F.xxhash64("row.doc_id").alias("order"))
        .agg(F.min(F.struct("row.is_poor", *FEATURES)).alias("example"))
        .select("order", "example.*")
        .toArrow()
        .sort_by("order")
    )
    return learn_rules(
        {name: examples[name].to_numpy() for name in FEATURES},
        examples["is_poor"].to_numpy(),
    )


def evaluate_quality(docs: DataFrame, rules: Sequence[str]) -> DataFrame:
    """Return each row's ``text_statistics`` with ``base_failed``, ``kept`` and the first ``rule`` that rejects it.

    Each row is evaluated on its own text, without a shuffle. Null or empty text fails the first base rule. A value
    exactly at a base rule's threshold passes. Duplicate rows get the same result. Empty input returns no rows.
    """
    failed_rule = first_match([*BASE_RULES, *rules])
    return text_statistics(docs).withColumns(
        {
            "base_failed": first_match(BASE_RULES).isNotNull(),
            "kept": failed_rule.isNull(),
            "rule": failed_rule,
        }
    )


def drop_low_quality_documents(docs: DataFrame, rules: Sequence[str]) -> DataFrame:
    """Return the rows kept by ``evaluate_quality``, with all columns."""
    return evaluate_quality(docs, rules).filter("kept").select("row.*")
