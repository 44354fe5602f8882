"""Mix sources to target weights using Pareto order sampling.

See Rosén, "On sampling with probability proportional to size" (1997). All sizes are word counts.

1. Allocate the budget to sources by weight. Cap each at ``max_epochs`` times its size and redistribute the excess.
2. Repeat every document once per full epoch that fits in its source's target.
3. For the remaining target, give each document an inclusion probability proportional to its ``priority``. Documents
   whose probability reaches 1 always get one more copy.
4. Rank the rest by random odds divided by inclusion odds. The sample is the prefix of that ranking closest to the
   remaining word count, so each source is within half a document of its target.
"""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from flightmart.llm.staging import lookup, staging
from flightmart.llm.words import WORD_PATTERN
from flightmart.operators.joins import broadcast_if_small, null_safe_join
from flightmart.operators.numbering import add_row_numbers_by_order
from flightmart.workspace import checkpoint

_PRIORITY_BUCKETS_PER_DOUBLING = 16


def favour_longer(size: Column) -> Column:
    """Return a priority that mildly favours full documents over fragments: 2,500 words score twice as high as 50."""
    return F.log2(size + 1)


@dataclass(frozen=True)
class MixConfig:
    """Source weights and sampling settings for a data mix.

    ``weights`` is either a mapping from source to weight, where unlisted sources get 0, or a list assigned
    round-robin to the sources in code point order, nulls last. ``budget`` is the output size as a multiple of the
    input size. ``priority`` builds a positive expression from a document's size and any of its columns. It is
    quantised to steps of 4%, and any value that is not a positive number defaults to 1.
    """

    weights: Mapping[str | None, float] | Sequence[float]
    budget: float = 1.0
    max_epochs: int = 3
    priority: Callable[[Column], Column] = favour_longer
    seed: int = 0


def plan_mix(docs: DataFrame, config: MixConfig) -> DataFrame:
    """Compute how many copies of each document go into the mix.

    Each row has ``doc_id``, ``size``, its source's ``source_size`` and ``target``, ``taken``, ``copies`` and ``source``.

    The random draw depends only on the seed and ``doc_id``, so it is deterministic and duplicate rows are sampled
    together. Null is treated as a separate source. Documents with no words get no copies, and long documents are
    never truncated. Other columns are ignored. Empty input returns no rows.
    """
    with staging(docs.sparkSession) as stage:
        sized_docs = stage(_add_size_and_priority(docs, config).drop("row"))
        plan = _with_copies(
            sized_docs, _compute_source_quotas(sized_docs, config)
        ).withColumn("taken", F.col("size") * F.col("copies"))
        return checkpoint(
            plan.select(
                "doc_id", "size", "source_size", "target", "taken", "copies", "source"
            )
        )


def mix_documents(docs: DataFrame, config: MixConfig) -> DataFrame:
    """Repeat each row of ``docs`` by its ``plan_mix`` copy count, keeping all columns. Text is never shuffled."""
    with staging(docs.sparkSession) as stage:
        quotas = _compute_source_quotas(
            stage(_add_size_and_priority(docs, config).drop("row")), config
        )
    docs_with_copies = _with_copies(_add_size_and_priority(docs, config), quotas)
    return docs_with_copies.select(
        "row", F.explode(F.array_repeat(F.lit(0), "copies"))
    ).select("row.*")


def _add_size_and_priority(docs: DataFrame, config: MixConfig) -> DataFrame:
    size = F.coalesce(F.regexp_count("text", F.lit(WORD_PATTERN)), F.lit(0)).cast(
        "bigint"
    )
    uniform = (
        F.shiftrightunsigned(F.xxhash64("doc_id", F.lit(config.seed)), 12) + 0.5
    ) / 2**52
    sized_docs = docs.select(
        F.struct("*").alias("row"),
        "doc_id",
        "source",
        size.alias("size"),
        config.priority(size).cast("double").alias("priority"),
        _log_odds(uniform).alias("random_log_odds"),
    )
    log_priority = (
        F.round(F.log2("priority") * _PRIORITY_BUCKETS_PER_DOUBLING)
        / _PRIORITY_BUCKETS_PER_DOUBLING
    )
    return sized_docs.withColumn(
        "priority",
        F.when(F.abs(log_priority) < float("inf"), F.pow(2.0, log_priority)).otherwise(
            1.0
        ),
    )


def _log_odds(probability: Column) -> Column:
    return F.log(probability) - F.log1p(-probability)


def _compute_source_quotas(sized_docs: DataFrame, config: MixConfig) -> DataFrame:
    """Return one row per source with the sampling parameters needed to compute its documents' copy counts."""
    priority_buckets = checkpoint(
        sized_docs.groupBy("source", "priority").agg(
            F.sum("size").alias("words"), F.count("*").alias("n")
        )
    )
    sources = priority_buckets.groupBy("source").agg(
        F.sum("words").alias("source_size"), F.sum("n").alias("n_docs")
    )
    targets = _with_targets(_with_weights(sources, config.weights), config)
    scales = checkpoint(_with_sampling_scale(targets, priority_buckets))
    cutoffs = _compute_sample_cutoffs(
        _add_sampling_rank(sized_docs, broadcast_if_small(scales)).filter(
            "chance > 0 AND chance < 1 AND size > 0"
        )
    )
    return lookup(null_safe_join(scales, cutoffs, ["source"], "left"))


def _with_weights(
    sources: DataFrame, weights: Mapping[str | None, float] | Sequence[float]
) -> DataFrame:
    values = [
        float(weight)
        for weight in (weights.values() if isinstance(weights, Mapping) else weights)
    ]
    if not values or min(values) < 0:
        raise ValueError("a mix needs weights, and none may be negative")
    if isinstance(weights, Mapping):
        source_weights = sources.sparkSession.createDataFrame(
            list(zip(weights, values)), "source string, weight double"
        )
        return checkpoint(
            null_safe_join(sources, source_weights, ["source"], "left").fillna(
                {"weight": 0.0}
            )
        )
    numbered_sources = add_row_numbers_by_order(
        sources, [F.asc_nulls_last("source")], "number"
    )
    return numbered_sources.withColumn(
        "weight", F.lit(values)[((F.col("number") - 1) % len(values)).cast("int")]
    )


def _with_targets(sources: DataFrame, config: MixConfig) -> DataFrame:
    """Allocate targets by water-filling: raise the words per unit weight until uncapped sources absorb the excess."""
    max_words = F.col("source_size") * float(config.max_epochs)
    words_per_weight = 0.0
    while True:
        is_capped = F.col("weight") * words_per_weight > max_words
        remaining_budget = F.sum("source_size") * config.budget - F.sum(
            F.when(is_capped, max_words).otherwise(0)
        )
        (next_words_per_weight,) = sources.agg(
            F.try_divide(remaining_budget, F.sum(F.when(~is_capped, F.col("weight"))))
        ).first()
        if next_words_per_weight is None or next_words_per_weight <= words_per_weight:
            break
        words_per_weight = next_words_per_weight
    target = F.least(F.col("weight") * words_per_weight, max_words)
    epochs = F.coalesce(F.floor(F.try_divide(target, "source_size")), F.lit(0))
    return sources.select(
        "source",
        "source_size",
        "n_docs",
        target.alias("target"),
        epochs.alias("epochs"),
    )


def _with_sampling_scale(targets: DataFrame, priority_buckets: DataFrame) -> DataFrame:
    """Add the scale factor ``level`` at which the probabilities ``min(1, level * priority)`` meet the remaining target.

    Assuming the wrong buckets have probability 1 can only underestimate the scale, so the largest estimate is correct.
    """
    priority_window = Window.partitionBy("source").orderBy("priority")
    guaranteed_words = F.col("source_size") - F.sum("words").over(priority_window)
    remaining_target = F.col("target") - F.col("epochs") * F.col("source_size")
    scale_estimate = F.try_divide(
        remaining_target - guaranteed_words,
        F.sum(F.col("words") * F.col("priority")).over(priority_window),
    )
    estimates = null_safe_join(targets, priority_buckets, ["source"]).withColumn(
        "level", F.greatest(scale_estimate, F.lit(0.0))
    )
    return estimates.groupBy(*targets.columns).agg(F.max("level").alias("level"))


def _add_sampling_rank(sized_docs: DataFrame, scales: DataFrame) -> DataFrame:
    """Add each document's inclusion probability (``chance``), log odds ratio (``rank``) and ``stratum``.

    The rank density is at most 1/4 for any inclusion probabilities, so the expected size of a stratum is at most
    the square root of its source's document count.
    """
    probability = F.least(F.col("level") * F.col("priority"), F.lit(1.0))
    rank = F.col("random_log_odds") - _log_odds(probability)
    return null_safe_join(sized_docs, scales, ["source"]).withColumns(
        {
            "chance": probability,
            "rank": rank,
            "stratum": F.floor(rank * F.sqrt("n_docs") / 4),
        }
    )


def _compute_sample_cutoffs(candidates: DataFrame) -> DataFrame:
    """Return each source's cutoff: ``last_stratum`` and its exclusive ``rank_limit``. Only that stratum is sorted."""
    strata = candidates.groupBy("source", "stratum").agg(
        F.sum("size").alias("words"),
        F.sum((F.col("size") * F.col("chance")).cast("decimal(18,6)")).alias(
            "expected"
        ),
    )
    source_window = Window.partitionBy("source")
    preceding_words = F.sum("words").over(source_window.orderBy("stratum")) - F.col(
        "words"
    )
    cutoff_strata = (
        strata.withColumn(
            "wanted", F.sum("expected").over(source_window) - preceding_words
        )
        .filter("wanted > 0 AND wanted <= words")
        .select("source", "stratum", "wanted")
    )
    cumulative_midpoint = (
        F.sum("size").over(source_window.orderBy("rank")) - F.col("size") / 2
    )
    return (
        null_safe_join(candidates, lookup(cutoff_strata), ["source", "stratum"])
        .withColumn(
            "rank_limit",
            F.when(cumulative_midpoint > F.col("wanted"), F.col("rank")).otherwise(
                float("inf")
            ),
        )
        .groupBy("source")
        .agg(
            F.min("stratum").alias("last_stratum"),
            F.min("rank_limit").alias("rank_limit"),
        )
    )


def _with_copies(sized_docs: DataFrame, quotas: DataFrame) -> DataFrame:
    is_sampled = "chance = 1 OR stratum < last_stratum OR (stratum = last_stratum AND rank < rank_limit)"
    return _add_sampling_rank(sized_docs, quotas).withColumn(
        "copies", F.expr(f"int(if(size > 0, epochs + if({is_sampled}, 1, 0), 0))")
    )
