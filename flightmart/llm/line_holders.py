"""Near-duplicate detection among texts that share lines, using only built-in Spark functions."""

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from flightmart.llm.near_duplicates import MinHashConfig
from flightmart.llm.staging import Stage, bloom_prefilter
from flightmart.operators.graphs import connected_components


def assign_near_duplicate_groups(
    shared_lines_df: DataFrame,
    template_matches_df: DataFrame,
    docs_df: DataFrame,
    config: MinHashConfig,
    stage: Stage,
) -> DataFrame:
    """Add a ``holder`` group id to the shared lines, identifying each text's connected component of near duplicates.

    Two texts are near duplicates if they meet the similarity threshold in ``config`` and neither is more than twice
    as long as the other. ``template_matches_df`` maps each line variant (``wording``) to its templates.
    """
    pairs_df = _filter_pairs_by_minhash(
        _candidate_pairs(shared_lines_df, template_matches_df, stage),
        docs_df,
        config,
        stage,
    )
    shingles = F.array_distinct(
        F.transform(
            _shingle_offsets(config), lambda start: _shingle_hash(start, config)
        )
    )
    adjacency_df = stage(
        pairs_df.selectExpr("stack(2, text_key, hub, hub, NULL) AS (text_key, hub)")
        .groupBy("text_key")
        .agg(
            F.collect_list("hub").alias("hubs"),
            F.bool_or(F.isnull("hub")).alias("is_hub"),
        )
    )
    texts_df = (
        _prefilter_texts(docs_df, adjacency_df)
        .dropDuplicates(["text_key"])
        .join(adjacency_df.hint("merge"), "text_key")
    )
    shingle_sets_df = stage(
        _with_words(texts_df).select(*adjacency_df.columns, shingles.alias("shingles"))
    )

    # Plan size estimates do not account for long arrays, so hint a sort-merge join to prevent a broadcast.
    hubs_df = (
        shingle_sets_df.filter("is_hub")
        .selectExpr("text_key AS hub", "shingles AS of_hub")
        .hint("merge")
    )
    pair_shingles_df = shingle_sets_df.select(
        "text_key", "shingles", F.explode("hubs").alias("hub")
    ).join(hubs_df, "hub")
    intersection_size = F.size(F.array_intersect("shingles", "of_hub"))
    total_size = F.size("shingles") + F.size("of_hub")
    edges_df = pair_shingles_df.filter(
        (100 + config.min_percent) * intersection_size.cast("long")
        >= config.min_percent * total_size.cast("long")
    )
    components_df = connected_components(
        edges_df.selectExpr("text_key AS src", "hub AS dst"), []
    )
    groups_df = stage(
        components_df.selectExpr("node AS text_key", "component AS holder")
    ).hint("merge")
    return shared_lines_df.join(groups_df, "text_key", "left").withColumn(
        "holder", F.coalesce("holder", "text_key")
    )


def _candidate_pairs(
    shared_lines_df: DataFrame, template_matches_df: DataFrame, stage: Stage
) -> DataFrame:
    """Pair each text with every representative text (``hub``) of its templates that is comparable in length.

    A ``bundle`` is the set of line variants that a text has in one leaf. Templates are looked up once per bundle,
    however many texts share it. Each template belongs to a single leaf, so a text never matches one twice.
    """
    text_bundles_df = stage(
        shared_lines_df.groupBy("text_key", "text_size", "leaf")
        .agg(
            F.min("doc_id").alias("doc_id"),
            F.sort_array(F.collect_set("wording")).alias("wordings"),
        )
        .select(
            "text_key",
            "text_size",
            "doc_id",
            "wordings",
            F.xxhash64("wordings").alias("bundle"),
        )
    )
    variants_df = text_bundles_df.select(
        "bundle", F.explode("wordings").alias("wording")
    ).distinct()
    templates_df = stage(
        variants_df.join(template_matches_df.hint("merge"), "wording")
        .drop("wording")
        .distinct()
    )
    return stage(
        text_bundles_df.join(
            _select_template_hubs(text_bundles_df, templates_df, stage).hint("merge"),
            "bundle",
        )
        .filter("text_key != hub AND text_size / hub_size BETWEEN 0.5 AND 2")
        .select("text_key", "hub")
        .distinct()
    )


def _select_template_hubs(
    text_bundles_df: DataFrame, templates_df: DataFrame, stage: Stage
) -> DataFrame:
    """Map each bundle to the representative texts (``hub``) of its templates.

    A template is represented by the text with the lowest ``doc_id`` and the text with the most shared words.
    The latter is usually the original, and copies are more similar to it than to each other.
    """
    hub = F.expr("struct(text_key AS hub, text_size AS hub_size) AS text")
    by_doc_id = F.when(F.isnotnull("doc_id"), F.struct("doc_id", hub))
    by_shared_words = F.struct("shared_words", hub)
    word_counts_df = stage(
        templates_df.groupBy("bundle").agg(F.sum("n_words").alias("n_words"))
    )
    bundle_hubs_df = stage(
        text_bundles_df.join(word_counts_df.hint("merge"), "bundle")
        .withColumn(
            "shared_words", F.sum("n_words").over(Window.partitionBy("text_key"))
        )
        .groupBy("bundle")
        .agg(F.min(by_doc_id).alias("first"), F.max(by_shared_words).alias("central"))
    )
    template_hubs_df = stage(
        templates_df.join(bundle_hubs_df.hint("merge"), "bundle")
        .groupBy("template")
        .agg(
            F.array_distinct(
                F.array(F.min("first")["text"], F.max("central")["text"])
            ).alias("hubs")
        )
    )
    return stage(
        templates_df.join(template_hubs_df.hint("merge"), "template")
        .select("bundle", F.inline("hubs"))
        .distinct()
    )


def _filter_pairs_by_minhash(
    pairs_df: DataFrame, docs_df: DataFrame, config: MinHashConfig, stage: Stage
) -> DataFrame:
    """Keep pairs whose MinHash signatures overlap, to avoid shuffling texts that only share a footer.

    Signatures are long enough that the false negative rate at the similarity threshold is at most ``miss_rate``.
    """
    seeds = range(
        1
        if config.min_percent == 100
        else math.ceil(math.log(config.miss_rate, 1 - config.min_percent / 100))
    )
    signatures_df = stage(
        _with_words(
            _prefilter_texts(
                docs_df,
                pairs_df.selectExpr("explode(array(text_key, hub)) AS text_key"),
            )
        )
        .withColumn("start", F.explode_outer(_shingle_offsets(config)))
        .select("text_key", _shingle_hash(F.col("start"), config).alias("shingle"))
        .groupBy("text_key")
        .agg(
            F.array(
                *(F.min(F.xxhash64("shingle", F.lit(seed))) for seed in seeds)
            ).alias("sketch")
        )
    ).hint("merge")
    pair_signatures_df = pairs_df.join(signatures_df, "text_key").join(
        signatures_df.toDF("hub", "of_hub"), "hub"
    )
    return stage(
        pair_signatures_df.filter(F.arrays_overlap("sketch", "of_hub")).select(
            "text_key", "hub"
        )
    )


def _prefilter_texts(docs_df: DataFrame, keys_df: DataFrame) -> DataFrame:
    """Select texts whose ``text_key`` is in ``keys_df`` using a Bloom filter. False positives are possible."""
    return bloom_prefilter(
        docs_df.select(F.xxhash64("text").alias("text_key"), "text"),
        keys_df,
        "text_key",
    )


def _with_words(texts_df: DataFrame) -> DataFrame:
    return texts_df.withColumn(
        "words", F.regexp_extract_all(F.lower("text"), F.lit(r"\S+"), 0)
    ).drop("text")


def _shingle_offsets(config: MinHashConfig) -> Column:
    """Return the start offset of each shingle in ``words``. A text shorter than the shingle size yields one shingle."""
    return F.sequence(
        F.lit(0), F.greatest(F.size("words") - config.shingle_words, F.lit(0))
    )


def _shingle_hash(start: Column, config: MinHashConfig) -> Column:
    return F.xxhash64(*(F.get("words", start + i) for i in range(config.shingle_words)))
