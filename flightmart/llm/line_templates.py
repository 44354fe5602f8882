"""Remove boilerplate lines by mining line templates, using only built-in Spark functions.

The parse tree follows He et al., "Drain: An Online Log Parsing Approach with Fixed Depth Tree" (2017). Leaves are
built from aggregate counts rather than incrementally, so the result is independent of row order.

1. Mask tokens containing a digit with ``<*>``, unless they make up most of the line, as in a numeric table.
2. Assign each line to a *leaf* by token count and leading tokens. Each distinct normalised line is a *variant*,
   identified by the ``wording`` column.
3. Within a leaf, a token is *constant* at a position if it meets the minimum support (document count), regardless of
   leaf size. Each line yields candidate templates from its most and least frequent constants. The remaining
   positions are variable fields.
4. Match candidates that meet the minimum support against all lines. Repeat on the unmatched lines until no new
   template is found. Every variant is also a literal template.
5. Drop the lines of *recurring* templates: those found in enough unrelated documents. Longer templates need fewer.

Intermediate tables grow with the corpus. They are staged and then sort-merge joined so Spark can split skewed keys.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from flightmart.llm.line_holders import assign_near_duplicate_groups
from flightmart.llm.near_duplicates import MinHashConfig
from flightmart.llm.staging import Stage, bloom_prefilter, staging
from flightmart.operators.joins import is_within_broadcast_limits, broadcast_if_few_rows
from flightmart.workspace import checkpoint, short_lived_shuffles

WILDCARD = "<*>"

_IRREGULAR_SPACE = r"\s\s+|[\t-\r]"
_TOKEN_WITH_DIGIT = r"(?<![^ ])[^ 0-9]*+[0-9][^ ]*+"
_DOCUMENT_KEYS = ["id_key", "text_key"]
_VARIANT_COLUMNS = ["wording", "n_tokens", "documents"]
_MAX_SINGLE_TASK_FIELDS = 2**18


@dataclass(frozen=True)
class TemplateTreeConfig:
    """Parse tree settings and thresholds for template mining.

    A template is recurring if it appears in at least two documents with ``sentence_words`` constant words, or three
    with ``phrase_words``. Shorter templates can match by chance, so they require ``min_documents``. Exact and near
    duplicates (per ``near_copies``) count as one document, because a widely copied article is not boilerplate. A
    constant token requires the same support as its template. ``min_similarity`` is the fraction of tokens after
    the ``leading_tokens`` that must be constant.
    """

    leading_tokens: int = 2
    min_documents: int = 10
    min_similarity: float = 0.5
    phrase_words: int = 4
    sentence_words: int = 8
    near_copies: MinHashConfig = MinHashConfig()

    def documents_needed(self, n_words: Column) -> Column:
        """Return the minimum document count for a template with ``n_words`` constant words to be recurring."""
        length_threshold = F.when(n_words >= self.sentence_words, 2).when(
            n_words >= self.phrase_words, 3
        )
        return F.least(length_threshold, F.lit(self.min_documents))


def strip_templates(
    docs: DataFrame,
    config: TemplateTreeConfig = TemplateTreeConfig(),
    keep_first: bool = False,
) -> DataFrame:
    """Remove lines that match recurring templates and report line counts.

    Returns each input row as the struct ``row``, with the cleaned ``text``, ``n_lines`` and ``n_dropped``.

    With ``keep_first``, a template is retained in the document with the smallest ``doc_id`` that contains it, and in
    that document's exact and near duplicates, so it is not lost entirely. Text is split on line feeds. Retained lines
    are unchanged, and blank lines are always retained. Null text stays null and has no lines; text with every line
    removed becomes empty. Identical texts get the same result regardless of length or id. Empty input returns no rows.
    """
    with staging(docs.sparkSession) as stage, short_lived_shuffles(docs.sparkSession):
        lines = stage(_normalise_lines(_explode_lines(docs), config).drop("line"))
        variants = _select_candidate_variants(lines, config, stage)
        template_matches = reduce(
            DataFrame.union,
            _generalise(
                stage(_load_variant_text(variants, docs, config)), config, stage
            ),
        )
        frequent_matches = _find_frequent_templates(
            lines, variants, template_matches, config, stage
        )
        candidate_lines = stage(
            bloom_prefilter(lines, frequent_matches, "wording").drop(
                "n_tokens", "n_words"
            )
        )
        lines_with_groups = stage(
            assign_near_duplicate_groups(
                candidate_lines, frequent_matches, docs, config.near_copies, stage
            ).drop("leaf", "text_size")
        )
        boilerplate = lines_with_groups.join(
            _find_recurring_variants(
                lines_with_groups, frequent_matches, config, stage
            ).hint("merge"),
            "wording",
        )
        if keep_first:
            boilerplate = boilerplate.filter("NOT holder <=> keeper")
        by_document = boilerplate.withColumn("id_key", F.xxhash64("doc_id")).groupBy(
            *_DOCUMENT_KEYS
        )
        lines_to_drop = broadcast_if_few_rows(
            checkpoint(by_document.agg(F.collect_set("number").alias("dropped")))
        )
    return _remove_lines(docs, lines_to_drop)


def drop_template_lines(
    docs: DataFrame,
    config: TemplateTreeConfig = TemplateTreeConfig(),
    keep_first: bool = False,
) -> DataFrame:
    """Return all rows and columns of ``docs``, with ``text`` cleaned by ``strip_templates``."""
    stripped = strip_templates(docs, config, keep_first)
    return stripped.select(
        F.col("row").withField("text", F.col("text")).alias("row")
    ).select("row.*")


def _explode_lines(docs: DataFrame) -> DataFrame:
    """Return one row per non-blank line, with its ``raw`` text and line ``number``."""
    return (
        docs.selectExpr(
            "doc_id",
            "text",
            "xxhash64(text) AS text_key",
            "octet_length(text) AS text_size",
        )
        .select(
            "doc_id",
            "text_key",
            "text_size",
            F.posexplode(F.split("text", "\n")).alias("number", "raw"),
        )
        .filter(F.col("raw").rlike(r"\S"))
    )


def _normalise_lines(raw_lines: DataFrame, config: TemplateTreeConfig) -> DataFrame:
    """Build ``line`` by collapsing whitespace and masking digit tokens, and add ``wording`` and ``leaf`` hashes."""
    has_irregular_space = reduce(or_, map(F.col("raw").contains, ("  ", *"\t\v\f\r")))
    single_spaced = F.when(
        has_irregular_space, F.regexp_replace("raw", _IRREGULAR_SPACE, " ")
    ).otherwise(F.col("raw"))
    lines = raw_lines.withColumn("spaced", F.trim(single_spaced)).withColumns(
        {
            "n_tokens": _count_occurrences("spaced", " ") + 1,
            "masked": F.when(
                F.col("raw").rlike("[0-9]"),
                F.regexp_replace("spaced", _TOKEN_WITH_DIGIT, WILDCARD),
            ),
        }
    )
    is_mostly_words = 2 * _count_occurrences("masked", WILDCARD) <= F.col("n_tokens")
    leaf_key = F.xxhash64(
        "n_tokens", F.substring_index("line", " ", config.leading_tokens)
    )
    n_words = F.col("n_tokens") - F.when(
        is_mostly_words, _count_occurrences("masked", WILDCARD)
    ).otherwise(0)
    return (
        lines.withColumn(
            "line", F.when(is_mostly_words, F.col("masked")).otherwise(F.col("spaced"))
        )
        .withColumns(
            {"n_words": n_words, "leaf": leaf_key, "wording": F.xxhash64("line")}
        )
        .drop("raw", "spaced", "masked")
    )


def _count_occurrences(column: str, substring: str) -> Column:
    removed_bytes = F.octet_length(column) - F.octet_length(
        F.replace(column, F.lit(substring))
    )
    return (removed_bytes / len(substring)).cast("int")


def _select_candidate_variants(
    lines: DataFrame, config: TemplateTreeConfig, stage: Stage
) -> DataFrame:
    """Return counts and one location (``place``) per variant, for leaves with enough lines and multiple variants."""
    is_candidate = (F.count("*") >= F.min(_leaf_min_support(config))) & (
        F.min("wording") != F.max("wording")
    )
    leaves = stage(
        lines.groupBy("leaf")
        .agg(is_candidate.alias("is_varied"))
        .filter("is_varied")
        .select("leaf")
    )
    return stage(
        bloom_prefilter(lines, leaves, "leaf")
        .join(leaves.hint("merge"), "leaf")
        .groupBy("wording", "n_tokens")
        .agg(
            F.count_distinct("text_key").alias("documents"),
            *_line_count_aggs(),
            F.min(_place()).alias("place")
        )
    )


def _load_variant_text(
    variants: DataFrame, docs: DataFrame, config: TemplateTreeConfig
) -> DataFrame:
    """Load the ``line`` and ``leaf`` of each variant from its recorded location in ``docs``.

    Most prose lines fall in sparse leaves, so they are never reparsed, tokenised or shuffled.
    """
    lines = _normalise_lines(
        bloom_prefilter(
            _explode_lines(docs).withColumn("place", _place()), variants, "place"
        ),
        config,
    )
    distinct_lines = lines.select("wording", "leaf", "line").dropDuplicates(["wording"])
    return distinct_lines.join(variants.hint("merge"), "wording").select(
        "leaf", "line", *_VARIANT_COLUMNS
    )


def _place() -> Column:
    return F.xxhash64("text_key", "number")


def _line_count_aggs() -> tuple[Column, Column]:
    return F.count("*").alias("n_lines"), F.max("n_words").alias("n_words")


def _min_constant_tokens(config: TemplateTreeConfig) -> Column:
    return F.greatest(
        F.ceil(config.min_similarity * (F.col("n_tokens") - config.leading_tokens)),
        F.lit(1),
    ).cast("int")


def _leaf_min_support(config: TemplateTreeConfig) -> Column:
    return config.documents_needed(config.leading_tokens + _min_constant_tokens(config))


def _generalise(
    variants: DataFrame, config: TemplateTreeConfig, stage: Stage
) -> Iterator[DataFrame]:
    """Yield one DataFrame per pass, mapping each ``wording`` to the hash of every mined ``template`` it matches."""
    trailing_tokens = F.slice(
        F.split("line", " "), config.leading_tokens + 1, F.col("n_tokens")
    )
    tokens = variants.select(
        "leaf",
        *_VARIANT_COLUMNS,
        F.posexplode(trailing_tokens).alias("position", "token")
    )
    fields = tokens.select(
        *_VARIANT_COLUMNS,
        "position",
        F.xxhash64("leaf", "position", "token").alias("field")
    )
    while True:
        ranked = _rank_constants(fields, config, stage)
        matches = stage(
            _match_templates(ranked, stage(_mine_templates(ranked, config)))
        )
        yield matches
        if matches.isEmpty():
            return
        unmatched = ranked.join(broadcast_if_few_rows(matches), "wording", "left_anti")
        fields = unmatched.select(*_VARIANT_COLUMNS, F.inline("constants")).drop(
            "rarity"
        )
        # A small remainder can still take many passes, so coalesce it to one partition to avoid shuffles.
        if fields.count() <= _MAX_SINGLE_TASK_FIELDS:
            fields = fields.coalesce(1)


def _rank_constants(
    fields: DataFrame, config: TemplateTreeConfig, stage: Stage
) -> DataFrame:
    """Return variants with enough ``constants`` to form a template, with the constants sorted most frequent first."""
    constants = stage(
        fields.groupBy("field", "n_tokens")
        .agg(F.sum("documents").alias("documents"))
        .filter(F.col("documents") >= _leaf_min_support(config))
        .selectExpr("field", "-documents AS rarity")
    )
    return stage(
        fields.join(broadcast_if_few_rows(constants), "field")
        .groupBy("wording")
        .agg(
            F.max("n_tokens").alias("n_tokens"),
            F.max("documents").alias("documents"),
            F.sort_array(F.collect_list(F.struct("rarity", "position", "field"))).alias(
                "constants"
            ),
        )
        .filter(F.size("constants") >= _min_constant_tokens(config))
    )


def _mine_templates(ranked: DataFrame, config: TemplateTreeConfig) -> DataFrame:
    """Return sets of constant ``fields`` that meet the minimum support, with the rarest field as the join ``key``.

    A variable field's values can be frequent enough to count as constants. They are then less frequent than the
    template's true constants, or more frequent if other templates share them, so both ends of the ranking are tried.
    """
    n_constants = _min_constant_tokens(config)
    candidates = F.array_distinct(
        F.array(
            F.slice("constants", 1, n_constants)["field"],
            F.slice("constants", -n_constants, n_constants)["field"],
        )
    )
    return (
        ranked.select("n_tokens", "documents", F.explode(candidates).alias("fields"))
        .groupBy("fields", "n_tokens")
        .agg(F.sum("documents").alias("documents"))
        .filter(F.col("documents") >= _leaf_min_support(config))
        .select("fields", F.element_at("fields", -1).alias("key"))
    )


def _match_templates(ranked: DataFrame, templates: DataFrame) -> DataFrame:
    """Map each ``wording`` to the hash of every ``template`` whose fields are a subset of its constants."""
    variants = ranked.selectExpr("wording", "constants.field AS own")
    keyed_variants = variants.withColumn("key", F.explode("own"))
    if is_within_broadcast_limits(templates):
        candidates = keyed_variants.join(F.broadcast(templates), "key")
    else:
        # Shuffling the full constants array with every exploded key would be quadratic in line length.
        matched_keys = keyed_variants.drop("own").join(
            templates.select("key").hint("merge"), "key", "left_semi"
        )
        candidates = matched_keys.join(variants.hint("merge"), "wording").join(
            templates.hint("merge"), "key"
        )
    return candidates.filter("size(array_except(fields, own)) = 0").selectExpr(
        "wording", "xxhash64(fields) AS template"
    )


def _find_frequent_templates(
    lines: DataFrame,
    variants: DataFrame,
    template_matches: DataFrame,
    config: TemplateTreeConfig,
    stage: Stage,
) -> DataFrame:
    """Map each ``wording`` to every matching ``template`` that has enough lines to recur, with its ``n_words``."""
    is_frequent = F.col("n_lines") >= config.documents_needed(F.col("n_words"))
    n_variable = (
        F.col("n_tokens") - config.leading_tokens - _min_constant_tokens(config)
    )
    frequent_templates = stage(
        template_matches.join(variants.hint("merge"), "wording")
        .groupBy("template")
        .agg(
            F.sum("n_lines").alias("n_lines"),
            F.max(F.col("n_words") - n_variable).alias("n_words"),
        )
        .filter(is_frequent)
    )
    literal_templates = (
        lines.groupBy("wording")
        .agg(*_line_count_aggs())
        .filter(is_frequent)
        .withColumn("template", F.col("wording"))
    )
    return stage(
        literal_templates.unionByName(
            template_matches.join(frequent_templates.hint("merge"), "template")
        ).drop("n_lines")
    )


def _find_recurring_variants(
    lines_with_groups: DataFrame,
    frequent_matches: DataFrame,
    config: TemplateTreeConfig,
    stage: Stage,
) -> DataFrame:
    """Return the variants that match a recurring template.

    ``keeper`` is the near-duplicate group (``holder``) that comes first in all of a variant's recurring templates,
    or null if there is none.

    A frequent variant can match many templates, so only its first ``min_documents`` groups are joined to them. This
    is exact: no template requires more, and a template's first group is also the first for one of its variants.
    """
    variant_window = Window.partitionBy("wording").orderBy(
        F.asc_nulls_last("doc_id"), "holder"
    )
    first_groups = stage(
        lines_with_groups.groupBy("wording", "holder")
        .agg(F.min("doc_id").alias("doc_id"))
        .withColumn("rank", F.row_number().over(variant_window))
        .filter(F.col("rank") <= max(config.min_documents, 1))
    )
    recurring_templates = stage(
        first_groups.join(frequent_matches.hint("merge"), "wording")
        .groupBy("template", "n_words")
        .agg(
            F.count_distinct("holder").alias("documents"),
            F.min_by("holder", "doc_id").alias("holder"),
        )
        .filter(F.col("documents") >= config.documents_needed(F.col("n_words")))
        .select("template", "holder")
    )
    retained_group = F.expr(
        "if(count(holder) = count(*) AND min(holder) = max(holder), min(holder), NULL) AS keeper"
    )
    return stage(
        frequent_matches.join(recurring_templates.hint("merge"), "template")
        .groupBy("wording")
        .agg(retained_group)
    )


def _remove_lines(docs: DataFrame, lines_to_drop: DataFrame) -> DataFrame:
    keyed_docs = docs.selectExpr(
        "struct(*) AS row", "xxhash64(doc_id) AS id_key", "xxhash64(text) AS text_key"
    )
    remaining_lines = F.expr(
        "transform(array_except(sequence(0, size(lines) - 1), dropped), number -> lines[number])"
    )
    return (
        keyed_docs.join(lines_to_drop, _DOCUMENT_KEYS, "left")
        .withColumn("lines", F.split("row.text", "\n"))
        .select(
            "row",
            F.when(F.isnull("dropped"), F.col("row.text"))
            .otherwise(F.array_join(remaining_lines, "\n"))
            .alias("text"),
            F.expr("bigint(coalesce(array_size(lines), 0)) AS n_lines"),
            F.expr("bigint(coalesce(array_size(dropped), 0)) AS n_dropped"),
        )
    )
