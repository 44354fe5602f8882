"""URL filtering with a curated allowlist and blocklist, falling back to association rules mined from labelled URLs.

See Liu, Hsu and Ma, "Integrating Classification and Association Rule Mining" (1998). Everything runs in the JVM.
"""

import math
import string
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flightmart.llm.staging import lookup
from flightmart.operators.joins import broadcast_if_small
from flightmart.workspace import checkpoint, checkpoint_and_measure

ALLOW, BLOCK = "allow", "block"

# Captures the host, path and query after the first `://`.
_URL_PARTS_PATTERN = r"://([^/?#]*)([^?#]*)([^#]*)"
_TOKEN_PATTERN = r"\p{L}+|\p{N}+"


@dataclass(frozen=True)
class HostRule:
    """An allow or block rule for a lowercase host and its subdomains, limited to the path prefix ``path``."""

    verdict: str
    host: str
    path: str = "/"

    def __str__(self) -> str:
        return self.host + self.path


@dataclass(frozen=True)
class RuleMiningConfig:
    """Thresholds for mining association rules from URL tokens.

    A rule can have any number of tokens. It must match at least a ``min_support`` fraction of the unwanted URLs and
    at least ``min_count`` of them, and at least ``min_confidence`` of the labelled URLs it matches must be unwanted.
    FP-growth enumerates frequent itemsets of every size, so URLs with more than ``tree_tokens`` frequent tokens are
    mined level-wise instead. That limit does not affect the result.
    """

    min_support: float = 0.002
    min_count: int = 5
    min_confidence: float = 0.9
    tree_tokens: int = 12


def classify_urls(
    pages: DataFrame, host_rules: Sequence[HostRule], mined_rules: DataFrame
) -> DataFrame:
    """Classify the URL of each row as allowed or blocked.

    Returns each input row as the struct ``row``, with ``host``, ``path``, ``rule``, ``verdict`` and ``mined_rule``.
    ``rule`` is the longest matching host rule and determines the verdict; block rules win ties. If no host rule
    matches, the URL is blocked when any of ``mined_rules`` does. ``mined_rule`` is the highest-confidence match.
    A ``url`` that is null or lacks ``://`` has an empty host and path, and is allowed. All tokens are used regardless
    of URL length. Duplicate rows get the same result, and empty input produces empty output.
    """
    matches = _match_rules(
        pages.select("url", url_tokens("url").alias("tokens")),
        broadcast_if_small(mined_rules),
    )
    best_rule = F.max(
        F.struct("confidence", "support", F.array_join("items", " & ").alias("text"))
    )["text"]
    blocked_urls = lookup(matches.groupBy("url").agg(best_rule.alias("mined_rule")))

    parsed = pages.select(
        F.struct("*").alias("row"),
        "url",
        _extract_host("url").alias("host"),
        _extract_url_part("url", 2).alias("path"),
    )
    mined_verdict = F.when(F.isnull("mined_rule"), ALLOW).otherwise(BLOCK)
    return (
        parsed.join(blocked_urls, "url", "left")
        .withColumn("listed", _longest_matching_rule(host_rules))
        .withColumn("verdict", F.coalesce("listed.verdict", mined_verdict))
        .select("row", "host", "path", "listed.rule", "verdict", "mined_rule")
    )


def mine_url_rules(
    labelled_urls: DataFrame, config: RuleMiningConfig = RuleMiningConfig()
) -> DataFrame:
    """Mine block rules from rows with a ``url`` and a boolean ``unwanted`` label.

    Each rule has its sorted ``items``, the rarest item as its inverted index ``key``, its ``support`` (the number of
    unwanted URLs it matches) and its ``confidence``. Supersets of another rule are pruned as redundant. Rows with a
    null URL or label are ignored. URLs are deduplicated, and count as unwanted by strict majority vote.
    """
    labels_by_url = labelled_urls.select("url", "unwanted").dropna().groupBy("url")
    urls, metrics = checkpoint_and_measure(
        labels_by_url.agg(
            F.expr("2 * count_if(unwanted) > count(*) AS unwanted")
        ).withColumn("tokens", url_tokens("url")),
        unwanted=F.count_if("unwanted"),
    )
    min_count = max(
        config.min_count, math.ceil(config.min_support * metrics["unwanted"]), 1
    )
    rules = checkpoint(
        _match_rules(
            urls, lookup(_generate_candidate_itemsets(urls, min_count, config))
        )
        .groupBy("items", "key")
        .agg(
            F.count_if("unwanted").alias("support"),
            F.expr("avg(int(unwanted)) AS confidence"),
        )
        .filter(
            (F.col("support") >= min_count)
            & (F.col("confidence") >= config.min_confidence)
        )
    )
    redundant_rules = _match_rules(
        rules.selectExpr("items AS tokens"), broadcast_if_small(rules)
    ).filter("items != tokens")
    return checkpoint(
        rules.join(redundant_rules.selectExpr("tokens AS items"), "items", "left_anti")
    )


def url_tokens(url_col: str) -> Column:
    """Tokenize a URL into distinct lowercase words and numbers, prefixed by URL part, such as ``host:example``."""

    def tokenize_part(group: int, prefix: str) -> Column:
        words = F.regexp_extract_all(
            F.lower(_extract_url_part(url_col, group)), F.lit(_TOKEN_PATTERN), 0
        )
        return F.transform(words, lambda word: F.concat(F.lit(f"{prefix}:"), word))

    return F.array_distinct(
        F.concat(
            tokenize_part(1, "host"),
            tokenize_part(2, "path"),
            tokenize_part(3, "query"),
        )
    )


def _extract_url_part(url_col: str, group: int) -> Column:
    return F.regexp_extract(F.coalesce(url_col, F.lit("")), _URL_PARTS_PATTERN, group)


def _extract_host(url_col: str) -> Column:
    return F.translate(
        _extract_url_part(url_col, 1), string.ascii_uppercase, string.ascii_lowercase
    )


def _longest_matching_rule(host_rules: Sequence[HostRule]) -> Column:
    dotted_host = F.concat(F.lit("."), "host")
    matched_rule = F.when(
        F.lit(False), F.lit(None).cast("struct<rule: string, verdict: string>")
    )
    for rule in sorted(
        host_rules, key=lambda rule: (-len(str(rule)), rule.verdict != BLOCK)
    ):
        is_match = dotted_host.endswith(f".{rule.host}") & F.col("path").startswith(
            rule.path
        )
        matched_rule = matched_rule.when(
            is_match,
            F.struct(
                F.lit(str(rule)).alias("rule"), F.lit(rule.verdict).alias("verdict")
            ),
        )
    return matched_rule


def _generate_candidate_itemsets(
    urls: DataFrame, min_count: int, config: RuleMiningConfig
) -> DataFrame:
    """Return the ``items`` and ``key`` of candidate itemsets, including every itemset that can become a rule.

    Tokens that qualify as rules on their own are excluded from larger itemsets, which would be redundant.
    """
    exploded = urls.select("url", "unwanted", F.explode("tokens").alias("token"))
    token_counts = exploded.groupBy("token").agg(
        F.count_if("unwanted").alias("support"), F.count("*").alias("holders")
    )
    frequent_tokens = lookup(token_counts.filter(F.col("support") >= min_count))
    is_rule = F.col("support") / F.col("holders") >= config.min_confidence
    baskets = (
        exploded.join(frequent_tokens.filter(~is_rule), "token")
        .groupBy("url", "unwanted")
        .agg(F.sort_array(F.collect_list("token")).alias("tokens"))
        .select("tokens", "unwanted")
    )
    single_token_rules = frequent_tokens.filter(is_rule).selectExpr(
        "array(token) AS items"
    )
    return (
        reduce(
            DataFrame.union,
            _mine_frequent_itemsets(baskets, min_count, config),
            single_token_rules,
        )
        .select(F.sort_array("items").alias("items"), F.explode("items").alias("token"))
        .join(frequent_tokens, "token")
        .groupBy("items")
        .agg(F.min(F.struct("holders", "token"))["token"].alias("key"))
    )


def _mine_frequent_itemsets(
    baskets: DataFrame, min_count: int, config: RuleMiningConfig
) -> Iterator[DataFrame]:
    """Yield DataFrames of ``items`` covering every potential rule found in at least ``min_count`` unwanted baskets.

    Such an itemset occurs either in more than ``long_threshold`` long baskets or in at least
    ``min_count - long_threshold`` short ones.
    """
    is_long = F.col("unwanted") & (F.size("tokens") > config.tree_tokens)
    is_short = F.col("unwanted") & ~is_long
    baskets, basket_counts = checkpoint_and_measure(
        baskets, short=F.count_if(is_short), long=F.count_if(is_long)
    )
    long_threshold = min(basket_counts["long"], min_count // 2)
    if basket_counts["short"] >= min_count - long_threshold:
        fp_growth = FPGrowth(
            itemsCol="tokens",
            minSupport=(min_count - long_threshold - 0.5) / basket_counts["short"],
        )
        yield fp_growth.fit(baskets.filter(is_short)).freqItemsets.select("items")
    if basket_counts["long"] > long_threshold:
        yield from _mine_itemsets_levelwise(
            baskets.withColumn("is_long", is_long), long_threshold, min_count, config
        )


def _mine_itemsets_levelwise(
    baskets: DataFrame, long_threshold: int, min_count: int, config: RuleMiningConfig
) -> Iterator[DataFrame]:
    """For each itemset size, yield the ``items`` of the rules found in more than ``long_threshold`` long baskets.

    Frequent itemsets below the confidence threshold are extended with later tokens from the same basket until none
    remain. Each token must exclude a harmless URL that the other tokens match. Otherwise any resulting rule would
    also hold without that token, and tokens that always co-occur would generate all of their subsets.
    """
    empty_itemset = F.array().cast("array<string>")
    projected_baskets = (
        baskets.groupBy("tokens", "unwanted", "is_long")
        .count()
        .withColumn("items", empty_itemset)
    )
    harmless_count = F.expr("sum(if(unwanted, 0, count)) AS harmless")
    is_rule = F.expr("support / (support + harmless)") >= config.min_confidence
    frontier = None
    while frontier is None or not frontier.isEmpty():
        extended = (
            projected_baskets.select(
                "*", F.posexplode("tokens").alias("place", "token")
            )
            .withColumn("tokens", F.expr("slice(tokens, place + 2, size(tokens))"))
            .withColumn("items", F.expr("array_append(items, token)"))
            .drop("place", "token")
        )
        itemset_counts = extended.groupBy("items").agg(
            F.expr("sum(if(unwanted, count, 0)) AS support"),
            F.expr("sum(if(is_long, count, 0)) AS in_long"),
            harmless_count,
        )
        frequent = itemset_counts.filter(
            f"support >= {min_count} AND in_long > {long_threshold}"
        )
        candidates = checkpoint(
            frequent
            if frontier is None
            else _prune_redundant_itemsets(frequent, frontier)
        )
        yield candidates.filter(is_rule).select("items")
        frontier = candidates.filter(~is_rule)
        projected_baskets = checkpoint(
            extended.join(broadcast_if_small(frontier.select("items")), "items")
        )


def _prune_redundant_itemsets(
    itemsets: DataFrame, previous_level: DataFrame
) -> DataFrame:
    """Keep the k-itemsets whose (k-1)-subsets are all in ``previous_level`` and each match more harmless URLs."""
    subsets = itemsets.withColumn(
        "part", F.expr("explode(transform(items, token -> array_remove(items, token)))")
    )
    subset_counts = broadcast_if_small(
        previous_level.selectExpr("items AS part", "harmless AS harmless_of_part")
    )
    more_selective = subsets.join(subset_counts, "part").filter(
        "harmless < harmless_of_part"
    )
    return (
        more_selective.groupBy(*itemsets.columns)
        .count()
        .filter("count = size(items)")
        .drop("count")
    )


def _match_rules(df: DataFrame, rule_index: DataFrame) -> DataFrame:
    """Join rows to the rules whose ``items`` are a subset of their ``tokens``, using ``key`` to limit candidates."""
    exploded = df.withColumn("key", F.explode_outer("tokens"))
    return exploded.join(rule_index, "key").filter(
        F.size(F.array_except("items", "tokens")) == 0
    )
