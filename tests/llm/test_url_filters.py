"""Test static URL rules on handwritten cases, and mined rules against brute force and held-out URLs. All URLs are synthetic."""

import itertools
import random

import pyarrow as pa
import pytest

from flightmart.llm.url_filters import (
    ALLOW,
    BLOCK,
    HostRule,
    RuleMiningConfig,
    classify_urls,
    mine_url_rules,
    url_tokens,
)
from tests.builders import values
from tests.llm.corpus import table, with_clashing_columns

LISTED_RULES = (
    HostRule(ALLOW, "com"),
    HostRule(BLOCK, "example.com", "/en/"),
    HostRule(ALLOW, "www.example.com", "/en/"),
)


def create_labelled_urls_df(spark, rows):
    return table(spark, pa.schema({"url": pa.string(), "unwanted": pa.bool_()}), rows)


def generate_labelled_urls(seed, count):
    """Yield (url, unwanted) pairs, labelled unwanted by a single token or by two tokens that are benign individually."""
    rng = random.Random(seed)
    for i in range(count):
        host = rng.choice(("news", "free", "shop", "casino", "wiki"))
        section = rng.choice(("help", "pills", "a", "b"))
        yield f"https://{host}.example.org/{section}/{i}", host == "casino" or (
            host,
            section,
        ) == ("free", "pills")


@pytest.fixture(scope="module")
def training(spark):
    noisy_rows = [
        (url, unwanted != (i % 60 == 0))
        for i, (url, unwanted) in enumerate(generate_labelled_urls(1, 1200))
    ]
    return create_labelled_urls_df(
        spark, [*noisy_rows, (None, True), ("https://news.example.org/", None)]
    )


@pytest.fixture(scope="module")
def mined(training):
    return mine_url_rules(training)


def mine_rules_brute_force(urls_df):
    labels_by_itemset = {}
    for tokens, unwanted in (
        urls_df.dropna().select(url_tokens("url"), "unwanted").collect()
    ):
        sizes = range(1, len(tokens) + 1)
        for itemset in (
            itemset
            for size in sizes
            for itemset in itertools.combinations(sorted(tokens), size)
        ):
            labels_by_itemset.setdefault(itemset, []).append(unwanted)
    candidate_supports = {
        itemset: sum(labels)
        for itemset, labels in labels_by_itemset.items()
        if sum(labels) >= max(5, 0.9 * len(labels))
    }
    minimal_itemsets = []
    for itemset in map(frozenset, sorted(candidate_supports, key=len)):
        if not any(other < itemset for other in minimal_itemsets):
            minimal_itemsets.append(itemset)
    return {
        itemset: candidate_supports[itemset]
        for itemset in map(tuple, map(sorted, minimal_itemsets))
    }


def collect_rule_supports(rules_df):
    return {tuple(row["items"]): row.support for row in rules_df.collect()}


def test_mined_rules_match_minimal_brute_force_rules(training, mined):
    assert collect_rule_supports(mined) == mine_rules_brute_force(training)
    assert set(collect_rule_supports(mined)) == {
        ("host:casino",),
        ("host:free", "path:pills"),
    }


@pytest.mark.parametrize("tree_tokens", [0, 7, 12])
def test_mining_finds_all_rules_regardless_of_url_token_count(spark, tree_tokens):
    rng = random.Random(3)
    paths = [rng.sample("abcdefghijklmxyz", rng.randint(2, 14)) for _ in range(300)]
    rows = [
        (f"http://h/{'/'.join(path)}", set("xyz") <= set(path) or rng.random() < 0.5)
        for path in paths
    ]
    urls_df = create_labelled_urls_df(spark, dict(rows).items())
    rule_supports = collect_rule_supports(
        mine_url_rules(urls_df, RuleMiningConfig(tree_tokens=tree_tokens))
    )
    assert rule_supports == mine_rules_brute_force(urls_df)
    assert any(
        set(itemset) <= {"path:x", "path:y", "path:z"} for itemset in rule_supports
    )


@pytest.mark.parametrize("tree_tokens", [0, 12])
def test_rule_length_is_not_capped(spark, tree_tokens):
    rows = [(f"http://h/a/b/c/d/e?{i}", True) for i in range(6)]
    rows += [
        (f"http://h/{'/'.join(path)}", False)
        for path in itertools.combinations("abcde", 4)
    ]
    rules_df = mine_url_rules(
        create_labelled_urls_df(spark, rows), RuleMiningConfig(tree_tokens=tree_tokens)
    )
    assert collect_rule_supports(rules_df) == {
        tuple(f"path:{token}" for token in "abcde"): 6
    }


def test_classifies_held_out_urls_correctly(spark, mined):
    classified_df = classify_urls(
        create_labelled_urls_df(spark, generate_labelled_urls(2, 400)),
        LISTED_RULES,
        mined,
    )
    assert set(values(classified_df, "row.unwanted", "verdict")) == {
        (True, BLOCK),
        (False, ALLOW),
    }


def test_longest_matching_static_rule_takes_precedence(spark, mined):
    expected = [
        (
            "http://EXAMPLE.com/en/a?b#c",
            "example.com",
            "/en/a",
            "example.com/en/",
            BLOCK,
        ),
        (
            "http://a.www.example.com/en/",
            "a.www.example.com",
            "/en/",
            "www.example.com/en/",
            ALLOW,
        ),
        ("http://notexample.com/en/", "notexample.com", "/en/", "com/", ALLOW),
        ("http://example.com/EN/", "example.com", "/EN/", "com/", ALLOW),
        ("http://casino.com/", "casino.com", "/", "com/", ALLOW),
        ("http://casino.com?to=http://b.com/", "casino.com", "", None, BLOCK),
        ("http://casino.com?to=http://b.com/", "casino.com", "", None, BLOCK),
        ("://É.com:80/\nx", "É.com:80", "/\nx", None, ALLOW),
        (
            "http://free.org/" + "x/" * 20_000 + "pills",
            "free.org",
            "/" + "x/" * 20_000 + "pills",
            None,
            BLOCK,
        ),
        ("casino.com/en/", "", "", None, ALLOW),
        ("", "", "", None, ALLOW),
        (None, "", "", None, ALLOW),
    ]
    pages_df = with_clashing_columns(
        create_labelled_urls_df(spark, [(url, None) for url, *_ in expected])
    )
    assert (
        values(
            classify_urls(pages_df, LISTED_RULES, mined),
            "row.url",
            "host",
            "path",
            "rule",
            "verdict",
        )
        == expected
    )


def test_mining_deduplicates_urls_and_avoids_combinatorial_explosion(spark):
    shared_path = "/".join(
        f"{first}{second}" for first in "abcdefgh" for second in "abcdefgh"
    )
    unwanted_rows = [(f"http://x/{shared_path}?{i}", True) for i in range(6)] + [
        ("http://once/", True)
    ] * 50
    assert (
        values(mine_url_rules(create_labelled_urls_df(spark, unwanted_rows)), "support")
        == [6] * 65
    )
    benign_rows = [(f"http://x/{shared_path}?{i}", False) for i in range(6, 12)]
    assert mine_url_rules(
        create_labelled_urls_df(spark, unwanted_rows + benign_rows)
    ).isEmpty()


def test_empty_training_set_blocks_no_urls(spark):
    empty_df = create_labelled_urls_df(spark, [])
    empty_rules_df = mine_url_rules(empty_df)
    assert values(
        classify_urls(
            create_labelled_urls_df(spark, [("http://casino.org/", None)]),
            (),
            empty_rules_df,
        ),
        "verdict",
    ) == [ALLOW]
    assert classify_urls(empty_df, LISTED_RULES, empty_rules_df).isEmpty()
