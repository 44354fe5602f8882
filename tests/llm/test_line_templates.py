"""Test template line removal against hand-written cases and a pure-Python reference implementation."""

import itertools
import math
import re
import time
from collections import Counter, defaultdict
from contextlib import nullcontext

import pyarrow.parquet as pq
import pytest

from flightmart.llm import jobs, line_templates, staging
from flightmart.llm.line_templates import (
    WILDCARD,
    TemplateTreeConfig,
    drop_template_lines,
    strip_templates,
)
from flightmart.operators import joins
from flightmart.sources.tables import store
from tests.builders import values
from tests.compare import get_physical_plan
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    replace_words,
    make_random_text,
    reference_connected_components,
    with_clashing_columns,
    split_words,
)

SMALL_TREE = TemplateTreeConfig(min_documents=3)


def reference_duplicate_clusters(texts):
    """Map each text to its near-duplicate cluster ID by comparing all pairs."""
    distinct_texts = sorted(set(texts))
    tokenized_texts = [split_words(text.lower()) for text in distinct_texts]
    shingle_sets = [
        {
            hash(tuple(words[start : start + 5]))
            for start in range(max(len(words) - 4, 1))
        }
        for words in tokenized_texts
    ]
    pairs = itertools.combinations(enumerate(shingle_sets), 2)
    edges = [
        (i, j)
        for (i, a), (j, b) in pairs
        if (common := a & b) and 5 * len(common) >= 4 * len(a | b)
    ]
    return {
        distinct_texts[i]: root
        for i, root in reference_connected_components(
            range(len(distinct_texts)), edges
        ).items()
    }


def reference_strip_templates(texts, config):
    def min_support(n_words):
        return (
            2
            if n_words >= config.sentence_words
            else 3 if n_words >= config.phrase_words else config.min_documents
        )

    def count_constant_words(tokens):
        n_variable = math.floor(
            (1 - config.min_similarity) * (len(tokens) - config.leading_tokens)
        )
        return len(tokens) - tokens.count(WILDCARD) - n_variable

    def tokenize(line):
        masked = [
            WILDCARD if re.search("[0-9]", token) else token
            for token in split_words(line)
        ]
        return tuple(
            masked if 2 * masked.count(WILDCARD) <= len(masked) else split_words(line)
        )

    def extract_fields(tokens):
        leaf = (len(tokens), tokens[: config.leading_tokens])
        return {
            (leaf, position, token)
            for position, token in enumerate(tokens[config.leading_tokens :])
        }

    docs_by_pattern = defaultdict(set)
    for text in texts:
        for tokens in filter(None, map(tokenize, text.split("\n"))):
            docs_by_pattern[tokens].add(text)

    def find_templates(fields_by_pattern):
        counts, candidates = Counter(), Counter()
        for tokens, fields in fields_by_pattern.items():
            counts.update(dict.fromkeys(fields, len(docs_by_pattern[tokens])))
        for tokens, fields in fields_by_pattern.items():
            size = max(math.ceil(config.min_similarity * len(fields)), 1)
            threshold = min_support(config.leading_tokens + size)
            ranked = sorted(
                (-counts[field], field)
                for field in fields
                if counts[field] >= threshold
            )
            if len(ranked) >= size:
                candidate_keys = {
                    (frozenset(field for _, field in subset), threshold)
                    for subset in (ranked[:size], ranked[-size:])
                }
                candidates.update(
                    dict.fromkeys(candidate_keys, len(docs_by_pattern[tokens]))
                )
        accepted = [
            constants
            for (constants, threshold), count in candidates.items()
            if count >= threshold
        ]
        return [
            {
                tokens
                for tokens, fields in fields_by_pattern.items()
                if constants <= fields
            }
            for constants in accepted
        ]

    pattern_groups, unmatched = [], set(docs_by_pattern)
    while new_groups := find_templates(
        {tokens: extract_fields(tokens) for tokens in unmatched}
    ):
        pattern_groups += new_groups
        unmatched = unmatched.difference(*new_groups)

    templates = [
        (patterns, max(map(count_constant_words, patterns)))
        for patterns in pattern_groups
    ]
    templates += [
        ({tokens}, len(tokens) - tokens.count(WILDCARD)) for tokens in docs_by_pattern
    ]
    cluster_ids, dropped = reference_duplicate_clusters(texts), set()
    for patterns, n_words in templates:
        if len(
            {
                cluster_ids[text]
                for tokens in patterns
                for text in docs_by_pattern[tokens]
            }
        ) >= min_support(n_words):
            dropped |= patterns
    return [
        "\n".join(line for line in text.split("\n") if tokenize(line) not in dropped)
        for text in texts
    ]


def get_retained_lines(spark, lines):
    """Append each line to its own random document and return the lines left after template removal."""
    docs_df = documents(
        spark,
        *((i, f"{make_random_text(i, 30)}\n{line}") for i, line in enumerate(lines)),
    )
    return [
        line
        for text in values(drop_template_lines(docs_df), "text")
        for line in text.split("\n")[1:]
    ]


def test_frequent_line_does_not_mask_template_in_same_leaf(spark):
    names = ["admin", *make_random_text("names", 19).split()]
    bylines = [
        f"Posted by {name} in {make_random_text(name, 1)} with love" for name in names
    ]
    unrelated_line = "Posted by mistake and taken down again"
    assert get_retained_lines(
        spark, [*bylines, *["Posted by admin on the main site"] * 300, unrelated_line]
    ) == [unrelated_line]


def test_detects_multiple_templates_per_leaf(spark):
    lines = [
        f"2024-05-01 12:00 {make_random_text(template_id, 3)} {make_random_text((template_id, variant), 2)}"
        for template_id in range(11)
        for variant in range(10)
    ]
    assert get_retained_lines(spark, lines) == []


def test_repeated_field_values_do_not_split_a_template(spark):
    names = make_random_text("names", 12).split()
    places = make_random_text("places", 12).split()
    assert (
        get_retained_lines(
            spark,
            [
                f"Posted by {name} in {place} with love"
                for name in names
                for place in places
            ],
        )
        == []
    )


def test_longer_lines_have_lower_document_frequency_threshold(spark):
    notice = make_random_text("notice", 16)
    boilerplate = (
        [make_random_text("paragraph", 55)] * 2
        + ["Licensed under the GPL"] * 3
        + [f"{notice} Ann", f"{notice} Bob"]
    )
    below_threshold = ["So it goes on"] * 2 + ["Thank you"] * 9
    assert (
        sorted(get_retained_lines(spark, boilerplate + below_threshold))
        == below_threshold
    )


def test_near_duplicates_count_as_one_document_and_are_unchanged(spark):
    article = "\n".join(make_random_text(i, 20) for i in range(12))
    quote = make_random_text("quote", 12)
    near_duplicates = [
        (i, f"{replace_words(article, 19 * i + 5, mark=i)}\n{quote}") for i in range(12)
    ]
    docs_df = documents(
        spark, *near_duplicates, (20, f"{make_random_text(20)}\n{quote}")
    )
    assert sorted(
        values(drop_template_lines(docs_df, keep_first=True), "doc_id", "text")
    ) == [*near_duplicates, (20, make_random_text(20))]


def test_drops_lines_differing_only_in_variable_fields(spark):
    def make_page(number):
        name, place = make_random_text(number, 2).split()
        content_lines = [
            f"Posted by {make_random_text(('body', number), 5)}",
            "",
            f"{number} {number + 1} {number + 2} points",
        ]
        template_lines = [
            f"Posted by {name} in  {place} with love\r",
            f"Page {number} of 99",
            "Home",
        ]
        return "\n".join(
            [template_lines[0], *content_lines, *template_lines[1:]]
        ), "\n".join(content_lines)

    texts, expected = zip(*map(make_page, range(4)))
    stripped_df = strip_templates(documents(spark, *enumerate(texts)), SMALL_TREE)
    assert values(stripped_df, "text", "n_lines", "n_dropped") == [
        (text, 6, 3) for text in expected
    ]
    assert not re.search(
        "Python|Arrow|Pandas|hashpartitioning", get_physical_plan(stripped_df)
    )


def test_duplicate_documents_and_in_document_repeats_are_not_boilerplate(spark):
    rows = [
        *((i, "an article\nmuch copied") for i in range(9)),
        (20, "la la\n" * 9),
        (21, "la la"),
    ]
    assert (
        values(
            drop_template_lines(documents(spark, *rows), SMALL_TREE), "doc_id", "text"
        )
        == rows
    )


def test_edge_case_rows_preserve_columns_and_first_occurrence(
    spark, settings, monkeypatch
):
    long_text = "\n".join(
        f"Subscribe now\n{make_random_text(i, 3)}" for i in range(5000)
    )
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (20, "Subscribe now\nfirst"),
        (99, "Subscribe now\nfirst"),
    ]
    rows += [(None, "Subscribe now\nno id"), (22, long_text)]
    docs_df = with_clashing_columns(
        documents(spark, *rows, *[(21, " Subscribe\tnow ")] * 2)
    )
    expected = [
        *rows[:-2],
        (None, "no id"),
        (22, long_text.replace("Subscribe now\n", "")),
        (21, ""),
        (21, ""),
    ]

    monkeypatch.setattr(joins, "BROADCAST_LIMIT_BYTES", -1)
    with settings({"spark.sql.autoBroadcastJoinThreshold": -1}):
        stripped_df = drop_template_lines(docs_df, SMALL_TREE, keep_first=True)
        assert Counter(values(stripped_df, "doc_id", "text")) == Counter(expected)
    assert stripped_df.columns == docs_df.columns


@pytest.fixture
def staged(monkeypatch):
    """Record the physical plan and row count of every staged table."""
    tables = []

    def store_spy(df, *args):
        stored_df = store(df, *args)
        tables.append((get_physical_plan(df), stored_df.count()))
        return stored_df

    monkeypatch.setattr(staging, "store", store_spy)
    return tables


def test_tables_that_scale_with_corpus_are_not_broadcast_above_row_limit(
    spark, staged, monkeypatch
):
    monkeypatch.setattr(joins, "FEW_ROWS", -1, raising=False)
    rows = [
        (
            i,
            f"{make_random_text(i)}\n{make_random_text('notice', 16)} {make_random_text(i, 1)}",
        )
        for i in range(3)
    ]
    stripped_df = drop_template_lines(documents(spark, *rows), keep_first=True)
    plans = "".join([get_physical_plan(stripped_df), *(plan for plan, _ in staged)])
    assert set(re.findall(r"BroadcastHashJoin \[(\w+)", plans)) == {"_slot"}
    assert sorted(values(stripped_df, "doc_id", "text")) == [
        rows[0],
        (1, make_random_text(1)),
        (2, make_random_text(2)),
    ]


def test_frequent_line_does_not_fan_out_per_matching_template(spark, staged):
    notice = make_random_text("notice", 40)
    lines = [notice] * 400 + [
        replace_words(notice, position) for position in range(2, 40)
    ] * 2
    assert get_retained_lines(spark, lines) == []
    assert max(count for _, count in staged) < 4 * len(lines)


def list_shuffle_files(spark):
    """Return the paths of the session's shuffle data files."""
    paths = (
        spark._jsc.sc()
        .env()
        .blockManager()
        .diskBlockManager()
        .getAllFiles()
        .mkString("\n")
        .split("\n")
    )
    return {path for path in paths if path.endswith(".data")}


def test_long_lines_are_not_shuffled_once_per_word(spark, monkeypatch):
    monkeypatch.setattr(joins, "BROADCAST_LIMIT_BYTES", -1)
    monkeypatch.setattr(
        line_templates, "short_lived_shuffles", nullcontext, raising=False
    )
    passage = make_random_text("passage", 1500)
    existing_files = list_shuffle_files(spark)
    docs_df = documents(
        spark,
        *(
            (i, f"{make_random_text(i, 900)}\n{passage} {make_random_text(i, 1)}")
            for i in (1, 2)
        ),
    )
    assert values(drop_template_lines(docs_df), "text") == [
        make_random_text(1, 900),
        make_random_text(2, 900),
    ]
    assert (
        sum(
            spark._jvm.java.io.File(path).length()
            for path in list_shuffle_files(spark) - existing_files
        )
        < 2**20
    )


def test_shuffle_files_are_cleaned_up_after_step(spark):
    existing_files = list_shuffle_files(spark)
    stripped_df = strip_templates(
        documents(
            spark,
            *(
                (i, f"{make_random_text(i)}\n{make_random_text('end')}")
                for i in range(3)
            ),
        )
    )
    deadline = time.monotonic() + 10
    while (
        remaining_files := list_shuffle_files(spark) - existing_files
    ) and time.monotonic() < deadline:
        time.sleep(0.1)
    assert not remaining_files
    assert values(stripped_df, "n_dropped") == [1, 1, 1]


def test_empty_input_returns_empty_output(spark):
    assert strip_templates(documents(spark)).isEmpty()


def test_job_matches_reference_implementation(spark, sample_dir):
    texts = (
        pq.read_table(f"{sample_dir}/documents.parquet")
        .sort_by("doc_id")["text"]
        .to_pylist()
    )
    stripped_texts = (
        jobs.template_free_texts(spark, sample_dir)
        .toArrow()
        .sort_by("doc_id")["text"]
        .to_pylist()
    )
    assert (
        stripped_texts
        == reference_strip_templates(texts, TemplateTreeConfig())
        != texts
    )
