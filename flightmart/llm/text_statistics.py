"""Text quality counts and ratios that measure how closely a text resembles prose."""

from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flightmart.llm.tasks import prepare_workers, sanitise_utf8, slice_bounds
from flightmart.llm.words import Words, window_hashes

SYMBOL_PATTERN = "[#*$%&|<>]"
REPEAT_WINDOW_WORDS = 3

COUNT_COLUMNS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "n_lines",
    "n_capital_words",
    "n_letterless_words",
)

# Maps each ratio to its (numerator, denominator) columns.
RATIOS = {
    "symbol_share": ("n_symbols", "word_chars"),
    "capital_word_share": ("n_capital_words", "n_words"),
    "letterless_word_share": ("n_letterless_words", "n_words"),
    "repeat_word_share": ("n_repeat_words", "n_words"),
    "dup_line_share": ("n_dup_lines", "n_lines"),
    "mean_word_length": ("word_chars", "n_words"),
    "mean_line_words": ("n_words", "n_lines"),
}


def text_statistics(docs: DataFrame) -> DataFrame:
    """Return each input row as the struct ``row``, with the ``COUNT_COLUMNS`` and ``RATIOS`` of its full ``text``.

    Words are split on ASCII whitespace and lines on line feeds; blank lines are ignored. ``word_chars`` counts code
    points in words. ``n_dup_lines`` counts lines that duplicate an earlier line. ``n_repeat_words`` counts words
    covered by a repeated word trigram, including its first occurrence. Null text is treated as empty, and a ratio
    with a zero denominator is 0.
    """
    prepare_workers(docs.sparkSession)
    # Mark the UDF nondeterministic so Spark does not re-evaluate it for each filter on the result.
    counts_udf = F.arrow_udf(
        _compute_counts, ", ".join(f"{name} bigint" for name in COUNT_COLUMNS)
    ).asNondeterministic()
    counts_df = docs.select(
        F.struct("*").alias("row"), counts_udf(sanitise_utf8()).alias("counts")
    ).select("row", "counts.*")
    ratios = {
        name: F.col(num) / F.greatest(denom, F.lit(1))
        for name, (num, denom) in RATIOS.items()
    }
    return counts_df.withColumns(ratios)


def _compute_counts(texts: pa.Array) -> pa.Array:
    counts = {name: np.zeros(len(texts), np.int64) for name in COUNT_COLUMNS}
    for row_slice in slice_bounds(texts):
        for name, values in (
            _word_counts(texts[row_slice]) | _line_counts(texts[row_slice])
        ).items():
            counts[name][row_slice] = values
    return pa.StructArray.from_arrays(list(counts.values()), COUNT_COLUMNS)


def _word_counts(texts: pa.Array) -> dict[str, np.ndarray]:
    words = Words.of(texts)
    vocab_stats = {
        "word_chars": pc.utf8_length(words.vocabulary),
        "n_symbols": pc.count_substring_regex(words.vocabulary, SYMBOL_PATTERN),
        "n_capital_words": pc.utf8_is_upper(words.vocabulary),
        "n_letterless_words": pc.invert(
            pc.match_substring_regex(words.vocabulary, r"\pL")
        ),
    }
    word_stats = {
        name: values.to_numpy(zero_copy_only=False)[words.codes]
        for name, values in vocab_stats.items()
    }
    word_stats["n_repeat_words"] = _in_repeated_window(words)
    return {"n_words": np.diff(words.bounds)} | {
        name: words.total_per_text(values) for name, values in word_stats.items()
    }


def _in_repeated_window(words: Words) -> np.ndarray:
    ngram_hashes = window_hashes(words.hashes(), REPEAT_WINDOW_WORDS)
    is_repeat_start = np.zeros(len(words.codes), bool)
    for start, end in pairwise(words.bounds.tolist()):
        if end - start > REPEAT_WINDOW_WORDS:
            order = (
                start + ngram_hashes[start : end - REPEAT_WINDOW_WORDS + 1].argsort()
            )
            duplicate_idx = np.flatnonzero(
                ngram_hashes[order[1:]] == ngram_hashes[order[:-1]]
            )
            is_repeat_start[order[duplicate_idx]] = is_repeat_start[
                order[duplicate_idx + 1]
            ] = True
    is_covered = is_repeat_start.copy()
    for offset in range(1, REPEAT_WINDOW_WORDS):
        is_covered[offset:] |= is_repeat_start[:-offset]
    return is_covered


def _line_counts(texts: pa.Array) -> dict[str, list[int]]:
    lines_per_text = [
        [line for line in text.split(b"\n") if line.strip()]
        for text in texts.cast(pa.large_binary()).to_pylist()
    ]
    return {
        "n_lines": [len(lines) for lines in lines_per_text],
        "n_dup_lines": [len(lines) - len(set(lines)) for lines in lines_per_text],
    }
