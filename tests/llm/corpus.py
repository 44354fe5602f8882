"""Small test corpora and pure-Python reference implementations of several operators. All texts are synthetic."""

import random
import re
from collections.abc import Iterable, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

DOCUMENT_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "text": pa.string(),
        "lang": pa.string(),
        "source": pa.string(),
        "n_chars": pa.int64(),
    }
)

EDGE_CASE_TEXTS = (
    None,
    "",
    " \t\r\n\x0b\x0c",
    "one",
    " One  two\tthree\r\n\nfour ",
    "no break space\x1c\x85 stays \x00 inside",
    "東京 🛫 ÉCOLE ΟΔΟΣ é ́x it's 'd 2024",
    "x" * 5000,
)

# Column names that the operators use internally.
CLASHING_NAMES = (
    "row",
    "size",
    "copies",
    "kept",
    "rule",
    "counts",
    "n_words",
    "node",
    "dropped",
    "a.b `c`",
)


def table(
    spark: SparkSession,
    schema: pa.Schema,
    rows: Iterable[Sequence],
    partitions: int = 2,
) -> DataFrame:
    """Create a DataFrame from ``rows``, preserving their order."""
    records = [dict(zip(schema.names, row)) for row in rows]
    return spark.createDataFrame(pa.Table.from_pylist(records, schema)).coalesce(
        partitions
    )


def documents(spark: SparkSession, *rows: Sequence, partitions: int = 2) -> DataFrame:
    """Create a DataFrame of documents from ``(doc_id, text)`` or ``(doc_id, text, source)`` tuples."""
    records = [
        (doc_id, text, "en", (*source, "web")[0], len(text or ""))
        for doc_id, text, *source in rows
    ]
    return table(spark, DOCUMENT_SCHEMA, records, partitions)


def with_clashing_columns(df: DataFrame) -> DataFrame:
    """Add a column for each of the ``CLASHING_NAMES``."""
    return df.selectExpr(
        "*", *(f"'mine' AS `{name.replace('`', '``')}`" for name in CLASHING_NAMES)
    )


def make_random_text(seed: object, n_words: int = 100) -> str:
    """Generate random words from a vocabulary large enough that texts with different seeds share no phrase."""
    rng = random.Random(str(seed))
    return " ".join(
        "".join(rng.choices("abcdefghilmnoprstu", k=rng.randint(3, 8)))
        for _ in range(n_words)
    )


def replace_words(text: str, *positions: int, mark: object = "") -> str:
    """Replace the words at ``positions`` with placeholders suffixed with ``mark``."""
    return " ".join(
        f"edit{index}x{mark}" if index in positions else word
        for index, word in enumerate(text.split(" "))
    )


def split_words(text: str | None) -> list[str]:
    """Split ``text`` into words on ASCII whitespace."""
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def reference_connected_components(
    ids: Iterable[int], edges: Iterable[tuple[int, int]]
) -> dict[int, int]:
    """Map each ID to the smallest ID in its connected component."""
    components = {node: {node} for node in ids}
    for src, dst in edges:
        if components[src] is not components[dst]:
            merged = components[src] | components[dst]
            components |= dict.fromkeys(merged, merged)
    return {node: min(component) for node, component in components.items()}
