"""Builders for small test corpora. All texts in these tests are synthetic."""

import random
import re
from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tests.rows import table

SCHEMA = "doc_id bigint, text string, lang string, source string, n_chars bigint"

# Null, empty, blank and non-alphabetic texts, unusual whitespace, one very long word and one very long text.
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "12 + 34 = ?",
    "One\N{NO-BREAK SPACE}word\x1c\x85still",
    " \nÉ é\x00 😀 \n",
    "x" * 3000,
    " ".join(f"long{i % 9973}" for i in range(150_000)),
]

# Column names that the operators use internally.
CLASHING_NAMES = """key record rank size hash bucket address bytes links repeats repeats_key dropped number stream place
    dealt node group tile others Record_ a.b""".split()


def make_documents(
    spark: SparkSession, texts: Iterable[str | None], **columns: Sequence
) -> DataFrame:
    """Build a three-partition DataFrame of documents, numbered from 0 unless ``columns`` supplies ``doc_id``."""
    rows = [
        {
            "doc_id": i,
            "text": text,
            **{name: values[i] for name, values in columns.items()},
        }
        for i, text in enumerate(texts)
    ]
    return table(spark, SCHEMA, rows).coalesce(3)


def with_clashing_columns(df: DataFrame, *output_columns: str) -> DataFrame:
    """Add columns that collide with operator-internal names and ``output_columns``, each set to its own name."""
    return df.withColumns(
        {name: F.lit(name) for name in [*CLASHING_NAMES, *output_columns]}
    )


def assert_columns_preserved(rows: Iterable[dict]) -> None:
    """Assert that the ``CLASHING_NAMES`` columns passed through unchanged."""
    for row in rows:
        assert [row[name] for name in CLASHING_NAMES] == CLASHING_NAMES


def random_words(
    rng: random.Random, num_words: int, vocab_size: int = 5000
) -> list[str]:
    """Sample ``num_words`` words from a synthetic vocabulary, with replacement."""
    return [f"w{rng.randrange(vocab_size)}" for _ in range(num_words)]


def split_words(text: str | None) -> list[str]:
    """Split text into words on ASCII whitespace (reference implementation)."""
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def ascii_lower(text: str) -> str:
    """Lowercase ASCII letters only."""
    return text.encode().lower().decode()


def reference_component_ids(
    num_nodes: int, edges: Iterable[tuple[int, int]]
) -> list[int]:
    """Return the minimum node id in each node's connected component."""
    labels = list(range(num_nodes))
    for a, b in edges:
        low, high = sorted((labels[a], labels[b]))
        if low != high:
            labels = [low if label == high else label for label in labels]
    return labels
