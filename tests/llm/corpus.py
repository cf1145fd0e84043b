"""Synthetic data and assertion helpers for the corpus operator tests."""

import random
from pathlib import Path

import duckdb
from pyspark.sql import functions as F

from tests.support import assert_same_rows, rows
from tidepress.session import create_local_df

# Column names that collide with the operators' intermediate columns.
CONFLICTING_COLUMNS = "row key keys check size line lines place rank draw words piece host node _salt".split()

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n",
    "\n\n",
    "?!",
    "7",
    "é",
    "a\0b",
    "İ ǅ ß K",
    "🙂 x\u00a0y",
    "A b\r\nc",
]


def generate_text(seed, num_words):
    """Generate deterministic text from random words mixed with common stop words."""
    rng = random.Random(seed)
    return " ".join(
        (
            rng.choice(["the", "of", "and", "to"])
            if rng.random() < 0.25
            else "".join(rng.choices("abcdefghiklmnoprstu", k=rng.randint(3, 11)))
        )
        for _ in range(num_words)
    )


def perturb_words(text, seed, num_edits):
    """Apply `num_edits` random word substitutions, insertions or deletions."""
    rng, words = random.Random(seed), text.split()
    for _ in range(num_edits):
        pos = rng.randrange(len(words))
        new_word = f"new{rng.randrange(10**6)}"
        words[pos : pos + 1] = rng.choice([[new_word], [new_word, words[pos]], []])
    return " ".join(words)


def documents(spark, texts, num_partitions=3):
    """Build a DataFrame from `(doc_id, text)` tuples or from texts with their index as the ID."""
    records = [
        text if isinstance(text, tuple) else (n, text) for n, text in enumerate(texts)
    ]
    return create_local_df(spark, "doc_id bigint, text string", records).repartition(
        num_partitions
    )


def with_conflicting_columns(df):
    """Add the conflicting columns and a dotted column, each with its name as its value."""
    return df.select(
        "*", *(F.lit(name).alias(name) for name in (*CONFLICTING_COLUMNS, "a.b"))
    )


def assert_conflicting_columns_preserved(result_df, replaced=()):
    preserved_columns = [
        name for name in (*CONFLICTING_COLUMNS, "a.b") if name not in replaced
    ]
    assert set(
        rows(result_df.select(*(f"`{name}`" for name in preserved_columns)))
    ) == {tuple(preserved_columns)}


def assert_matches_sql(result_df, data_dir, sql):
    connection = duckdb.connect()
    for name in ("documents", "embeddings", "pages"):
        connection.execute(
            f"CREATE VIEW {name} AS FROM '{Path(data_dir, name)}.parquet'"
        )
    expected = connection.sql(sql)
    spark_types = {"VARCHAR": "string", "INTEGER": "int", "BIGINT": "bigint"}
    assert result_df.dtypes == [
        (c, spark_types[str(t)]) for c, t in zip(expected.columns, expected.types)
    ]
    assert_same_rows(rows(result_df), expected.fetchall())
