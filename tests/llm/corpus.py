"""Helpers for building small test corpora for the text operators. All texts are synthetic."""

import hashlib
import random

import pyarrow as pa
import pyarrow.parquet as pq

# Column names that the operators use internally.
CONFLICTING_COLUMNS = (
    "score",
    "spans",
    "words",
    "size",
    "row",
    "count",
    "root",
    "copy",
    "document",
    "unit",
    "_key_hash",
)


def documents(spark, rows, schema="doc_id bigint, text string"):
    """Create a DataFrame from the rows, with extra columns that collide with the operators' column names."""
    return (
        spark.createDataFrame(rows, schema)
        .coalesce(2)
        .selectExpr("*", *(f"'own' AS `{name}`" for name in CONFLICTING_COLUMNS))
    )


def random_text(seed, n_words):
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices("abcdefghiklmnoprstuvé", k=rng.randint(2, 8)))
        for _ in range(n_words)
    )


def replace_random_words(text, seed, n_replacements):
    rng, words = random.Random(seed), text.split()
    for index in rng.sample(range(len(words)), n_replacements):
        words[index] = f"x{seed}y{index}"
    return " ".join(words)


def read_table_rows(data_dir, name, *columns):
    table = pq.read_table(f"{data_dir}/{name}.parquet", columns=list(columns))
    return [tuple(row.values()) for row in table.to_pylist()]


def write_table(data_dir, name, **columns):
    pq.write_table(pa.table(columns), data_dir / f"{name}.parquet")


def sha256(text):
    return hashlib.sha256(text.encode() if isinstance(text, str) else text).hexdigest()
