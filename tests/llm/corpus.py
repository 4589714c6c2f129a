"""Helpers for building small test corpora. All text is synthetic."""

import random
from pathlib import Path

import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tests.support import create_arrow_table, table

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
PAGES_SCHEMA = "page_id long, url string, html string"
BENCHMARK_SCHEMA = "item_id long, text string"

# Synthetic languages, each with its own set of syllables.
SYLLABLES = {
    "aa": "ka ki ku ma mi na no ra ru ta to ya".split(),
    "bb": "sch ein ung ber ach tz lich ver ü ge st".split(),
    "cc": "ció ado es os ll que ñ mente ar rr ue".split(),
    "dd": "да ни ко ст ов при ль ть ра же".split(),
}


def prose(rng: random.Random, n_words: int, language: str = "aa") -> str:
    """Generate a text of ``n_words`` random words in a synthetic language."""
    syllables = SYLLABLES[language]
    return " ".join(
        "".join(rng.choices(syllables, k=rng.randint(2, 4))) for _ in range(n_words)
    )


def create_text_df(spark: SparkSession, texts: list) -> DataFrame:
    """Create a DataFrame of ``doc_id`` and ``text``, with sequential IDs starting at 0."""
    return table(spark, "doc_id long, text string", list(enumerate(texts)))


def collect_by_id(df: DataFrame, *columns: str) -> list:
    """Collect one column as values, or several as tuples, sorted by the first column of ``df``."""
    sorted_rows = sorted(
        df.select(df.columns[0], *columns).collect(), key=lambda row: row[0]
    )
    return [row[1] if len(columns) == 1 else tuple(row[1:]) for row in sorted_rows]


def add_conflicting_columns(df: DataFrame, *names: str) -> DataFrame:
    """Add columns set to "extra" whose names collide with those the operators use."""
    common_names = (
        "id count row_key cuts parts line content node size doc found rest _place a.b"
    )
    return df.withColumns(
        dict.fromkeys([*common_names.split(), *names], F.lit("extra"))
    )


def write_corpus(data_dir: Path, documents=(), pages=(), benchmark=()) -> str:
    """Write the three corpus tables as Parquet and return the directory."""
    for name, schema, rows in (
        ("documents", DOCUMENTS_SCHEMA, documents),
        ("pages", PAGES_SCHEMA, pages),
        ("benchmark", BENCHMARK_SCHEMA, benchmark),
    ):
        pq.write_table(
            create_arrow_table(StructType.fromDDL(schema), rows),
            data_dir / f"{name}.parquet",
        )
    return str(data_dir)
