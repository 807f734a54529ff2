"""Small test corpora. All texts, insults and chat turns in this directory are synthetic."""

import random
import re
from collections.abc import Iterable

import duckdb
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from airshed.llm.queries import load_reference_sql
from tests.rows import make_df

# Null, empty and blank texts, unusual casing and whitespace, non-BMP characters, and one very long word.
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n\x0b\x0c\r",
    "One",
    "one ",
    "ÉCOLE École İ ΣΑΣ",
    "a b\x1cc\x85d \0 e f",
    "🙂 naïve 日本語, 🙂🙂!",
    "x" * 70_000,
]
# Column names used internally by operators and their joins.
CONFLICTING_COLUMNS = (
    "key",
    "row",
    "salt",
    "ways",
    "code",
    "size",
    "target",
    "spans",
    "n_hit",
    "score",
    "epoch",
    "odd.name",
)


def generate_text(rng: random.Random, n_words: int) -> str:
    syllables = ["ta", "re", "in", "ol", "ku", "me", "ad", "si", "po", "lu", "né", "or"]
    return " ".join(
        "".join(rng.choices(syllables, k=rng.randint(1, 3))) for _ in range(n_words)
    )


def documents(spark: SparkSession, texts: Iterable[str | None]) -> DataFrame:
    return make_df(spark, enumerate(texts), "doc_id bigint, text string")


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.withColumns({name: F.lit("mine") for name in CONFLICTING_COLUMNS})


def collect_sorted_by_id(df: DataFrame) -> list:
    return sorted(df.collect(), key=lambda row: row.doc_id)


def words_of(text: str | None, pattern: str = r"[^\x20\x09-\x0D]+") -> list[str]:
    return re.findall(pattern, (text or "").encode().lower().decode())


def run_reference_sql(name: str, data_dir: str) -> list[tuple]:
    with duckdb.connect() as connection:
        for table in ("documents", "benchmark", "pages"):
            connection.read_parquet(f"{data_dir}/{table}.parquet").create_view(table)
        return connection.sql(load_reference_sql(name)).fetchall()
