"""Predefined jobs, each applying one operator to a full table in a corpus directory."""

from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from airshed.llm import (
    decontamination,
    language_model,
    mixing,
    quality,
    simhash,
    toxicity,
    warc,
)
from airshed.llm.tables import read_table, spread
from airshed.llm.token_counts import TokenCounter
from airshed.scratch import new_scratch_path

# Quality grades: junk, toxic prose and non-toxic prose.
JUNK, PROSE, CLEAN_PROSE = range(3)
SOURCE_WEIGHTS = (1, 2, 3)
SEGMENT_BYTES = 8192
# Matches a sentence or line with its trailing punctuation and whitespace. The matches cover the entire text.
SENTENCE_PATTERN = r"[^.!?\n]++[.!?\s]*+|[.!?\s]++"


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's likelihood under a language model trained on six of seven folds."""
    return language_model.score_documents(
        _read_documents(spark, data_dir), ~_is_held_out(folds=7)
    )


def quality_grades(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's expected grade and its probabilities of reaching ``PROSE`` and ``CLEAN_PROSE``."""
    grading = train_quality_model(spark, data_dir).grade(F.col("text")).alias("grading")
    return (
        _read_documents(spark, data_dir)
        .select("doc_id", _is_held_out(folds=4).alias("held_out"), grading)
        .selectExpr(
            "doc_id",
            "held_out",
            "grading.expected_grade",
            f"grading.at_least[{PROSE}] AS p_prose",
            f"grading.at_least[{CLEAN_PROSE}] AS p_clean_prose",
            "p_prose >= 0.5 AS selected",
        )
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity score and the spans of its toxic words."""
    assessment = (
        train_toxicity_model(spark, data_dir).assess(F.col("text")).alias("verdict")
    )
    scored = _read_documents(spark, data_dir).select(
        "doc_id", _is_held_out(folds=4).alias("held_out"), assessment
    )
    predicted = (
        (F.col("verdict.score") >= toxicity.THRESHOLD).cast("int").alias("predicted")
    )
    return scored.select(
        "doc_id",
        "held_out",
        "verdict.score",
        predicted,
        "verdict.toxic_words",
        "verdict.spans",
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash fingerprint and near-duplicate group."""
    return simhash.near_duplicate_groups(_read_documents(spark, data_dir))


def archived_pages(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write all pages to WARC files with deduplicated payloads, then read them back and return the page index."""
    warc_dir = out_dir or new_scratch_path(spark, "warc")
    warc.write_warc(
        spread(read_table(spark, data_dir, "pages")), warc_dir, SEGMENT_BYTES
    )
    return warc.page_index(warc.read_warc(spark, warc_dir))


def sentence_token_counts(
    spark: SparkSession, data_dir: str, vocabulary_path: str | None = None
) -> DataFrame:
    """Count each document's tokens, in total and per sentence."""
    counts = TokenCounter.from_file(vocabulary_path).by_field(
        F.regexp_extract_all("text", F.lit(SENTENCE_PATTERN), 0)
    )
    return (
        _read_documents(spark, data_dir)
        .select("doc_id", counts.alias("counts"))
        .select("doc_id", "counts.*")
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return how many words each document contributes to a corpus-sized mix, capped at three epochs per source."""
    documents = _read_documents(spark, data_dir)
    mix_plan = mixing.plan_mix(
        documents, mixing.assign_cyclic_weights(documents, SOURCE_WEIGHTS)
    )
    return mix_plan.selectExpr(
        "doc_id",
        "size",
        "source_size",
        "target",
        "size * repetitions AS taken",
        "repetitions",
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's overlap with the benchmark and a digest of the matched item ids."""
    marked = decontamination.mark_contamination(
        _read_documents(spark, data_dir), read_table(spark, data_dir, "benchmark")
    )
    item_ids = F.array_sort(F.col("item_ids").cast("array<string>"))
    return marked.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size(item_ids).cast("bigint").alias("n_items"),
        F.sha2(F.array_join(item_ids, ","), 256).alias("items_sha256"),
        "contaminated",
    )


def train_quality_model(spark: SparkSession, data_dir: str) -> quality.QualityModel:
    """Train a three-grade model on the ``quality`` and ``toxic`` labels, holding out a quarter of them."""
    prose_grade = F.when(F.col("toxic") == 0, CLEAN_PROSE).when(
        F.col("toxic") == 1, PROSE
    )
    grade = F.when(F.col("quality") == 0, JUNK).when(F.col("quality") == 1, prose_grade)
    ratings = _read_training_labels(spark, data_dir).withColumn("grade", grade)
    return quality.fit_quality(
        read_table(spark, data_dir, "documents"), ratings, n_grades=CLEAN_PROSE + 1
    )


def train_toxicity_model(spark: SparkSession, data_dir: str) -> toxicity.ToxicityModel:
    """Train a toxicity model on the ``toxic`` labels, holding out a quarter of them."""
    return toxicity.fit_on_documents(
        read_table(spark, data_dir, "documents"), _read_training_labels(spark, data_dir)
    )


def load_reference_sql(name: str) -> str:
    """Load the DuckDB reference query from ``<name>.sql``. It reproduces as much of a result as SQL can express."""
    return Path(__file__).with_name(f"{name}.sql").read_text()


def _read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return spread(read_table(spark, data_dir, "documents"))


def _read_training_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "labels").filter(~_is_held_out(folds=4))


def _is_held_out(folds: int) -> Column:
    """Return whether a document is in the holdout fold, one of ``folds`` assigned by hashing ``doc_id`` alone."""
    return F.crc32(F.col("doc_id").cast("string")) % folds == 2
