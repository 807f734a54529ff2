"""Build a training mix from raw documents: ``python corpus_pipeline.py <folder of tables> <output folder>``.

Each stage consumes the full output of the previous one. The first four only filter rows and preserve the schema.
All stages accept empty input and treat null text as an empty string.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from airshed.llm import decontamination, mixing, queries, simhash
from airshed.llm.tables import read_table, spread
from airshed.scratch import materialize
from airshed.session import build_session


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop empty documents and those scored as more likely junk than prose. Identical texts get the same result."""
    return queries.train_quality_model(spark, sf_dir).select(
        docs, min_grade=queries.PROSE
    )


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents at or above the toxicity threshold. Identical texts get the same result; empty texts are kept."""
    return queries.train_toxicity_model(spark, sf_dir).drop_toxic(docs)


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the lowest-ID document in each near-duplicate cluster. Repeated rows and empty texts count as duplicates."""
    return simhash.drop_near_duplicates(docs, max_distance=2, shingle_words=3)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are at least 5% benchmark text. Empty documents are kept."""
    packed = docs.select("doc_id", "text", F.struct("*").alias("document"))
    flagged = decontamination.mark_contamination(
        packed, read_table(spark, sf_dir, "benchmark")
    )
    return flagged.filter("NOT contaminated").select("document.*")


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per document for each ``epoch`` it is sampled in. Null is treated as a separate source."""
    packed = docs.select(
        "doc_id", "text", "source", F.struct("*").dropFields("epoch").alias("document")
    )
    mix_plan = mixing.plan_mix(
        packed, mixing.assign_cyclic_weights(docs, queries.SOURCE_WEIGHTS)
    )
    return mixing.repeat_documents(mix_plan).select("document.*", "epoch")


STAGES = [
    ("quality", keep_good_quality),
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", drop_contaminated),
    ("mixing", mix_sources),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to ``documents``, materializing each stage's output to Parquet for the next to read."""
    docs = spread(read_table(spark, sf_dir, "documents"))
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), name)
    return docs


if __name__ == "__main__":
    parser = argparse.ArgumentParser(
        description="Filter, deduplicate, decontaminate and mix a corpus."
    )
    parser.add_argument(
        "tables",
        help="folder with documents.parquet, labels.parquet and benchmark.parquet",
    )
    parser.add_argument("out", help="new folder for the mix")
    arguments = parser.parse_args()
    run(build_session(), arguments.tables).write.parquet(arguments.out)
