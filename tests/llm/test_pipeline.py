"""End-to-end pipeline tests on a synthetic corpus with one case for each stage."""

import random
from collections import Counter

import corpus_pipeline
from airshed.llm.tables import read_table
from airshed.scratch import materialize
from tests.llm.corpora import generate_text, with_conflicting_columns
from tests.rows import make_arrow_table, append_table_file

SCHEMAS = {
    "documents": "doc_id bigint, text string, lang string, source string, n_chars bigint",
    "labels": "doc_id bigint, quality int, toxic int",
    "benchmark": "item_id bigint, text string",
}


def write_corpus(folder, **tables) -> str:
    for name, rows in tables.items():
        append_table_file(folder, name, make_arrow_table(rows, SCHEMAS[name]))
    return str(folder)


def test_each_stage_drops_only_expected_documents(spark, tmp_path):
    rng = random.Random(1)
    benchmark_text = generate_text(rng, 30)
    long_text = generate_text(rng, 30_000)
    texts = {doc_id: generate_text(rng, 100) for doc_id in range(300)}
    low_quality_ids = set(range(0, 300, 7))
    toxic_ids = set(range(1, 300, 7))
    texts |= {doc_id: texts[doc_id].replace(" ", "$$$ ") for doc_id in low_quality_ids}
    # "zonkhead" is a made-up insult.
    texts |= {doc_id: f"zonkhead {texts[doc_id]} zonkhead" for doc_id in toxic_ids}
    texts |= {
        300: texts[2],
        301: long_text,
        302: f"{long_text} ta",
        303: f"{generate_text(rng, 70)} {benchmark_text}",
    }
    data_dir = write_corpus(
        tmp_path,
        documents=[
            (doc_id, text, None, ("a", "a", "b", None)[doc_id % 4], None)
            for doc_id, text in [*texts.items(), (3, texts[3])]
        ],
        labels=[
            (doc_id, int(doc_id not in low_quality_ids), int(doc_id in toxic_ids))
            for doc_id in range(200)
        ],
        benchmark=[(1, benchmark_text)],
    )
    docs_df, expected_ids = with_conflicting_columns(
        read_table(spark, data_dir, "documents")
    ), set(texts)
    columns = docs_df.columns
    for (name, stage), dropped_ids in zip(
        corpus_pipeline.STAGES,
        (low_quality_ids, toxic_ids, {300, 302}, {303}),
        strict=False,
    ):
        docs_df, expected_ids = (
            materialize(stage(spark, docs_df, data_dir), name),
            expected_ids - dropped_ids,
        )
        assert docs_df.columns == columns
        assert {row.doc_id for row in docs_df.collect()} == expected_ids
    mix_rows = corpus_pipeline.mix_sources(spark, docs_df, data_dir).collect()
    assert len({(row.doc_id, row.epoch) for row in mix_rows}) == len(mix_rows)
    source_word_counts = Counter()
    total_words = sum(len(texts[doc_id].split()) for doc_id in expected_ids)
    for row in mix_rows:
        assert row.doc_id in expected_ids and row.text == texts[row.doc_id]
        source_word_counts[row.source] += len(row.text.split())
    assert source_word_counts[None] == 3 * 100 * sum(
        doc_id % 4 == 3 for doc_id in expected_ids
    )
    assert abs(source_word_counts.total() - total_words) <= 30_000 / 2


def test_stages_and_pipeline_handle_all_blank_corpus(spark, tmp_path):
    documents = [
        (1, None, None, None, None),
        (2, "", "en", "a", 0),
        (None, " ", None, "a", 1),
    ]
    data_dir = write_corpus(tmp_path, documents=documents, labels=[], benchmark=[])
    blank_df = read_table(spark, data_dir, "documents")
    assert [
        stage(spark, blank_df, data_dir).count() for _, stage in corpus_pipeline.STAGES
    ] == [0, 3, 1, 3, 0]
    assert corpus_pipeline.run(spark, data_dir).collect() == []
