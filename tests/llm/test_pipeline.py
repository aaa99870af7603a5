"""Tests that each pipeline stage removes exactly the documents seeded for it."""

import corpus_pipeline
from portcullis.operators.lineage import materialize
from portcullis.sources.frames import literal_frame
from tests.llm.corpus import (
    BENCHMARK_SCHEMA,
    LABELS_SCHEMA,
    EDGE_CASE_TEXTS,
    make_documents_df,
    replace_random_words,
    generate_text,
    with_conflicting_columns,
)
from tests.llm.test_toxicity import generate_toxic_text


def write_corpus(spark, corpus_dir, rows, labels, benchmark_rows) -> str:
    with_conflicting_columns(make_documents_df(spark, rows)).write.parquet(
        f"{corpus_dir}/documents.parquet"
    )
    literal_frame(spark, labels, LABELS_SCHEMA).write.parquet(
        f"{corpus_dir}/labels.parquet"
    )
    literal_frame(spark, benchmark_rows, BENCHMARK_SCHEMA).write.parquet(
        f"{corpus_dir}/benchmark.parquet"
    )
    return str(corpus_dir)


def test_each_stage_removes_only_expected_documents(
    spark, chance, tmp_path, expected_ids
):
    clean_texts = [generate_text(chance, 150) for _ in range(100)]
    benchmark_text = generate_text(chance, 12)
    rejects_by_stage = {
        "toxicity": dict(
            enumerate((generate_toxic_text(chance) for _ in range(40)), 100)
        ),
        "quality_rules": dict(
            enumerate([*EDGE_CASE_TEXTS, "spam " * 99, clean_texts[2].upper()], 200)
        ),
        "near_duplicates": {
            300: clean_texts[0],
            301: replace_random_words(chance, clean_texts[1], 2),
        },
        "decontamination": {
            400: f"{generate_text(chance, 70)} {benchmark_text} {generate_text(chance, 70)}"
        },
    }
    rows = [
        *enumerate(clean_texts),
        (5, clean_texts[5]),
        (None, generate_text(chance, 40_000), None, None),
    ]
    rows += [row for rejects in rejects_by_stage.values() for row in rejects.items()]
    labels = [(doc_id, 1, int(doc_id >= 100)) for doc_id in range(20, 130)]
    corpus_dir = write_corpus(spark, tmp_path, rows, labels, [(1, benchmark_text)])

    documents_df = input_df = spark.read.parquet(f"{corpus_dir}/documents.parquet")
    remaining_texts = {doc_id: text for doc_id, text, *_ in rows}
    *filter_stages, (_, tokenize) = corpus_pipeline.STAGES
    for name, stage in filter_stages:
        documents_df = materialize(stage(spark, documents_df, corpus_dir))
        remaining_texts = {
            doc_id: text
            for doc_id, text in remaining_texts.items()
            if doc_id not in rejects_by_stage[name]
        }
        assert documents_df.dtypes == input_df.dtypes
        assert (
            dict(documents_df.select("doc_id", "text").collect()).keys()
            == remaining_texts.keys()
        )
    tokenized_rows = tokenize(spark, documents_df, corpus_dir).collect()
    assert len(tokenized_rows) == len(remaining_texts)
    assert all(row.round_trip for row in tokenized_rows)
    assert all(
        row.token_ids == expected_ids(remaining_texts[row.doc_id])
        for row in tokenized_rows
    )


def test_pipeline_handles_empty_tables(spark, tmp_path):
    result_df = corpus_pipeline.run(spark, write_corpus(spark, tmp_path, [], [], []))
    assert result_df.collect() == [] and "token_ids" in result_df.columns
