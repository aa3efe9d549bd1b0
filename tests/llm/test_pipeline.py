"""Test that each corpus pipeline stage applies its changes and leaves clean documents unchanged."""

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from tests.llm.texts import (
    EDGE_CASE_ROWS,
    make_documents_df,
    generate_text,
    to_sorted_tuples,
)
from tickscope.llm.corpus import stored, build_training_sample

# Fake credential used only for testing.
KEY = "04dbebab91ab85687d33eeaaf9ac699e1188f962"


def test_each_stage_produces_expected_output(spark):
    passage = generate_text(0, 60)
    texts = {
        1: f"{generate_text(1, 200)}<{passage}>",
        2: "12 345 !!!",
        3: f"{generate_text(1, 200)}<{passage}> more",
        4: f"{generate_text(4, 200)}[{passage}]",
        5: f"{generate_text(5, 50)} token={KEY}",
        6: passage,
        7: None,
    }
    expected_changes = {
        "language_id": {2: None, 7: None},
        "near_duplicates": {3: None},
        "repeated_passages": {4: f"{generate_text(4, 200)}[]", 6: None},
        "secrets": {5: f"{generate_text(5, 50)} token=[SECRET]"},
    }
    docs = make_documents_df(
        spark, [(*row, "xx") for row in texts.items()], clashing=True
    )
    docs = docs.withColumn("n_chars", F.length("text").cast("long"))
    expected_dtypes = docs.dtypes
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = stored(stage(spark, docs, ""))
        texts = {
            doc_id: text
            for doc_id, text in (texts | expected_changes[name]).items()
            if text
        }
        assert docs.dtypes == expected_dtypes
        expected = [(doc_id, text, len(text)) for doc_id, text in texts.items()]
        assert to_sorted_tuples(docs, "doc_id", "text", "n_chars") == expected
    packed_df = corpus_pipeline.pack_sequences(spark, docs, "")
    assert to_sorted_tuples(packed_df, "doc_id", "sequence_id") == [
        (1, 0),
        (4, 0),
        (5, 0),
    ]


@pytest.mark.parametrize(
    ("rows", "kept"), [(EDGE_CASE_ROWS, {-7, 4, 5, 8, 9}), ([], set())]
)
def test_pipeline_handles_edge_cases_and_empty_input(spark, rows, kept, tmp_path):
    make_documents_df(spark, rows, clashing=True).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    assert {
        row.doc_id for row in corpus_pipeline.run(spark, str(tmp_path)).collect()
    } == kept


def test_training_sample_is_bounded_and_invariant_to_duplicates_and_partitioning(spark):
    rows = [
        (n, generate_text(n, 100), "rare" if n < 3 else "common") for n in range(60)
    ]
    samples = [
        to_sorted_tuples(
            build_training_sample(docs.withColumnRenamed("lang", "label"), 20, 50),
            "label",
            "text",
        )
        for docs in (
            make_documents_df(spark, rows),
            make_documents_df(spark, rows + rows[:9] * 30).coalesce(1),
        )
    ]
    assert samples[0] == samples[1]
    assert [label for label, _ in samples[0]] == ["common"] * 17 + ["rare"] * 3
    assert {len(text) for _, text in samples[0]} == {50}
