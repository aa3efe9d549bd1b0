"""Tests for toxicity scoring on unseen texts. The insults are synthetic words."""

import random

import pytest
from pyspark.sql import functions as F

from tests.llm.texts import (
    EDGE_CASE_ROWS,
    make_documents_df,
    generate_text,
    to_sorted_tuples,
)
from tickscope.llm import queries, toxicity
from tickscope.llm.corpus import is_held_out
from tickscope.plans.inputs import load_table

INSULTS = ["grobnik", "Zulf!", "wretchling", "blarg,"]
LABELS_SCHEMA = "doc_id long, toxic int"


def make_example(seed):
    """Return a (doc_id, text) row. Every fifth seed gets one insult per 50 words."""
    rng = random.Random(seed)
    words = generate_text(seed, rng.randint(50, 400)).split()
    for position in rng.sample(
        range(len(words)), len(words) // 50 if seed % 5 == 0 else 0
    ):
        words[position] = rng.choice(INSULTS)
    return seed, " ".join(words)


@pytest.fixture(scope="module")
def model(spark):
    labels = [(n, int(n % 5 == 0)) for n in range(300)] + [(None, 1), (1, None), (5, 0)]
    docs_df = make_documents_df(
        spark, [make_example(n) for n in range(300)], clashing=True
    )
    return toxicity.train_toxicity_model(
        docs_df, spark.createDataFrame(labels, LABELS_SCHEMA)
    )


def test_classifies_unseen_texts(spark, model):
    docs_df = make_documents_df(spark, [make_example(n) for n in range(1000, 1200)])
    scores = to_sorted_tuples(
        toxicity.score_toxicity(docs_df, model), "doc_id", "toxicity"
    )
    assert [score >= 0.3 for _, score in scores] == [n % 5 == 0 for n, _ in scores]


def test_detects_insult_at_end_of_long_text(spark, model):
    docs_df = make_documents_df(
        spark, [(1, f"{generate_text(1, 32_000)} {INSULTS[0]}")]
    )
    assert toxicity.score_toxicity(docs_df, model).first().toxic_windows == 1


def test_toxic_passage_is_not_diluted_by_long_text(spark, tmp_path):
    # The longest non-toxic texts each contain one insult, which biases the model towards
    # discounting insults in long texts.
    hard_negatives = [
        (n, f"{generate_text(n, 550)} {INSULTS[n % 4]}") for n in range(600, 640)
    ]
    labelled_rows = [make_example(n) for n in range(600)] + hard_negatives
    labels = [(n, int(n < 600 and n % 5 == 0)) for n, _ in labelled_rows]
    filler = generate_text(1, 20_000)
    passage = " ".join(f"{generate_text(n, 15)} {INSULTS[n % 4]}" for n in range(5))
    texts = [passage, f"{filler} {passage}", f"{passage} {filler}", filler]
    docs_df = make_documents_df(spark, [*labelled_rows, *enumerate(texts, 1000)])
    docs_df.write.parquet(str(tmp_path / "documents.parquet"))
    spark.createDataFrame(labels, LABELS_SCHEMA).write.parquet(
        str(tmp_path / "labels.parquet")
    )

    result_df = queries.toxicity_scores(spark, str(tmp_path)).where("doc_id >= 1000")
    assert to_sorted_tuples(result_df, "doc_id", "predicted") == [
        (1000, 1),
        (1001, 1),
        (1002, 1),
        (1003, 0),
    ]


def test_training_does_not_truncate_long_texts(spark):
    def make_text(seed):
        return f"{generate_text(seed, 4_000)} {' '.join(INSULTS) if seed % 2 else ''}"

    labels_df = spark.createDataFrame([(n, n % 2) for n in range(60)], LABELS_SCHEMA)
    docs_df = make_documents_df(spark, [(n, make_text(n)) for n in range(64)])
    scored_df = toxicity.score_toxicity(
        docs_df, toxicity.train_toxicity_model(docs_df, labels_df)
    )
    scores = to_sorted_tuples(scored_df.where("doc_id >= 60"), "doc_id", "toxicity")
    assert [score >= 0.3 for _, score in scores] == [False, True, False, True]


def test_edge_case_rows_are_preserved_and_not_toxic(odd_docs, no_docs, model):
    scores = [
        row.toxicity for row in toxicity.score_toxicity(odd_docs, model).collect()
    ]
    assert len(scores) == len(EDGE_CASE_ROWS) and all(
        0 <= score < 0.3 for score in scores
    )
    assert toxicity.score_toxicity(no_docs, model).count() == 0


@pytest.mark.parametrize(
    ("labels", "score"), [([], 0), ([(4, 1)], 1), ([(4, 0), (77, 1)], 0.5)]
)
def test_falls_back_to_class_prior_when_a_class_is_missing(
    spark, odd_docs, labels, score
):
    fallback_model = toxicity.train_toxicity_model(
        odd_docs, spark.createDataFrame(labels, LABELS_SCHEMA)
    )
    scores = [
        row.toxicity
        for row in toxicity.score_toxicity(odd_docs, fallback_model).collect()
    ]
    assert scores == pytest.approx([score] * len(EDGE_CASE_ROWS), abs=1e-5)


def test_query_is_accurate_without_leaking_held_out_labels(spark, larger_dir, tmp_path):
    labels_df = load_table(spark, larger_dir, "labels")
    flipped_label = F.when(is_held_out(folds=4), 1 - F.col("toxic")).otherwise(
        F.col("toxic")
    )
    labels_df.withColumn("toxic", flipped_label).write.parquet(
        str(tmp_path / "labels.parquet")
    )
    load_table(spark, larger_dir, "documents").write.parquet(
        str(tmp_path / "documents.parquet")
    )

    result_df = queries.toxicity_scores(spark, larger_dir)
    assert to_sorted_tuples(
        queries.toxicity_scores(spark, str(tmp_path)), "*"
    ) == to_sorted_tuples(result_df, "*")
    pairs = to_sorted_tuples(
        result_df.where("held_out").join(labels_df, "doc_id"), "toxic", "predicted"
    )
    assert pairs.count((1, 1)) >= pairs.count((1, 0)) and pairs.count((0, 1)) <= 2
