"""Test language identification: forward-backward against brute force, and held-out accuracy."""

from itertools import pairwise, product

import numpy as np
import pytest

from tests.llm.texts import (
    EDGE_CASE_ROWS,
    make_documents_df,
    generate_text,
    to_sorted_tuples,
)
from tickscope.llm import language, queries
from tickscope.llm.crf import forward_backward

# Two synthetic languages that share one syllable.
SYLLABLES = {"north": "sk brr tho ng ka", "south": "ia lé mo nu ka"}


@pytest.fixture(scope="module")
def model(spark):
    rows = [
        (n, generate_text(n, 80, SYLLABLES[lang]), lang)
        for n, lang in enumerate([*SYLLABLES] * 20)
    ]
    rows += [(None, None, "none"), (98, "123", "digits"), (99, "unlabelled", None)]
    return language.train_language_identifier(make_documents_df(spark, rows))


def test_forward_backward_matches_brute_force():
    rng = np.random.default_rng(0)
    offsets = np.array([0, 3, 3, 4, 9])
    potentials = rng.random((9, 3), np.float32)
    transitions = rng.normal(size=(3, 3))
    marginals = np.zeros((9, 3))
    transition_counts = np.zeros((3, 3))
    for start, end in pairwise(offsets):
        positions = np.arange(start, end)
        paths = [np.array(path, int) for path in product(range(3), repeat=end - start)]
        weights = np.exp([transitions[path[:-1], path[1:]].sum() for path in paths])
        weights *= [potentials[positions, path].prod() for path in paths]
        for path, probability in zip(paths, weights / weights.sum()):
            marginals[positions, path] += probability
            np.add.at(transition_counts, (path[:-1], path[1:]), probability)
    actual = forward_backward(potentials, np.arange(9), offsets, transitions)
    assert actual[0] == pytest.approx(marginals, abs=1e-5)
    assert actual[1] == pytest.approx(transition_counts, abs=1e-5)


def test_detects_language_switch_at_correct_word(spark, model):
    north_text, south_text = (
        generate_text(77, n_words, SYLLABLES[lang])
        for lang, n_words in zip(SYLLABLES, (29, 9))
    )
    docs = make_documents_df(
        spark, [(1, f"{north_text} thong 42 monu {south_text.upper()}!")]
    )
    row = language.identify_languages(docs, model).first()
    assert model.languages == ("north", "south")
    assert [tuple(span) for span in row.lang_spans] == [
        ("north", 0, 30),
        ("south", 30, 40),
    ]
    assert (row.lang_pred, row.lang_score) == ("north", pytest.approx(0.75, abs=0.02))


def test_ambiguous_word_is_labeled_from_context(spark, model):
    docs = make_documents_df(spark, [(1, "skbrr ka thong"), (2, "monu ka ialé")])
    spans = to_sorted_tuples(
        language.identify_languages(docs, model), "doc_id", "lang_spans.lang"
    )
    assert spans == [(1, ["north"]), (2, ["south"])]


def test_only_texts_without_letters_are_undetermined(odd_docs, model):
    rows = language.identify_languages(odd_docs, model).collect()
    assert len(rows) == len(EDGE_CASE_ROWS)
    for row in rows:
        assert (row.lang_pred != "und") == any(map(str.isalpha, row.text or ""))
        assert 0.5 <= row.lang_score <= 1 or (row.lang_pred, row.lang_score) == (
            "und",
            0,
        )


def test_handles_single_language_and_empty_models(spark, odd_docs, no_docs):
    single_lang_model = language.train_language_identifier(
        make_documents_df(spark, [(1, "word", "only")])
    )
    assert language.identify_languages(no_docs, single_lang_model).count() == 0
    for trained_model, expected_langs in (single_lang_model, {"only"}), (
        language.train_language_identifier(no_docs),
        set(),
    ):
        predictions = language.identify_languages(odd_docs, trained_model).collect()
        assert {row.lang_pred for row in predictions} == {"und", *expected_langs}


def test_held_out_accuracy(spark, larger_dir, recorded_docs):
    result_df = queries.document_languages(spark, larger_dir).join(
        recorded_docs, "doc_id"
    )
    pairs = to_sorted_tuples(result_df.where("held_out"), "lang", "lang_pred")
    assert (
        len(pairs) > 200
        and np.mean([label == prediction for label, prediction in pairs]) > 0.98
    )
