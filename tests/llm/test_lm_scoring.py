"""Test language model counts against a Python reference, and context-mixing probabilities."""

import math
import zlib
from collections import Counter
from dataclasses import replace

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.texts import (
    EDGE_CASE_ROWS,
    make_documents_df,
    sort_rows,
    generate_text,
    to_sorted_tuples,
    tokenize_words,
)
from tickscope.llm import context_mixing, lm_scoring, queries
from tickscope.llm.context_mixing import (
    Mixer,
    Predictors,
    unpack_last_byte,
    compute_code_lengths,
    extract_ngrams,
)


@pytest.fixture(scope="module")
def model(spark):
    rows = [(seed, generate_text(seed, 300) + " one two" * 20) for seed in range(100)]
    return lm_scoring.train_mixing_model(make_documents_df(spark, rows))


def build_predictors(model):
    """Build predictors from the full, unsharded n-gram table."""
    table = model.grams.toArrow()
    return Predictors(
        table["gram"].to_numpy().view(np.uint64), table["count"].to_numpy()
    )


def compute_text_bits(model, *texts, mixer=None):
    ngrams = np.unique(extract_ngrams(pa.array(texts))[0])
    mixer = mixer or model.mixer
    mixed_log_odds = context_mixing.compute_mixed_log_odds(
        ngrams, build_predictors(model), mixer
    )
    return compute_code_lengths(pa.array(texts), ngrams, mixed_log_odds, mixer)[0]


def compute_byte_probabilities(model, ngrams):
    """Return the probability of each n-gram's last byte, without online adaptation."""
    inputs, gates = context_mixing.decode_states(
        build_predictors(model).states(ngrams), ngrams, False
    )
    _, log_odds, _ = model.mixer.predict(inputs, gates, ngrams)
    return (
        1 / (1 + np.exp(np.where(unpack_last_byte(ngrams), -log_odds, log_odds)))
    ).prod(axis=1)


def test_next_byte_probabilities_sum_to_one(model):
    ngrams = np.arange(256, dtype=np.uint64) | int.from_bytes(b" kalo\0")
    assert compute_byte_probabilities(model, ngrams).sum() == pytest.approx(1, abs=1e-4)


def test_short_text_code_length_matches_byte_probabilities(model):
    ngrams, _ = extract_ngrams(pa.array(["  Kalo \t MI "]))
    assert bytes(ngrams.astype(np.uint8)) == b"kalo mi\n"
    assert compute_text_bits(model, "kalo mi") == pytest.approx(
        -np.log2(compute_byte_probabilities(model, ngrams)).sum(), rel=1e-4
    )


def test_mixer_training_and_online_adaptation_reduce_code_length(model):
    in_domain_text = generate_text(999, 500)
    reversed_text = generate_text(999, 500)[::-1]
    assert compute_text_bits(model, in_domain_text) < compute_text_bits(
        model, in_domain_text, mixer=Mixer.untrained()
    )
    unadapted_bits = -np.log2(
        compute_byte_probabilities(model, extract_ngrams(pa.array([reversed_text]))[0])
    ).sum()
    assert (
        compute_text_bits(model, in_domain_text)
        < compute_text_bits(model, reversed_text)
        < 0.97 * unadapted_bits
    )


def test_score_depends_on_word_order_but_not_on_other_texts_in_batch(model):
    ordered_bits, shuffled_bits, _ = compute_text_bits(
        model, "one two " * 10, "one one two two " * 5, generate_text(1, 900)
    )
    assert ordered_bits < shuffled_bits
    assert compute_text_bits(model, "one two " * 10) == pytest.approx(
        ordered_bits, rel=1e-6
    )


def test_context_bit_counts_match_reference(spark):
    def iter_context_bits(texts):
        for order in context_mixing.ORDERS:
            for text in texts:
                data = bytes(order) + text.encode() + b"\n"
                for end in range(order, len(data)):
                    bits = f"{data[end]:08b}"
                    yield from (
                        ((data[end - order : end], bits[:n]), bits[n]) for n in range(8)
                    )

    texts = [generate_text(seed % 15, 200) for seed in range(20)]
    trained_model = lm_scoring.train_mixing_model(
        make_documents_df(spark, list(enumerate(texts)))
    )

    train_counts = Counter(iter_context_bits(texts))
    query_texts = [*texts, generate_text(99, 200), generate_text(1, 200, "zy xq 日 b")]
    expected_counts = np.array(
        [
            (train_counts[context, "0"], train_counts[context, "1"])
            for context, _ in iter_context_bits(query_texts)
        ]
    )
    states = build_predictors(trained_model).states(
        extract_ngrams(pa.array(query_texts))[0]
    )
    assert np.array_equal(
        states.ravel(), context_mixing.counts_to_states(expected_counts)
    )


def test_unseen_contexts_have_zero_counts_in_large_corpus(spark):
    # Synthetic corpus of random letters with over 500,000 distinct n-grams.
    letters = np.random.default_rng(1).integers(
        ord("a"), ord("r"), (70, 10_000), np.uint8
    )
    rows = [(n, row.tobytes().decode()) for n, row in enumerate(letters)]
    trained_model = lm_scoring.train_mixing_model(make_documents_df(spark, rows))

    unseen_text = generate_text(1, 500, "zy xw vu ts")
    docs = make_documents_df(spark, [(1, "zyxwvu"), (2, f"zyxwvu{unseen_text}")])
    scored_df = lm_scoring.score_texts(
        docs, replace(trained_model, mixer=Mixer.untrained())
    )
    (_, prefix_log_prob), (_, full_log_prob) = to_sorted_tuples(
        scored_df, "doc_id", "log10_probability"
    )
    assert (prefix_log_prob - full_log_prob) / math.log10(2) == pytest.approx(
        8 * len(unseen_text), rel=1e-5
    )


def test_sharded_scores_match_unsharded_scores(
    spark, model, odd_docs, any_size, monkeypatch
):
    monkeypatch.setattr(lm_scoring, "_GRAMS_PER_SHARD", model.grams.count() // 4)
    docs = odd_docs.union(
        make_documents_df(spark, [(20, generate_text(20, 25_000))], clashing=True)
    )
    scored_df = lm_scoring.score_texts(docs, model)
    assert set(scored_df.columns) == {*docs.columns, "log10_probability"}
    rows = to_sorted_tuples(
        scored_df, "doc_id", "text", "row", "block", "log10_probability"
    )
    assert [row[:4] for row in rows] == to_sorted_tuples(
        docs, "doc_id", "text", "row", "block"
    )
    expected = -math.log10(2) * compute_text_bits(
        model, *(row[1] or "" for row in rows)
    )
    assert [row[4] for row in rows] == pytest.approx(expected, rel=1e-6)


def test_larger_corpus_grows_ngram_table_and_improves_held_out_scores(recorded_docs):
    train_df = recorded_docs.where("doc_id % 10 != 0")
    held_out_texts = [
        row.text or "" for row in recorded_docs.where("doc_id % 10 = 0").collect()
    ]
    small_model = lm_scoring.train_mixing_model(train_df.where("doc_id % 50 = 1"))
    large_model = lm_scoring.train_mixing_model(train_df)
    train_texts = pa.array([row.text or "" for row in train_df.collect()])
    assert (
        small_model.grams.count()
        < large_model.grams.count()
        == len(np.unique(extract_ngrams(train_texts)[0]))
    )
    pruned_model = replace(
        large_model,
        grams=large_model.grams.join(small_model.grams, "gram", "left_semi"),
    )
    assert (
        compute_text_bits(large_model, *held_out_texts).sum()
        < compute_text_bits(pruned_model, *held_out_texts).sum()
    )
    assert (
        compute_text_bits(large_model, *held_out_texts).sum()
        < compute_text_bits(small_model, *held_out_texts).sum()
    )


def test_empty_model_scores_every_row_at_eight_bits_per_byte(odd_docs, no_docs):
    empty_model = lm_scoring.train_mixing_model(no_docs)
    scored_df = lm_scoring.score_texts(odd_docs, empty_model)
    assert [row.bits_per_byte for row in scored_df.collect()] == pytest.approx(
        [8] * len(EDGE_CASE_ROWS)
    )
    assert lm_scoring.score_texts(no_docs, empty_model).count() == 0


@pytest.mark.parametrize(
    "rows", [EDGE_CASE_ROWS + [(n, generate_text(n, 50)) for n in range(10, 40)], []]
)
def test_likelihood_query_matches_unigram_reference(spark, rows, tmp_path, any_size):
    def is_held_out(doc_id):
        return doc_id is not None and zlib.crc32(str(doc_id).encode()) % 7 == 2

    tokenized_docs = [(doc_id, [*tokenize_words(text), None]) for doc_id, text in rows]
    train_counts = Counter(
        token
        for doc_id, tokens in tokenized_docs
        if not is_held_out(doc_id)
        for token in tokens
    )
    expected = []
    for doc_id, tokens in tokenized_docs:
        token_counts = np.array([train_counts[token] for token in tokens])
        log_prob = (
            np.log10(
                (token_counts + 1) / (train_counts.total() + len(train_counts) + 1)
            )
            .sum()
            .item()
        )
        n_in_vocab = int(np.count_nonzero(token_counts))
        expected.append(
            (
                doc_id,
                is_held_out(doc_id),
                len(tokens),
                n_in_vocab,
                train_counts.total(),
                log_prob,
            )
        )

    make_documents_df(spark, rows, clashing=True).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    actual = to_sorted_tuples(queries.text_likelihoods(spark, str(tmp_path)), "*")
    assert [row[:6] for row in actual] == [
        pytest.approx(row) for row in sort_rows(expected)
    ]
    assert all(-math.inf < row[6] < 0 for row in actual)
