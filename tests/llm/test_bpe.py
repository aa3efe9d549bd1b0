"""Test BPE encoding against the tokenizers library, and decoding with round trips."""

import hashlib
import struct

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tests.llm.texts import (
    EDGE_CASE_ROWS,
    make_documents_df,
    sort_rows,
    to_sorted_tuples,
)
from tickscope.llm import bpe, queries
from tickscope.llm.words import spaced_words

TEXT_FRAGMENTS = [*" \n\t\r\x1c\x85\xa0 　aZ9.'é́Σ日", "'s", "  ", "<|endoftext|>"]


@pytest.fixture(scope="module", params=[queries.BYTE_TOKENIZER, queries.WORD_TOKENIZER])
def tokenizer(request):
    """Return the tokenizer path and a reference function that encodes text to token IDs."""
    path = bpe.get_tokenizer_path(request.param)
    reference_tokenizer = Tokenizer.from_file(path)
    return (
        path,
        lambda text: reference_tokenizer.encode(
            text or "", add_special_tokens=False
        ).ids,
    )


@settings(max_examples=300, deadline=None)
@given(st.lists(st.sampled_from(TEXT_FRAGMENTS), max_size=12).map("".join))
def test_per_word_encoding_matches_full_text_encoding(tokenizer, text):
    _, reference_encode = tokenizer
    words = spaced_words(pa.array([text]))
    parts = [word.decode() for word in words.distinct.take(words.codes).to_pylist()]
    assert "".join(parts) == text
    assert [
        token_id for part in parts for token_id in reference_encode(part)
    ] == reference_encode(text)


def test_encode_matches_reference_on_edge_cases(tokenizer, odd_docs):
    path, reference_encode = tokenizer
    expected = sort_rows(
        (doc_id, reference_encode(text)) for doc_id, text in EDGE_CASE_ROWS
    )
    assert to_sorted_tuples(bpe.encode(odd_docs, path), "doc_id", "ids") == expected


@pytest.mark.parametrize(
    "rows", [EDGE_CASE_ROWS, [], [(1, None), (2, "")]], ids=["odd", "none", "blank"]
)
def test_encode_decode_round_trip(spark, rows):
    path = bpe.get_tokenizer_path(queries.BYTE_TOKENIZER)
    decoded_df = bpe.decode(bpe.encode(make_documents_df(spark, rows), path), path)
    assert to_sorted_tuples(decoded_df, "doc_id", "decoded") == sort_rows(
        (i, text or "") for i, text in rows
    )


def test_decode_matches_reference_on_invalid_ids(spark):
    path = bpe.get_tokenizer_path(queries.BYTE_TOKENIZER)
    rows = [
        (1, None),
        (2, []),
        (3, [64, None, 99_999, 65]),
        (4, [127, 64]),
        (5, [50256]),
    ]
    decoded_df = bpe.decode(
        spark.createDataFrame(rows, "position int, ids array<int>"), path
    )
    expected = [(1, ""), (2, ""), (3, "ab"), (4, "�a"), (5, "<|endoftext|>")]
    assert to_sorted_tuples(decoded_df, "position", "decoded") == expected


def test_encode_rejects_unsupported_tokenizer(no_docs, tmp_path):
    (tmp_path / "other.json").write_text(
        '{"pre_tokenizer": null, "model": {"type": "Unigram"}}'
    )
    with pytest.raises(ValueError, match="not byte-level BPE"):
        bpe.encode(no_docs, str(tmp_path / "other.json"))


def test_round_trip_query_hashes_ids_and_text(
    spark, larger_dir, recorded_docs, any_size
):
    reference_tokenizer = Tokenizer.from_file(
        bpe.get_tokenizer_path(queries.BYTE_TOKENIZER)
    )
    expected = []
    for doc_id, text in to_sorted_tuples(recorded_docs, "doc_id", "text"):
        ids = reference_tokenizer.encode(text, add_special_tokens=False).ids
        payloads = struct.pack(f"<{len(ids)}I", *ids), text.encode()
        expected.append(
            (doc_id, len(ids), *(hashlib.sha256(p).hexdigest() for p in payloads))
        )
    assert (
        to_sorted_tuples(queries.token_round_trip(spark, larger_dir), "*") == expected
    )
