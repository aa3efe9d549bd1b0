"""Byte-pair encoding via a table of distinct words, and decoding via a broadcast join."""

import json
import os
from collections.abc import Iterable, Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType
from tokenizers import Tokenizer

from tickscope.llm.arrays import (
    to_binary_array,
    iter_balanced_slices,
    flatten_bytes,
    to_list_array,
    lengths_to_offsets,
)
from tickscope.llm.corpus import pack_struct
from tickscope.llm.word_table import index_words
from tickscope.llm.words import spaced_words

ID_BYTES = 4

_BYTES_PER_CALL = 2_000
# Per-row overhead far exceeds the cost of a lookup, so decoding joins this many ids per row.
_IDS_PER_ROW = 12
# Bytes that a byte-level vocabulary maps to themselves. The others map to U+0100 onwards.
_PRINTABLE_BYTES = (*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100))


def get_tokenizer_path(name: str, folder: str | None = None) -> str:
    """Return the path of a tokenizer file in `folder`, which defaults to $TOKENIZER_DIR."""
    folder = folder or os.environ.get("TOKENIZER_DIR")
    if not folder:
        raise RuntimeError(f"set TOKENIZER_DIR to the folder that holds {name}")
    return os.path.join(folder, name)


def encode(docs: DataFrame, tokenizer_path: str) -> DataFrame:
    """Encode each text as token ids, without added special tokens, truncation or padding.

    Each distinct word in the corpus is encoded once, and its ids are joined back to every
    occurrence. This is exact as long as no token spans a word and the whitespace after it, which
    byte-level BPE with the usual pre-tokenization rules guarantees. The tokenizer file is read
    on the driver and serialized with the tasks.

    Returns `doc_id`, `ids`, and `id_bytes` (the same ids as little-endian unsigned 32-bit
    integers); other columns are ignored. Each input row produces one output row, including
    duplicates and rows with a null id. Null or empty text has no ids, and empty input returns an
    empty DataFrame.
    """
    tokenizer_json = _read_definition(tokenizer_path)
    word_table = index_words(
        docs, spaced_words, [F.col("doc_id")], counted=F.lit(False)
    )
    return word_table.join_back(
        lambda words, _: _encode_words(words, tokenizer_json),
        _build_id_columns,
        "ids array<int>, id_bytes binary",
    )


def decode(encoded_df: DataFrame, tokenizer_path: str) -> DataFrame:
    """Replace the `ids` column with the text column `decoded`, including special tokens.

    Null or empty `ids` decode to an empty string. Null and unknown ids are skipped, and invalid
    UTF-8 becomes U+FFFD. All rows and other columns are kept; an existing `decoded` is overwritten.
    """
    passthrough_df = encoded_df.drop("ids", "decoded")
    row_struct = pack_struct(passthrough_df.columns).withField("decoded", F.lit(""))
    ids = F.coalesce("ids", F.array())
    starts = F.sequence(
        F.lit(1), F.greatest(F.size(ids), F.lit(1)), F.lit(_IDS_PER_ROW)
    )

    def build_chunk(start: Column) -> Column:
        is_last = start + _IDS_PER_ROW > F.size(ids)
        return F.struct(F.when(is_last, row_struct), F.slice(ids, start, _IDS_PER_ROW))

    chunks_df = encoded_df.select(
        F.inline(F.transform(starts, build_chunk)).alias("row", "ids")
    )
    # The broadcast is bounded by the vocabulary. Broadcast joins keep a text's chunks adjacent and
    # in order, so concatenating them needs no shuffle. The last chunk carries the other columns.
    vocab_df = F.broadcast(load_vocabulary(encoded_df.sparkSession, tokenizer_path))
    piece_cols = []
    for i in range(_IDS_PER_ROW):
        lookup_df = vocab_df.toDF(f"id_{i}", f"piece_{i}")
        chunks_df = chunks_df.join(
            lookup_df, F.get("ids", i) == F.col(f"id_{i}"), "left"
        )
        piece_cols.append(F.coalesce(f"piece_{i}", F.lit(b"")))
    joined_df = chunks_df.select("row", F.concat(*piece_cols).alias("bytes"))
    schema = StructType(list(passthrough_df.schema)).add("decoded", "string")
    return joined_df.mapInArrow(_concatenate, schema)


def load_vocabulary(spark: SparkSession, tokenizer_path: str) -> DataFrame:
    """Load each token's `id` and `piece` bytes, replacing any end-of-word suffix with a space."""
    definition = json.loads(_read_definition(tokenizer_path))
    non_printable = (byte for byte in range(0x100) if byte not in _PRINTABLE_BYTES)
    unicode_to_byte = dict(enumerate(non_printable, 0x100))
    suffix = definition["model"].get("end_of_word_suffix")

    pieces = {}
    for token, token_id in definition["model"]["vocab"].items():
        if suffix and token.endswith(suffix):
            token = token.removesuffix(suffix) + " "
        pieces[token_id] = token.translate(unicode_to_byte).encode("latin-1", "ignore")
    pieces |= {
        added["id"]: added["content"].encode() for added in definition["added_tokens"]
    }
    table = pa.table(
        {"id": pa.array(list(pieces), pa.int32()), "piece": list(pieces.values())}
    )
    return spark.createDataFrame(table)


def _read_definition(tokenizer_path: str) -> str:
    tokenizer_json = Path(tokenizer_path).read_text(encoding="utf-8")
    definition = json.loads(tokenizer_json)
    pre_tokenizer = definition["pre_tokenizer"] or {}
    steps = pre_tokenizer.get("pretokenizers", [pre_tokenizer])
    if definition["model"]["type"] != "BPE" or not any(
        step.get("type") == "ByteLevel" and not step["add_prefix_space"]
        for step in steps
    ):
        raise ValueError(
            f"{tokenizer_path} is not byte-level BPE without an added prefix space"
        )
    return tokenizer_json


def _encode_words(words: pa.Array, tokenizer_json: str) -> pa.Array:
    """Return each word's token ids, packed as bytes."""
    tokenizer = Tokenizer.from_str(tokenizer_json)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    strings = words.cast(pa.large_string()).to_numpy(zero_copy_only=False)
    ids, lengths = [], []
    for batch_slice in iter_balanced_slices(flatten_bytes(words)[1], _BYTES_PER_CALL):
        batch = strings[batch_slice].tolist()
        encoding = tokenizer.encode(
            batch, is_pretokenized=True, add_special_tokens=False
        )
        ids.append(np.array(encoding.ids, "<u4"))
        lengths.append(
            np.bincount(np.array(encoding.word_ids, int), minlength=len(batch))
        )
    return to_binary_array(
        np.concatenate(ids), ID_BYTES * lengths_to_offsets(np.concatenate(lengths))
    )


def _build_id_columns(id_bytes: pa.Array) -> list[pa.Array]:
    data, offsets = flatten_bytes(id_bytes)
    return [to_list_array(data.view("<i4"), offsets // ID_BYTES), id_bytes]


def _concatenate(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    pending = []
    for batch in batches:
        rows, pieces = batch.columns
        data, offsets = flatten_bytes(pieces)
        end_offsets = offsets[1:][rows.is_valid().to_numpy(zero_copy_only=False)]
        *completed, remainder = np.split(data, end_offsets)
        texts = []
        for tail in completed:
            texts.append(b"".join([*pending, tail]).decode(errors="replace"))
            pending = []
        pending.append(remainder.tobytes())
        if texts:
            columns = [*rows.drop_null().flatten()[:-1], pa.array(texts, pa.string())]
            yield pa.record_batch(columns, names=rows.type.names)
