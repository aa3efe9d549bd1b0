"""An index from the distinct words of a corpus to their positions.

Each block of texts is encoded as a local vocabulary and a layout that maps each word position to a
vocabulary entry. Vocabularies are sharded by word, so one task sees all postings for a word and
processes it once. The results are joined to the layouts by block and looked up by position. Even
the most frequent word has only one posting per block, so there are no hot keys.
"""

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import ArrayType, StructType

from tickscope.llm.arrays import (
    to_binary_array,
    iter_balanced_slices,
    flatten_bytes,
    hash_strings,
    to_list_array,
    lengths_to_offsets,
)
from tickscope.llm.bundles import (
    BUNDLE_SCHEMA,
    Sharding,
    unbundle_records,
    unbundle_strings,
    compress,
    decompress,
)
from tickscope.llm.corpus import (
    MEGABYTE,
    release_memory,
    materialize_bucketed,
    iter_text_blocks,
    sanitized_text,
)
from tickscope.llm.words import TokenizedTexts

_BLOCK_BYTES = 10 * MEGABYTE
_BYTES_PER_SHARD = 24 * MEGABYTE
_MAX_BUCKETS = 100_000
_WORDS_PER_BATCH = 100_000
_UINT32 = np.dtype("<u4")
_POSTING_DTYPE = np.dtype([("block", "<i8"), ("entry", _UINT32), ("count", _UINT32)])
_LAYOUT_COLUMNS = ("block", "entries", "positions", "rows")


@dataclass(frozen=True)
class WordTable:
    """The materialized vocabularies and layouts of a corpus. Create one with `index_words`."""

    mentions: GroupedData
    layouts: DataFrame
    shards: Sharding
    buckets: int

    def totals(self) -> tuple[int, int]:
        """Return the total and distinct word counts of the counted texts."""

        def count_shard_words(postings: pa.Table) -> pa.Table:
            _, counts, _ = _aggregate_word_counts(postings)
            return pa.table(
                {"words": [counts.sum()], "kinds": [np.count_nonzero(counts)]}
            )

        shard_totals = self.mentions.applyInArrow(
            count_shard_words, "words long, kinds long"
        )
        word_count, distinct_count = shard_totals.agg(
            F.sum("words"), F.sum("kinds")
        ).first()
        return word_count or 0, distinct_count or 0

    def join_back(
        self,
        word_fn: Callable[[pa.Array, np.ndarray], pa.Array],
        text_fn: Callable[[pa.Array], list],
        columns: str,
    ) -> DataFrame:
        """Compute a value per distinct word and join the values back to each text.

        `word_fn` maps distinct words and their frequencies in the counted texts to bytes. `text_fn`
        receives each text's values, concatenated in word order, and returns the `columns` to
        append to the text's passthrough columns.
        """
        passthrough_schema = self.layouts.schema["rows"].dataType.elementType
        schema = StructType([*passthrough_schema, *StructType.fromDDL(columns)])
        arrow_schema = to_arrow_schema(schema)
        shards = self.shards

        def compute_word_values(postings: pa.Table) -> pa.Table:
            words, counts, records = _aggregate_word_counts(postings)
            values = word_fn(words.dictionary, counts).take(words.indices)
            release_memory()
            return pa.table(shards.bundle(records["block"], records, values))

        def annotate_texts(
            batches: Iterable[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for block in batch.to_struct_array():
                    for rows, values in _values_by_text(block):
                        yield pa.record_batch(
                            [*rows.flatten(), *text_fn(values)], arrow_schema
                        )
                    release_memory()

        word_values = shards.refined(
            self.mentions.applyInArrow(compute_word_values, BUNDLE_SCHEMA),
            _POSTING_DTYPE,
        )
        word_values = word_values.withColumnRenamed("shard", "block").repartition(
            self.buckets, "block"
        )
        word_values = word_values.groupBy("block").agg(
            F.collect_list(F.struct("records", "sizes", "strings")).alias("answers")
        )
        return self.layouts.join(word_values.hint("merge"), "block", "left").mapInArrow(
            annotate_texts, schema
        )


def index_words(
    docs: DataFrame,
    tokenize: Callable[[pa.Array], TokenizedTexts],
    passthrough_columns: list[Column],
    counted: Column,
) -> WordTable:
    """Tokenize and index all texts. Only rows where `counted` is true contribute to word counts."""
    shards = Sharding.of(docs, _BYTES_PER_SHARD)
    rows = docs.select(
        F.struct(*passthrough_columns).alias("row"),
        sanitized_text().alias("text"),
        counted.eqNullSafe(True).alias("counted"),
    )
    schema = StructType.fromDDL(
        f"block long, {BUNDLE_SCHEMA}, entries binary, positions binary"
    )
    schema = schema.add("rows", ArrayType(rows.schema["row"].dataType)).toNullable()
    arrow_schema = to_arrow_schema(schema)

    def index_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first_block_id = TaskContext.get().partitionId() << 32
        for block_id, block in enumerate(
            iter_text_blocks(batches, _BLOCK_BYTES), first_block_id
        ):
            for part in _index_block(block_id, block, tokenize(block["text"]), shards):
                padded = pa.concat_tables(
                    [arrow_schema.empty_table(), pa.table(part)],
                    promote_options="default",
                )
                with_block_id = padded.set_column(
                    0, "block", pa.repeat(block_id, len(part))
                )
                yield from with_block_id.cast(arrow_schema).to_batches()

    num_buckets = min(2 * shards.count, _MAX_BUCKETS)
    table = materialize_bucketed(
        rows.mapInArrow(index_partition, schema), num_buckets, "block"
    )
    is_layout = F.col("shard").isNull()
    postings = shards.refined(
        table.where(~is_layout).drop(*_LAYOUT_COLUMNS), _POSTING_DTYPE
    )
    layouts = table.where(is_layout).select(*_LAYOUT_COLUMNS)
    return WordTable(shards.grouped(postings), layouts, shards, num_buckets)


def _index_block(
    block_id: int, block: pa.RecordBatch, words: TokenizedTexts, shards: Sharding
) -> tuple[pa.RecordBatch, pa.RecordBatch]:
    """Return a block's vocabulary, bundled by shard, and its layout."""
    vocab_size = len(words.distinct)
    lengths = np.diff(words.offsets)
    is_counted = np.repeat(block["counted"].to_numpy(zero_copy_only=False), lengths)
    counts = np.bincount(words.codes[is_counted], minlength=vocab_size)

    # Sorting the words and assigning low ranks to frequent ones both improve compression.
    shard_ids = hash_strings(words.distinct) % shards.count
    sort_order = pc.sort_indices(words.distinct).to_numpy()
    sort_order = sort_order[np.argsort(shard_ids[sort_order], kind="stable")]
    entries = np.argsort(
        -np.bincount(words.codes, minlength=vocab_size)[sort_order], kind="stable"
    )
    rank = np.empty(vocab_size, _UINT32)
    rank[sort_order[entries]] = np.arange(vocab_size)

    layout = {
        "entries": [compress(np.diff(entries, prepend=0).astype(_UINT32))],
        "positions": [
            compress(np.concatenate([lengths.astype(_UINT32), rank[words.codes]]))
        ],
        "rows": to_list_array(block["row"], np.array([0, len(block)])),
    }
    postings = np.empty(vocab_size, _POSTING_DTYPE)
    postings["block"], postings["entry"], postings["count"] = (
        block_id,
        np.arange(vocab_size),
        counts[sort_order],
    )
    return shards.bundle(
        shard_ids[sort_order], postings, words.distinct.take(sort_order)
    ), pa.record_batch(layout)


def _aggregate_word_counts(
    postings: pa.Table,
) -> tuple[pa.DictionaryArray, np.ndarray, np.ndarray]:
    """Return a shard's dictionary-encoded words, counts per distinct word, and posting records."""
    records = unbundle_records(postings, _POSTING_DTYPE)
    words = unbundle_strings(postings).dictionary_encode()
    return (
        words,
        np.bincount(words.indices.to_numpy(), records["count"]).astype(np.int64),
        records,
    )


def _values_by_text(
    block: pa.StructScalar,
) -> Iterator[tuple[pa.StructArray, pa.Array]]:
    """Yield batches of a block's passthrough rows and their concatenated word values."""
    rows = block["rows"].values
    values = pa.array([], pa.large_binary())
    if block["answers"].is_valid:
        bundles = pa.Table.from_struct_array(block["answers"].values)
        entry_order = np.argsort(unbundle_records(bundles, _POSTING_DTYPE)["entry"])
        entries = np.cumsum(
            decompress(block["entries"].as_py(), _UINT32), dtype=_UINT32
        )
        values = unbundle_strings(bundles).take(entry_order[entries])

    lengths, ranks = np.split(
        decompress(block["positions"].as_py(), _UINT32), [len(rows)]
    )
    offsets = lengths_to_offsets(lengths)
    for row_slice in iter_balanced_slices(offsets, _WORDS_PER_BATCH):
        word_offsets = offsets[row_slice.start : row_slice.stop + 1]
        data, byte_offsets = flatten_bytes(
            values.take(ranks[word_offsets[0] : word_offsets[-1]])
        )
        yield rows[row_slice], to_binary_array(
            data, byte_offsets[word_offsets - word_offsets[0]]
        )
