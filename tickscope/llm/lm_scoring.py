"""Score texts by their likelihood under language models trained on the corpus.

The context-mixing model is a materialized table of all distinct n-grams that no single process
loads in full. It is sharded by shortest context, so all counts needed to predict an n-gram are
co-located. Each block of texts looks up its distinct n-grams in the shards and is scored from the
responses.
"""

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, replace
from itertools import batched

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tickscope.llm.arrays import (
    to_binary_array,
    mark_run_starts,
    iter_balanced_slices,
    flatten_bytes,
    sum_segments,
    mix64,
)
from tickscope.llm.bundles import BUNDLE_SCHEMA, Sharding, unbundle_records
from tickscope.llm.context_mixing import (
    Mixer,
    Predictors,
    compute_code_lengths,
    extract_ngrams,
    iter_slices,
    compute_mixed_log_odds,
    get_shortest_context,
    train_mixer,
)
from tickscope.llm.corpus import (
    MEGABYTE,
    pack_struct,
    release_memory,
    stored,
    materialize_bucketed,
    iter_text_blocks,
    sanitized_text,
)
from tickscope.llm.word_table import index_words
from tickscope.llm.words import lower_words

_BLOCK_BYTES = 5 * MEGABYTE
_BYTES_PER_SHARD = 32 * MEGABYTE
_GRAMS_PER_SHARD = 400_000
# Blocks share most of their n-grams, so merge several blocks to deduplicate lookups.
_BLOCKS_PER_LOOKUP = 4
_RECORDS_PER_STEP = 400_000
_BATCHES_PER_BUNDLE = 16
_MAX_TASKS = 100_000
_GRAM_COUNT = np.dtype([("gram", "<u8"), ("count", "<u4")])
_GRAM_TOTAL = np.dtype([("gram", "<u8"), ("count", "<i8")])
_QUESTION = np.dtype([("gram", "<u8"), ("block", "<i8")])
_ANSWER = np.dtype([("gram", "<u8"), ("mixed", "<f4", 8)])
_COUNT = np.dtype("<i8")
_SCORE_COLUMNS = "log10_probability double, bits_per_byte double"


@dataclass(frozen=True)
class MixingModel:
    """A materialized n-gram count table (`gram`, `count`) and the mixer trained on it."""

    grams: DataFrame
    mixer: Mixer


def train_mixing_model(docs: DataFrame) -> MixingModel:
    """Train a byte-level context-mixing model on the full corpus.

    The corpus is aggregated into n-gram counts, all of which are persisted in the shared directory
    until the process exits. Each shard of n-grams then trains a mixer online, and the mixers are
    averaged, weighted by the number of corpus bytes each shard represents.

    Null texts are treated as empty and rows are not deduplicated. Empty input produces a model
    that scores 8 bits per byte.
    """
    shards = Sharding.of(docs, _BYTES_PER_SHARD)
    grams = _count_ngrams(docs, shards)
    shards, counts_df = _shard_by_context(grams, shards)

    def train_shard(shard: pa.Table) -> pa.Table:
        records = unbundle_records(shard, _GRAM_TOTAL)
        order = np.argsort(mix64(records["gram"]))
        shard_grams = records["gram"][order]
        counts = records["count"][order]
        params = train_mixer(
            Predictors(shard_grams, counts), shard_grams, counts
        ).to_vector()
        weight = np.full(len(params), counts.sum())
        return pa.table(
            {"parameter": np.arange(len(params)), "value": params, "weight": weight}
        )

    mixers_df = shards.grouped(counts_df).applyInArrow(
        train_shard, "parameter long, value double, weight long"
    )
    weighted_mean = F.sum(F.col("value") * F.col("weight")) / F.sum("weight")
    avg_params = (
        mixers_df.groupBy("parameter")
        .agg(weighted_mean)
        .toArrow()
        .sort_by("parameter")[1]
    )
    mixer = (
        Mixer.from_vector(avg_params.to_numpy())
        if len(avg_params)
        else Mixer.untrained()
    )
    return MixingModel(grams, mixer)


def score_texts(
    docs: DataFrame, model: MixingModel, keep_text: bool = True
) -> DataFrame:
    """Add `log10_probability` and `bits_per_byte` for each full text under the model.

    Each text is normalized to its lowercased words plus an end-of-text marker; null and empty texts
    contain only the marker. Adaptive state is reset between texts, so identical texts get the same
    score. All rows and other columns are preserved regardless of ids; the two output columns are
    overwritten if present. Set `keep_text=False` to drop `text` and avoid storing a second copy.
    """
    score_schema = StructType.fromDDL(_SCORE_COLUMNS)
    mixer = model.mixer
    passthrough_df = (
        docs.drop(*score_schema.names)
        if keep_text
        else docs.drop(*score_schema.names, "text")
    )
    shards = Sharding.of(docs, _BYTES_PER_SHARD)
    n_buckets = min(2 * shards.count, _MAX_TASKS)
    rows = docs.select(
        pack_struct(passthrough_df.columns).alias("row"), sanitized_text().alias("text")
    )
    blocks_df = materialize_bucketed(
        _assign_block_ids(rows.coalesce(shards.count)), n_buckets, "block"
    )
    schema = StructType([blocks_df.schema["row"], *score_schema])
    arrow_schema = to_arrow_schema(schema)

    def score_block(block: pa.Table, responses: pa.Table) -> pa.Table:
        lookup = unbundle_records(responses, _ANSWER)
        scored_batches = []
        for chunk in _split_block(block):
            bits, lengths = compute_code_lengths(
                chunk["text"], lookup["gram"], lookup["mixed"], mixer
            )
            columns = [chunk["row"], -math.log10(2) * bits, bits / lengths]
            scored_batches.append(pa.record_batch(columns, arrow_schema))
        return pa.Table.from_batches(scored_batches)

    responses_by_block = (
        _look_up_log_odds(blocks_df, model, shards)
        .repartition(n_buckets, "block")
        .groupBy("block")
    )
    scores_df = (
        blocks_df.groupBy("block")
        .cogroup(responses_by_block)
        .applyInArrow(score_block, schema)
    )
    return scores_df.select("row.*", *score_schema.names)


def score_with_unigrams(
    docs: DataFrame, train_filter: Column, passthrough_cols: list[Column]
) -> DataFrame:
    """Score each text with an add-one smoothed unigram model, as a baseline for `score_texts`.

    Tokens are the lowercased words plus an end-of-text marker, counted over the rows matching
    `train_filter`. Returns one row per input row with `passthrough_cols`, `n_tokens`, `n_known`,
    `train_tokens` and the log10 probability `base_score`. Null texts are treated as empty.
    """
    word_table = index_words(docs, lower_words, passthrough_cols, train_filter)
    n_end_tokens = docs.where(train_filter).count()
    n_words, vocab_size = word_table.totals()
    train_tokens = n_words + n_end_tokens
    log_total = math.log10(train_tokens + vocab_size + min(n_end_tokens, 1) + 1)

    def encode_counts(_: pa.Array, counts: np.ndarray) -> pa.Array:
        return to_binary_array(
            counts.astype(_COUNT), np.arange(len(counts) + 1) * _COUNT.itemsize
        )

    def score_batch(word_counts: pa.Array) -> list[np.ndarray]:
        data, offsets = flatten_bytes(word_counts)
        counts = data.view(_COUNT)
        offsets = offsets // _COUNT.itemsize
        n_tokens = np.diff(offsets) + 1
        log_sums = sum_segments(np.log10(counts + 1), offsets, np.float64) + math.log10(
            n_end_tokens + 1
        )
        n_known = sum_segments(counts > 0, offsets, np.int64) + min(n_end_tokens, 1)
        return [
            n_tokens,
            n_known,
            np.full(len(n_tokens), train_tokens),
            log_sums - n_tokens * log_total,
        ]

    score_schema = "n_tokens long, n_known long, train_tokens long, base_score double"
    return word_table.join_back(encode_counts, score_batch, score_schema)


def _count_ngrams(docs: DataFrame, shards: Sharding) -> DataFrame:
    """Return each distinct `gram` in the corpus with its `count`."""

    def count_in_blocks(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in iter_text_blocks(batches, _BLOCK_BYTES):
            grams, counts = np.unique(
                extract_ngrams(block["text"])[0], return_counts=True
            )
            records = np.empty(len(grams), _GRAM_COUNT)
            records["gram"], records["count"] = grams, counts
            yield shards.bundle(mix64(grams) % shards.count, records)

    def merge_counts(shard: pa.Table) -> pa.Table:
        records = unbundle_records(shard, _GRAM_COUNT)
        columns = {name: records[name].astype(np.int64) for name in _GRAM_COUNT.names}
        sums = (
            pa.table(columns)
            .group_by("gram", use_threads=False)
            .aggregate([("count", "sum")])
        )
        return pa.table({"gram": sums["gram"], "count": sums["count_sum"]})

    partial_counts_df = docs.select(sanitized_text().alias("text")).mapInArrow(
        count_in_blocks, BUNDLE_SCHEMA
    )
    by_shard = shards.grouped(shards.refined(partial_counts_df, _GRAM_COUNT))
    return stored(by_shard.applyInArrow(merge_counts, "gram long, count long"))


def _shard_by_context(
    grams: DataFrame, min_shards: Sharding
) -> tuple[Sharding, DataFrame]:
    """Return a sharding sized for the n-gram table, and the n-gram counts bundled by shard."""
    shards = replace(
        min_shards, count=max(min_shards.count, -(-grams.count() // _GRAMS_PER_SHARD))
    )

    def bundle_counts(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in map(pa.concat_batches, batched(batches, _BATCHES_PER_BUNDLE)):
            records = np.empty(len(block), _GRAM_TOTAL)
            records["gram"], records["count"] = (
                block["gram"].to_numpy(),
                block["count"].to_numpy(),
            )
            yield _bundle_by_context(records, shards)

    return shards, shards.refined(
        grams.mapInArrow(bundle_counts, BUNDLE_SCHEMA), _GRAM_TOTAL
    )


def _bundle_by_context(records: np.ndarray, shards: Sharding) -> pa.RecordBatch:
    return shards.bundle(
        mix64(get_shortest_context(records["gram"])) % shards.count, records
    )


def _assign_block_ids(rows: DataFrame) -> DataFrame:
    """Add a `block` id that groups rows whose n-grams are looked up together."""
    block_bytes = _BLOCKS_PER_LOOKUP * _BLOCK_BYTES

    def append_block_id(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first_block_id = TaskContext.get().partitionId() << 32
        for block_id, block in enumerate(
            iter_text_blocks(batches, block_bytes), first_block_id
        ):
            for chunk in iter_balanced_slices(
                flatten_bytes(block["text"])[1], _BLOCK_BYTES
            ):
                yield block[chunk].append_column(
                    "block", pa.repeat(block_id, len(block[chunk]))
                )

    return rows.mapInArrow(
        append_block_id, StructType([*rows.schema]).add("block", "long")
    )


def _split_block(block: pa.Table) -> Iterator[pa.RecordBatch]:
    """Split a block into batches small enough to hold one n-gram per text byte in memory."""
    return iter_text_blocks(block.to_batches(), _BLOCK_BYTES)


def _look_up_log_odds(
    blocks_df: DataFrame, model: MixingModel, min_shards: Sharding
) -> DataFrame:
    """Return bundled `records` of the distinct n-grams in each `block` and their mixed log odds."""
    (shards, counts_df), mixer = _shard_by_context(model.grams, min_shards), model.mixer

    def build_requests(block: pa.Table) -> pa.Table:
        unique_grams = np.empty(0, np.uint64)
        for chunk in _split_block(block):
            unique_grams = np.append(unique_grams, extract_ngrams(chunk["text"])[0])
            unique_grams.sort()
            unique_grams = unique_grams[mark_run_starts(unique_grams)]
        records = np.empty(len(unique_grams), _QUESTION)
        records["gram"], records["block"] = unique_grams, block["block"][0].as_py()
        return pa.table(_bundle_by_context(records, shards))

    def serve_requests(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        buffered_counts = [np.empty(0, _GRAM_TOTAL)]
        predictors = None
        for batch in batches:
            request_start = batch["is_question"].false_count
            if request_start:
                buffered_counts.append(
                    unbundle_records(batch[:request_start], _GRAM_TOTAL)
                )
            if request_start == len(batch):
                continue
            if predictors is None:
                gram_counts = np.concatenate(buffered_counts)
                predictors = Predictors(gram_counts["gram"], gram_counts["count"])
            requests = unbundle_records(batch[request_start:], _QUESTION)
            for chunk in iter_slices(len(requests), _RECORDS_PER_STEP):
                unique_grams, codes = np.unique(
                    requests["gram"][chunk], return_inverse=True
                )
                records = np.empty(len(unique_grams), _ANSWER)
                records["gram"] = unique_grams
                records["mixed"] = compute_mixed_log_odds(
                    unique_grams, predictors, mixer
                )
                yield shards.bundle(requests["block"][chunk], records.take(codes))

    requests_df = (
        blocks_df.select("block", "text")
        .groupBy("block")
        .applyInArrow(build_requests, BUNDLE_SCHEMA)
    )
    requests_df = shards.refined(requests_df, _QUESTION).withColumn(
        "is_question", F.lit(True)
    )
    combined_df = requests_df.unionByName(
        counts_df.withColumn("is_question", F.lit(False))
    )
    # Sort counts before requests so each task can stream any number of requests without buffering.
    partitioned_df = combined_df.repartitionById(
        min(shards.count, _MAX_TASKS), F.col("shard").cast("int")
    )
    responses_df = partitioned_df.sortWithinPartitions("is_question").mapInArrow(
        serve_requests, BUNDLE_SCHEMA
    )
    return shards.refined(responses_df, _ANSWER).select(
        F.col("shard").alias("block"), "records"
    )
