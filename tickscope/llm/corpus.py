"""Shared helpers for the text operators: text batching, document keys and training samples."""

from collections.abc import Callable, Iterable, Iterator, Sequence
from uuid import uuid4

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tickscope.functions.barrier import with_pushdown_barrier
from tickscope.llm.arrays import iter_balanced_slices, flatten_bytes
from tickscope.session import session_settings
from tickscope.sources.scratch import materialize, scratch_folder

MEGABYTE = 1 << 20
DOCUMENT_KEY = ["doc_order", "text_hash"]

_PARTS_PER_BLOCK = 8
_BYTES_PER_ROW = 32
_MAX_DOC_ID = 2**63 - 1
_LOW_DISK_SETTINGS = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    "spark.sql.parquet.compression.codec": "zstd",
}
_BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"


def sanitized_text() -> Column:
    """Return `text` with nulls replaced by an empty string and invalid UTF-8 by U+FFFD."""
    return F.coalesce(F.make_valid_utf8(F.col("text").cast("string")), F.lit(""))


def document_key() -> list[Column]:
    """Return the `DOCUMENT_KEY` columns, which identify and order documents despite unreliable ids.

    Null ids sort last. Rows with the same id but different texts are distinct documents.
    """
    doc_order = F.coalesce(F.col("doc_id").cast("long"), F.lit(_MAX_DOC_ID))
    return [doc_order.alias("doc_order"), F.xxhash64("text").alias("text_hash")]


def pack_struct(columns: Iterable[str]) -> Column:
    """Pack columns into a struct to avoid name collisions. Names are quoted to match literally."""
    return F.struct(*("`" + name.replace("`", "``") + "`" for name in columns))


def is_held_out(folds: int, fold: int = 2) -> Column:
    """Check whether the CRC-32 of the `doc_id` string modulo `folds` is `fold`; false for null."""
    return (F.crc32(F.col("doc_id").cast("string")) % folds).eqNullSafe(fold)


def limit_arrow_batch_size(spark: SparkSession) -> None:
    """Cap the Arrow batch size unless already configured, since a task holds several copies."""
    if spark.conf.get(_BATCH_BYTES_SETTING, None) is None:
        spark.conf.set(_BATCH_BYTES_SETTING, str(8 * MEGABYTE))


def stored(df: DataFrame) -> DataFrame:
    """Materialize `df` to shared scratch storage and clean up its shuffle files immediately."""
    limit_arrow_batch_size(df.sparkSession)
    with session_settings(df.sparkSession, _LOW_DISK_SETTINGS):
        return materialize(df)


def materialize_bucketed(df: DataFrame, num_buckets: int, key: str) -> DataFrame:
    """Materialize `df` to shared scratch storage, bucketed so joins on `key` do not shuffle it."""
    spark = df.sparkSession
    table_name = f"tickscope_{uuid4().hex}"
    writer = df.write.format("parquet").bucketBy(num_buckets, key)
    limit_arrow_batch_size(spark)
    with session_settings(spark, _LOW_DISK_SETTINGS):
        writer.saveAsTable(table_name, path=scratch_folder(spark, "buckets"))
    bucketed_df = spark.table(table_name)
    # The DataFrame retains the file paths and bucket spec, so the catalog entry can be dropped.
    spark.sql(f"DROP TABLE {table_name}")
    return bucketed_df


def release_memory() -> None:
    """Release unused Arrow memory. Reused Python workers would otherwise stay at peak usage."""
    pa.default_memory_pool().release_unused()


def iter_text_blocks(
    batches: Iterable[pa.RecordBatch], block_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Rebatch rows into blocks of up to about `block_bytes` of `text`, without splitting texts."""
    buffer, buffer_bytes = [], 0
    for batch in batches:
        offsets = flatten_bytes(batch["text"])[1]
        for chunk in iter_balanced_slices(offsets, block_bytes // _PARTS_PER_BLOCK):
            chunk_bytes = offsets[chunk.stop] - offsets[chunk.start]
            if buffer and buffer_bytes + chunk_bytes > block_bytes:
                block = pa.concat_batches(buffer)
                buffer = []
                buffer_bytes = 0
                yield block
                release_memory()
            buffer.append(batch[chunk])
            buffer_bytes += chunk_bytes + _BYTES_PER_ROW * len(buffer[-1])
    if buffer:
        yield pa.concat_batches(buffer)
        release_memory()


def annotate(
    docs: DataFrame,
    compute_columns: Callable[[pa.Array], Sequence],
    schema_ddl: str,
    block_bytes: int = 4 * MEGABYTE,
) -> DataFrame:
    """Add the `schema_ddl` columns by applying `compute_columns` to blocks of whole texts.

    Columns with the same names are replaced. No shuffle is needed, and only text is sent to Python.
    """
    limit_arrow_batch_size(docs.sparkSession)
    schema = StructType.fromDDL(schema_ddl)
    arrow_schema = to_arrow_schema(schema)

    @F.arrow_udf(schema)
    def annotate_texts(texts: pa.Array) -> pa.Array:
        chunks = iter_balanced_slices(flatten_bytes(texts)[1], block_bytes)
        blocks = [
            pa.record_batch(list(compute_columns(texts[chunk])), arrow_schema)
            for chunk in chunks
        ]
        release_memory()
        return pa.concat_batches(blocks).to_struct_array()

    result_col = f"result_{uuid4().hex}"
    df = docs.select(
        "*", with_pushdown_barrier(annotate_texts(sanitized_text())).alias(result_col)
    )
    return df.drop(*schema.names).select("*", f"{result_col}.*").drop(result_col)


def sample_by_label(df: DataFrame, max_rows: int) -> DataFrame:
    """Sample at most `max_rows` rows by the hash column `draw`, roughly balanced by `label`."""
    counts_df = stored(df.groupBy("label").agg(F.count("*").alias("rivals")))
    # The hash scaled to [0, 1], times the label's row count, is its expected rank in that label.
    expected_rank = (F.col("draw") / 2.0**64 + 0.5) * F.col("rivals")
    ranked_df = df.join(counts_df, "label").orderBy(expected_rank, "draw", "label")
    return ranked_df.limit(max_rows).drop("rivals")


def build_training_sample(
    labelled_df: DataFrame, max_rows: int, max_chars: int
) -> DataFrame:
    """Sample at most `max_rows` distinct rows of `label` and `text`, roughly balanced by label.

    Rows are sampled by text hash, so neither partitioning nor duplicates affect the result. Texts
    longer than `max_chars` characters are cut to an excerpt whose offset comes from the same hash.
    Rows with a null label or with null or empty text are dropped.
    """
    df = labelled_df.where(F.col("label").isNotNull() & (F.col("text") != ""))
    df = df.select(
        "label", sanitized_text().alias("text"), F.xxhash64("text").alias("draw")
    )
    sampled_keys_df = sample_by_label(
        stored(df.select("label", "draw").distinct()), max_rows
    )
    num_offsets = F.greatest(F.length("text") - max_chars + 1, F.lit(1))
    excerpt = F.substring(
        "text", (F.pmod("draw", num_offsets) + 1).cast("int"), max_chars
    )
    sample_df = df.join(F.broadcast(sampled_keys_df), ["label", "draw"], "left_semi")
    return sample_df.select("label", excerpt.alias("text"), "draw").distinct()


def collect_sample(
    labelled_df: DataFrame, max_rows: int, max_chars: int
) -> tuple[list, pa.Array]:
    """Collect the labels and texts of `build_training_sample` in repeatable pseudo-random order."""
    sample = build_training_sample(labelled_df, max_rows, max_chars).toArrow()
    sample = sample.sort_by([("draw", "ascending"), ("label", "ascending")])
    return sample["label"].to_pylist(), sample["text"].combine_chunks()
