"""Five-stage pipeline that turns raw documents into packed training sequences.

Every stage takes `(spark, docs, sf_dir)` and processes all of `docs`; none reads other tables from
the data directory `sf_dir`. All stages but the last preserve their input columns. See the operator
docstrings for how nulls, duplicate rows, extra columns and empty tables are handled.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickscope.llm import bpe, language, packing, secrets
from tickscope.llm.corpus import pack_struct, stored
from tickscope.llm.near_duplicates import drop_near_duplicates
from tickscope.llm.queries import WORD_TOKENIZER
from tickscope.llm.repeats import remove_repeats

# Below 0.5 so that documents split evenly between two languages are retained.
MIN_LANGUAGE_SHARE = 0.4


def keep_identified_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents with no letters or with a language score below `MIN_LANGUAGE_SHARE`.

    The model is trained on the input's `lang` column. If no rows are labeled, only documents with
    no letters are dropped.
    """
    model = language.train_language_identifier(docs)
    if not model.languages:
        return docs.where(F.col("text").rlike(r"\p{L}"))
    scored_df = language.identify_languages(
        docs.select("text", F.struct("*").alias("row")), model
    )
    return scored_df.where(F.col("lang_score") >= MIN_LANGUAGE_SHARE).select("row.*")


def keep_one_of_near_copies(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop near-duplicates (5-word shingles, similarity >= 0.8), keeping each group's lowest ID."""
    return drop_near_duplicates(docs)


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove repeats of earlier passages of 100 bytes or more, then drop blank documents."""
    metadata_struct = pack_struct(docs.drop("text").columns)
    deduped_df = remove_repeats(
        docs.select("doc_id", "text", metadata_struct.alias("row"))
    )
    return _conform_to_schema(
        docs, deduped_df.where(F.col("text").rlike(r"\S")).select("row.*", "text")
    )


def redact_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace credentials and random-looking tokens with a placeholder. No rows are dropped."""
    model = secrets.train_randomness_model(secrets.samples_from_corpus(docs))
    return _conform_to_schema(docs, secrets.redact_secrets(docs, model))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per document piece, with its token IDs and offset in a 2048-token sequence."""
    return packing.pack(
        packing.split_into_pieces(
            bpe.encode(docs, bpe.get_tokenizer_path(WORD_TOKENIZER))
        )
    )


STAGES = [
    ("language_id", keep_identified_languages),
    ("near_duplicates", keep_one_of_near_copies),
    ("repeated_passages", cut_repeated_passages),
    ("secrets", redact_secrets),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run the pipeline on the `documents` table in `sf_dir`, materializing each stage's output."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for _, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir))
    return docs


def _conform_to_schema(docs: DataFrame, edited_df: DataFrame) -> DataFrame:
    """Recompute `n_chars` and conform `edited_df` to a nullable version of the `docs` schema."""
    return edited_df.withColumn("n_chars", F.length("text")).to(
        docs.schema.toNullable()
    )
