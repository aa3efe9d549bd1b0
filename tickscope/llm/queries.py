"""Predefined queries over the `documents`, `labels` and `embeddings` tables in a data directory.

Each query applies one operator to a whole table. Large outputs are reported as digests.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tickscope.llm import (
    bpe,
    hamming,
    language,
    lm_scoring,
    neighbours,
    packing,
    toxicity,
)
from tickscope.llm.corpus import DOCUMENT_KEY, document_key, is_held_out, stored
from tickscope.llm.minhash import SimilarityConfig
from tickscope.llm.near_duplicates import find_near_duplicate_groups
from tickscope.llm.repeats import remove_repeats
from tickscope.llm.vectors import filter_valid_vectors
from tickscope.plans.inputs import load_table

BYTE_TOKENIZER = "byte_bpe_50k.json"
WORD_TOKENIZER = "word_bpe_49k.json"

_TOXICITY_THRESHOLD = 0.3
_NUM_NEIGHBOURS = 5
_QUERY_VECTOR_FILTER = "vec_id % 50 = 0"


def token_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's BPE token count and digests of its token ids and decoded text."""
    tokenizer_path = bpe.get_tokenizer_path(BYTE_TOKENIZER)
    encoded_df = bpe.encode(
        load_table(spark, data_dir, "documents"), tokenizer_path
    ).select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2("id_bytes", 256).alias("ids_sha256"),
        "ids",
    )
    decoded_df = bpe.decode(encoded_df, tokenizer_path)
    return decoded_df.withColumn("decoded_sha256", F.sha2("decoded", 256)).drop(
        "decoded"
    )


def text_likelihoods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's context-mixing and unigram log10 probabilities, holding out 1/7."""
    docs_df = load_table(spark, data_dir, "documents")
    held_out = is_held_out(folds=7)
    model = lm_scoring.train_mixing_model(docs_df.where(~held_out))
    scores_df = lm_scoring.score_texts(
        docs_df.select(*document_key(), "text"), model, keep_text=False
    )
    scores_df = stored(scores_df.dropDuplicates(DOCUMENT_KEY))
    passthrough_cols = [*document_key(), F.col("doc_id"), held_out.alias("held_out")]
    baseline_df = lm_scoring.score_with_unigrams(docs_df, ~held_out, passthrough_cols)
    joined_df = baseline_df.join(scores_df, DOCUMENT_KEY).drop(*DOCUMENT_KEY)
    return joined_df.withColumnRenamed("log10_probability", "score")


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate 100-byte substrings; return per-document removal counts and an output digest."""
    docs_df = load_table(spark, data_dir, "documents").select("doc_id", "text")
    return remove_repeats(docs_df, length=100).select(
        "doc_id",
        "n_bytes",
        (F.col("n_bytes") - F.octet_length("kept_bytes")).alias("n_removed"),
        F.size("removed_spans").cast("long").alias("n_spans"),
        F.sha2("kept_bytes", 256).alias("kept_sha256"),
    )


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each piece's placement in 2048-token sequences, with the optimality certificate."""
    docs_df = load_table(spark, data_dir, "documents")
    pieces_df = packing.split_into_pieces(
        bpe.encode(docs_df, bpe.get_tokenizer_path(WORD_TOKENIZER))
    )
    return packing.pack(
        pieces_df.withColumn("ids_crc32", F.crc32("id_bytes")).drop("id_bytes")
    )


def near_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group near-duplicate documents using four-word shingles and a 0.8 similarity threshold."""
    docs_df = load_table(spark, data_dir, "documents")
    return find_near_duplicate_groups(docs_df, SimilarityConfig(shingle_words=4)).drop(
        *DOCUMENT_KEY
    )


def similar_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find five approximate nearest neighbours by cosine similarity for every fiftieth id."""
    vectors_df = filter_valid_vectors(load_table(spark, data_dir, "embeddings"))
    index = neighbours.build_index(vectors_df)
    queries_df = vectors_df.where(_QUERY_VECTOR_FILTER)
    checks = neighbours.calibrate_checks(index, queries_df, _NUM_NEIGHBOURS)
    return neighbours.find_nearest_neighbours(
        index, queries_df, _NUM_NEIGHBOURS, checks
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity probability, holding out a quarter of the labels."""
    docs_df = load_table(spark, data_dir, "documents")
    held_out = is_held_out(folds=4)
    train_labels_df = load_table(spark, data_dir, "labels").where(~held_out)
    return toxicity.score_toxicity(
        docs_df, toxicity.train_toxicity_model(docs_df, train_labels_df)
    ).select(
        "doc_id",
        held_out.alias("held_out"),
        F.col("toxicity").alias("score"),
        (F.col("toxicity") >= _TOXICITY_THRESHOLD).cast("int").alias("predicted"),
        "toxic_windows",
    )


def similar_sign_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the exact five nearest sign codes by Hamming distance for every fiftieth id."""
    codes_df = hamming.compute_sign_codes(
        filter_valid_vectors(load_table(spark, data_dir, "embeddings"))
    )
    return hamming.find_nearest_codes(
        codes_df, codes_df.where(_QUERY_VECTOR_FILTER), _NUM_NEIGHBOURS
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's language, its word share and the switch count, holding out 1/4."""
    docs_df = load_table(spark, data_dir, "documents")
    held_out = is_held_out(folds=4)
    model = language.train_language_identifier(docs_df.where(~held_out))
    return language.identify_languages(docs_df, model).select(
        "doc_id",
        held_out.alias("held_out"),
        "lang_pred",
        F.col("lang_score").alias("score"),
        F.greatest(F.size("lang_spans") - 1, F.lit(0)).alias("n_switches"),
    )
