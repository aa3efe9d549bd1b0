"""Synthetic texts and DataFrame helpers for the tests."""

import random
import re

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

CLASHING_NAMES = (
    "row block shard counted ids id_bytes decoded secrets doc_order text_hash found kept_bytes "
    "n_bytes node digest kept toxicity lang_pred lang_score bits_per_byte length piece offset a.b"
).split()


def generate_text(
    seed: int, num_words: int, syllables: str = "ka lo mi tu ré sa ven or"
) -> str:
    """Generate `num_words` space-separated words from randomly chosen syllables."""
    rng = random.Random(seed)
    syllable_list = syllables.split()
    return " ".join(
        "".join(rng.choices(syllable_list, k=rng.randint(1, 4)))
        for _ in range(num_words)
    )


def tokenize_words(text: str | None) -> list[bytes]:
    """Split text into byte tokens on ASCII whitespace, lowercasing only A to Z."""
    return re.findall(rb"[^\x20\x09-\x0D]+", (text or "").encode().lower())


EDGE_CASE_ROWS = [
    (1, None),
    (2, ""),
    (3, " \t\n\r\x0b\x0c "),
    (4, "x"),
    (5, generate_text(5, 60)),
    (5, generate_text(5, 60)),
    (5, generate_text(6, 60)),
    (None, generate_text(5, 60)),
    (None, None),
    (-7, "It's  1234   naïve  \n\nΣΑΣ 日本語 🙂\x00 é <|endoftext|>'ll \x1f  end  "),
    (8, generate_text(8, 20_000)),
    (9, "ab" * 3_000),
    (2**62, "12 345 !!! ..."),
]


def make_documents_df(
    spark: SparkSession, rows: list[tuple], clashing: bool = False
) -> DataFrame:
    """Build a three-partition DataFrame from (doc_id, text) or (doc_id, text, lang) rows."""
    columns = {
        "doc_id": pa.array([row[0] for row in rows], pa.int64()),
        "text": pa.array([row[1] for row in rows], pa.string()),
        "lang": pa.array(
            [row[2] if len(row) > 2 else None for row in rows], pa.string()
        ),
    }
    docs_df = spark.createDataFrame(pa.table(columns)).repartition(3)
    return (
        docs_df.withColumns(dict.fromkeys(CLASHING_NAMES, F.lit("mine")))
        if clashing
        else docs_df
    )


def to_sorted_tuples(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the given columns as tuples, using a null-safe sort."""
    return sort_rows(tuple(row) for row in df.select(*columns).collect())


def sort_rows(rows) -> list:
    return sorted(rows, key=repr)
