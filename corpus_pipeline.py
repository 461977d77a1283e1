"""Turn a table of documents into token ids for training, in five stages.

Toxic documents go, then near copies, then documents that hold benchmark passages; personal data is
masked; what is left is tokenized. Every stage reads all that the one before kept. ``run`` writes each
stage's result to the shared checkpoint folder and reads it back, so a stage is computed once.

Null and empty texts are clean and hold nothing: they are near copies of each other, so one of them stays, with no
tokens. Repeated rows are near copies too, but rows with one and the same id stay or go together.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import wraps

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wordtide.llm.bpe_codec import decode_ids, encode_texts
from wordtide.llm.decontamination import find_contamination
from wordtide.llm.jobs import held_out, read_table
from wordtide.llm.near_duplicates import group_near_duplicates
from wordtide.llm.personal_data import learn_personal_data, mask_personal_data
from wordtide.llm.pieces import vocabulary_path
from wordtide.llm.toxicity import fit_toxicity, score_toxicity
from wordtide.session import Scratch


# Rows that Spark hands to a Python worker at once: whole documents are long, and 10,000 of them fill its memory.
BATCH_ROWS = 1_000


def in_small_batches(stage: Callable[..., DataFrame]) -> Callable[..., DataFrame]:
    """The stage, in a session that hands few documents at a time to Python workers."""

    @wraps(stage)
    def run_stage(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
        spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", BATCH_ROWS)
        return stage(spark, docs, data_dir)

    return run_stage


@in_small_batches
def drop_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep the documents that the toxicity model does not reject."""
    model = fit_toxicity(docs, read_table(spark, data_dir, "labels").where(~held_out()))
    return score_toxicity(docs, model).where("predicted = 0").select(*docs.columns)


@in_small_batches
def keep_one_of_near_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep the document with the smallest id of every group of near copies."""
    others = group_near_duplicates(docs).where("doc_id <> component_id").select("doc_id")
    return docs.join(others, "doc_id", "left_anti").select(*docs.columns)


@in_small_batches
def drop_benchmark_passages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep the documents that hold no benchmark item."""
    found = find_contamination(docs, read_table(spark, data_dir, "benchmark")).select("doc_id").distinct()
    return docs.join(found, "doc_id", "left_anti").select(*docs.columns)


@in_small_batches
def mask_private(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Put a placeholder for every piece of personal data and count the characters anew."""
    masked = mask_personal_data(docs, learn_personal_data(docs))
    return masked.withColumn("n_chars", F.char_length("text").cast("long")).select(*docs.columns)


@in_small_batches
def tokenize(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Replace every text by its token ids, and say whether they decode to exactly that text."""
    ranks = vocabulary_path("byte_bpe_multi_50k.tiktoken")
    tokens = decode_ids(encode_texts(docs, ranks), ranks)
    return tokens.select("doc_id", "lang", "source", "n_chars", F.size("ids").cast("long").alias("n_tokens"), "ids",
                         (F.col("decoded") == F.coalesce("text", F.lit("")).cast("binary")).alias("round_trip"))


STAGES = [
    ("toxicity", drop_toxic),
    ("near duplicates", keep_one_of_near_copies),
    ("benchmark decontamination", drop_benchmark_passages),
    ("personal data", mask_private),
    ("token ids", tokenize),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the documents of a data folder."""
    docs = read_table(spark, data_dir, "documents")
    for name, stage in STAGES:
        docs = Scratch(stage(spark, docs, data_dir), name.replace(" ", "-")).table
    return docs
