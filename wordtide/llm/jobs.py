"""The operators of this package applied to the tables of a data folder.

Every function takes a session and a folder that holds one Parquet dataset per table, and works on
all rows and whole texts.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wordtide.llm.bpe_codec import decode_ids, encode_texts
from wordtide.llm.decontamination import find_contamination
from wordtide.llm.language_model import score_texts
from wordtide.llm.main_text import extract_main_text
from wordtide.llm.near_duplicates import group_near_duplicates
from wordtide.llm.nearest_vectors import search_nearest
from wordtide.llm.personal_data import KINDS, find_personal_data, learn_personal_data
from wordtide.llm.pieces import vocabulary_path
from wordtide.llm.shared_passages import find_shared_passages
from wordtide.llm.token_counts import count_tokens
from wordtide.llm.token_files import ids_crc32, read_token_files, write_token_files
from wordtide.llm.toxicity import fit_toxicity, score_toxicity
from wordtide.llm.whitening import whiten
from wordtide.session import scratch_path


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def held_out(key: str = "doc_id") -> Column:
    """Whether a document is kept from training: a third of all, by a checksum of its id."""
    return F.crc32(F.col(key).cast("string").cast("binary")) % 3 == 1


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document's toxicity score, from a model that has seen no held-out label."""
    docs, labels = read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "labels")
    model = fit_toxicity(docs, labels.where(~held_out()))
    return (score_toxicity(docs.select("doc_id", "text"), model)
            .select("doc_id", held_out().alias("held_out"), "score", "predicted",
                    F.size("toxic_passages").alias("n_passages")))


def document_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bytes and tokens of each document, and whether it exceeds 1,024 tokens."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return (count_tokens(docs, vocabulary_path("byte_bpe_50k.json"))
            .select("doc_id", "n_bytes", "n_tokens", "over_limit"))


def encoded_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Digests of each document's token ids and of the bytes they decode to."""
    ranks = vocabulary_path("byte_bpe_multi_50k.tiktoken")
    encoded = encode_texts(read_table(spark, data_dir, "documents").select("doc_id", "text"), ranks)
    return decode_ids(encoded.drop("text"), ranks).select(
        "doc_id", F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join("ids", ",").cast("binary"), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"))


def stored_document_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tokenize the documents into files, and report each document as the files hold it."""
    path = scratch_path(spark, "token-files")
    write_token_files(read_table(spark, data_dir, "documents"), vocabulary_path("byte_bpe_50k.json"), path)
    return read_token_files(spark, path).select("doc_id", "start", "n_tokens", ids_crc32("tokens").alias("ids_crc32"))


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The main text of every web page."""
    return (extract_main_text(read_table(spark, data_dir, "pages").select("page_id", "url", "html"))
            .select("page_id", "url", "text", "n_chars"))


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document's fingerprint and its group of near copies."""
    return group_near_duplicates(read_table(spark, data_dir, "documents"))


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten nearest vectors of every hundredth embedding."""
    return search_nearest(read_table(spark, data_dir, "embeddings"), F.col("vec_id") % 100 == 0)


def document_personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many finds of each kind a document has by the fixed patterns, and where all finds are."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    found = find_personal_data(docs, learn_personal_data(docs))
    places = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s.kind, s.start, s.end)), ",")
    count = lambda kind: F.size(F.filter("base_spans", lambda s: s.kind == kind)).cast("long").alias(f"n_{kind}")
    return found.select("doc_id", *map(count, KINDS), F.sha2(places("base_spans").cast("binary"), 256).alias("base_sha256"),
                        places("spans").alias("spans"))


def contaminated_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which documents hold which benchmark items."""
    return find_contamination(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))


def shared_document_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Passages of 50 words or more that documents share."""
    return find_shared_passages(read_table(spark, data_dir, "documents"))


def document_likelihoods(spark: SparkSession, data_dir: str) -> DataFrame:
    """How likely each document is, from a model of nine tenths of them, beside a plain count of its words."""
    kept_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 10 == 0
    scores = score_texts(read_table(spark, data_dir, "documents"), ~kept_out)
    return scores.select("doc_id", kept_out.alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score",
                         "score", "bits_per_byte")


def whitened_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The embeddings on their 16 leading components.

    Entries become whole numbers, in steps of 1/64 from -15,625 on, so that sums and deviations are exact.
    """
    steps = lambda c: F.floor(c.cast("double") * 64) + 1_000_000
    finite = lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c) < float("inf"))
    rows = read_table(spark, data_dir, "embeddings").where(F.forall("embedding", finite))
    return (whiten(rows.select("vec_id", F.transform("embedding", steps).alias("vector")))
            .withColumn("deviation", F.col("deviation").cast("long")))
