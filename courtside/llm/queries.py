"""Jobs over a folder of Parquet tables, one for each operator."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from courtside.llm import quality_model, toxicity
from courtside.llm.centroids import clustered
from courtside.llm.embedding_links import linked_embeddings
from courtside.llm.fill_in_middle import fill_in_middle, restored
from courtside.llm.language_model import backoff_scores
from courtside.llm.main_text import extracted
from courtside.llm.near_duplicates import near_duplicates
from courtside.llm.packing import packed_documents
from courtside.llm.pieces import encoded
from courtside.llm.quality_rules import POLICIES, apply_policy, policy_mask, rule_ledger
from courtside.llm.secrets import secret_spans
from courtside.sources.tables import read_table


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents that share at least 85 percent of their three-word shingles."""
    return near_duplicates(read_table(spark, folder, "documents"), width=3, percent=85)


def ruled_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's measurements, failed rules and the verdict of the newest policy."""
    ledger = rule_ledger(read_table(spark, folder, "documents").select("doc_id", "text"))
    base = F.col("failed").bitwiseAND(F.lit(policy_mask("base"))) != 0
    return apply_policy(ledger, list(POLICIES)[-1]).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        base.alias("base_failed"), "kept", "failed")


def _labels(spark: SparkSession, folder: str, label: str, folds: int, held: int) -> DataFrame:
    """Labelled ids outside the held-out fold."""
    return (read_table(spark, folder, "labels").where(_fold(folds) != held)
            .select("doc_id", F.col(label).alias("label")))


def _fold(folds: int):
    return F.crc32(F.col("doc_id").cast("string")) % folds


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's toxicity, learned without the fold that is held out for tests."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    model = toxicity.train(_labels(spark, folder, "toxic", 5, 0), docs)
    return toxicity.score(docs, model, ["doc_id"]).select(
        "doc_id", (_fold(5) == 0).alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's quality, learned without the fold that is held out for tests."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    vectors = quality_model.word_vectors(docs)
    network = quality_model.train(_labels(spark, folder, "quality", 4, 2), docs, vectors)
    return quality_model.score(docs, vectors, network).select(
        "doc_id", (_fold(4) == 2).alias("held_out"), "score", (F.col("score") >= 0.7).cast("int").alias("predicted"))


def secrets_of_documents(spark: SparkSession, folder: str) -> DataFrame:
    """How many secrets of each kind every document holds, and where."""
    found = secret_spans(read_table(spark, folder, "documents"), ["doc_id"])
    text = F.transform("spans", lambda s: F.concat_ws(":", s.kind, s.start.cast("string"), s.end.cast("string")))
    base = F.filter(text, lambda s: ~s.startswith("format:"))

    def count(kind: str):
        return F.size(F.filter("spans", lambda s: s.kind == kind)).cast("long").alias(f"n_{kind}")

    return found.select("doc_id", count("assign"), count("access"), count("hex"),
                        F.sha2(F.array_join(base, ","), 256).alias("base_sha256"),
                        F.array_join(text, ",").alias("spans"))


def training_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Every piece of every document, and its place in sequences of 1024 tokens."""
    return packed_documents(read_table(spark, folder, "documents"))


def embedding_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Links and groups of embeddings with a cosine of at least 0.98 within their label."""
    return linked_embeddings(read_table(spark, folder, "embeddings"))


def language_model_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's stupid-backoff score against the whole corpus."""
    return backoff_scores(read_table(spark, folder, "documents"))


def piece_ids(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's SentencePiece ids, by chunk."""
    return encoded(read_table(spark, folder, "documents"))


def fill_in_middle_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document cut between lines and rearranged, with digests of the output and of the text rebuilt from it."""
    made = fill_in_middle(read_table(spark, folder, "documents"))
    return made.select("doc_id", "n", "form", "prefix_chars", "middle_chars",
                       F.sha2("output", 256).alias("output_sha256"), F.sha2(restored(), 256).alias("restored_sha256"))


def embedding_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """The cluster of every embedding and how far it lies from its centroid."""
    return clustered(read_table(spark, folder, "embeddings")).select(
        "vec_id", "cluster", "distance", "cluster_inertia", "inertia",
        F.sha2(F.array_join("centroid", ","), 256).alias("centroid_sha256"))


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of every web page and its length in code points."""
    return (extracted(read_table(spark, folder, "pages"), ["page_id", "url"])
            .select("page_id", "url", "text", F.length("text").cast("long").alias("n_chars")))
