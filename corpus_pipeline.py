"""Turn a corpus of documents into packed training sequences, stage by stage.

Each stage takes ``(spark, docs, folder)`` and returns the documents it keeps, with
the columns they came with; the last one returns the packed pieces.  ``folder``
holds the table of labels that the toxicity model learns from.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from courtside.llm import toxicity
from courtside.llm.near_duplicates import near_duplicates
from courtside.llm.packing import packed_documents
from courtside.llm.quality_rules import apply_policy, rule_ledger
from courtside.llm.secrets import masked
from courtside.session import scratch_path
from courtside.sources.tables import read_table


def _out_of_the_way(docs: DataFrame) -> DataFrame:
    """The documents with neutral names for all columns but the text, so that none clashes with an operator's own."""
    return docs.toDF(*[c if c == "text" else f"column_{i}" for i, c in enumerate(docs.columns)])


def good_documents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that the newest policy of quality rules keeps."""
    rows = _out_of_the_way(docs)
    return apply_policy(rule_ledger(rows), "v2").where("kept").select(*rows.columns).toDF(*docs.columns)


def harmless_documents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents whose toxicity is below one half."""
    labels = read_table(spark, folder, "labels").select("doc_id", F.col("toxic").alias("label"))
    model = toxicity.train(labels, docs)
    rows = _out_of_the_way(docs)
    return toxicity.score(rows, model, rows.columns).where("score < 0.5").select(*rows.columns).toDF(*docs.columns)


def distinct_documents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of every group of near-duplicates; documents without an id all stay.

    Ids are expected to be unique: of rows that share one, a single row stays."""
    copies = near_duplicates(docs).where("not kept").select("doc_id").distinct()
    named = docs.where("doc_id is not null").join(copies, "doc_id", "left_anti").select(*docs.columns)
    return named.dropDuplicates(["doc_id"]).union(docs.where("doc_id is null"))


def documents_without_secrets(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """All documents, their secrets masked and their lengths brought up to date."""
    clean = masked(docs)
    if "n_chars" in docs.columns:
        kind = docs.schema["n_chars"].dataType
        clean = clean.withColumn("n_chars", F.coalesce(F.length("text").cast(kind), F.col("n_chars")))
    return clean


def sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Every piece of every document, placed in sequences of 1024 tokens."""
    return packed_documents(docs)


STAGES = [
    ("quality rules", good_documents),
    ("toxicity", harmless_documents),
    ("near-duplicates", distinct_documents),
    ("secrets", documents_without_secrets),
    ("packing", sequences),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the documents of ``folder``; each result is written and read again."""
    docs = read_table(spark, folder, "documents")
    for name, stage in STAGES:
        path = scratch_path(spark, name.replace(" ", "-"))
        stage(spark, docs, folder).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
