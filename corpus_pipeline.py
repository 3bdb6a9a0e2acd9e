"""From raw documents to packed training sequences.

Each stage takes (spark, docs, data_dir) and works on all documents that the
stage before it kept. All but the last return the columns of ``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ordertally.llm import containment, near_duplicates, packing, quality_rules, secret_scan
from ordertally.llm.encoding import tokenizer_file
from ordertally.llm.jobs import secret_model
from ordertally.llm.tables import store, table


def keep_good(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that fixed limits or the learned quality rules reject."""
    return quality_rules.good_documents(docs, table(spark, data_dir, "labels"))


def drop_near_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each group that shares 80 % of its five-word shingles."""
    return near_duplicates.without_near_duplicates(docs)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that contain a benchmark item."""
    return containment.without_items(docs, table(spark, data_dir, "benchmark"))


def mask_secrets(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Replace every secret's characters by asterisks; all documents stay."""
    found = secret_scan.secret_spans(docs.select(F.struct("*").alias("doc"), "text"), secret_model(docs))
    hidden = secret_scan.masked(F.col("text"), F.col("spans"))
    return found.select(*[hidden.alias(c) if c == "text" else F.col("doc").getField(c).alias(c) for c in docs.columns])


def pack(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Cut the documents' tokens into training sequences of 4,096."""
    return packing.packed_pieces(docs, tokenizer_file("word_bpe_49k.json"), end_id=2)


STAGES = [
    ("quality rules", keep_good),
    ("near-duplicates", drop_near_copies),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("secret scan", mask_secrets),
    ("packing", pack),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the folder's documents, storing each stage's result for the next."""
    docs = table(spark, data_dir, "documents")
    for name, stage in STAGES:
        docs = store(stage(spark, docs, data_dir), name.replace(" ", "_"))
    return docs
