"""Text preparation jobs over a data folder, each ``f(spark, data_dir) -> DataFrame``.

A data folder holds ``documents`` (doc_id, text), ``labels`` (doc_id, quality),
``benchmark`` (item_id, text), ``pages`` (page_id, url, html) and ``embeddings``
(vec_id, embedding) as Parquet tables. Tokenizer files come from the folder TOKENIZER_DIR names.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ordertally.llm import (
    addressable_codes, containment, lattice_likelihood, main_text, near_duplicates, packing, quality_rules, secret_scan,
    sharding, token_alignment, token_counts, whitening,
)
from ordertally.llm.encoding import tokenizer_file
from ordertally.llm.samples import sample_of
from ordertally.llm.tables import table
from ordertally.workspace import run_folder


def document_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bytes and tokens of every document, and whether it exceeds 512 tokens."""
    return token_counts.token_counts(table(spark, data_dir, "documents"), tokenizer_file("byte_bpe_50k.json"))


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents packed into sequences of 4,096 tokens: each piece's place and the checksum of its ids."""
    pieces = packing.packed_pieces(table(spark, data_dir, "documents"), tokenizer_file("word_bpe_49k.json"), end_id=2)
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents in eight contiguous shards of nearly equal bytes."""
    shards = sharding.balanced_shards(table(spark, data_dir, "documents"), 8)
    return shards.select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"))


def addressable_token_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents' token ids as addressable codes, read them back and report each document's place and checksum."""
    path = f"{run_folder(spark, 'token_codes')}/codes"
    addressable_codes.write_codes(table(spark, data_dir, "documents"), path, tokenizer_file("byte_bpe_50k.json"), end_id=0)
    return addressable_codes.read_documents(spark, path)


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document that holds at least 80 % of a benchmark item's five-word shingles, with the item."""
    return containment.contained_items(table(spark, data_dir, "documents"), table(spark, data_dir, "benchmark"))


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Secrets in every document: matches per pattern, a digest of those matches, and all spans."""
    docs = table(spark, data_dir, "documents").select("doc_id", "text")
    found = secret_scan.secret_spans(docs, secret_model(docs))
    count = lambda kind: F.size(F.filter("base_spans", lambda s: s["kind"] == kind)).cast("long")
    return found.select(
        "doc_id", count(0).alias("n_assign"), count(1).alias("n_access"), count(2).alias("n_hex"),
        F.sha2(secret_scan.spans_text(F.col("base_spans")), 256).alias("base_sha256"),
        secret_scan.spans_text(F.col("spans")).alias("spans"))


def secret_model(docs: DataFrame, documents: int = 4000) -> list[float]:
    """Character models of random strings and identifiers, fitted on at most ``documents`` documents."""
    return secret_scan.likelihood_ratios(secret_scan.labelled_strings(sample_of(docs, "doc_id", documents)))


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Statistics of every document and whether it is kept, by fixed limits and rules learned from the labels."""
    docs = table(spark, data_dir, "documents").select("doc_id", "text")
    judged = quality_rules.judge(docs, quality_rules.fit_rules(docs, table(spark, data_dir, "labels")))
    return judged.select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept")


def page_main_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The article text of every web page."""
    return main_text.page_texts(table(spark, data_dir, "pages"))


def document_likelihoods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Likelihood of every document under a subword lattice model learned from nine tenths of the documents."""
    docs = table(spark, data_dir, "documents")
    tenth = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 10 == 0
    return lattice_likelihood.lattice_scores(
        docs.select("doc_id", "text", F.coalesce(tenth, F.lit(False)).alias("held_out")), tokenizer_file("piece_bpe_32k.model"))


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's group of near copies by two-word shingles, and whether it is the one to keep."""
    groups = near_duplicates.near_duplicate_groups(table(spark, data_dir, "documents"), words=2)
    return groups.withColumn("kept", F.col("doc_id") == F.col("component_id"))


def aligned_document_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """How two tokenizers' tokens of every document line up, with a digest of the groups between common ends."""
    aligned = token_alignment.aligned_tokens(
        table(spark, data_dir, "documents"), tokenizer_file("byte_bpe_50k.json"), tokenizer_file("piece_bpe_32k.model"),
        digest=True)
    return aligned.withColumnRenamed("groups", "groups_sha256")


def whitened_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """All embeddings on the 32 whitened components of largest variance; null where a deviation exceeds 64 bits."""
    found = whitening.whitened(table(spark, data_dir, "embeddings"))
    return found.withColumn("deviation", F.col("deviation").try_cast("long"))
