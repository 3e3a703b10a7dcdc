"""The operators of this package applied to the standard tables: ``name(spark, folder) -> DataFrame``.

``folder`` holds the tables as ``<name>.parquet``.  Tokenizer files lie in the
folder that the environment variable TOKENIZER_DIR names.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.llm import byte_bpe, embedding_graph, html_blocks, jaccard_join, passage_index, phrase_index, pseudonyms, quality_votes, suffix_dedup, token_alignment, unigram_count, warc
from ledgerline.session import work_folder


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def tokenizer_file(file: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], file)


#: From this score on a text counts as good.
GOOD = 0.7


def held_out(doc_id: Column) -> Column:
    """A quarter of the documents, whose labels no model sees."""
    return F.crc32(doc_id.cast("string").cast("binary")) % 4 == 2


def quality_voters(spark: SparkSession, folder: str) -> quality_votes.Voters:
    """Voters from the labelled documents that aren't held out."""
    labels = _table(spark, folder, "labels").where(~held_out(F.col("doc_id"))).select("doc_id", F.col("quality").alias("label"))
    return quality_votes.train(_table(spark, folder, "documents"), labels)


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's quality score, and 1 if it counts as good."""
    scored = quality_votes.score(_table(spark, folder, "documents").select("doc_id", "text"), quality_voters(spark, folder))
    return scored.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "score", (F.col("score") >= GOOD).cast("int").alias("predicted"))


#: Stands in for the secret that a real run must bring; the pseudonyms depend on it.
EXAMPLE_KEY = "not a secret"


def pseudonymous_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with its personal numbers, dates, addresses and secrets replaced by pseudonyms."""
    return pseudonyms.pseudonymise(_table(spark, folder, "documents").select("doc_id", "text"), EXAMPLE_KEY)


def similar_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's class of equal texts, its number of near duplicates and its group of them."""
    return jaccard_join.similar_texts(_table(spark, folder, "documents"))


def benchmark_overlap(spark: SparkSession, folder: str) -> DataFrame:
    """Words of each document that stand inside a ten-word passage of a benchmark item, and the items found."""
    index = phrase_index.build_index(_table(spark, folder, "documents"))
    found = phrase_index.search(spark, index, _table(spark, folder, "benchmark"))
    names = F.array_sort(F.col("item_ids").cast("array<string>"))
    return found.select(
        "doc_id", "n_words",
        F.aggregate("spans", F.lit(0).cast("bigint"), lambda n, span: n + span["stop"] - span["start"]).alias("n_hit"),
        F.size("item_ids").cast("bigint").alias("n_items"),
        F.sha2(F.array_join(names, ","), 256).alias("items_sha256"),
        (F.size("spans") > 0).alias("contaminated"))


def byte_bpe_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Token counts and digests of each document's byte-level BPE ids and of the bytes decoded from them."""
    ranks = tokenizer_file("byte_bpe_multi_50k.tiktoken")
    return _table(spark, folder, "documents").select("doc_id", byte_bpe.round_trip(F.col("text"), ranks).alias("checked")).select("doc_id", "checked.*")


def token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """How many tokens each document has under a unigram piece vocabulary, and characters per token."""
    counted = _table(spark, folder, "documents").select("doc_id", F.length(F.coalesce("text", F.lit(""))).cast("bigint").alias("n_chars"), unigram_count.token_count(F.col("text"), tokenizer_file("piece_bpe_32k.model")).alias("n_tokens"))
    return counted.withColumn("chars_per_token", F.try_divide("n_chars", "n_tokens"))


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Write all pages to web archives, repeated payloads once, and list the records with the sizes and digests of the payloads read back."""
    warc.register(spark)
    place = work_folder(spark, f"archives-{uuid.uuid4().hex}")
    warc.mark_revisits(_table(spark, folder, "pages")).write.format("warc").mode("append").save(place)
    return warc.measured(spark.read.format("warc").load(place)).select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")


def near_duplicate_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Each vector's number of near duplicates, its group of them, and whether it stays."""
    return embedding_graph.near_vectors(_table(spark, folder, "embeddings"))


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The article text of each web page."""
    pages = _table(spark, folder, "pages")
    texts = pages.select("page_id", "url", html_blocks.main_text(F.col("html"), html_blocks.train(pages)).alias("text"))
    return texts.withColumn("n_chars", F.length("text").cast("bigint"))


def unrepeated_documents(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of each document without passages of 50 bytes or more that an earlier document holds."""
    return suffix_dedup.without_repeats(_table(spark, folder, "documents"))


def unrepeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Word counts of each document, and a digest of what is left without windows of twenty words that start earlier in the corpus."""
    left = passage_index.without_repeats(_table(spark, folder, "documents"))
    return left.select("doc_id", "n_words", "n_removed", F.sha2(F.col("kept").cast("binary"), 256).alias("kept_sha256"))


def aligned_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """How the tokens of a byte-level BPE and of a piece model lie on each document, and how common their links are."""
    ranks, pieces = tokenizer_file("byte_bpe_50k.tiktoken"), tokenizer_file("piece_bpe_32k.model")
    found = token_alignment.aligned(
        _table(spark, folder, "documents"), lambda: (token_alignment.byte_encoder(ranks), token_alignment.piece_encoder(pieces)),
        lambda groups: F.when(groups == "", "").otherwise(F.sha2(groups.cast("binary"), 256)))
    return found.withColumnRenamed("groups", "groups_sha256").select("doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256")
