"""Turn a table of documents into token ids for training.

``STAGES`` lists the steps in order.  Each takes ``(spark, docs, folder)`` and
returns a DataFrame; it sees all that the step before kept.  ``run`` writes
each result as Parquet below the session's shared checkpoint folder and reads
it again, so a lost executor never costs more than one step.

Only rows that share both id and text are one document in every decision, so
tables merged from several sources may use an id more than once.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.llm import byte_bpe, jaccard_join, phrase_index, pseudonyms, quality_votes, queries
from ledgerline.session import work_folder

KEY = "__key"


def _keyed(docs: DataFrame) -> DataFrame:
    return docs.withColumn(KEY, F.xxhash64(F.col("doc_id").cast("bigint"), "text"))


def keep_good(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop the documents that the quality vote rejects."""
    scored = quality_votes.score(docs, queries.quality_voters(spark, folder), "__score")
    return scored.where(F.col("__score") >= queries.GOOD).drop("__score")


def keep_one_of_similar(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep the document with the smallest id of each group of near duplicates."""
    docs = _keyed(docs)
    groups = jaccard_join.similar_texts(docs.select(F.col(KEY).alias("doc_id"), "text")).select(F.col("doc_id").alias(KEY), "group_id").distinct()
    order = F.struct(F.col("doc_id").isNull(), F.col("doc_id").cast("bigint"), KEY)
    first = docs.select("doc_id", KEY).join(groups, KEY).groupBy("group_id").agg(F.min(order)[KEY].alias(KEY))
    rows = docs.join(first, KEY, "left_semi").groupBy(KEY, "doc_id").agg(F.min(F.struct(*[name for name in docs.columns if name != KEY])).alias("row"))
    return rows.select("row.*")


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop the documents that hold a passage of a benchmark item."""
    docs = _keyed(docs)
    index = phrase_index.build_index(docs.select(F.col(KEY).alias("doc_id"), "text"))
    found = phrase_index.search(spark, index, spark.read.parquet(f"{folder}/benchmark.parquet"))
    leaks = found.where(F.size("spans") > 0).select(F.col("doc_id").alias(KEY)).distinct()
    return docs.join(leaks, KEY, "left_anti").drop(KEY)


def hide_personal_values(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Replace personal numbers, dates, addresses and secrets by pseudonyms."""
    changed = pseudonyms.pseudonymise(docs, queries.EXAMPLE_KEY, count="__count")
    return changed.withColumn("n_chars", F.length("text").cast("bigint")).select(docs.columns)


def to_tokens(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Token ids of each document."""
    ranks = queries.tokenizer_file("byte_bpe_multi_50k.tiktoken")
    encoded = docs.select("doc_id", "lang", "source", byte_bpe.encode(F.col("text"), ranks).alias("ids"))
    return encoded.withColumn("n_tokens", F.size("ids"))


STAGES = [
    ("quality", keep_good),
    ("near duplicates", keep_one_of_similar),
    ("benchmark leaks", drop_benchmark_leaks),
    ("personal values", hide_personal_values),
    ("tokens", to_tokens),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the documents of ``folder``."""
    place = work_folder(spark, f"corpus-{uuid.uuid4().hex}")
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for k, (_, stage) in enumerate(STAGES):
        stage(spark, docs, folder).write.parquet(f"{place}/{k}")
        docs = spark.read.parquet(f"{place}/{k}")
    return docs
