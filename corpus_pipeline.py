"""Prepare a document corpus for training: filter, deduplicate, decontaminate and tokenize.

Each stage gets the documents that its predecessor kept and returns them with their columns;
the last returns token ids. ``run`` stores every stage's result on shared storage before the
next begins, so a stage that fails is repeated alone.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerflow.llm import queries
from ledgerflow.llm.bpe import codec, read_ranks
from ledgerflow.llm.common import temporary_tables
from ledgerflow.llm.contamination import contamination
from ledgerflow.llm.exact_dedup import without_copies
from ledgerflow.llm.simhash import without_near_copies
from ledgerflow.llm.toxicity import toxicity
from ledgerflow.sources.tables import WorkTables, table_path

# Encoder states that a worker holds: the executors' memory is in use from the stages before.
STATE_LIMIT = 110_000


def keep_civil(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents whose toxicity score stays below one half."""
    judge = toxicity(spark, queries.toxicity_field(spark, docs, sf_dir))
    return docs.where(judge("text")["score"] < 0.5)


def keep_one_copy(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of equal texts."""
    return without_copies(docs)


def keep_one_near_copy(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near duplicates."""
    return without_near_copies(docs, queries.SHINGLE, queries.MAX_BITS)


def keep_uncontaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents of which less than a twentieth repeats benchmark passages."""
    found = contamination(docs, spark.read.parquet(table_path(sf_dir, "benchmark")), queries.WINDOW)
    return found.where(~queries.is_contaminated(F.col("found"))).select("row.*")


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of every document, and whether they decode to its text."""
    ranks = read_ranks(queries.tokenizer_file("byte_bpe_multi_50k.tiktoken", None))
    return (docs.select("doc_id", "text", codec(spark, ranks, state_limit=STATE_LIMIT)("text").alias("both"))
            .select("doc_id", F.size("both.ids").cast("long").alias("n_tokens"), F.col("both.ids").alias("token_ids"),
                    (F.col("both.decoded") == F.coalesce("text", F.lit(""))).alias("decodes_back")))


STAGES = [
    ("toxicity", keep_civil),
    ("exact dedup", keep_one_copy),
    ("near dedup", keep_one_near_copy),
    ("decontamination", keep_uncontaminated),
    ("tokens", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of ``sf_dir``; of the tables written on the way only the result remains."""
    docs, before = spark.read.parquet(table_path(sf_dir, "documents")), None
    for _, stage in STAGES:
        kept = WorkTables(spark, "corpus")
        with temporary_tables(spark):
            docs = kept.store(stage(spark, docs, sf_dir))
        if before:
            before.drop()
        before = kept
    return docs
