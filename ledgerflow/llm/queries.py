"""The corpus operators applied to a folder of corpus tables, one result row per document or page.

Every job takes ``(spark, folder)``, reads its whole table and returns narrow results: ids, counts
and digests of what the operator made. Tokenizer files lie in ``tokenizers``, by default the folder
that the environment variable TOKENIZER_DIR names.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerflow.llm.bpe import codec, ids_text, read_ranks
from ledgerflow.llm.common import stored
from ledgerflow.llm.contamination import contamination
from ledgerflow.llm.exact_dedup import copies
from ledgerflow.llm.languages import language_of, language_profiles
from ledgerflow.llm.licenses import scan_licenses
from ledgerflow.llm.phrases import collocations
from ledgerflow.llm.shards import shard_of, write_shards
from ledgerflow.llm.simhash import near_groups
from ledgerflow.llm.spellings import letter_runs, spelling_forms
from ledgerflow.llm.token_counts import token_counter
from ledgerflow.llm.toxicity import TokenField, fit_toxicity, toxicity
from ledgerflow.llm.url_rules import judge_urls
from ledgerflow.llm.warc import read_archives, write_archives
from ledgerflow.sources.tables import table_path

# Near duplicates: words per shingle and differing fingerprint bits.
SHINGLE, MAX_BITS = 4, 4
# Benchmark overlap: words per window, and the share of a document (one in so many words) that condemns it.
WINDOW, CONTAMINATED_SHARE = 13, 20
TOKEN_LIMIT = 512
# Spelling variants: letters and occurrences that a word needs.
WORD_LETTERS, WORD_COUNT = 5, 3
URL_RULES = [("com", "/", "allow"), ("example.com", "/en/", "block"), ("www.example.com", "/en/", "allow"),
             ("net", "/es/", "block"), ("net", "/fr/", "block")]


def documents(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.parquet(table_path(folder, "documents")).select("doc_id", "text")


def tokenizer_file(name: str, folder: str | None) -> str:
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def exact_copies(spark: SparkSession, folder: str) -> DataFrame:
    """The row that stays for every document, equal texts (but for A-Z case) counting as copies."""
    docs = stored(documents(spark, folder).withColumn("row_id", F.monotonically_increasing_id()), "documents")
    return copies(docs).select("doc_id", "keep_id", "group_size", "kept", "text_sha256")


def bpe_round_trip(spark: SparkSession, folder: str, tokenizers: str | None = None) -> DataFrame:
    """Token count and digests of every document's token ids and of the text they decode to."""
    both = codec(spark, read_ranks(tokenizer_file("byte_bpe_multi_50k.tiktoken", tokenizers)))
    return (documents(spark, folder).select("doc_id", both("text").alias("both")).select("doc_id", "both.*")
            .select("doc_id", F.size("ids").cast("long").alias("n_tokens"), F.sha2(ids_text(F.col("ids")), 256).alias("ids_sha256"),
                    F.sha2("decoded", 256).alias("decoded_sha256")))


def token_counts(spark: SparkSession, folder: str, tokenizers: str | None = None) -> DataFrame:
    """Bytes and tokens of every document, and whether it exceeds the context length."""
    with open(tokenizer_file("byte_bpe_50k.json", tokenizers), encoding="utf-8") as file:
        count = token_counter(spark, file.read())
    return (documents(spark, folder)
            .select("doc_id", F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"),
                    count("text").alias("n_tokens"))
            .withColumn("over_limit", F.col("n_tokens") > TOKEN_LIMIT))


def near_copies(spark: SparkSession, folder: str) -> DataFrame:
    """SimHash fingerprint and near-duplicate group of every document."""
    docs = documents(spark, folder).withColumn("row_id", F.monotonically_increasing_id())
    return (near_groups(docs, SHINGLE, MAX_BITS)
            .select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id"))


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Whether each page's URL is allowed, and by which rule."""
    rules = spark.createDataFrame(URL_RULES, "host string, path string, verdict string")
    pages = spark.read.parquet(table_path(folder, "pages")).select("page_id", "url")
    return judge_urls(pages, rules).select("row.page_id", "host", "path", "rule", "verdict")


def is_contaminated(found: Column) -> Column:
    return (found["n_hit"] > 0) & (CONTAMINATED_SHARE * found["n_hit"] >= found["n_words"])


def benchmark_overlap(spark: SparkSession, folder: str) -> DataFrame:
    """Words of every document that repeat benchmark passages, and the items they come from."""
    found = F.col("found")
    return (contamination(documents(spark, folder), spark.read.parquet(table_path(folder, "benchmark")), WINDOW)
            .select("row.doc_id", found["n_words"].alias("n_words"), found["n_hit"].alias("n_hit"),
                    F.size(found["items"]).cast("long").alias("n_items"),
                    F.sha2(F.concat_ws(",", found["items"]), 256).alias("items_sha256"),
                    is_contaminated(found).alias("contaminated")))


def license_notices(spark: SparkSession, folder: str) -> DataFrame:
    """Licences that each document states in a line of its own or consists of."""
    return scan_licenses(documents(spark, folder)).select("row.doc_id", "text_license", "licenses")


def held_out(doc_id: Column) -> Column:
    """A fifth of all ids, kept from training so that scores can be judged on them."""
    return F.coalesce(F.crc32(doc_id.cast("string")) % 5 == 0, F.lit(False))


def toxicity_field(spark: SparkSession, docs: DataFrame, folder: str) -> TokenField:
    """The token field learnt from the labelled documents that are not held out."""
    labels = spark.read.parquet(table_path(folder, "labels")).select("doc_id", "toxic")
    return fit_toxicity(docs, labels.where(~held_out(F.col("doc_id"))))


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Probability that each document is toxic."""
    docs = documents(spark, folder)
    judge = toxicity(spark, toxicity_field(spark, docs, folder))
    return (docs.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), judge("text")["score"].alias("score"))
            .withColumn("predicted", (F.col("score") >= 0.5).cast("int")))


def shuffled_shards(spark: SparkSession, folder: str, shards: int = 8) -> DataFrame:
    """Shard and place of every document in a shuffled training set, now and with one more shard."""
    size = F.coalesce(F.octet_length("text"), F.lit(0)).cast("long") + 1
    written = write_shards(documents(spark, folder), "doc_id", size, shards)
    return (written.select("row.*", "shard", "slot")
            .select("doc_id", size.alias("size"), F.crc32(F.coalesce("text", F.lit(""))).alias("text_crc32"),
                    F.lit("key").alias("law"), "shard", "slot", shard_of(F.col("doc_id"), shards + 1).alias("grown_shard")))


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Every page written to WARC archives, with copies as revisits, and read back."""
    path = write_archives(spark.read.parquet(table_path(folder, "pages")).select("page_id", "url", "html"))
    return read_archives(spark, path).select(F.col("page").cast("long").alias("page_id"), "payload_bytes", "payload_digest",
                                             F.col("kind").alias("record_type"),
                                             F.col("refers").cast("long").alias("refers_to"))


def spelling_variants(spark: SparkSession, folder: str) -> DataFrame:
    """The usual spelling of every longer word of the corpus, and how many words differ from it by one letter."""
    words = letter_runs(documents(spark, folder)).where((F.length("word") >= WORD_LETTERS) & (F.col("n") >= WORD_COUNT))
    return spelling_forms(words)


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document, by profiles of the labelled documents that are not held out."""
    docs = spark.read.parquet(table_path(folder, "documents")).select("doc_id", "text", "lang")
    predict = language_of(spark, language_profiles(docs.where(~held_out(F.col("doc_id")))))
    return (docs.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), predict("text").alias("found"))
            .select("doc_id", "held_out", F.col("found.lang").alias("lang_pred"), "found.score"))


def phrase_collocations(spark: SparkSession, folder: str) -> DataFrame:
    """The phrases of each language whose words most belong together."""
    return collocations(spark.read.parquet(table_path(folder, "documents")))
