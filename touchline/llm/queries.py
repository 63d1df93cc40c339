"""Queries that run each operator on a full table, reducing large outputs to digests."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from touchline.functions import lists
from touchline.llm import simhash
from touchline.llm.byte_bpe import encode_documents
from touchline.llm.decontamination import find_contamination
from touchline.llm.documents import to_valid_utf8, split_words
from touchline.llm.line_dedup import dedup_lines
from touchline.llm.quality import evaluate_quality
from touchline.llm.substring_dedup import dedup_substrings
from touchline.llm.token_counts import count_tokens
from touchline.llm.token_shards import write_token_shards
from touchline.llm.url_filter import filter_urls
from touchline.llm.warc_reader import read_archives, resolve_revisits
from touchline.llm.warc_writer import PAGE_ID_FIELD, payload_digest, write_archives
from touchline.llm.workers import vocabulary_path
from touchline.session import materialize, new_scratch_path

RANK_FILE = "byte_bpe_multi_50k.tiktoken"
WORD_TOKENIZER = "word_bpe_49k.json"
CONTEXT_TOKENS = 2048
END_OF_DOCUMENT = 1

# Rules for `url_verdicts`, as (host, path, verdict).
URL_RULES = (
    ("net", "/", "block"),
    ("example.net", "/en/", "allow"),
    ("example.com", "/de/", "block"),
    ("org", "/fr/", "allow"),
)


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def byte_bpe_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode and decode each document with byte-level BPE, returning a digest of each form."""
    return round_trip_documents(read_table(spark, data_dir, "documents"))


def round_trip_documents(docs: DataFrame, with_ids: bool = False) -> DataFrame:
    """Return token counts, digests of the token ids and decoded text, and optionally the ids."""
    token_id_columns = ["token_ids"] if with_ids else []
    outputs = ["packed_ids", "decoded", *token_id_columns]
    return encode_documents(docs, vocabulary_path(RANK_FILE), outputs=outputs).select(
        "doc_id",
        F.expr("length(packed_ids) DIV 4").alias("n_tokens"),
        F.sha2("packed_ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
        *token_id_columns,
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each page as allowed or blocked by matching rules against its URL and aliases."""
    return classify_pages(read_table(spark, data_dir, "pages"))


def classify_pages(pages: DataFrame, redirects: DataFrame | None = None) -> DataFrame:
    """Return each page's verdict under `URL_RULES`, with the matching rule or other reason."""
    rule_structs = F.array(*(F.struct(*map(F.lit, rule)) for rule in URL_RULES))
    rules = pages.sparkSession.range(1).select(
        F.inline(rule_structs).alias("host", "path", "verdict")
    )
    classified = filter_urls(pages, rules, redirects)
    return classified.select("page_id", "host", "path", "rule", "verdict", "reason")


def token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's byte and token counts, and whether it exceeds the context window."""
    docs = read_table(spark, data_dir, "documents")
    with_counts = count_tokens(docs, vocabulary_path(WORD_TOKENIZER))
    over_limit = F.col("n_tokens") > CONTEXT_TOKENS
    return with_counts.select(
        "doc_id", "n_bytes", "n_tokens", over_limit.alias("over_limit")
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the words in each document that match benchmark passages, and the items matched."""
    docs, benchmark = (
        read_table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    return find_contamination(docs, benchmark).select(
        "doc_id",
        "n_words",
        "n_hit",
        lists.array_length("item_ids").alias("n_items"),
        F.sha2(F.concat_ws(",", "item_ids"), 256).alias("items_sha256"),
        "contaminated",
    )


def warc_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write pages to WARC files and read them back, resolving revisits to their responses."""
    pages = read_table(spark, data_dir, "pages")
    archives = write_archives(
        pages, new_scratch_path(spark, "archives"), compress=False
    )
    records = read_archives(archives).select(
        F.col("fields")[PAGE_ID_FIELD.lower()].cast("bigint").alias("page_id"),
        F.length("payload").cast("bigint").alias("payload_bytes"),
        payload_digest(F.col("payload")).alias("payload_digest"),
        "record_type",
        "record_id",
        "refers_to",
    )
    return resolve_revisits(
        materialize(records), "page_id", "payload_bytes", "payload_digest"
    ).select(
        "page_id",
        "original.payload_bytes",
        "original.payload_digest",
        "record_type",
        F.when(F.col("record_type") == "revisit", F.col("original.page_id")).alias(
            "refers_to"
        ),
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality signals, and whether it and its source pass the rules."""
    return evaluate_quality(
        read_table(spark, data_dir, "documents"), F.col("source")
    ).select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
        "kept",
        "host_failure_rate",
    )


def token_shard_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write wavelet shards and read back each document's offset, token count and checksum."""
    docs = read_table(spark, data_dir, "documents")
    output_dir = new_scratch_path(spark, "tokens")
    shards = write_token_shards(
        docs, output_dir, vocabulary_path(WORD_TOKENIZER), END_OF_DOCUMENT
    )
    checksum = F.crc32("token_ids").alias("ids_crc32")
    return shards.documents(packed=True).select("doc_id", "start", "n_tokens", checksum)


def line_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the boilerplate lines dropped from each document and hash the remaining text."""
    kept_digest = F.sha2(to_valid_utf8(F.col("kept_text")), 256).alias("kept_sha256")
    deduplicated = dedup_lines(read_table(spark, data_dir, "documents"))
    return deduplicated.select("doc_id", "n_lines", "n_dropped", kept_digest)


def substring_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the words in each document that duplicate an earlier passage and hash the rest."""
    deduplicated = dedup_substrings(read_table(spark, data_dir, "documents"))
    return deduplicated.withColumn(
        "kept", split_words(to_valid_utf8(F.col("kept_text")))
    ).select(
        "doc_id",
        (F.size("kept") + F.col("n_removed")).alias("n_words"),
        "n_removed",
        F.sha2(F.concat_ws(" ", "kept"), 256).alias("kept_sha256"),
    )


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash fingerprint and near-duplicate group."""
    grouped = simhash.near_duplicates(read_table(spark, data_dir, "documents"))
    fingerprint_hex = F.lpad(F.lower(F.hex("fingerprint")), 16, "0")
    return grouped.select(
        "doc_id", fingerprint_hex.alias("fingerprint"), "component_id"
    )
