"""Queries that run each operator on a corpus directory and return a flat report.

The directory contains the Parquet tables `documents`, `benchmark` and `pages`. Large outputs, such
as token ids and cleaned texts, are reported as digests so that runs are cheap to compare.
"""

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tiletotals.llm import bpe
from tiletotals.llm.decontamination import find_contamination
from tiletotals.llm.license_texts import NAME
from tiletotals.llm.licenses import scan_licenses
from tiletotals.llm.quality import evaluate_quality
from tiletotals.llm.repeats import MIN_REPEAT_WORDS, find_repeats
from tiletotals.llm.shards import write_shards
from tiletotals.llm.simhash import group_near_duplicates
from tiletotals.llm.url_filter import RULE_SCHEMA, classify_urls
from tiletotals.llm.vocabulary import get_tokenizer_path
from tiletotals.sources.literal import literal_table
from tiletotals.workspace import new_scratch_path

WORD_TOKENIZER = "word_bpe_49k.json"
BYTE_RANKS = "byte_bpe_50k.tiktoken"

# Default URL rules, as (host, path, verdict).
URL_RULES = (
    ("org", "/", "allow"),
    ("example.org", "/es/", "block"),
    ("example.org", "/en/1", "block"),
    ("com", "/fr/", "allow"),
    ("com", "/de/", "block"),
)


def read_corpus(
    spark: SparkSession, corpus: str, table: str = "documents"
) -> DataFrame:
    """Read a Parquet table from a corpus directory."""
    return spark.read.parquet(f"{corpus}/{table}.parquet")


def encode_corpus(spark: SparkSession, corpus: str) -> DataFrame:
    """Return each document's BPE token count, with digests of its token ids and decoded text."""
    encoded = bpe.encode(
        read_corpus(spark, corpus), get_tokenizer_path(WORD_TOKENIZER), decoded=True
    )
    return encoded.select(
        "doc_id",
        F.size("ids").cast("bigint").alias("n_tokens"),
        F.sha2(F.concat_ws(" ", F.col("ids").cast("array<string>")), 256).alias(
            "ids_sha256"
        ),
        F.sha2("decoded", 256).alias("decoded_sha256"),
        "shared_bytes",
    )


def find_near_duplicate_documents(spark: SparkSession, corpus: str) -> DataFrame:
    """Return each document's hexadecimal SimHash fingerprint and near-duplicate group."""
    groups = group_near_duplicates(read_corpus(spark, corpus))
    return groups.withColumn("fingerprint", F.format_string("%016x", "fingerprint"))


def evaluate_document_quality(spark: SparkSession, corpus: str) -> DataFrame:
    """Return each document's statistics and whether it passes the quality filter."""
    return evaluate_quality(read_corpus(spark, corpus))


def find_repeated_passages(spark: SparkSession, corpus: str) -> DataFrame:
    """Return each document's duplication statistics and a digest of its deduplicated text.

    Repeats of at least 400 bytes are removed. `n_repeated_words` counts the words in repeated
    passages of over 50 words, removed or not, and `has_repeat` flags a repeat of either kind.
    """
    n_repeated_words = F.aggregate(
        "word_spans",
        F.lit(0).cast("bigint"),
        lambda acc, span: acc + span.stop - span.start,
    )
    return find_repeats(read_corpus(spark, corpus), n_words=MIN_REPEAT_WORDS).select(
        "doc_id",
        "n_bytes",
        (F.col("n_bytes") - F.octet_length("kept")).alias("n_removed"),
        F.size("spans").cast("bigint").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
        n_repeated_words.alias("n_repeated_words"),
        (F.size("spans") + F.size("word_spans") > 0).alias("has_repeat"),
    )


def find_contaminated_documents(spark: SparkSession, corpus: str) -> DataFrame:
    """Report whether each document is contaminated by a benchmark item, and by which one."""
    report = find_contamination(
        read_corpus(spark, corpus), read_corpus(spark, corpus, "benchmark")
    )
    return report.withColumn(
        "n_tiles", F.coalesce(F.array_size("tiles"), F.lit(0))
    ).drop("tiles")


def url_verdicts(
    spark: SparkSession, corpus: str, rules: Iterable[tuple[str, str, str]] = URL_RULES
) -> DataFrame:
    """Report whether each page's URL is allowed, and which rule matched."""
    return classify_urls(
        read_corpus(spark, corpus, "pages"), literal_table(spark, rules, RULE_SCHEMA)
    )


def detect_document_licenses(spark: SparkSession, corpus: str) -> DataFrame:
    """Return the licenses detected in each document, with the best match score.

    `labels` covers all matches. `n_base`, `base_labels` and the word positions cover only matches
    that name a license explicitly.
    """

    def format_labels(matches_col: str) -> Column:
        return F.array_join(F.sort_array(F.array_distinct(f"{matches_col}.label")), ",")

    scanned = scan_licenses(read_corpus(spark, corpus))
    return scanned.withColumn(
        "named", F.filter("matches", lambda m: m.kind == NAME)
    ).select(
        "doc_id",
        "n_words",
        F.size("named").cast("bigint").alias("n_base"),
        F.array_min("named.start").cast("bigint").alias("first_word"),
        F.array_max("named.start").cast("bigint").alias("last_word"),
        format_labels("named").alias("base_labels"),
        format_labels("matches").alias("labels"),
        F.coalesce(F.array_max("matches.score"), F.lit(0.0)).alias("score"),
    )


def write_training_shards(
    spark: SparkSession, corpus: str, output: str | None = None
) -> DataFrame:
    """Write the documents as shuffled token shards and return a manifest of the slots."""
    output = output or new_scratch_path(spark, "shards")
    return write_shards(
        read_corpus(spark, corpus), get_tokenizer_path(BYTE_RANKS), output
    )
