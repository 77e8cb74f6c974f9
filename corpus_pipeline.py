"""From raw documents to token ids: filter by quality, deduplicate, decontaminate and encode.

    spark-submit --conf spark.checkpoint.dir=SHARED corpus_pipeline.py CORPUS OUTPUT

Each stage takes the Spark session, the previous stage's output and the corpus directory. All stages
except the last preserve the input columns. Null texts are dropped in the first stage and duplicate
rows in the second. Empty input produces empty output.
"""

import argparse
import json
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tiletotals.llm import bpe
from tiletotals.llm.decontamination import drop_contaminated
from tiletotals.llm.quality import drop_low_quality
from tiletotals.llm.queries import WORD_TOKENIZER, read_corpus
from tiletotals.llm.repeats import remove_repeats
from tiletotals.llm.simhash import drop_near_duplicates
from tiletotals.llm.vocabulary import get_tokenizer_path
from tiletotals.session import build_session
from tiletotals.sources.commits import open_state_store
from tiletotals.sources.storage import RecordStore
from tiletotals.workspace import releasing_shuffles


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop short or repetitive documents, and outliers within each language and source."""
    return drop_low_quality(docs)


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the first document in each group of exact or near duplicates."""
    return drop_near_duplicates(docs, shingle_words=3, max_distance=2)


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove duplicate passages of at least 51 words or 400 bytes, and recompute `n_chars`.

    The search uses a 200-byte window, which 51 words fill if they average three letters or more.
    """
    deduplicated_df = remove_repeats(docs, length=200, min_words=51)
    return deduplicated_df.withColumn("n_chars", F.length("text").cast("bigint"))


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that leak an item from the benchmark table in `sf_dir`."""
    return drop_contaminated(docs, read_corpus(spark, sf_dir, "benchmark"))


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize each document and return its token `ids`, token count and decoded text."""
    encoded_df = bpe.encode(docs, get_tokenizer_path(WORD_TOKENIZER), decoded=True)
    n_tokens = F.size("ids").cast("bigint").alias("n_tokens")
    return encoded_df.select("doc_id", n_tokens, "ids", "decoded")


STAGES = [
    ("quality_rules", filter_quality),
    ("simhash_near_dedup", deduplicate),
    ("suffix_array_dedup", cut_repeated_passages),
    ("benchmark_decontamination", decontaminate),
    ("bpe_encoding", encode),
]


def run(spark: SparkSession, sf_dir: str, output: str | None = None) -> DataFrame:
    """Run all stages on the `documents` table in `sf_dir` and return the final result.

    Each stage's result is written as Parquet under the stage name in `output` (default: the shared
    directory) and read back for the next stage. Rerunning with an interrupted run's output resumes
    after the last completed stage, so the corpus must not change between runs. An output directory
    that belongs to another corpus is rejected.
    """
    output = open_state_store(
        spark, output, "corpus", sf_dir, stages=[name for name, _ in STAGES]
    )
    completed_stages = RecordStore(spark, f"{output}/finished")
    docs = read_corpus(spark, sf_dir)
    for name, stage in STAGES:
        if not completed_stages.names(name):
            # Partial output from an interrupted attempt is neither read nor deleted.
            previous_attempts = RecordStore(spark, output).names(f"{name}*")
            attempt_dir = f"{name}-{uuid.uuid4().hex}" if previous_attempts else name
            with releasing_shuffles(spark):
                stage(spark, docs, sf_dir).write.parquet(
                    f"{output}/{attempt_dir}", compression="zstd"
                )
            completed_stages.create(name, json.dumps(attempt_dir))
        docs = spark.read.parquet(f"{output}/{json.loads(completed_stages.read(name))}")
    return docs


def main() -> None:
    """Run the pipeline from the command line."""
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "corpus", help="folder with documents.parquet and benchmark.parquet"
    )
    parser.add_argument(
        "output", help="folder for each stage's result; give it again to resume"
    )
    args = parser.parse_args()
    run(build_session("corpus-pipeline"), args.corpus, args.output)


if __name__ == "__main__":
    main()
