"""Near-duplicate detection with SimHash fingerprints (Charikar, 2002).

Fingerprints within Hamming distance d match in at least 8 - d of their 8 bytes. An inverted index
on (position, byte) counts the matches for each pair. Pairs with at least 8 - d become candidates,
which are then verified by their exact Hamming distance.

A single index over the corpus would have only 2048 posting lists and take quadratic time. It is
therefore sharded on subsets of the byte positions, chosen so that every candidate pair shares at
least one shard.
"""

import itertools
from collections import defaultdict
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tiletotals.llm.rows import (
    ROW_KEY,
    as_bytes,
    select_keyed_texts,
    map_slices,
    join_findings,
)
from tiletotals.operators.components import connected_components
from tiletotals.operators.joins import lookup_join, salted_join
from tiletotals.workspace import checkpoint

SHINGLE_WORDS = 3
MAX_DISTANCE = 2
SHINGLE_SEED = 42

# Larger shards are split by keying on all but d bytes, leaving at most 256**d fingerprints each.
FINGERPRINTS_PER_SHARD = 256

BYTE_PAIRS = [(0, 1), (2, 3), (4, 5), (6, 7)]
BYTE_TO_BITS = np.arange(256)[:, None] >> np.arange(8) & 1


def group_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
    fingerprints_per_shard: int = FINGERPRINTS_PER_SHARD,
) -> DataFrame:
    """Group documents into connected components, linking fingerprints within `max_distance` bits.

    Returns `doc_id`, the 64-bit `fingerprint` and `component_id`, which is the smallest id in the
    group and is null only if all its ids are null. Texts without words have fingerprint 0 and are
    grouped like any others. A bit that is set in exactly half of a text's shingle hashes is 0.
    """
    grouped = _groups(docs, shingle_words, max_distance, fingerprints_per_shard)
    return grouped.select(
        "doc_id", "fingerprint", F.col("first.doc_id").alias("component_id")
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Keep one row per group: the smallest id (nulls last), with ties broken by lowest text hash."""
    grouped = _groups(docs, shingle_words, max_distance, FINGERPRINTS_PER_SHARD)
    is_canonical = F.expr(
        " AND ".join(f"{name} = first.{name}" for name in ROW_KEY)
    ).alias("stays")
    # Most groups are singletons, so only join back the keys that need deduplication.
    duplicate_keys = (
        grouped.groupBy(*ROW_KEY, is_canonical).count().filter("NOT stays OR count > 1")
    )
    flagged = join_findings(docs, duplicate_keys, "left")
    row_number = F.row_number().over(
        Window.partitionBy(*ROW_KEY).orderBy(F.col("doc").cast("string"))
    )
    deduplicated = (
        flagged.filter("stays").withColumn("copy", row_number).filter("copy = 1")
    )
    return (
        flagged.filter("stays IS NULL")
        .select("doc.*")
        .union(deduplicated.select("doc.*"))
    )


def compute_fingerprint(text: bytes, shingle_words: int = SHINGLE_WORDS) -> int:
    """Return the signed 64-bit SimHash of a text's word shingles, after ASCII lowercasing."""
    words = text.lower().split()
    shifted = [
        itertools.islice(words, n, None) for n in range(min(shingle_words, len(words)))
    ]
    shingles = map(b" ".join, zip(*shifted))
    digests = map(xxhash.xxh64_intdigest, shingles, itertools.repeat(SHINGLE_SEED))
    hashes = np.fromiter(digests, "<u8")
    byte_bins = hashes.view(np.uint8).reshape(-1, 8) + np.arange(
        0, 2048, 256, dtype=np.int16
    )
    bit_counts = (
        np.bincount(byte_bins.ravel(), minlength=2048).reshape(8, 256) @ BYTE_TO_BITS
    )
    return int(
        np.packbits(2 * bit_counts > len(hashes), bitorder="little").view("<i8")[0]
    )


def find_close_pairs(
    fingerprints: DataFrame, max_distance: int, fingerprints_per_shard: int
) -> DataFrame:
    """Return edges (`a`, `b`) connecting all distinct `fingerprint` values within `max_distance`.

    Edges that would only close a cycle within a shard are omitted, so there are never more edges
    than index entries, however densely the fingerprints cluster.
    """
    pair_combinations = itertools.combinations(
        BYTE_PAIRS, len(BYTE_PAIRS) - max_distance
    )
    coarse_masks = _byte_masks_sql(sum(pairs, ()) for pairs in pair_combinations)
    fine_masks = _byte_masks_sql(itertools.combinations(range(8), 8 - max_distance))
    shard_key = ["mask", "fixed"]
    masked_fingerprint = F.expr("fingerprint & mask")
    entries = fingerprints.selectExpr("fingerprint", f"explode({coarse_masks}) AS mask")
    entries = entries.withColumn("fixed", masked_fingerprint)
    oversized_shards = checkpoint(
        entries.groupBy(*shard_key)
        .count()
        .filter(F.col("count") > fingerprints_per_shard)
    )
    refined_masks = f"IF(count IS NULL, array(mask), filter({fine_masks}, finer -> (finer & mask) = mask))"
    shards = (
        lookup_join(entries, oversized_shards, shard_key, ["fingerprint"], "left")
        .selectExpr("fingerprint", f"explode({refined_masks}) AS mask")
        .groupBy("mask", masked_fingerprint)
        .agg(F.sort_array(F.collect_set("fingerprint")).alias("members"))
        .filter(F.size("members") > 1)
    )

    def find_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            shard_members = batch["members"].to_numpy(zero_copy_only=False)
            edges = [
                pair
                for members in shard_members
                for pair in _scan_count(members, max_distance)
            ]
            a, b = np.array(edges, np.int64).reshape(-1, 2).T
            yield pa.record_batch({"a": a, "b": b})

    return shards.select("members").mapInArrow(find_edges, "a bigint, b bigint")


def _groups(
    docs: DataFrame, shingle_words: int, max_distance: int, fingerprints_per_shard: int
) -> DataFrame:
    """Return `ROW_KEY`, `doc_id`, `fingerprint` and `first`, the group's canonical id and key."""
    if shingle_words < 1 or not 0 <= max_distance < len(BYTE_PAIRS):
        raise ValueError(
            "shingles need a word or more, and the distance must be 0 to 3 bits"
        )

    def hash_batch(batch: pa.RecordBatch) -> list[list[int]]:
        return [
            [
                compute_fingerprint(text, shingle_words)
                for text in as_bytes(batch["text"])
            ]
        ]

    texts = select_keyed_texts(docs)
    keep_columns = [*ROW_KEY, "doc_id"]
    hashed_docs = checkpoint(
        map_slices(
            texts, "text", keep_columns, "fingerprint bigint", lambda: hash_batch
        )
    )
    sort_key = F.struct(F.isnull("doc_id").alias("nameless"), "doc_id", *ROW_KEY)
    fingerprints = checkpoint(
        hashed_docs.groupBy("fingerprint").agg(F.min(sort_key).alias("first"))
    )
    edges = checkpoint(
        find_close_pairs(fingerprints, max_distance, fingerprints_per_shard).distinct()
    )
    labels = (
        connected_components(edges.withColumn("nearness", F.col("a")), "nearness")
        .select(F.explode(F.array("a", "b")).alias("fingerprint"), "component")
        .distinct()
    )
    labeled = checkpoint(labels.join(fingerprints, "fingerprint"))
    canonical_docs = labeled.groupBy("component").agg(F.min("first").alias("leader"))
    canonical_lookup = salted_join(
        labeled.drop("first"), canonical_docs, ["component"], ["fingerprint"]
    )
    resolved = fingerprints.join(canonical_lookup, "fingerprint", "left").select(
        "fingerprint", F.coalesce("leader", "first").alias("first")
    )
    return salted_join(hashed_docs, resolved, ["fingerprint"], ROW_KEY)


def _byte_masks_sql(position_sets: Iterable[tuple[int, ...]]) -> str:
    """Build a SQL array of 64-bit masks, one for each set of byte positions."""
    masks = [
        bytes(255 * (i in positions) for i in range(8)) for positions in position_sets
    ]
    literals = [f"{int.from_bytes(mask, 'little', signed=True)}L" for mask in masks]
    return f"array({', '.join(literals)})"


def _scan_count(
    fingerprints: np.ndarray, max_distance: int
) -> Iterator[tuple[int, int]]:
    """Run ScanCount on a shard, linking each fingerprint once to every earlier group it matches."""
    unsigned = fingerprints.astype("<u8")
    terms = [
        list(enumerate(row)) for row in unsigned.view(np.uint8).reshape(-1, 8).tolist()
    ]
    posting_lists = defaultdict(list)
    for i, fingerprint_terms in enumerate(terms):
        for term in fingerprint_terms:
            posting_lists[term].append(i)
    index = {term: np.array(postings) for term, postings in posting_lists.items()}
    labels = np.arange(len(fingerprints))
    for i in range(1, len(fingerprints)):
        match_counts = np.bincount(np.concatenate([index[term] for term in terms[i]]))[
            :i
        ]
        candidates = np.flatnonzero(match_counts >= 8 - max_distance)
        distances = np.bitwise_count(unsigned[candidates] ^ unsigned[i])
        matches = candidates[distances <= max_distance]
        for label, j in dict(zip(labels[matches].tolist(), matches.tolist())).items():
            labels[labels == label] = i
            yield fingerprints[j], fingerprints[i]
