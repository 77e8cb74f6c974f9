import itertools
import random
import re

import pytest
import xxhash

from tests.llm.texts import (
    assert_same_rows,
    create_documents_df,
    make_edge_case_rows,
    generate_text,
)
from tests.support.compare import collect_rows
from tiletotals.llm.queries import find_near_duplicate_documents
from tiletotals.llm.simhash import (
    find_close_pairs,
    drop_near_duplicates,
    group_near_duplicates,
)
from tiletotals.sources.literal import literal_table


def reference_fingerprint(text, width=3):
    words = re.findall(
        r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    )
    starts = range(max(len(words) - width + 1, 1) if words else 0)
    shingles = [" ".join(words[start : start + width]).encode() for start in starts]
    hashes = [f"{xxhash.xxh64_intdigest(shingle, 42):064b}" for shingle in shingles]
    return int(
        "0" + "".join("01"[2 * bits.count("1") > len(hashes)] for bits in zip(*hashes)),
        2,
    )


def find_components(nodes, edges):
    components = {node: frozenset([node]) for node in nodes}
    for a, b in edges:
        if b not in components[a]:
            components |= dict.fromkeys(merged := components[a] | components[b], merged)
    return components


def brute_force_close_pairs(fingerprints, distance):
    return [
        (a, b)
        for a, b in itertools.combinations(fingerprints, 2)
        if (a ^ b).bit_count() <= distance
    ]


def brute_force_groups(rows, width=3, distance=2):
    fingerprints = [reference_fingerprint(text, width) for _, text in rows]
    components = find_components(
        fingerprints, brute_force_close_pairs(set(fingerprints), distance)
    )
    doc_ids = {}
    for (doc_id, _), fp in zip(rows, fingerprints):
        doc_ids.setdefault(components[fp], []).extend(
            [] if doc_id is None else [doc_id]
        )
    return [
        (doc_id, fp, min(doc_ids[components[fp]], default=None))
        for (doc_id, _), fp in zip(rows, fingerprints)
    ]


def make_near_duplicates():
    words = generate_text(600, "original").split()
    return [
        (n, " ".join(words[: 9 * n] + ["Edit"] + words[9 * n + 1 :])) for n in range(40)
    ]


@pytest.mark.parametrize("width, distance", [(3, 2), (1, 0)])
def test_groups_match_brute_force(spark, width, distance):
    rows = (
        make_edge_case_rows()
        + make_near_duplicates()
        + [(50, "A b"), (51, "a\tB"), (52, "one two three four")]
    )
    actual = collect_rows(
        group_near_duplicates(create_documents_df(spark, rows), width, distance)
    )
    assert_same_rows(
        [(doc_id, fp % 2**64, group_id) for doc_id, fp, group_id in actual],
        brute_force_groups(rows, width, distance),
    )


@pytest.mark.parametrize("distance, shard_size", [(1, 1000), (2, 1000), (2, 4), (3, 4)])
def test_close_pairs_preserve_components_with_skewed_shards(
    spark, as_if_huge, distance, shard_size
):
    rng = random.Random(distance)
    centres = [rng.getrandbits(63) for _ in range(3)]
    flip_masks = [
        sum(1 << bit for bit in rng.sample(range(63), rng.randint(1, 4)))
        for _ in range(500)
    ]
    hashes = {rng.choice(centres) ^ mask for mask in flip_masks}
    fingerprints_df = literal_table(
        spark, [(value,) for value in hashes], "fingerprint bigint"
    )
    pairs = collect_rows(find_close_pairs(fingerprints_df, distance, shard_size))
    assert all((a ^ b).bit_count() <= distance for a, b in pairs)
    assert find_components(hashes, pairs) == find_components(
        hashes, brute_force_close_pairs(hashes, distance)
    )


def test_drop_near_duplicates_keeps_one_row_per_group(spark, as_if_huge):
    rows = make_edge_case_rows() + make_near_duplicates()
    docs_df = create_documents_df(spark, rows)
    deduped_df = drop_near_duplicates(docs_df)
    assert deduped_df.dtypes == docs_df.dtypes
    expected = {
        (doc_id, fp)
        for doc_id, fp, group_id in brute_force_groups(rows)
        if doc_id == group_id
    }
    assert_same_rows(
        [(row.doc_id, reference_fingerprint(row.text)) for row in deduped_df.collect()],
        expected,
    )


def test_empty_table(spark):
    assert group_near_duplicates(create_documents_df(spark, [])).collect() == []


def test_report_matches_brute_force(spark, corpus, corpus_rows):
    expected = [
        (doc_id, f"{fp:016x}", group_id)
        for doc_id, fp, group_id in brute_force_groups(corpus_rows)
    ]
    assert_same_rows(find_near_duplicate_documents(spark, corpus), expected)
