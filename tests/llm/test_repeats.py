import hashlib
import os
import random
import re
import string
from collections import Counter

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.texts import (
    assert_same_rows,
    create_documents_df,
    make_edge_case_rows,
    generate_text,
)
from tiletotals.llm import repeats
from tiletotals.llm.queries import find_repeated_passages
from tiletotals.llm.repeats import find_repeats, remove_repeats
from tiletotals.llm.suffix_sort import HashedSuffixes, sort_suffixes


def brute_force_repeats(rows, length):
    texts = [(text or "").encode() for _, text in rows]
    window_hashes = [
        [hash(t[i : i + length]) for i in range(len(t) - length + 1)] for t in texts
    ]
    counts = Counter(
        window_hash for doc_hashes in window_hashes for window_hash in doc_hashes
    )
    for (doc_id, _), text, doc_hashes in zip(rows, texts, window_hashes):
        removed = np.zeros(len(text), bool)
        for i, window_hash in enumerate(doc_hashes):
            if counts[window_hash] > 1:
                removed[i : i + length] = True
        boundaries = np.flatnonzero(
            np.diff(removed, prepend=False, append=False)
        ).tolist()
        spans = [
            {"start": a, "stop": b} for a, b in zip(boundaries[::2], boundaries[1::2])
        ]
        yield doc_id, len(text), spans, np.frombuffer(text, np.uint8)[
            ~removed
        ].tobytes()


def brute_force_word_spans(rows, n_words):
    texts = [tuple(re.findall(r"[^\x20\x09-\x0D]+", text or "")) for _, text in rows]
    window_hashes = [
        [hash(t[i : i + n_words]) for i in range(len(t) - n_words + 1)] for t in texts
    ]
    counts = Counter(
        window_hash for doc_hashes in window_hashes for window_hash in doc_hashes
    )
    for words, doc_hashes in zip(texts, window_hashes):
        repeated = np.zeros(len(words), bool)
        for i, window_hash in enumerate(doc_hashes):
            if counts[window_hash] > 1:
                repeated[i : i + n_words] = True
        boundaries = np.flatnonzero(
            np.diff(repeated, prepend=False, append=False)
        ).tolist()
        yield [
            {"start": a, "stop": b} for a, b in zip(boundaries[::2], boundaries[1::2])
        ]


@settings(deadline=None)
@given(
    st.lists(
        st.tuples(st.integers(0, 2), st.text("ab\0", max_size=12)),
        min_size=1,
        max_size=30,
    ),
    st.sampled_from([251, 2**31 - 1]),
)
def test_sort_suffixes_handles_hash_collisions(entries, modulus):
    entries = sorted(
        ((bucket, text.encode()) for bucket, text in entries), key=lambda e: e[0]
    )
    buckets, suffixes = zip(*entries)
    order, lcp_lengths = sort_suffixes(np.array(buckets), suffixes, modulus)
    expected = sorted(entries)
    assert [entries[index] for index in order] == expected
    assert lcp_lengths.tolist() == [-1] + [
        len(os.path.commonprefix([a[1], b[1]])) if a[0] == b[0] else -1
        for a, b in zip(expected, expected[1:])
    ]


def test_detects_hash_collision():
    hashed = HashedSuffixes([b"\x02\x00", b"\x00\x01"], base=2, modulus=251)
    a, b = np.array([0]), np.array([1])
    assert hashed.common_extension(a, b) == 2 and not hashed.confirms(
        a, b, np.array([2])
    )


def test_finds_repeats_in_edge_case_and_periodic_texts(spark):
    ascii_text = generate_text(400, "passage").encode("ascii", "ignore").decode()
    rows = make_edge_case_rows() + [
        (1, f"A{ascii_text[:400]}B"),
        (2, f"C{ascii_text[:400]}D"),
        (3, f"E{ascii_text[500:899]}F"),
        (4, f"G{ascii_text[500:899]}H"),
        (5, ascii_text[1000:1200]),
        (6, ascii_text[1200:1400]),
        (7, ascii_text[1000:1400]),
        (8, "z" * 400),
        (9, "y" * 401),
        (10, "I" + "abc" * 30_000 + "J"),
        (11, f"{ascii_text[1500:1950]} and {ascii_text[1500:1950]}"),
        (12, generate_text(25_000, "long")[61_000:64_000]),
    ]
    assert_same_rows(
        find_repeats(create_documents_df(spark, rows)), brute_force_repeats(rows, 400)
    )


@pytest.mark.parametrize("length", [1, 14])
def test_finds_dense_repeats_in_random_text(spark, length):
    rng = random.Random(length)
    rows = [(n, "".join(rng.choices("ab", k=rng.randrange(200)))) for n in range(60)]
    result_df = find_repeats(create_documents_df(spark, rows), length, bucket_pieces=20)
    assert_same_rows(result_df, brute_force_repeats(rows, length))


def test_splits_buckets_skewed_by_frequent_passage(spark, as_if_huge, monkeypatch):
    passage = generate_text(100, "hot")
    bucket_sizes = []
    original_sort = repeats._sort_buckets

    def sort_buckets_spy(pieces, length):
        bucket_sizes.extend(
            row["count"] for row in pieces.groupBy("bucket").count().collect()
        )
        return original_sort(pieces, length)

    monkeypatch.setattr(repeats, "_sort_buckets", sort_buckets_spy)
    rows = [
        (
            n,
            generate_text(60, n)
            + passage * (n % 3 == 0)
            + generate_text(60, f"end {n}"),
        )
        for n in range(90)
    ]
    assert_same_rows(
        find_repeats(create_documents_df(spark, rows), bucket_pieces=8),
        brute_force_repeats(rows, 400),
    )
    assert max(bucket_sizes) <= 8


def test_remove_repeats_preserves_schema_and_character_boundaries(spark):
    passage = generate_text(100, "passage")
    rows = [
        (1, f"one {passage}é"),
        (2, f"two,{passage}ê!"),
        (3, passage),
        (4, None),
        (5, ""),
    ]
    docs_df = create_documents_df(spark, rows)
    cleaned_df = remove_repeats(docs_df)
    assert cleaned_df.dtypes == docs_df.dtypes
    expected = [(1, "one "), (2, "two,!"), (4, None), (5, "")]
    assert_same_rows(
        cleaned_df.select("doc_id", "text", "spans"),
        [(*row, "spans") for row in expected],
    )


def test_empty_table(spark):
    assert find_repeats(create_documents_df(spark, [])).collect() == []


def test_report_matches_brute_force(spark, corpus, corpus_rows):
    repeated_word_counts = [
        sum(span["stop"] - span["start"] for span in spans)
        for spans in brute_force_word_spans(corpus_rows, 51)
    ]
    expected = [
        (
            doc_id,
            size,
            size - len(cleaned),
            len(spans),
            hashlib.sha256(cleaned).hexdigest(),
        )
        + (n_words, bool(spans or n_words))
        for (doc_id, size, spans, cleaned), n_words in zip(
            brute_force_repeats(corpus_rows, 400), repeated_word_counts
        )
    ]
    assert_same_rows(find_repeated_passages(spark, corpus), expected)


def test_report_flags_repeats_over_50_words_below_removal_threshold(spark, output):
    letters = list(string.ascii_letters[:51])
    fifty_words = generate_text(50, "stays")
    cjk_text = "".join(map(chr, range(0x4E00, 0x4E00 + 140)))
    cases = [
        (1, " ".join(letters), 0, 51, True),
        (2, "\n\t".join(["before", *letters, "after"]), 0, 51, True),
        (3, f"one {fifty_words} two", 0, 0, False),
        (4, f"none {fifty_words} twofold", 0, 0, False),
        (5, f"!{cjk_text}", 420, 0, True),
        (6, f"?{cjk_text}", 420, 0, True),
        (7, generate_text(900, "clean"), 0, 0, False),
        (8, None, 0, 0, False),
    ]
    create_documents_df(spark, [case[:2] for case in cases]).write.parquet(
        f"{output}/documents.parquet"
    )
    report_df = find_repeated_passages(spark, output)
    result_df = report_df.select(
        "doc_id", "n_removed", "n_repeated_words", "has_repeat"
    )
    assert_same_rows(result_df, [(doc_id, *metrics) for doc_id, _, *metrics in cases])


def test_finds_word_spans_in_edge_case_periodic_and_skewed_texts(spark):
    shared_text = generate_text(60, "common")
    fifty_words = generate_text(50, "one short")
    rows = make_edge_case_rows() + [
        (1, "a " * 51),
        (2, "b " * 52),
        (3, "c d e " * 9000),
        (4, "f" * 500),
    ]
    rows += [(5, " ".join(generate_text(25_000, "long").split()[8170:8221]))]
    rows += [(n, f"{n} {shared_text} and {n} {shared_text}") for n in range(10, 30)]
    rows += [(n, f"{n} {fifty_words} -{n}") for n in range(100, 200)]
    result_df = find_repeats(
        create_documents_df(spark, rows), bucket_pieces=16, n_words=51
    )
    expected_pairs = zip(
        brute_force_repeats(rows, 400), brute_force_word_spans(rows, 51)
    )
    assert_same_rows(
        result_df, [(*row, word_spans) for row, word_spans in expected_pairs]
    )


def test_keeps_spans_below_min_words_unless_long_in_bytes(spark):
    passages = {1: generate_text(51, "goes"), 2: generate_text(50, "stays")}
    passages[3] = "".join(map(chr, range(0x4E00, 0x4E00 + 140)))
    assert all(200 < len(passages[n].encode()) < 400 for n in (1, 2))
    rows = [
        (n, f"{delimiter}{text}{delimiter}")
        for n, text in passages.items()
        for delimiter in "!?"
    ]
    cleaned_df = remove_repeats(
        create_documents_df(spark, rows + [(4, None)]), length=200, min_words=51
    )
    expected = [(n, text if n == 2 else text[0] * 2) for n, text in rows]
    assert_same_rows(cleaned_df.select("doc_id", "text"), expected + [(4, None)])
