import os
import random
import re

from hypothesis import given
from hypothesis import strategies as st

from tests.llm.texts import (
    assert_same_rows,
    create_documents_df,
    make_edge_case_rows,
    generate_text,
)
from tests.support.compare import collect_rows
from tiletotals.llm import decontamination
from tiletotals.llm.decontamination import drop_contaminated, find_contamination
from tiletotals.llm.queries import find_contaminated_documents, read_corpus
from tiletotals.llm.tiling import greedy_string_tiling

BENCHMARK_SCHEMA = "item_id bigint, text string"


def reference_tiles(item, doc, min_match):
    tiles = []
    while item and doc:
        start_pairs = [(i, j) for i in range(len(item)) for j in range(len(doc))]
        neg_length, i, j = min(
            (-len(os.path.commonprefix([item[i:], doc[j:]])), i, j)
            for i, j in start_pairs
        )
        if -neg_length < min_match:
            break
        tiles.append((i, j, -neg_length))
        item = item[:i] + "#" * -neg_length + item[i - neg_length :]
        doc = doc[:j] + "$" * -neg_length + doc[j - neg_length :]
    return tiles


def words(start, stop):
    return " ".join(f"w{n}é" for n in range(start, stop))


@given(st.text("abc", max_size=25), st.text("abcd", max_size=40), st.integers(1, 4))
def test_greedy_string_tiling_matches_brute_force(item, doc, min_match):
    assert greedy_string_tiling(item, doc, min_match) == reference_tiles(
        item, doc, min_match
    )


def test_detects_reordered_and_partial_copies(spark):
    item = words(0, 20)
    items = [
        (8, item),
        (7, item),
        (7, item),
        (None, words(50, 60)),
        (1, None),
        (2, ""),
        (3, "x"),
    ]
    contaminated_rows = [
        (1, f"Before: {item.upper().replace(' ', ', ')}!"),
        (2, f"{words(13, 20)} so {words(0, 6)} {words(30, 33)} {words(6, 13)}"),
        (3, words(5, 15)),
        (None, f"{generate_text(20_000, 'far')} {words(50, 60)}"),
    ]
    clean_rows = make_edge_case_rows() + [
        (5, words(5, 14)),
        (6, f"{words(0, 7)} " * 50),
        (7, " x ".join(words(n, n + 4) for n in range(0, 20, 4))),
    ]
    docs = create_documents_df(
        spark, contaminated_rows + contaminated_rows[:1] + clean_rows
    )
    actual = find_contamination(
        docs, create_documents_df(spark, items, BENCHMARK_SCHEMA)
    ).collect()
    full_match = (1, True, 2, 7, 1.0, [(0, 1, 20)])
    assert_same_rows(
        [(*row[:-1], row.tiles and list(map(tuple, row.tiles))) for row in actual],
        [
            full_match,
            full_match,
            (2, True, 2, 7, 1.0, [(0, 8, 6), (6, 17, 7), (13, 0, 7)]),
            (3, True, 2, 7, 0.5, [(5, 0, 10)]),
            (None, True, 1, None, 1.0, [(0, 20_000, 10)]),
            *[(doc_id, False, 0, None, 0.0, None) for doc_id, _ in clean_rows],
        ],
    )


def test_flags_long_contiguous_match_regardless_of_item_length(spark):
    docs = create_documents_df(
        spark, [(1, words(40, 53)), (2, f"{words(40, 52)} and {words(70, 82)}")]
    )
    result_df = find_contamination(
        docs, create_documents_df(spark, [(9, words(0, 100))], BENCHMARK_SCHEMA)
    )
    assert_same_rows(
        result_df.select("doc_id", "item_id", "coverage"),
        [(1, 9, 0.13), (2, None, 0.0)],
    )


def test_drop_contaminated_handles_skew_without_broadcast(spark, as_if_huge):
    clean_rows = [(n, generate_text(30, n)) for n in range(40)] + [(None, None)]
    docs = create_documents_df(
        spark,
        clean_rows + [(n, f"{generate_text(9, n)} {words(0, 12)}") for n in range(20)],
    )
    filtered_df = drop_contaminated(
        docs, create_documents_df(spark, [(1, words(0, 12))], BENCHMARK_SCHEMA)
    )
    assert filtered_df.dtypes == docs.dtypes
    assert_same_rows(filtered_df.select("doc_id", "text"), clean_rows)


def test_boilerplate_yields_no_candidate_pairs_but_counts_towards_coverage(
    spark, monkeypatch
):
    boilerplate = words(0, 8)
    join_results = []
    original_shared_seeds = decontamination._shared_seeds
    items = [(n, f"{boilerplate} {words(100 * n, 100 * n + 12)}") for n in range(1, 41)]
    rows = [(n, f"{generate_text(9, n)} {boilerplate}") for n in range(50)]
    rows.append((50, f"{words(703, 708)} and {boilerplate}"))

    def shared_seeds_spy(hits, seeds):
        join_results.append(original_shared_seeds(hits, seeds))
        return join_results[-1]

    monkeypatch.setattr(decontamination, "_shared_seeds", shared_seeds_spy)
    result_df = find_contamination(
        create_documents_df(spark, rows),
        create_documents_df(spark, items, BENCHMARK_SCHEMA),
    )
    contaminated_df = result_df.filter("contaminated").select(
        "doc_id", "n_items", "item_id", "coverage"
    )
    assert_same_rows(contaminated_df, [(50, 1, 7, 0.65)])
    assert join_results[0].count() == 5


def test_matches_all_pairs_tiling_when_items_share_phrases(spark):
    rng = random.Random(3)
    phrases = [words(20 * n, 20 * n + rng.randint(2, 14)) for n in range(25)]

    def sample_text(max_phrases):
        weights = [1 / rank for rank in range(1, 26)]
        return " ".join(rng.choices(phrases, weights, k=rng.randint(1, max_phrases)))

    items = [(n, sample_text(7)) for n in range(30)]
    rows = [(n, sample_text(4)) for n in range(150)]
    expected = []
    for doc_id, text in rows:
        coverages = []
        for item_words in (item.split() for _, item in items):
            lengths = [
                tile.length
                for tile in greedy_string_tiling(item_words, text.split(), 5)
            ]
            if 2 * sum(lengths) >= len(item_words) or max(lengths, default=0) >= 13:
                coverages.append(sum(lengths) / len(item_words))
        expected.append((doc_id, len(coverages), max(coverages, default=0.0)))
    result_df = find_contamination(
        create_documents_df(spark, rows),
        create_documents_df(spark, items, BENCHMARK_SCHEMA),
    )
    assert_same_rows(result_df.select("doc_id", "n_items", "coverage"), expected)
    assert len({n_items for _, n_items, _ in expected}) > 3


def test_empty_tables(spark):
    rows = [(1, words(0, 9))]
    assert (
        find_contamination(
            create_documents_df(spark, []),
            create_documents_df(spark, rows, BENCHMARK_SCHEMA),
        ).collect()
        == []
    )
    assert (
        drop_contaminated(
            create_documents_df(spark, rows),
            create_documents_df(spark, [], BENCHMARK_SCHEMA),
        ).count()
        == 1
    )


def test_report_flags_documents_containing_benchmark_items(spark, corpus, corpus_rows):
    def normalize(text):
        return " ".join(re.findall(r"[^\W_]+", text.lower()))

    items = [
        normalize(row.text) for row in read_corpus(spark, corpus, "benchmark").collect()
    ]
    texts = {doc_id: normalize(text) for doc_id, text in corpus_rows}
    exact_match_ids = {
        doc_id for doc_id, text in texts.items() if any(item in text for item in items)
    }
    report_rows = collect_rows(find_contaminated_documents(spark, corpus))
    flagged_ids = {row[0] for row in report_rows if row[1]}
    assert (
        len(report_rows) == len(texts)
        and exact_match_ids
        and exact_match_ids <= flagged_ids
    )
    assert len(flagged_ids) < 1.2 * len(exact_match_ids)
