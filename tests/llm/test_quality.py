import re
from collections import Counter

import numpy as np
import pytest

from tests.llm.texts import (
    assert_same_rows,
    create_documents_df,
    make_edge_case_rows,
    generate_text,
)
from tests.support.compare import collect_rows
from tiletotals.llm.quality import COUNT_COLUMNS, drop_low_quality, evaluate_quality
from tiletotals.llm.queries import evaluate_document_quality, read_corpus
from tiletotals.llm.robust import RobustGaussian, chi_squared_quantile
from tiletotals.sources.literal import literal_table

SCHEMA = "doc_id bigint, text string, lang string, source string"
WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def reference_counts(text):
    words = re.findall(WORD_PATTERN, text or "")
    lines = [line for line in (text or "").split("\n") if re.search(WORD_PATTERN, line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    trigram_counts = Counter(trigrams)
    repeated_positions = {
        start + n
        for start, trigram in enumerate(trigrams)
        if trigram_counts[trigram] > 1
        for n in range(3)
    }
    n_symbols = sum(char in "#*$%&|<>" for char in text or "")
    counts = (
        len(words),
        len("".join(words)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )
    return *counts, len(words) < 50 or 100 * len(repeated_positions) > 50 * len(words)


def test_edge_case_counts_when_corpus_is_too_small_to_fit_model(spark):
    repeated_words = [f"w{n}" for n in range(15)]
    half_repeated_text = " ".join(
        repeated_words + [f"u{n}" for n in range(30)] + repeated_words
    )
    rows = make_edge_case_rows() + [
        (1, "a a a a"),
        (2, "a b c x a b c d\n \n \nline\nline\r\nline\n<#|&> ^-\\"),
        (3, half_repeated_text),
        (4, half_repeated_text.replace("u7 ", "")),
        (5, generate_text(49, 5)),
        (6, generate_text(50, 6)),
    ]
    quality_df = evaluate_quality(
        create_documents_df(spark, [(*row, None, None) for row in rows], SCHEMA)
    )
    expected = [(doc_id, *reference_counts(text)) for doc_id, text in rows]
    assert_same_rows(quality_df, [(*row, not row[-1], None) for row in expected])


def test_detects_outliers_per_source(spark, as_if_huge):
    # Tables and all-caps text simulate low quality, except in the source where tables are the norm.
    def generate_table_text(seed):
        return generate_text(90, seed).replace(" ", " | ")

    valid_rows = [(n, generate_text(80 + n, n), "en", None) for n in range(60)]
    valid_rows += [(100 + n, generate_table_text(n), "en", "tables") for n in range(55)]
    valid_rows += [
        (200 + n, generate_text(150, f"small {n}"), "en", f"small {n}")
        for n in range(60)
    ]
    valid_rows += [(300, generate_text(120, 300), None, "rare")]
    outlier_rows = [
        (400 + n, generate_table_text(f"junk {n}"), "en", None) for n in range(30)
    ]
    outlier_rows += [
        (500 + n, generate_text(90, "copied").upper(), "en", None) for n in range(200)
    ]
    outlier_rows += [
        (800, generate_text(90, 800), "en", "tables"),
        (801, generate_text(90, 801).upper(), "xx", "rare"),
    ]
    docs = create_documents_df(spark, valid_rows + outlier_rows, SCHEMA)
    filtered_df = drop_low_quality(docs)
    assert filtered_df.dtypes == docs.dtypes
    assert_same_rows(filtered_df.select("doc_id", "text", "lang", "source"), valid_rows)


def test_fit_recovers_mean_and_covariance_despite_outliers(spark):
    rng = np.random.default_rng(0)
    covariance = np.array([[1, 1.8], [1.8, 4]])
    inliers = rng.multivariate_normal([5, -3], covariance, 3000)
    # Multivariate outliers: each coordinate is typical on its own, but the combination is not.
    outliers = rng.normal([6.5, -6], 0.4, (700, 2))
    points = np.vstack([inliers, outliers]).tolist()
    points_df = literal_table(
        spark, [("s", *p) for p in points], "stratum string, x0 double, x1 double"
    )
    estimator = RobustGaussian([0.01, 0.01])
    models_df = estimator.fit(points_df)
    [model] = models_df.collect()
    cholesky_factor = np.array([[model.l0_0, 0], [model.l1_0, model.l1_1]])
    assert [model.m0, model.m1] == pytest.approx([5, -3], abs=0.15)
    assert cholesky_factor @ cholesky_factor.T == pytest.approx(covariance, rel=0.15)
    scored_points = np.array(
        collect_rows(estimator.distances(points_df, models_df).drop("stratum"))
    )
    whitened = np.linalg.solve(
        cholesky_factor, (scored_points[:, :2] - [model.m0, model.m1]).T
    )
    assert scored_points[:, 2] == pytest.approx(np.square(whitened).sum(axis=0))


def test_chi_squared_quantiles_match_reference_values():
    assert chi_squared_quantile(0.975, 2) == pytest.approx(7.378, abs=1e-3)
    assert chi_squared_quantile(0.999, 5) == pytest.approx(20.515, abs=1e-3)


def test_empty_table(spark):
    assert evaluate_quality(create_documents_df(spark, [], SCHEMA)).collect() == []


def test_report_matches_reference_counts_and_held_out_labels(
    spark, corpus, corpus_rows
):
    report_df = evaluate_document_quality(spark, corpus)
    expected = [(doc_id, *reference_counts(text)) for doc_id, text in corpus_rows]
    assert_same_rows(
        report_df.select("doc_id", *COUNT_COLUMNS, "base_failed"), expected
    )
    labelled_df = report_df.filter("NOT base_failed").join(
        read_corpus(spark, corpus, "labels"), "doc_id"
    )
    confusion_matrix = Counter(collect_rows(labelled_df.select("quality", "kept")))
    assert confusion_matrix[1, True] > 99 * confusion_matrix[1, False]
    assert confusion_matrix[0, False] > 19 * confusion_matrix[0, True]
