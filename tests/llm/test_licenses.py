import re

import pytest

from tests.llm.texts import (
    assert_same_rows,
    create_documents_df,
    make_edge_case_rows,
    generate_text,
)
from tests.support.compare import get_executed_plan
from tiletotals.llm.license_texts import MARK, NAME, NOTICE, TEMPLATES, Template
from tiletotals.llm.licenses import scan_licenses
from tiletotals.llm.queries import detect_document_licenses

NOTICES = {
    template.label: template.text for template in TEMPLATES if template.kind == NOTICE
}


def reference_split_words(text):
    lowercased = re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowercased)


def reference_match_positions(text, kinds):
    words = reference_split_words(text)
    phrases = [
        (reference_split_words(template.text), template.label)
        for template in TEMPLATES
        if template.kind in kinds
    ]
    positions = range(len(words))
    return sorted(
        (start, label)
        for phrase, label in phrases
        for start in positions
        if words[start : start + len(phrase)] == phrase
    )


def test_phrases_match_brute_force(spark):
    rows = make_edge_case_rows() + [
        (1, "MIT_License; mit\nLICENSE mit license"),
        (1, "MIT_License; mit\nLICENSE mit license"),
        (
            2,
            "general public domain license, general x license, public license general public",
        ),
        (3, "MİT license, mit\u00a0license, submit license, mit licenses"),
        (None, f"{generate_text(20_000, 'far')} the General Public License"),
        (5, "CC BY-NC 4.0. All rights reserved. " + "Apache License " * 300),
    ]
    scanned_rows = scan_licenses(create_documents_df(spark, rows)).collect()
    actual = [
        (row.doc_id, row.n_words, [(m.start, m.label) for m in row.matches])
        for row in scanned_rows
    ]
    assert_same_rows(
        actual,
        [
            (
                doc_id,
                len(reference_split_words(text)),
                reference_match_positions(text, [NAME, MARK]),
            )
            for doc_id, text in rows
        ],
    )


def test_detects_notices_with_insertions_and_deletions(spark, as_if_huge):
    notice = reference_split_words(NOTICES["bsd"])
    n_words = len(notice)
    filler = reference_split_words(generate_text(30, "lead"))
    edited_notice = notice[:10] + ["by", "the", "owner"] + notice[10:22] + notice[24:]
    tokenized_docs = [
        filler + notice + filler,
        filler + edited_notice + filler,
        notice + notice,
        notice[: n_words // 2],
        notice[n_words // 2 :] + notice[: n_words // 2],
        notice[: n_words // 2] + filler + notice[n_words // 2 :],
    ]
    scanned_df = scan_licenses(
        create_documents_df(
            spark,
            [(doc_id, " ".join(words)) for doc_id, words in enumerate(tokenized_docs)],
        )
    )
    actual = {
        row.doc_id: [(m.label, m.start, m.stop, m.score) for m in row.matches]
        for row in scanned_df.collect()
    }
    assert actual == {
        0: [("bsd", 30, 30 + n_words, 1.0)],
        1: [("bsd", 30, 31 + n_words, pytest.approx(1 - 2 / n_words))],
        2: [("bsd", 0, n_words, 1.0), ("bsd", n_words, 2 * n_words, 1.0)],
        3: [],
        4: [],
        5: [],
    }


def test_each_notice_matches_only_its_own_label(spark):
    docs = create_documents_df(spark, NOTICES.items(), "doc_id string, text string")
    for row in scan_licenses(docs).collect():
        assert [(m.label, m.score) for m in row.matches if m.kind == NOTICE] == [
            (row.doc_id, 1.0)
        ]


def test_custom_templates_and_empty_input(spark):
    templates = [Template("own", MARK, "Copyleft"), Template("blank", NOTICE, "")]
    docs = create_documents_df(spark, [(1, "a copyleft text")])
    assert scan_licenses(docs, templates).first().matches == [(1, 2, "own", MARK, 1.0)]
    assert scan_licenses(docs, []).first().matches == []
    assert scan_licenses(create_documents_df(spark, [])).collect() == []


def test_report_matches_brute_force_and_uses_broadcast_join(spark, corpus, corpus_rows):
    def format_labels(matches):
        return ",".join(sorted({label for _, label in matches}))

    expected = []
    for doc_id, text in corpus_rows:
        name_matches = reference_match_positions(text, [NAME])
        all_matches = reference_match_positions(text, [NAME, MARK])
        position_bounds = (
            (name_matches[0][0], name_matches[-1][0]) if name_matches else (None, None)
        )
        summary = (
            format_labels(name_matches),
            format_labels(all_matches),
            float(bool(all_matches)),
        )
        expected.append(
            (
                doc_id,
                len(reference_split_words(text)),
                len(name_matches),
                *position_bounds,
                *summary,
            )
        )
    report_df = detect_document_licenses(spark, corpus)
    assert "BroadcastHashJoin [hash" in get_executed_plan(report_df)
    assert_same_rows(report_df, expected)
