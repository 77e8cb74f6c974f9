import hashlib
import json
from itertools import pairwise
from pathlib import Path

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tests.llm.texts import (
    assert_same_rows,
    create_documents_df,
    make_edge_case_rows,
    generate_text,
)
from tests.support.compare import get_executed_plan, collect_rows
from tiletotals.llm import bpe
from tiletotals.llm.queries import WORD_TOKENIZER, encode_corpus
from tiletotals.llm.vocabulary import Vocabulary, get_tokenizer_path

BYTE_TOKENIZER = "byte_bpe_50k.json"
FRAGMENTS = [
    *"ab Z'st1.,!\n\t\r\x1c\u00a0\u0085\u2003\u3000\u0301éßİǅ×語😀",
    "<|endoftext|>",
    " the",
]


@pytest.fixture(scope="module", params=[WORD_TOKENIZER, BYTE_TOKENIZER])
def path(request):
    return get_tokenizer_path(request.param)


@pytest.fixture(scope="module")
def vocabulary(path):
    return Vocabulary(Path(path).read_text())


def reference_round_trip(tokenizer, text):
    ids = tokenizer.encode(text or "", add_special_tokens=False).ids
    return ids, tokenizer.decode(ids, skip_special_tokens=False)


@pytest.mark.parametrize("chunk_bytes", [8, 256])
def test_ids_and_decoded_text_match_reference_tokenizer(spark, path, chunk_bytes):
    passage = generate_text(400, "passage")
    unspaced_text = "".join(generate_text(500, "glued").replace(".", "").split())
    rows = make_edge_case_rows() + [
        (n, f"{generate_text(n, n)}{passage} <|endoftext|>{n}") for n in range(6)
    ]
    rows += [
        (10, unspaced_text),
        (11, "é" + unspaced_text),
        (12, "a" * 3000),
        (13, " " * 2000 + "x"),
    ]
    tokenizer = Tokenizer.from_file(path)
    encoded_df = bpe.encode(
        create_documents_df(spark, rows), path, chunk_bytes, decoded=True
    )
    actual = collect_rows(encoded_df.select("doc_id", "ids", "decoded", "shared_bytes"))
    assert_same_rows(
        [row[:3] for row in actual],
        [(doc_id, *reference_round_trip(tokenizer, text)) for doc_id, text in rows],
    )
    assert all(row[3] > len(passage) / 2 for row in actual if row[0] in range(6))


@settings(deadline=None, max_examples=300)
@given(
    st.lists(st.sampled_from(FRAGMENTS), min_size=2, max_size=60),
    st.sets(st.integers(1, 90)),
)
def test_repairs_arbitrary_chunk_boundaries(vocabulary, fragments, split_offsets):
    text = "".join(fragments)
    data = text.encode()
    boundaries = sorted(
        len(text[:offset].encode()) for offset in split_offsets if offset < len(text)
    )
    encoded_chunks = vocabulary.encode(
        [data[start:end] for start, end in pairwise([0, *boundaries, len(data)])]
    )
    [repaired_ids] = vocabulary.unpack(
        [bpe.repair_chunk_boundaries(vocabulary, data, boundaries, encoded_chunks)]
    ).to_pylist()
    assert repaired_ids == reference_round_trip(vocabulary.tokenizer, text)[0]


def test_byte_level_encoding_round_trips(spark):
    path = get_tokenizer_path(BYTE_TOKENIZER)
    decoded_df = bpe.decode(
        bpe.encode(create_documents_df(spark, make_edge_case_rows()), path), path
    )
    assert_same_rows(
        decoded_df, [(doc_id, text or "") for doc_id, text in make_edge_case_rows()]
    )


def test_decode_skips_null_and_invalid_ids(spark):
    rows = [(1, None), (2, []), (3, [None, -1, 10**6, 49407])]
    encoded_df = create_documents_df(spark, rows, "doc_id bigint, ids array<int>")
    decoded_df = bpe.decode(encoded_df, get_tokenizer_path(WORD_TOKENIZER))
    assert_same_rows(decoded_df, [(1, ""), (2, ""), (3, "<|endoftext|>")])


def test_empty_table(spark):
    assert (
        bpe.encode(
            create_documents_df(spark, []), get_tokenizer_path(WORD_TOKENIZER)
        ).collect()
        == []
    )


def test_rejects_context_dependent_tokenizer():
    tokenizer_config = json.loads(Path(get_tokenizer_path(BYTE_TOKENIZER)).read_text())
    with pytest.raises(ValueError, match="independently"):
        Vocabulary(
            json.dumps(
                tokenizer_config | {"normalizer": {"type": "Prepend", "prepend": "_"}}
            )
        )


def test_report_has_expected_digests_and_reuses_shuffle(spark, corpus, corpus_rows):
    tokenizer = Tokenizer.from_file(get_tokenizer_path(WORD_TOKENIZER))
    expected = []
    for doc_id, text in corpus_rows:
        ids, decoded = reference_round_trip(tokenizer, text)
        hash_inputs = [" ".join(map(str, ids)), decoded]
        expected.append(
            (
                doc_id,
                len(ids),
                *(hashlib.sha256(value.encode()).hexdigest() for value in hash_inputs),
            )
        )
    report_df = encode_corpus(spark, corpus).drop("shared_bytes")
    reused_exchanges = [
        line
        for line in get_executed_plan(report_df).splitlines()
        if "ReusedExchange" in line
    ]
    assert any("packed" in line for line in reused_exchanges)
    assert_same_rows(report_df, expected)
