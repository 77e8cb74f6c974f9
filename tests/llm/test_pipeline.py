import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from tests.llm.texts import (
    assert_same_rows,
    create_documents_df,
    make_edge_case_rows,
    generate_text,
)
from tests.support.compare import collect_rows
from tiletotals.llm.queries import WORD_TOKENIZER
from tiletotals.llm.vocabulary import get_tokenizer_path
from tiletotals.sources.commits import StoreMismatch

DOCUMENT_SCHEMA = (
    "doc_id bigint, text string, lang string, source string, n_chars bigint"
)


def write_corpus(spark, corpus_dir, doc_rows, benchmark_rows):
    docs = create_documents_df(
        spark, [(*row, None, None, None) for row in doc_rows], DOCUMENT_SCHEMA
    )
    docs.write.parquet(f"{corpus_dir}/documents.parquet")
    create_documents_df(
        spark, benchmark_rows, "item_id bigint, text string"
    ).write.parquet(f"{corpus_dir}/benchmark.parquet")
    return docs


def test_each_stage_removes_expected_content(spark, tmp_path, output):
    passage = generate_text(90, "passage")
    benchmark_item = generate_text(30, "item")
    clean = [(n, generate_text(100 + n, n)) for n in range(70)]
    # Synthetic low-quality text, duplicates of document 3, shared passages and a benchmark leak.
    low_quality = [
        (100, generate_text(100, "junk").replace(" ", "### ")),
        (101, "too short"),
    ]
    duplicates = [(102, clean[3][1]), (103, clean[3][1].replace("\n", "\n\n"))]
    long_passage_prefixes = {
        104: generate_text(200, "first") + "!",
        105: generate_text(200, "second") + "?",
    }
    overlapping = [
        (doc_id, text + passage) for doc_id, text in long_passage_prefixes.items()
    ]
    short_passage_prefixes = {
        107: generate_text(200, "third") + "!",
        108: generate_text(200, "fourth") + "?",
    }
    overlapping += [
        (doc_id, text + generate_text(51, "brief passage"))
        for doc_id, text in short_passage_prefixes.items()
    ]
    contaminated = [(106, f"{generate_text(80, 'leak')} {benchmark_item}")]
    valid_edge_cases = [
        row for row in make_edge_case_rows() if len((row[1] or "").split()) >= 50
    ]
    rows = (
        clean
        + low_quality
        + duplicates
        + overlapping
        + contaminated
        + make_edge_case_rows()
    )
    docs = write_corpus(spark, tmp_path, rows, [(1, benchmark_item), (None, None)])

    encoded_df = corpus_pipeline.run(spark, str(tmp_path), output)

    final_rows = [
        *clean,
        *set(valid_edge_cases),
        *long_passage_prefixes.items(),
        *short_passage_prefixes.items(),
    ]
    expected_by_stage = [
        clean + valid_edge_cases + duplicates + overlapping + contaminated,
        clean + list(set(valid_edge_cases)) + overlapping + contaminated,
        final_rows + contaminated,
        final_rows,
    ]
    for (stage_name, _), expected in zip(corpus_pipeline.STAGES, expected_by_stage):
        stage_df = spark.read.parquet(f"{output}/{stage_name}")
        assert stage_df.dtypes == docs.dtypes
        assert_same_rows(stage_df.select("doc_id", "text"), expected)
    assert all(
        n_chars == len(text)
        for n_chars, text in collect_rows(stage_df.select("n_chars", "text"))
    )
    tokenizer = Tokenizer.from_file(get_tokenizer_path(WORD_TOKENIZER))
    assert_same_rows(
        encoded_df.select("doc_id", "ids"),
        [(doc_id, tokenizer.encode(text).ids) for doc_id, text in final_rows],
    )


def test_interrupted_run_resumes_after_last_completed_stage(
    spark, tmp_path, output, monkeypatch
):
    write_corpus(spark, tmp_path, [(n, "text") for n in range(4)], [])
    calls = []

    def run_first_stage(spark, docs, sf_dir):
        calls.append("first")
        return docs.filter("doc_id > 0")

    def run_second_stage(spark, docs, sf_dir):
        calls.append("second")
        if len(calls) == 2:
            docs.write.parquet(f"{output}/second")
            raise InterruptedError("stopped with files left behind")
        return docs.filter("doc_id < 3")

    monkeypatch.setattr(
        corpus_pipeline,
        "STAGES",
        [("first", run_first_stage), ("second", run_second_stage)],
    )
    with pytest.raises(InterruptedError):
        corpus_pipeline.run(spark, str(tmp_path), output)
    for _ in range(2):
        result_df = corpus_pipeline.run(spark, str(tmp_path), output)
        assert_same_rows(result_df.select("doc_id"), [(1,), (2,)])
    assert calls == ["first", "second", "second"]
    with pytest.raises(StoreMismatch):
        corpus_pipeline.run(spark, str(tmp_path / "other"), output)


def test_empty_corpus(spark, tmp_path):
    write_corpus(spark, tmp_path, [], [])
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []
