"""Helpers for building small document DataFrames. All text is synthetic test data."""

import random
from collections import Counter

from pyspark.sql import functions as F

from tests.support.compare import collect_rows
from tiletotals.sources.literal import literal_table

SYLLABLES = "ba de fi go hu ka lé mi no pü ra se ti vo wa ny or ex".split()

# Column names the operators use internally, added to test inputs to expose name collisions.
CONFLICTING_COLUMNS = (
    "id_hash text_hash doc words hash position kept spans ids chunks fingerprint count first"
    " stays stratum x0 n_words host path rule verdict side score item_id start block"
).split()


def generate_text(n_words, seed):
    rng = random.Random(seed)
    words = [
        "".join(rng.choices(SYLLABLES, k=rng.randint(1, 4))) for _ in range(n_words)
    ]
    return "".join(
        word + rng.choice([" "] * 14 + [". ", ".\n"]) for word in words
    ).strip()


def make_edge_case_rows():
    """Return edge cases: nulls, blanks, long text, unusual characters, duplicate ids, texts and rows."""
    return [
        (900, None),
        (901, ""),
        (902, " \n\t "),
        (None, generate_text(90, "nameless")),
        (None, generate_text(70, "another")),
        (None, None),
        (903, generate_text(100, "twice")),
        (903, generate_text(100, "twice")),
        (904, generate_text(80, "one")),
        (904, generate_text(85, "other")),
        (905, generate_text(25_000, "long")),
        (906, "İ K É ǅ a\u00a0b c\u2003d e\x1cf\x0bg 語 😀 e\u0301 \x00 ΣΑΣ"),
        (-(2**63), "x"),
    ]


def with_conflicting_columns(df):
    return df.withColumns(
        {name: F.lit(name) for name in CONFLICTING_COLUMNS if name not in df.columns}
    )


def create_documents_df(spark, rows, schema="doc_id bigint, text string"):
    return with_conflicting_columns(literal_table(spark, rows, schema).coalesce(2))


def assert_same_rows(result, expected):
    actual = result if isinstance(result, list) else collect_rows(result)
    assert Counter(map(repr, actual)) == Counter(map(repr, expected))
