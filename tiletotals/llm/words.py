"""Column expressions for splitting text into words and sliding word windows (n-grams)."""

import string
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def ascii_lower(text: Column | str) -> Column:
    """Lowercase ASCII letters, leaving all other characters unchanged."""
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)


def split_words(text: Column, separators: str) -> Column:
    """Split text on a regex character class into a `words` array, dropping empty strings."""
    return F.array_remove(F.split(text, f"{separators}+"), "").alias("words")


def explode_word_windows(
    df: DataFrame, widths: Sequence[int], n_context_words: int
) -> DataFrame:
    """Explode `words` into one row per sliding window of each width.

    Each row has the window's `position`, `width` and `hash`, plus `shown`, the `n_context_words`
    words starting at that position. Codegen evaluates `shown` only for rows that survive a
    downstream join. The hash is a cyclic polynomial over the word hashes, a rolling hash that
    cannot overflow.
    """
    other_cols = df.drop("words").columns
    hash_cases = " ".join(
        f"WHEN {width} THEN {_cyclic_polynomial(width)}" for width in widths
    )
    # A non-outer explode would add a size filter, causing every text to be split twice.
    positions_df = df.selectExpr(
        "*", "transform(words, word -> xxhash64(word)) AS hashes"
    ).selectExpr("*", "posexplode_outer(hashes) AS (position, first)")
    return (
        positions_df.withColumn("width", F.explode(F.lit(list(widths))))
        .filter("position + width <= size(hashes)")
        .selectExpr(
            *other_cols,
            "position",
            "width",
            f"coalesce(CASE width {hash_cases} END, 0L) AS hash",
            f"slice(words, position + 1, {n_context_words}) AS shown",
        )
    )


def get_words_by_position(hits: list[dict]) -> dict[int, str]:
    """Merge the windows' `shown` words into a position-to-word mapping, sorted by position."""
    indexed_words = (
        pair for hit in hits for pair in enumerate(hit["shown"], hit["position"])
    )
    return dict(sorted(dict(indexed_words).items()))


def _cyclic_polynomial(width: int) -> str:
    terms = ["first"]
    for n in range(1, width):
        word_hash = f"hashes[position + {n}]"
        terms.append(
            f"(shiftleft({word_hash}, {n}) | shiftrightunsigned({word_hash}, {64 - n}))"
        )
    return " ^ ".join(terms)
