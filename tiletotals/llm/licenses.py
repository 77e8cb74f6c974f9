"""Detect license names and notices using diagonal voting.

Each word n-gram in a document is joined to its occurrences in the templates. Each match is a vote
for its diagonal: the document position minus the template position. An exact copy of a notice puts
all its votes on one diagonal, and each inserted or deleted word shifts later votes to an adjacent
one, so nearby diagonals are merged into bands. The words in each band are then aligned with the
template. Votes carry their own context words, which avoids shuffling full documents.
"""

from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tiletotals.llm.license_texts import NOTICE, TEMPLATES, Template
from tiletotals.llm.rows import ROW_KEY, map_slices, row_key, sanitize_text
from tiletotals.llm.words import (
    ascii_lower,
    get_words_by_position,
    split_words,
    explode_word_windows,
)
from tiletotals.operators.joins import lookup_join
from tiletotals.sources.literal import literal_table

NOTICE_WINDOW = 4
PHRASE_WINDOW = 2
MAX_DRIFT = 8
MIN_SCORE = 0.7

# Non-alphanumeric ASCII characters.
SEPARATORS = r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]"
MATCHES_TYPE = (
    "array<struct<start: int, stop: int, label: string, kind: string, score: double>>"
)


def scan_licenses(
    docs: DataFrame,
    templates: Sequence[Template] = TEMPLATES,
    min_score: float = MIN_SCORE,
    max_drift: int = MAX_DRIFT,
) -> DataFrame:
    """Return each document's `doc_id`, `n_words` and license `matches`, sorted by position.

    A match covers words [`start`, `stop`) and has the template's `label` and `kind`. Its `score`
    is the fraction of template words matched in order: 1 for a name or mark, and at least
    `min_score` for a notice, where a single edit may shift the text by up to `max_drift` words.
    Matches may overlap. A null or empty text has no words, and an empty template matches nothing.
    """
    template_schema = "template int, label string, kind string, text string"
    template_rows = [
        (template_id, *template) for template_id, template in enumerate(templates)
    ]
    templates_df = literal_table(docs.sparkSession, template_rows, template_schema)
    max_width = F.when(F.col("kind") == NOTICE, NOTICE_WINDOW).otherwise(PHRASE_WINDOW)
    tokenized = templates_df.select(
        "template", "label", "kind", _normalized_words()
    ).withColumns(
        {"n_words": F.size("words"), "own_width": F.least(max_width, F.size("words"))}
    )
    templates_by_id = {row.template: row for row in tokenized.collect()}
    widths = sorted(
        {PHRASE_WINDOW, *(row.own_width for row in templates_by_id.values())} - {0}
    )
    ngram_index = (
        explode_word_windows(tokenized.drop("label"), widths, 0)
        .filter("width = own_width")
        .select("hash", "template", "kind", "n_words", F.col("position").alias("place"))
    )
    # Include trailing context in each vote so that words between two nearby edits are not missed.
    n_context = 2 * NOTICE_WINDOW
    windows = explode_word_windows(
        docs.select(*row_key(), _normalized_words()), widths, n_context
    )
    votes = lookup_join(windows, ngram_index, ["hash"], [*ROW_KEY, "position"])
    bands = _group_diagonal_bands(votes, max_drift).filter(
        F.size("hits") * n_context >= min_score * F.col("n_words")
    )

    def align_batch(batch: pa.RecordBatch) -> list[tuple]:
        alignments = []
        for template_id, hits in zip(batch["template"].to_pylist(), batch["hits"]):
            template = templates_by_id[template_id]
            align = _align_notice if template.kind == NOTICE else _align_phrase
            span = align(template.words, get_words_by_position(hits.as_py()))
            alignments.append((template.label, template.kind, *span))
        return list(zip(*alignments))

    alignment_schema = "label string, kind string, start int, stop int, score double"
    match = F.struct("start", "stop", "label", "kind", "score")
    matches = (
        map_slices(bands, "hits", ROW_KEY, alignment_schema, lambda: align_batch)
        .filter((F.col("score") > 0) & (F.col("score") >= min_score))
        .groupBy(*ROW_KEY)
        .agg(F.sort_array(F.collect_set(match)).alias("matches"))
    )
    n_words = (
        F.size(split_words(sanitize_text(), SEPARATORS)).cast("bigint").alias("n_words")
    )
    word_counts = docs.select(*row_key(), "doc_id", n_words)
    matches_col = F.coalesce("matches", F.array().cast(MATCHES_TYPE)).alias("matches")
    return word_counts.join(matches, ROW_KEY, "left").select(
        "doc_id", "n_words", matches_col
    )


def _normalized_words() -> Column:
    return split_words(ascii_lower(sanitize_text()), SEPARATORS)


def _group_diagonal_bands(votes: DataFrame, max_drift: int) -> DataFrame:
    """Collect `hits` per band of nearby diagonals. Phrase diagonals are never merged."""
    keys = [*ROW_KEY, "template", "kind", "n_words"]
    diagonals = votes.groupBy(
        *keys, (F.col("position") - F.col("place")).alias("diagonal")
    ).agg(F.collect_set(F.struct("position", "shown")).alias("hits"))
    window_spec = Window.partitionBy(*keys).orderBy("diagonal")
    drift = F.col("diagonal") - F.lag("diagonal").over(window_spec)
    is_new_band = drift > F.when(F.col("kind") == NOTICE, max_drift).otherwise(0)
    return (
        diagonals.withColumn("breaks", is_new_band)
        .withColumn("band", F.count_if("breaks").over(window_spec))
        .groupBy(*keys, "band")
        .agg(F.flatten(F.collect_list("hits")).alias("hits"))
    )


def _align_phrase(phrase: list[str], words: dict[int, str]) -> tuple[int, int, float]:
    start = min(words)
    is_exact_match = all(
        words.get(pos) == word for pos, word in enumerate(phrase, start)
    )
    return start, start + len(phrase), float(is_exact_match)


def _align_notice(notice: list[str], words: dict[int, str]) -> tuple[int, int, float]:
    """Return the first minimal span containing a longest common subsequence, and its score."""
    length, last = _longest_common_subsequence(notice, list(words.items()))
    reversed_words = [
        (pos, word) for pos, word in reversed(words.items()) if pos <= last
    ]
    _, first = _longest_common_subsequence(notice[::-1], reversed_words)
    return first, last + 1, length / len(notice)


def _longest_common_subsequence(
    notice: list[str], words: list[tuple[int, str]]
) -> tuple[int, int]:
    """Return the LCS length and its earliest end position (bit-parallel method, Hyyrö 2004)."""
    match_masks: dict[str, int] = {}
    for bit, word in enumerate(notice):
        match_masks[word] = match_masks.get(word, 0) | 1 << bit
    unmatched = full_mask = (1 << len(notice)) - 1
    best = 0, words[0][0]
    for pos, word in words:
        matched = unmatched & match_masks.get(word, 0)
        unmatched = ((unmatched + matched) | (unmatched - matched)) & full_mask
        if (length := len(notice) - unmatched.bit_count()) > best[0]:
            best = length, pos
    return best
