"""Detect documents that contain a benchmark item, even if its passages are reordered.

Document n-grams are joined to benchmark n-grams (seeds). Every word matched by greedy string tiling
is part of a shared n-gram, so pairs are tiled from seed hits alone, without shuffling documents.

Common phrases occur in many items and documents, and joining on them would pair them all. A common
seed therefore generates a candidate pair only when it could decide the result. Otherwise it is
looked up later for the candidates generated by rarer seeds. This introduces no false negatives.
"""

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tiletotals.llm.rows import (
    ROW_KEY,
    map_slices,
    row_key,
    sanitize_text,
    drop_rejected,
)
from tiletotals.llm.tiling import greedy_string_tiling
from tiletotals.llm.words import (
    get_words_by_position,
    split_words,
    explode_word_windows,
)
from tiletotals.operators.joins import lookup_join
from tiletotals.workspace import checkpoint

MIN_MATCH_WORDS = 5
MIN_COVERAGE = 0.5
# A contiguous match this long is not coincidental, even if it covers little of a long item.
LONG_MATCH_WORDS = 13

TILES_TYPE = "array<struct<item_start: int, doc_start: int, length: int>>"


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    min_match: int = MIN_MATCH_WORDS,
    min_coverage: float = MIN_COVERAGE,
    long_match: int = LONG_MATCH_WORDS,
) -> DataFrame:
    """Check each document for overlap with a benchmark of `item_id` and `text`.

    Words are lowercased runs of letters and digits. A document is contaminated if tiles (contiguous
    matches) of at least `min_match` words cover `min_coverage` of an item's words, or if any tile
    has at least `long_match` words.

    Returns `doc_id`, `contaminated`, the number of matched items (`n_items`), and the `item_id`,
    `coverage` and `tiles` of the item with the highest coverage, breaking ties by smallest id.
    Clean documents have coverage 0 and null `item_id` and `tiles`. Benchmark items are
    deduplicated, and items that are null or shorter than `min_match` words never match.
    """
    ranked_match = F.struct(
        (-F.col("coverage")).alias("lack"), "item_id", "coverage", "tiles"
    )
    matches_by_doc = _find_contaminated_pairs(
        docs, benchmark, min_match, min_coverage, long_match
    ).groupBy(*ROW_KEY)
    match_summary = matches_by_doc.agg(
        F.count("*").alias("n_items"), F.min(ranked_match).alias("best")
    )
    return (
        docs.select(*row_key(), "doc_id")
        .join(match_summary, ROW_KEY, "left")
        .select(
            "doc_id",
            F.isnotnull("best").alias("contaminated"),
            F.coalesce("n_items", F.lit(0)).alias("n_items"),
            "best.item_id",
            F.coalesce("best.coverage", F.lit(0.0)).alias("coverage"),
            "best.tiles",
        )
    )


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    min_match: int = MIN_MATCH_WORDS,
    min_coverage: float = MIN_COVERAGE,
    long_match: int = LONG_MATCH_WORDS,
) -> DataFrame:
    """Drop the documents that `find_contamination` flags as contaminated."""
    return drop_rejected(
        docs,
        _find_contaminated_pairs(docs, benchmark, min_match, min_coverage, long_match),
    )


def _find_contaminated_pairs(
    docs: DataFrame,
    benchmark: DataFrame,
    min_match: int,
    min_coverage: float,
    long_match: int,
) -> DataFrame:
    """Return `ROW_KEY`, `item_id`, `tiles` and `coverage` for pairs that meet either threshold."""
    if min_match < 1 or not 0 < min_coverage <= 1:
        raise ValueError(
            "min_match must be positive, and min_coverage above 0 and at most 1"
        )
    item_key = F.xxhash64("item_id", "text").alias("item")
    items = checkpoint(
        benchmark.select("item_id", "text")
        .distinct()
        .select(item_key, "item_id", _normalized_words())
    )
    item_words = items.select("item", F.size("words").alias("n_words"), "words")
    seeds = _build_seed_index(item_words, min_match, min_coverage)
    max_matched_words = F.size("hits") * min_match
    pairs = (
        _shared_seeds(_find_seed_hits(docs, seeds, min_match, long_match), seeds)
        .groupBy(*ROW_KEY, "item", "n_words")
        .agg(F.collect_set(F.struct("position", "shown")).alias("hits"))
        .filter(
            (max_matched_words / F.col("n_words") >= min_coverage)
            | (max_matched_words >= long_match)
        )
    )
    item_texts = items.select(
        "item", "item_id", F.concat_ws(" ", "words").alias("item_text")
    )
    candidates = lookup_join(checkpoint(pairs), item_texts, ["item"], ROW_KEY)
    tiling_schema = f"tiles {TILES_TYPE}, coverage double"
    tiled_pairs = map_slices(
        candidates,
        "item_text",
        [*ROW_KEY, "item_id"],
        tiling_schema,
        lambda: _tile_pairs,
    )
    max_tile_length = F.array_max("tiles.length")
    return tiled_pairs.filter(
        (F.col("coverage") >= min_coverage) | (max_tile_length >= long_match)
    )


def _build_seed_index(
    items: DataFrame, min_match: int, min_coverage: float
) -> DataFrame:
    """Index the distinct n-grams of each `item` by `hash`, flagging common phrases as `stock`.

    An item's common phrases are its n-grams that occur most often in the benchmark, limited so
    that together they cover less than `min_coverage` of its words.
    """
    ngrams = checkpoint(
        explode_word_windows(items, [min_match], 0).select(
            "hash", "item", "n_words", "position"
        )
    )
    ngram_counts = checkpoint(ngrams.groupBy("hash").agg(F.count("*").alias("n_uses")))
    ngrams_with_counts = lookup_join(
        ngrams, ngram_counts, ["hash"], ["item", "position"]
    )
    covered_positions = F.explode(
        F.sequence("position", F.col("position") + (min_match - 1))
    )
    min_covered_words = F.greatest(
        F.floor(F.col("n_words") * min_coverage).cast("int"), F.lit(1)
    )
    counts_desc = F.sort_array(F.collect_list("n_uses"), asc=False)
    frequency_cutoffs = (
        ngrams_with_counts.withColumn("word", covered_positions)
        .groupBy("item", "n_words", "word")
        .agg(F.max("n_uses").alias("n_uses"))
        .groupBy("item", "n_words")
        .agg(F.element_at(counts_desc, min_covered_words).alias("most_uses"))
    )
    ngrams_with_cutoffs = ngrams_with_counts.join(
        frequency_cutoffs, ["item", "n_words"]
    )
    seeds = ngrams_with_cutoffs.selectExpr(
        "hash", "item", "n_words", "n_uses > most_uses AS stock"
    )
    return checkpoint(seeds.distinct())


def _find_seed_hits(
    docs: DataFrame, seeds: DataFrame, min_match: int, long_match: int
) -> DataFrame:
    """Find document n-grams that match a seed. `long` flags those that may start a long match."""
    ngrams = explode_word_windows(
        docs.select(*row_key(), _normalized_words()), [min_match], min_match
    )
    hits = lookup_join(
        ngrams, seeds.select("hash").distinct(), ["hash"], [*ROW_KEY, "position"]
    )
    n_following = max(long_match - min_match, 0)
    last_position = F.lead("position", n_following).over(
        Window.partitionBy(*ROW_KEY).orderBy("position")
    )
    is_long = (last_position - F.col("position")).eqNullSafe(n_following)
    return checkpoint(hits.drop("width").distinct().withColumn("long", is_long))


def _shared_seeds(hits: DataFrame, seeds: DataFrame) -> DataFrame:
    """Return all seed hits for each candidate pair of document and `item`."""
    hit_key = [*ROW_KEY, "position"]
    columns = [*ROW_KEY, "item", "n_words", "position", "shown"]
    # Long hits join to every seed; short hits join only to seeds that are not common phrases.
    probes = seeds.selectExpr(
        "*", "explode(IF(stock, array(true), array(true, false))) AS long"
    )
    initial_hits = lookup_join(hits, probes, ["hash", "long"], hit_key)
    candidate_pairs = checkpoint(initial_hits.select(*ROW_KEY, "item").distinct())
    common_seeds = lookup_join(
        candidate_pairs, seeds.filter("stock"), ["item"], ROW_KEY
    )
    return initial_hits.select(columns).union(
        common_seeds.join(hits, [*ROW_KEY, "hash"]).select(columns)
    )


def _normalized_words() -> Column:
    return split_words(F.lower(sanitize_text()), r"[^\p{L}\p{M}\p{N}]")


def _tile_pairs(batch: pa.RecordBatch) -> list[tuple]:
    pairs = zip(batch["item_text"].to_pylist(), batch["hits"])
    return list(
        zip(
            *(
                _tile_item(item_text.split(" "), hits.as_py())
                for item_text, hits in pairs
            )
        )
    )


def _tile_item(item_words: list[str], hits: list[dict]) -> tuple[list[tuple], float]:
    """Tile an item against a document's matched spans, using None as a separator between spans."""
    words_by_position = get_words_by_position(hits)
    positions = sorted(
        words_by_position.keys() | {pos + 1 for pos in words_by_position}
    )
    tiles = greedy_string_tiling(
        item_words,
        [words_by_position.get(pos) for pos in positions],
        len(hits[0]["shown"]),
    )
    doc_tiles = sorted(
        (tile.item_start, positions[tile.doc_start], tile.length) for tile in tiles
    )
    return doc_tiles, sum(tile.length for tile in tiles) / len(item_words)
