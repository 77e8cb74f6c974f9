"""Filter out texts that are too short, too repetitive, or outliers for their language and source.

No Python runs on the executors. Statistics are computed per row, so scoring never shuffles text.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tiletotals.llm.robust import RobustGaussian, chi_squared_quantile
from tiletotals.llm.rows import ROW_KEY, row_key, sanitize_text, drop_rejected
from tiletotals.operators.joins import lookup_join
from tiletotals.workspace import checkpoint

MIN_WORDS = 50
MAX_REPEATED_PERCENT = 50
OUTLIER_QUANTILE = 0.9999
MIN_STRATUM_TEXTS = 50

WHITESPACE_CHARS = r"\x20\x09-\x0D"
SYMBOLS = "#*$%&|<>"

COUNT_COLUMNS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]

# Maps each feature expression to its minimum spread, within which variation is always treated as
# normal. The log and square-root transforms stabilize the variance of the ratios.
FEATURES = {
    "ln(word_chars / n_words)": 0.08,
    "sqrt(n_symbols / word_chars)": 0.04,
    "sqrt(n_capitals / word_chars)": 0.06,
    "sqrt(n_nonletters / word_chars)": 0.08,
    "sqrt(n_dup_lines / n_lines)": 0.15,
    "sqrt(n_repeat_words / n_words)": 0.15,
}


def evaluate_quality(
    docs: DataFrame,
    min_words: int = MIN_WORDS,
    max_repeated_percent: int = MAX_REPEATED_PERCENT,
    quantile: float = OUTLIER_QUANTILE,
    min_stratum_texts: int = MIN_STRATUM_TEXTS,
) -> DataFrame:
    """Evaluate the quality of documents with `doc_id`, `text`, `lang` and `source` columns.

    Returns `doc_id`, the `COUNT_COLUMNS`, `base_failed` (too few words, including null text, or
    too many in repeated trigrams), `kept` and the Mahalanobis `distance`. A text that passes the
    base rules is kept unless its squared distance exceeds the chi-squared `quantile`.

    Each text is compared with the passing texts of the same language and source. Null is treated
    as a regular value, and feature vectors are deduplicated. A stratum with fewer than
    `min_stratum_texts` vectors falls back to the language, then to the whole corpus. If the corpus
    is also too small, `distance` is null.
    """
    scored = _score_documents(
        docs, min_words, max_repeated_percent, quantile, min_stratum_texts
    )
    return scored.select("doc_id", *COUNT_COLUMNS, "base_failed", "kept", "distance")


def drop_low_quality(
    docs: DataFrame,
    min_words: int = MIN_WORDS,
    max_repeated_percent: int = MAX_REPEATED_PERCENT,
    quantile: float = OUTLIER_QUANTILE,
    min_stratum_texts: int = MIN_STRATUM_TEXTS,
) -> DataFrame:
    """Drop documents rejected by `evaluate_quality`, and any rows with the same id and text."""
    scored = _score_documents(
        docs, min_words, max_repeated_percent, quantile, min_stratum_texts
    )
    return drop_rejected(docs, scored.filter("NOT kept"))


def _score_documents(
    docs: DataFrame,
    min_words: int,
    max_repeated_pct: int,
    quantile: float,
    min_stratum_texts: int,
) -> DataFrame:
    if min_words < 1 or not 0 < quantile < 1:
        raise ValueError("min_words must be positive, and the quantile between 0 and 1")
    gaussian = RobustGaussian(list(FEATURES.values()))
    failed_expr = (
        f"n_words < {min_words} OR 100 * n_repeat_words > {max_repeated_pct} * n_words"
    )
    feature_exprs = [
        f"IF(base_failed, NULL, {expr}) AS x{i}" for i, expr in enumerate(FEATURES)
    ]
    texts = docs.select(*row_key(), "doc_id", *_stratum_keys(), sanitize_text())
    columns = [*ROW_KEY, "doc_id", "by_source", "by_lang", "by_corpus", *COUNT_COLUMNS]
    stats = checkpoint(
        _add_text_statistics(texts).selectExpr(
            *columns, f"{failed_expr} AS base_failed", *feature_exprs
        )
    )

    stratum = F.explode(F.array("by_source", "by_lang", "by_corpus")).alias("stratum")
    vectors = checkpoint(
        stats.filter("NOT base_failed").select(stratum, *gaussian.columns).distinct()
    )
    eligible_strata = checkpoint(
        vectors.groupBy("stratum").count().filter(F.col("count") >= min_stratum_texts)
    )
    source_strata = checkpoint(_select_finest_stratum(stats, eligible_strata))
    used_strata = source_strata.select("stratum").distinct()
    models = gaussian.fit(
        checkpoint(lookup_join(vectors, used_strata, ["stratum"], gaussian.columns))
    )

    stratified = lookup_join(stats, source_strata, ["by_source"], ROW_KEY, "left")
    is_inlier = F.coalesce("distance2", F.lit(0.0)) <= chi_squared_quantile(
        quantile, len(FEATURES)
    )
    return gaussian.distances(stratified, models, "left").withColumns(
        {"kept": ~F.col("base_failed") & is_inlier, "distance": F.sqrt("distance2")}
    )


def _stratum_keys() -> list[Column]:
    """Return a document's stratum keys at the source, language and corpus levels."""
    lang = F.col("lang").cast("string")
    source = F.col("source").cast("string")
    return [
        F.to_json(F.array(lang, source)).alias("by_source"),
        F.to_json(F.array(lang)).alias("by_lang"),
        F.lit("[]").alias("by_corpus"),
    ]


def _select_finest_stratum(stats: DataFrame, eligible_strata: DataFrame) -> DataFrame:
    levels = ["by_source", "by_lang", "by_corpus"]
    ranked_strata = F.posexplode(F.array(*levels)).alias("level", "stratum")
    candidates = stats.select(*levels).distinct().select("by_source", ranked_strata)
    matched = lookup_join(candidates, eligible_strata, ["stratum"], ["by_source"])
    return matched.groupBy("by_source").agg(
        F.min_by("stratum", "level").alias("stratum")
    )


def _add_text_statistics(texts: DataFrame) -> DataFrame:
    """Add the `COUNT_COLUMNS`, `n_lines`, `n_capitals` and `n_nonletters`."""

    def count_chars(char_class: str) -> Column:
        return F.length(F.regexp_replace("unusual", f"[^{char_class}]+", "")).cast(
            "bigint"
        )

    tokenized = texts.select(
        "*",
        F.array_remove(F.split("text", f"[{WHITESPACE_CHARS}]+"), "").alias("words"),
        F.filter(
            F.split("text", "\n"), lambda line: line.rlike(f"[^{WHITESPACE_CHARS}]")
        ).alias("lines"),
    )
    concatenated = tokenized.withColumn("glued", F.concat_ws("", "words"))
    # Most characters are lowercase letters, so stripping them first makes the counts cheap.
    stripped = concatenated.withColumn(
        "unusual", F.regexp_replace("glued", r"[\p{Ll}\p{Lo}\p{M}]+", "")
    )
    return _count_repeated_words(stripped).withColumns(
        {
            "n_words": F.size("words").cast("bigint"),
            "word_chars": F.length("glued").cast("bigint"),
            "n_symbols": count_chars(SYMBOLS),
            "n_capitals": count_chars(r"\p{Lu}"),
            "n_nonletters": count_chars(r"\P{L}"),
            "n_lines": F.size("lines"),
            "n_dup_lines": (F.size("lines") - F.size(F.array_distinct("lines"))).cast(
                "bigint"
            ),
        }
    )


def _count_repeated_words(df: DataFrame) -> DataFrame:
    """Add `n_repeat_words`, the number of `words` covered by trigrams that occur more than once.

    Integers sort much faster than strings, so each trigram is first encoded as a hash with its
    position in the low 32 bits. Only trigrams that share a hash are sorted and compared as strings.
    """

    def trigram_at(pos: str) -> str:
        return f"words[{pos}], words[{pos} + 1], words[{pos} + 2]"

    def find_duplicates(array: str, key_format: str) -> str:
        key, prev_key, next_key = (
            key_format.format(expr) for expr in ["x", *neighbours(array)]
        )
        return f"filter({array}, (x, i) -> {key} = {prev_key} OR {key} = {next_key})"

    def neighbours(array: str) -> list[str]:
        return [f"get({array}, i - 1)", f"get({array}, i + 1)"]

    positions = "IF(size(words) < 3, array(), sequence(0, size(words) - 3))"
    hashes = f"transform({positions}, i -> shiftleft(bigint(hash({trigram_at('i')})), 32) | i)"
    candidates = find_duplicates("hashed", "({} >> 32)")
    pos = f"int(h & {2**31 - 1})"
    trigram = f"struct(concat_ws(' ', {trigram_at(pos)}) AS text, {pos} AS place)"
    word_counts = (
        "transform(starts, (start, i) -> least(3, get(starts, i + 1) - start))"
    )
    return (
        df.selectExpr("*", f"sort_array({hashes}) AS hashed")
        .selectExpr(
            "*", f"sort_array(transform({candidates}, h -> {trigram})) AS spelt"
        )
        .selectExpr(
            "*", f"sort_array({find_duplicates('spelt', '{}.text')}.place) AS starts"
        )
        .selectExpr(
            "*",
            f"aggregate({word_counts}, 0L, (total, n) -> total + n) AS n_repeat_words",
        )
    )
