"""Exact substring deduplication using a sparse suffix array distributed over Spark.

A window is `length` consecutive bytes of a text. Its anchor (minimizer) is the quarter-length
substring with the smallest rolling hash, so equal windows have equal anchors. Consecutive windows
that share an anchor form a piece, and pieces with equal anchors form a bucket. `suffix_sort` sorts
only the suffixes at anchors, one bucket at a time. Hashes are used only for bucketing; duplicates
are confirmed by comparing bytes.

Word-level repeats are found by running the same search over a 64-bit hash of each word.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tiletotals.llm.rolling import WINDOWS_PER_BLOCK, RollingHash
from tiletotals.llm.rows import (
    ROW_KEY,
    as_bytes,
    select_keyed_texts,
    map_slices,
    row_key,
    sanitize_text,
)
from tiletotals.llm.suffix_sort import find_shared_windows
from tiletotals.operators.batches import rebatch_by_group
from tiletotals.operators.joins import lookup_join, salted_join
from tiletotals.workspace import checkpoint

MIN_REPEAT_BYTES = 400
MIN_REPEAT_WORDS = 51
WORD_HASH_BYTES = 8

# Buckets with more distinct pieces than this are split recursively using longer anchors.
PIECES_PER_BUCKET = 1024
SPLIT_FACTOR = 8
MAX_PIECES_IN_MEMORY = 4096

SPANS_TYPE = "array<struct<start: bigint, stop: bigint>>"
PIECES_TYPE = (
    "array<struct<offset: bigint, folded: bigint, copies: bigint, bucket: bigint, anchor: int,"
    " bytes: binary>>"
)


def find_repeats(
    docs: DataFrame,
    length: int = MIN_REPEAT_BYTES,
    bucket_pieces: int = PIECES_PER_BUCKET,
    n_words: int | None = None,
) -> DataFrame:
    """Remove every byte of UTF-8 text covered by a duplicated substring of `length` bytes.

    Returns `doc_id`, `n_bytes`, the maximal removed `spans` as [`start`, `stop`) and the `kept`
    bytes. All occurrences are removed, including overlapping ones within a text and those in
    duplicate rows. Nothing is removed from a text that is null or shorter than `length`.

    If `n_words` is set, also returns `word_spans`: the maximal zero-based word ranges covered by
    duplicated sequences of `n_words` words, ignoring differences in ASCII whitespace. These may be
    much shorter than `length` bytes, and are reported but not removed.
    """
    with_spans = select_keyed_texts(docs).join(
        _find_byte_spans(docs, length, bucket_pieces), ROW_KEY, "left"
    )
    columns = [
        "doc_id",
        F.octet_length("text").cast("bigint").alias("n_bytes"),
        F.coalesce("spans", F.array().cast(SPANS_TYPE)).alias("spans"),
        _remove_spans(whole_characters=False).alias("kept"),
    ]
    if n_words is not None:
        with_spans = with_spans.join(
            _find_word_spans(docs, n_words, bucket_pieces), ROW_KEY, "left"
        )
        columns.append(
            F.coalesce("word_spans", F.array().cast(SPANS_TYPE)).alias("word_spans")
        )
    return with_spans.select(columns)


def remove_repeats(
    docs: DataFrame, length: int = MIN_REPEAT_BYTES, min_words: int = 0
) -> DataFrame:
    """Return the documents with the passages detected by `find_repeats` removed.

    Spans of fewer than `min_words` words are kept, so a small `length` preserves common phrases.
    Spans of at least `MIN_REPEAT_BYTES` are always removed, since some writing systems do not
    separate words with spaces.

    A multi-byte character split by a span boundary is removed entirely, and a document that loses
    all its text is dropped. Other columns and texts without repeats, including nulls, are
    unchanged.
    """
    wrapped = docs.select(*row_key(), F.struct("*").alias("doc"))
    with_spans = wrapped.join(
        _find_byte_spans(docs, length, PIECES_PER_BUCKET), ROW_KEY, "left"
    )
    deduplicated = with_spans.withColumn("text", sanitize_text("doc.text")).select(
        "doc",
        F.isnull("spans").alias("untouched"),
        _remove_spans(whole_characters=True, min_words=min_words)
        .cast("string")
        .alias("rest"),
    )
    text = F.when(F.col("untouched"), F.col("doc.text")).otherwise(F.col("rest"))
    retained = deduplicated.filter("untouched OR rest <> ''")
    return retained.select(F.col("doc").withField("text", text).alias("doc")).select(
        "doc.*"
    )


def _find_byte_spans(docs: DataFrame, length: int, bucket_pieces: int) -> DataFrame:
    """Return `ROW_KEY` and the merged `spans` for each text with byte-level repeats."""
    texts = (
        select_keyed_texts(docs).drop("doc_id").filter(F.octet_length("text") >= length)
    )
    return _runs_to_spans(
        _find_repeated_windows(texts, _Cutter, length, bucket_pieces), length
    )


def _find_word_spans(docs: DataFrame, n_words: int, bucket_pieces: int) -> DataFrame:
    """Return `ROW_KEY` and the merged `word_spans` for each text with word-level repeats."""
    texts = (
        select_keyed_texts(docs)
        .drop("doc_id")
        .filter(F.octet_length("text") >= 2 * n_words - 1)
    )
    runs = _find_repeated_windows(texts, _WordCutter, n_words, bucket_pieces)
    # Keep only windows aligned to a hash boundary, since fragments of different hashes can match.
    word_offsets = {
        bound: F.expr(f"({bound} + {WORD_HASH_BYTES - 1}) div {WORD_HASH_BYTES}")
        for bound in ("start", "stop")
    }
    word_runs = runs.withColumns(word_offsets).filter("start < stop")
    return _runs_to_spans(word_runs, n_words).withColumnRenamed("spans", "word_spans")


def _find_repeated_windows(
    texts: DataFrame, cutter_cls: type["_Cutter"], length: int, bucket_pieces: int
) -> DataFrame:
    """Return `ROW_KEY` and the byte ranges in each encoded text where repeated windows start."""
    if length < 1 or bucket_pieces < 1:
        raise ValueError("length and bucket_pieces must be positive")
    anchors = map_slices(
        texts,
        "text",
        ROW_KEY,
        "buckets array<bigint>",
        lambda: cutter_cls(length).list_buckets,
    )
    # Most anchors are unique. A count finds them without a join, so their bytes are never sorted.
    singleton_buckets = (
        anchors.select(*ROW_KEY, F.explode("buckets").alias("bucket"))
        .groupBy("bucket")
        .agg(
            F.count("*").alias("n_pieces"),
            *[F.max(name).alias(name) for name in ROW_KEY],
        )
        .filter("n_pieces = 1")
        .groupBy(*ROW_KEY)
        .agg(F.collect_list("bucket").alias("lone"))
    )
    joined = texts.join(singleton_buckets, ROW_KEY, "left")
    pieces = map_slices(
        joined,
        "text",
        ROW_KEY,
        f"pieces {PIECES_TYPE}",
        lambda: cutter_cls(length).list_pieces,
    )
    n_bytes = length * cutter_cls.unit
    slack = (length - _anchor_width(length)) * cutter_cls.unit
    return _find_repeated_runs(
        pieces.select(*ROW_KEY, F.inline("pieces")),
        ROW_KEY,
        n_bytes,
        slack,
        bucket_pieces,
    )


def _runs_to_spans(runs: DataFrame, length: int) -> DataFrame:
    """Return `ROW_KEY` and the merged `spans` covered by windows of `length` starting in `runs`."""
    span = F.struct("start", (F.col("stop") + (length - 1)).alias("stop"))
    spans = runs.groupBy(*ROW_KEY).agg(F.sort_array(F.collect_set(span)).alias("spans"))
    return checkpoint(
        spans.withColumn("spans", F.arrow_udf(_merge_spans, SPANS_TYPE)("spans"))
    )


def _find_repeated_runs(
    pieces: DataFrame, key_cols: list[str], length: int, slack: int, bucket_pieces: int
) -> DataFrame:
    """Return `key_cols` and the [`start`, `stop`) ranges where repeated windows start.

    `slack` is the number of bytes in a window outside its anchor. Identical pieces are deduplicated
    with a `copies` count before sorting, so duplicate documents do not cause bucket skew.
    """
    pieces = checkpoint(
        pieces.withColumn("piece", F.unhex(F.substring(F.sha2("bytes", 256), 1, 32)))
    )
    by_content = pieces.groupBy("piece", "bucket", "anchor", "bytes")
    distinct = checkpoint(by_content.agg(F.sum("copies").alias("copies")))
    hot_buckets = checkpoint(
        distinct.groupBy("bucket").count().filter(F.col("count") > bucket_pieces)
    )
    if slack == 0 or hot_buckets.isEmpty():
        runs = _sort_buckets(distinct, length)
    else:
        with_counts = lookup_join(distinct, hot_buckets, ["bucket"], ["piece"], "left")
        child_slack = slack // SPLIT_FACTOR
        children = _split_pieces(
            with_counts.filter("count IS NOT NULL"), length, child_slack
        )
        child_runs = _find_repeated_runs(
            children, ["parent"], length, child_slack, bucket_pieces
        )
        runs = _sort_buckets(with_counts.filter("count IS NULL"), length)
        runs = runs.unionByName(child_runs.withColumnRenamed("parent", "piece"))
    occurrences = pieces.select(*key_cols, "offset", "folded", "piece")
    return salted_join(occurrences, runs, ["piece"], [*key_cols, "offset"]).selectExpr(
        *key_cols, "offset + start AS start", "offset + stop + folded AS stop"
    )


def _split_pieces(pieces: DataFrame, length: int, slack: int) -> DataFrame:
    """Split pieces using longer anchors that cover all but `slack` bytes of each window.

    Windows are banded by how far before the old anchor they start, and each band's overlap becomes
    its new anchor. Equal windows fall into the same band, so they still hash to the same bucket.
    """
    step = slack + 1
    last_window = f"octet_length(bytes) - {length}"
    bands = f"sequence((anchor - ({last_window})) div {step}, anchor div {step})"
    return (
        pieces.selectExpr("*", f"explode({bands}) AS band")
        .selectExpr("*", f"int(anchor - band * {step}) AS moved")
        .selectExpr("*", f"greatest(moved - {slack}, 0) AS first")
        .selectExpr(
            "piece AS parent",
            "bigint(first) AS offset",
            "0L AS folded",
            "copies",
            f"xxhash64(substring(bytes, moved + 1, {length - slack})) AS bucket",
            "moved - first AS anchor",
            f"substring(bytes, first + 1, least(moved, {last_window}) - first + {length}) AS bytes",
        )
    )


def _sort_buckets(pieces: DataFrame, length: int) -> DataFrame:
    """Return `piece`, `start` and `stop` for each run of repeated windows in distinct pieces."""

    def find_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in rebatch_by_group(batches, "bucket", MAX_PIECES_IN_MEMORY):
            rows, start, stop = _find_runs_in_block(block, length)
            piece_ids = block["piece"].take(rows)
            yield pa.record_batch({"piece": piece_ids, "start": start, "stop": stop})

    partitioned = pieces.select(
        "piece", "bucket", "anchor", "bytes", "copies"
    ).repartition("bucket")
    schema = "piece binary, start bigint, stop bigint"
    return partitioned.sortWithinPartitions("bucket").mapInArrow(find_runs, schema)


def _find_runs_in_block(
    block: pa.RecordBatch, length: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    pieces = as_bytes(block["bytes"])
    anchors = block["anchor"].to_numpy()
    is_repeated = find_shared_windows(
        block["bucket"].to_numpy(), anchors, pieces, length
    )
    starts = anchors[:, None] - np.arange(is_repeated.shape[1])
    max_start = np.array([len(piece) - length for piece in pieces])[:, None]
    is_repeated |= (
        (block["copies"].to_numpy() > 1)[:, None]
        & (starts >= 0)
        & (starts <= max_start)
    )
    rows, edges = np.nonzero(np.diff(is_repeated, prepend=False, append=False))
    positions = anchors[rows] - edges + 1
    return rows[::2], positions[1::2], positions[::2]


def _anchor_width(length: int) -> int:
    return max(length // 4, 1)


class _Cutter:
    """Splits texts into pieces so that every window belongs to exactly one piece.

    A text is encoded as symbols of `unit` bytes each, and a window is `length` symbols long.
    """

    unit = 1

    def __init__(self, length: int):
        self.length = length
        self.hash = RollingHash(_anchor_width(length), WINDOWS_PER_BLOCK + length)
        self.places = np.arange(WINDOWS_PER_BLOCK + length, dtype=np.uint64)
        self.place_mask = np.uint64(2 ** len(self.places).bit_length() - 1)

    def encode(self, texts: pa.Array) -> list[bytes]:
        return list(as_bytes(texts))

    def list_buckets(self, batch: pa.RecordBatch) -> list[pa.Array]:
        """Return the buckets of each text's pieces, listing each at most twice per block."""
        block_pairs = [np.empty((2, 0), np.int64)]
        for rows, buckets, *_ in map(
            self._cut, self._blocks(self.encode(batch["text"]))
        ):
            pairs = np.stack([rows, buckets])[:, np.lexsort([buckets, rows])]
            excess_indices = (
                np.flatnonzero((pairs[:, 2:] == pairs[:, :-2]).all(axis=0)) + 2
            )
            block_pairs.append(np.delete(pairs, excess_indices, axis=1))
        rows, buckets = np.concatenate(block_pairs, axis=1)
        offsets = np.searchsorted(rows, np.arange(batch.num_rows + 1))
        return [pa.ListArray.from_arrays(offsets, buckets)]

    def list_pieces(self, batch: pa.RecordBatch) -> list[list]:
        """Return each text's pieces, skipping the singleton buckets in the `lone` column.

        Periodic text produces consecutive identical pieces, which are merged into the first.
        """
        texts = self.encode(batch["text"])
        singletons = set(batch["lone"].flatten().to_numpy().tolist())
        pieces_by_row = [[] for _ in texts]
        prev_end = None
        overlap = (self.length - 1) * self.unit
        for block in map(self._cut, self._blocks(texts)):
            for row, bucket, start, stop, anchor in zip(
                *(column.tolist() for column in block)
            ):
                if bucket in singletons:
                    continue
                pieces = pieces_by_row[row]
                content = texts[row][start : stop + overlap]
                if (row, start) == prev_end and content == pieces[-1]["bytes"]:
                    pieces[-1]["copies"] += 1
                    pieces[-1]["folded"] += stop - start
                else:
                    location = {
                        "offset": start,
                        "bucket": bucket,
                        "anchor": anchor - start,
                    }
                    pieces.append(
                        location | {"folded": 0, "copies": 1, "bytes": content}
                    )
                prev_end = row, stop
        return [pieces_by_row]

    def _blocks(self, texts: list[bytes]) -> Iterator[list[tuple[int, int, bytes]]]:
        """Yield blocks of (row, byte offset, chunk), packing short texts and splitting long ones."""
        stride = WINDOWS_PER_BLOCK * self.unit
        overlap = (self.length - 1) * self.unit
        block, size = [], 0
        for row, text in enumerate(texts):
            for offset in range(0, len(text) - overlap, stride):
                chunk = text[offset : offset + stride + overlap]
                if size + len(chunk) > stride + overlap:
                    yield block
                    block, size = [], 0
                block.append((row, offset, chunk))
                size += len(chunk)
        if block:
            yield block

    def _cut(self, block: list[tuple[int, int, bytes]]) -> tuple[np.ndarray, ...]:
        """Return each piece's row and bucket, plus its window range and anchor as byte offsets."""
        rows, offsets, chunks = zip(*block)
        hashes = self.hash.over(np.frombuffer(b"".join(chunks), f"<u{self.unit}"))
        n_candidates = self.length - self.hash.width + 1
        # Pack the position into the low bits so each minimum carries it and the leftmost wins ties.
        minima = hashes & ~self.place_mask | self.places[: len(hashes)]
        width = 1
        while step := min(width, n_candidates - width):
            minima = np.minimum(minima[:-step], minima[step:])
            width = width + step
        edges = np.concatenate(
            [[0], np.flatnonzero(minima[1:] != minima[:-1]) + 1, [len(minima)]]
        )
        anchors = (minima[edges[:-1]] & self.place_mask).astype(np.int64)
        # Clip each piece to the windows that lie entirely within the chunk containing its anchor.
        bounds = np.cumsum([0, *map(len, chunks)]) // self.unit
        chunk_indices = np.searchsorted(bounds, anchors, "right") - 1
        starts = np.maximum(edges[:-1], bounds[chunk_indices])
        stops = np.minimum(edges[1:], bounds[chunk_indices + 1] - self.length + 1)
        positions = (
            np.stack([starts, stops, anchors]) - bounds[chunk_indices]
        ) * self.unit
        positions += np.take(offsets, chunk_indices)
        columns = (
            np.take(rows, chunk_indices),
            hashes[anchors].view(np.int64),
            *positions,
        )
        return tuple(column[starts < stops] for column in columns)


class _WordCutter(_Cutter):
    """Word-level variant of `_Cutter` that uses word hashes as symbols."""

    unit = WORD_HASH_BYTES

    def encode(self, texts: pa.Array) -> list[bytes]:
        return [
            b"".join(map(xxhash.xxh3_64_digest, text.split()))
            for text in as_bytes(texts)
        ]


def _merge_spans(ascending: pa.Array) -> pa.Array:
    merged_by_row = []
    for spans in ascending.to_pylist():
        merged = spans[:1]
        for span in spans[1:]:
            if span["start"] <= merged[-1]["stop"]:
                merged[-1]["stop"] = max(merged[-1]["stop"], span["stop"])
            else:
                merged.append(span)
        merged_by_row.append(merged)
    return pa.array(
        merged_by_row, pa.list_(pa.struct({"start": pa.int64(), "stop": pa.int64()}))
    )


def _remove_spans(whole_characters: bool, min_words: int = 0) -> Column:
    """Return the bytes of `text` after removing `spans` that meet the byte or word threshold."""

    def should_remove(passage: bytes) -> bool:
        return len(passage) >= MIN_REPEAT_BYTES or len(passage.split()) >= min_words

    def remove_from_text(text: bytes, spans: list[dict] | None) -> bytes:
        spans = [
            span
            for span in spans or []
            if should_remove(text[span["start"] : span["stop"]])
        ]
        if not spans:
            return text
        bounds = [0, *(bound for span in spans for bound in span.values()), len(text)]
        parts = [text[start:stop] for start, stop in zip(bounds[::2], bounds[1::2])]
        if whole_characters:
            parts = [part.decode(errors="ignore").encode() for part in parts]
        return b"".join(parts)

    def remove_from_batch(texts: pa.Array, spans: pa.Array) -> pa.Array:
        return pa.array(
            map(remove_from_text, as_bytes(texts), spans.to_pylist()), pa.binary()
        )

    # Mark as nondeterministic to prevent filter pushdown, which would run the UDF twice per text.
    return F.arrow_udf(remove_from_batch, "binary").asNondeterministic()(
        "text", "spans"
    )
