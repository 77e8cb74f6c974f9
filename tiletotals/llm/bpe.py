"""BPE tokenization that encodes text shared between documents only once.

Content-defined chunking with a rolling hash splits a passage the same way wherever it appears.
Each duplicate chunk is encoded in one owner document, and the others reuse its token ids. Chunk
boundaries can fall inside words, so a window around each boundary is re-encoded. The window
doubles until the new token ids match the existing ones at both ends.
"""

import hashlib
from collections.abc import Sequence
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import zstandard
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tiletotals.llm.rolling import WINDOWS_PER_BLOCK, RollingHash
from tiletotals.llm.rows import (
    ROW_KEY,
    Converter,
    as_bytes,
    select_keyed_texts,
    map_slices,
)
from tiletotals.llm.vocabulary import Vocabulary, find_word_starts
from tiletotals.operators.joins import salted_join
from tiletotals.workspace import checkpoint

CHUNK_BYTES = 1024
HASH_WINDOW_BYTES = 16

CHUNKS_TYPE = "array<struct<digest: binary, start: int, stop: int>>"


def encode(
    docs: DataFrame,
    tokenizer_path: str,
    chunk_bytes: int = CHUNK_BYTES,
    decoded: bool = False,
) -> DataFrame:
    """Encode documents with a tokenizer file, without adding special tokens or truncating.

    Returns `doc_id`, `ids` and `shared_bytes`, the total size of the document's deduplicated
    chunks. If `decoded` is true, adds a `decoded` column with the ids decoded back to text. Null or
    empty text yields no ids. `chunk_bytes` is the mean chunk size and does not affect the ids.
    """
    if chunk_bytes < 1:
        raise ValueError("chunk_bytes must be positive")
    tokenizer_broadcast, _ = _broadcast_tokenizer(docs, tokenizer_path)
    texts = select_keyed_texts(docs)
    chunked_docs = map_slices(
        texts,
        "text",
        ROW_KEY,
        f"chunks {CHUNKS_TYPE}",
        lambda: _make_chunker(chunk_bytes),
    )
    chunks = checkpoint(chunked_docs).select(*ROW_KEY, F.inline("chunks"))
    chunks_by_owner = (
        chunks.groupBy("digest")
        .agg(
            F.count("*").alias("n_uses"),
            F.min(F.struct(*ROW_KEY, "start", "stop")).alias("owner"),
        )
        .filter("n_uses > 1")
        .select("digest", "owner.*")
        .groupBy(*ROW_KEY)
        .agg(F.collect_list(F.struct("digest", "start", "stop")).alias("chunks"))
    )
    # Both joins below reuse the same shuffle of the compressed texts.
    compressed_texts = map_slices(
        texts, "text", [*ROW_KEY, "doc_id"], "packed binary", lambda: _compress
    )
    encoded_chunks = map_slices(
        compressed_texts.join(chunks_by_owner.hint("merge"), ROW_KEY),
        "packed",
        [],
        "encoded array<struct<digest: binary, ids: binary>>",
        lambda: _Encoder(tokenizer_broadcast.value).encode_owned,
    ).select(F.inline("encoded"))
    shared_chunks_by_doc = (
        salted_join(chunks, encoded_chunks, ["digest"], [*ROW_KEY, "start"])
        .groupBy(*ROW_KEY)
        .agg(
            F.sort_array(F.collect_set(F.struct("start", "stop", "ids"))).alias(
                "chunks"
            )
        )
    )
    return map_slices(
        compressed_texts.join(shared_chunks_by_doc.hint("merge"), ROW_KEY, "left"),
        "packed",
        ["doc_id"],
        "ids array<int>, shared_bytes bigint" + (", decoded string" if decoded else ""),
        lambda: _Encoder(tokenizer_broadcast.value, decoded).encode_texts,
    )


def decode(encoded: DataFrame, tokenizer_path: str) -> DataFrame:
    """Decode rows of `doc_id` and `ids` to `doc_id` and `text`, keeping special tokens.

    Null and out-of-vocabulary ids are skipped, and a null array decodes to an empty string.
    """
    tokenizer_broadcast, vocab_size = _broadcast_tokenizer(encoded, tokenizer_path)

    def make_decoder() -> Converter:
        vocabulary = Vocabulary(tokenizer_broadcast.value)
        return lambda batch: [vocabulary.decode(batch["ids"])]

    valid_ids = F.filter(
        F.coalesce("ids", F.array()),
        lambda token_id: token_id.between(0, vocab_size - 1),
    )
    df = encoded.select("doc_id", valid_ids.cast("array<int>").alias("ids"))
    return map_slices(df, "ids", ["doc_id"], "text string", make_decoder)


def _broadcast_tokenizer(df: DataFrame, tokenizer_path: str) -> tuple[Broadcast, int]:
    """Validate and broadcast a tokenizer file. Return the broadcast and the vocabulary size."""
    tokenizer_json = Path(tokenizer_path).read_text(encoding="utf-8")
    vocab_size = Vocabulary(tokenizer_json).tokenizer.get_vocab_size()
    return df.sparkSession.sparkContext.broadcast(tokenizer_json), vocab_size


def _make_chunker(chunk_bytes: int) -> Converter:
    """Build a chunker that splits after windows whose rolling hash is below a threshold.

    Boundaries never split a UTF-8 character and are at least a quarter of `chunk_bytes` apart.
    """
    hasher = RollingHash(HASH_WINDOW_BYTES, WINDOWS_PER_BLOCK + HASH_WINDOW_BYTES)
    min_bytes = chunk_bytes // 4
    threshold = (2**64 - 1) // (chunk_bytes - min_bytes)

    def split_into_chunks(text: bytes) -> list[tuple]:
        offsets = [0]
        for base in range(0, len(text), WINDOWS_PER_BLOCK):
            hashes = hasher.windows(
                text[base : base + WINDOWS_PER_BLOCK + HASH_WINDOW_BYTES - 1]
            )
            for offset in (
                np.flatnonzero(hashes < threshold) + base + HASH_WINDOW_BYTES
            ).tolist():
                if (
                    offsets[-1] + min_bytes < offset < len(text) - min_bytes
                    and text[offset] & 0xC0 != 0x80
                ):
                    offsets.append(offset)
        spans = pairwise([*offsets, len(text)]) if text else []
        return [(hashlib.sha256(text[a:b]).digest()[:16], a, b) for a, b in spans]

    return lambda batch: [list(map(split_into_chunks, as_bytes(batch["text"])))]


def _compress(batch: pa.RecordBatch) -> list[list[bytes]]:
    return [
        list(map(zstandard.ZstdCompressor(level=1).compress, as_bytes(batch["text"])))
    ]


class _Encoder:
    """Per-task encoder for rows with compressed text (`packed`) and a subset of its `chunks`."""

    def __init__(self, tokenizer_json: str, decoded: bool = False):
        self.vocabulary = Vocabulary(tokenizer_json)
        self.decoded = decoded

    def encode_owned(self, batch: pa.RecordBatch) -> list[list]:
        """Return the digest and token ids of each entry in `chunks`."""
        rows = self._rows(batch)
        chunk_texts = [
            text[chunk["start"] : chunk["stop"]]
            for text, chunks in rows
            for chunk in chunks
        ]
        ids = iter(self.vocabulary.encode(chunk_texts))
        return [
            [[(chunk["digest"], next(ids)) for chunk in chunks] for _, chunks in rows]
        ]

    def encode_texts(self, batch: pa.RecordBatch) -> list:
        """Encode the text between the pre-encoded chunks, then repair the chunk boundaries."""
        layouts, unshared_texts = [], []
        for text, chunks in self._rows(batch):
            ids_by_span = {
                (chunk["start"], chunk["stop"]): chunk["ids"] for chunk in chunks
            }
            offsets = sorted({0, len(text)}.union(*ids_by_span))
            unshared_texts += [
                text[a:b] for a, b in pairwise(offsets) if (a, b) not in ids_by_span
            ]
            layouts.append((text, offsets, ids_by_span))
        unshared_ids = iter(self.vocabulary.encode(unshared_texts))
        packed_ids = []
        for text, offsets, ids_by_span in layouts:
            encoded_chunks = [
                ids_by_span[span] if span in ids_by_span else next(unshared_ids)
                for span in pairwise(offsets)
            ]
            packed_ids.append(
                repair_chunk_boundaries(
                    self.vocabulary, text, offsets[1:-1], encoded_chunks
                )
            )
        ids = self.vocabulary.unpack(packed_ids)
        shared_bytes = [
            sum(b - a for a, b in ids_by_span) for *_, ids_by_span in layouts
        ]
        return [
            ids,
            shared_bytes,
            *([self.vocabulary.decode(ids)] if self.decoded else []),
        ]

    @staticmethod
    def _rows(batch: pa.RecordBatch) -> list[tuple[bytes, list[dict]]]:
        texts = map(zstandard.ZstdDecompressor().decompress, as_bytes(batch["packed"]))
        return [
            (text, chunks or [])
            for text, chunks in zip(texts, batch["chunks"].to_pylist())
        ]


def repair_chunk_boundaries(
    vocabulary: Vocabulary,
    text: bytes,
    boundaries: Sequence[int],
    encoded_chunks: Sequence[bytes],
) -> bytes:
    """Merge the encoded chunks of a text split at `boundaries` into its packed token ids."""
    if not boundaries:
        return b"".join(encoded_chunks)
    word_offsets = np.concatenate([[0], find_word_starts(text), [len(text)]])
    next_word = np.searchsorted(word_offsets, boundaries)
    radius = 2
    while True:
        starts, stops = word_offsets.take(
            [next_word - radius, next_word + radius - 1], mode="clip"
        ).tolist()
        ids = _splice_boundaries(
            vocabulary, text, boundaries, encoded_chunks, starts, stops
        )
        if ids is not None:
            return ids
        radius *= 2


def _splice_boundaries(
    vocabulary: Vocabulary,
    text: bytes,
    boundaries: Sequence[int],
    encoded_chunks: Sequence[bytes],
    starts: list[int],
    stops: list[int],
) -> bytes | None:
    """Re-encode a window around each boundary and splice in the new token ids.

    Returns None if any window's ids do not match those of the adjacent chunks.
    """
    # Merge overlapping or adjacent windows and encode them together.
    breaks = [
        0,
        *(n for n in range(1, len(boundaries)) if starts[n] > stops[n - 1]),
        len(boundaries),
    ]
    windows = [
        (starts[first], stops[end - 1], first, end) for first, end in pairwise(breaks)
    ]
    texts = []
    for start, stop, first, end in windows:
        texts += [
            text[start : boundaries[first]],
            text[start:stop],
            text[boundaries[end - 1] : stop],
        ]
    encoded = iter(vocabulary.encode(texts))
    id_size = vocabulary.dtype.itemsize
    pieces, left = [], encoded_chunks[0]
    for (start, stop, _, end), tail, window_ids, head in zip(
        windows, encoded, encoded, encoded
    ):
        left_matches = (
            start == 0 or left.endswith(tail) and window_ids.startswith(tail[:id_size])
        )
        right_matches = encoded_chunks[end].startswith(head) and window_ids.endswith(
            head[-id_size:]
        )
        if not (left_matches and (stop == len(text) or right_matches)):
            return None
        pieces += [left[: len(left) - len(tail)], window_ids]
        left = encoded_chunks[end][len(head) :]
    return b"".join([*pieces, left])
