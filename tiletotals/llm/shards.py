"""Write a corpus as binary token shards in training order.

Documents are concatenated and split into fixed-length sequences. A keyed permutation assigns each
sequence a slot, and each shard stores a range of slots at a fixed stride. A trainer can therefore
read the shards sequentially and resume from any slot with a single seek.
"""

import base64
import hashlib
import itertools
import json
import uuid
from collections.abc import Iterable, Iterator
from dataclasses import asdict, dataclass
from operator import itemgetter
from pathlib import Path

import numpy as np
import pyarrow as pa
import tiktoken
from pyarrow import fs
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tiletotals.llm.feistel import FeistelPermutation
from tiletotals.llm.rows import ROW_KEY, as_bytes, select_keyed_texts, map_slices
from tiletotals.llm.vocabulary import WordCache, get_token_dtype
from tiletotals.settings import SEED
from tiletotals.sources.storage import RECORD_FILE, RecordStore
from tiletotals.workspace import checkpoint, releasing_shuffles

TOKENS_PER_SEQUENCE = 2048
SEQUENCES_PER_SHARD = 4096
N_WRITE_BATCHES = 4

# Token offsets are computed within 2**16 hash blocks, so only the block totals reach the driver.
BLOCK_BITS = 16

# The pre-tokenization regex used with byte-level BPE rank files.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# The tokenizer's regular expressions overflow on very long runs, so longer words are encoded in
# chunks. They still decode to the same text.
MAX_WORD_CHARS = 16_000

LAYOUT_FILE = "layout"
INDEX_SCHEMA = "slot bigint, sequence bigint, shard bigint, n_tokens int, doc_ids array<{}>, sha256 string"


@dataclass(frozen=True)
class Layout:
    """Metadata needed to read the shards. Written last, so it also serves as the commit marker."""

    n_tokens: int
    sequence_tokens: int
    shard_sequences: int
    end_of_text: int
    key: int

    @property
    def dtype(self) -> np.dtype:
        """The dtype of a stored token id."""
        return get_token_dtype(self.end_of_text + 1)

    @property
    def stride(self) -> int:
        """The size of one slot in bytes."""
        return self.sequence_tokens * self.dtype.itemsize

    @property
    def n_sequences(self) -> int:
        """The number of sequences, one per slot."""
        return -(-self.n_tokens // self.sequence_tokens)

    @property
    def n_shards(self) -> int:
        """The number of shard files."""
        return -(-self.n_sequences // self.shard_sequences)


def write_shards(
    docs: DataFrame,
    ranks_path: str,
    output_path: str,
    tokens_per_sequence: int = TOKENS_PER_SEQUENCE,
    sequences_per_shard: int = SEQUENCES_PER_SHARD,
    seed: int = SEED,
    n_batches: int = N_WRITE_BATCHES,
) -> DataFrame:
    """Tokenize full texts with a tiktoken rank file and write shards to a new, shared directory.

    Every row, including duplicates and null texts, contributes its token ids and an end-of-text
    token, the first id after the vocabulary. That token also pads the last sequence. The output
    depends only on the rows and `seed`, not on input partitioning. Empty input produces no shards.
    Shards are written in `n_batches` batches (waves) to limit the shuffle data held at one time.

    Returns the index, which is stored alongside the shards. It has one row per `slot`, with its
    `sequence` number, `shard`, `n_tokens` excluding padding, ordered `doc_ids` and `sha256` checksum.
    """
    if min(tokens_per_sequence, sequences_per_shard, n_batches) < 1:
        raise ValueError("the sizes and the number of waves must be positive")
    spark = docs.sparkSession
    store = RecordStore(docs.sparkSession, output_path)
    if store.names("*"):
        raise FileExistsError(output_path)
    ranks = Path(ranks_path).read_bytes()
    end_of_text = max(_parse_ranks(ranks).values()) + 1
    docs_with_offsets, n_tokens = _assign_token_offsets(
        _tokenize(docs, ranks, end_of_text), seed
    )
    layout = Layout(
        n_tokens, tokens_per_sequence, sequences_per_shard, end_of_text, seed
    )
    schema = INDEX_SCHEMA.format(docs.schema["doc_id"].dataType.simpleString())
    for shard_ids in np.array_split(
        np.arange(layout.n_shards), max(min(n_batches, layout.n_shards), 1)
    ):
        start = int(shard_ids.min(initial=layout.n_shards))
        index = _write_shard_batch(
            docs_with_offsets,
            layout,
            range(start, start + len(shard_ids)),
            store,
            schema,
        )
        with releasing_shuffles(spark):
            index.write.mode("append").parquet(f"{output_path}/index")
    store.create(LAYOUT_FILE, json.dumps(asdict(layout)))
    return spark.read.schema(schema).parquet(f"{output_path}/index")


def read_sequences(shard_dir: str, first_slot: int = 0) -> Iterator[np.ndarray]:
    """Yield sequences in training order, starting at `first_slot`. Does not require Spark."""
    filesystem, root = fs.FileSystem.from_uri(shard_dir)
    with filesystem.open_input_file(f"{root}/{LAYOUT_FILE}/{RECORD_FILE}") as file:
        layout = Layout(**json.loads(file.read()))
    first_shard, slot_offset = divmod(
        min(first_slot, layout.n_sequences), layout.shard_sequences
    )
    for shard in range(first_shard, layout.n_shards):
        with filesystem.open_input_file(f"{root}/{shard_name(shard)}") as file:
            file.seek(slot_offset * layout.stride if shard == first_shard else 0)
            while content := file.read(layout.stride):
                yield np.frombuffer(content, layout.dtype)


def shard_name(shard: int) -> str:
    """Return the file name of a shard."""
    return f"shard-{shard:08d}.bin"


def _parse_ranks(ranks: bytes) -> dict[bytes, int]:
    fields = ranks.split()
    return dict(zip(map(base64.b64decode, fields[::2]), map(int, fields[1::2])))


class _RankVocabulary(WordCache):
    def __init__(self, ranks: bytes, end_of_text: int):
        super().__init__(get_token_dtype(end_of_text + 1))
        self._ending = np.array([end_of_text], self.dtype).tobytes()
        self._merge = tiktoken.Encoding(
            "ranks",
            pat_str=SPLIT_PATTERN,
            mergeable_ranks=_parse_ranks(ranks),
            special_tokens={},
        ).encode_ordinary

    def ids_of(self, word: str) -> list[int]:
        if len(word) <= MAX_WORD_CHARS:
            return self._merge(word)
        chunks = (
            word[i : i + MAX_WORD_CHARS] for i in range(0, len(word), MAX_WORD_CHARS)
        )
        return list(itertools.chain.from_iterable(map(self._merge, chunks)))

    def encode_documents(self, batch: pa.RecordBatch) -> list[list]:
        encoded = [ids + self._ending for ids in self.encode(as_bytes(batch["text"]))]
        return [encoded, [len(ids) // self.dtype.itemsize for ids in encoded]]


def _tokenize(docs: DataFrame, ranks: bytes, end_of_text: int) -> DataFrame:
    broadcast_ranks = docs.sparkSession.sparkContext.broadcast(ranks)
    return map_slices(
        select_keyed_texts(docs),
        "text",
        [*ROW_KEY, "doc_id"],
        "ids binary, n_tokens bigint",
        lambda: _RankVocabulary(broadcast_ranks.value, end_of_text).encode_documents,
    )


def _assign_token_offsets(tokenized: DataFrame, seed: int) -> tuple[DataFrame, int]:
    """Return the documents with their global token offset `start`, and the total token count."""
    row_hash = F.xxhash64(F.lit(str(seed)), *ROW_KEY)
    window = (
        Window.partitionBy("block")
        .orderBy(*ROW_KEY)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    with_blocks = tokenized.withColumn(
        "block", F.shiftrightunsigned(row_hash, 64 - BLOCK_BITS)
    )
    local_offset = (F.sum("n_tokens").over(window) - F.col("n_tokens")).alias("start")
    with_offsets = checkpoint(
        with_blocks.select("doc_id", "ids", "n_tokens", "block", local_offset)
    )
    totals = (
        with_offsets.groupBy("block")
        .agg(F.sum("n_tokens").alias("size"))
        .toArrow()
        .sort_by("block")
    )
    sizes = totals["size"].to_numpy()
    block_offsets = pa.table(
        {"block": totals["block"].to_numpy(), "base": sizes.cumsum() - sizes}
    )
    joined = with_offsets.join(
        F.broadcast(tokenized.sparkSession.createDataFrame(block_offsets)), "block"
    )
    return joined.withColumn("start", F.col("base") + F.col("start")), int(sizes.sum())


def _write_shard_batch(
    docs_with_offsets: DataFrame,
    layout: Layout,
    shards: range,
    store: RecordStore,
    schema: str,
) -> DataFrame:
    """Return the index rows for `shards`.

    Evaluating the result writes the shard files as a side effect, one range of shards per partition.
    """
    permutation = FeistelPermutation(layout.n_sequences, layout.key)
    output_uri = store.arrow_address()
    index_schema = to_arrow_schema(StructType.fromDDL(schema))

    def assign_slots(sequences: pa.Array) -> pa.Array:
        return pa.array(permutation.slots(sequences.to_numpy()))

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        filesystem, root = fs.FileSystem.from_uri(output_uri)
        filesystem.create_dir(root)
        fragments = (row for batch in batches for row in batch.to_pylist())
        for shard, shard_fragments in itertools.groupby(fragments, itemgetter("shard")):
            # Write to a temp file and rename it, so failed or retried tasks leave no partial shard.
            temp_path = f"{root}/_draft-{uuid.uuid4().hex}"
            with filesystem.open_output_stream(
                temp_path, compression=None, buffer_size=2**20
            ) as file:
                index_rows = list(_write_slots(file, shard_fragments, layout))
            filesystem.move(temp_path, f"{root}/{shard_name(shard)}")
            yield pa.RecordBatch.from_pylist(index_rows, index_schema)

    seq_len = layout.sequence_tokens
    itemsize = layout.dtype.itemsize
    sequence_ids_sql = (
        f"sequence(start div {seq_len}, (start + n_tokens - 1) div {seq_len})"
    )
    fragment = F.expr(
        f"substring(ids, int(skipped * {itemsize} + 1), int(room * {itemsize}))"
    )
    n_partitions = min(
        len(shards),
        int(docs_with_offsets.sparkSession.conf.get("spark.sql.shuffle.partitions")),
    )
    partition_id = F.expr(
        f"int((shard - {shards.start}) * {n_partitions} div {max(len(shards), 1)})"
    )
    return (
        docs_with_offsets.selectExpr("*", f"explode({sequence_ids_sql}) AS sequence")
        .selectExpr("*", f"greatest(sequence * {seq_len} - start, 0) AS skipped")
        .selectExpr("*", f"(sequence + 1) * {seq_len} - start - skipped AS room")
        .withColumn("ids", fragment)
        .withColumn(
            "slot", F.arrow_udf(assign_slots, "bigint").asNondeterministic()("sequence")
        )
        .withColumn("shard", F.expr(f"slot div {layout.shard_sequences}"))
        .where(F.col("shard").between(shards.start, shards.stop - 1))
        .select("shard", "slot", "sequence", "start", "doc_id", "ids")
        .repartitionById(max(n_partitions, 1), partition_id)
        .sortWithinPartitions("slot", "start")
        .mapInArrow(write_partition, schema)
    )


def _write_slots(
    file: pa.NativeFile, fragments: Iterable[dict], layout: Layout
) -> Iterator[dict]:
    padding = np.full(
        layout.sequence_tokens, layout.end_of_text, layout.dtype
    ).tobytes()
    for _, group in itertools.groupby(fragments, itemgetter("slot")):
        slot_fragments = list(group)
        token_bytes = b"".join(fragment["ids"] for fragment in slot_fragments)
        file.write(padded := token_bytes + padding[len(token_bytes) :])
        yield {
            name: slot_fragments[0][name] for name in ("slot", "sequence", "shard")
        } | {
            "n_tokens": len(token_bytes) // layout.dtype.itemsize,
            "doc_ids": [fragment["doc_id"] for fragment in slot_fragments],
            "sha256": hashlib.sha256(padded).hexdigest(),
        }
