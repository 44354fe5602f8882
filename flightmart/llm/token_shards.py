"""Store a corpus as a single stream of token ids, in shards that can be queried without decoding.

A folder contains ``shards/`` and the Parquet table ``manifest``, which is written last and records each shard's start
position in the stream. A shard is a single-row, zstd-compressed Arrow IPC file holding the ``planes`` of a wavelet
matrix over the token ids of complete documents, along with their ``doc_ids`` and ``lengths``.
"""

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flightmart.llm.files import create_file, open_file, resolve_new_output_dir
from flightmart.llm.tasks import (
    select_id_and_text,
    map_batches,
    slice_bounds,
    slice_batches,
)
from flightmart.llm.vocabularies import WORD_TOKENIZER_FILE, broadcast_vocabulary
from flightmart.llm.wavelet import BitPlane, WaveletMatrix
from flightmart.llm.word_tokenizer import load_encoder
from flightmart.operators.joins import broadcast_if_small
from flightmart.operators.numbering import add_exclusive_prefix_sum
from flightmart.sources import filesystem
from flightmart.sources.tables import store
from flightmart.workspace import checkpoint

_WRITTEN_SCHEMA = "shard bigint, file string, n_docs bigint, n_tokens bigint"
_TOKENS_PER_TASK = 2**24
_LOOKUP_BATCH_SIZE = 4096
_REGION_BITS = 20


def write_token_shards(
    docs: DataFrame,
    folder: str,
    eos_id: int,
    tokenizer_path: str | None = None,
    shard_tokens: int = 2**22,
) -> "TokenShards":
    """Tokenize each text in full, append ``eos_id``, and write the token ids to a new folder in ``doc_id`` order.

    A shard ends with the document that brings it to ``shard_tokens``, so documents are never split. Null or empty
    text encodes to just ``eos_id``. Rows with a null id come first, and rows that share an id are all written, sorted
    by text. Other columns are ignored, and empty input produces a folder with no shards.
    """
    spark = docs.sparkSession
    uri = resolve_new_output_dir(spark, folder)
    vocab_broadcast = broadcast_vocabulary(spark, tokenizer_path, WORD_TOKENIZER_FILE)

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        partition_id = TaskContext.get().partitionId()
        documents = _encode_documents(
            batches, load_encoder(vocab_broadcast.value), eos_id
        )
        for shard_idx, shard in enumerate(_pack_shards(documents, shard_tokens)):
            file = f"shards/{partition_id:06}-{shard_idx:05}.wavelet"
            shard.write(f"{uri}/{file}")
            sizes = {"n_docs": len(shard.lengths), "n_tokens": shard.matrix.length}
            yield pa.RecordBatch.from_pylist(
                [{"shard": partition_id << 32 | shard_idx, "file": file, **sizes}]
            )

    sorted_docs = (
        select_id_and_text(docs)
        .repartitionByRange("doc_id")
        .sortWithinPartitions("doc_id", "text")
    )
    shard_metadata = checkpoint(
        map_batches(sorted_docs, write_partition, _WRITTEN_SCHEMA)
    )
    store(
        add_exclusive_prefix_sum(shard_metadata, "shard", "n_tokens", "start"),
        "manifest",
        folder,
    )
    return TokenShards(spark, folder)


class TokenShards:
    """Query interface for ``write_token_shards`` output. Positions are zero-based offsets into the full stream."""

    def __init__(self, spark: SparkSession, folder: str):
        self.manifest = spark.read.schema(f"{_WRITTEN_SCHEMA}, start bigint").parquet(
            f"{folder}/manifest"
        )
        self._uri = filesystem.get_qualified_uri(spark, folder)

    def documents(self) -> DataFrame:
        """Return each document's ``doc_id``, ``start``, ``n_tokens`` and ``ids`` (packed little-endian uint32)."""

        def decode_shard(shard: Shard, start: int) -> Iterator[dict]:
            buffers = [
                (4 * shard.bounds).astype(np.int32),
                shard.matrix.decode().astype("<u4"),
            ]
            ids = pa.Array.from_buffers(
                pa.binary(), len(shard.lengths), [None, *map(pa.py_buffer, buffers)]
            )
            columns = {
                "doc_id": shard.doc_ids,
                "start": start + shard.bounds[:-1],
                "n_tokens": shard.lengths,
            }
            for row_slice in slice_bounds(ids):
                yield {name: values[row_slice] for name, values in columns.items()} | {
                    "ids": ids[row_slice]
                }

        return self._scan(
            decode_shard, "doc_id bigint, start bigint, n_tokens bigint, ids binary"
        )

    def count(self, tokens: Sequence[int]) -> DataFrame:
        """Count the ``occurrences`` of each ``token`` using wavelet matrix rank queries."""
        unique_tokens = np.unique(np.array(tokens, np.int64))

        def count_in_shard(shard: Shard, start: int) -> Iterator[dict]:
            yield {
                "token": unique_tokens,
                "occurrences": shard.matrix.rank(unique_tokens, shard.matrix.length),
            }

        shard_counts = self._scan(count_in_shard, "token bigint, occurrences bigint")
        return shard_counts.groupBy("token").agg(
            F.sum("occurrences").alias("occurrences")
        )

    def find(self, token: int) -> DataFrame:
        """Return the ``position``, ``doc_id`` and in-document ``offset`` of each occurrence, using select queries."""

        def find_in_shard(shard: Shard, start: int) -> Iterator[dict]:
            (count,) = shard.matrix.rank(np.array([token]), shard.matrix.length)
            for batch_start in range(0, count, _LOOKUP_BATCH_SIZE):
                local_positions = shard.matrix.select(
                    token,
                    np.arange(
                        batch_start, min(batch_start + _LOOKUP_BATCH_SIZE, count)
                    ),
                )
                doc_idx = shard.bounds.searchsorted(local_positions, side="right") - 1
                offsets = local_positions - shard.bounds[doc_idx]
                yield {
                    "position": start + local_positions,
                    "doc_id": shard.doc_ids.take(doc_idx),
                    "offset": offsets,
                }

        return self._scan(
            find_in_shard, "position bigint, doc_id bigint, offset bigint"
        )

    def tokens_at(self, positions: DataFrame) -> DataFrame:
        """Return the ``token`` at each in-range ``position`` using access queries, reading only the shards needed."""
        uri = self._uri

        def look_up_tokens(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            cached_start, matrix = None, None
            for batch in batches:
                starts = batch["start"].to_numpy()
                batch_positions = batch["position"].to_numpy()
                for start, first_row in zip(*np.unique(starts, return_index=True)):
                    if start != cached_start:
                        cached_start = start
                        matrix = Shard.read(
                            f"{uri}/{batch['file'][first_row].as_py()}"
                        ).matrix
                    query_positions = batch_positions[starts == start]
                    yield pa.record_batch(
                        {
                            "position": query_positions,
                            "token": matrix.access(query_positions - start),
                        }
                    )

        regions = f"sequence(shiftright(start, {_REGION_BITS}), shiftright(start + n_tokens - 1, {_REGION_BITS}))"
        shards = self.manifest.selectExpr(
            "file", "start", "n_tokens", f"explode({regions}) AS region"
        )
        routed = (
            positions.selectExpr("bigint(position) AS position")
            .withColumn("region", F.shiftright("position", _REGION_BITS))
            .join(broadcast_if_small(shards), "region")
            .filter("position >= start AND position < start + n_tokens")
        )
        rebalanced = routed.hint("rebalance", "region").sortWithinPartitions("position")
        return map_batches(rebalanced, look_up_tokens, "position bigint, token bigint")

    def _scan(
        self, func: Callable[["Shard", int], Iterator[dict]], schema: str
    ) -> DataFrame:
        """Call ``func`` with each shard and its start position. Each task loads one shard at a time."""
        uri = self._uri

        def scan_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for entry in (entry for batch in batches for entry in batch.to_pylist()):
                yield from map(
                    pa.record_batch,
                    func(Shard.read(f"{uri}/{entry['file']}"), entry["start"]),
                )

        n_shards, n_tokens = self.manifest.selectExpr(
            "count(*)", "coalesce(sum(n_tokens), 0)"
        ).first()
        n_tasks = max(
            self.manifest.sparkSession.sparkContext.defaultParallelism,
            n_tokens // _TOKENS_PER_TASK,
        )
        return map_batches(
            self.manifest.repartition(max(1, min(n_tasks, n_shards))),
            scan_partition,
            schema,
        )


@dataclass(frozen=True)
class Shard:
    """In-memory representation of a shard file."""

    doc_ids: pa.Array
    lengths: np.ndarray
    matrix: WaveletMatrix

    @cached_property
    def bounds(self) -> np.ndarray:
        """Start offset of each document in this shard, followed by the end offset of the last one."""
        return np.append(0, np.cumsum(self.lengths))

    def write(self, uri: str) -> None:
        """Write the shard to a single Arrow IPC file."""
        planes = pa.array([plane.packed for plane in self.matrix.planes])
        columns = {"doc_ids": self.doc_ids, "lengths": self.lengths, "planes": planes}
        row = pa.record_batch(
            {
                name: pa.ListArray.from_arrays([0, len(col)], col)
                for name, col in columns.items()
            }
        )
        options = pa.ipc.IpcWriteOptions(compression="zstd", use_threads=False)
        with create_file(uri) as stream, pa.ipc.new_file(
            stream, row.schema, options=options
        ) as writer:
            writer.write_batch(row)

    @classmethod
    def read(cls, uri: str) -> "Shard":
        """Load a shard from a file created by ``write``."""
        with open_file(uri) as stream:
            row = pa.ipc.open_file(
                stream, options=pa.ipc.IpcReadOptions(use_threads=False)
            ).get_batch(0)
        lengths = row["lengths"].values.to_numpy()
        planes = [
            BitPlane(packed, int(lengths.sum()))
            for packed in row["planes"].values.to_pylist()
        ]
        return cls(row["doc_ids"].values, lengths, WaveletMatrix(planes))


def _encode_documents(
    batches: Iterator[pa.RecordBatch],
    encode: Callable[[pa.Array], pa.ListArray],
    eos_id: int,
) -> Iterator[tuple[int | None, np.ndarray]]:
    for batch in slice_batches(batches):
        encoded = encode(batch["text"])
        end_offsets = encoded.offsets.to_numpy()[1:]
        ids = np.insert(encoded.values.to_numpy(), end_offsets, eos_id)
        yield from zip(
            batch["doc_id"].to_pylist(),
            np.split(ids, end_offsets + np.arange(1, len(end_offsets) + 1)),
        )


def _pack_shards(
    documents: Iterator[tuple[int | None, np.ndarray]], shard_tokens: int
) -> Iterator[Shard]:
    while True:
        doc_ids, token_arrays, n_tokens = [], [], 0
        while n_tokens < shard_tokens and (document := next(documents, None)):
            doc_ids.append(document[0])
            token_arrays.append(document[1])
            n_tokens += len(document[1])
        if not token_arrays:
            return
        lengths = np.array([len(tokens) for tokens in token_arrays])
        yield Shard(
            pa.array(doc_ids, pa.int64()),
            lengths,
            WaveletMatrix.of(np.concatenate(token_arrays)),
        )
