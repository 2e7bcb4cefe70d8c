"""Read and write a corpus as compact binary files of token ids, in ascending ``doc_id`` order.

Token ids are replaced by their corpus-wide frequency rank, so that common tokens take one byte, and are stored
in a variable-length encoding with separate control bytes. The output folder contains:

- ``ranking/``: Parquet, each observed ``token_id`` with its ``rank`` and frequency (``uses``).
- ``data/*.tok``: a header (magic bytes, document count, token count, CRC-32 of the body), then the document ids
  and per-document token counts as little-endian 64-bit integers, then the encoded ranks.
- ``manifest/``: Parquet, one row per file with its first and last document id and global token offset (``start``).

The manifest is written last and only the files it lists are read, so orphan files from failed tasks are ignored.
"""

import re
import struct
import zlib
from collections.abc import Iterator
from functools import partial
from itertools import groupby, pairwise
from operator import itemgetter
from uuid import uuid4

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from linkloom.llm.corpus import deduplicate_and_measure
from linkloom.llm.kernels.arrays import (
    binary_array,
    flatten_bytes,
    lengths_to_offsets,
    run_start_mask,
    split_batches,
)
from linkloom.llm.kernels.varbyte import decode, encode
from linkloom.llm.shuffles import running_total
from linkloom.llm.tokenizer import (
    ENCODER_TASK_BYTES,
    select_utf8_text,
    encode_batches,
    broadcast_tokenizer,
)
from linkloom.sources import filesystem
from linkloom.sources.workspace import materialize, scratch_scope

MAGIC = b"TOKS0001"
FILES_PER_TASK = 8

_HEADER_FORMAT = "<8sQQI"
_MANIFEST_SCHEMA = "file string, first_doc_id long, last_doc_id long, documents long, tokens long, bytes long"


@scratch_scope()
def write_token_files(
    docs: DataFrame,
    folder: str,
    tokenizer_path: str,
    end_id: int,
    file_tokens: int = 1 << 21,
) -> None:
    """Encode every text with a byte-level tokenizer, append ``end_id``, and write the files into a new ``folder``.

    Each file holds up to about ``file_tokens`` tokens, and documents are never split across files. Null or empty
    text encodes to just ``end_id``. Frequency ties are broken by token id. Long texts are not truncated, rows are
    deduplicated by id, rows with a null id are dropped, other columns are ignored, and empty input gives an empty
    result.
    """
    spark = docs.sparkSession
    folder = filesystem.qualify_path(spark, folder)
    if filesystem.exists(spark, folder):
        raise FileExistsError(folder)
    corpus = deduplicate_and_measure(docs)
    definition = broadcast_tokenizer(spark, tokenizer_path, byte_level=True)
    num_tasks = corpus.tasks(ENCODER_TASK_BYTES)
    ordered = (
        select_utf8_text(corpus.rows)
        .repartitionByRange(num_tasks, "doc_id")
        .sortWithinPartitions("doc_id")
    )
    tokenize = partial(
        _tokenize, definition=definition, end_id=end_id, file_tokens=file_tokens
    )
    encoded = materialize(
        ordered.mapInArrow(tokenize, "doc_id long, run long, ids binary"), "zstd"
    )

    counts = encoded.select("ids").mapInArrow(
        _count_token_ids, "token_id long, uses long"
    )
    vocabulary = counts.groupBy("token_id").agg(F.sum("uses").alias("uses")).toArrow()
    ranking = vocabulary.sort_by([("uses", "descending"), ("token_id", "ascending")])
    ranking = ranking.append_column("rank", pa.array(np.arange(len(ranking))))
    spark.createDataFrame(ranking).coalesce(1).write.parquet(
        filesystem.join(folder, "ranking")
    )

    filesystem.make_folder(spark, filesystem.join(folder, "data"))
    write = partial(
        _write_files, folder=folder, id_of_rank=ranking["token_id"].to_numpy()
    )
    files = materialize(encoded.mapInArrow(write, _MANIFEST_SCHEMA))
    running_total(files, ["first_doc_id"], col("tokens"), "start").write.parquet(
        filesystem.join(folder, "manifest")
    )


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Read each document's global token offset ``start``, ``n_tokens``, and ``ids`` as little-endian uint32 bytes.

    Reading a corrupt file raises an error.
    """
    folder = filesystem.qualify_path(spark, folder)
    ranking, manifest = (
        spark.read.parquet(filesystem.literal(f"{folder}/{name}"))
        for name in ("ranking", "manifest")
    )
    id_of_rank = ranking.toArrow().sort_by("rank")["token_id"].to_numpy().astype("<u4")
    num_tasks = max(
        manifest.count() // FILES_PER_TASK, spark.sparkContext.defaultParallelism
    )
    read = partial(_read_files, folder=folder, id_of_rank=id_of_rank)
    return manifest.repartition(num_tasks).mapInArrow(
        read, "doc_id long, start long, n_tokens long, ids binary"
    )


def _tokenize(
    batches: Iterator[pa.RecordBatch],
    definition: Broadcast,
    end_id: int,
    file_tokens: int,
) -> Iterator[pa.RecordBatch]:
    """Tokenize a sorted partition and split it into one run per output file, keyed by its first ``doc_id``."""
    total_tokens = 0
    last_file_index = -1
    last_run_id = 0
    for doc_ids, ids, offsets in encode_batches(batches, definition, end_id):
        file_indices = (total_tokens + offsets[:-1]) // file_tokens
        is_file_start = np.diff(file_indices, prepend=last_file_index) > 0
        run_ids = np.append(last_run_id, doc_ids.to_numpy()[is_file_start])[
            is_file_start.cumsum()
        ]
        total_tokens = total_tokens + len(ids)
        last_file_index = file_indices[-1]
        last_run_id = run_ids[-1]
        yield pa.record_batch(
            {"doc_id": doc_ids, "run": run_ids, "ids": binary_array(ids, offsets)}
        )


def _count_token_ids(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    counts = np.zeros(0, np.int64)
    for batch in split_batches(batches, 4 << 20, "ids"):
        batch_counts = np.bincount(
            flatten_bytes(batch["ids"])[0].view("<u4"), minlength=len(counts)
        )
        counts = batch_counts + np.pad(counts, (0, len(batch_counts) - len(counts)))
    yield pa.record_batch(
        {"token_id": np.flatnonzero(counts), "uses": counts[counts > 0]}
    )


def _resolve_filesystem(folder: str) -> tuple[fs.FileSystem, str]:
    """Resolve a qualified Hadoop path to an Arrow file system and the path within it."""
    if folder.startswith("file:"):
        return fs.LocalFileSystem(), folder.removeprefix("file:")
    return fs.FileSystem.from_uri(re.sub("^s3[an]:", "s3:", folder))


def _group_batches_by_run(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Yield one batch for each group of consecutive rows with the same ``run``."""

    def iter_slices() -> Iterator[tuple[int, pa.RecordBatch]]:
        for batch in batches:
            run_ids = batch["run"].to_numpy()
            for start, end in pairwise(
                [*np.flatnonzero(run_start_mask(run_ids)), len(batch)]
            ):
                yield run_ids[start], batch.slice(start, end - start)

    for _, run in groupby(iter_slices(), itemgetter(0)):
        yield pa.concat_batches([part for _, part in run])


def _write_files(
    batches: Iterator[pa.RecordBatch], folder: str, id_of_rank: np.ndarray
) -> Iterator[pa.RecordBatch]:
    arrow_fs, root = _resolve_filesystem(folder)
    rank_of_id = np.zeros(id_of_rank.max(initial=0) + 1, np.uint32)
    rank_of_id[id_of_rank] = np.arange(len(id_of_rank))
    for run in _group_batches_by_run(batches):
        doc_ids, (data, offsets) = run["doc_id"].to_numpy(), flatten_bytes(run["ids"])
        ids = data.view("<u4")
        body = np.stack(
            [doc_ids, np.diff(offsets) // ids.itemsize], dtype="<i8"
        ).tobytes() + encode(rank_of_id[ids])
        name = f"data/{doc_ids[0]:020d}-{uuid4().hex[:12]}.tok"
        with arrow_fs.open_output_stream(f"{root}/{name}") as file:
            size = file.write(
                struct.pack(_HEADER_FORMAT, MAGIC, len(run), len(ids), zlib.crc32(body))
            ) + file.write(body)
        bounds = {"first_doc_id": doc_ids[:1], "last_doc_id": doc_ids[-1:]}
        yield pa.record_batch(
            {
                "file": [name],
                **bounds,
                "documents": [len(run)],
                "tokens": [len(ids)],
                "bytes": [size],
            }
        )


def _read_files(
    batches: Iterator[pa.RecordBatch], folder: str, id_of_rank: np.ndarray
) -> Iterator[pa.RecordBatch]:
    arrow_fs, root = _resolve_filesystem(folder)
    for entry in (entry for batch in batches for entry in batch.to_pylist()):
        with arrow_fs.open_input_stream(f"{root}/{entry['file']}") as file:
            magic, num_docs, num_tokens, checksum = struct.unpack(
                _HEADER_FORMAT, file.read(struct.calcsize(_HEADER_FORMAT))
            )
            body = np.frombuffer(file.read(), np.uint8)
        if (magic, num_docs, num_tokens, checksum) != (
            MAGIC,
            entry["documents"],
            entry["tokens"],
            zlib.crc32(body),
        ):
            raise ValueError(f"{entry['file']} is damaged")
        index, encoded_ranks = np.split(body, [16 * num_docs])
        doc_ids, lengths = index.view("<i8").reshape(2, -1)
        offsets = lengths_to_offsets(lengths)
        ids = binary_array(id_of_rank[decode(encoded_ranks, num_tokens)], offsets)
        starts = entry["start"] + offsets[:-1]
        yield pa.record_batch(
            {"doc_id": doc_ids, "start": starts, "n_tokens": lengths, "ids": ids}
        )
