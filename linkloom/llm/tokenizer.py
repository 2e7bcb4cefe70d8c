"""Load public tokenizers once, validate them and broadcast them to executors."""

import os
from collections.abc import Iterator
from contextlib import AbstractContextManager
from functools import partial
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit, make_valid_utf8

from linkloom.llm.kernels.arrays import split_batches
from linkloom.llm.kernels.pretokens import (
    TOKEN_BATCH_BYTES,
    CachingEncoder,
    load_tokenizer,
    split_pretokens,
)
from linkloom.session import settings

# Target text size per encoding task, large enough that most words are cache hits.
ENCODER_TASK_BYTES = 96 << 20

_PROBE_TEXT = "It's  2024,\n\nand   Zoë's café\t(no. 7) sells   東京 maps!  "


def resolve_tokenizer_path(name: str, folder: str | None = None) -> str:
    """Return the path of a tokenizer in ``folder``, which defaults to the ``TOKENIZER_DIR`` environment variable."""
    if not (folder := folder or os.environ.get("TOKENIZER_DIR")):
        raise ValueError("pass the folder of the tokenizers, or set TOKENIZER_DIR")
    return os.path.join(folder, name)


def broadcast_tokenizer(
    spark: SparkSession, path: str, byte_level: bool = False
) -> Broadcast:
    """Broadcast the JSON tokenizer definition from a local path, so that executors don't need the file.

    Raises ``ValueError`` if the tokenizer merges across pre-token boundaries or, with ``byte_level``, if its tokens
    don't cover the text byte for byte.
    """
    definition = Path(path).read_text(encoding="utf-8")
    tokenizer = load_tokenizer(definition)
    encode = partial(tokenizer.encode, add_special_tokens=False)
    probe = " ".join(
        [
            *(token.content for token in tokenizer.get_added_tokens_decoder().values()),
            _PROBE_TEXT,
        ]
    )
    pretokens = split_pretokens(pa.array([probe]))[0].to_pylist()
    if (
        list(chain(*(encode(pretoken).ids for pretoken in pretokens)))
        != encode(probe).ids
    ):
        raise ValueError(f"{path} can't be applied one pre-token at a time")
    if byte_level and len("".join(encode(_PROBE_TEXT).tokens)) != len(
        _PROBE_TEXT.encode()
    ):
        raise ValueError(f"{path} is not a byte-level tokenizer")
    return spark.sparkContext.broadcast(definition)


def select_utf8_text(docs: DataFrame) -> DataFrame:
    """Select ``doc_id`` as a long and ``text``, replacing null text with "" and invalid UTF-8 with U+FFFD."""
    return docs.select(
        col("doc_id").cast("long"),
        make_valid_utf8(coalesce("text", lit(""))).alias("text"),
    )


def limit_arrow_batch_size(spark: SparkSession) -> AbstractContextManager:
    """Temporarily cap the Arrow batch size, so neither the JVM nor Python buffers more than it processes at once."""
    return settings(
        spark, {"spark.sql.execution.arrow.maxBytesPerBatch": str(TOKEN_BATCH_BYTES)}
    )


def encode_batches(
    batches: Iterator[pa.RecordBatch], definition: Broadcast, end_id: int
) -> Iterator[tuple[pa.Array, np.ndarray, np.ndarray]]:
    """Yield each batch's ``doc_id`` values, concatenated token ids and per-document offsets. Runs on executors."""
    encoder = None
    for batch in split_batches(batches, TOKEN_BATCH_BYTES):
        encoder = encoder or CachingEncoder(definition.value)
        yield batch["doc_id"], *encoder.encode(batch["text"], end_id)
