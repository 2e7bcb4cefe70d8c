"""Helpers for building small test corpora. All generated text is synthetic, built from random syllables."""

import random
from collections.abc import Iterable

import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from linkloom.sources.tables import create_metadata_df
from tests.llm.plain import Texts

# Names that collide with the operators' internal columns.
CONFLICTING_COLUMNS = "start end spans keys guess cuts dropped_id size shard ids kept a.b row count _cell".split()


def generate_words(
    seed: int, num_words: int, syllables: str = "ka lo mi ne pu ra si to vé za"
) -> list[str]:
    rng = random.Random(seed)
    return [
        "".join(rng.choices(syllables.split(), k=rng.randint(2, 4)))
        for _ in range(num_words)
    ]


def generate_text(seed: int, num_words: int, **options) -> str:
    return " ".join(generate_words(seed, num_words, **options))


def replace_words(text: str, *positions: int, prefix: str = "x") -> str:
    """Replace the words at the given positions with placeholder tokens."""
    return " ".join(
        f"{prefix}{i}" if i in positions else word
        for i, word in enumerate(text.split(" "))
    )


def create_df(
    spark: SparkSession, rows: Iterable[tuple], schema: str = "doc_id long, text string"
) -> DataFrame:
    return create_metadata_df(spark, rows, StructType.fromDDL(schema))


def create_edge_case_df(spark: SparkSession, texts: Texts) -> DataFrame:
    """Create a DataFrame from ``texts``, adding a duplicate row, a duplicate ID, a null ID and conflicting columns."""
    first_nonempty = next(item for item in texts.items() if item[1])
    rows = [
        *texts.items(),
        first_nonempty,
        (first_nonempty[0], None),
        (None, first_nonempty[1]),
    ]
    schema = ", ".join(
        [
            "doc_id long",
            "text string",
            *(f"`{name}` string" for name in CONFLICTING_COLUMNS),
        ]
    )
    return create_df(spark, [(*row, *CONFLICTING_COLUMNS) for row in rows], schema)


def read_texts(data_dir: str, table: str = "documents") -> Texts:
    columns = pq.read_table(f"{data_dir}/{table}.parquet").columns
    return dict(zip(columns[0].to_pylist(), columns[1].to_pylist()))


def collect_spans_by_id(df: DataFrame) -> dict[int, list[tuple[int, int]]]:
    return {
        doc_id: list(map(tuple, spans))
        for doc_id, spans in df.select("doc_id", "spans").collect()
    }
