"""Small test corpora and helpers. All texts, addresses and labels are synthetic."""

import random
from collections import Counter
from collections.abc import Iterable, Sequence
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

Document = tuple[int | None, str | None, str | None]

# Names that collide with the operators' internal columns, plus one that requires quoting.
COLLIDING_COLUMNS = "key size start _key _result _rank _score _spans _plan _id row _signals _features a.b".split()

_SYLLABLES = ("ka", "lo", "mi", "nu", "pe", "ra", "si", "to", "vu", "zé", "ßo", "an")


def generate_text(seed: int, n_words: int) -> str:
    """Generate random text with twelve words per line and very few repeated word sequences."""
    rng = random.Random(seed)
    words = [
        "".join(rng.choices(_SYLLABLES, k=rng.randint(1, 4))) for _ in range(n_words)
    ]
    return "\n".join(
        " ".join(words[start : start + 12]) for start in range(0, n_words, 12)
    )


def replace_random_words(text: str, seed: int, n_edits: int) -> str:
    """Return the text with ``n_edits`` randomly chosen words replaced."""
    rng, words = random.Random(seed), text.split(" ")
    for index in rng.sample(range(len(words)), n_edits):
        words[index] = f"edit{seed}x{index}"
    return " ".join(words)


EDGE_CASE_DOCUMENTS: list[Document] = [
    (1, None, "a"),
    (2, "", "a"),
    (3, " \t\n\x0b\x0c\r ", None),
    (4, "one", None),
    (5, "ONE", "b"),
    (
        6,
        "It's <|endoftext|>café  cafe\u0301 ΟΔΟΣ İ 12,345\u00a0 x\u2003 \x1c 漢字 🙂<|startoftext|>\x00\r\n\n end  ",
        "é",
    ),
    (7, generate_text(7, 30_000), "b"),
    (8, "x" * 5_000, "b"),
    (9, "again " * 3_000, ""),
    (10, generate_text(10, 150), "a"),
    (10, generate_text(10, 150), "a"),
    (10, generate_text(11, 150), "a"),
    (None, generate_text(12, 150), None),
    (None, generate_text(13, 150), "B"),
    (None, None, None),
    (-(2**63), generate_text(12, 150), "B"),
    (2**63 - 1, generate_text(14, 49), "b"),
]


def documents(
    spark: SparkSession, rows: Sequence[Document], clashing: bool = False
) -> DataFrame:
    """Create a three-partition DataFrame of ``doc_id``, ``text`` and ``source``, optionally with colliding columns."""
    schema = pa.schema(
        {"doc_id": pa.int64(), "text": pa.string(), "source": pa.string()}
    )
    docs_df = spark.createDataFrame(
        pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)
    )
    return (
        with_colliding_columns(docs_df.repartition(3))
        if clashing
        else docs_df.repartition(3)
    )


def with_colliding_columns(df: DataFrame) -> DataFrame:
    """Add each column in ``COLLIDING_COLUMNS`` with the literal value 'mine'."""
    return df.select("*", *(F.lit("mine").alias(name) for name in COLLIDING_COLUMNS))


def make_documents(texts: Iterable[str | None], source: str = "a") -> list[Document]:
    """Build document rows with sequential IDs starting at 100."""
    return [(doc_id, text, source) for doc_id, text in enumerate(texts, 100)]


def read_columns(data_dir: str, table: str, *columns: str) -> list[tuple]:
    """Read the given columns of a Parquet table in ``data_dir`` as row tuples."""
    return list(
        zip(
            *pq.read_table(Path(data_dir, f"{table}.parquet"), columns=list(columns))
            .to_pydict()
            .values()
        )
    )


def to_multiset(rows: DataFrame | Iterable[Sequence]) -> Counter:
    """Count the occurrences of each row for order-independent comparison."""
    return Counter(map(tuple, rows.collect() if isinstance(rows, DataFrame) else rows))


def split_words(text: str | None) -> list[bytes]:
    """Split the UTF-8 encoded text on ASCII whitespace, treating None as empty."""
    return (text or "").encode().split()
