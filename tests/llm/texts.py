"""Synthetic test documents and pure-Python reference implementations of basic text operations."""

import random
import re
from collections.abc import Iterable, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

DOCUMENT_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "text": pa.string(),
        "lang": pa.string(),
        "source": pa.string(),
        "n_chars": pa.int64(),
    }
)

_SYLLABLES = "ba ce di fo gu ha je ki lo mu na pé ri so tü va we xi yo zu".split()
_COMMON_WORDS = "the of and to in a is it".split()


def words_of(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def sliding_windows(items: Sequence, window_size: int) -> list[tuple]:
    return [
        tuple(items[start : start + window_size])
        for start in range(len(items) - window_size + 1)
    ]


def make_rare_words(rng: random.Random, n_words: int) -> list[str]:
    return ["".join(rng.choices(_SYLLABLES, k=4)) for _ in range(n_words)]


def make_sentence(rng: random.Random, n_words: int = 14) -> str:
    words = [
        (
            rng.choice(_COMMON_WORDS)
            if rng.random() < 0.4
            else "".join(rng.choices(_SYLLABLES, k=2))
        )
        for _ in range(n_words)
    ]
    return " ".join(words).capitalize() + "."


def prose(rng: random.Random, n_lines: int = 4) -> str:
    return "\n".join(
        f"{make_sentence(rng)} {make_sentence(rng)}" for _ in range(n_lines)
    )


def junk(rng: random.Random) -> str:
    """Generate deliberately corrupted text: all caps, symbol-heavy or pipe-delimited."""
    lines = [line.split() for line in prose(rng).split("\n")]
    corrupt_word = rng.choice(
        [lambda w: w.upper() + "!!", lambda w: w + "###", lambda w: w + " |"]
    )
    return "\n".join(" ".join(map(corrupt_word, line)) for line in lines)


def apply_random_edits(
    rng: random.Random, words: Sequence[str], n_edits: int
) -> list[str]:
    edited_words = list(words)
    for index, word in zip(
        rng.sample(range(len(words)), n_edits), make_rare_words(rng, n_edits)
    ):
        edited_words[index] = word
    return edited_words


def make_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: pa.Schema
) -> DataFrame:
    records = [dict(zip(schema.names, row)) for row in rows]
    return spark.createDataFrame(pa.Table.from_pylist(records, schema))


def make_documents_df(spark: SparkSession, texts: Iterable[str | None]) -> DataFrame:
    """Build a documents DataFrame from ``texts``, with ``doc_id`` starting at 0."""
    rows = [
        (doc_id, text, "en", "web", len(text or ""))
        for doc_id, text in enumerate(texts)
    ]
    return make_df(spark, rows, DOCUMENT_SCHEMA)


def labels(
    spark: SparkSession, rows: Iterable[tuple[int | None, bool | None]]
) -> DataFrame:
    return make_df(spark, rows, pa.schema({"doc_id": pa.int64(), "good": pa.bool_()}))


def items(
    spark: SparkSession, rows: Iterable[tuple[int | None, str | None]]
) -> DataFrame:
    return make_df(spark, rows, pa.schema({"item_id": pa.int64(), "text": pa.string()}))


def collect_by_doc_id(df: DataFrame) -> dict[int, dict]:
    """Collect rows into a dict keyed and sorted by ``doc_id``, which must be unique."""
    rows = sorted(df.toArrow().to_pylist(), key=lambda row: row["doc_id"])
    rows_by_doc_id = {row["doc_id"]: row for row in rows}
    assert len(rows_by_doc_id) == len(rows)
    return rows_by_doc_id


def get_column_values(rows: dict[int, dict], column_name: str) -> list:
    return [row[column_name] for row in rows.values()]
