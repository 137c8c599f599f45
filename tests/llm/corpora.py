"""Small synthetic text corpora for tests."""

import random

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

DOCUMENT_SCHEMA = "doc_id long, text string"

SYLLABLES = {
    "en": "th er on an ing ed st wh ly ble".split(),
    "es": "ción ña ez lla ue rro mente ía jo que".split(),
    "ru": "ра бо ло ст ни ко ва же ть ый".split(),
}


def words(rng: random.Random, n_words: int, lang: str = "en") -> list[str]:
    return [
        "".join(rng.choices(SYLLABLES[lang], k=rng.randint(1, 4)))
        for _ in range(n_words)
    ]


def generate_text(rng: random.Random, n_words: int, lang: str = "en") -> str:
    return " ".join(words(rng, n_words, lang))


def make_edge_case_rows(first_id: int = 9000) -> list[tuple[int | None, str | None]]:
    """Build edge cases: null, empty, blank and unusual text, duplicate rows, and null or duplicate ids."""
    rng = random.Random(first_id)
    texts = [
        None,
        "",
        " \t\n ",
        "x",
        "12 34",
        "\0\ufeff",
        "😀 ñ\u00a0日本語\r\n",
        "a" * 3000,
    ]
    duplicate_row = (first_id - 1, generate_text(rng, 60))
    return [
        *enumerate(texts, first_id),
        duplicate_row,
        duplicate_row,
        (first_id - 2, generate_text(rng, 50)),
        (first_id - 2, generate_text(rng, 51)),
        (None, generate_text(rng, 52)),
        (None, generate_text(rng, 53)),
        (None, None),
    ]


def documents(
    spark: SparkSession, rows: list[tuple], schema: str = DOCUMENT_SCHEMA
) -> DataFrame:
    return spark.createDataFrame(rows, schema).coalesce(3)


def with_conflicting_columns(df: DataFrame, *names: str) -> DataFrame:
    """Add columns whose names collide with output or intermediate columns, or require quoting."""
    conflicting_names = [
        "row",
        "n",
        "key",
        "count",
        "col",
        "pos",
        "row_id",
        "node",
        "a.b",
        "two words",
    ]
    return df.select(
        "*", *(F.lit("other").alias(name) for name in [*conflicting_names, *names])
    )


def to_sorted_tuples(rows) -> list[tuple]:
    """Convert rows to tuples and sort them in a deterministic, null-safe order."""
    return sorted(map(tuple, rows), key=repr)
