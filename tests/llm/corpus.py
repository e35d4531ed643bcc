"""Builders for small synthetic corpora."""

import random

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "text": pa.string(),
        "lang": pa.string(),
        "source": pa.string(),
    }
)
SYLLABLES = {
    "en": "th an er ing st ou wh ly ed sh".split(),
    "de": "sch ung keit ie pf ü tz ge ach ß".split(),
    "fr": "eau é oi que ç ment ai è eux ill".split(),
}
# Names that operators use for output and intermediate columns, plus two that need quoting.
CONFLICTING_COLUMNS = "score node bucket digest document data kept rate ids part blob key label a.b _______".split()


def words(seed, count: int, lang: str = "en") -> list[str]:
    """Generate deterministic pseudo-words from the syllables of `lang`."""
    rng = random.Random(f"{lang}{seed}")
    return [
        "".join(rng.choices(SYLLABLES[lang], k=rng.randint(1, 5))) for _ in range(count)
    ]


def generate_text(seed, word_count: int, lang: str = "en") -> str:
    return " ".join(words(seed, word_count, lang))


def documents(spark, rows) -> DataFrame:
    """Build a documents DataFrame from texts, which get sequential IDs, or from `(doc_id, text, ...)` tuples."""
    rows = [
        row if isinstance(row, tuple) else (doc_id, row)
        for doc_id, row in enumerate(rows)
    ]
    table = pa.Table.from_pylist([dict(zip(SCHEMA.names, row)) for row in rows], SCHEMA)
    return (
        spark.createDataFrame(table)
        .repartition(3)
        .withColumn("n_chars", F.length("text").cast("long"))
    )


def with_conflicting_columns(docs_df: DataFrame) -> DataFrame:
    return docs_df.withColumns({name: F.lit("extra") for name in CONFLICTING_COLUMNS})


def edge_case_rows() -> list[tuple]:
    """Return rows covering null, empty, blank and very long texts, duplicate rows, and null and duplicate IDs."""
    return [
        (1, None),
        (2, ""),
        (3, " \t\n "),
        (4, generate_text("long", 60_000), "en"),
        (5, "x" * 3000),
        (6, generate_text("twice", 120, "de"), "de", "web"),
        (6, generate_text("twice", 120, "de"), "de", "web"),
        (7, generate_text("one id", 90), "en"),
        (7, generate_text("two texts", 90, "fr"), "fr"),
        (None, generate_text("no id", 90), "en"),
        (None, None),
        (-(2**63), "中文 🙂 \x00 é"),
        (2**63 - 1, "1234 !?"),
    ]


def sort_rows(rows) -> list[tuple]:
    """Return the rows as tuples, sorted by a null-safe key."""
    return sorted((tuple(row) for row in rows), key=repr)
