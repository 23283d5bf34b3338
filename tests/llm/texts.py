"""Helpers for building small synthetic test corpora."""

import random

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import create_map, lit

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string"

SYLLABLES = {
    "en": ["th", "er", "on", "an", "re", "he", "in", "ed", "nd", "ha", "ing", "ly"],
    "de": ["sch", "ein", "ung", "ver", "ge", "ch", "ü", "ö", "keit", "zu", "pf", "ß"],
    "el": ["κα", "το", "πο", "με", "ση", "λο", "να", "ει"],
}

# Column names that collide with the operators' internal columns or require quoting.
CONFLICTING_COLUMNS = "row key draw start count label node path group words a.b".split()


def prose(seed: int, words: int = 120, lang: str = "en") -> str:
    """Generate sentences of synthetic words, with almost no n-gram overlap between seeds."""
    rng, parts = random.Random(f"{lang}{seed}"), []
    for index in range(words):
        word = "".join(rng.choices(SYLLABLES[lang], k=rng.randint(1, 4)))
        parts.append(
            word + (".\n" if index % 23 == 22 else ". " if index % 9 == 8 else " ")
        )
    return "".join(parts).strip()


def replace_words(text: str, interval: int, seed: int = 0) -> str:
    """Replace one in every ``interval`` words with a token unique to its seed and position."""
    words = text.split()
    for index in range(seed % interval, len(words), interval):
        words[index] = f"x{seed}x{index}"
    return " ".join(words)


def documents(
    spark: SparkSession, texts, lang: str = "en", source: str = "web"
) -> DataFrame:
    """Create a documents DataFrame from ``texts``, with sequential IDs starting at 0."""
    return spark.createDataFrame(
        [(n, t, lang, source) for n, t in enumerate(texts)], DOCUMENTS_SCHEMA
    )


EDGE_CASE_ROWS = [
    (1, None, "en", "web"),
    (2, "", None, "web"),
    (3, " \t\r\n", "en", None),
    (4, "one", None, None),
    (5, "😀 İ ß \x00 <|endoftext|> 12 it's  two   spaces\n\n", "en", "web"),
    (6, prose(6, 60_000), "en", "web"),
    (7, "x" * 100_000, "en", "web"),
    (8, prose(8), "en", "web"),
    (8, prose(8), "en", "web"),
    (9, prose(9), "en", "web"),
    (9, prose(10), "en", "web"),
    (None, prose(11, lang="de"), "de", None),
    (None, prose(12), None, "web"),
    (None, None, None, None),
    (-(2**63), prose(13), "en", "web"),
]


def make_edge_case_documents(spark: SparkSession) -> DataFrame:
    """Create documents with nulls, empty and very long texts, duplicate IDs and rows, and conflicting columns."""
    df = spark.createDataFrame(EDGE_CASE_ROWS, DOCUMENTS_SCHEMA)
    extra_columns = {name: lit(name) for name in CONFLICTING_COLUMNS}
    return df.withColumns(extra_columns | {"tags": create_map(lit("a"), lit(1))})


def make_empty_documents(spark: SparkSession) -> DataFrame:
    """Create an empty DataFrame with the same schema as the edge-case documents."""
    return make_edge_case_documents(spark).limit(0)


def collect_doc_ids(df: DataFrame) -> list:
    """Return the ``doc_id`` of every row, sorted with nulls first."""
    return [row.doc_id for row in df.select("doc_id").orderBy("doc_id").collect()]
