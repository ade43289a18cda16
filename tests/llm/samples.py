"""Sample inputs for the corpus operator tests. All texts, addresses and numbers are synthetic."""

import random
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tests.helpers import make_df

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"

# Names that collide with the operators' output and temporary columns.
CONFLICTING_COLUMNS = (
    *(
        "key",
        "_key",
        "_KEY_",
        "_result",
        "_plan",
        "_size",
        "row",
        "data",
        "node",
        "rank",
        "count",
        "start",
        "plan",
    ),
    *(
        "size",
        "copies",
        "removed",
        "spans",
        "ids",
        "score",
        "kept",
        "n_words",
        "is_first",
        "host",
        "rule",
        "a.b",
    ),
)

_SYLLABLES = {
    "en": ("th", "ing", "er", "wh", "ed", "ly"),
    "de": ("sch", "ung", "ei", "ß", "pf", "ü"),
}


def generate_text(seed: int, n_words: int, lang: str = "en") -> str:
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(_SYLLABLES[lang], k=4)) if i % 4 else "the"
        for i in range(n_words)
    )


def create_text_df(spark: SparkSession, docs: Iterable[tuple]) -> DataFrame:
    return make_df(spark, docs, "doc_id long, text string")


def make_edge_case_documents() -> list[tuple]:
    """Return rows covering nulls in every column, empty and very long texts, duplicate rows and a duplicate ID."""
    rows = [
        *(
            (doc_id, generate_text(doc_id, 90, lang), lang, f"s{doc_id % 2}")
            for doc_id, lang in enumerate(["en", "de"] * 3)
        ),
        *[(10, generate_text(10, 90), "en", "s0")] * 3,
        (11, generate_text(11, 90), "en", None),
        (11, generate_text(12, 90), None, "s1"),
        (None, generate_text(0, 90), "en", "s0"),
        (12, None, "en", "s0"),
        (13, "", "de", "s1"),
        (14, " \n\t", "en", "s1"),
        (15, generate_text(15, 60_000), "en", "s0"),
        (None, None, None, None),
    ]
    return [(*row, None if row[1] is None else len(row[1])) for row in rows]


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.select("*", *(F.lit("own").alias(name) for name in CONFLICTING_COLUMNS))
