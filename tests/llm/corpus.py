"""Small test corpora. All text is synthetic."""

import random

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tests.support import make_df

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
SYLLABLES = {
    "en": "th wh ing ly the and sh ea of".split(),
    "de": "sch ein keit ung ü ß der ach".split(),
    "nl": "ij oe aa het een lijk sch ui".split(),
    "fr": "eau é oi que les ç ment è".split(),
    "es": "ción ñ ado os las que rr í".split(),
}
# Column names that the operators use internally.
CONFLICTING_COLUMNS = (
    "id key row copy copies first size weight doc fingerprint score shard slot payload tie number "
    "value label nth terms host rule likeness removed secrets count rank"
).split()


def generate_text(rng: random.Random, num_words: int, lang: str = "en") -> str:
    syllables = SYLLABLES[lang]
    return " ".join(
        "".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(num_words)
    )


def document(doc_id, text, lang="en", source="web") -> tuple:
    return doc_id, text, lang, source, None if text is None else len(text)


def make_edge_case_documents() -> list[tuple]:
    """Return rows with nulls in every column, empty and very long texts, and duplicate rows and IDs."""
    rng = random.Random(0)
    duplicate_row = document(9001, generate_text(rng, 60))
    return [
        document(9000, None),
        duplicate_row,
        duplicate_row,
        document(9001, generate_text(rng, 60)),
        document(9002, ""),
        document(9003, " \t\n", source=None),
        document(9004, generate_text(rng, 40), lang=None, source=None),
        document(9005, generate_text(rng, 20_000)),
        document(9006, "\x00\U0001f600 12 İ\u00a0ǅ " * 30),
        document(-7, "a" * 700),
        document(None, generate_text(rng, 50)),
        document(None, None, None, None),
        document(None, None, None, None),
    ]


def make_documents_df(
    spark: SparkSession, rows=(), clashing: bool = False
) -> DataFrame:
    docs = make_df(spark, DOCUMENTS_SCHEMA, rows)
    return with_conflicting_columns(docs) if clashing else docs


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.withColumns({name: F.lit("x") for name in [*CONFLICTING_COLUMNS, "a.b"]})


def nulls_last_key(value) -> tuple:
    return value is None, value or 0
