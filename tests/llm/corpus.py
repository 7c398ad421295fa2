"""Small test corpora. All text is synthetic."""

from __future__ import annotations

import random
import re
from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlight.operators.frames import create_literal_df

DOCUMENT_SCHEMA = "doc_id long, text string, lang string, source string"
SYLLABLES = (
    "ba",
    "de",
    "fi",
    "go",
    "hu",
    "ka",
    "le",
    "mi",
    "no",
    "pu",
    "ra",
    "se",
    "ti",
    "vo",
)
# Column names that collide with those the operators add or use internally.
CONFLICTING_COLUMNS = (
    "Score",
    "size",
    "row_key",
    "document",
    "described",
    "copies",
    "digest",
    "ids",
    "label",
    "_slice",
    "a.b",
)


def prose(seed: int, words: int, syllables: Sequence[str] = SYLLABLES) -> str:
    """Generate sentences of synthetic words, averaging about thirty words per line."""
    rng = random.Random(seed)
    parts, is_sentence_start = [], True
    for _ in range(words):
        word = "".join(rng.choices(syllables, k=rng.randint(1, 3)))
        separator = rng.choices([" ", ", ", ". ", ".\n"], [25, 2, 2, 1])[0]
        parts.append((word.capitalize() if is_sentence_start else word) + separator)
        is_sentence_start = separator.startswith(".")
    return "".join(parts).rstrip(" ,.\n") + "."


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


EDGE_CASE_ROWS = [
    (900, None, "en", "web"),
    (901, "", None, "web"),
    (902, " \t\r\n\v\f\n", "en", None),
    (None, prose(903, 70), "en", "web"),
    (None, None, None, None),
    (904, prose(904, 80), "en", "books"),
    (904, prose(904, 80), "en", "books"),
    (904, prose(905, 60), "de", "books"),
    (
        906,
        "Stra\N{LATIN SMALL LETTER SHARP S}e\N{NO-BREAK SPACE}\N{GRINNING FACE} 漢字 \0 <|endoftext|> İ",
        "en",
        "web",
    ),
    (907, prose(907, 120_000), "en", "web"),
    (908, "x" * 30_000, "en", "web"),
    (-909, "1\n" * 20_000, "en", "\N{GRINNING FACE}"),
]


def make_documents_df(spark: SparkSession, rows: Iterable[Sequence]) -> DataFrame:
    """Create a documents DataFrame from (doc_id, text) rows, optionally followed by lang and source."""
    return create_literal_df(
        spark, [(*row, *("en", "web")[len(row) - 2 :]) for row in rows], DOCUMENT_SCHEMA
    ).coalesce(3)


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.withColumns(
        {name: F.create_map(F.lit(name), F.lit(1)) for name in CONFLICTING_COLUMNS}
    )
