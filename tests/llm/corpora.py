"""Helpers for building small test corpora. All texts are generated from random syllables."""

import random
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from topupflow.operators.reuse import create_local_dataframe

SYLLABLES = {
    "north": "ka ke ki ko ta te ti to pa pe pi po ra re ri ro",
    "south": "mul nul lum sul wul jun gun hum yu zu bu du",
    "east": "жа же жи ша ше ши ва ве ви да де ди",
}

# Names that the operators use for their intermediate columns.
INTERNAL_COLUMN_NAMES = "key Key2 count first bucket mask seed place row gram _result _key _salt _ways _source _number".split()


def generate_words(seed: object, num_words: int, language: str = "north") -> list[str]:
    rng = random.Random(str(seed))
    syllables = SYLLABLES[language].split()
    return [
        "".join(rng.choices(syllables, k=rng.randint(2, 4))) for _ in range(num_words)
    ]


def generate_text(seed: object, num_words: int, language: str = "north") -> str:
    return " ".join(generate_words(seed, num_words, language))


def create_documents_df(
    spark: SparkSession, rows: Iterable[tuple[int | None, str | None]]
) -> DataFrame:
    return create_local_dataframe(spark, list(rows), "doc_id bigint, text string")


def add_conflicting_columns(df: DataFrame, *extra_names: str) -> DataFrame:
    """Add columns whose names collide with internal ones or need quoting, each set to the sentinel ``mine``."""
    return df.withColumns(
        {name: F.lit("mine") for name in (*INTERNAL_COLUMN_NAMES, "a.b", *extra_names)}
    )


def clutter_is_intact(row) -> bool:
    return all(row[name] == "mine" for name in (*INTERNAL_COLUMN_NAMES, "a.b"))


def reference_edit_distances(pattern, text, anywhere: bool = False) -> list[int]:
    """Return the Levenshtein distance from ``pattern`` to each prefix of ``text``, computing the full DP table.

    With ``anywhere``, use the best-matching suffix of each prefix instead.
    """
    row = [0] * (len(text) + 1) if anywhere else list(range(len(text) + 1))
    for i, pattern_symbol in enumerate(pattern, 1):
        previous_row, row = row, [i]
        for j, text_symbol in enumerate(text):
            row.append(
                min(
                    previous_row[j] + (pattern_symbol != text_symbol),
                    previous_row[j + 1] + 1,
                    row[-1] + 1,
                )
            )
    return row
