"""Helpers for building small synthetic test corpora."""

import random
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tests.support import records, make_df

SYLLABLES = "ta ri mo ne sul ka do vi en ar pu li go ber an is".split()

# Varied enough that the generated text compresses like natural prose.
VARIED_SYLLABLES = [
    consonant + vowel for consonant in "bdfgklmnprst" for vowel in "aeiou"
]

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n ",
    "x",
    "Two words",
    "ÉCOLE école\u00a0Straße 漢字 🙂 e\u0301",
    "nul\x00byte nul\x00 nul\r\n\r\nnul\x0bnul\x0cnul",
    "It's 10.5%,  isn't it?\n\n <|endoftext|> 'll  \u2003 end ",
]


def make_prose(seed: int, num_words: int, syllables: list[str] = SYLLABLES) -> str:
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(num_words)
    )


def replace_random_words(text: str, seed: int, num_edits: int) -> str:
    """Return the text with `num_edits` randomly chosen words replaced."""
    rng, words = random.Random(seed), text.split(" ")
    for i in rng.sample(range(len(words)), num_edits):
        words[i] = f"edit{rng.randrange(4)}"
    return " ".join(words)


def make_numbered_words(start: int, count: int) -> str:
    return " ".join(f"w{i}" for i in range(start, start + count))


def make_templated_text(seed: int, num_words: int = 400) -> str:
    """Fill every tenth word of a fixed template with one of three values, giving about 50% pairwise similarity."""
    rng = random.Random(seed)
    return " ".join(
        f"slot{i}-{rng.randrange(3)}" if i % 10 == 5 else f"w{i}"
        for i in range(num_words)
    )


def documents(
    spark: SparkSession, rows: Iterable[tuple[int | None, str | None]]
) -> DataFrame:
    return make_df(spark, "doc_id long, text string", rows).repartition(3)


def with_clashing_columns(df: DataFrame, *names: str) -> DataFrame:
    """Add string columns that collide with an operator's column names, plus a dotted column and a map column."""
    edge_case_columns = {
        "a.b": F.lit("dotted"),
        "attributes": F.create_map(F.lit("k"), F.lit("v")),
    }
    return df.withColumns(dict.fromkeys(names, F.lit("theirs")) | edge_case_columns)


def collect_by_id(df: DataFrame, key: str = "doc_id") -> dict:
    return {row[key]: row for row in records(df)}


def read_stored_rows(
    spark: SparkSession, data_dir: str, table_name: str = "documents"
) -> list[dict]:
    return records(spark.read.parquet(f"{data_dir}/{table_name}.parquet"))
