"""Helpers for building small test corpora. All texts, names, numbers and credentials in this directory are synthetic."""

import os
import random
import re
from pathlib import Path

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from earshot.session import create_small_df

SYLLABLES = "ba de fi go hu ka le mi no pu ra se ti vo wu".split()

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n",
    "word",
    "  two  spaces  ",
    "...\n\n.",
    "ÄÖÜ äöü İstanbul ΣΊΣΥΦΟΣ",
    "no break space\u0085 here  and\x0bthere\x1f",
    "𝔘𝔫𝔦 😀😀 日本語 \x00 é",
    "x" * 5000,
]

# Names that the operators use for their intermediate and output columns.
CONFLICTING_COLUMN_NAMES = "score size hash key row kept label digest ids spans rank count set_id copies metadata _route".split()


def generate_text(rng: random.Random, num_words: int) -> str:
    """Generate random sentences of synthetic words."""
    tokens = (
        "".join(rng.choices(SYLLABLES, k=rng.randint(1, 4))) for _ in range(num_words)
    )
    return "".join(
        token + rng.choices([" ", ", ", ". ", ".\n"], [20, 1, 2, 1])[0]
        for token in tokens
    ).strip()


def corpus(spark, rows, schema: str = "doc_id long, text string") -> DataFrame:
    return create_small_df(spark, rows, schema).repartition(3)


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.withColumns({name: lit(name) for name in CONFLICTING_COLUMN_NAMES})


def split(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def lowercase_ascii(text: str | None) -> str:
    return (text or "").encode().lower().decode()


def tokenizer_file(name: str) -> str:
    return str(Path(os.environ["TOKENIZER_DIR"]) / name)
