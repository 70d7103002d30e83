"""Synthetic test corpus: generated prose and edge-case texts that every operator must handle."""

import random
from collections.abc import Iterable, Sequence
from functools import cache

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from quotemill.llm.queries import END_ID, WORD_TOKENIZER
from quotemill.llm.tokenization import resolve_vocabulary_path
from quotemill.runtime import create_local_dataframe

SYLLABLES = "ta ri on mel sun ka dor ith ne lo bra vu".split()


def generate_prose(
    seed: int, num_words: int = 80, syllables: Sequence[str] = SYLLABLES
) -> str:
    """Generate sentences that mix random pseudowords with English stop words."""
    rng = random.Random(seed)

    def generate_word(position: int) -> str:
        if position % 3 == 1:
            return rng.choice(["the", "of", "and", "to", "in"]) + " "
        separator = (
            ".\n" if position % 36 == 35 else ". " if position % 12 == 11 else " "
        )
        return "".join(rng.choices(syllables, k=rng.randint(2, 4))) + separator

    return "".join(map(generate_word, range(num_words))).strip()


def replace_words(text: str, positions: Iterable[int], mark: str = "x") -> str:
    """Replace the words at the given positions with placeholders prefixed by ``mark``."""
    words = text.split()
    for position in positions:
        words[position] = f"{mark}{position}"
    return " ".join(words)


EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "one",
    "12345 !!! ???",
    "\x00 nul and wide\x85spaces\x1c",
    "Ünï©ode é ́x ΟΔΟΣ İß 中文没有空格 🙂👩‍👩‍👧 ▁mark▁ �",
    "it's <|endoftext|> in<|startoftext|>side <s> </s> <0x41>",
    "  blanks   around\r\n\r\nlines  ",
    "x" * 20_000,
    "é" * 3_000,
    generate_prose(99, 30_000),
]


def documents(
    spark: SparkSession, rows: Iterable[tuple], partitions: int = 3
) -> DataFrame:
    return create_local_dataframe(spark, rows, "doc_id long, text string").repartition(
        partitions
    )


def with_conflicting_columns(df: DataFrame, *names: str) -> DataFrame:
    """Add string columns whose names may collide with internal columns or require escaping."""
    return df.select(
        "*",
        *[
            F.lit("extra").alias(name)
            for name in (*names, "row", "_fields", "_0", "a.b`c")
        ],
    )


def records(df: DataFrame) -> list[dict]:
    return df.toArrow().to_pylist()


def collect_by_doc_id(df: DataFrame) -> dict[int, dict]:
    return {record["doc_id"]: record for record in records(df)}


@cache
def token_ids(text: str | None, tokenizer: str = WORD_TOKENIZER) -> list[int]:
    """Return a document's reference token ids from the tokenizers library, followed by ``END_ID``."""
    return [
        *_tokenizer(tokenizer).encode(text or "", add_special_tokens=False).ids,
        END_ID,
    ]


@cache
def _tokenizer(name: str) -> Tokenizer:
    return Tokenizer.from_file(str(resolve_vocabulary_path(name)))
