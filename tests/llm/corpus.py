"""Small test corpora. All words, texts and malformed values are synthetic."""

import random
import re
from collections.abc import Iterable
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cabstand.operators.frames import create_local_df

# Column names that the operators use internally.
CONFLICTING_COLUMNS = (
    "key digest fingerprint component_id keeper kept n_words n_tokens size copies count row group"
    " origin weight item score start bag place removed slot shard ids hot salt"
).split()


class Doc(NamedTuple):
    doc_id: int | None
    text: str | None
    lang: str | None = "en"
    source: str | None = "web"


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def lower_ascii(text: str) -> str:
    return re.sub("[A-Z]+", lambda match: match[0].lower(), text)


def random_text(
    rng: random.Random, length: int, syllables: tuple[int, int] = (2, 3)
) -> str:
    def random_word() -> str:
        count = rng.randint(*syllables)
        return "".join(
            rng.choice("bdfgklmnprst") + rng.choice("aeioué") for _ in range(count)
        )

    return " ".join(random_word() for _ in range(length))


def apply_random_edits(rng: random.Random, text: str, num_edits: int) -> str:
    """Apply ``num_edits`` random word substitutions, insertions or deletions to ``text``."""
    words = text.split(" ")
    for _ in range(num_edits):
        pos, (num_deleted, num_inserted) = rng.randrange(len(words)), rng.choice(
            [(1, 1), (0, 1), (1, 0)]
        )
        words[pos : pos + num_deleted] = random_text(
            rng, num_inserted or len(words) == 1
        ).split()
    return " ".join(words)


def edge_case_docs(first_id: int = 10_000) -> list[Doc]:
    """Return documents with nulls, empty and very long texts, and duplicate IDs, texts and rows."""
    rng = random.Random(0)
    duplicate_text = random_text(rng, 70)
    shared_text = random_text(rng, 60)
    texts = [
        None,
        "",
        " \t\r\n\x0b\x0c",
        "one",
        "Two WORDS",
        "İẞÉ a\u00a0b \x00 \x1f 😀\u2028c",
    ]
    texts += [
        random_text(rng, 70_000),
        "x" * 300_000,
        "\n" * 5000 + "end",
        shared_text,
        shared_text,
    ]
    docs = [Doc(first_id + i, text) for i, text in enumerate(texts)]
    docs += [Doc(first_id + 20, duplicate_text)] * 3 + [
        Doc(first_id + 20, random_text(rng, 80))
    ]
    docs += [
        Doc(first_id + 21, random_text(rng, 90), None, None),
        Doc(None, None, None, None),
    ]
    docs += [Doc(None, random_text(rng, 75)), Doc(None, shared_text)]
    return docs + [
        Doc(-(2**63), random_text(rng, 65)),
        Doc(2**63 - 1, random_text(rng, 55)),
    ]


def make_docs_df(
    spark: SparkSession, docs: Iterable[Doc], partitions: int = 3
) -> DataFrame:
    """Build a documents DataFrame with extra columns that collide with internal column names."""
    columns = {
        "doc_id": "bigint",
        "text": "string",
        "lang": "string",
        "source": "string",
    }
    df = create_local_df(spark, list(docs), columns).coalesce(partitions)
    return df.withColumns({name: F.lit(name) for name in CONFLICTING_COLUMNS})


def rows_with_extra_columns(docs: Iterable[Doc]) -> list[tuple]:
    """Return the rows that :func:`make_docs_df` produces for ``docs``."""
    return [(*doc, *CONFLICTING_COLUMNS) for doc in docs]
