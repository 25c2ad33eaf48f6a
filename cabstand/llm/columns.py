"""Shared column expressions for the corpus operators, using only built-in Spark functions."""

from collections.abc import Callable
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

WORD_PATTERN = r"[^\x20\x09-\x0D]+"

KEY_COLUMN = "key"
KEY_FIELD = "key struct<doc_id: long, digest: long>"


def sanitize_text(column: str = "text") -> Column:
    """Return the column as valid UTF-8, replacing nulls with empty strings."""
    return F.make_valid_utf8(F.coalesce(F.col(column).cast("string"), F.lit(""))).alias(
        column
    )


def split_words(text: Column) -> Column:
    """Split text into words on ASCII whitespace."""
    return F.regexp_extract_all(text, F.lit(WORD_PATTERN), 0)


def lower_ascii(text: Column) -> Column:
    return F.translate(text, ascii_uppercase, ascii_lowercase)


def document_key(docs: DataFrame, *extra_columns: str) -> Column:
    """Build a key of the id and a text digest to distinguish documents with duplicate or null ids.

    The digest also covers ``extra_columns``. The key is a struct, so joins also match null ids.
    """
    values = [docs[name].cast("string") for name in ("text", *extra_columns)]
    digest = F.xxhash64(*values, *(value.isNull() for value in values))
    return F.struct(docs["doc_id"].cast("long").alias("doc_id"), digest.alias("digest"))


def select_keyed_texts(docs: DataFrame) -> DataFrame:
    return docs.select(document_key(docs).alias(KEY_COLUMN), sanitize_text())


def hash_uniform(*values: Column) -> Column:
    """Hash ``values`` to a uniform number in [0, 1) that is deterministic across retries."""
    return F.shiftrightunsigned(F.xxhash64(*values), 11) / 2.0**53


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once even if ``body`` uses it in a lambda."""
    return F.transform(F.array(value), lambda bound: body(bound))[0]
