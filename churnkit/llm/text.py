"""Text conventions that the operators share.

A word is a run of characters other than ASCII white space (space, tab, line
feed, vertical tab, form feed, carriage return). Python's ``bytes.split`` cuts
UTF-8 at exactly these bytes, and Java's regular expressions use ``WORD``.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

WORD = r"[^\x20\x09-\x0D]+"
WHITE_SPACE = r"[\x20\x09-\x0D]+"


def text_or_empty(column: str = "text") -> Column:
    """The text, with null read as an empty text."""
    return F.coalesce(F.col(column), F.lit(""))


def word_count(text: Column) -> Column:
    return F.regexp_count(text, F.lit(WORD)).cast("bigint")


def fold(id_column: str = "doc_id") -> Column:
    """A stable fold 0 to 4 of a row: the CRC-32 of its id as text, modulo 5; a null id has fold 0."""
    return F.coalesce(F.crc32(F.col(id_column).cast("string").cast("binary")) % 5, F.lit(0)).cast("int")
