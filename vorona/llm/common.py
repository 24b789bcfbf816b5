"""Small helpers that several operators of this package share."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vorona.workspace import new_dir

#: White space that separates words and is stripped from lines: space and the
#: ASCII controls from tab to carriage return.
SPACES = " \t\n\x0b\f\r"
#: A word is a longest run of anything else.
WORD = r"[^\x20\x09-\x0D]+"


def text_or_empty(name: str) -> Column:
    """The text column with null read as the empty text."""
    return F.coalesce(F.col(name).cast("string"), F.lit(""))


def lower_ascii(text: Column) -> Column:
    """A-Z lower-cased, every other character unchanged.

    ``lower`` is much faster than ``translate`` and does the same where the
    text is pure ASCII, that is where it has as many bytes as characters.
    """
    upper = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    return (F.when(F.octet_length(text) == F.length(text), F.lower(text))
            .otherwise(F.translate(text, upper, upper.lower())))


def written(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to a new folder of the session's shared storage and reread it.

    Cuts the lineage: a lost executor costs no more than a read of the files.
    """
    path = new_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
