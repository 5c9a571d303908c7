"""Deck name normalisation for display and matching."""

import unicodedata

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from topcut.functions import ColumnOrName


def display_name(name: ColumnOrName = "deck_name") -> Column:
    """Lowercase a name for display in reports, preserving whitespace and accents."""
    return F.lower(name)


def normalize_name(name: ColumnOrName) -> Column:
    """Lowercase a name, collapse Unicode whitespace to single spaces and trim it."""
    return F.trim(F.regexp_replace(F.lower(name), r"\p{IsWhite_Space}+", " "))


def _strip_accents(name: str | None) -> str | None:
    if name is None or name.isascii():
        return name
    decomposed = unicodedata.normalize("NFD", name)
    return "".join(char for char in decomposed if unicodedata.category(char) != "Mn")


@F.arrow_udf(StringType())
def strip_accents(names: pa.Array) -> pa.Array:
    """Apply NFD decomposition and drop nonspacing marks. Spark has no Unicode normaliser."""
    return pa.array([_strip_accents(name) for name in names.to_pylist()], names.type)


def plain_name(name: ColumnOrName) -> Column:
    """Return a name's canonical form, with case and whitespace normalised and accents removed."""
    return normalize_name(strip_accents(name))
