"""Parsing and formatting helpers for individual string fields."""

import string

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, IntegralType


def parse_field(text: Column, data_type: DataType) -> Column:
    """Cast a string field to ``data_type``, returning null if it is empty or invalid.

    Integers must be ASCII digits with an optional sign. A plain cast would also accept " 7".
    """
    if isinstance(data_type, IntegralType):
        return F.when(text.rlike(r"\A[+-]?[0-9]+\z"), text.try_cast(data_type))
    return F.when(text != "", text.try_cast(data_type))


def format_field(value: Column) -> Column:
    """Cast a value to a string, replacing null with an empty string."""
    return F.coalesce(value.cast("string"), F.lit(""))


def replace_with_spaces(text: Column, characters: str) -> Column:
    """Replace each occurrence of the given characters with a space."""
    for character in characters:
        text = F.replace(text, F.lit(character), F.lit(" "))
    return text


def is_blank(text: Column) -> Column:
    """Check whether the text is empty or contains only spaces and tabs."""
    return F.btrim(text, F.lit(" \t")) == ""


def ascii_lower(text: Column) -> Column:
    """Lowercase ASCII letters only. Unicode lowercasing would also map the Kelvin sign to ``k``."""
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)


def ascii_upper(text: Column) -> Column:
    """Uppercase ASCII letters only."""
    return F.translate(text, string.ascii_lowercase, string.ascii_uppercase)
