"""Tag normalisation. Case folding is ASCII-only, so matching is locale-independent."""

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column
from pyspark.sql.functions import btrim, lit, split, translate

_ASCII_LOWERCASE_TABLE = str.maketrans(ascii_uppercase, ascii_lowercase)


def fold_case(label: str) -> str:
    """Lowercase the ASCII letters in a label."""
    return label.translate(_ASCII_LOWERCASE_TABLE)


def normalise_tag(tag: Column) -> Column:
    """Trim surrounding spaces and double quotes from a tag and lowercase its ASCII letters."""
    return translate(btrim(tag, lit(' "')), ascii_uppercase, ascii_lowercase)


def split_tag_list(tag: Column) -> Column:
    """Split a ``|``-delimited tag list into an array."""
    return split(tag, r"\|")
