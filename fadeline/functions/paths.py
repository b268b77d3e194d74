"""Column expressions for parsing file paths. Strings are case-sensitive and never trimmed."""

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    left,
    length,
    lit,
    regexp_replace,
    replace,
    substring_index,
    try_url_decode,
    when,
)


def file_name(path: Column) -> Column:
    """Return the last component of a path."""
    return substring_index(path, "/", -1)


def file_stem(path: Column) -> Column:
    """Return the file name without its last extension.

    A leading or trailing dot is not treated as an extension separator.
    """
    return regexp_replace(file_name(path), r"(?s)(?<=.)\.[^.]+\z", "")


def remove_suffix(text: Column, suffix: str) -> Column:
    """Remove `suffix` from `text`, which is assumed to end with it."""
    return left(text, length(text) - len(suffix))


def first_matching_label(text: Column, labels: Mapping[str, str]) -> Column:
    """Return the label for the first key of `labels` found in `text`, or null if none matches."""
    return coalesce(*[when(text.contains(key), label) for key, label in labels.items()])


def percent_decode(text: Column) -> Column:
    """Decode percent-encoding, preserving `+`. Text with a malformed escape is left unchanged."""
    decoded = try_url_decode(replace(text, lit("+"), lit("%2B")))
    return coalesce(when(text.contains("%"), decoded), text)
