"""Column expressions on the lines of a text."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def identity() -> Column:
    """Tells rows apart by id and text; rows equal in both are one document, with or without an id."""
    return F.xxhash64("doc_id", "text")


def let(name: str, value: str, body: str) -> str:
    """SQL for ``body`` with ``value`` computed once.

    The optimizer copies a column's expression to where the column is used, a
    pushed filter for example. Inside a lambda it would then run for each
    element, so what a lambda needs is bound to a variable instead.
    """
    return f"transform(array({value}), {name} -> {body})[0]"


def without(items: str, gone: str) -> str:
    """SQL for the array ``items`` less the places (from 0, ascending) in the array ``gone``, in linear time."""
    return let("items_", items, let("gone_", gone, """flatten(transform(sequence(0, size(gone_)), k -> slice(items_,
        coalesce(get(gone_, k - 1), -1) + 2, coalesce(get(gone_, k), size(items_)) - coalesce(get(gone_, k - 1), -1) - 1)))"""))
