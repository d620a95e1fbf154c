"""Array, struct and map column builders."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from comptoir.functions.text import capitalize_first


def null_if_null(source: Column, result: Column) -> Column:
    """``result``, but NULL where ``source`` is NULL."""
    return F.when(source.isNotNull(), result)


def ending_with(names: Column, suffix: str = "n") -> Column:
    """Elements ending in ``suffix`` (case-sensitive), in order; NULLs left out."""
    return F.filter(names, lambda x: x.endswith(suffix))


def count_ending_with(names: Column, suffix: str = "n") -> Column:
    """Number of elements ending in ``suffix``; NULL for a NULL list."""
    return null_if_null(names, F.size(ending_with(names, suffix)))


def capitalize_each(names: Column) -> Column:
    """Capitalize the first character of every element."""
    return F.transform(names, capitalize_first)


def stepped_range(start: Column, end: Column, step: int = 2) -> Column:
    """``[start, start+step, ...]`` below ``end`` (end excluded), for a positive step.

    An end at or below the start gives ``[]``; a NULL bound gives NULL.
    """
    return (F.when(start.isNull() | end.isNull(), F.lit(None).cast("array<int>"))
            .when(end > start, F.sequence(start, end - 1, F.lit(step)))
            .otherwise(F.array().cast("array<int>")))


def first_element(values: Column) -> Column:
    """Element at zero-based position 0; NULL for an empty or NULL list."""
    return F.get(values, 0)


def above(values: Column, threshold: int = 5) -> Column:
    """Elements greater than ``threshold``, in order; NULLs left out."""
    return F.filter(values, lambda x: x > threshold)


def times(values: Column, factor: int = 2) -> Column:
    """Every element multiplied by ``factor``; NULL elements stay NULL."""
    return F.transform(values, lambda x: x * factor)


def lookup(mapping: dict[str, str], key: Column) -> Column:
    """Look ``key`` up in a small literal map; NULL when absent or NULL."""
    pairs = [F.lit(x) for kv in mapping.items() for x in kv]
    return F.try_element_at(F.create_map(*pairs), key)
