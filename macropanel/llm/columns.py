"""Column expressions for text and spans. All of them run in the JVM."""

import string
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from macropanel.functions import ColumnOrName

WHITESPACE_PATTERN = r"[\x20\x09-\x0D]"
WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def bind(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` once per row even if ``func`` references it inside a lambda."""
    return F.transform(F.array(value), lambda x: func(x))[0]


def null_to_empty(text: ColumnOrName) -> Column:
    """Replace null with an empty string."""
    return F.coalesce(text, F.lit(""))


def extract_matches(text: Column, pattern: str) -> Column:
    """Extract all leftmost, non-overlapping matches of a regular expression."""
    return F.regexp_extract_all(text, F.lit(pattern), 0)


def words(text: ColumnOrName) -> Column:
    """Split text into words on ASCII whitespace. Null input returns an empty array."""
    return extract_matches(null_to_empty(text), WORD_PATTERN)


def ascii_lower(text: Column) -> Column:
    """Lowercase ASCII letters, leaving all other characters unchanged."""
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)


def digest(value: Column) -> Column:
    """Hash a string or binary value to a 16-byte join key using truncated SHA-256."""
    return F.unhex(F.sha2(value, 256)).substr(1, 16)


def document_key() -> Column:
    """Hash ``doc_id`` and ``text`` into a key that distinguishes documents even with null or duplicate IDs."""
    return digest(
        F.concat_ws(
            ":", null_to_empty(F.col("doc_id").cast("string")), null_to_empty("text")
        )
    )


def total(numbers: Column) -> Column:
    """Sum an array of integers."""
    return F.aggregate(numbers, F.lit(0).cast("long"), lambda acc, x: acc + x)


def prefix_sums(numbers: Column) -> Column:
    """Compute prefix sums of an integer array with a Hillis-Steele scan: O(n log n), versus O(n^2) for appending."""

    def add_shifted(sums: Column, stride: Column) -> Column:
        return F.transform(
            sums, lambda value, i: value + F.coalesce(F.get(sums, i - stride), F.lit(0))
        )

    def scan(values: Column) -> Column:
        steps = F.sequence(F.lit(0), F.log2(F.size(values) + 1).cast("int"))
        return F.aggregate(
            F.transform(steps, lambda step: F.pow(2, step).cast("int")),
            values,
            add_shifted,
        )

    return bind(numbers, scan)


def merge_spans(starts: Column, ends: Column) -> Column:
    """Merge overlapping or adjacent half-open spans into a sorted array of ``struct<start, end>``.

    With starts and ends sorted separately, a gap occurs wherever a start exceeds the previous end.
    """

    def merge(bounds: Column) -> Column:
        sorted_starts = bounds["starts"]
        sorted_ends = bounds["ends"]
        new_starts = F.filter(
            sorted_starts,
            lambda x, i: F.coalesce(x > F.get(sorted_ends, i - 1), F.lit(True)),
        )
        new_ends = F.filter(
            sorted_ends,
            lambda x, i: F.coalesce(F.get(sorted_starts, i + 1) > x, F.lit(True)),
        )
        return F.zip_with(
            new_starts,
            new_ends,
            lambda start, end: F.struct(start.alias("start"), end.alias("end")),
        )

    return bind(
        F.struct(
            F.sort_array(starts).alias("starts"), F.sort_array(ends).alias("ends")
        ),
        merge,
    )


def span_length(spans: Column) -> Column:
    """Return the total length of an array of disjoint spans."""
    return total(F.transform(spans, lambda span: span["end"] - span["start"]))


def map_span_gaps(
    spans: Column, length: Column, func: Callable[[Column, Column], Column]
) -> Column:
    """Apply ``func(start, count)`` to each gap before, between and after sorted spans. ``start`` is 1-based."""
    gap_starts = F.array_prepend(spans["end"], 0)
    gap_ends = F.array_append(spans["start"], length)
    return F.zip_with(
        gap_starts, gap_ends, lambda start, end: func(start + 1, end - start)
    )


def empty_spans() -> Column:
    """Return an empty array of spans."""
    return F.array().cast("array<struct<start: int, end: int>>")


def unique_column_name(df: DataFrame, base_name: str) -> str:
    """Return a temporary column name that does not collide with any column in ``df``."""
    existing_names = {column.lower() for column in df.columns}
    name = f"_{base_name}"
    while name in existing_names:
        name += "_"
    return name


def with_struct_fields(df: DataFrame, struct_col: Column) -> DataFrame:
    """Add each field of a struct as a column, replacing any of the same name. The struct is computed once."""
    name = unique_column_name(df, "result")
    nested_df = df.withColumn(name, struct_col)
    return nested_df.withColumns(
        {field: F.col(name)[field] for field in nested_df.schema[name].dataType.names}
    ).drop(name)


def attach(df: DataFrame, join_key: Column, results_df: DataFrame) -> DataFrame:
    """Left join ``results_df``, which has one row per ``key``, on ``join_key``. Unmatched rows get nulls.

    The results are never broadcast: they grow with the corpus and are many times larger than their compressed size.
    No downstream step depends on the join's partitioning, so Spark is free to split skewed partitions.
    """
    key_col = unique_column_name(df, "key")
    result_cols = [column for column in results_df.columns if column != "key"]
    keyed_df = df.withColumn(key_col, join_key).drop(*result_cols)
    return keyed_df.join(
        results_df.withColumnRenamed("key", key_col).hint("merge"), key_col, "left"
    ).drop(key_col)
