"""Column expressions shared by the corpus operators."""

import uuid
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def sanitize_text(column_name: str = "text") -> Column:
    """Return the text column with nulls replaced by empty strings and invalid UTF-8 by U+FFFD."""
    return F.make_valid_utf8(F.coalesce(F.col(column_name), F.lit("")))


def word_count(text: Column) -> Column:
    """Count the words delimited by ASCII whitespace."""
    return F.regexp_count(text, F.lit(WORD_PATTERN)).cast("long")


def content_digest(content: Column) -> Column:
    """Return the 32-byte SHA-256 digest of a text or payload, for use as a join or grouping key."""
    return F.unhex(F.sha2(content, 256))


def with_struct_fields(df: DataFrame, struct_col: Column) -> DataFrame:
    """Add each struct field as a top-level column, preserving all other columns regardless of their names."""
    temp_name = f"fields_{uuid.uuid4().hex}"
    df = df.withColumn(temp_name, struct_col)
    return df.withColumns(
        {name: F.col(temp_name)[name] for name in df.schema[temp_name].dataType.names}
    ).drop(temp_name)


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once; inside an array lambda it would be evaluated per element."""
    return F.transform(F.array(value), lambda x: body(x))[0]


def running(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Compute the inclusive prefix scan (running totals) of an array using an associative ``combine``.

    The stride doubles on each pass, which takes O(n log n) steps; appending to an array would take O(n^2).
    """

    def scan_step(acc: Column, exponent: Column) -> Column:
        stride = F.call_function("shiftleft", F.lit(1), exponent)
        return F.transform(
            acc,
            lambda x, i: F.when(
                i >= stride, combine(F.get(acc, i - stride), x)
            ).otherwise(x),
        )

    def get_stride_exponents(array: Column) -> Column:
        return F.sequence(
            F.lit(0), F.log2(F.greatest(F.size(array), F.lit(1))).cast("int")
        )

    return let(
        values, lambda array: F.aggregate(get_stride_exponents(array), array, scan_step)
    )
