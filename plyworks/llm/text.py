"""Word and line splitting helpers shared by the corpus operators."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from plyworks.functions.arrays import indices, let

WORD = r"[^\x20\x09-\x0D]+"


def words(text: Column) -> Column:
    """Split text into words on ASCII whitespace. Null text yields an empty array."""
    return F.regexp_extract_all(F.coalesce(text, F.lit("")), F.lit(WORD), 0)


def lines(text: Column) -> Column:
    """Split text on line feeds."""
    return F.split(text, "\n")


def remove_lines(text: Column, line_numbers: Column) -> Column:
    """Remove the lines at the 0-based `line_numbers`. A null array leaves the text unchanged."""

    def join_remaining(all_lines: Column) -> Column:
        remaining_indices = F.array_except(
            indices(F.lit(0), F.size(all_lines)), line_numbers
        )
        return F.concat_ws("\n", F.transform(remaining_indices, lambda i: all_lines[i]))

    return F.when(line_numbers.isNull(), text).otherwise(
        let(lines(text), join_remaining)
    )
