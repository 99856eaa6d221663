"""Customer ids: nine digits and a modulo-11 check character, as in ISBN-10."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from duebook.functions.arithmetic import sum_columns

ID_LENGTH = 10
ID_ALPHABET = "0123456789X"
ID_PATTERN = r"\A[0-9]{9}[0-9X]\z"


def is_well_formed(customer_id: Column) -> Column:
    """Check that the id is nine ASCII digits followed by a digit or an uppercase X."""
    return customer_id.rlike(ID_PATTERN)


def is_valid(customer_id: Column) -> Column:
    """Check that the id is well formed and its position-weighted checksum is divisible by 11."""
    weighted_digits = (
        (F.position(F.substring(customer_id, position, 1), F.lit(ID_ALPHABET)) - 1)
        * position
        for position in range(1, ID_LENGTH + 1)
    )
    return is_well_formed(customer_id) & (sum_columns(weighted_digits) % 11 == 0)


def single_edits(text: Column) -> Column:
    """Generate all id-length strings one insertion, substitution or deletion away from ``text`` (at most 110)."""

    def generate_edits(delete_count: int, insertions: list[str]) -> Column:
        def edit_at(position: Column) -> Column:
            prefix = F.left(text, position - 1)
            suffix = F.substr(text, position + delete_count)
            return F.transform(
                F.lit(insertions), lambda char: F.concat(prefix, char, suffix)
            )

        return F.flatten(
            F.transform(
                F.sequence(F.lit(1), F.length(text) + 1 - delete_count), edit_at
            )
        )

    length_diff = F.length(text) - ID_LENGTH
    return F.array_distinct(
        F.when(length_diff == -1, generate_edits(0, list(ID_ALPHABET)))
        .when(length_diff == 0, generate_edits(1, list(ID_ALPHABET)))
        .when(length_diff == 1, generate_edits(1, [""]))
    )
