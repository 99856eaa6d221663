"""Write valid rows and quarantine invalid ones in a single pass over the input."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# The ``reason`` for header lines, which are kept to record a file's layout and are neither accepted nor quarantined.
HEADER = "header"


class RejectedInputError(ValueError):
    """Raised when a strict load encounters input that would otherwise be quarantined."""


@dataclass(frozen=True)
class QuarantineResult:
    """The accepted and quarantined rows written by a load. Quarantined rows include a ``reason`` column."""

    accepted: DataFrame
    quarantined: DataFrame

    def require_clean(self) -> None:
        """Raise ``RejectedInputError`` with a sample row if any rows were quarantined."""
        sample_row = self.quarantined.first()
        if sample_row is not None:
            raise RejectedInputError(
                f"{self.quarantined.count()} rejected, such as {sample_row.asDict()}"
            )


def with_outcome(df: DataFrame, audit_cols: Sequence[str]) -> DataFrame:
    """Add the ``outcome`` partition column, and set ``audit_cols`` to null for rows without a ``reason``."""
    has_reason = F.col("reason").isNotNull()
    audit_exprs = {name: F.when(has_reason, F.col(name)) for name in audit_cols}
    outcome = (
        F.when(~has_reason, "accepted")
        .when(F.col("reason") == HEADER, HEADER)
        .otherwise("quarantined")
    )
    return df.withColumns(audit_exprs | {"outcome": outcome})


def split_outcomes(df: DataFrame, audit_cols: Sequence[str]) -> QuarantineResult:
    """Split the stored output of ``with_outcome`` into accepted and quarantined rows."""
    accepted, quarantined = (
        df.filter(F.col("outcome") == outcome)
        for outcome in ("accepted", "quarantined")
    )
    return QuarantineResult(
        accepted.drop("outcome", "reason", *audit_cols), quarantined.drop("outcome")
    )


def write_with_quarantine(
    df: DataFrame, path: str, audit_cols: Sequence[str] = ("file_name", "raw_line")
) -> QuarantineResult:
    """Write rows to ``outcome=accepted`` and ``outcome=quarantined`` under a new path, by their ``reason``."""
    output_df = with_outcome(df, audit_cols)
    output_df.write.partitionBy("outcome").parquet(path)
    return split_outcomes(
        df.sparkSession.read.schema(output_df.schema).parquet(path), audit_cols
    )
