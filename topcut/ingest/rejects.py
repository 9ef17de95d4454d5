"""Quarantine handling: a shared schema for rejected records and their rejection reasons."""

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit, struct, to_json

from topcut.tables import Table

# `subject` is the type of record rejected, `offender` is the URL, label or value that caused the
# rejection, and `record` is the full row as JSON.
REJECTS = Table(
    "rejects",
    {
        "subject": "string",
        "reason": "string",
        "event_id": "bigint",
        "offender": "string",
        "record": "string",
    },
)
PAGE_REJECTS = REJECTS.variant("rejected_pages")
TOURNAMENT_REJECTS = REJECTS.variant("rejected_tournaments")
STANDINGS_REJECTS = REJECTS.variant("rejected_standings")

MAX_ERROR_EXAMPLES = 5


class RejectedInputError(ValueError):
    """Raised when a strict load encounters input that would otherwise be quarantined."""


class ValidationResult(NamedTuple):
    """The valid rows from a step, and its rejected rows in the `REJECTS` schema."""

    rows: DataFrame
    rejects: DataFrame


def split_valid_and_rejected(
    df: DataFrame, subject: str, invalid_value: Column
) -> ValidationResult:
    """Split rows into valid (null `reason`) and rejected (non-null `reason`)."""
    record_json = to_json(struct(*(name for name in df.columns if name != "reason")))
    rejects = df.filter(col("reason").isNotNull()).select(
        lit(subject).alias("subject"),
        "reason",
        "event_id" if "event_id" in df.columns else lit(None).alias("event_id"),
        invalid_value.alias("offender"),
        record_json.alias("record"),
    )
    return ValidationResult(
        df.filter(col("reason").isNull()).drop("reason"), REJECTS.conform(rejects)
    )


def fail_on_rejects(*reject_dfs: DataFrame) -> None:
    """Raise `RejectedInputError` with a few examples if any rows were rejected."""
    for df in reject_dfs:
        if examples := df.drop("record").take(MAX_ERROR_EXAMPLES):
            raise RejectedInputError(
                "; ".join(
                    f"{row.subject} rejected for {row.reason}: {row.offender!r}"
                    + (f" (event {row.event_id})" if row.event_id is not None else "")
                    for row in examples
                )
            )
