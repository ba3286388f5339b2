"""The entry application's data, flattened into five tables.

The application exports histories as arrays nested in lines and batches. Each element is exploded into its own row, so
a job can append to a history of any length without collecting it into a single row.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mainsight.functions.logic import is_true
from mainsight.functions.text import trim_to_null
from mainsight.operators.core.frames import union_all, explode_structs

TRANSFER, REQUEST = "transfer", "request"
OPEN_REQUEST = "en_attente"
HANDLED_REQUEST = "traite"
# The complaint type with a free-text value, and the field name under which changes to that text are logged.
FREE_TEXT_TYPE = "AUTRES"
TEXT_FIELD = "commentaire_autre"

# Immutable columns that identify a line, denormalised into its decisions and corrections to save reports a join.
LINE_CONTEXT_COLUMNS = ("line_id", "batch_id", "type_code")
DECISION_CONTEXT_COLUMNS = (
    *LINE_CONTEXT_COLUMNS,
    "decision_position",
    "stage",
    "reason",
)


@dataclass(frozen=True)
class EntryTables:
    """Container for batches, their lines and hand-offs, line decisions, and the corrections attached to decisions.

    A hand-off is either a transfer of a batch back to its agent or a change request addressed to a user.
    """

    batches: DataFrame
    lines: DataFrame
    decisions: DataFrame
    corrections: DataFrame
    handoffs: DataFrame

    @classmethod
    def from_export(
        cls, entry_batches: DataFrame, entry_lines: DataFrame
    ) -> "EntryTables":
        """Flatten the application's nested tables. Array positions are 1-based."""
        decisions = explode_structs(
            entry_lines, "decisions", "decision_position", *LINE_CONTEXT_COLUMNS
        )
        transfers = explode_structs(
            entry_batches, "transfers", "list_position", "batch_id"
        ).select(
            "batch_id",
            F.lit(TRANSFER).alias("handoff_type"),
            "list_position",
            F.col("sent_by").alias("opened_by"),
            "note",
            F.col("sent_at").alias("opened_at"),
            is_true(~F.col("is_done")).alias("is_open"),
        )
        requests = explode_structs(
            entry_batches, "change_requests", "list_position", "batch_id"
        ).select(
            "batch_id",
            F.lit(REQUEST).alias("handoff_type"),
            "list_position",
            F.col("requested_by").alias("opened_by"),
            "recipient",
            "note",
            F.col("requested_at").alias("opened_at"),
            F.col("request_state").eqNullSafe(OPEN_REQUEST).alias("is_open"),
            F.lit(None).cast("timestamp_ntz").alias("closed_at"),
            "request_state",
        )
        return cls(
            batches=entry_batches.drop("transfers", "change_requests"),
            lines=entry_lines.drop("decisions").withColumn(
                "complaint_count", F.col("complaint_count").cast("bigint")
            ),
            decisions=decisions.drop("corrections"),
            corrections=explode_structs(
                decisions,
                "corrections",
                "correction_position",
                *DECISION_CONTEXT_COLUMNS
            ),
            handoffs=union_all([requests, transfers]),
        )


def normalise_free_text(text_column: str) -> Column:
    """Return the trimmed text, or null if it is blank or the row's `type_code` is not the free-text type."""
    return F.when(F.col("type_code") == FREE_TEXT_TYPE, trim_to_null(text_column))
