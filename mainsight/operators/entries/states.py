"""Workflow states and user roles for entry lines and batches.

An agent drafts and submits a line, a provincial administrator approves it (stage `dp`), and the region gives final
approval (stage `regional`). Either reviewer may reject it, and the region may send an approved line back for changes.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mainsight.functions.logic import first_match, is_true

DRAFT = "brouillon"
SUBMITTED = "soumis"
DP_APPROVED = "valide_dp"
DP_REJECTED = "rejete_dp"
APPROVED = "valide_regional"
REGION_REJECTED = "rejete_regional"
ADMIN_EDITING = "modif_admin_dp"
AGENT_EDITING = "modif_agent_dp"

REPORTED_STATES = (
    DRAFT,
    SUBMITTED,
    DP_APPROVED,
    DP_REJECTED,
    APPROVED,
    REGION_REJECTED,
)
LINE_STATES = (*REPORTED_STATES, ADMIN_EDITING, AGENT_EDITING)
PENDING_STATES = (SUBMITTED, DP_APPROVED)
REJECTED_STATES = (DP_REJECTED, REGION_REJECTED)
REGIONAL_STATES = (DP_APPROVED, APPROVED, REGION_REJECTED)

# States for batches with mixed line states.
IN_DP_REVIEW = "en_cours_validation_dp"
IN_REGIONAL_REVIEW = "en_cours_validation_regional"
PARTLY_DP_REJECTED = "partiellement_rejete_dp"
PARTLY_REGION_REJECTED = "partiellement_rejete_regional"
IN_PROGRESS = "en_cours_traitement"

DP_STAGE, REGIONAL_STAGE = "dp", "regional"
APPROVAL, REJECTION = "valide", "rejete"

AGENT = "agent_dp"
DP_ADMIN = "admin_dp"
REGIONAL_ADMIN = "admin_regional"
SUPER_ADMIN = "super_admin"


def is_administrator(role_column: str) -> Column:
    """Return whether `role_column` holds a role whose submissions are auto-approved at the provincial stage."""
    return is_true(F.col(role_column).isin(DP_ADMIN, SUPER_ADMIN))


def is_in_states(*states: str) -> Column:
    """Return whether a line is in one of the given states."""
    return F.col("line_state").isin(*states)


def is_visible_to(role: str) -> Column:
    """Return whether a line is counted on the dashboard for `role`.

    Administrators do not see drafts, and the region sees only lines that reached the regional stage.
    """
    if role == AGENT:
        return F.lit(True)
    if role in (DP_ADMIN, SUPER_ADMIN):
        return ~F.col("line_state").eqNullSafe(DRAFT)
    if role == REGIONAL_ADMIN:
        return is_in_states(*REGIONAL_STATES)
    raise ValueError(f"Unknown role: {role}")


def with_batch_state(batches: DataFrame, lines: DataFrame) -> DataFrame:
    """Add `line_count`, a count per line state, `batch_state`, and the simpler `audit_state` used by audits."""
    line_counts = lines.groupBy("batch_id").agg(
        F.count("*").alias("line_count"),
        *(F.count_if(is_in_states(state)).alias(state) for state in LINE_STATES),
    )

    def has_line_in(state: str) -> Column:
        return F.col(state) > 0

    is_empty = F.col("line_count") == 0
    uniform_rules = [
        (F.col(state) == F.col("line_count"), state)
        for state in (DRAFT, SUBMITTED, DP_APPROVED, APPROVED)
    ]
    rejection_rules = [
        (has_line_in(DP_REJECTED), PARTLY_DP_REJECTED),
        (has_line_in(REGION_REJECTED), PARTLY_REGION_REJECTED),
    ]
    batch_state_rules = [
        (is_empty, DRAFT),
        *uniform_rules,
        (has_line_in(AGENT_EDITING), "en_modification_agent"),
        (has_line_in(ADMIN_EDITING), "en_modification_admin_dp"),
        (has_line_in(SUBMITTED), IN_DP_REVIEW),
        *rejection_rules,
        (has_line_in(DP_APPROVED) & has_line_in(APPROVED), IN_REGIONAL_REVIEW),
        (has_line_in(DP_APPROVED), DP_APPROVED),
    ]
    batches_with_counts = batches.join(line_counts, "batch_id", "left").fillna(
        0, ["line_count", *LINE_STATES]
    )
    return batches_with_counts.withColumns(
        {
            "batch_state": first_match(batch_state_rules, IN_PROGRESS),
            "audit_state": first_match(
                [(is_empty, "vide"), *uniform_rules, *rejection_rules], IN_PROGRESS
            ),
        }
    )
