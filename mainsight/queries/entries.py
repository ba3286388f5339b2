"""Queries for the approval workflow of manually entered figures: commands, work queues, dashboards and history."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from mainsight.operators.entries import batches, follow_up, history, progress, states
from mainsight.operators.entries.progress import EVERYTHING, DashboardFilter
from mainsight.plans.entry_commands import apply_commands, replay_queue, state_changes
from mainsight.plans.views import WORKFLOW_VIEWS, ViewTables, create_temp_views
from mainsight.queries.defaults import AS_OF, AUDIT_YEAR
from mainsight.queries.derived import DerivedTables
from mainsight.sources.inputs import Inputs
from mainsight.storage.warehouse import Warehouse


def workflow_replay(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Replay the full command queue in arrival order; return the stored state of every remaining line."""
    inputs = Inputs(spark, data_dir)
    return follow_up.line_overview(
        replay_queue(Warehouse(spark, warehouse_dir), inputs), inputs.entry_lines
    )


def workflow_views_publish(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    as_of: datetime = AS_OF,
) -> DataFrame:
    """Replay the queue and create the workflow views over the stored state; return a per-batch overview from them."""
    inputs = Inputs(spark, data_dir)
    warehouse = Warehouse(spark, warehouse_dir)
    entries = replay_queue(warehouse, inputs)
    views = create_temp_views(
        ViewTables(warehouse, as_of.date(), lists=inputs), WORKFLOW_VIEWS
    )
    return follow_up.batch_overview(entries, inputs.entry_batches, views)


def line_state_timeline(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Replay the queue; return each line's state transitions, with the user and the time spent in the prior state."""
    warehouse = Warehouse(spark, warehouse_dir)
    replay_queue(warehouse, Inputs(spark, data_dir))
    return follow_up.state_timeline(state_changes(warehouse))


def entries_merge(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Apply the queued entry forms; return the final state of all existing and inserted lines."""
    return apply_commands(
        Warehouse(spark, warehouse_dir), Inputs(spark, data_dir), "forms"
    )


def decisions_apply(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Apply the queued approvals and rejections that the workflow allows; return every line's final state."""
    return apply_commands(
        Warehouse(spark, warehouse_dir), Inputs(spark, data_dir), "decisions"
    )


def transitions_apply(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Apply the queued submissions, resubmissions and change requests; return every line's final state."""
    return apply_commands(
        Warehouse(spark, warehouse_dir), Inputs(spark, data_dir), "transitions"
    )


def corrections_apply(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Apply the queued value corrections and log those that change a value; return each applied correction."""
    return apply_commands(
        Warehouse(spark, warehouse_dir), Inputs(spark, data_dir), "corrections"
    )


def handoffs_apply(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Open and close transfers and change requests; return all of them, with each batch's current ones flagged."""
    return apply_commands(
        Warehouse(spark, warehouse_dir), Inputs(spark, data_dir), "handoffs"
    )


def drafts_purge(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Apply the queued delete requests to batches that are still drafts; return the remaining batches."""
    return apply_commands(
        Warehouse(spark, warehouse_dir), Inputs(spark, data_dir), "purge"
    )


def batch_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each batch's state, rolled up from its lines, and the simplified state used for audits."""
    return batches.batch_status(DerivedTables(spark, data_dir).entries)


def batch_listing(
    spark: SparkSession,
    data_dir: str,
    province_code: str | None = None,
    batch_state: str | None = None,
    drafts_by: str | None = None,
) -> DataFrame:
    """Return paginated batch lists per province and data type, newest first."""
    data = DerivedTables(spark, data_dir)
    filters = {
        "province_code": province_code,
        "batch_state": batch_state,
        "drafts_by": drafts_by,
    }
    return batches.batch_listing(
        data.entries, data.service_units, data.code_lists, **filters
    )


def work_queues(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the batches awaiting action from each agent or administrator, with the reason."""
    data = DerivedTables(spark, data_dir)
    return batches.work_queues(data.entries, data.service_units, data.code_lists)


def regional_backlog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the batches and lines awaiting a regional decision, per province."""
    return batches.regional_backlog(work_queues(spark, data_dir))


def status_kpis(
    spark: SparkSession, data_dir: str, only: DashboardFilter = EVERYTHING
) -> DataFrame:
    """Return the shares of approved, pending and rejected lines for each role's dashboard."""
    data = DerivedTables(spark, data_dir)
    return progress.status_kpis(data.entries, data.service_units, data.code_lists, only)


def province_status(
    spark: SparkSession, data_dir: str, only: DashboardFilter = EVERYTHING
) -> DataFrame:
    """Count each province's lines by state, and its lines with final approval by data type."""
    data = DerivedTables(spark, data_dir)
    return progress.province_status(
        data.entries, data.service_units, data.code_lists, only
    )


def activity_timeline(
    spark: SparkSession,
    data_dir: str,
    only: DashboardFilter = EVERYTHING,
    chosen_state: str = states.SUBMITTED,
) -> DataFrame:
    """Count entry lines per province and reporting month."""
    data = DerivedTables(spark, data_dir)
    return progress.activity_timeline(
        data.entries, data.service_units, data.code_lists, only, chosen_state
    )


def province_activity(
    spark: SparkSession,
    data_dir: str,
    as_of: datetime = AS_OF,
    only: DashboardFilter = EVERYTHING,
) -> DataFrame:
    """Report which provinces have stopped entering figures or have never entered some types."""
    data = DerivedTables(spark, data_dir)
    return progress.province_activity(
        data.entries, data.service_units, data.code_lists, as_of.date(), only
    )


def regional_completeness(
    spark: SparkSession, data_dir: str, province_code: str | None = None
) -> DataFrame:
    """Count the indicator and complaint types each province has ever submitted, and list the missing ones."""
    data = DerivedTables(spark, data_dir)
    return progress.regional_completeness(
        data.entries, data.service_units, data.code_lists, province_code
    )


def approval_lead_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the days from submission to each stage's decision, per province and reporting month."""
    data = DerivedTables(spark, data_dir)
    return follow_up.approval_lead_times(
        data.entries, data.service_units, data.code_lists
    )


def missing_entries(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the missing figures per centre and month, with the administrator to contact."""
    data = DerivedTables(spark, data_dir)
    return follow_up.missing_entries(data.entries, data.service_units, data.code_lists)


def filter_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the dashboard filter options: years, provinces, centres, types and users."""
    data = Inputs(spark, data_dir)
    return progress.filter_values(
        data.entry_batches, data.app_actions, data.service_units, data.code_lists
    )


def entry_lines_flat(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one denormalised row per entered figure with its location, author, latest decisions and corrections."""
    data = DerivedTables(spark, data_dir)
    return history.entry_lines_flat(data.entries, data.service_units, data.code_lists)


def free_text_complaints(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Return the complaints with a free-text value, as they appear in the export.

    Also replays the command queue into the warehouse, including forms and corrections that affect these values.
    The view of the same name shows the values after the replay.
    """
    data = DerivedTables(spark, data_dir)
    replay_queue(Warehouse(spark, warehouse_dir), data)
    return history.free_text_complaints(
        data.entries, data.service_units, data.code_lists
    )


def correction_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every logged change to an entered figure, with its author and the decision that prompted it."""
    data = DerivedTables(spark, data_dir)
    return history.correction_history(data.entries, data.code_lists)


def correction_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group each batch's corrections by user, time and reason."""
    data = DerivedTables(spark, data_dir)
    return history.correction_sessions(data.entries, data.code_lists)


def corrected_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the corrected lines with their correction count and latest correction time."""
    return history.corrected_lines(DerivedTables(spark, data_dir).entries)


def rejection_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each batch's rejections in chronological order, with the reason and reviewer."""
    data = DerivedTables(spark, data_dir)
    return history.rejection_history(data.entries, data.code_lists)


def batch_comments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return batch comments from the audit log, flagging the latest for each batch."""
    data = Inputs(spark, data_dir)
    return history.batch_comments(data.app_actions, data.code_lists)


def audit_search(
    spark: SparkSession,
    data_dir: str,
    year: int | None = AUDIT_YEAR,
    month: int | None = None,
    user_code: str | None = None,
    province_code: str | None = None,
) -> DataFrame:
    """Return the 500 most recent audit events that match the filters, with user, role and province."""
    data = Inputs(spark, data_dir)
    filters = {
        "year": year,
        "month": month,
        "user_code": user_code,
        "province_code": province_code,
    }
    return history.audit_search(data.app_actions, data.code_lists, **filters)
