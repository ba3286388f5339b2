"""User-facing views of entry batches: status, paginated listings and work queues."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mainsight.functions.logic import is_true
from mainsight.operators import lists
from mainsight.operators.core.frames import union_all
from mainsight.operators.core.selection import apply_optional_filters
from mainsight.operators.core.sequences import with_group_row_number
from mainsight.operators.entries import states
from mainsight.operators.entries.tables import REQUEST, TRANSFER, EntryTables
from mainsight.session import materialize

PAGE_SIZE = 10
REGIONAL_QUEUE = "regional_review"


def batch_status(entries: EntryTables) -> DataFrame:
    """Return each batch's workflow state, its simpler audit state and its line counts per state."""
    return states.with_batch_state(entries.batches, entries.lines).select(
        "batch_id",
        "batch_state",
        "audit_state",
        (F.col("batch_state") != F.col("audit_state")).alias("disagrees"),
        "line_count",
        *states.REPORTED_STATES,
    )


def join_batch_centres(entries: EntryTables, service_units: DataFrame) -> DataFrame:
    """Add the centre name and province to each batch, dropping batches with an unknown centre."""
    centres = lists.get_centres(service_units).select(
        "centre_id", "centre_name", "province_code"
    )
    return entries.batches.join(centres, "centre_id")


def batch_listing(
    entries: EntryTables,
    service_units: DataFrame,
    code_lists: DataFrame,
    *,
    province_code: str | None = None,
    batch_state: str | None = None,
    drafts_by: str | None = None,
    page_size: int = PAGE_SIZE,
) -> DataFrame:
    """Paginate batches per province and data type, newest first, and return all pages.

    If `drafts_by` is set, other users' drafts are excluded; submitted batches are visible to everyone.
    """
    batches = apply_optional_filters(
        _enrich_batches(entries, service_units, code_lists),
        (F.col("province_code"), province_code),
        (F.col("batch_state"), batch_state),
    )
    if drafts_by is not None:
        batches = batches.filter(
            (F.col("batch_state") != states.DRAFT) | (F.col("created_by") == drafts_by)
        )

    group_columns = ["province_code", "data_type"]
    display_columns = [
        "centre_name",
        "period_month",
        "author_name",
        "batch_state",
        "line_count",
    ]
    numbered = with_group_row_number(
        batches.select("batch_id", "created_at", *group_columns, *display_columns),
        "list_position",
        group=group_columns,
        order=[F.desc("created_at"), F.desc("batch_id")],
    )
    page_no = F.ceil(F.col("list_position") / page_size).alias("page_no")
    return numbered.select(
        "batch_id", *group_columns, "list_position", page_no, *display_columns
    )


def work_queues(
    entries: EntryTables, service_units: DataFrame, code_lists: DataFrame
) -> DataFrame:
    """Return one row per queue, pending batch and assignee."""
    open_handoffs = entries.handoffs.filter("is_open")
    transferred = open_handoffs.filter(F.col("handoff_type") == TRANSFER).select(
        "batch_id", F.lit(True).alias("is_transferred")
    )
    display_columns = ["batch_id", "province_code", "batch_state", "line_count"]
    state = F.col("batch_state")
    is_agent_authored = F.col("author_role") == states.AGENT
    is_transferred = is_true("is_transferred")
    batches = materialize(
        _enrich_batches(entries, service_units, code_lists)
        .join(transferred.distinct(), "batch_id", "left")
        .select(*display_columns, "created_by", "author_role", "is_transferred")
    )

    open_requests = open_handoffs.filter(
        (F.col("handoff_type") == REQUEST) & F.col("recipient").isNotNull()
    )
    batch_recipients = batches.join(
        open_requests.select("batch_id", "recipient").distinct(), "batch_id"
    )
    administrators = lists.users(code_lists).filter(
        F.col("is_active") & (F.col("user_role") == states.DP_ADMIN)
    )
    batch_admins = batches.join(
        administrators.select("province_code", "user_code"), "province_code"
    )
    administrator = F.col("user_code")
    author = F.col("created_by")

    def build_queue(name: str, pending: DataFrame, assignee: Column) -> DataFrame:
        return pending.select(
            F.lit(name).alias("queue"),
            "batch_id",
            assignee.alias("assignee"),
            *display_columns[1:],
        )

    awaits_province = state.isin(states.SUBMITTED, states.IN_DP_REVIEW) & (
        administrator != author
    )
    awaits_transfer = (state == states.PARTLY_REGION_REJECTED) & ~is_transferred
    awaits_region = state.isin(states.DP_APPROVED, states.IN_REGIONAL_REVIEW)
    return union_all(
        [
            build_queue(
                "agent_rejected",
                batches.filter(
                    is_agent_authored & (state == states.PARTLY_DP_REJECTED)
                ),
                author,
            ),
            build_queue(
                "agent_transferred",
                batches.filter(is_agent_authored & is_transferred),
                author,
            ),
            build_queue("change_request", batch_recipients, F.col("recipient")),
            build_queue(
                "dp_review", batch_admins.filter(awaits_province), administrator
            ),
            build_queue(
                "dp_untransferred", batch_admins.filter(awaits_transfer), administrator
            ),
            build_queue(
                REGIONAL_QUEUE,
                batches.filter(awaits_region),
                F.lit(states.REGIONAL_ADMIN),
            ),
        ]
    )


def regional_backlog(queues: DataFrame) -> DataFrame:
    """Count the batches and lines awaiting regional review, per province."""
    pending = queues.filter(F.col("queue") == REGIONAL_QUEUE)
    return pending.groupBy("province_code").agg(
        F.count("*").alias("batches"), F.sum("line_count").alias("line_count")
    )


def _enrich_batches(
    entries: EntryTables, service_units: DataFrame, code_lists: DataFrame
) -> DataFrame:
    batches = lists.with_user_details(
        join_batch_centres(entries, service_units), code_lists, "created_by", "author"
    )
    return states.with_batch_state(batches, entries.lines)
