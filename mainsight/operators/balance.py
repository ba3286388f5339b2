"""Monthly water balance per pressure zone (supplied, billed and lost volume) and the reports derived from it."""

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from mainsight.functions.dates import parse_month_label
from mainsight.functions.logic import first_match, is_true
from mainsight.functions.numbers import parse_number, parse_integer, percent, safe_ratio
from mainsight.functions.text import is_blank
from mainsight.operators import lists
from mainsight.operators.core.frames import union_all, with_columns_no_pushdown
from mainsight.operators.core.lookup import lookup
from mainsight.session import with_reliable_size_estimate
from mainsight.sources.sheets import (
    CELL_ORDER,
    RECORD_ORDER,
    SHEET_KEY,
    filter_cells_by_feed,
    pivot_cells_to_records,
)

BALANCE_KEY = ("zone_code", "period_month")

# Maps column names to efficiency history sheet headers, including known spelling variants.
HISTORY_HEADERS = {
    "zone_name": "NOM_ETAGE",
    "month_label": ("Mois _année", "Mois_année"),
    "customers": "Nombre de clients",
    "supplied": ("Vol amené", "Vol Amené"),
    "billed": "Vol Facturé",
    "efficiency": "Rendement",
}

# Efficiency is billed volume / supplied volume. Values above the maximum are percentages entered in place of a ratio.
MAX_EFFICIENCY = 2.0
GOOD_EFFICIENCY = 0.8
POOR_EFFICIENCY = 0.6

DAYS_PER_MONTH = 30
COMPLETE_PROVENANCE = "histo+vol_amene"


def parse_history_rows(cells: DataFrame, service_units: DataFrame) -> DataFrame:
    """Parse the efficiency history sheets into typed rows, setting `reject_reason` on invalid ones."""
    parsed = with_columns_no_pushdown(
        pivot_cells_to_records(filter_cells_by_feed(cells, "history"), HISTORY_HEADERS),
        period_month=parse_month_label("month_label"),
        efficiency=parse_number("efficiency"),
    )
    max_efficiency_rule = (
        F.col("efficiency") > MAX_EFFICIENCY,
        f"rendement_aberrant_gt_{MAX_EFFICIENCY}",
    )
    return lists.with_zone_code(parsed, service_units).select(
        *RECORD_ORDER,
        *BALANCE_KEY,
        parse_integer("customers").alias("customers"),
        parse_number("supplied").alias("supplied"),
        parse_number("billed").alias("billed"),
        "efficiency",
        first_match([max_efficiency_rule, *_key_validation_rules()]).alias(
            "reject_reason"
        ),
    )


def parse_supply_rows(cells: DataFrame, service_units: DataFrame) -> DataFrame:
    """Unpivot the zone-by-month supplied volume matrices into one typed, validated row per value.

    Row 0 holds the months, row 1 the captions, and column 0 the zones. Each row's cells are collected into an array
    (bounded by the sheet width) before the shuffle, so a single scan yields both its zone and its values.
    """
    supply_cells = filter_cells_by_feed(cells, "supply")
    row_no = F.col("row_no")
    col_no = F.col("col_no")
    has_text = ~is_blank("cell_text")
    months = with_columns_no_pushdown(
        supply_cells.filter((row_no == 0) & (col_no > 0) & has_text),
        period_month=parse_month_label("cell_text"),
    ).select(*SHEET_KEY, "col_no", "period_month")
    zone_name = F.max(F.when((col_no == 0) & has_text, F.col("cell_text"))).alias(
        "zone_name"
    )
    row_cells = F.collect_list(
        F.when(col_no > 0, F.struct("col_no", "cell_text"))
    ).alias("row_cells")
    records = (
        supply_cells.filter(row_no > 1)
        .groupBy(*RECORD_ORDER)
        .agg(zone_name, row_cells)
        .dropna(subset="zone_name")
    )
    value_cells = lists.with_zone_code(records, service_units).select(
        *RECORD_ORDER, "zone_code", F.inline("row_cells")
    )
    return lookup(
        value_cells,
        with_reliable_size_estimate(months),
        [*SHEET_KEY, "col_no"],
        "inner",
        spread_by="row_no",
    ).select(
        *CELL_ORDER,
        *BALANCE_KEY,
        parse_number("cell_text").alias("supplied"),
        first_match(_key_validation_rules()).alias("reject_reason"),
    )


def checked_rows(cells: DataFrame, service_units: DataFrame) -> DataFrame:
    """Parse and union the history and supply feeds, tagging each row with its source in `feed`."""
    return union_all(
        [
            parse_history_rows(cells, service_units).withColumn(
                "feed", F.lit("history")
            ),
            parse_supply_rows(cells, service_units).withColumn("feed", F.lit("supply")),
        ]
    )


def compute_water_balance(feed_rows: DataFrame, service_units: DataFrame) -> DataFrame:
    """Merge both feeds into one row per zone and month, keeping each feed's last valid row in sheet order.

    Supplied volume from the supply matrix takes precedence over the history feed. Efficiency is taken from the source
    and never recomputed. The loss index is the lost volume per kilometre of pipe per day.
    """
    is_history = F.col("feed") == "history"
    measures = F.struct("customers", "supplied", "billed", "efficiency")
    merged = (
        feed_rows.filter(
            F.col("reject_reason").isNull()
            & (is_history | F.col("supplied").isNotNull())
        )
        .groupBy(*BALANCE_KEY)
        .agg(
            F.max_by(measures, F.when(is_history, F.struct(*RECORD_ORDER))).alias(
                "history"
            ),
            F.max_by("supplied", F.when(~is_history, F.struct(*CELL_ORDER))).alias(
                "metered"
            ),
        )
        .select(*BALANCE_KEY, "history.*", "metered")
        .withColumn("supplied", F.coalesce("metered", "supplied"))
        .join(
            lists.zones(service_units).select("zone_code", "length_km"),
            "zone_code",
            "left",
        )
    )
    lost = F.col("supplied") - F.col("billed")
    has_history = F.col("customers").isNotNull()
    has_supply = F.col("supplied").isNotNull()
    provenance_rules = [
        (has_history & has_supply, COMPLETE_PROVENANCE),
        (has_history, "histo_seul"),
        (has_supply, "vol_amene_seul"),
    ]
    return merged.select(
        *BALANCE_KEY,
        "customers",
        "supplied",
        "billed",
        lost.alias("lost"),
        F.round("efficiency", 4).alias("efficiency"),
        "length_km",
        F.when(lost > 0, safe_ratio(lost, F.col("length_km")) / DAYS_PER_MONTH).alias(
            "loss_index"
        ),
        first_match(provenance_rules, "inconnue").alias("provenance"),
    )


def monthly_efficiency(balance: DataFrame, service_units: DataFrame) -> DataFrame:
    """Return efficiency, losses and ratings per active zone and month. Exactly 80% is rated both good and medium."""
    efficiency = F.col("efficiency")
    return _join_active_zones(balance, service_units, "zone_name").select(
        *BALANCE_KEY,
        "zone_name",
        "supplied",
        "billed",
        "lost",
        "loss_index",
        (100 * efficiency).alias("efficiency_pct"),
        (efficiency >= GOOD_EFFICIENCY).alias("is_good"),
        efficiency.between(POOR_EFFICIENCY, GOOD_EFFICIENCY).alias("is_medium"),
        (efficiency < POOR_EFFICIENCY).alias("is_poor"),
        is_true(F.col("lost") > 0).alias("has_losses"),
    )


def efficiency_trend(balance: DataFrame, service_units: DataFrame) -> DataFrame:
    """Compute each active zone's change in efficiency since its previous non-null month, regardless of gaps."""
    current = F.col("efficiency")
    previous = F.col("previous_efficiency")
    non_null_rows = _join_active_zones(
        balance.filter(current.isNotNull()), service_units
    )
    zone_window = Window.partitionBy("zone_code").orderBy("period_month")
    return non_null_rows.select(
        *BALANCE_KEY,
        current,
        F.lag(current).over(zone_window).alias("previous_efficiency"),
    ).withColumns(
        {
            "change_points": 100 * (current - previous),
            "trend": first_match(
                [(current > previous, "HAUSSE"), (current < previous, "BAISSE")],
                "STABLE",
            ),
        }
    )


def loss_share(balance: DataFrame, service_units: DataFrame) -> DataFrame:
    """Compute each active zone's share of the monthly losses. Roll-up zones are included and flagged."""
    losses = _join_active_zones(
        balance.filter(F.col("lost") > 0), service_units, "is_rollup"
    )
    # Aggregate and join back, since a window partitioned by month would send a whole month to a single task.
    totals = losses.groupBy("period_month").agg(F.sum("lost").alias("month_lost"))
    share = percent(F.col("lost"), F.col("month_lost"))
    return lookup(
        losses, totals, "period_month", "inner", spread_by="zone_code"
    ).select(*BALANCE_KEY, "lost", "loss_index", share.alias("share_pct"), "is_rollup")


def latest_complete_balance(balance: DataFrame, service_units: DataFrame) -> DataFrame:
    """Return each zone's balance for the latest month in which at least one zone has data from both feeds."""
    latest_month = (
        balance.filter(F.col("provenance") == COMPLETE_PROVENANCE)
        .select(F.max("period_month"))
        .scalar()
    )
    zone_names = lists.zones(service_units).select("zone_code", "zone_name")
    return (
        balance.filter(F.col("period_month") == latest_month)
        .join(zone_names, "zone_code", "left")
        .withColumn("efficiency_pct", 100 * F.col("efficiency"))
        .select(
            *BALANCE_KEY,
            "zone_name",
            "customers",
            "supplied",
            "billed",
            "lost",
            "efficiency_pct",
            "loss_index",
            "provenance",
        )
    )


def efficiency_summary(balance: DataFrame, since: date, months: int = 12) -> DataFrame:
    """Aggregate the balance by provenance, by zone, and by month for the latest `months` months on or after `since`."""
    month = F.col("period_month")
    measures = [
        F.count("*").alias("row_count"),
        F.min(month).alias("first_month"),
        F.max(month).alias("last_month"),
        F.count("supplied").alias("with_supplied"),
        F.count("billed").alias("with_billed"),
        F.sum("supplied").alias("supplied"),
        F.sum("billed").alias("billed"),
        F.avg("efficiency").alias("mean_efficiency"),
    ]

    def aggregate_by(df: DataFrame, grain: str, group_column: str) -> DataFrame:
        return df.groupBy(
            F.lit(grain).alias("grain"), F.col(group_column).alias("member")
        ).agg(*measures)

    recent = balance.filter(month >= since).withColumn(
        "year_month", F.date_format(month, "yyyy-MM")
    )
    return union_all(
        [
            aggregate_by(balance, "provenance", "provenance"),
            aggregate_by(balance, "zone", "zone_code"),
            aggregate_by(recent, "month", "year_month")
            .orderBy(F.desc("member"))
            .limit(months),
        ]
    )


def billed_volume_reconciliation(
    balance: DataFrame, zone_totals: DataFrame, service_units: DataFrame
) -> DataFrame:
    """Compare billed volume in the water balance sheets with the billing export totals, per zone and month."""
    sheets = _join_active_zones(balance, service_units).select(
        *BALANCE_KEY,
        F.col("billed").alias("sheet_billed"),
        "supplied",
        F.lit(True).alias("in_sheets"),
    )
    exports = zone_totals.select(
        "zone_code",
        F.col("billing_month").alias("period_month"),
        F.col("billed_volume").alias("export_billed"),
        F.lit(True).alias("in_exports"),
    )
    presence_rules = [
        (F.col("in_sheets").isNull(), "export_only"),
        (F.col("in_exports").isNull(), "sheet_only"),
    ]
    return exports.join(sheets, list(BALANCE_KEY), "full").select(
        *BALANCE_KEY,
        first_match(presence_rules, "both").alias("presence"),
        "export_billed",
        "sheet_billed",
        "supplied",
        safe_ratio(F.col("export_billed"), F.col("sheet_billed")).alias("billed_ratio"),
        safe_ratio(F.col("export_billed"), F.col("supplied")).alias(
            "export_efficiency"
        ),
    )


def zone_group_balance(
    balance: DataFrame, zone_groups: DataFrame, service_units: DataFrame
) -> DataFrame:
    """Compute the monthly balance per group of linked zones. Group totals are unaffected by errors in area weights.

    Only zones with both supplied and billed volume are included; `is_complete` indicates whether they cover the whole
    group. Roll-up zones are excluded to avoid double counting; `rollup_zones` is the number of them in the group.
    """
    members = zone_groups.join(
        lists.zones(service_units).select("zone_code", "is_rollup"), "zone_code"
    )
    rollup_counts = members.groupBy("group_code").agg(
        F.count_if("is_rollup").alias("rollup_zones")
    )
    totals = (
        balance.filter(F.col("lost").isNotNull())
        .join(members.filter(~F.col("is_rollup")), "zone_code")
        .groupBy("group_code", "period_month", "group_zones")
        .agg(
            F.count("*").alias("zones"),
            *(F.sum(name).alias(name) for name in ("supplied", "billed", "lost")),
        )
    )
    return (
        totals.join(rollup_counts, "group_code")
        .withColumn("efficiency", safe_ratio(F.col("billed"), F.col("supplied")))
        .withColumn(
            "is_complete",
            F.col("zones") + F.col("rollup_zones") == F.col("group_zones"),
        )
        .drop("group_zones")
    )


def _key_validation_rules() -> list[tuple[Column, str]]:
    return [
        (F.col("period_month").isNull(), "mois_invalide"),
        (F.col("zone_code").isNull(), "etage_inconnu"),
    ]


def _join_active_zones(
    balance: DataFrame, service_units: DataFrame, *zone_columns: str
) -> DataFrame:
    return balance.join(
        lists.get_active_zones(service_units).select("zone_code", *zone_columns),
        "zone_code",
    )
