"""Billing exports: typed rows, the customer, consumption and anomaly tables, and the reports per pressure zone.

A billing area may span several pressure zones. Its readings are stored unweighted for each zone, along with the
zone's weight, and the reports apply the weights.
"""

from datetime import date
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from mainsight.functions.dates import month_start, parse_billing_date
from mainsight.functions.keys import area_code
from mainsight.functions.logic import first_match, is_true, map_values
from mainsight.functions.numbers import parse_number, parse_integer, safe_ratio
from mainsight.functions.text import trim_whitespace, placeholders_to_null
from mainsight.operators import lists
from mainsight.operators.core.frames import (
    create_single_row_df,
    union_all,
    with_columns_no_pushdown,
)
from mainsight.operators.core.intervals import END, START
from mainsight.operators.core.lookup import flag_known_keys, lookup
from mainsight.operators.core.selection import keep_first, keep_last
from mainsight.session import has_file_per_core, materialize, repartition_if_small
from mainsight.sources.schemas import BILLING_TEXT_COLUMNS

LARGE_CONSUMER_CATEGORY = "G"
NORMAL_READING, METER_CHANGED = "N", "M"
UNKNOWN_AREA = "loc_sec_inconnu"
DAYS_PER_YEAR = 365.25

# For each contract, the export row that sorts last by these columns becomes the customer record.
CUSTOMER_PRECEDENCE = ("recency", "row_id")


class Anomaly(NamedTuple):
    """A type of abnormal reading. A blocking anomaly means the actual consumption is unknown."""

    anomaly_type: int
    severity: int
    is_blocking: bool
    anomaly_label: str
    category: str = "Compteur"


# Anomalies by reading end code: customer absent, and meter inaccessible, stuck, changed, reversed or broken.
ANOMALIES = {
    "A": Anomaly(2, 2, False, "Client absent", "Client"),
    "I": Anomaly(3, 3, True, "Compteur inaccessible"),
    "K": Anomaly(4, 4, True, "Compteur bloqué"),
    "M": Anomaly(5, 2, False, "Compteur changé/modifié"),
    "E": Anomaly(6, 4, True, "Compteur à l'envers (inversé)"),
    "P": Anomaly(7, 5, True, "Compteur en panne"),
}
UNKNOWN_ANOMALY = Anomaly(0, 0, False, "Anomalie Non Renseignée", "Autre")

_MAX_EPOCH_DAY = 2**31 - 1
_NULL_PLACEHOLDERS = ("nan", "none")
_DECIMAL_COLUMNS = (
    "start_index",
    "end_index",
    "actual_volume",
    "billed_volume",
    "adjustment",
    "latitude",
    "longitude",
)
_DATE_COLUMNS = ("start_date", "end_date", "fitted_date")
_STRING_COLUMNS = tuple(
    name
    for name in BILLING_TEXT_COLUMNS
    if name not in (*_DECIMAL_COLUMNS, *_DATE_COLUMNS, "credit")
)
_CUSTOMER_ATTRIBUTES = ("is_large", "meter_age")
_CONSUMPTION_COLUMNS = (
    "weight",
    "actual_volume",
    "billed_volume",
    "volume_30d",
    "adjustment",
    "credit",
    "start_index",
    "end_index",
    "start_date",
    "end_date",
    "days",
    "file_name",
    "row_id",
)


def parse_billing_export(export_df: DataFrame, as_of: date) -> DataFrame:
    """Parse the all-string export and add the area key, period length, 30-day consumption and meter age.

    Unparseable values become null and never fail the job.
    """
    partitioned_df = (
        export_df
        if has_file_per_core(export_df)
        else repartition_if_small(export_df, "row_id")
    )
    # Strings and dates are parsed before the keys, and numbers after them. Parsing them together would generate one
    # method too large for the JVM to JIT-compile, which halves throughput.
    cleaned_df = partitioned_df.withColumns(
        {name: trim_whitespace(name) for name in (*_STRING_COLUMNS, *_DATE_COLUMNS)}
    )
    cleaned_df = cleaned_df.withColumns(
        {
            **{
                name: placeholders_to_null(F.col(name), _NULL_PLACEHOLDERS)
                for name in _STRING_COLUMNS
            },
            **{name: parse_billing_date(F.col(name)) for name in _DATE_COLUMNS},
        }
    )
    keyed_df = with_columns_no_pushdown(
        cleaned_df,
        contract_no=F.col("contract_no"),
        end_date=F.col("end_date"),
        area_code=area_code(F.col("locality"), F.col("sector_no")),
    )
    parsed_df = keyed_df.withColumns(
        {
            **{name: parse_number(name) for name in _DECIMAL_COLUMNS},
            "credit": parse_integer("credit", "int"),
        }
    )
    days = F.datediff("end_date", "start_date")
    return parsed_df.withColumns(
        {
            "billing_month": month_start("end_date"),
            "days": F.when(days >= 0, days),
            "volume_30d": safe_ratio(F.col("actual_volume") * 30, days),
            "meter_age": (
                F.datediff(F.lit(as_of), "fitted_date") / DAYS_PER_YEAR
            ).try_cast("decimal(6,2)"),
            "is_large": is_true(F.col("category") == LARGE_CONSUMER_CATEGORY),
        }
    )


def flag_known_areas(parsed_df: DataFrame, service_units: DataFrame) -> DataFrame:
    """Add `is_known_area`, which is true if the row's area code exists in `service_units`."""
    return flag_known_keys(
        parsed_df,
        lists.areas(service_units),
        "area_code",
        "is_known_area",
        spread_by="row_id",
    )


def get_rejected_rows(parsed_df: DataFrame, service_units: DataFrame) -> DataFrame:
    """Return the rows excluded from consumption, each with its first matching `reject_reason`."""
    reason = first_match(
        [
            (F.col("contract_no").isNull(), "police_manquante"),
            (F.col("billing_month").isNull(), "mois_invalide"),
            (~F.col("is_known_area"), UNKNOWN_AREA),
        ]
    )
    validated_df = flag_known_areas(parsed_df, service_units).withColumn(
        "reject_reason", reason
    )
    return validated_df.filter(F.col("reject_reason").isNotNull()).drop("is_known_area")


def customers(
    parsed_df: DataFrame, service_units: DataFrame, prefer_dated: bool = False
) -> DataFrame:
    """Return the current record for each contract, taking all fields from its row with the latest end date.

    A null end date sorts as the latest, or as the earliest if `prefer_dated` is set.
    """
    candidates_df = parsed_df.filter(F.col("contract_no").isNotNull()).withColumn(
        "recency", _recency_sort_key(prefer_dated)
    )
    latest_df = keep_last(candidates_df, ["contract_no"], CUSTOMER_PRECEDENCE)
    areas_df = lists.areas(service_units).select("area_code", "area_id")
    return lookup(latest_df, areas_df, "area_code", spread_by="row_id").select(
        "contract_no",
        "row_id",
        "meter_no",
        "customer_name",
        "address",
        "category",
        F.when(F.col("area_id").isNotNull(), F.col("area_code")).alias("area_code"),
        "latitude",
        "longitude",
        "fitted_date",
        "meter_age",
        "is_large",
        F.lit("ACTIF").alias("status"),
        "admin_type",
        "route_no",
        "route_order",
        "reader_no",
        "recency",
    )


def consumption(parsed_df: DataFrame, service_units: DataFrame) -> DataFrame:
    """Return one consumption row per contract, month and zone, for known areas only.

    Measures come from the last row to arrive and the area from the first, matching a row-by-row upsert.
    """
    return (
        _allocate_to_zones(parsed_df, service_units, "inner")
        .groupBy("contract_no", "billing_month", "zone_code")
        .agg(*_consumption_aggregates())
    )


def consumption_with_customers(
    parsed_df: DataFrame, service_units: DataFrame
) -> DataFrame:
    """Compute `consumption` plus each contract's `is_large` and `meter_age` from `customers` in a single pass.

    Joining the two would scan and parse the export twice. Instead, rows excluded from consumption are retained with a
    null zone, since one of them may be the customer record. After aggregation, a contract has at most one row per
    month and zone.
    """
    allocated_df = _join_zone_shares(
        parsed_df.filter(F.col("contract_no").isNotNull()), service_units, "left"
    )
    is_valid = F.col("is_known_area") & F.col("billing_month").isNotNull()
    customer_record = F.struct(
        _recency_sort_key().alias("recency"), "row_id", *_CUSTOMER_ATTRIBUTES
    )
    return (
        allocated_df.groupBy(
            "contract_no",
            "billing_month",
            F.when(is_valid, F.col("zone_code")).alias("zone_code"),
        )
        .agg(*_consumption_aggregates(), F.max(customer_record).alias("record"))
        .withColumn("record", F.max("record").over(Window.partitionBy("contract_no")))
        .filter(F.col("zone_code").isNotNull())
        .withColumns({name: F.col("record")[name] for name in _CUSTOMER_ATTRIBUTES})
        .drop("record")
    )


def anomalies(parsed_df: DataFrame, service_units: DataFrame) -> DataFrame:
    """Return one row per contract, month, zone and anomaly type. Unknown areas map to the unknown zone."""
    type_by_code = {code: anomaly.anomaly_type for code, anomaly in ANOMALIES.items()}
    abnormal_df = parsed_df.filter(F.col("end_code") != NORMAL_READING).withColumn(
        "anomaly_type",
        map_values(F.col("end_code"), type_by_code, UNKNOWN_ANOMALY.anomaly_type),
    )
    key = ["contract_no", "billing_month", "zone_code", "anomaly_type"]
    latest_df = keep_last(
        _allocate_to_zones(abnormal_df, service_units, "left"), key, ["row_id"]
    )
    return latest_df.select(*key, "end_date", "weight", "row_id")


def zone_consumption(
    consumed: DataFrame, customer_rows: DataFrame | None, service_units: DataFrame
) -> DataFrame:
    """Aggregate monthly customer counts and weighted volumes per zone. A customer counts once in each zone of their area.

    `customer_rows` may be None if `consumed` comes from `consumption_with_customers`.
    """
    totals_df = (
        _join_customer_attributes(consumed, customer_rows)
        .groupBy("zone_code", "billing_month")
        .agg(
            _count_contracts().alias("customers"),
            F.count_if("is_large").alias("large_customers"),
            *(
                F.sum(_apply_weight(name)).alias(name)
                for name in ("actual_volume", "billed_volume", "volume_30d")
            ),
            F.avg("days").alias("mean_days"),
            F.avg(_apply_weight("billed_volume")).alias("mean_billed"),
        )
    )
    return filter_reported_zones(totals_df, service_units)


def zone_anomalies(anomaly_rows: DataFrame, service_units: DataFrame) -> DataFrame:
    """Count monthly meter anomalies per zone and type, weighted and unweighted, and add the type's severity."""
    totals_df = anomaly_rows.groupBy("zone_code", "billing_month", "anomaly_type").agg(
        F.round(F.sum("weight")).cast("bigint").alias("weighted_count"),
        _count_contracts().alias("customers"),
    )

    def get_anomaly_attribute(name: str) -> Column:
        value_by_type = {
            anomaly.anomaly_type: getattr(anomaly, name)
            for anomaly in ANOMALIES.values()
        }
        return map_values(
            F.col("anomaly_type"), value_by_type, getattr(UNKNOWN_ANOMALY, name)
        )

    return filter_reported_zones(totals_df, service_units).withColumns(
        {
            "severity": get_anomaly_attribute("severity"),
            "is_blocking": get_anomaly_attribute("is_blocking"),
        }
    )


def build_anomaly_types(spark: SparkSession) -> DataFrame:
    """Build the lookup table of anomaly types, including the unknown type."""
    types = ANOMALIES | {"INCONNU": UNKNOWN_ANOMALY}
    return union_all(
        create_single_row_df(spark, anomaly_code=code, **types[code]._asdict())
        for code in types
    ).coalesce(1)


def anomaly_breakdown(anomaly_rows: DataFrame, types_df: DataFrame) -> DataFrame:
    """Count network-wide anomalies per type. One in a multi-zone area counts once per zone, but as one customer."""
    totals_df = anomaly_rows.groupBy("anomaly_type").agg(
        F.count("*").alias("occurrences"),
        F.count_distinct("contract_no").alias("customers"),
    )
    return types_df.select(
        "anomaly_type", "anomaly_code", "anomaly_label", "category"
    ).join(totals_df, "anomaly_type")


def meter_reading_audit(parsed_df: DataFrame) -> DataFrame:
    """Check each contract's monthly reading against the previous reading and against its own meter indexes.

    A gap in days or cubic metres between two readings was never billed, or was billed twice if negative.
    `abnormal_run` is the number of consecutive abnormal readings up to and including the current one.
    """
    key = ["contract_no", "billing_month"]
    contract_window = Window.partitionBy("contract_no").orderBy("billing_month")
    index_delta = F.col("end_index") - F.col("start_index")
    is_abnormal = is_true(F.col("end_code") != NORMAL_READING)
    last_normal_row_number = F.max(
        F.when(is_abnormal, 0).otherwise(F.col("number"))
    ).over(contract_window)
    deduplicated_df = keep_last(parsed_df.dropna(subset=key), key, ["row_id"])
    return deduplicated_df.withColumn(
        "number", F.row_number().over(contract_window)
    ).select(
        *key,
        F.lag("billing_month").over(contract_window).alias("previous_month"),
        F.datediff("start_date", F.lag("end_date").over(contract_window)).alias(
            "gap_days"
        ),
        (F.col("start_index") - F.lag("end_index").over(contract_window)).alias(
            "index_jump"
        ),
        F.when(
            ~F.col("end_code").eqNullSafe(METER_CHANGED),
            F.col("actual_volume") - index_delta,
        ).alias("volume_gap"),
        (F.col("number") - last_normal_row_number).cast("bigint").alias("abnormal_run"),
    )


def zone_meter_age(
    consumed: DataFrame, customer_rows: DataFrame | None, service_units: DataFrame
) -> DataFrame:
    """Compute the weighted mean, minimum and maximum current age of the meters read in each zone and month.

    `customer_rows` may be None if `consumed` comes from `consumption_with_customers`.
    """
    weighted_age_sum = F.sum(_apply_weight("meter_age")).cast("double")
    totals_df = (
        _join_customer_attributes(consumed, customer_rows)
        .filter(F.col("meter_age").isNotNull())
        .groupBy("zone_code", "billing_month")
        .agg(
            _count_contracts().alias("meters"),
            F.try_divide(weighted_age_sum, F.sum("weight").cast("double")).alias(
                "mean_age"
            ),
            F.min("meter_age").alias("min_age"),
            F.max("meter_age").alias("max_age"),
        )
    )
    return filter_reported_zones(totals_df, service_units)


def customer_main_zone(customer_rows: DataFrame, service_units: DataFrame) -> DataFrame:
    """Return every customer with the highest-weighted zone of their area."""
    shares_df = lists.areas(service_units).select("area_code", F.inline("zone_weights"))
    zones_df = lists.zones(service_units).select("zone_code", "zone_id", "zone_name")
    area_zones_df = lookup(
        shares_df, zones_df, "zone_code", "inner", spread_by="area_code"
    )
    main_zones_df = keep_first(
        area_zones_df, ["area_code"], [F.desc("weight"), "zone_id"]
    ).select("area_code", "zone_code", "zone_name")
    return lookup(
        customer_rows, main_zones_df, "area_code", spread_by="contract_no"
    ).select(
        "contract_no",
        "customer_name",
        "meter_no",
        "area_code",
        "meter_age",
        "is_large",
        "zone_code",
        "zone_name",
    )


def latest_month_billing(consumed: DataFrame) -> DataFrame:
    """Return the customer count and weighted billed volume per zone for the latest billing month."""
    totals_df = materialize(
        consumed.groupBy("zone_code", "billing_month").agg(
            _count_contracts().alias("customers"),
            F.sum(_apply_weight("billed_volume")).alias("billed_volume"),
            F.avg(F.col("weight").cast("double")).alias("mean_weight"),
        )
    )
    return totals_df.filter(
        F.col("billing_month") == totals_df.select(F.max("billing_month")).scalar()
    )


def get_reading_periods(parsed_df: DataFrame) -> DataFrame:
    """Return the distinct meter-reading periods of at least two days, each with its number of `contracts`."""
    periods = parsed_df.filter(F.col("days") > 0).groupBy(
        F.col("start_date").alias(START), F.col("end_date").alias(END)
    )
    return periods.agg(F.count_distinct("contract_no").alias("contracts"))


def filter_reported_zones(totals_df: DataFrame, service_units: DataFrame) -> DataFrame:
    """Filter the totals to active zones and the unknown zone."""
    zone_status_df = lists.zones(service_units).select("zone_code", "is_active")
    is_reported = F.col("is_active") | (F.col("zone_code") == lists.UNKNOWN_ZONE)
    return (
        totals_df.join(zone_status_df, "zone_code", "left")
        .filter(is_reported)
        .drop("is_active")
    )


def _allocate_to_zones(
    parsed_df: DataFrame, service_units: DataFrame, how: str
) -> DataFrame:
    """Expand rows that have a contract and month to one per zone of their area, or to the unknown zone with weight 1."""
    valid_df = parsed_df.filter(
        F.col("contract_no").isNotNull() & F.col("billing_month").isNotNull()
    )
    return _join_zone_shares(valid_df, service_units, how)


def _join_zone_shares(df: DataFrame, service_units: DataFrame, how: str) -> DataFrame:
    defaults = {
        "zone_code": F.lit(lists.UNKNOWN_ZONE),
        "weight": F.lit(1).cast("decimal(6,4)"),
    }
    default_weights = F.array(
        F.struct(*(value.alias(name) for name, value in defaults.items()))
    )
    zone_weights = F.when(F.size("zone_weights") > 0, F.col("zone_weights")).otherwise(
        default_weights
    )
    shares_df = (
        lists.areas(service_units)
        .select("area_code", F.inline(zone_weights))
        .groupBy("area_code", "zone_code")
        .agg(F.max("weight").alias("weight"), F.lit(True).alias("is_known_area"))
    )
    return lookup(df, shares_df, "area_code", how, spread_by="row_id").withColumns(
        {
            name: F.when(F.col("is_known_area"), F.col(name)).otherwise(value)
            for name, value in defaults.items()
        }
    )


def _join_customer_attributes(
    consumed: DataFrame, customer_rows: DataFrame | None
) -> DataFrame:
    if customer_rows is None:
        return consumed
    return consumed.join(
        customer_rows.select("contract_no", *_CUSTOMER_ATTRIBUTES),
        "contract_no",
        "left",
    )


def _recency_sort_key(prefer_dated: bool = False) -> Column:
    return F.coalesce(
        F.unix_date("end_date"),
        F.lit(-_MAX_EPOCH_DAY if prefer_dated else _MAX_EPOCH_DAY),
    )


def _consumption_aggregates() -> list[Column]:
    latest_values = (
        F.max_by(name, "row_id").alias(name) for name in _CONSUMPTION_COLUMNS
    )
    return [F.min_by("area_code", "row_id").alias("area_code"), *latest_values]


def _count_contracts() -> Column:
    """Count contracts. Grouping by the rest of a table's key leaves one row per contract, so a row count is enough."""
    return F.count("*")


def _apply_weight(name: str) -> Column:
    return F.col(name) * F.col("weight")
