"""Predict the risk that a meter is found stuck, broken or reversed at its next reading."""

from datetime import date

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from mainsight.functions.logic import is_true
from mainsight.operators.billing import DAYS_PER_YEAR
from mainsight.operators.core.selection import keep_last
from mainsight.session import materialize

# Reading codes for stuck, broken and reversed meters, and for a newly replaced meter.
FAULT_CODES = ("K", "P", "E")
METER_REPLACED_CODE = "M"

_MAX_METER_AGE_YEARS = 40


def build_monthly_features(billing_records: DataFrame) -> DataFrame:
    """Return one row per contract and month, with the `is_fault` label and `features` known before the reading."""
    valid_records = billing_records.filter(
        F.col("contract_no").isNotNull() & F.col("billing_month").isNotNull()
    )
    monthly_records = keep_last(
        valid_records, ["contract_no", "billing_month"], ["row_id"]
    ).withColumn("is_fault", is_true(F.col("end_code").isin(*FAULT_CODES)))
    history_window = (
        Window.partitionBy("contract_no")
        .orderBy("billing_month")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    with_history = monthly_records.withColumns(
        {
            "last_was_fault": F.last("is_fault").over(history_window),
            "fault_share": F.avg(F.col("is_fault").cast("int")).over(history_window),
            "age": F.datediff(
                "billing_month",
                F.last("fitted_date", ignorenulls=True).over(history_window),
            )
            / DAYS_PER_YEAR,
        }
    )
    age = F.when(F.col("age").between(0, _MAX_METER_AGE_YEARS), F.col("age"))
    is_faulty_at_start = is_true(F.col("start_code").isin(*FAULT_CODES))
    features = [
        is_faulty_at_start,
        F.col("start_code") == METER_REPLACED_CODE,
        F.col("last_was_fault"),
        F.col("fault_share"),
        F.col("is_large"),
        age.isNull(),
        age,
        F.when(is_faulty_at_start, age),
    ]
    return with_history.select(
        "contract_no",
        "billing_month",
        "is_fault",
        F.array(
            *(F.coalesce(feature.cast("double"), F.lit(0.0)) for feature in features)
        ).alias("features"),
    )


def predict_meter_fault_risk(
    billing_records: DataFrame, first_month: date, last_month: date
) -> DataFrame:
    """Return the predicted `risk` and actual outcome of each reading from `first_month` to `last_month`.

    The model is a logistic regression trained on all earlier months. If the training data does not contain both
    classes, every meter is assigned the training fault rate.
    """
    month = F.col("billing_month")
    monthly_features = materialize(
        build_monthly_features(billing_records).filter(month <= last_month)
    )
    risk = _fit_risk_expression(monthly_features.filter(month < first_month))
    return monthly_features.filter(month >= first_month).select(
        "contract_no", month, risk.alias("risk"), "is_fault"
    )


def _fit_risk_expression(training_data: DataFrame) -> Column:
    """Fit the model and return it as a column expression over `features`."""
    examples = training_data.select(
        array_to_vector("features").alias("features"), F.col("is_fault").cast("double")
    )
    fault_rate = examples.select(F.avg("is_fault")).first()[0] or 0.0
    if fault_rate in (0.0, 1.0):
        return F.lit(fault_rate)
    model = LogisticRegression(
        labelCol="is_fault", regParam=1e-3, maxIter=30, tol=1e-4
    ).fit(examples)
    terms = (
        F.col("features")[index] * float(weight)
        for index, weight in enumerate(model.coefficients.toArray())
    )
    return 1 / (1 + F.exp(-sum(terms, F.lit(model.intercept))))
