"""Equivalents of the warehouse tables, computed directly from an input folder without writing anything."""

from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mainsight.operators import balance, billing
from mainsight.operators.core.frames import union_all
from mainsight.operators.entries.tables import EntryTables
from mainsight.operators.figures import approved, workbooks
from mainsight.operators.sensors import readings
from mainsight.queries.defaults import AS_OF
from mainsight.sources.inputs import Inputs


class DerivedTables(Inputs):
    """The input tables and the tables derived from them.

    The DataFrames are lazy, so a report over one is a single query plan, with predicate pushdown and column pruning
    applied to the input scan.
    """

    @cached_property
    def readings(self) -> DataFrame:
        return readings.table_rows(
            readings.normalise_extract(self.sensor_readings), self.measure_points
        )

    @cached_property
    def readings_with_surveys(self) -> DataFrame:
        """Fixed-sensor and leak-survey readings, deduplicated with ties broken in favour of survey rows."""
        combined_readings = union_all(
            [
                self.sensor_readings,
                self.survey_readings.withColumn("is_survey", F.lit(True)),
            ]
        )
        precedence = (*readings.EXTRACT_PRECEDENCE, "is_survey")
        return readings.table_rows(
            readings.normalise_extract(combined_readings),
            self.measure_points,
            precedence,
        )

    @cached_property
    def typed_billing(self) -> DataFrame:
        return billing.parse_billing_export(self.billing_export, AS_OF.date())

    @cached_property
    def customers(self) -> DataFrame:
        return billing.customers(self.typed_billing, self.service_units)

    @cached_property
    def consumption(self) -> DataFrame:
        return billing.consumption(self.typed_billing, self.service_units)

    @cached_property
    def consumption_with_customers(self) -> DataFrame:
        return billing.consumption_with_customers(
            self.typed_billing, self.service_units
        )

    @cached_property
    def anomalies(self) -> DataFrame:
        return billing.anomalies(self.typed_billing, self.service_units)

    @cached_property
    def checked_balance_rows(self) -> DataFrame:
        return balance.checked_rows(self.workbook_cells, self.service_units)

    @cached_property
    def balance(self) -> DataFrame:
        return balance.compute_water_balance(
            self.checked_balance_rows, self.service_units
        )

    @cached_property
    def entries(self) -> EntryTables:
        return EntryTables.from_export(self.entry_batches, self.entry_lines)

    @cached_property
    def checked_workbook_cells(self) -> DataFrame:
        cells = workbooks.select_indicator_cells(self.workbook_cells)
        return workbooks.validate_cells(cells, self.service_units, self.code_lists)

    @cached_property
    def figures(self) -> DataFrame:
        """Indicator and complaint figures from both workbooks and approved entries."""
        entry_figures = approved.build_entry_figures(
            approved.validate_approved_lines(
                self.entries, self.service_units, self.code_lists
            )
        )
        return workbooks.build_workbook_figures(
            self.checked_workbook_cells
        ).unionByName(entry_figures)
