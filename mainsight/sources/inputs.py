"""Lazy access to the input tables in a data directory."""

import logging
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mainsight.operators.core.frames import union_all
from mainsight.sources.schemas import BILLING_TEXT_COLUMNS, SCHEMAS

log = logging.getLogger(__name__)


def _table(name: str, description: str) -> cached_property:
    table_property = cached_property(
        lambda inputs: inputs.spark.read.schema(SCHEMAS[name]).parquet(
            inputs.path(name)
        )
    )
    table_property.__doc__ = description
    return table_property


class Inputs:
    """The input tables at `<folder>/<name>.parquet`, each opened lazily on first access.

    A keyword argument overrides a table with a DataFrame from another source, such as a landing folder or a database:
    `Inputs(spark, folder, landing_files=read_files(spark, roots))`. The two entry tables are treated as a full export
    of their application, unless `is_partial_export` indicates that they hold only a subset of its batches and lines.
    `confirms_deletions` accepts a full export no matter how many rows of the previous export are missing from it.
    """

    sensor_readings = _table(
        "sensor_readings", "Extracted logger and SCADA readings, not yet checked."
    )
    survey_readings = _table(
        "survey_readings",
        "Extracted readings of leak-survey flow loggers, not yet checked.",
    )
    measure_points = _table(
        "measure_points",
        "Loggers and SCADA stations, with their groups and channel labels.",
    )
    landing_files = _table(
        "landing_files", "Newly dropped logger files and workbooks, one per row."
    )
    scada_archive = _table("scada_archive", "The values archived by the SCADA system.")
    scada_variables = _table(
        "scada_variables", "The SCADA variables and their stations."
    )
    workbook_cells = _table("workbook_cells", "Spreadsheets, one row per cell.")
    service_units = _table(
        "service_units", "Pressure zones, sectors, billing areas and service centres."
    )
    code_lists = _table(
        "code_lists", "Provinces, indicator types, complaint types and users."
    )
    entry_batches = _table(
        "entry_batches", "One hand-entered form per centre, month and data type."
    )
    entry_lines = _table(
        "entry_lines", "The entered figures with their decisions and corrections."
    )
    app_actions = _table(
        "app_actions",
        "The entry application's audit log and queue of pending commands.",
    )

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        is_partial_export: bool = False,
        confirms_deletions: bool = False,
        **tables: DataFrame,
    ):
        if unknown_tables := tables.keys() - SCHEMAS.keys():
            raise ValueError(
                f"Unknown input tables: {', '.join(sorted(unknown_tables))}"
            )
        self.spark = spark
        self.folder = str(folder).rstrip("/")
        self.is_partial_export = is_partial_export
        self.confirms_deletions = confirms_deletions
        self._supplied = tables
        for name, df in tables.items():
            setattr(self, name, df)

    def with_tables(self, **tables: DataFrame) -> "Inputs":
        """Return a copy of these inputs with the given tables overridden."""
        overrides = self._supplied | tables
        return Inputs(
            self.spark,
            self.folder,
            self.is_partial_export,
            self.confirms_deletions,
            **overrides,
        )

    def path(self, name: str) -> str:
        return f"{self.folder}/{name}.parquet"

    def files_digest(self, *names: str) -> str | None:
        """Hash the paths, sizes and modification times of the files listed when the named tables were opened.

        No data columns are read. Returns `None` if any of the tables was overridden.
        """
        if self._supplied.keys() & set(names):
            return None
        file_metadata = union_all(
            getattr(self, name).select("_metadata.*").filter("row_index = 0")
            for name in names
        )
        digest = F.bit_xor(
            F.xxhash64("file_path", "file_size", "file_modification_time")
        )
        return file_metadata.select(F.hex(F.coalesce(digest, F.lit(0)))).first()[0]

    @cached_property
    def billing_export(self) -> DataFrame:
        """The monthly meter-reading exports, with all columns as strings. The schema is inferred, as it may vary."""
        return add_missing_billing_columns(
            self.spark.read.parquet(self.path("billing_export"))
        )


def add_missing_billing_columns(export: DataFrame) -> DataFrame:
    """Add any missing billing columns as nulls and log a warning that lists them."""
    missing_columns = [
        name for name in BILLING_TEXT_COLUMNS if name not in export.columns
    ]
    if not missing_columns:
        return export
    log.warning(
        "The billing export lacks columns, which are loaded as null: %s",
        ", ".join(missing_columns),
    )
    return export.withColumns(
        {name: F.lit(None).cast("string") for name in missing_columns}
    )
