"""Read the SCADA source database into the `scada_archive` and `scada_variables` input tables."""

import tomllib
from collections.abc import Mapping
from dataclasses import dataclass
from datetime import datetime
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


@dataclass(frozen=True)
class ScadaDatabase:
    """Connection settings. `options` holds Spark's JDBC `url` and credentials; the string fields are table names."""

    options: Mapping[str, str]
    archive: str = "internal_numeric_archives"
    variables: str = "NumericInformations"
    links: str = "NumericInformationStation"
    stations: str = "Stations"
    connections: int = 16
    oldest: datetime = datetime(2020, 1, 1)

    @classmethod
    def from_toml(cls, path: str) -> "ScadaDatabase":
        """Load the settings from a TOML file with the field names as keys and an `[options]` section."""
        return cls(**tomllib.loads(Path(path).read_text(encoding="utf-8")))

    def table(self, spark: SparkSession, name: str, **extra_options: str) -> DataFrame:
        return (
            spark.read.format("jdbc")
            .options(
                **self.options, **extra_options, dbtable=name, preferTimestampNTZ="true"
            )
            .load()
        )


def read_scada_database(
    spark: SparkSession, database: ScadaDatabase, since: datetime, until: datetime
) -> dict[str, DataFrame]:
    """Read the database over JDBC, for use in `Inputs(spark, folder, **read_scada_database(...))`.

    The archive is read in parallel, partitioned by time. `since`, `oldest` and `until` only set the partition
    boundaries and do not filter rows: the first and last partitions are unbounded. A load's own time filter is
    pushed down to the database.
    """
    lower_bound = max(since, database.oldest)
    archive = database.table(
        spark,
        database.archive,
        partitionColumn="date",
        lowerBound=lower_bound.isoformat(sep=" "),
        upperBound=max(until, lower_bound).isoformat(sep=" "),
        numPartitions=str(database.connections),
    )
    lookup_tables = (
        database.table(spark, name)
        for name in (database.variables, database.links, database.stations)
    )
    return build_scada_inputs(archive, *lookup_tables)


def build_scada_inputs(
    archive: DataFrame, variables: DataFrame, links: DataFrame, stations: DataFrame
) -> dict[str, DataFrame]:
    """Transform the four source tables into the two SCADA input tables, regardless of how they were read."""
    variable_id = F.col("numericInformation_id").cast("bigint").alias("variable_id")
    station = F.struct(
        F.col("station_id").cast("bigint").alias("station_id"),
        F.col("label").alias("station_name"),
    )
    stations_by_variable = links.join(stations, "station_id").groupBy(variable_id)
    variable_metadata = variables.select(
        variable_id, F.col("label").alias("variable_label"), "unit"
    )
    return {
        "scada_archive": archive.select(
            variable_id,
            F.col("date").cast("timestamp_ntz").alias("read_at"),
            F.col("value").cast("double").alias("raw_value"),
        ),
        "scada_variables": variable_metadata.join(
            stations_by_variable.agg(
                F.sort_array(F.collect_set(station)).alias("stations")
            ),
            "variable_id",
            "left",
        ),
    }
