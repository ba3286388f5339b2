"""Register folders as external tables in the session catalog.

The catalog is the only way to tell Spark that files are bucketed, or to change a table's partitions underneath a view.
The entries hold no state of their own: each session recreates them, so no metastore is required. Because the tables
are external, dropping a table or a partition does not delete any files.
"""

from collections.abc import Collection, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"


class BucketSpec(NamedTuple):
    column: str
    count: int


class ExternalTable:
    """An external catalog table called `name`, backed by the Parquet files under `uri`."""

    def __init__(self, spark: SparkSession, name: str, uri: str):
        self.spark, self.name, self.uri = spark, name, uri

    def declare(
        self,
        schema: StructType,
        partition_by: Sequence[str],
        buckets: BucketSpec | None,
    ) -> None:
        """Create the table with no partitions, unless it exists with the same schema.

        Partition columns missing from `schema` default to `int`.
        """
        column_types = {field.name: field.dataType.simpleString() for field in schema}
        column_types |= {name: column_types.pop(name, "int") for name in partition_by}
        if self.spark.catalog.tableExists(self.name):
            if self.read().dtypes == list(column_types.items()):
                return
            self.drop()
        clauses = [
            f"({', '.join(f'`{name}` {dtype}' for name, dtype in column_types.items())}) USING parquet"
        ]
        if partition_by:
            clauses.append(f"PARTITIONED BY ({', '.join(partition_by)})")
        if buckets:
            clauses.append(
                f"CLUSTERED BY ({buckets.column}) SORTED BY ({buckets.column}) INTO {buckets.count} BUCKETS"
            )
        self.spark.sql(
            f"CREATE TABLE {self.name} {' '.join(clauses)} LOCATION {_quote_sql_literal(self.uri)}"
        )

    def show_only(self, subfolders: Collection[str]) -> None:
        """Sync the table's partitions to exactly these subfolders, e.g. `version=2/day=2026-03-31`."""
        registered = {
            name for (name,) in self.spark.sql(f"SHOW PARTITIONS {self.name}").collect()
        }
        if to_drop := registered.difference(subfolders):
            self.spark.sql(
                f"ALTER TABLE {self.name} DROP IF EXISTS {', '.join(map(_build_partition_clause, to_drop))}"
            )
        if to_add := set(subfolders) - registered:
            self.spark.sql(
                f"ALTER TABLE {self.name} ADD IF NOT EXISTS {' '.join(map(_build_partition_clause, to_add))}"
            )

    def measure(self) -> None:
        """Compute size statistics; without them, Spark assumes the table is very large."""
        self.spark.sql(f"ANALYZE TABLE {self.name} COMPUTE STATISTICS NOSCAN")

    def read(self) -> DataFrame:
        return self.spark.table(self.name)

    def drop(self) -> None:
        self.spark.sql(f"DROP TABLE {self.name}")


def _build_partition_clause(subfolder: str) -> str:
    key_values = (segment.split("=", 1) for segment in subfolder.split("/"))
    assignments = (
        f"{name} = {'NULL' if value == NULL_PARTITION else _quote_sql_literal(value)}"
        for name, value in key_values
    )
    return f"PARTITION ({', '.join(assignments)})"


def _quote_sql_literal(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"
