"""Tables that use Spark's native bucketing, so merges and joins do not shuffle the stored rows."""

import uuid
from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mainsight.functions.logic import is_true
from mainsight.operators.core.frames import union_all
from mainsight.storage.catalog import BucketSpec, ExternalTable
from mainsight.storage.tables import Manifest, Table

_DROPS = "_drops"


class BucketedTable(Table):
    """A table bucketed by its first key column, which must not be null.

    `live` tables with the same bucket count join on that column without a shuffle. A merge shuffles only the incoming
    batch and rewrites only the buckets that contain changed rows.
    """

    def _buckets(self, manifest: Manifest) -> BucketSpec:
        return BucketSpec(self.key[0], manifest.pieces)

    def _piece_hash(self) -> Column:
        return F.hash(self.key[0])

    def _rows_of(self, subfolders: Iterable[str]) -> DataFrame:
        return self._through_catalog().filter(self.subfolder().isin(*subfolders))

    def _same_key(self, key_columns: Sequence[str]) -> Column:
        """Build the join condition. Non-bucket keys use a range predicate, as Spark shuffles on all equi-join keys."""
        bucket_column, *other_columns = sorted(
            key_columns, key=lambda name: name != self.key[0]
        )
        stored_key, incoming_key = (
            F.struct(*(f"{side}.{name}" for name in other_columns))
            for side in ("stored", "keys")
        )
        same_bucket_key = F.col(f"stored.{bucket_column}") == F.col(
            f"keys.{bucket_column}"
        )
        return (
            same_bucket_key & stored_key.between(incoming_key, incoming_key)
            if other_columns
            else same_bucket_key
        )

    def _rewritten(
        self,
        base: Manifest,
        affected_subfolders: dict[str, int],
        keys: DataFrame,
        rows: DataFrame,
    ) -> DataFrame:
        """Apply deletes and inserts in one full outer join: `keys` match the rows to delete, and `rows` never match."""
        stored = self._rows_of(affected_subfolders)
        changes = union_all(
            [rows, keys.distinct().withColumn(_DROPS, F.lit(True))]
        ).alias("keys")
        joined = stored.alias("stored").join(
            changes, self._same_key(keys.columns) & F.col(_DROPS), "full"
        )
        columns = (
            F.coalesce(f"keys.{name}", f"stored.{name}").alias(name)
            for name in stored.columns
        )
        return (
            joined.filter(~is_true(_DROPS))
            .select(*columns)
            .withColumns(self._levels(base))
        )

    def _fill(self, base: Manifest, rows: DataFrame, path: str) -> None:
        """Write `rows` to `path` through a temporary external table, as Spark only writes buckets to catalog tables."""
        temp_table = ExternalTable(
            self.spark, f"mainsight_writing_{uuid.uuid4().hex}", path
        )
        temp_table.declare(rows.schema, list(self._levels(base)), self._buckets(base))
        try:
            rows.select(temp_table.read().columns).write.insertInto(temp_table.name)
        finally:
            temp_table.drop()
