"""Tests that a billing export is repartitioned before parsing only if it has too few files to use every core."""

from datetime import date

from mainsight.operators import billing
from mainsight.sources.inputs import add_missing_billing_columns
from tests.comparing import collect_rows
from tests.watching import get_shuffle_keys


def test_export_with_a_file_per_core_is_parsed_without_shuffle(spark, tmp_path):
    n_cores = spark.sparkContext.defaultParallelism

    def write_and_parse_export(n_files: int):
        df = spark.range(n_cores * 3, numPartitions=n_files)
        df = df.selectExpr(
            "id AS row_id",
            "string(id) AS contract_no",
            "concat(id, ',5') AS billed_volume",
        )
        df.write.parquet(path := str(tmp_path / f"in_{n_files}"))
        return billing.parse_billing_export(
            add_missing_billing_columns(spark.read.parquet(path)), date(2026, 4, 1)
        )

    single_file_df = write_and_parse_export(1)
    multi_file_df = write_and_parse_export(n_cores + 1)
    assert (
        get_shuffle_keys(single_file_df) == ["row_id"] * (n_cores > 1)
        and get_shuffle_keys(multi_file_df) == []
    )
    assert collect_rows(multi_file_df) == collect_rows(single_file_df)
