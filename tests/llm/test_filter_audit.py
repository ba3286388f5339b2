"""Test the filter audit against applying the filters to each document in every order. All documents are synthetic."""

import re
from collections import Counter
from itertools import permutations

import duckdb
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from mainsight.llm import queries, sql
from mainsight.llm.filter_audit import audit_filters, matches_pattern, too_short
from tests.building import collect_sorted
from tests.comparing import assert_matches_sql, assert_same_rows, collect_rows
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    has_no_python_udfs,
    generate_low_quality_text,
    get_executed_plan,
    generate_prose,
    with_conflicting_columns,
)

COUNT_COLUMNS = (
    "kept",
    "removed",
    "redundant",
    "unique_fails",
    "good_lost",
    "toxic_lost",
)


def make_labels_df(spark, rows):
    schema = pa.schema(
        {"doc_id": pa.int64(), "quality": pa.int32(), "toxic": pa.int32()}
    )
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(pa.Table.from_pylist(records, schema))


def get_failed_filters(doc_id: int, text: str, rows: list) -> set[str]:
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    fails_by_filter = {
        "A": len(words) < 50,
        "B": 100 * len(set(words)) < 65 * len(words),
        "C": 100 * len(re.findall("[A-Z]", text)) > 5 * len(text),
        "D": re.search("[#$%&*|]", text),
        "E": any(
            other_id < doc_id and (other_text or "") == text
            for other_id, other_text, *_ in rows
        ),
    }
    return {name for name in fails_by_filter if fails_by_filter[name]}


def test_query_matches_brute_force_over_all_filter_orders(spark, tmp_path):
    boundary_texts = [
        " ".join(f"w{n % n_distinct}" for n in range(100)) for n_distinct in (64, 65)
    ]
    boundary_texts += [
        "A" + "é" * 18,
        "A" + "😀" * 19,
        generate_prose(1, 49),
        generate_prose(1, 50),
        generate_prose(2, 40_000),
    ]
    texts = [
        *boundary_texts,
        *EDGE_CASE_TEXTS,
        *(generate_low_quality_text(n, 30 * (n % 3 + 1)) for n in range(12)),
    ] * 2
    texts += [generate_prose(n % 20, 60) for n in range(50)]
    rows = [
        (-n * 7 % 107, text, None, ["web", "books", None, ""][n % 7 % 4])
        for n, text in enumerate(texts)
    ]
    labels_by_id = {n: (n % 2 or None, int(n % 3 == 0)) for n in range(20, 200)}
    documents(spark, rows).write.parquet(str(tmp_path / "documents.parquet"))
    make_labels_df(spark, [(n, *labels_by_id[n]) for n in labels_by_id]).write.parquet(
        str(tmp_path / "labels.parquet")
    )

    counts = Counter()
    shapley = Counter()
    orders = ["".join(order) for order in permutations("ABCDE")]
    for doc_id, text, _, source in rows:
        failed_filters, (good, toxic) = get_failed_filters(
            doc_id, text or "", rows
        ), labels_by_id.get(doc_id, (0, 0))
        for order in orders:
            for step, name in enumerate(order, 1):
                fails = name in failed_filters
                already_removed = bool(failed_filters & set(order[: step - 1]))
                removed = fails and not already_removed
                flags = (
                    not (fails or already_removed),
                    removed,
                    fails and already_removed,
                    failed_filters == {name},
                )
                flags += removed and good, removed and toxic
                counts.update(
                    (source or "", order, step, column)
                    for column, flag in zip(COUNT_COLUMNS, flags, strict=True)
                    if flag
                )
                shapley[source or "", name] += removed
    expected = [
        (
            source_name,
            order,
            step,
            *(counts[source_name, order, step, column] for column in COUNT_COLUMNS),
            shapley[source_name, name],
        )
        for source_name in ("web", "books", "")
        for order in orders
        for step, name in enumerate(order, 1)
    ]
    result = queries.filter_interactions(spark, tmp_path)
    assert_same_rows(collect_rows(result), expected)
    assert has_no_python_udfs(result) and not re.search(
        "CartesianProduct|NestedLoop", get_executed_plan(result)
    )

    connection = duckdb.connect()
    for name in ("documents", "labels"):
        connection.read_parquet(f"{tmp_path}/{name}.parquet/*.parquet").create_view(
            name
        )
    assert assert_matches_sql(result, connection, sql.FILTER_INTERACTIONS) == 1800


def test_handles_ties_null_ids_duplicate_labels_and_many_duplicate_texts(
    spark, without_broadcast
):
    rows = [
        (1, "same"),
        (1, "same"),
        (None, "same"),
        *((n, "same") for n in range(2, 1002)),
    ]
    docs = with_conflicting_columns(documents(spark, rows))
    labels = make_labels_df(spark, [(2, 1, 0), (2, 0, 1), (None, 1, 1)])
    audit = audit_filters(
        docs, labels, {"unsure": lambda *_: F.lit(None).cast("boolean")}, copies="copy"
    )
    assert collect_sorted(
        audit.filter("step = 1"), "filter_order", *COUNT_COLUMNS, "shapley"
    ) == [
        (["copy", "unsure"], 3, 1000, 0, 1000, 1, 1, 2000),
        (["unsure", "copy"], 1003, 0, 0, 0, 0, 0, 0),
    ]


def test_empty_input_returns_no_rows_and_duplicate_filter_names_raise(spark):
    docs = documents(spark, [])
    labels = make_labels_df(spark, [])
    assert audit_filters(docs, labels, {"short": too_short(3)}, copies="copy").isEmpty()
    with pytest.raises(ValueError, match="different names"):
        audit_filters(docs, labels, {"copy": matches_pattern("x")}, copies="copy")
