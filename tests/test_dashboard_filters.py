"""Test the optional filters on the workflow dashboards and listings."""

from datetime import date

import pytest
from mainsight.queries import entries
from tests.building import (
    at,
    make_batch,
    make_code,
    command,
    make_line,
    collect_sorted,
    make_unit,
    write_inputs,
)


@pytest.fixture(scope="module")
def data(spark, tmp_path_factory) -> str:
    logins = [
        ("agent", "2025-01-05"),
        ("agent", "2025-02-05"),
        ("other", "2025-02-06"),
        ("agent", "2026-02-05"),
    ]
    tables = {
        "service_units": [
            make_unit(unit_id, "centre", f"C{unit_id}", province_code=f"DP{unit_id}")
            for unit_id in (1, 2)
        ],
        "code_lists": [
            make_code("province", "DP1"),
            make_code("province", "DP2"),
            make_code("user", "agent", province_code="DP1"),
            make_code("user", "other", province_code="DP2"),
        ],
        "entry_batches": [
            make_batch(1),
            make_batch(2, period_month=date(2025, 2, 1)),
            make_batch(3, centre_id=2, created_by="other"),
        ],
        "entry_lines": [
            make_line(1, 1, "brouillon"),
            make_line(2, 1, "valide_dp"),
            make_line(3, 2, "soumis"),
            make_line(4, 3, "brouillon"),
        ],
        "app_actions": [
            command(
                "LOGIN", user, action_id=action_id, acted_at=at(day), is_pending=False
            )
            for action_id, (user, day) in enumerate(logins, start=1)
        ],
    }
    return write_inputs(tmp_path_factory.mktemp("inputs"), tables)


@pytest.mark.parametrize(
    ("filters", "batches"),
    [
        ({"province_code": "DP2"}, [3]),
        ({"batch_state": "soumis"}, [2]),
        ({"drafts_by": "agent"}, [1, 2]),
    ],
)
def test_batch_listing_applies_filters(spark, data, filters, batches):
    assert (
        collect_sorted(entries.batch_listing(spark, data, **filters), "batch_id")
        == batches
    )


@pytest.mark.parametrize(
    ("filters", "newest_first"),
    [
        ({}, [3, 2, 1]),
        ({"year": None, "month": 2, "user_code": "agent"}, [4, 2]),
        ({"province_code": "DP2"}, [3]),
    ],
)
def test_audit_search_applies_filters(spark, data, filters, newest_first):
    actual = collect_sorted(
        entries.audit_search(spark, data, **filters), "list_position", "action_id"
    )
    assert actual == list(enumerate(newest_first, start=1))
