"""Test queued commands against a sequential SQL replay and check the resulting warehouse state."""

import random
from datetime import date, datetime, timedelta

import pytest

from mainsight.operators.entries.states import LINE_STATES
from mainsight.plans.entry_state import resolve_current_entries
from mainsight.queries import entries, sql
from mainsight.sources.inputs import Inputs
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
from tests.comparing import connect_duckdb

ROLES = {
    "agent": "agent_dp",
    "chief": "admin_dp",
    "region": "admin_regional",
    "root": "super_admin",
}
REFERENCE_TABLES = {
    "service_units": [
        make_unit(1, "centre", "C1", province_code="DP1"),
        make_unit(2, "centre", "C2", province_code="DP1"),
    ],
    "code_lists": [
        *(
            make_code("user", name, category=role, province_code="DP1")
            for name, role in ROLES.items()
        ),
        make_code("province", "DP1"),
        make_code("indicator", "FUITES"),
        make_code("complaint", "COUPURES", unit="count"),
        make_code("complaint", "DUREE", unit="hours"),
    ],
}
NOON = at("2026-03-31 12:00")


@pytest.fixture(scope="module")
def busy_queue(spark, tmp_path_factory) -> str:
    """Generate random commands, many invalid. A third target the same line or batch; IDs span several blocks."""
    rng = random.Random(11)
    users = [*ROLES, "deleted", None]
    type_codes = ["FUITES", "COUPURES", "DUREE", "INCONNU"]

    def random_timestamp() -> datetime | None:
        return rng.choice([None, *(NOON + timedelta(hours=hour) for hour in range(4))])

    def random_list(factory) -> list | None:
        return rng.choice(
            [None, *([factory() for _ in range(count)] for count in range(4))]
        )

    def random_target_id(count: int) -> int | None:
        return 1 if rng.random() < 1 / 3 else rng.choice([None, *range(1, count + 3)])

    def random_decision() -> dict:
        corrections = random_list(
            lambda: {
                "corrected_by": rng.choice(users),
                "corrected_at": random_timestamp(),
                "note": " ",
            }
        )
        return random_verdict() | {
            "decided_by": rng.choice(users),
            "decided_at": random_timestamp(),
            "corrections": corrections,
        }

    def random_verdict() -> dict:
        return {
            "stage": rng.choice(["dp", "dp", "regional", "other", None]),
            "verdict": rng.choice(["valide", "rejete", "rejete", None]),
            "reason": rng.choice(["Trop haut", " ", None]),
        }

    def random_change_request() -> dict:
        state = rng.choice(["en_attente", "traite", None])
        return {
            "recipient": rng.choice(users),
            "request_state": state,
            "requested_at": random_timestamp(),
        }

    def random_form_value() -> dict:
        return {
            "type_code": rng.choice([*type_codes, None]),
            "value": rng.choice([1.5, 7, 0, -1, None]),
        }

    def random_form() -> dict:
        return {
            "centre": rng.choice(["C1", "C1", "C2", "C9", None]),
            "month": rng.choice(
                [
                    "2001-01-01",
                    "2001-01-01",
                    "2002-01-01",
                    "2026-03-01",
                    "2026-02-30",
                    None,
                ]
            ),
            "data_type": rng.choice(
                ["indicateurs", "indicateurs", "reclamations", "autre"]
            ),
            "submit": rng.choice([True, False, None]),
            "values": random_list(random_form_value),
        }

    payload_factories = {
        "SAISIE": random_form,
        "DECISION": random_verdict,
        "CORRECTION": lambda: {
            "value": rng.choice([1, 1.0005, -2.5, "beaucoup", None])
        },
        "DEMANDE_MODIF": lambda: {"recipient": rng.choice(users), "note": "À revoir"},
        **dict.fromkeys(
            [
                "SOUMISSION",
                "RESOUMISSION",
                "FIN_MODIF",
                "TRANSFERT",
                "FIN_TRANSFERT",
                "SUPPRESSION",
            ],
            dict,
        ),
    }
    tables = {
        "entry_batches": [
            make_batch(
                batch_id,
                period_month=date(2000 + batch_id, 1, 1),
                created_by=rng.choice(users[:-1]),
                created_at=random_timestamp(),
                transfers=random_list(
                    lambda: {
                        "sent_at": random_timestamp(),
                        "is_done": rng.choice([True, False, None]),
                    }
                ),
                change_requests=random_list(random_change_request),
            )
            for batch_id in range(1, 61)
        ],
        "entry_lines": [
            make_line(
                line_id,
                random_target_id(60) or 2,
                rng.choice([*LINE_STATES, "valide_regional", None]),
                rng.choice(type_codes),
            )
            | {
                "raw_value": rng.choice([1, None]),
                "modified_at": random_timestamp(),
                "decisions": random_list(random_decision),
            }
            for line_id in range(1, 201)
        ],
        "app_actions": [
            command(
                action,
                rng.choice(users),
                payload_factories[action]() or None,
                action_id=action_id,
                acted_at=random_timestamp(),
            )
            | {"batch_id": random_target_id(60), "line_id": random_target_id(100)}
            for action_id, action in zip(
                rng.sample(range(10**6), 6000),
                rng.choices(list(payload_factories), k=6000),
                strict=True,
            )
        ],
    }
    return write_inputs(tmp_path_factory.mktemp("inputs"), tables | REFERENCE_TABLES)


@pytest.fixture
def apply(spark, inputs_of, warehouse):
    """Provide a function that runs a job against the test warehouse and returns the resulting entry tables."""

    def run_job(query, batches, lines, commands):
        input_dir = inputs_of(
            entry_batches=batches,
            entry_lines=lines,
            app_actions=commands,
            **REFERENCE_TABLES
        )
        query(spark, input_dir, warehouse.root)
        return resolve_current_entries(warehouse, Inputs(spark, input_dir))

    return run_job


def test_deleted_batch_id_is_not_reused(apply):
    form = {"centre": "C1", "month": "2026-01-01", "data_type": "indicateurs"}
    commands = [command("SUPPRESSION", batch_id=1), command("SAISIE", given=form)]
    assert apply(entries.drafts_purge, [make_batch(1)], [], commands).batches.isEmpty()
    assert collect_sorted(
        apply(entries.entries_merge, [make_batch(1)], [], commands).batches, "batch_id"
    ) == [2]


def test_only_recipient_can_close_change_request(apply):
    commands = [
        command("DEMANDE_MODIF", "region", {"recipient": name}, batch_id=1)
        for name in ("agent", "chief")
    ]
    entry_tables = apply(
        entries.handoffs_apply,
        [make_batch(1)],
        [],
        [*commands, command("FIN_MODIF", "agent", batch_id=1)],
    )
    assert collect_sorted(
        entry_tables.handoffs, "recipient", "request_state", "closed_at"
    ) == [
        ("agent", "traite", NOON),
        ("chief", "en_attente", None),
    ]
