"""Tests for command queue replay against a sequential reference model, and for merging exports into current state."""

import json
import random
from copy import deepcopy
from datetime import date, datetime, timedelta
from pathlib import Path
from mainsight.operators.entries.states import LINE_STATES
from mainsight.plans.entry_state import resolve_current_entries
from mainsight.queries import entries, figures
from mainsight.sources.inputs import Inputs
from mainsight.storage.warehouse import PIECES_SETTING
from tests.building import at, make_batch, command, make_line, collect_sorted
from tests.comparing import assert_same_rows, collect_rows
from tests.test_entry_commands import REFERENCE_TABLES, NOON, ROLES

BATCH_KEY = ("centre_id", "period_month", "data_type")


class ReferenceWorkflow:
    """Pure-Python reference implementation that applies workflow commands sequentially to dictionaries."""

    def __init__(self, batches: list[dict], lines: list[dict]):
        self.batches = [
            deepcopy(batch) | {"lines": [], "transfers": 0, "requests": []}
            for batch in batches
        ]
        self.action_id, self.timeline = None, []
        for line in deepcopy(lines):
            self.named(line["batch_id"])["lines"].append(line)

    def named(self, batch_id: int) -> dict | None:
        return next(
            (batch for batch in self.batches if batch["batch_id"] == batch_id), None
        )

    def apply(self, action: dict) -> None:
        action_code = action["action_code"]
        payload = json.loads(action["details"] or "{}")
        now = action["acted_at"]
        user, self.action_id = action["user_code"], action["action_id"]
        matching_lines = (
            line
            for batch in self.batches
            for line in batch["lines"]
            if line["line_id"] == action["line_id"]
        )
        if action_code == "SAISIE":
            self.enter(payload, user, now)
        elif action_code in ("DECISION", "CORRECTION"):
            for line in matching_lines:
                (
                    self.decide(line, payload, now)
                    if action_code == "DECISION"
                    else self.correct(line, payload["value"], user, now)
                )
        elif batch := self.named(action["batch_id"]):
            self.on_batch(batch, action_code, payload, user, now)

    def enter(self, form: dict, user: str, now: datetime) -> None:
        if user not in ROLES:
            return
        month = date.fromisoformat(form["month"]).replace(day=1)
        batch = next(
            (batch for batch in self.batches if batch["period_month"] == month), None
        )
        if batch is None:
            batch = make_batch(
                None,
                period_month=month,
                created_by=user,
                lines=[],
                transfers=0,
                requests=[],
            )
            self.batches.append(batch)
        batch |= {"submitted_at": now} if form["submit"] else {}
        state = (
            "brouillon"
            if not form["submit"]
            else "valide_dp" if user in ("chief", "root") else "soumis"
        )
        for item in (item for item in form["values"] if item["value"] > 0):
            if all(line["type_code"] != item["type_code"] for line in batch["lines"]):
                batch["lines"].append(
                    make_line(None, None, None, item["type_code"], decisions=[])
                )
            line = next(
                line
                for line in batch["lines"]
                if line["type_code"] == item["type_code"]
            )
            self.move(line, state, now, raw_value=float(item["value"]))

    def move(self, line: dict, state: str, now: datetime, **updates) -> None:
        if state != line["line_state"]:
            transition_times = line.setdefault("moved_at", [])
            hours_waited = (
                (now - transition_times[-1]) / timedelta(hours=1)
                if transition_times
                else None
            )
            transition_times.append(now)
            self.timeline.append(
                (
                    self.action_id,
                    line["line_id"],
                    len(transition_times),
                    line["line_state"],
                    state,
                    hours_waited,
                )
            )
        line |= {"line_state": state, "modified_at": now, **updates}
        if state.startswith(("valide_", "rejete_")):
            line["decisions"].append(
                {"verdict": state[:6], "decided_at": now, "corrections": []}
            )

    def decide(self, line: dict, payload: dict, now: datetime) -> None:
        decided_prefixes = (
            ("valide_", "rejete_")
            if payload["stage"] == "dp"
            else ("valide_regional", "rejete_regional")
        )
        if not (line["line_state"] or "").startswith(decided_prefixes) and (
            payload["verdict"] == "valide" or payload["reason"]
        ):
            self.move(line, f"{payload['verdict']}_{payload['stage']}", now)

    def correct(
        self, line: dict, value: float | None, user: str, now: datetime
    ) -> None:
        if value is None:
            return
        if line["decisions"] and (
            line["raw_value"] is None or abs(line["raw_value"] - value) >= 0.001
        ):
            target_decision = max(
                reversed(line["decisions"]),
                key=lambda decision: (
                    decision["verdict"] == "rejete",
                    decision["decided_at"],
                ),
            )
            target_decision["corrections"].append(value)
        line |= {"raw_value": value, "modified_at": now}
        if user == "region" and line["line_state"] == "valide_regional":
            self.move(line, "valide_regional", now)

    def on_batch(
        self, batch: dict, action_code: str, payload: dict, user: str, now: datetime
    ) -> None:
        is_administrator, transitions = user in ("chief", "root"), {}
        if action_code in ("SOUMISSION", "RESOUMISSION"):
            target_state = (
                "valide_dp"
                if action_code == "RESOUMISSION" and is_administrator
                else "soumis"
            )
            transitions = dict.fromkeys(
                {"brouillon", "rejete_dp", "rejete_regional", "soumis"}
                - {target_state},
                target_state,
            )
            batch["submitted_at"] = now
        elif action_code == "DEMANDE_MODIF":
            transitions = {
                "valide_regional": (
                    "modif_admin_dp"
                    if payload["recipient"] == "chief"
                    else "modif_agent_dp"
                )
            }
            batch["requests"].append(payload["recipient"])
            if line_ids := payload.get("line_ids"):
                reopened_state = transitions.pop("valide_regional")
                for line in (
                    line
                    for line in batch["lines"]
                    if line["line_id"] in line_ids
                    and line["line_state"] != reopened_state
                ):
                    self.move(line, reopened_state, now)
        elif action_code == "FIN_MODIF":
            transitions = (
                {"modif_admin_dp": "valide_dp"}
                if is_administrator
                else {"modif_agent_dp": "soumis"}
            )
            batch["requests"] = [
                recipient for recipient in batch["requests"] if recipient != user
            ]
        elif action_code in ("TRANSFERT", "FIN_TRANSFERT"):
            batch["transfers"] = (
                batch["transfers"] + 1 if action_code == "TRANSFERT" else 0
            )
        elif action_code == "SUPPRESSION" and all(
            line["line_state"] == "brouillon" for line in batch["lines"]
        ):
            self.batches.remove(batch)
        for line in (
            line for line in batch["lines"] if line["line_state"] in transitions
        ):
            self.move(line, transitions[line["line_state"]], now)


def make_form(month: str, submit: bool, *values: dict) -> dict:
    return {
        "centre": "C1",
        "month": month,
        "data_type": "indicateurs",
        "submit": submit,
        "values": list(values),
    }


def generate_random_tables(rng: random.Random) -> tuple[list, list, list]:
    """Generate random batches (two per month), their lines (many in draft state) and a queue of mixed commands."""
    users = [*ROLES, "deleted"]
    type_codes = ["FUITES", "COUPURES", "DUREE"]

    def random_timestamp() -> datetime:
        return NOON + timedelta(hours=rng.randrange(5))

    def random_decisions() -> list:
        verdicts = rng.choices(["valide", "rejete"], k=rng.randrange(3))
        return [
            {"verdict": verdict, "decided_at": random_timestamp(), "corrections": []}
            for verdict in verdicts
        ]

    def random_form_values() -> list:
        return [
            {"type_code": rng.choice(type_codes), "value": rng.choice([0, 2, 3.5])}
            for _ in range(rng.randrange(3))
        ]

    payload_factories = {
        "SAISIE": lambda: make_form(
            f"{rng.randrange(2000, 2070)}-01-15",
            rng.random() < 0.4,
            *random_form_values(),
        ),
        "DECISION": lambda: {
            "stage": rng.choice(["dp", "regional"]),
            "verdict": rng.choice(["valide", "rejete"]),
            "reason": rng.choice(["Trop haut", "Trop bas", None]),
        },
        "CORRECTION": lambda: {"value": rng.choice([1.0, 1.0005, 2.0, None])},
        "DEMANDE_MODIF": lambda: {"recipient": rng.choice(users)},
    }
    codes_without_payload = [
        "SOUMISSION",
        "RESOUMISSION",
        "FIN_MODIF",
        "TRANSFERT",
        "FIN_TRANSFERT",
        "LOGIN",
        *["SUPPRESSION"] * 2,
    ]
    batches = [
        make_batch(batch_id, period_month=date(2000 + batch_id // 2, 1, 1))
        for batch_id in range(120)
    ]
    lines = [
        make_line(
            line_id,
            rng.randrange(120),
            rng.choice([*LINE_STATES, None, *["brouillon"] * 9]),
            rng.choice(type_codes),
        )
        | {
            "raw_value": rng.choice([1.0, None]),
            "modified_at": None,
            "decisions": random_decisions(),
        }
        for line_id in range(200)
    ]
    actions = [
        command(
            action_code,
            rng.choice(users),
            payload_factories.get(action_code, dict)() or None,
            acted_at=random_timestamp(),
        )
        | {"batch_id": rng.randrange(125), "line_id": rng.randrange(205)}
        for action_code in rng.choices(
            [*payload_factories, *payload_factories, *codes_without_payload], k=2000
        )
    ]
    return batches, lines, actions


def test_mixed_command_queue_matches_sequential_replay(spark, inputs_of, warehouse):
    batches, lines, actions = generate_random_tables(random.Random(5))
    model = ReferenceWorkflow(batches, lines)
    for action in actions:
        model.apply(action)
    remaining_ids = [batch["batch_id"] for batch in model.batches]
    assert None in remaining_ids and any(
        batch_id not in remaining_ids and batch_id + 1 not in remaining_ids
        for batch_id in range(0, 120, 2)
    )

    def count_corrections(line: dict) -> int:
        return sum(len(decision["corrections"]) for decision in line["decisions"])

    inputs = inputs_of(
        entry_batches=batches,
        entry_lines=lines,
        app_actions=actions[::-1],
        **REFERENCE_TABLES,
    )
    line_columns = ("type_code", "line_id", "line_state", "raw_value", "modified_at")
    expected_lines = [
        (batch, line) for batch in model.batches for line in batch["lines"]
    ]
    assert_same_rows(
        collect_rows(
            entries.workflow_replay(spark, inputs, warehouse.root).drop("batch_state")
        ),
        [
            (
                *map(batch.get, BATCH_KEY),
                *map(line.get, line_columns),
                len(line["decisions"]),
                count_corrections(line),
            )
            for batch, line in expected_lines
        ],
    )

    paths_before = sorted(Path(warehouse.root).rglob("*"))
    overview_df = entries.workflow_views_publish(spark, inputs, warehouse.root)
    assert sorted(Path(warehouse.root).rglob("*")) == paths_before
    assert_same_rows(
        collect_rows(overview_df.drop("batch_state", "waiting_for")),
        [
            (
                *map(batch.get, (*BATCH_KEY, "batch_id", "created_by", "submitted_at")),
                len(batch["lines"]),
                sum(
                    decision["verdict"] == "rejete"
                    for line in batch["lines"]
                    for decision in line["decisions"]
                ),
                sum(map(count_corrections, batch["lines"])),
                batch["transfers"],
                len(batch["requests"]),
            )
            for batch in model.batches
        ],
    )
    corrections_sql = "SELECT line_id, decision_position, correction_position, new_text FROM correction_history"
    assert_same_rows(
        collect_rows(spark.sql(corrections_sql)),
        [
            (line["line_id"], decision_position, correction_position, str(value))
            for _, line in expected_lines
            for decision_position, decision in enumerate(line["decisions"], 1)
            for correction_position, value in enumerate(decision["corrections"], 1)
        ],
    )
    timeline_df = entries.line_state_timeline(spark, inputs, warehouse.root)
    exported_id_expr = f"if(line_id < {len(lines)}, line_id, NULL)"
    changes_df = timeline_df.selectExpr(
        "action_id",
        exported_id_expr,
        "change_no",
        "old_state",
        "new_state",
        "hours_waited",
    )
    assert_same_rows(collect_rows(changes_df), model.timeline)
    pending_per_batch = collect_sorted(
        overview_df.filter("batch_state = 'soumis' AND created_by = 'agent'"),
        "waiting_for",
    )
    assert pending_per_batch and all(
        "dp_review:chief" in pending for pending in pending_per_batch
    )


def test_later_export_is_merged_into_current_state(
    spark, inputs_of, warehouse, request
):
    spark.conf.set(PIECES_SETTING, "3")
    request.addfinalizer(lambda: spark.conf.unset(PIECES_SETTING))
    approval = {"stage": "regional", "verdict": "valide"}
    batches = [make_batch(1), make_batch(2, centre_id=2)]
    lines = [
        make_line(1, 1, "soumis", raw_value=1),
        make_line(2, 1, "soumis", "DUREE"),
        make_line(3, 2, "brouillon"),
    ]
    actions = [
        command("DECISION", "region", approval, line_id=1),
        command("SUPPRESSION", batch_id=2),
        command(
            "SAISIE",
            given=make_form("2026-03-01", False, {"type_code": "FUITES", "value": 9}),
        ),
    ]
    first_export = inputs_of(
        entry_batches=batches,
        entry_lines=lines,
        app_actions=actions,
        **REFERENCE_TABLES,
    )
    entries.workflow_replay(spark, first_export, warehouse.root)

    # ID collision: the replay assigned batch ID 3 and line ID 4 to the form, but the source app used them for other rows.
    batches += [make_batch(3, period_month=date(2026, 2, 1))]
    lines += [make_line(4, 3, "valide_dp", raw_value=4), make_line(5, 2, "brouillon")]
    lines[0] |= {"raw_value": 7, "modified_at": at("2026-03-01")}
    lines[1] |= {"line_state": "valide_dp", "modified_at": at("2026-04-02")}
    actions += [command("DECISION", "region", approval, line_id=4)]
    second_export = inputs_of(
        entry_batches=batches,
        entry_lines=lines,
        app_actions=actions,
        **REFERENCE_TABLES,
    )
    entries.decisions_apply(spark, second_export, warehouse.root)

    current_entries = resolve_current_entries(warehouse, Inputs(spark, second_export))
    assert collect_sorted(
        current_entries.lines, "line_id", "batch_id", "line_state", "raw_value"
    ) == [
        (1, 1, "valide_regional", 1),
        (2, 1, "valide_dp", None),
        (4, 3, "valide_regional", 4),
        (6, 4, "brouillon", 9),
    ]
    expected_states = [
        (1, "en_cours_validation_regional"),
        (3, "valide_regional"),
        (4, "brouillon"),
    ]
    assert (
        collect_sorted(current_entries.batches, "batch_id", "batch_state")
        == expected_states
    )
    assert collect_sorted(current_entries.decisions, "line_id") == [1, 4]
    assert collect_sorted(
        warehouse.snapshots("workflow", "outdated_exported_rows").read(), "line_id"
    ) == [1]
    assert collect_sorted(
        figures.approved_entries_load(spark, second_export, warehouse.root), "line_id"
    ) == [1, 4]
