"""Tests for site-specific overrides of sensor keywords, logger root directories and quality thresholds."""

import pytest

from mainsight.cli import main
from mainsight.sensor_rules import DEFAULT_RULES, read_rules
from tests.building import (
    make_landed_file,
    collect_sorted,
    make_point,
    make_series_file,
)

SITE_RULES_TOML = """
[logger_roots]
spare = "PMAC_SPARE"

[logger]
kind_words.DEBIT = ["forage"]
upstream_words = []
limits.DEBIT = [10, 100]
"""


def test_load_applies_site_overrides_and_falls_back_to_defaults(
    spark, inputs_of, warehouse, tmp_path
):
    (tmp_path / "site.toml").write_text(SITE_RULES_TOML)
    files = [
        make_landed_file(
            "spare/1.csv",
            make_series_file(
                "01/01/2026,5",
                "02/01/2026,50",
                "03/01/2026,500",
                label="Forage",
                unit="",
            ),
        ),
        make_landed_file(
            "live/1.csv", make_series_file("01/01/2026,50", label="Amont", unit="m")
        ),
    ]
    path_args = [
        "--inputs",
        inputs_of(landing_files=files, measure_points=[make_point()]),
        "--warehouse",
        warehouse.root,
    ]
    assert (
        main(
            [
                "load",
                *path_args,
                "--only",
                "logger",
                "--rules",
                str(tmp_path / "site.toml"),
            ],
            spark,
        )
        == 0
    )
    assert collect_sorted(
        warehouse.read("readings"), "source_code", "quality", "flow", "pressure"
    ) == [
        ("PMAC_LIVE", "GOOD", None, 50),
        ("PMAC_SPARE", "GOOD", 5, None),
        ("PMAC_SPARE", "SUSPECT", 50, None),
    ]


def test_read_rules_returns_defaults_for_empty_file_and_rejects_unknown_keys(tmp_path):
    path = tmp_path / "site.toml"
    path.write_text("")
    assert read_rules(path) == DEFAULT_RULES
    path.write_text("[scada]\nlimit.DEBIT = [1, 2]")
    with pytest.raises(ValueError, match="limit"):
        read_rules(path)
