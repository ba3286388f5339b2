"""Rules for classifying sensor labels and range-checking values. A site can override them in a TOML file:

[logger_roots]
spare = "PMAC_SPARE"

[logger]
kind_words.DEBIT = ["debit", "flow", "forage"]

[scada]
limits.PRESSION = [16, 80]
"""

import tomllib
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, is_dataclass, replace
from pathlib import Path
from typing import Any

SCADA_SOURCE = "PCWIN"


@dataclass(frozen=True)
class FeedRules:
    """Classification and validation rules for one sensor feed.

    Keywords match as substrings of the lower-cased label, including any trailing space. Units must match exactly.
    Kinds are tried in the order given. `limits` maps a kind to its normal maximum and absolute limit: a value below 0
    or above the normal maximum is suspect, and one whose magnitude exceeds the absolute limit is rejected. Kinds
    missing from `limits` are not range-checked.
    """

    kind_words: Mapping[str, Sequence[str]]
    kind_units: Mapping[str, Sequence[str]]
    upstream_words: Sequence[str]
    downstream_words: Sequence[str]
    limits: Mapping[str, Sequence[float]]


@dataclass(frozen=True)
class SensorRules:
    """Rules for the logger and SCADA feeds, plus the mapping from logger root directory to source code."""

    logger_roots: Mapping[str, str]
    logger: FeedRules
    scada: FeedRules

    @property
    def sources(self) -> tuple[str, ...]:
        """The valid `source_code` values for a reading."""
        return (*self.logger_roots.values(), SCADA_SOURCE)


# Default keywords for logger headers and SCADA labels. Loggers measure pressure in metres, and SCADA in bar.
DEFAULT_RULES = SensorRules(
    logger_roots={"live": "PMAC_LIVE", "archive": "PMAC_ARCHIVE"},
    logger=FeedRules(
        kind_words={
            "PRESSION": ("press", "aval", "amont", "inlet", "outlet"),
            "DEBIT": (
                "debit",
                "débit",
                "flow",
                "deb ",
                "entree",
                "entrée",
                "ent ",
                "sor",
                "st ",
            ),
            "INDEX": ("index", "compteur"),
            "VOLUME": ("vol",),
        },
        kind_units={
            "PRESSION": ("m", "bar", "mbar"),
            "DEBIT": ("cum/hr", "m3/hr", "m3/h", "l/s", "cuft/hr", "ft3/hr"),
            "INDEX": ("m3", "cum"),
        },
        upstream_words=("amont", "inlet", "entree", "entrée", "ent ", "in "),
        downstream_words=("aval", "outlet", "sortie", "sor ", "st ", "out "),
        limits={
            "PRESSION": (200, 500),
            "DEBIT": (5_000, 50_000),
            "INDEX": (999_999_999_999, 999_999_999_999),
        },
    ),
    scada=FeedRules(
        kind_words={
            "PRESSION": ("press",),
            "DEBIT": ("debit", "débit", "flow"),
            "INDEX": ("comptage", "index", "cumul"),
        },
        kind_units={
            "PRESSION": ("m", "bar", "mbar"),
            "DEBIT": ("m3/h", "m3/hr", "l/s", "cum/hr"),
        },
        upstream_words=("amont", "inlet", "entree", "entrée"),
        downstream_words=("aval", "outlet", "sortie"),
        limits={
            "PRESSION": (20, 100),
            "DEBIT": (5_000, 50_000),
            "INDEX": (999_999_999_999, 999_999_999_999),
            "VOLUME": (100_000, 1_000_000),
        },
    ),
)


def read_rules(path: str) -> SensorRules:
    """Return the default rules with overrides from a TOML file applied. An unknown setting raises `ValueError`."""
    return _apply_override(
        DEFAULT_RULES, tomllib.loads(Path(path).read_text(encoding="utf-8"))
    )


def _apply_override(default: Any, override: Any) -> Any:
    if is_dataclass(default):
        if unknown_keys := override.keys() - vars(default).keys():
            raise ValueError(f"Unknown sensor rules: {', '.join(sorted(unknown_keys))}")
        return replace(
            default,
            **{
                name: _apply_override(getattr(default, name), value)
                for name, value in override.items()
            },
        )
    return {**default, **override} if isinstance(default, Mapping) else override
