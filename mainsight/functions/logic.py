"""Column expressions for conditional logic and rule evaluation."""

from collections.abc import Iterable, Mapping
from typing import Any

from pyspark.sql import Column
from pyspark.sql import functions as F


def is_true(condition: Column | str) -> Column:
    """Evaluate the condition, treating null as false."""
    return F.coalesce(condition, F.lit(False))


def first_match(rules: Iterable[tuple[Column, Any]], default: Any = None) -> Column:
    """Return the result of the first matching `(condition, result)` rule, or `default` if none match."""
    first_rule, *remaining_rules = rules
    case_expr = F.when(*first_rule)
    for condition, result in remaining_rules:
        case_expr = case_expr.when(condition, result)
    return case_expr.otherwise(default)


def map_values(
    column: Column, mapping: Mapping[Any, Any], default: Any = None
) -> Column:
    """Map column values through a small static mapping, using `default` for unmapped values."""
    return first_match(
        ((column == key, value) for key, value in mapping.items()), default
    )


def true_condition_names(conditions: Mapping[str, Column]) -> Column:
    """Return an array with the names of the conditions that evaluate to true."""
    return F.array_compact(
        F.array(*(F.when(condition, name) for name, condition in conditions.items()))
    )
