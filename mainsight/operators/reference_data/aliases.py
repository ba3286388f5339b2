"""Convert accepted name suggestions into aliases for zones, centres and types.

A choice is a row selected from `suggestions.suggest_name_matches`: `list_name`, `unmatched_name` and `suggested_code`.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from mainsight.functions.logic import first_match
from mainsight.functions.text import folded
from mainsight.operators import lists

CHOICE_COLUMNS = ("list_name", "unmatched_name", "suggested_code")
# Sectors have no aliases; they are matched only on their two names.
LISTS_WITH_ALIASES = ("zone", "centre", *lists.DATA_TYPES)

_NAME_KEY = ["list_name", "unmatched_name"]


def select_unambiguous_matches(
    suggestions: DataFrame, known_spellings: DataFrame, max_distance: int
) -> DataFrame:
    """Select the suggestions that look like simple typos, given the output of `get_known_spellings`.

    The suggested member must be within `max_distance`, be strictly closer than any other, and have a spelling with the
    same numbers as the unmatched name: `zone 13` is one edit away from `zone 12`, but is a different zone.
    """
    next_distance = F.lead("distance").over(
        Window.partitionBy(*_NAME_KEY).orderBy("suggestion_no")
    )
    with_tie_flag = suggestions.withColumn(
        "is_tied", F.col("distance").eqNullSafe(next_distance)
    )
    best_matches = with_tie_flag.filter(
        (F.col("suggestion_no") == 1)
        & (F.col("distance") <= max_distance)
        & ~F.col("is_tied")
    )
    name_numbers, spelling_numbers = (
        F.regexp_extract_all(column, F.lit("[0-9]+"), 0)
        for column in ("unmatched_name", "spelling")
    )
    join_condition = (
        (F.col("list_name") == F.col("scope"))
        & (F.col("suggested_code") == F.col("code"))
        & (name_numbers == spelling_numbers)
    )
    return (
        best_matches.join(known_spellings, join_condition, "left_semi")
        .filter(F.col("list_name").isin(*LISTS_WITH_ALIASES))
        .select(*CHOICE_COLUMNS)
    )


def validate_choices(
    choices: DataFrame, unmatched: DataFrame, known_spellings: DataFrame
) -> DataFrame:
    """Return one row per distinct choice and `alias` (a workbook spelling of its name), with a `reject_reason` if invalid.

    Only names from `unmatched_names` are accepted, so a choice cannot reassign a name that already matches a member.
    """
    distinct_choices = (
        choices.select(*CHOICE_COLUMNS)
        .withColumn("unmatched_name", folded("unmatched_name"))
        .distinct()
    )
    code_counts = distinct_choices.groupBy(_NAME_KEY).agg(
        F.count("suggested_code").alias("n_codes")
    )
    members = (
        known_spellings.select("scope", "code", F.lit(True))
        .distinct()
        .toDF("list_name", "suggested_code", "is_member")
    )
    enriched_choices = (
        distinct_choices.join(code_counts, _NAME_KEY, "left")
        .join(members, ["list_name", "suggested_code"], "left")
        .join(
            unmatched.select("scope", "name", "written").toDF(*_NAME_KEY, "alias"),
            _NAME_KEY,
            "left",
        )
    )
    reject_rules = [
        (~F.col("list_name").isin(*LISTS_WITH_ALIASES), "liste_sans_alias"),
        (F.col("is_member").isNull(), "code_inconnu"),
        (F.col("alias").isNull(), "nom_absent_ou_deja_reconnu"),
        (F.col("n_codes") > 1, "choix_contradictoires"),
    ]
    return enriched_choices.select(
        *CHOICE_COLUMNS, "alias", first_match(reject_rules).alias("reject_reason")
    )


def append_aliases(
    members: DataFrame, accepted_choices: DataFrame, list_column: str, code_column: str
) -> DataFrame:
    """Append the accepted aliases to the existing aliases of each member of `service_units` or `code_lists`."""
    new_aliases = accepted_choices.groupBy("list_name", "suggested_code").agg(
        F.sort_array(F.collect_set("alias"))
    )
    joined = members.join(
        new_aliases.toDF(list_column, code_column, "_added"),
        [list_column, code_column],
        "left",
    )
    merged_aliases = F.coalesce(F.array_union("aliases", "_added"), "aliases", "_added")
    return joined.withColumn("aliases", merged_aliases).select(members.columns)
