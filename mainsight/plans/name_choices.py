"""Accept suggested name matches as aliases and load the previously unmatched workbook rows that they resolve."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mainsight.operators.reference_data import aliases, suggestions
from mainsight.plans import balance_loads, figure_loads, reference_data
from mainsight.plans.runs import Run
from mainsight.session import materialize_as_table
from mainsight.sources.inputs import Inputs

REFUSED_CHOICES = "refused_choices"


def accept_choices(
    run: Run, inputs: Inputs, choices: DataFrame, unmatched: DataFrame | None = None
) -> int:
    """Upsert valid choices as aliases for all later loads, report the rejected ones and return their row count.

    `inputs` must hold the reference lists as delivered. A previously accepted name is still unmatched there, so
    choosing it again corrects the member it maps to. Rows loaded under the old member remain, as loads never delete.
    Pass `unmatched` to reuse the `unmatched_names` of `inputs` if they are already computed.
    """
    reference_lists = inputs.service_units, inputs.code_lists
    if unmatched is None:
        unmatched = suggestions.unmatched_names(inputs.workbook_cells, *reference_lists)
    validated = materialize_as_table(
        aliases.validate_choices(
            choices, unmatched, suggestions.get_known_spellings(*reference_lists)
        )
    )
    is_valid = F.col("reject_reason").isNull()
    run.together(
        lambda: run.warehouse.table("accepted_aliases").upsert(
            validated.filter(is_valid).drop("reject_reason")
        ),
        lambda: run.report(
            REFUSED_CHOICES, validated.filter(~is_valid).drop("alias").distinct()
        ),
    )
    return run.row_counts[REFUSED_CHOICES]


def reload_workbooks(run: Run, inputs: Inputs) -> None:
    """Reload the balance sheets and the provinces' workbooks with the accepted aliases. Only changes are written."""
    updated_inputs = reference_data.apply_reference_updates(run.warehouse, inputs)
    cells = updated_inputs.workbook_cells
    units = updated_inputs.service_units
    balance_run, workbooks_run = (
        Run(run.warehouse, feed, run.run_id) for feed in ("balance", "workbooks")
    )
    run.together(
        lambda: balance_loads.load_water_balance(balance_run, cells, units),
        lambda: figure_loads.load_workbook_cells(
            workbooks_run, cells, units, updated_inputs.code_lists
        ),
    )
