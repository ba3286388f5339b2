"""Read the data entry application's database into the `entry_batches` and `entry_lines` input tables.

User codes are login names, type codes come unchanged from the source, and a centre's id is its `unit_id`.
"""

import tomllib
from collections.abc import Callable, Mapping
from dataclasses import dataclass
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from mainsight.operators.core.frames import union_all
from mainsight.session import materialize_as_table
from mainsight.sources.schemas import SCHEMAS

# Select expressions for each source table, aliasing its columns to the names used in the input schemas.
SOURCE_COLUMNS = {
    "utilisateurs": "id_utilisateur user_id, username",
    "ref_periode": "id_periode period_id, make_date(annee,mois,1) period_month",
    "ref_type_indicateur": "id_type_indicateur type_id, code_indicateur type_code",
    "ref_type_reclamation": "id_type_reclamation type_id, code_type type_code",
    "lot_saisie": """id_lot batch_id, id_centre centre_id, id_periode period_id, type_donnees data_type,
        cree_par created_by, date_creation created_at, date_soumission submitted_at""",
    "transfert_agent": """id_transfert item_id, id_lot batch_id, id_admin_dp sent_by, commentaire note,
        date_transfert sent_at, traite is_done""",
    "demande_modification": """id_demande item_id, id_lot batch_id, id_demandeur requested_by,
        id_destinataire recipient, commentaire note, statut request_state, date_demande requested_at""",
    "donnee_saisie": "id_donnee line_id, id_lot batch_id, statut line_state, date_modification modified_at",
    "saisie_indicateur": "id_donnee line_id, id_type_indicateur type_id, valeur_indicateur raw_value",
    "saisie_reclamation": """id_donnee line_id, id_type_reclamation type_id, valeur_brute raw_value,
        nombre_reclamations complaint_count, temps_moyen_coupure_h outage_hours,
        delai_moyen_traitement_j handling_days, commentaire_autre other_note""",
    "validation": """id_validation item_id, id_donnee line_id, niveau stage, decision verdict, commentaire reason,
        valide_par decided_by, date_validation decided_at""",
    "correction": """id_correction correction_id, id_validation decision_id, id_utilisateur corrected_by,
        date_correction corrected_at, commentaire note""",
    "detail_correction": """id_detail item_id, id_correction correction_id, champ_modifie field_name,
        ancienne_valeur old_text, nouvelle_valeur new_text""",
}
_USER_COLUMNS = {
    "created_by",
    "sent_by",
    "requested_by",
    "recipient",
    "decided_by",
    "corrected_by",
}


@dataclass(frozen=True)
class EntryDatabase:
    """Connection settings. `options` holds Spark's JDBC `url` and credentials."""

    options: Mapping[str, str]
    schema: str = "app_staging"
    user_schema: str = "app_auth"
    connections: int = 8

    @classmethod
    def from_toml(cls, path: str) -> "EntryDatabase":
        """Load the settings from a TOML file with the field names as keys and an `[options]` section."""
        return cls(**tomllib.loads(Path(path).read_text(encoding="utf-8")))

    def table(self, spark: SparkSession, name: str) -> DataFrame:
        """Read a table in up to `connections` parallel partitions by id. The first and last are unbounded."""
        qualified_name = (
            f"{self.user_schema if name == 'utilisateurs' else self.schema}.{name}"
        )
        id_column = SOURCE_COLUMNS[name].split()[0]
        min_id, max_id = self.read(
            spark,
            query=f"SELECT min({id_column}) AS low, max({id_column}) AS high FROM {qualified_name}",
        ).first()
        partition_options = {
            "partitionColumn": id_column,
            "lowerBound": min_id,
            "upperBound": max_id,
            "numPartitions": self.connections,
        }
        return self.read(
            spark,
            dbtable=qualified_name,
            **({} if min_id == max_id else partition_options),
        )

    def read(self, spark: SparkSession, **extra_options: object) -> DataFrame:
        return (
            spark.read.format("jdbc")
            .options(**self.options, **extra_options, preferTimestampNTZ="true")
            .load()
        )


def read_entry_database(
    spark: SparkSession, database: EntryDatabase
) -> dict[str, DataFrame]:
    """Read a full export of both input tables, materialized so that every step of a job sees the same rows."""
    tables = build_entry_inputs(lambda name: database.table(spark, name))
    return {name: materialize_as_table(df) for name, df in tables.items()}


def build_entry_inputs(read_table: Callable[[str], DataFrame]) -> dict[str, DataFrame]:
    """Build both input tables from the source tables, nesting history records as arrays ordered by id."""

    def load_source(name: str) -> DataFrame:
        df = read_table(name).selectExpr(
            *" ".join(SOURCE_COLUMNS[name].split()).split(", ")
        )
        for column in sorted(_USER_COLUMNS.intersection(df.columns)):
            with_username = df.join(
                load_source("utilisateurs").withColumnRenamed("user_id", column),
                column,
                "left",
            )
            df = with_username.withColumn(column, F.col("username")).select(df.columns)
        return df

    correction_details = (
        load_source("correction")
        .join(load_source("detail_correction"), "correction_id")
        .drop("correction_id")
    )
    corrections = _collect_nested(
        correction_details, "decision_id", "corrections"
    ).withColumnRenamed("decision_id", "item_id")
    decisions = _collect_nested(
        load_source("validation").join(corrections, "item_id", "left"),
        "line_id",
        "decisions",
    )
    line_values = union_all(
        load_source(f"saisie_{entry_type}").join(
            load_source(f"ref_type_{entry_type}"), "type_id"
        )
        for entry_type in ("indicateur", "reclamation")
    )
    inputs = {
        "entry_lines": load_source("donnee_saisie")
        .join(line_values, "line_id")
        .join(decisions, "line_id", "left"),
        "entry_batches": load_source("lot_saisie")
        .join(load_source("ref_periode"), "period_id")
        .join(
            _collect_nested(load_source("transfert_agent"), "batch_id", "transfers"),
            "batch_id",
            "left",
        )
        .join(
            _collect_nested(
                load_source("demande_modification"), "batch_id", "change_requests"
            ),
            "batch_id",
            "left",
        ),
    }
    return {
        name: df.select(
            *(
                F.col(field.name).cast(field.dataType)
                for field in StructType.fromDDL(SCHEMAS[name])
            )
        )
        for name, df in inputs.items()
    }


def _collect_nested(df: DataFrame, parent_key: str, output_column: str) -> DataFrame:
    sortable_item = F.struct(
        "item_id", F.struct(*df.drop("item_id", parent_key).columns).alias("item")
    )
    return df.groupBy(parent_key).agg(
        F.sort_array(F.collect_list(sortable_item))["item"].alias(output_column)
    )
