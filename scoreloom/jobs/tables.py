"""Schemas and readers for the jobs' input tables."""

from __future__ import annotations

import json
from dataclasses import dataclass
from functools import cached_property
from urllib.parse import quote

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from scoreloom import files
from scoreloom.frames import collect_bounded
from scoreloom.models.base import Model
from scoreloom.plugins import Plugins
from scoreloom.sources.connections import SparkConnection
from scoreloom.sources.dictionaries import CodeDictionary
from scoreloom.store.entries import ARCHIVE_SCHEMA, LIVE_SCHEMA
from scoreloom.store.reader import TableStore

SCHEMAS = {
    "encounters": (
        "line_id bigint, eid bigint, person_id string, month_of_birth string, year_of_birth string, "
        "admit_date string, discharge_date string, drg string, group_code string, recorded_at timestamp_ntz"
    ),
    "diagnoses": "line_id bigint, eid bigint, seq_id int, poa string, code string, recorded_at timestamp_ntz",
    "lab_results": (
        "result_id bigint, eid bigint, test_code string, result_value double, abnormal boolean, "
        "charge decimal(10,2), service_date date, taken_at timestamp_ntz, remark string"
    ),
    "feature_records": "feature_id bigint, eid bigint, features string, recorded_at timestamp_ntz",
    "outcomes": "eid bigint, died boolean, total_cost double",
    "code_rules": "dict_name string, code string, rule_json string",
    "scoring_models": (
        "model_name string, model_type string, coefficients string, correction_factor double, pmml string"
    ),
    "flow_steps": (
        "step_id bigint, flow_name string, step_number int, step_name string, step_class string, "
        "params string, description string"
    ),
    "step_runs": (
        "step_run_id bigint, job_id bigint, step_id bigint, status string, started_at timestamp_ntz, "
        "ended_at timestamp_ntz, is_archived boolean, is_deleted boolean"
    ),
    "step_records": LIVE_SCHEMA,
    "archived_records": ARCHIVE_SCHEMA,
    "flow_files": "file_name string, content string",
    "clinic_messages": "line_id bigint, file_name string, eid bigint, message string",
    "pmml_documents": "model_name string, pmml string",
}

MAX_MODELS = 10_000

# Connection name that flows use to query the clinical tables as a database.
WAREHOUSE = "warehouse"


@dataclass(frozen=True)
class Tables:
    """Reader for a folder with one Parquet table, `<name>.parquet`, per entry in `SCHEMAS`."""

    spark: SparkSession
    folder: str

    def read(self, name: str) -> DataFrame:
        """Read the named table with its declared schema."""
        return self.spark.read.schema(SCHEMAS[name]).parquet(
            files.resolve_path(self.folder, f"{name}.parquet")
        )

    def dictionary(self, name: str) -> CodeDictionary:
        """Load the named code dictionary."""
        return CodeDictionary(
            self.read("code_rules").filter(F.col("dict_name") == name)
        )

    @cached_property
    def stored_models(self) -> dict[str, Row]:
        """Stored model definitions, keyed by model name."""
        rows = collect_bounded(self.read("scoring_models"), MAX_MODELS, "models")
        return {
            row.model_name: row for row in sorted(rows, key=lambda row: row.model_name)
        }

    def stored_pmml(self) -> dict[str, str]:
        """Return the non-null PMML documents of the stored models, keyed by model name."""
        return {
            name: definition.pmml
            for name, definition in self.stored_models.items()
            if definition.pmml is not None
        }

    def uploaded_pmml(self) -> dict[str, str]:
        """Return additional PMML documents by model name, as they would be uploaded to a model server.

        Null documents become empty strings.
        """
        return dict(
            sorted(
                collect_bounded(
                    self.read("pmml_documents").fillna(""), MAX_MODELS, "models"
                )
            )
        )

    def model(self, name: str, plugins: Plugins | None = None) -> Model:
        """Build a model from its stored definition. Its type must be built in or registered in `plugins`."""
        if name not in self.stored_models:
            raise ValueError(
                f"Unknown model {name!r}; the stored ones are {list(self.stored_models)}"
            )
        definition = self.stored_models[name]
        parameters = json.loads(definition.coefficients)
        if definition.model_type == "PMML":
            parameters = {"document": definition.pmml}
        elif definition.model_type == "Log-linear regression":
            parameters = {
                "coefficients": parameters,
                "correction_factor": definition.correction_factor,
            }
        return (plugins or Plugins()).models.get(definition.model_type)(parameters)

    def store(self, with_archive: bool = False) -> TableStore:
        """Return a read-only store of the records from previous runs."""
        archive_df = self.read("archived_records") if with_archive else None
        return TableStore(
            self.read("flow_steps"),
            self.read("step_runs"),
            self.read("step_records"),
            archive_df,
        )

    def flow_folder(self, output_dir: str) -> str:
        """Write the files referenced by stored flows, such as dictionaries, to the new folder `output_dir`."""
        for file_name, content in self.read("flow_files").toLocalIterator():
            files.write_text(
                self.spark, f"{output_dir}/{quote(file_name, safe=' ')}", content
            )
        return output_dir

    def connections(
        self, *names: str, normalize: bool = True
    ) -> dict[str, SparkConnection]:
        """Expose the named tables through the `WAREHOUSE` connection."""
        return {
            WAREHOUSE: SparkConnection(
                {name: self.read(name) for name in names}, normalize
            )
        }
