"""Jobs that nest, merge and aggregate the clinical tables by encounter."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scoreloom import files
from scoreloom.jobs.cohorts import get_condition_labels, get_latest_encounters
from scoreloom.jobs.site_plugins import site_plugins
from scoreloom.jobs.tables import Tables
from scoreloom.operators.merging import MergeInput, concatenate, merge
from scoreloom.operators.nesting import nest, nest_in_pages
from scoreloom.operators.numbering import number_rows, number_per_key
from scoreloom.operators.picking import first_per_key
from scoreloom.operators.reshaping import indicators
from scoreloom.operators.scoring import score
from scoreloom.operators.transforms import apply_transform, aggregate_payloads_by_key
from scoreloom.records import to_keyed_records
from scoreloom.session import new_output_path
from scoreloom.sinks.json_files import write_json_lines


def collect_by_key(spark: SparkSession, folder: str) -> DataFrame:
    """Collect diagnoses by key in arrival order, and number the groups in lexicographic key order."""
    records = _read_diagnosis_records(Tables(spark, folder))
    # Sort only the keys to avoid shuffling the collected arrays.
    group_numbers = number_rows(
        records.select("common_id").dropna().distinct(), ["common_id"], "group_no"
    )
    groups = (
        nest(records)
        .join(group_numbers, "common_id", "left")
        .fillna(group_numbers.count() + 1, ["group_no"])
    )
    return groups.selectExpr(
        "group_no", "common_id", "data AS dx_list", "meta AS line_ids"
    )


def collect_by_key_nested(spark: SparkSession, folder: str) -> DataFrame:
    """Collect each key's lab results, oldest first, into a `lab_list` field that can be merged into a document."""
    lab_results = Tables(spark, folder).read("lab_results")
    records = to_keyed_records(
        lab_results,
        "eid",
        F.struct("taken_at", "result_id"),
        ["result_id", "test_code", "result_value"],
    )
    return nest(records, "lab_list").selectExpr("common_id", "data AS payload")


def collect_in_pages(
    spark: SparkSession, folder: str, page_size: int = 50
) -> DataFrame:
    """Collect diagnoses by key and paginate them, for stores and consumers with a document size limit."""
    pages = nest_in_pages(
        _read_diagnosis_records(Tables(spark, folder)), page_size, "dx_list"
    )
    return pages.selectExpr("common_id", "page_no", "data.dx_list", "meta AS line_ids")


def union_shared_step_number(spark: SparkSession, folder: str) -> DataFrame:
    """Union diagnoses and lab results like two steps that share a step number, and number the rows per key."""
    tables = Tables(spark, folder)

    def read_source(
        step_name: str, table: str, row_id: str, fields: list[str]
    ) -> DataFrame:
        lineage = F.struct(
            F.lit(step_name).alias("step_name"), F.col(row_id).alias("source_id")
        )
        return to_keyed_records(tables.read(table), "eid", row_id, fields, meta=lineage)

    unioned = concatenate(
        [
            read_source("codes", "diagnoses", "line_id", ["code", "poa"]),
            read_source(
                "labs", "lab_results", "result_id", ["test_code", "result_value"]
            ),
        ]
    )
    return number_per_key(unioned, ["common_id"], ["seq"], "arrival_no").select(
        "common_id", "arrival_no", "meta.*", "data.*"
    )


def merge_overlay(spark: SparkSession, folder: str) -> DataFrame:
    """Merge each encounter row with its primary diagnosis, whose `recorded_at` takes precedence. Keep both row IDs."""
    tables = Tables(spark, folder)
    encounters = to_keyed_records(
        tables.read("encounters"),
        "eid",
        "line_id",
        ["eid", "person_id", "drg", "recorded_at"],
    )
    primary_dx = to_keyed_records(
        tables.read("diagnoses").filter("seq_id = 1"),
        "eid",
        "line_id",
        ["code", "poa", "recorded_at"],
    )
    fields = [
        f"data.{name}"
        for name in ("eid", "person_id", "drg", "code", "poa", "recorded_at")
    ]
    return merge([encounters, primary_dx]).selectExpr(
        "meta[0] AS encounter_line_id", "meta[1] AS diagnosis_line_id", *fields
    )


def merge_many_named(spark: SparkSession, folder: str) -> DataFrame:
    """Join each encounter row to its assessments, first diagnosis and outcome, nesting each in a named struct."""
    tables = Tables(spark, folder)
    merged = merge(
        [
            MergeInput(
                to_keyed_records(
                    tables.read("encounters"), "eid", "line_id", ["person_id", "drg"]
                ),
                "stay",
            ),
            MergeInput(
                to_keyed_records(
                    tables.read("feature_records"), "eid", "feature_id", ["features"]
                ),
                "assessment",
            ),
            MergeInput(
                to_keyed_records(
                    tables.read("diagnoses"), "eid", "line_id", ["seq_id", "code"]
                ),
                "first_dx",
            ),
            MergeInput(
                to_keyed_records(tables.read("outcomes"), "eid", "eid", ["died"]),
                "outcome",
                unique_keys=True,
            ),
        ]
    )
    return merged.selectExpr(
        "meta[0] AS line_id",
        "meta[1] AS feature_id",
        "bigint(common_id) AS eid",
        "data.*",
        "meta AS lineage",
    )


def derive_stay_features(spark: SparkSession, folder: str) -> DataFrame:
    """Derive numeric features from each encounter row's string columns, and report any that cannot be derived."""
    encounters = to_keyed_records(
        Tables(spark, folder).read("encounters"), "eid", "line_id"
    )
    derived = apply_transform(
        encounters, site_plugins().transforms.get("stay_features")
    )
    return derived.selectExpr(
        "seq AS line_id", "bigint(common_id) AS eid", "data.*", "meta.missing"
    )


def summarize_labs_by_function(spark: SparkSession, folder: str) -> DataFrame:
    """Deduplicate lab results and aggregate them, in chronological order, into features for each encounter."""
    lab_results = Tables(spark, folder).read("lab_results").filter("eid IS NOT NULL")
    fields = ["result_id", "result_value", "abnormal"]
    deduplicated = first_per_key(
        lab_results.select("eid", "taken_at", *fields), ["result_id"], ["eid"]
    )
    records = to_keyed_records(
        deduplicated, "eid", F.struct("taken_at", "result_id"), fields
    )
    return aggregate_payloads_by_key(
        records, site_plugins().summaries.get("lab_features")
    ).selectExpr(
        "bigint(common_id) AS eid",
        "data.results AS result_count",
        "data.abnormal AS abnormal_count",
        "data.longest_run AS longest_abnormal_run",
        "data.last.result_id AS last_result_id",
        "data.last.value AS last_value",
    )


def assemble_encounter_documents(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Write one JSON line per encounter, with its diagnoses, lab results, score and score explanation.

    Returns a summary of the documents, read back from the output.
    """
    tables = Tables(spark, folder)
    path = files.resolve_path(
        output or new_output_path(spark, "encounter-documents"), "documents.json"
    )

    def nest_child_table(table: str, row_id: str, name: str) -> DataFrame:
        return nest(
            to_keyed_records(
                tables.read(table).filter("eid IS NOT NULL"),
                "eid",
                row_id,
                keep_nulls=True,
            ),
            name,
        )

    flags = to_keyed_records(get_condition_labels(tables), "eid", "eid").withColumn(
        "data", indicators(F.col("data.labels"))
    )
    scores = score(flags, tables.model("condition_risk"), "condition_risk")
    inputs = [
        to_keyed_records(
            get_latest_encounters(tables), "eid", "line_id", keep_nulls=True
        ),
        nest_child_table("diagnoses", "line_id", "dx_list"),
        nest_child_table("lab_results", "result_id", "lab_list"),
        scores.withColumn(
            "data", F.expr("named_struct('model_score', data, 'explanation', meta)")
        ),
    ]
    write_json_lines(merge([MergeInput(df, unique_keys=True) for df in inputs]), path)

    summary_schema = (
        "eid bigint, person_id string, dx_list array<struct<code: string>>, lab_list array<struct<result_id: bigint>>, "
        "model_score struct<score: double>, explanation struct<coefficients_included: array<array<string>>>"
    )
    return spark.read.json(path, summary_schema, mode="FAILFAST").selectExpr(
        "eid",
        "person_id",
        "dx_list.code AS codes",
        "lab_list.result_id AS result_ids",
        "model_score.score",
        "transform(explanation.coefficients_included, pair -> pair[0]) AS reasons",
    )


def _read_diagnosis_records(tables: Tables) -> DataFrame:
    return to_keyed_records(
        tables.read("diagnoses"),
        "eid",
        "line_id",
        ["seq_id", "poa", "code"],
        meta=F.col("line_id"),
    )
