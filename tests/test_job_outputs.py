"""Tests for the files that jobs write in addition to their return values."""

import json

import pytest

from scoreloom.functions.variants import compact_json
from scoreloom.jobs import assessments
from scoreloom.jobs.assembly import assemble_encounter_documents
from scoreloom.jobs.housekeeping import export_latest_results
from scoreloom.jobs.tables import Tables


def test_reports_unsupported_pmml_documents(spark, small_tables, tmp_path):
    assessments.score_pmml_regression(spark, small_tables, str(tmp_path))
    assert [
        row.model_name
        for row in spark.read.parquet(str(tmp_path / "unsupported")).collect()
    ] == ["pmml_tree"]


def test_export_overwrites_existing_export_with_same_name(
    spark, small_tables, tmp_path
):
    first_run, second_run = (
        sorted(export_latest_results(spark, small_tables, str(tmp_path)).collect())
        for _ in range(2)
    )
    assert first_run == second_run
    assert {path.name for path in tmp_path.iterdir()} == {
        row.export_name for row in first_run
    }


def test_documents_include_all_child_columns_and_omit_unmatched_fields(
    spark, small_tables, tmp_path
):
    assemble_encounter_documents(spark, small_tables, str(tmp_path))
    documents = [
        json.loads(row.value)
        for row in spark.read.text(str(tmp_path / "documents.json")).collect()
    ]
    optional_fields = ("dx_list", "model_score", "explanation")
    assert {
        tuple(field in document for field in optional_fields) for document in documents
    } == {(True,) * 3, (False,) * 3}

    documents_with_diagnoses = [
        document for document in documents if "dx_list" in document
    ]
    for list_field, table in (("dx_list", "diagnoses"), ("lab_list", "lab_results")):
        children = [
            child for document in documents for child in document.get(list_field, [])
        ]
        assert {tuple(child) for child in children} == {
            tuple(sorted(Tables(spark, small_tables).read(table).columns))
        }
        assert any(None in child.values() for child in children)
    explanations = [document["explanation"] for document in documents_with_diagnoses]
    term_lists = [
        sorted(e["coefficients_included"] + e["coefficients_not_included"])
        for e in explanations
    ]
    assert all(terms == term_lists[0] for terms in term_lists)
