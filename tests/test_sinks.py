"""Tests for the JSON file and keyed table sinks."""

import json

import pytest
from hypothesis import given
from hypothesis import settings as hypothesis_settings
from hypothesis import strategies as st
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from scoreloom.frames import create_local_df
from scoreloom.functions.variants import compact_json
from scoreloom.sinks.json_files import (
    indent_elements,
    read_json_arrays,
    write_file,
    write_json_lines,
)
from scoreloom.sinks.keyed_table import KeyedTable
from tests.helpers import MISSING, make_records, settings, read_output_documents

TEXTS = st.text('ab"\\[]{},: \né')
JSON_VALUES = st.recursive(
    st.none()
    | st.booleans()
    | st.integers()
    | st.floats(allow_nan=False, allow_infinity=False)
    | TEXTS,
    lambda children: st.lists(children) | st.dictionaries(TEXTS, children),
    max_leaves=20,
)


def to_indented_json(value):
    return json.dumps(value, sort_keys=True, indent=4, ensure_ascii=False)


@given(st.lists(JSON_VALUES, min_size=1))
@hypothesis_settings(database=None, deadline=None, derandomize=True)
def test_indent_elements_matches_json_dumps(elements):
    compact = ",".join(map(compact_json, elements)).encode()
    assert f"[\n{indent_elements(compact).decode()}\n]" == to_indented_json(elements)


def test_part_files_are_indented_arrays_with_sorted_keys_and_round_trip(
    spark, tmp_path
):
    shapes = [
        {"b": {"z": [], "a": None}, "A": "\n    }"},
        {},
        [1, {"x": 2.5}],
        None,
        "é",
        {"n": 10**30},
    ]
    payloads = shapes * 200
    write_file(
        make_records(spark, [("k", p) for p in payloads]).coalesce(2),
        str(tmp_path / "out"),
        file_bytes=1000,
    )

    file_contents = [path.read_text() for path in (tmp_path / "out").glob("part-*")]
    assert len(file_contents) > 2
    assert all(
        text == to_indented_json(json.loads(text)) + "\n" for text in file_contents
    )
    with settings(spark, {"spark.sql.files.maxPartitionBytes": "4001"}):
        actual = [
            row.payload
            for row in read_json_arrays(spark, str(tmp_path / "out")).collect()
        ]
    assert sorted(actual) == sorted(map(compact_json, payloads))


def test_typed_payloads_are_written_with_sorted_keys_and_no_null_fields(
    spark, tmp_path
):
    schema = "b array<struct<y:int,x:int>>, a map<string,int>, gone string"
    write_json_lines(
        make_records(
            spark, [("k", {"b": [{"y": 1, "x": 2}], "a": {"q": 1, "P": 2}})], schema
        ),
        str(tmp_path),
    )
    assert (
        spark.read.text(str(tmp_path)).first().value
        == '{"a":{"P":2,"q":1},"b":[{"x":2,"y":1}]}'
    )


@pytest.mark.parametrize("schema", [None, "a int, b int"])
def test_fields_select_top_level_keys(spark, tmp_path, schema):
    records = make_records(
        spark, [("k", {"a": 1, "b": 2}), ("k", {"b": 3}), ("k", MISSING)], schema
    )
    write_file(records, str(tmp_path), fields=["a", "B"])
    assert read_output_documents(tmp_path) == [{"a": 1}, {}, None]


def test_rerun_overwrites_output_even_with_empty_input(spark, tmp_path):
    records = make_records(spark, [("k", 1), ("k", 2)])
    write_file(records, str(tmp_path))
    write_file(records.filter("false"), str(tmp_path))
    assert [path.read_text() for path in tmp_path.glob("part-*")] == ["[]\n"]


def test_unrelated_files_are_not_overwritten(spark, tmp_path):
    (tmp_path / "notes.txt").write_text("keep me")
    for path in (tmp_path, tmp_path / "notes.txt"):
        with pytest.raises(FileExistsError):
            write_file(make_records(spark, [("k", 1)]), str(path))
    assert (tmp_path / "notes.txt").read_text() == "keep me"


def test_rejects_non_json_file_type(spark, tmp_path):
    with pytest.raises(ValueError, match="only 'JSON'"):
        write_file(make_records(spark, []), str(tmp_path), file_type="csv")


class TestKeyedTable:
    SCHEMA = "id int, version int"

    def upsert(self, table, rows, batch_no=None):
        return table.upsert(create_local_df(table.spark, rows, self.SCHEMA), batch_no)

    def test_upsert_keeps_latest_row_and_ignores_replayed_batch(self, spark, tmp_path):
        table = KeyedTable(spark, str(tmp_path), self.SCHEMA, ["id"])
        assert table.read().count() == 0
        assert self.upsert(table, [(1, 5), (None, 5)], 0)
        assert self.upsert(table, [(2, 1), (None, 1)], 1)
        assert not self.upsert(table, [(1, 9)], 1)
        assert dict(table.read().collect()) == {1: 5, 2: 1, None: 1}

    def test_late_stale_version_is_ignored_after_compaction(self, spark, tmp_path):
        table = KeyedTable(
            spark, str(tmp_path), self.SCHEMA, ["id"], newest_by=["version"]
        )
        for rows in ([(1, 5)], [(2, None)], [(2, 1)], [(1, 4), (2, 2)]):
            table.compact()
            self.upsert(table, rows)
        assert dict(table.read().collect()) == {1: 5, 2: 2}

    @pytest.mark.parametrize("append_only", [False, True])
    def test_compaction_reduces_folders_without_losing_or_duplicating_rows(
        self, spark, tmp_path, append_only
    ):
        table = KeyedTable(
            spark, str(tmp_path), self.SCHEMA, ["id"], append_only=append_only
        )
        for batch_count, expected_folder_count in enumerate(
            [1, 2, 1, 2, 3, 1, 2], start=1
        ):
            self.upsert(table, [(batch_count, 0)])
            if batch_count % 3 == 0:
                table.compact()
                assert not self.upsert(table, [(batch_count, 0)], batch_count - 1)
            assert sorted(row.id for row in table.read().collect()) == list(
                range(1, batch_count + 1)
            )
            active_folders = {path.split("/")[-2] for path in table.read().inputFiles()}
            assert len(active_folders) == expected_folder_count
        obsolete_folders = {
            folder.split("/")[-1] for folder in table.obsolete_folders()
        }
        assert (
            obsolete_folders
            == {folder.name for folder in tmp_path.iterdir()} - active_folders
        )

    def test_batch_written_during_compaction_is_preserved(
        self, spark, tmp_path, monkeypatch
    ):
        table = KeyedTable(spark, str(tmp_path), self.SCHEMA, ["id"])
        self.upsert(table, [(1, 1)])
        self.upsert(table, [(2, 1)])

        def write_with_concurrent_upsert(
            table, rows, batch_no, kind, original_write=KeyedTable._write
        ):
            if kind == "snapshot":
                self.upsert(table, [(1, 2), (3, 1)])
            original_write(table, rows, batch_no, kind)

        monkeypatch.setattr(KeyedTable, "_write", write_with_concurrent_upsert)
        table.compact()
        assert sorted(table.read().collect()) == [(1, 2), (2, 1), (3, 1)]
        assert len(table.obsolete_folders()) == 2

    def test_read_rejects_unrecognized_folder_layout(self, spark, tmp_path):
        spark.range(1).write.parquet(str(tmp_path / "other"))
        with pytest.raises(ValueError, match="neither batches nor snapshots"):
            KeyedTable(spark, str(tmp_path), self.SCHEMA, ["id"]).read()

    def test_failed_batch_preserves_previous_state(self, spark, tmp_path):
        table = KeyedTable(spark, str(tmp_path), self.SCHEMA, ["id"])
        self.upsert(table, [(1, 1)])
        failing_df = spark.range(4).select(
            F.expr("int(id)"), F.expr("if(id < 3, 2, raise_error('stop')) AS version")
        )
        with pytest.raises(PySparkException):
            table.upsert(failing_df)
        assert dict(table.read().collect()) == {1: 1}
        self.upsert(table, [(1, 2)])
        assert dict(table.read().collect()) == {1: 2}


def test_max_folders_bounds_folders_scanned_across_many_batches(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path), "k bigint, v bigint", ["k"], max_folders=8)
    folder_counts = []
    for batch_no in range(50):
        table.upsert(
            spark.sql(f"SELECT {batch_no % 20}L AS k, {batch_no}L AS v"), batch_no
        )
        folder_counts.append(
            len({path.rpartition("/")[0] for path in table.read().inputFiles()})
        )
    assert max(folder_counts) == 8
    assert dict(table.read().collect()) == {
        batch_no % 20: batch_no for batch_no in range(50)
    }
