"""Tests for the disk and memory usage of JSON outputs. All rows are synthetic."""

from __future__ import annotations

import gzip
import json

import pyarrow as pa
import pytest

from scoreloom.frames import materialize
from scoreloom.records import to_keyed_records
from scoreloom.sinks import json_files
from tests.helpers import settings

LOW_COMPRESSION_THRESHOLD_SETTINGS = {"spark.scoreloom.maxPlainJsonSourceBytes": "1000"}
STAYS = [{"eid": eid, "unit": f"ward {eid % 7}"} for eid in range(5000)]


@pytest.fixture(scope="module")
def stays(spark):
    df = spark.range(0, len(STAYS), 1, 2).selectExpr(
        "id AS eid", "concat('ward ', id % 7) AS unit"
    )
    return to_keyed_records(materialize(df), "eid", "eid")


def read_part_bytes(output_dir):
    return [part.read_bytes() for part in sorted(output_dir.glob("part-*"))]


def test_large_json_arrays_are_gzipped_with_identical_content(spark, stays, tmp_path):
    with settings(spark, LOW_COMPRESSION_THRESHOLD_SETTINGS):
        json_files.write_file(stays, str(tmp_path / "packed"), ordered=True)
        decompressed_parts = [
            gzip.decompress(part) for part in read_part_bytes(tmp_path / "packed")
        ]
        json_files.write_file(
            stays, str(tmp_path / "plain"), ordered=True, compression="none"
        )
    assert decompressed_parts == read_part_bytes(tmp_path / "plain")
    assert (
        sum(map(len, read_part_bytes(tmp_path / "packed")))
        < sum(map(len, decompressed_parts)) / 10
    )
    reloaded = json_files.read_json_arrays(
        spark, str(tmp_path / "packed"), numbered=True
    ).orderBy("element_no")
    assert [json.loads(row.payload) for row in reloaded.collect()] == STAYS


@pytest.mark.parametrize(
    "options", [{"compression": "rar"}, {"compression": "gzip", "single_file": True}]
)
def test_rejects_unsupported_compression_options(stays, tmp_path, options):
    with pytest.raises(ValueError, match="compress"):
        json_files.write_file(stays, str(tmp_path / "stays.json"), **options)


def test_single_file_output_compresses_staged_parts(stays, tmp_path, monkeypatch):
    original_join_parts = json_files.join_parts
    part_sizes = []

    def spy_join_parts(*args):
        part_sizes.extend(
            part.stat().st_size for part in tmp_path.glob(".parts-*/part-*")
        )
        original_join_parts(*args)

    monkeypatch.setattr(json_files, "join_parts", spy_join_parts)
    json_files.write_file(
        stays, str(tmp_path / "stays.json"), single_file=True, file_bytes=50_000
    )
    text = (tmp_path / "stays.json").read_text()
    assert text == json.dumps(STAYS, indent=4)
    assert len(part_sizes) > 2 and sum(part_sizes) < len(text) / 10


def test_large_json_lines_outputs_are_gzipped(spark, stays, tmp_path):
    with settings(spark, LOW_COMPRESSION_THRESHOLD_SETTINGS):
        json_files.write_json_lines(stays, str(tmp_path / "packed"), ordered=True)
        decompressed = b"".join(
            map(gzip.decompress, read_part_bytes(tmp_path / "packed"))
        )
        json_files.write_json_lines(
            stays, str(tmp_path / "plain"), ordered=True, compression="none"
        )
    assert decompressed == b"".join(read_part_bytes(tmp_path / "plain"))
    assert [json.loads(line) for line in decompressed.splitlines()] == STAYS


def test_workers_write_json_arrays_in_bounded_chunks(spark, tmp_path, monkeypatch):
    original_replacing = json_files.replacing
    chunk_sizes = []

    def spy_replacing(parts, path):
        chunk_sizes.extend(
            size for (size,) in parts.selectExpr("octet_length(value)").collect()
        )
        return original_replacing(parts, path)

    monkeypatch.setattr(json_files, "replacing", spy_replacing)
    notes = to_keyed_records(
        spark.range(0, 30_000, 1, 1).selectExpr("id", "repeat('x', 1000) AS note"),
        "id",
        "id",
    )
    json_files.write_file(notes, str(tmp_path / "notes"), file_bytes=16 * 2**20)
    arrays = [json.loads(text) for text in read_part_bytes(tmp_path / "notes")]
    assert max(chunk_sizes) < 5 * 2**20
    assert len(arrays) == 2 and [
        note["id"] for array in arrays for note in array
    ] == list(range(30_000))
    assert [
        f"{json.dumps(array, indent=4)}\n".encode() for array in arrays
    ] == read_part_bytes(tmp_path / "notes")


def test_large_documents_are_indented_one_at_a_time():
    documents = [
        {"eid": eid, "note": "x" * (300_000 if eid % 2 else 3)} for eid in range(21)
    ]
    batch = pa.record_batch(
        {
            "value": [
                json.dumps(document, separators=(",", ":")) for document in documents
            ]
        }
    )
    parts = list(json_files._iter_indented_parts(iter([batch, batch.slice(0, 0)]), 1))
    assert max(map(len, parts)) < 400_000
    assert (
        b"[\n" + b",\n".join(parts) + b"\n]" == json.dumps(documents, indent=4).encode()
    )
