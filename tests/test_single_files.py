"""Tests for writing ordered output and reading dictionary files of any size."""

import json
import random

import pytest

from scoreloom.operators.mapping import map_codes
from scoreloom.sinks import json_files
from scoreloom.sinks.json_files import read_json_arrays, write_file, write_json_lines
from scoreloom.sources.dictionaries import CodeDictionary
from scoreloom.sources.json_objects import read_members
from tests.helpers import make_records, settings, values, read_output_documents

SHAPES = [
    {"b": [1, {}], "a": "é😀\x7f"},
    [],
    "text",
    None,
    {},
    [[2], {"c": []}],
    1.5,
    {"z": {"y": "},\n    }"}},
]
PAYLOADS = [shape for i in range(300) for shape in (SHAPES[i % len(SHAPES)], {"n": i})]


def make_shuffled_records(spark, payloads: list, num_partitions: int):
    return make_records(spark, [("k", payload) for payload in payloads]).repartition(
        num_partitions, "data"
    )


@pytest.mark.parametrize(
    "payloads", [PAYLOADS, PAYLOADS[:-1], PAYLOADS[:1], []], ids=len
)
def test_single_file_output_matches_json_dumps(spark, strained, tmp_path, payloads):
    path = tmp_path / "all of it.json"
    path.write_text("an earlier output that is longer than the shortest new one")
    write_file(
        make_shuffled_records(spark, payloads, 5),
        str(path),
        single_file=True,
        file_bytes=1000,
    )
    assert path.read_text() == json.dumps(payloads, sort_keys=True, indent=4)
    assert list(tmp_path.iterdir()) == [path]
    with settings(spark, {"spark.sql.files.maxPartitionBytes": "3000"}):
        elements = sorted(
            read_json_arrays(spark, str(path), numbered=True)
            .select("element_no", "payload")
            .collect()
        )
    assert [(element_no, json.loads(text)) for element_no, text in elements] == list(
        enumerate(payloads, start=1)
    )


def test_single_file_write_uses_small_parts_and_keeps_old_output_on_failure(
    spark, strained, tmp_path, monkeypatch
):
    def failing_join_parts(_spark, _folder, parts, _path):
        part_sizes.extend(
            (tmp_path / "/".join(part.split("/")[-2:])).stat().st_size for part in parts
        )
        raise OSError("the job stops here")

    path, part_sizes = tmp_path / "out.json", []
    path.write_text("[]")
    monkeypatch.setattr(json_files, "join_parts", failing_join_parts)
    with pytest.raises(OSError, match="stops here"):
        write_file(
            make_shuffled_records(spark, PAYLOADS, 2), str(path), single_file=True
        )
    assert max(part_sizes) < 0.4 * sum(part_sizes)
    assert list(tmp_path.iterdir()) == [path] and path.read_text() == "[]"


def test_single_file_write_supports_hadoop_filesystems(spark, strained, tmp_path):
    spark._jsc.hadoopConfiguration().set(
        "fs.viewfs.mounttable.outputs.link./shared", tmp_path.as_uri()
    )
    for payloads in (PAYLOADS, PAYLOADS[:9]):
        write_file(
            make_shuffled_records(spark, payloads, 3),
            "viewfs://outputs/shared/out.json",
            single_file=True,
        )
        assert json.loads((tmp_path / "out.json").read_text()) == payloads


def test_directory_output_preserves_order_and_is_not_overwritten_by_single_file(
    spark, strained, tmp_path
):
    write_file(
        make_shuffled_records(spark, PAYLOADS, 3), str(tmp_path / "out"), ordered=True
    )
    with pytest.raises(FileExistsError, match="is a folder"):
        write_json_lines(
            make_shuffled_records(spark, [], 1), str(tmp_path / "out"), single_file=True
        )
    assert read_output_documents(tmp_path / "out") == PAYLOADS


@pytest.mark.parametrize("indent", [None, 2])
def test_read_members_handles_arbitrary_split_boundaries(
    spark, strained, tmp_path, indent
):
    rng = random.Random(indent)

    def rand_str() -> str:
        return "".join(rng.choices('a,,""\\\\[]{}:é\n', k=rng.randrange(8)))

    members = {
        rand_str(): rng.choice(
            [rand_str(), [rand_str(), [], {rand_str(): rand_str(), "b": 1}], None, {}]
        )
        for _ in range(400)
    }
    path = tmp_path / "rules.json"
    path.write_text(
        f' {{"last": 1,{json.dumps(members | {"last": 2}, indent=indent)[1:]}\n'
    )
    with settings(spark, {"spark.sql.files.maxPartitionBytes": "1500"}):
        rows = read_members(spark, str(path)).collect()
    assert len(rows) == len(members) + 1 and {
        key: json.loads(value) for key, value in rows
    } == members | {"last": 2}


@pytest.mark.parametrize(
    "text",
    [
        '{"a": 1, "b": 2',
        '{"a": 1,, "b": 2}',
        '[{"a": 1}, {"b": 2}]',
        '{"a": 1}, {"b": 2}',
    ],
)
def test_readers_reject_file_that_is_not_a_single_json_object(spark, tmp_path, text):
    (tmp_path / "rules.json").write_text(text)
    for reader in (read_members, CodeDictionary.from_json_file):
        with pytest.raises(ValueError, match="does not hold a JSON object"):
            reader(spark, str(tmp_path / "rules.json"))


def test_dictionary_over_variant_size_limit_is_read_once_and_maps_codes(
    spark, tmp_path
):
    path, note = tmp_path / "rules.json", "n" * 7000
    path.write_text(
        json.dumps({f"C{i}": [f"label {i}", {"note": note}] for i in range(20_000)})
    )
    assert path.stat().st_size > 128 * 2**20
    dictionary = CodeDictionary.from_json_file(spark, str(path))
    path.write_text("changed")
    assert dictionary.rules.count() == 20_000
    records = make_records(
        spark, [("k", [{"code": code} for code in ("C19999", "unknown", "C0")])]
    )
    (mapped,) = values(map_codes(records, "code", dictionary))
    assert mapped == ["label 19999", {"note": note}, "label 0", {"note": note}]
