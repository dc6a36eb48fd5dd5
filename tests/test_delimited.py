"""Tests for CSV loading, using Python's csv module as the reference implementation."""

import csv
import gzip
import io
import random

import pytest

from scoreloom.frames import materialize
from scoreloom.sources.delimited import EXTRA_CELLS, load_file, steady_splits
from tests.helpers import collect_key_values, settings, values


def parse_with_python_csv(text, delimiter):
    reader = csv.DictReader(
        io.StringIO(text, newline=""), delimiter=delimiter, restkey=EXTRA_CELLS
    )
    return [(row["id"], row) for row in reader]


def generate_csv_text(rng, alphabet, delimiter, line_end):
    def format_row(cells):
        buffer = io.StringIO()
        csv.writer(buffer, delimiter=delimiter).writerow(cells)
        return buffer.getvalue().removesuffix("\r\n") + line_end

    def generate_cell():
        return "".join(rng.choices(alphabet + delimiter, k=rng.randrange(7)))

    rows = [
        [generate_cell() for _ in range(rng.choice([0, 1, 2, 3, 3, 3, 5]))]
        for _ in range(400)
    ]
    return "".join(map(format_row, [["a.b", "id", "Z"], *rows]))


@pytest.mark.parametrize(
    ("delimiter", "line_end"), [(",", "\n"), ("|", "\r\n"), ("\t", "\n")]
)
@pytest.mark.parametrize(
    "alphabet",
    ['a "\\\0é', 'a "\\\0é\r\n\n'],
    ids=["one line per record", "line breaks in cells"],
)
def test_preserves_cells_and_row_numbers_across_input_splits(
    spark, tmp_path, alphabet, delimiter, line_end
):
    rng = random.Random(3)
    texts = [generate_csv_text(rng, alphabet, delimiter, line_end) for _ in range(3)]
    for index, text in enumerate(texts):
        (tmp_path / f"{index}.csv").write_bytes(text.encode())

    with settings(spark, {"spark.sql.files.maxPartitionBytes": "701"}):
        records = load_file(spark, str(tmp_path), "id", delimiter=delimiter)

    expected = [
        record for text in texts for record in parse_with_python_csv(text, delimiter)
    ]
    assert collect_key_values(records) == expected
    assert values(records, "meta") == [
        {"row": row_number} for row_number in range(1, len(expected) + 1)
    ]


@pytest.mark.parametrize(
    "text",
    [
        'id,size\n1,5" disk\n2,"a"b"c\n3, "x"\nid,size',
        'id,size\n1,5" disk\n2,"two\n\nlines"\n3,7" and 8"\n4,"\n",9"\n',
        '"id","size"\r\n\r\n1,"x\r"\r\n2,"y\r\n"\r\n',
        "id\n \n\n0\n",
        "id,size\n",
        "id,a,A,b,b\n1,2,3,4,5\n6\n",
    ],
)
def test_irregular_csv_matches_python_parser(spark, tmp_path, text):
    (tmp_path / "a.csv").write_bytes(text.encode())
    assert collect_key_values(
        load_file(spark, str(tmp_path / "a.csv"), "id")
    ) == parse_with_python_csv(text, ",")


def test_cell_can_span_multiple_input_splits(spark, tmp_path):
    text = (
        'id,note\n1,"'
        + 'say ""no""\n\nid,note\n' * 100
        + '"\n2,'
        + "x" * 1000
        + "\n3,\n"
    )
    (tmp_path / "a.csv").write_text(text)
    with settings(spark, {"spark.sql.files.maxPartitionBytes": "300"}):
        assert collect_key_values(
            load_file(spark, str(tmp_path), "id")
        ) == parse_with_python_csv(text, ",")


def test_handles_byte_order_mark_and_gzip(spark, tmp_path):
    (tmp_path / "a.csv").write_bytes("id\n01\n".encode("utf-8-sig"))
    (tmp_path / "b.csv.gz").write_bytes(gzip.compress(b"id\n02\n"))
    assert values(load_file(spark, str(tmp_path), "id")) == [{"id": "01"}, {"id": "02"}]


@pytest.mark.parametrize(
    ("texts", "options", "message"),
    [
        (["id\n1\n"], {"file_type": "xlsx"}, "only 'csv'"),
        (["id\n1\n"], {"delimiter": "||"}, "one character"),
        (["ID\n1\n"], {}, "no column 'id'"),
        ([f"id,{EXTRA_CELLS}\n"], {}, "reserved name"),
        ([""], {}, "no header"),
        (["id,a\n1,2\n", "a,id\n1,2\n"], {}, "same header"),
        (['id,a\n1,"open\n2,x\n'], {}, "inside a quoted cell"),
    ],
)
def test_rejects_invalid_files_and_options(spark, tmp_path, texts, options, message):
    for index, text in enumerate(texts):
        (tmp_path / f"{index}.csv").write_text(text)
    with pytest.raises(ValueError, match=message):
        load_file(spark, str(tmp_path), "id", **options)


def test_row_numbers_are_consecutive_across_single_line_and_multiline_files(
    spark, tmp_path
):
    texts = [
        "id,note\n1,a\n2\n",
        'id,note\n3,"b\n\nc"\n4,d\n',
        "id,note\n",
        "id,note\n5,e\n",
        'id,note\n6,"\n"\n',
    ]
    for index, text in enumerate(texts):
        (tmp_path / f"part {index}.csv").write_text(text)
    records = load_file(spark, str(tmp_path), key="id")
    assert collect_key_values(records) == [
        record for text in texts for record in parse_with_python_csv(text, ",")
    ]
    assert values(records, "meta") == [
        {"row": row_number} for row_number in range(1, 7)
    ]


def test_reads_source_files_directly_when_snapshot_is_disabled(spark, tmp_path):
    rng = random.Random(5)
    texts = [
        generate_csv_text(rng, alphabet, ",", "\n") for alphabet in ('a "', 'a"\n', "b")
    ]
    for index, text in enumerate(texts):
        (tmp_path / f"{index}.csv").write_bytes(text.encode())

    with settings(spark, {"spark.sql.files.maxPartitionBytes": "1501"}), steady_splits(
        spark
    ):
        records = load_file(spark, str(tmp_path), "id", snapshot=False)
        assert (tmp_path / "0.csv").as_uri() in records.inputFiles()
        materialized = materialize(records)

    expected = [record for text in texts for record in parse_with_python_csv(text, ",")]
    assert collect_key_values(materialized) == expected
    assert values(materialized, "meta") == [
        {"row": row_number} for row_number in range(1, len(expected) + 1)
    ]


@pytest.mark.parametrize("later_bytes", ["300", "5000"])
def test_raises_when_input_splits_change_after_line_count(spark, tmp_path, later_bytes):
    (tmp_path / "a.csv").write_text("id\n" + "12345\n" * 200)
    with settings(spark, {"spark.sql.files.maxPartitionBytes": "600"}):
        records = load_file(spark, str(tmp_path), "id", snapshot=False)
    with settings(spark, {"spark.sql.files.maxPartitionBytes": later_bytes}):
        with pytest.raises(Exception, match="after their lines were counted"):
            records.collect()


def test_steady_splits_sets_and_restores_min_partition_num(spark):
    with steady_splits(spark):
        assert spark.conf.get("spark.sql.files.minPartitionNum") == str(
            spark.sparkContext.defaultParallelism
        )
    assert spark.conf.get("spark.sql.files.minPartitionNum", None) is None
