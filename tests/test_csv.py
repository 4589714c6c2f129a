"""Tests for reading and writing CSV. All malformed input is synthetic."""

import random
import re
from datetime import date, datetime
from decimal import Decimal

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from orderloom.functions.text import csv_field_count
from orderloom.jobs.lines import read_line_files
from orderloom.jobs.validation import validate_files
from orderloom.operators import joins
from orderloom.rules import OPEN_END
from orderloom.schemas import EXPORT_RECORDS, ORDER_LINES
from orderloom.session import session_settings
from orderloom.sources import csv_files, csv_lines, csv_records
from orderloom.sources.csv_lines import read_records
from orderloom.sources.versioned import VersionedTable
from tests.awkward import csv_record
from tests.support import (
    get_executed_plan,
    sort_rows,
    count_io_rows,
    collect_sorted_rows,
    count_shuffled_rows,
    table,
)

CHARACTERS = [
    "a",
    "N",
    ",",
    "|",
    '"',
    "'",
    "\\",
    "\n",
    "\r",
    "\t",
    " ",
    "#",
    "\0",
    "é",
    "😀",
]


def random_edge_case_strings(count):
    rng = random.Random(0)
    return ["".join(rng.choices(CHARACTERS, k=rng.randint(0, 6))) for _ in range(count)]


def create_export_records_df(spark, texts):
    return table(
        spark,
        EXPORT_RECORDS,
        [(n, "f.csv", n + 1, text) for n, text in enumerate(texts)],
    )


@pytest.mark.parametrize("sep, header", [("|", True), (",", False)])
def test_export_round_trip_is_lossless(spark, tmp_path, sep, header):
    texts = [None, "", "\\N", "null", "x" * 100_000, *random_edge_case_strings(3000)]
    timestamps = [None, datetime(2021, 3, 14, 2, 30, 0, 1), OPEN_END]
    rows = [
        (text, n, timestamps[n % 3], date(2020, 2, 29), texts[-n])
        for n, text in enumerate(texts)
    ]
    rows.append((None,) * 5)
    df = table(spark, "a string, n long, time timestamp_ntz, day date, b string", rows)
    path = f"{tmp_path}/export"
    csv_files.csv_writer(df, sep=sep, header=header).save(path)
    reloaded_df = csv_files.read_export(spark, path, df.schema, sep=sep, header=header)
    assert collect_sorted_rows(reloaded_df) == sort_rows(rows)


@pytest.mark.parametrize(
    "export, header",
    [(csv_files.csv_export_delimited, "a|b"), (csv_files.csv_export_header, "a,b")],
)
def test_export_writes_headers_and_does_not_overwrite(spark, tmp_path, export, header):
    df = table(spark, "a int, b int", [(1, 2), (3, 4)])
    output_dir = tmp_path / "export"
    export(df, str(output_dir))
    original_contents = {file: file.read_text() for file in output_dir.glob("part-*")}
    assert {text.splitlines()[0] for text in original_contents.values()} == {header}
    with pytest.raises(AnalysisException, match="exists"):
        export(df.limit(1), str(output_dir))
    assert {
        file: file.read_text() for file in output_dir.glob("part-*")
    } == original_contents


def test_split_records_recovers_original_fields(spark):
    texts = ["x", '",' * 50_000, "y", *random_edge_case_strings(6000)]
    rows = list(zip(texts[0::3], texts[1::3], texts[2::3]))
    records = create_export_records_df(spark, map(csv_record, rows))
    split_df = csv_records.split_records(
        records, StructType.fromDDL("a string, b string, c string")
    )
    assert set(
        collect_sorted_rows(records.select(csv_field_count(F.col("record_text"))))
    ) == {(3,)}
    assert collect_sorted_rows(split_df, "record_id", "a", "b", "c", "reason") == [
        (n, *[field or None for field in row], None) for n, row in enumerate(rows)
    ]


def test_rejects_malformed_records_without_affecting_valid_ones(spark):
    texts = [
        '"open,1',
        "x,155000.0",
        "",
        "x,1,2",
        "x,free",
        "x",
        '"",-007',
        'a"' + "," * 30_000,
    ]
    schema = StructType.fromDDL("name string, amount long")
    parsed_df = csv_records.parse_records(
        create_export_records_df(spark, texts), schema
    )
    assert collect_sorted_rows(
        csv_records.filter_valid_records(parsed_df), "record_id", "name", "amount"
    ) == [
        (1, "x", 155000),
        (4, "x", None),
        (6, None, -7),
    ]
    assert collect_sorted_rows(
        csv_records.filter_rejected_records(parsed_df),
        "record_id",
        "file_name",
        "record_text",
    ) == [(n, "f.csv", texts[n]) for n in (0, 2, 3, 5, 7)]


def test_scans_files_with_inferred_or_explicit_schema(spark, tmp_path):
    file = tmp_path / "orders.csv"
    file.write_text(
        'orderNumber,unitPrice,shippingAddress3\n7,nan,"A ""B"",\nC\\"\n8,5.0,D\n'
    )
    assert dict(csv_files.csv_scan(spark, str(file)).dtypes)["orderNumber"] == "int"
    explicit_schema = StructType.fromDDL("number long, price string, city string")
    assert (
        csv_files.csv_scan(spark, str(file), explicit_schema).schema == explicit_schema
    )

    lines = read_line_files(spark, str(file))
    assert lines.columns == ["order_number", "unit_price", "shipping_address3"]
    assert collect_sorted_rows(lines) == [(7, None, 'A "B",\nC\\'), (8, 5, "D")]


def test_rejects_files_with_mismatched_headers(spark, tmp_path):
    (tmp_path / "a.csv").write_text("orderNumber,unitPrice\n1,500\n")
    (tmp_path / "b.csv").write_text("unitPrice,orderNumber\n500,2\n")
    with pytest.raises(Exception, match="header"):
        read_line_files(spark, str(tmp_path)).collect()


def test_reader_and_file_validation_agree_regardless_of_record_length(spark):
    last_field_cases = {
        "a\uffffb": "a\uffffb",
        '"a,\uffff"': "a,\uffff",
        '"a,b': None,
        'a"b': None,
    }
    texts = [
        note + "," * 23 + last_field
        for note in ("\uffff", "x" * 30_000)
        for last_field in last_field_cases
    ]
    records = create_export_records_df(spark, texts)
    valid_df = csv_records.filter_valid_records(
        csv_records.split_records(records, ORDER_LINES)
    )
    expected = [*last_field_cases.values()] * 2
    assert collect_sorted_rows(valid_df, "record_id", "item_name") == [
        (n, v) for n, v in enumerate(expected) if v
    ]
    assert collect_sorted_rows(
        validate_files(records), "n_good", "n_short", "n_long"
    ) == [(4, 4, 0)]


def split_csv_records(content):
    """Parse the content sequentially, yielding each record's starting line number and text."""
    field_pattern = '(?:"(?:[^"]|"")*"|[^",\n]*)'
    for match in re.finditer(
        f"({field_pattern}(?:,{field_pattern})*)\r?\n|(.*)\n", content
    ):
        yield content.count("\n", 0, match.start()) + 1, match[0][:-1].removesuffix(
            "\r"
        )


def test_multi_partition_read_matches_sequential_read(spark, tmp_path, slicing):
    rng = random.Random(0)
    fragments = ['"', '",', ',"', '""', "a", "é", ",", "\n", "\n", "\r\n"]
    files = {
        name: "".join(rng.choices(fragments, k=9000)) + "\n"
        for name in ("a b+é.csv", "c.csv")
    }
    files["chain.csv"] = '"\n' * 999
    for name, content in files.items():
        (tmp_path / name).write_bytes(content.encode())
    with session_settings(spark, {"spark.sql.files.maxPartitionBytes": "1500"}):
        records = read_records(spark, str(tmp_path))
    assert collect_sorted_rows(records, "file_name", "line_no", "record_text") == [
        (name, *record)
        for name in sorted(files)
        for record in split_csv_records(files[name])
    ]
    partition_ids = (
        records.where("file_name = 'c.csv'")
        .select(F.shiftright("record_id", 33))
        .distinct()
    )
    assert partition_ids.count() > 5


def test_every_record_is_loaded_or_quarantined(spark, tmp_path):
    valid_records = [
        f"{n},standard,01 Jan 2022 10:00,99000.00,fine" for n in range(1000)
    ]
    invalid_records = {
        '1,standard,now,5,"open': "broken quoting",
        "2,standard,now": "not 5 fields",
        "3,standard,now,5,1, Main St": "not 5 fields",
        "4,standard,now,12.50,": "unreadable unit_price",
        "5,standard,now,free,": "unreadable unit_price",
        "nan,standard,now,5,": "missing order_number",
    }
    header = "orderNumber,deliveryType,createTime,unitPrice,sellerNote"
    file = tmp_path / "orders.csv"
    quarantine = VersionedTable(spark, f"{tmp_path}/quarantine")
    file.write_text("\n".join([header, *invalid_records, *valid_records]))

    with pytest.raises(ValueError, match="malformed record"):
        read_line_files(spark, str(file))
    with pytest.raises(ValueError, match="malformed record"):
        csv_files.csv_scan(spark, str(file))
    lines = read_line_files(spark, str(file), quarantine.path)
    assert collect_sorted_rows(lines, "order_number", "unit_price") == [
        (n, 99000) for n in range(1000)
    ]
    assert collect_sorted_rows(
        quarantine.read(), "line_no", "record_text", "reason"
    ) == [
        (line_no, *record)
        for line_no, record in enumerate(invalid_records.items(), start=2)
    ]
    decimal_lines = read_line_files(spark, str(file), quarantine.path, decimals=True)
    assert collect_sorted_rows(decimal_lines, "unit_price")[0] == (Decimal("12.5"),)
    assert decimal_lines.count() + quarantine.read().count() == len(
        valid_records
    ) + len(invalid_records)


def test_types_are_inferred_from_all_values(spark, tmp_path):
    columns = {
        "int": ("1", ""),
        "bigint": ("1", "3000000000"),
        "double": ("1", "-2.5e3"),
        "boolean": ("true", "FALSE"),
        "date": ("2020-02-29", ""),
        "timestamp_ntz": ("2020-02-29", "2021-03-14 02:30"),
        "string": ("2021-02-29", "2020-02-29"),
    }
    (tmp_path / "a.csv").write_text(
        "\n".join(map(",".join, [columns, *zip(*columns.values())]))
    )
    assert csv_files.csv_scan(spark, str(tmp_path)).dtypes == [
        (dtype, dtype) for dtype in columns
    ]


def test_single_out_of_range_value_widens_inferred_type(spark, tmp_path):
    cases = {
        "int": [2**31 - 1, -(2**31), "0" * 40 + "7"],
        "bigint": [2**31, -(2**31) - 1, 2**63 - 1, -(2**63)],
        "decimal(38,0)": [2**63, -(2**63) - 1, 10**38 - 1],
        "double": [10**38, "1.0"],
        "string": ["+1", " 1", "1 Main St", "-", "True"],
    }
    dtypes, values = zip(*[(dtype, value) for dtype in cases for value in cases[dtype]])
    lines = [[f"c.{i}" for i in range(len(values))], [1] * len(values), values]
    (tmp_path / "a.csv").write_text(
        "\n".join(",".join(map(str, line)) for line in lines)
    )
    assert csv_files.csv_scan(spark, str(tmp_path)).dtypes == list(
        zip(lines[0], dtypes)
    )


def test_records_are_not_reparsed_after_schema_inference(spark, tmp_path):
    (tmp_path / "a.csv").write_text(
        "n,note\n" + "".join(f'{n},"a, b"\n' for n in range(500))
    )
    scanned_df = csv_files.csv_scan(spark, str(tmp_path))
    assert count_io_rows(spark, scanned_df.collect) == (500, 0)
    assert "regexp_extract_all" not in get_executed_plan(scanned_df)


def test_single_line_records_skip_multiline_reassembly_join(spark, tmp_path):
    rng = random.Random(0)
    texts = [
        f'{n},"a\nb"' if rng.random() < 0.02 else f'{n},"a,b"' for n in range(50_000)
    ]
    (tmp_path / "a.csv").write_text("\n".join(texts))
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "5k"}):
        records = read_records(spark, str(tmp_path))
        assert count_shuffled_rows(spark, records.collect) < len(texts) / 4
    assert collect_sorted_rows(records, "record_text") == sorted(zip(texts))


def test_multiline_records_span_chunk_boundaries(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(csv_lines, "_LINES_PER_STRETCH", 3)
    monkeypatch.setattr(joins, "FILTER_WORDS", 1)
    fragments = ['"', '",', ',"', '""', "a", ",", "\n", "\n", "\r\n"]
    content = "".join(random.Random(1).choices(fragments, k=9000)) + "\n"
    (tmp_path / "a.csv").write_bytes(content.encode())
    records = read_records(spark, str(tmp_path))
    assert collect_sorted_rows(records, "line_no", "record_text") == list(
        split_csv_records(content)
    )
