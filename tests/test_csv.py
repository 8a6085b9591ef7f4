"""Tests for reading, validating and loading CSV files. The malformed lines are synthetic."""

import gzip

import pytest

from tests.support import (
    HEADER,
    assert_rows_equal,
    make_csv_line,
    record,
    settings,
    to_sorted_tuples,
    values,
)
from wardlens import Store, clean, read_admissions
from wardlens.operators.joins import BROADCAST_BYTES_SETTING
from wardlens.plans import csv_exports
from wardlens.schema import LINES_SCHEMA, RECORD_SCHEMA, SchemaError
from wardlens.sources import csv_folder, dataset
from wardlens.sources import store as stores
from wardlens.sources.store import Commit
from wardlens.streaming.csv_arrivals import start_csv_readmissions


@pytest.fixture
def inbox(tmp_path):
    folder = tmp_path / "inbox"
    folder.mkdir()
    return folder


@pytest.fixture
def store(spark, tmp_path):
    return Store(spark, tmp_path / "store")


def write_inbox_csv(inbox, file_name, *room_numbers, **overrides):
    lines = [
        HEADER,
        *(make_csv_line(room_number=room, **overrides) for room in room_numbers),
    ]
    (inbox / file_name).write_text("\n".join(lines) + "\n")


def stop(*_):
    raise OSError("stopped")


def test_csv_round_trip_preserves_schema_and_rows(spark, odd_dir, tmp_path):
    raw_df = dataset.admissions(spark, odd_dir).replace("", None)
    csv_options = {
        "ignoreLeadingWhiteSpace": False,
        "ignoreTrailingWhiteSpace": False,
        "escape": '"',
    }
    raw_df.toDF(*HEADER.split(",")).write.csv(
        f"{tmp_path}/admissions.csv", header=True, **csv_options
    )
    reloaded_df = dataset.admissions(spark, str(tmp_path))
    assert reloaded_df.schema == RECORD_SCHEMA
    assert_rows_equal(reloaded_df, to_sorted_tuples(raw_df))
    assert_rows_equal(clean(reloaded_df), to_sorted_tuples(clean(raw_df)))


def test_unknown_columns_are_strings_unless_schema_is_inferred(spark, inbox):
    (inbox / "a.csv").write_text(
        f"ICU days,{HEADER}\n3,{make_csv_line(age='61 yrs')}\n"
    )
    default = read_admissions(spark, inbox).first()
    inferred = read_admissions(spark, inbox, infer_schema=True).first()
    assert (default.ICU_days, default.age, inferred.ICU_days, inferred.age) == (
        "3",
        None,
        3,
        None,
    )


def test_explicit_schema_applies_types_by_column_name(spark, inbox):
    (inbox / "a.csv").write_text(f"ICU days,,{HEADER}\n3,x,{make_csv_line()}\n")
    df = read_admissions(spark, inbox, schema="`icu days` double, room_number string")
    assert to_sorted_tuples(df.select("ICU_days", "_c1", "room_number", "age")) == [
        (3.0, "x", "12", 40)
    ]


@pytest.mark.parametrize("extra", ["treatment", "age", "Age", "blood_type"])
def test_rejects_headers_that_collide_after_normalization(spark, inbox, extra):
    (inbox / "a.csv").write_text(f"{HEADER},{extra}\n{make_csv_line()},1\n")
    with pytest.raises(SchemaError, match=f"become equal.*{extra}"):
        read_admissions(spark, inbox / "a.csv")


def test_both_readers_parse_invalid_numbers_as_null(spark, inbox):
    bills = ["12d", "5f", "0x1p4", " 1e2 ", "-.5"]
    lines = [
        make_csv_line(billing_amount=b, age="1.0", room_number=i)
        for i, b in enumerate(bills)
    ]
    (inbox / "1.csv").write_text("\n".join([HEADER, *lines]))
    for df in (read_admissions(spark, inbox), csv_exports.read_folder(spark, inbox)):
        actual = to_sorted_tuples(df.select("room_number", "billing_amount", "age"))
        assert actual == [
            (i, bill, None) for i, bill in enumerate([None, None, None, 100.0, -0.5])
        ]


def test_skips_only_header_and_blank_lines(spark, inbox):
    (inbox / "1.csv").write_text(" \nName\n\t\nName\n\n#x\n\t\n\\\x1f \n")
    (inbox / "2.csv").write_text("\t\nName\nAnn\n")
    names = ["\t", "\t", "#x", "Name", "\\\x1f "]
    actual = to_sorted_tuples(
        csv_exports.read_folder(spark, inbox).select("file_id", "name")
    )
    assert actual == [*((1, name) for name in names), (2, None), (2, None)]


def test_split_files_are_parsed_in_the_scan_and_only_headers_are_staged(spark, inbox):
    write_inbox_csv(inbox, "1.csv", *range(300))
    with settings(spark, {"spark.sql.files.maxPartitionBytes": "1000"}):
        records_df = csv_exports.read_folder(spark, inbox)
        assert sorted(values(records_df, "room_number")) == list(range(300))
    staged_paths = [
        path for path in records_df.inputFiles() if path.endswith(".parquet")
    ]
    staged_df = spark.read.schema("line_text string, header_text string").parquet(
        *staged_paths
    )
    assert set(
        to_sorted_tuples(staged_df.selectExpr("coalesce(line_text, header_text)"))
    ) == {(HEADER,)}


def test_extra_columns_are_numeric_only_if_numeric_in_every_file(spark, inbox):
    (inbox / "1.csv").write_text(
        "Age,ICU days,Ward,Length of stay,a.b\n1,3,7,5,\n1,3,7,6,NaN\n"
    )
    (inbox / "2.csv").write_text(
        "ward,icu_DAYS,Age,length_of_stay\nB,1e1,2,\n7, 3.0 ,1,5\n"
    )
    stats_df = csv_exports.folder_statistics(spark, inbox).where(
        "n > 0 OR column_name = 'a.b'"
    )
    expected = [("a.b", 0, None), ("age", 3, 2.0), ("icu_days", 3, 10.0)]
    assert to_sorted_tuples(stats_df.select("column_name", "n", "max")) == expected


def test_small_batches_are_compacted(inbox, store, monkeypatch):
    monkeypatch.setattr(stores, "MAX_FOLDERS", 2)
    for i in range(5):
        write_inbox_csv(inbox, f"{i}.csv", i, i + 1)
    csv_exports.load_all_new_files(inbox, store, max_files=1)
    assert all(
        len(store.snapshot().folders(table)) <= 2
        for table in ("records", "loaded_files")
    )
    assert sorted(values(store.read("records"), "room_number")) == list(range(6))
    assert [row[2] for row in to_sorted_tuples(csv_exports.summarize_loads(store))] == [
        2,
        1,
        1,
        1,
        1,
    ]


def test_schema_error_lists_missing_columns(spark, inbox):
    (inbox / "a.csv").write_text(
        HEADER.replace("Blood Type", "Blood").replace("Doctor", "Dr")
    )
    with pytest.raises(SchemaError, match="blood_type, doctor"):
        read_admissions(spark, inbox / "a.csv")


def test_each_file_is_parsed_with_its_own_header(spark, inbox):
    write_inbox_csv(inbox, "export 1.csv", 12)
    windows_bytes = 'AGE,Name\r\n\r\n7,"A ""B"", C"\r\n'.encode("utf-8-sig")
    (inbox / "2024-export-2 copy.csv").write_bytes(windows_bytes)
    (inbox / "late.csv.gz").write_bytes(gzip.compress(b"Hospital\n South \n"))
    null_record = dict.fromkeys(record())
    expected = [(1, record()), (2, null_record | {"age": 7, "name": 'A "B", C'})]
    expected.append((None, null_record | {"hospital": " South "}))
    assert_rows_equal(
        csv_exports.read_folder(spark, inbox),
        [(i, *row.values()) for i, row in expected],
    )


def test_line_numbers_are_preserved_across_file_splits(spark, inbox):
    for name in ("1.csv", "2.csv"):
        (inbox / name).write_text("".join(f"{i}\n" for i in range(1, 3001)))
    with settings(spark, {"spark.sql.files.maxPartitionBytes": "1000"}):
        lines_df = csv_folder.read_lines(spark, [inbox])
    assert (
        lines_df.where("line_no = bigint(line_text)").count()
        == lines_df.count()
        == 6000
    )


def test_unpack_writes_header_to_every_part_file(spark, tmp_path):
    lines = ["", " ", "", "Age", *map(str, range(20))]
    lines_df = spark.createDataFrame(
        [(-5, 3 * i, text) for i, text in enumerate(lines)], LINES_SCHEMA
    )
    csv_folder.unpack(lines_df.repartition(5), f"{tmp_path}/out", lines_per_part=8)
    assert len(list(tmp_path.glob("out/*/*/part-*"))) > 5
    records_df = csv_exports.read_folder(spark, f"{tmp_path}/out").select(
        "file_id", "age"
    )
    assert to_sorted_tuples(records_df) == [(-5, age) for age in range(20)]


def test_long_fields_are_not_truncated(spark, inbox):
    long_field = 'a ""b"", ' * 50_000
    write_inbox_csv(inbox, "1.csv", 1, name=f'"{long_field}"')
    assert values(csv_exports.read_folder(spark, inbox), "name") == [
        long_field.replace('""', '"')
    ]


def test_validation_routes_lines_to_records_or_quarantine(spark, inbox, store):
    invalid_lines = [
        make_csv_line(name='"open'),
        make_csv_line(name='a"b'),
        "short",
        make_csv_line(age="x"),
    ]
    (inbox / "1.csv").write_text(
        "\n".join([HEADER, make_csv_line(), "", *invalid_lines])
    )
    (inbox / "2.csv").write_text("Name\nAnn\n")
    validation_df = csv_exports.validate(csv_folder.read_lines(spark, [inbox]), store)
    counts_df = validation_df.select(
        "accepted", "n_records", "n_malformed", "n_bad_number", "n_good"
    )
    assert to_sorted_tuples(counts_df) == [(False, 1, 0, 0, 1), (True, 5, 3, 1, 1)]
    assert to_sorted_tuples(store.read("records").drop("path")) == [
        (1, 2, *record().values())
    ]
    assert to_sorted_tuples(
        store.read("quarantine").select("file_id", "line_no", "reason")
    ) == [
        *((1, line_no, "malformed") for line_no in (4, 5, 6)),
        (1, 7, "bad_number"),
        (2, 1, "missing_columns"),
        (2, 2, "rejected_file"),
    ]


def test_incremental_load_resumes_after_failure_and_skips_loaded_files(
    inbox, store, monkeypatch
):
    assert csv_exports.load_new_files(inbox, store) == 0
    write_inbox_csv(inbox, "[a] 9.csv", 1, 2, 2)
    write_inbox_csv(inbox, "10.csv", 2, 3)
    assert csv_exports.load_new_files(inbox, store) == 2

    write_inbox_csv(inbox, "10.csv", 98, 99)
    write_inbox_csv(inbox, "11.csv", 1, 4)
    write_inbox_csv(inbox, "12.csv")
    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr(Commit, "publish", stop)
        csv_exports.load_new_files(inbox, store)
    assert [
        csv_exports.load_new_files(inbox, store, max_files=1) for _ in range(3)
    ] == [1, 1, 0]

    expected = [(9, 3, 2, 1), (10, 2, 1, 1), (11, 2, 1, 1), (12, 0, 0, 0)]
    assert to_sorted_tuples(csv_exports.summarize_loads(store)) == expected
    assert sorted(values(store.read("records"), "room_number")) == [1, 2, 3, 4]


@pytest.mark.parametrize("broadcast_bytes", ["-1", "50000"])
def test_small_batch_is_deduplicated_against_large_table(
    spark, inbox, store, broadcast_bytes
):
    write_inbox_csv(inbox, "1.csv", *range(10_000))
    write_inbox_csv(inbox, "2.csv", 5, 10_000)
    with settings(spark, {BROADCAST_BYTES_SETTING: broadcast_bytes}):
        while csv_exports.load_new_files(inbox, store, max_files=1):
            pass
    assert to_sorted_tuples(csv_exports.summarize_loads(store)) == [
        (1, 10_000, 10_000, 0),
        (2, 2, 1, 1),
    ]


def test_file_stream_counts_records_exactly_once_across_restarts(
    inbox, store, monkeypatch
):
    def run_stream():
        return to_sorted_tuples(
            start_csv_readmissions(inbox, store, max_files=1).drained()
        )

    assert run_stream() == []
    write_inbox_csv(inbox, "1.csv", 1, 1, 2)
    assert run_stream() == [("North", 2, 0, 0.0)]

    write_inbox_csv(inbox, "2.csv", 3, readmission="Yes")
    original_publish = Commit.publish
    with monkeypatch.context() as patch, pytest.raises(Exception, match="stopped"):
        patch.setattr(Commit, "publish", lambda *args: stop(original_publish(*args)))
        run_stream()
    write_inbox_csv(inbox, "3.csv", 1, 2)
    assert run_stream() == [("North", 3, 1, 0.33)]
