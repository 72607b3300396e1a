"""Tests for snapshot file discovery, routing, parsing and type conversion. Malformed inputs are synthetic."""

import json
import random
from dataclasses import replace
from datetime import date, datetime
from decimal import Decimal

import pytest

from keelbook.catalog import BUSINESS, Catalog, ColumnSpec, TableSpec
from keelbook.jobs import imports, intake, merges
from keelbook.sources import json_arrays, snapshot_folder
from keelbook.sources.snapshot_files import open_snapshots, route_files
from keelbook.sources.snapshot_rows import read_typed_objects
from keelbook.sources.tables import check_schema
from tests.support import (
    create_table_df,
    collect_sorted_rows,
    make_snapshot_file,
    write_database,
)

CAR = {
    "car_id": 1,
    "driver_id": 1,
    "make": "m",
    "model_name": "n",
    "model_year": 2020,
    "starting_miles": 0,
}

# Column type -> ({valid JSON text: expected value}, {invalid JSON text: violated rule}).
CONVERSION_CASES = {
    "int": (
        {"7": 7, '"-7"': -7, '"007"': 7, "null": None},
        dict.fromkeys(
            ["7.0", "7e0", '" 7"', '"+7"', '"7\\n"', '""', "2147483648", "true", "[7]"],
            "type",
        ),
    ),
    "decimal(18,8)": (
        {
            "1234567890.12345678": Decimal("1234567890.12345678"),
            '"-0.000000005"': Decimal("-1e-8"),
            "1e2": 100,
        },
        {
            "9999999999.999999995": "precision",
            '"1e30"': "precision",
            "1e999": "precision",
            '"1,5"': "type",
        },
    ),
    "double": (
        {"0.1": 0.1, '"1e-7"': 1e-7, "3": 3.0},
        dict.fromkeys(['"NaN"', '"1d"', "1e999"], "type"),
    ),
    "string": (
        {
            '"[1]"': "[1]",
            "12": "12",
            "false": "false",
            '"\\ud83d\\ude00 "': "😀 ",
            '""': "",
        }
        | {number: number for number in ("1.50", "2.0", "1e3", "-0")},
        {"[1]": "type", "{}": "type", '"toolong"': "length"},
    ),
    "boolean": ({"true": True, "false": False}, {"1": "type", '"yes"': "type"}),
    "date": (
        {'"2020-02-29"': date(2020, 2, 29)},
        dict.fromkeys(['"2021-02-29"', '"2020"', '"2020-01-01T00:00:00"'], "type"),
    ),
    "timestamp_ntz": (
        {'"2021-03-14T02:30:00.1234567"': datetime(2021, 3, 14, 2, 30, 0, 123456)},
        dict.fromkeys(
            [
                '"2021-03-14"',
                '"2021-03-14 02:30:00"',
                '"2021-03-14T24:00:00"',
                '"2021-03-14T02:30:00Z"',
            ],
            "type",
        ),
    ),
    "binary": (
        {'"AP8="': b"\x00\xff", '""': b""},
        dict.fromkeys(['"AP8"', '"A P8"', "1234"], "type"),
    ),
}


@pytest.mark.parametrize("data_type", CONVERSION_CASES)
def test_converts_valid_json_values_and_flags_invalid_ones(spark, data_type):
    valid_cases, invalid_cases = CONVERSION_CASES[data_type]
    spec = TableSpec(
        "s",
        "t",
        (
            ColumnSpec(
                "position", data_type, max_length=5 if data_type == "string" else None
            ),
        ),
    )
    text = (
        "["
        + ",".join(
            f'{{"position": {value}}}' for value in [*valid_cases, *invalid_cases]
        )
        + "]"
    )
    files_df = create_table_df(
        spark,
        "snapshot_files",
        [{"file_path": "[S].[T].json", "snapshot_no": 1, "file_text": text}],
    )
    actual = collect_sorted_rows(
        read_typed_objects(route_files(files_df, Catalog([spec])), spec),
        "_position",
        "position",
        "_faults[0].rule",
    )
    assert [row[1:] for row in actual[: len(valid_cases)]] == [
        (value, None) for value in valid_cases.values()
    ]
    assert (
        dict(zip(invalid_cases, (rule for _, _, rule in actual[len(valid_cases) :])))
        == invalid_cases
    )


def test_file_must_contain_single_json_array_of_objects(spark):
    valid_cases = {
        "[]": 0,
        "\ufeff [ {} ,\r\n {} ] \n": 2,
        '[{"a": 1, "a": {"k": 1, "k": 2}}]': 1,
    }
    invalid_cases = [
        "",
        "null",
        "{}",
        "[{}",
        "[{},]",
        "[{}] x",
        "[{}][{}]",
        "[{}]}",
        "{}\n{}",
        "[null]",
        "[[]]",
        "[{'a': 1}]",
        '[{"a": NaN}]',
        '[{}],"x":1',
        '[{}],"objects":[{}]',
        '[{}],"_end":true} junk',
        '[{}]},"x":{"objects":[]',
    ]
    texts = [*valid_cases, *invalid_cases]
    files_df = create_table_df(
        spark,
        "snapshot_files",
        [
            make_snapshot_file(snapshot_no, "cars", text)
            for snapshot_no, text in enumerate(texts)
        ],
    )
    actual = [
        row[1:]
        for row in collect_sorted_rows(
            route_files(files_df).inventory(), "snapshot_no", "status", "object_count"
        )
    ]
    assert actual == [("read", count) for count in valid_cases.values()] + [
        ("broken", None)
    ] * len(invalid_cases)


@pytest.fixture
def folder(tmp_path):
    root = tmp_path / "export [a+b] 100%"
    contents = {
        "[Vehicles].[Cars].json": json.dumps([CAR]).encode(),
        "[dbo].[roles].json/part-00000-a.txt": b"[{}, {}]",
        "[dbo].[users].json": b"",
        "[dbo].[user_roles].json": b'[{"user_id": "\xff"}]',
        "deep/é r/[vehicles].[cars].json": b"[]",
        "[old].[rates].json": b"[]",
        "notes.txt": b"hello",
    }
    for path, content in contents.items():
        (root / path).parent.mkdir(parents=True, exist_ok=True)
        (root / path).write_bytes(content)
    return str(root)


def test_folder_inventory_lists_all_files_including_empty_ones(spark, folder):
    assert collect_sorted_rows(
        intake.read_snapshot(spark, folder=folder),
        "file_path",
        "status",
        "object_count",
    ) == [
        ("[Vehicles].[Cars].json", "read", 1),
        ("[dbo].[roles].json/part-00000-a.txt", "read", 2),
        ("[dbo].[user_roles].json", "broken", None),
        ("[dbo].[users].json", "broken", None),
        ("[old].[rates].json", "unknown_table", None),
        ("deep/é r/[vehicles].[cars].json", "read", 0),
        ("notes.txt", "skipped", None),
    ]


def test_read_snapshot_writes_tables_with_declared_schema(spark, folder, out):
    intake.read_snapshot(spark, out=out, folder=folder)
    cars_df = spark.read.parquet(f"{out}/cars.parquet")
    check_schema(cars_df, BUSINESS["cars"])
    assert collect_sorted_rows(cars_df, "_verdict", "model_year") == [
        ("accepted", 2020),
        ("empty", None),
    ]


def test_filter_recursive_and_pattern_options_select_files(spark, folder):
    def read_table_names(**options):
        return [
            name
            for (name,) in collect_sorted_rows(
                intake.read_snapshot(spark, folder=folder, **options), "table_name"
            )
        ]

    assert read_table_names(file_filter="[?ehicles]*") == ["cars", "cars"]
    assert read_table_names(file_filter="[?ehicles]*", recursive=False) == ["cars"]
    assert read_table_names(
        file_filter="*.txt", pattern=r"(?<table>\w+)\.(?<schema>txt)$"
    ) == ["notes"]


@pytest.mark.parametrize("fragments_per_run", [1, 7])
@pytest.mark.parametrize("place", ["folder", "source"])
def test_split_read_matches_whole_file_read(
    spark, tmp_path, monkeypatch, fragments_per_run, place
):
    rng = random.Random(0)
    values = [
        1,
        "}",
        "{{",
        '"}',
        "\\",
        '\\"},{"',
        "é😀}",
        {"a": {"b": "}"}},
        [{}, {}],
        "]",
    ]
    objects = [
        {"n": index, "v": rng.choice(values), "w": rng.choice(values)}
        for index in range(400)
    ]
    compact = json.dumps(objects, ensure_ascii=False)
    indented = "\ufeff" + json.dumps(objects, indent=2) + "\r\n"
    middle_fragment = ', {"n": 200,'
    malformed_fragments = [
        ' {"n": 200,',
        ',, {"n": 200,',
        ', 5, {"n": 200,',
        ', {n": 200,',
        ', {"n": x,',
        '][{"n": 200,',
        '[{"n": 200,',
    ]
    texts = [
        compact,
        indented,
        "[]",
        "[{}]",
        "",
        compact[:-1],
        compact[:9000],
        compact + "}",
        compact[:-1] + ",]",
    ]
    texts += [
        compact.replace(middle_fragment, fragment) for fragment in malformed_fragments
    ]
    contents = [
        *(text.encode() for text in texts),
        compact.encode().replace(b'"n": 200', b'"\xff": 200'),
    ]
    for index, content in enumerate(contents):
        (tmp_path / f"{index} [vehicles].[cars].json").write_bytes(content)
    if place == "source":
        files_df = open_snapshots(spark, folder=str(tmp_path)).files
        files_df.select("file_path", "snapshot_no", "file_text").write.parquet(
            str(tmp_path / "snapshot_files.parquet")
        )

    def read_entries(session) -> list[tuple]:
        entries_df = open_snapshots(session, **{place: str(tmp_path)}).entries()
        return collect_sorted_rows(
            entries_df, "_file_path", "_position", "to_json(_fields)", "_broken_text"
        )

    whole_file_entries = read_entries(spark)
    assert (
        len(whole_file_entries),
        sum(row[3] is not None for row in whole_file_entries),
    ) == (815, 13)

    small_split_session = spark.newSession()
    small_split_session.conf.set("spark.sql.files.maxPartitionBytes", "5000")
    monkeypatch.setattr(snapshot_folder, "MAX_WHOLE_FILE_BYTES", 1)
    monkeypatch.setattr(json_arrays, "FRAGMENTS_PER_RUN", fragments_per_run)
    assert read_entries(small_split_session) == whole_file_entries


def test_oversized_file_table_row_is_parsed_across_partitions(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(snapshot_folder, "MAX_WHOLE_FILE_BYTES", 1 << 20)
    rng = random.Random(0)
    cars = [
        {**CAR, "car_id": car_id, "notes": rng.randbytes(100).hex()}
        for car_id in range(40_000)
    ]
    source = write_database(
        tmp_path, snapshot_files=[make_snapshot_file(3, "cars", cars)]
    )
    objects_df = read_typed_objects(
        replace(open_snapshots(spark, source), spread=None), BUSINESS["cars"]
    )
    actual = collect_sorted_rows(
        objects_df, "_position", "car_id", "notes", "spark_partition_id()"
    )
    assert [row[:3] for row in actual] == [
        (index, index, car["notes"]) for index, car in enumerate(cars)
    ]
    assert len({row[3] for row in actual}) > 1


def test_invalid_records_are_quarantined_or_raise_in_strict_mode(spark, tmp_path, out):
    files = [
        make_snapshot_file(3, "cars", [CAR, {**CAR, "model_year": "new"}]),
        make_snapshot_file(3, "cars", "[{", "b"),
    ]
    source = write_database(tmp_path / "db", snapshot_files=files)
    assert collect_sorted_rows(
        intake.read_json_typed(spark, source, out), "position"
    ) == [(0,)]
    invalid_record, malformed_file = collect_sorted_rows(
        spark.read.parquet(f"{out}/reports/quarantine.parquet"),
        "verdict",
        "position",
        "reason",
        "raw_text",
    )
    assert (
        invalid_record[:3] == ("bad", 1, "model_year breaks the type rule")
        and json.loads(invalid_record[3])["model_year"] == "new"
    )
    assert (malformed_file[0], malformed_file[3]) == ("broken", "[{")

    with pytest.raises(Exception, match="object 1 - model_year breaks the type rule"):
        intake.read_json_typed(
            spark,
            write_database(tmp_path / "bad", snapshot_files=files[:1]),
            strict=True,
        )


def test_interrupted_quarantine_job_resumes_without_duplicates(
    spark, tmp_path, out, stopped_at
):
    objects = [CAR, {**CAR, "make": "later"}, {"car_id": 2}, {"car_id": "x"}]
    source = write_database(
        tmp_path / "db",
        snapshot_files=[
            make_snapshot_file(1, "cars", objects),
            make_snapshot_file(2, "cars", [CAR]),
        ],
    )
    with stopped_at("summary.parquet"):
        intake.quarantine_snapshot(spark, source, out)
    assert collect_sorted_rows(intake.quarantine_snapshot(spark, source, out)) == [
        (1, "cars", 1, 0, 4, 1, 1, 1, 1),
        (2, "cars", 1, 0, 1, 0, 0, 0, 1),
    ]
    assert collect_sorted_rows(
        spark.read.parquet(f"{out}/accepted/cars.parquet"), "snapshot_no", "make"
    ) == [(1, "later"), (2, "m")]
    quarantine = collect_sorted_rows(
        spark.read.parquet(f"{out}/quarantine/cars.parquet"),
        "position",
        "verdict",
        "raw_text",
    )
    expected = [
        (0, "superseded", objects[0]),
        (2, "incomplete", objects[2]),
        (3, "bad", objects[3]),
    ]
    assert [
        (position, verdict, json.loads(text)) for position, verdict, text in quarantine
    ] == expected


def test_long_values_and_duplicate_nested_keys_cause_no_deletes_in_default_session(
    spark, tmp_path
):
    extra_fields = [
        '"extra": {"k": 1, "k": 2}',
        f'"extra": {"7" * 1200}',
        f'"notes": "{"x" * 21_000_000}"',
    ]
    texts = [
        f"[{json.dumps({**CAR, 'car_id': n})[:-1]}, {field}}}]"
        for n, field in enumerate(extra_fields, start=1)
    ]
    files = [
        make_snapshot_file(3, "cars", text, str(part))
        for part, text in enumerate(texts)
    ]
    source = write_database(tmp_path, cars=[{}, {}, {}], snapshot_files=files)
    default_session = spark.newSession()
    assert (
        collect_sorted_rows(
            open_snapshots(default_session, source).inventory(),
            "status",
            "object_count",
        )
        == [("read", 1)] * 3
    )
    assert (
        collect_sorted_rows(
            merges.merge_changes(default_session.newSession(), source), "action"
        )
        == [("UPDATE",)] * 3
    )


@pytest.mark.parametrize(
    "field",
    [f'"deep": {"[" * 1500}{"]" * 1500}', f'"{"n" * 60_000}": 1'],
    ids=["depth", "name"],
)
def test_valid_json_exceeding_parser_limits_raises_with_file_path(spark, field):
    files_df = create_table_df(
        spark,
        "snapshot_files",
        [make_snapshot_file(3, "cars", f"[{{{field}}}]", "odd")],
    )
    with pytest.raises(Exception, match=r"3/odd/.* is beyond the limits"):
        route_files(files_df).inventory().collect()


def test_imports_hidden_files_but_ignores_metadata_and_staging_files(spark, tmp_path):
    name = "[vehicles].[cars].json"
    root = tmp_path / "_export"
    hidden = [f"_b/{name}", f"a/_2_{name}", f".c/_d/.{name}", f"_k=v{name}"]
    ignored = [
        f"_staging-{'0' * 32}/{name}",
        f"a/_temporary/{name}",
        "a/_SUCCESS",
        "_run.json",
    ]
    contents = {
        path: json.dumps([{**CAR, "car_id": n}])
        for n, path in enumerate([name, *hidden, *ignored], start=1)
    }
    for path, text in {**contents, "_b/_[dbo].[roles].json": ""}.items():
        (root / path).parent.mkdir(parents=True, exist_ok=True)
        (root / path).write_text(text)
    status_by_path = dict(
        collect_sorted_rows(
            intake.read_snapshot(spark, folder=str(root)), "file_path", "status"
        )
    )
    assert status_by_path == {
        **dict.fromkeys([name, *hidden], "read"),
        "_b/_[dbo].[roles].json": "broken",
    }
    source = write_database(tmp_path / "db", cars=[{}] * 5)
    summary_df = imports.import_snapshot(
        spark, source, folder=str(root), catalog=BUSINESS.only("cars")
    )
    assert collect_sorted_rows(summary_df, "status", "inserted", "deleted") == [
        ("merged", 0, 0)
    ]
