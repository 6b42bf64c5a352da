"""Tests for example CSV files. All lines, including malformed ones, are synthetic."""

import gzip
from itertools import product
from pathlib import Path

from feedforge.jobs import sets
from feedforge.schemas import EXAMPLE_COLUMNS
from feedforge.sources.example_files import (
    SETS_TABLE,
    example_csv_line_sql,
    parse_example_lines,
    read_example_lines,
    read_splits,
)
from tests.builders import (
    make_example,
    sort_rows,
    stopped,
    table,
    collect_sorted_tuples,
)

EDGE_CASE_STRINGS = [
    "a,b",
    'say "hi"',
    '"',
    " padded ",
    "back\\",
    '\\"',
    "NA",
    "null",
    "#",
    "日本",
    "",
    "x" * 9000,
]


def make_csv_line(**fields: str) -> str:
    return ",".join((dict.fromkeys(EXAMPLE_COLUMNS, "") | fields).values())


def parse_lines(spark, lines):
    lines_df = table(
        spark, "example_lines", [(n, "train", text) for n, text in enumerate(lines)]
    )
    return parse_example_lines(lines_df).orderBy("line_id").collect()


def test_fields_are_quoted_only_when_needed(spark):
    row = make_example(
        1, label=1, user_country='a "b"', user_province=" c\\", pub_id=None, grade=None
    )
    (line,) = table(spark, "examples", [row]).selectExpr(example_csv_line_sql()).first()
    assert line == '1,0,"a ""b""", c\\,0,0,0,,0,,,0,,0,0,0,0,0,0,0,0,0,0'


def test_csv_export_round_trips_with_defaults_for_nulls(spark, output):
    texts = [*EDGE_CASE_STRINGS, "NA", *map("".join, product('",\\\n\r \0a', repeat=3))]
    rows = [
        make_example(n, user_province=text, user_id=2**62 + 1)
        for n, text in enumerate(texts)
    ]
    row_with_nulls = make_example(99, "test", 1, grade=None, pub_id=None)
    version = sets.export_as_csv(
        table(spark, "examples", [*rows, row_with_nulls]), output
    )
    assert version.notes["sizes"] == {"train": len(rows), "test": 1}
    assert collect_sorted_tuples(read_splits(version)) == sort_rows(
        row[1:] for row in [*rows, make_example(0, "test", 1)]
    )
    train_df = parse_example_lines(
        read_example_lines(spark, f"{output}/sets/split=train")
    )
    expected = sort_rows((*row[2:], None) for row in rows)
    assert collect_sorted_tuples(train_df, *EXAMPLE_COLUMNS, "reason") == expected


def test_fixed_paths_contain_only_last_successful_export(spark, output):
    def export(*user_ids):
        sets.export_as_csv(
            table(spark, "examples", [make_example(0, user_id=n) for n in user_ids]),
            output,
        )

    export(1, 2, 3)
    unmanaged_files = [
        Path(output, SETS_TABLE, "_notes"),
        Path(output, SETS_TABLE, "split=train", "_notes"),
    ]
    for path in unmanaged_files:
        path.write_text("kept")
    export(4, 5)
    with stopped():
        export(6)
    assert collect_sorted_tuples(
        spark.read.csv(f"{output}/sets/split=train"), "_c1"
    ) == [("4",), ("5",)]
    assert spark.read.text(f"{output}/sets").count() == 2
    assert spark.read.text(f"{output}/sets/split=test").count() == 0
    assert [path.read_text() for path in unmanaged_files] == ["kept", "kept"]


def test_rerun_overwrites_splits_and_supports_single_file_output(spark, output):
    df = table(
        spark, "examples", [make_example(n, user_id=n) for n in range(20)]
    ).repartition(4)
    sets.export_as_csv(df, output)
    version = sets.export_as_csv(df.filter("user_id < 10"), output, single_file=True)
    (file,) = Path(version.folders(SETS_TABLE)[0]).glob("split=*/*.gz")
    assert len(gzip.decompress(file.read_bytes()).splitlines()) == 10
    assert version.notes["sizes"] == {"train": 10, "test": 0}


def test_empty_input_exports_empty_splits(spark, output):
    version = sets.export_as_csv(table(spark, "examples", []), output)
    assert version.notes["sizes"] == {"train": 0, "test": 0}
    assert read_splits(version).count() == 0


def test_parser_round_trips_serialized_lines(spark):
    rows = [
        make_example(n, grade=text, user_country=text)
        for n, text in enumerate(EDGE_CASE_STRINGS)
    ]
    lines_df = (
        table(spark, "examples", rows)
        .orderBy("example_id")
        .selectExpr(example_csv_line_sql())
    )
    parsed = parse_lines(spark, [line for (line,) in lines_df.collect()])
    assert [tuple(row[name] for name in EXAMPLE_COLUMNS) for row in parsed] == [
        r[2:] for r in rows
    ]


def test_malformed_lines_have_rejection_reason(spark):
    cases = {
        make_csv_line(): None,
        make_csv_line(label="+1", user_id="-007", user_level='"3"', grade='""'): None,
        make_csv_line(grade='5" disc'): None,
        "": "field_count",
        make_csv_line()[:-1]: "field_count",
        make_csv_line(grade="a,b"): "field_count",
        make_csv_line(grade='"open'): "bad_quotes",
        make_csv_line(grade='"closed"early'): "bad_quotes",
        make_csv_line(user_id="None"): "bad_integer",
        make_csv_line(user_id="1.0"): "bad_integer",
        make_csv_line(user_id=" 1"): "bad_integer",
        make_csv_line(user_id="١"): "bad_integer",
        make_csv_line(user_level=str(2**31)): "bad_integer",
        make_csv_line(like_num=str(2**63)): "bad_integer",
        make_csv_line(label="2"): "bad_label",
    }
    assert dict(zip(cases, (row.reason for row in parse_lines(spark, cases)))) == cases
