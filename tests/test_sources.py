"""Test reading CSV files and the landing directory."""

import gzip
import random

import pytest
from pyspark.sql.functions import spark_partition_id

from deedhouse.errors import MissingColumnsError, SourceNotFoundError
from deedhouse.quality.extracts import check_headers
from deedhouse.schema import REQUIRED_SCHEMA
from deedhouse.sources.csv_files import scan_csv
from deedhouse.sources.landing import scan_landing
from tests.compare import assert_same_rows
from tests.tables import csv_line, raw_row, write_extract

HEADER = ",".join(REQUIRED_SCHEMA.names)


def required(row):
    return tuple(row[name] for name in REQUIRED_SCHEMA.names)


def test_each_file_is_parsed_using_its_own_header(spark, tmp_path):
    rows = [raw_row(id_mutation=name) for name in "ABC"]
    write_extract(tmp_path / "extract_2023_dep06.csv.gz", rows[:1])
    write_extract(
        tmp_path / "extract_2023_dep2A.csv", rows[1:2], REQUIRED_SCHEMA.names[::-1]
    )
    write_extract(
        tmp_path / "extract_2024_dep971.csv.gz",
        rows[2:],
        ["note", *sorted(REQUIRED_SCHEMA.names), "note"],
    )
    extracts = [(2023, "06"), (2023, "2A"), (2024, "971")]
    expected = [extract + required(row) for extract, row in zip(extracts, rows)]
    assert_same_rows(scan_landing(spark, str(tmp_path)).collect(), expected)
    assert_same_rows(
        scan_landing(spark, str(tmp_path), years=[2023]).collect(), expected[:2]
    )
    assert_same_rows(
        scan_landing(spark, str(tmp_path), [2023], ["2A", "971"]).collect(),
        expected[1:2],
    )
    assert scan_landing(spark, str(tmp_path), departements=["6"]).isEmpty()


def test_incomplete_files_are_ignored_and_invalid_files_are_logged(
    spark, tmp_path, caplog
):
    for name in (
        "extract_2023_dep75.csv",
        "extract_2023_dep06.csv.gz.part",
        "notes.csv",
    ):
        write_extract(tmp_path / name, [raw_row()])
    (tmp_path / "extract_2023_dep13.csv.gz").touch()
    write_extract(
        tmp_path / "extract_2023_dep31.csv.gz", [raw_row()], REQUIRED_SCHEMA.names[1:]
    )
    write_extract(
        tmp_path / "extract_2023_dep33.csv.gz",
        [raw_row()],
        [*REQUIRED_SCHEMA.names, "type_local"],
    )
    (tmp_path / "extract_2023_dep35.csv.gz").write_text(
        "<html>An error page, made up for the test.</html>"
    )

    assert [
        row.extract_departement for row in scan_landing(spark, str(tmp_path)).collect()
    ] == ["75"]
    assert caplog.messages == [
        "refused: extract_2023_dep31.csv.gz lacks the columns id_mutation",
        "refused: extract_2023_dep33.csv.gz repeats a required column",
        "refused: extract_2023_dep35.csv.gz is not gzipped",
    ]


def test_malformed_lines_are_kept_and_blank_lines_are_skipped(spark, tmp_path):
    lines = [
        f"\ufeff{HEADER}",
        "short,2023-01-02",
        "",
        " \t",
        ",",
        HEADER,
        "#long" + ",1" * 20,
    ]
    (tmp_path / "lines.csv").write_text("\r\n".join(lines), encoding="utf-8")
    rows = scan_csv(spark, str(tmp_path / "lines.csv")).collect()
    assert_same_rows(
        [
            (row.id_mutation, row.date_mutation, row.nombre_pieces_principales)
            for row in rows
        ],
        [
            ("short", "2023-01-02", None),
            (None, None, None),
            ("id_mutation", "date_mutation", None),
            ("#long", "1", 1),
        ],
    )


def test_numbers_parse_only_in_published_formats(spark, tmp_path):
    expected = {
        **{"000001": (1, 1.0), " +7 ": (7, 7.0), "-2147483648": (-(2**31), -(2.0**31))},
        **{
            "2147483648": (None, 2.0**31),
            "1.0": (None, 1.0),
            "2.45e5": (None, 245_000.0),
            ".5": (None, 0.5),
        },
        **dict.fromkeys(
            ["98000,00", "NaN", "Infinity", "1e999", "54 m²"], (None, None)
        ),
        **dict.fromkeys(["T3", "1d", "0x1p3", "\t4", "٣"], (None, None)),
    }
    rows = [
        raw_row(id_mutation=text, numero_disposition=text, valeur_fonciere=text)
        for text in expected
    ]
    parsed_rows = scan_csv(
        spark, str(write_extract(tmp_path / "numbers.csv.gz", rows))
    ).collect()
    assert {
        row.id_mutation: (row.numero_disposition, row.valeur_fonciere)
        for row in parsed_rows
    } == expected


def test_random_text_round_trips_through_csv_quoting(spark, tmp_path):
    rng = random.Random(3)
    columns = [
        "id_mutation",
        "nature_mutation",
        "code_postal",
        "nom_commune",
        "type_local",
    ]
    rows = [
        raw_row(
            **{
                name: "".join(rng.choices('"",, \\#\'é;\ta', k=rng.randint(1, 6)))
                for name in columns
            }
        )
        for _ in range(3_000)
    ]
    path = write_extract(
        tmp_path / "text.csv",
        rows,
        [*sorted(REQUIRED_SCHEMA.names)[:-2], "valeur_fonciere", "type_local"],
    )
    assert_same_rows(scan_csv(spark, str(path)).collect(), map(required, rows))


def test_glob_characters_in_paths_are_treated_literally(spark, tmp_path):
    path = write_extract(tmp_path / "a b" / "sales [2023] {v2}.csv", [raw_row()])
    assert scan_csv(spark, str(path)).count() == 1


def test_scan_csv_raises_on_missing_file_or_columns(spark, tmp_path):
    with pytest.raises(SourceNotFoundError):
        scan_csv(spark, str(tmp_path / "absent.csv"))
    (tmp_path / "other.csv").write_text("a,b\n1,2\n")
    with pytest.raises(MissingColumnsError, match="code_commune"):
        scan_csv(spark, str(tmp_path / "other.csv"))


@pytest.mark.parametrize("copies", [1, 3_000], ids=["small", "large"])
def test_parsing_is_independent_of_file_size_and_compression(spark, tmp_path, copies):
    rows = [
        raw_row(nature_mutation=text)
        for text in ("a\uffffb", '"\uffff,', "\x1a", "\u3000", "a\0b", "\x85\u2028")
    ]
    lines = [
        *(csv_line(required(row)) for row in rows),
        "\x1a",
        "\u3000 \xa0",
        "",
    ] * copies
    expected = [*map(required, rows), ("\x1a", *[None] * 11)] * copies
    content = "\n".join([HEADER, *lines]).encode()
    (tmp_path / "extract_2023_dep06.csv").write_bytes(content)
    (tmp_path / "extract_2023_dep75.csv.gz").write_bytes(gzip.compress(content))

    assert_same_rows(
        scan_landing(spark, str(tmp_path)).select(*REQUIRED_SCHEMA.names).collect(),
        expected * 2,
    )
    single_file_df = scan_csv(spark, str(tmp_path / "extract_2023_dep75.csv.gz"))
    assert_same_rows(single_file_df.collect(), expected)
    assert [
        row.data_lines for row in check_headers(spark, str(tmp_path)).collect()
    ] == [len(expected)] * 2
    assert (
        copies == 1
        or single_file_df.select(spark_partition_id()).distinct().count() > 3
    )


def test_only_first_line_is_skipped_when_file_has_multiple_splits(
    spark, tmp_path, configure
):
    configure({"spark.sql.files.maxPartitionBytes": "2000"})
    (tmp_path / "headers.csv").write_text(f"{HEADER}\n" * 200)
    assert scan_csv(spark, str(tmp_path / "headers.csv")).count() == 199


def test_long_header_is_not_truncated(spark, tmp_path):
    path = write_extract(
        tmp_path / "wide.csv.gz", [raw_row()], ["x" * (2 << 20), *REQUIRED_SCHEMA.names]
    )
    assert scan_csv(spark, str(path)).collect() == [required(raw_row())]
