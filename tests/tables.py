"""Builders for small test tables. All locations, prices and corrupted values are synthetic."""

import csv
import gzip
import io
import random
from datetime import date, datetime, timedelta, timezone
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import DateType, LongType, StringType, StructType, TimestampType
from pyspark.sql.pandas.types import to_arrow_schema

from deedhouse.schema import (
    LEDGER_SCHEMA,
    LOCATION_COLUMNS,
    LOCATION_KEYS_SCHEMA,
    PUBLISHED_SCHEMA,
    RAW_SCHEMA,
    REQUIRED_SCHEMA,
    schema_of,
)

NAN, INF = float("nan"), float("inf")

SCHEMAS = {
    "mutation_rows": RAW_SCHEMA,
    "reissued_rows": RAW_SCHEMA,
    "landing_files": schema_of(
        file_name=StringType(), landed_at=TimestampType(), header_line=StringType()
    ),
    "landing_lines": schema_of(
        line_id=LongType(), file_name=StringType(), line_text=StringType()
    ),
    "load_ledger": LEDGER_SCHEMA,
    "landing_deliveries": schema_of(
        delivery_id=LongType(),
        file_name=StringType(),
        delivered_at=TimestampType(),
        size_bytes=LongType(),
        checksum=StringType(),
    ),
    "location_keys": LOCATION_KEYS_SCHEMA,
    "departement_regions": schema_of(
        code_departement=StringType(), region_name=StringType()
    ),
    "commune_mergers": schema_of(
        old_code=StringType(), new_code=StringType(), effective_date=DateType()
    ),
}

_EDGE_CASE_VALUES = {
    "id_mutation": [None, "", " ", "é", "\U0001f3e0", "～"],
    "date_mutation": [
        *[
            None,
            "",
            "2023",
            "2023-02-30",
            "2023-13-01",
            "07/03/2023",
            "2023-03-07 00:00:00",
            " 2023-03-07",
        ],
        *[
            "2023-03-07\n",
            "0000-01-01",
            "+2023-03-07",
            "２０２３-03-07",
            "2023-3-7",
            "2024-2-29",
            "1582-10-10",
        ],
        *["2022-12-26", "2022-12-31", "2023-01-01", "2023-12-31", "2100-01-01"],
    ],
    "numero_disposition": [None, 0, -1, 2, 2**31 - 1],
    "nature_mutation": [None, "", "vente", "Vente "],
    "valeur_fonciere": [None, NAN, INF, -INF, 0.0, -0.0, -5.0, 1.0, 0.001, 3e9, 1e30],
    "code_postal": [None, "", "6000"],
    "code_commune": [None, "", "1", "\U0001f3e0", "～"],
    "nom_commune": [
        None,
        "",
        "BOURG",
        "Bourg ",
        'Bourg, dit "le Haut"',
        "E\u0301tang",
        "Étang",
        "#Bourg",
        "a\\",
    ],
    "code_departement": [
        None,
        "",
        "6",
        "75 ",
        "a/b=%",
        "é" * 300,
        "__HIVE_DEFAULT_PARTITION__",
        "null",
    ],
    "type_local": [None, "", "maison", "Maison ", "APPARTEMENT"],
    "surface_reelle_bati": [None, NAN, INF, 0.0, -0.0, -40.0, 1e-300, 0.5],
    "nombre_pieces_principales": [None, -1, 0, 99],
    "adresse": [None, "", "x" * 3000],
    "id_parcelle": [None, ""],
    "lot1_numero": [None, "", "2"],
    "lot1_surface_carrez": [NAN, 31.5],
    "surface_terrain": [INF, 400.0],
    "longitude": [None, NAN, 0.0, -0.0, 181.0, -0.004],
    "latitude": [None, INF, 0.0, -91.0],
}

_EDGE_CASE_CELLS = [
    "000001",
    " 7 ",
    "+3",
    "1.0",
    "2147483648",
    "98000,00",
    "2.45e5",
    "1e999",
    ".5",
    "5.",
    "NaN",
    "54 m²",
]
_EDGE_CASE_CELLS += ["T3", " ", "1d", "0x10", "٣", "\t4"]


def raw_row(**overrides) -> dict:
    """Return a raw row with valid defaults and the given column overrides."""
    defaults = {
        "id_mutation": "M1",
        "date_mutation": "2023-03-07",
        "numero_disposition": 1,
        "nature_mutation": "Vente",
        "valeur_fonciere": 200_000.0,
        "code_postal": "06000",
        "code_commune": "06001",
        "nom_commune": "Bourg",
        "code_departement": "06",
        "type_local": "Maison",
        "surface_reelle_bati": 100.0,
        "nombre_pieces_principales": 4,
        "received_at": datetime(2023, 4, 1, tzinfo=timezone.utc),
    }
    return dict.fromkeys(RAW_SCHEMA.names) | defaults | overrides


def arrow_table(rows: list[dict], schema: StructType = RAW_SCHEMA) -> pa.Table:
    return pa.Table.from_pylist(rows, to_arrow_schema(schema))


def make_raw_df(spark: SparkSession, *rows: dict) -> DataFrame:
    return spark.createDataFrame(arrow_table(list(rows)), RAW_SCHEMA)


def write_tables(data_dir: Path, **tables: list[dict]) -> str:
    """Write every table to `data_dir` as Parquet. Omitted tables are written empty."""
    for name, schema in SCHEMAS.items():
        pq.write_table(
            arrow_table(tables.get(name, []), schema), data_dir / f"{name}.parquet"
        )
    return str(data_dir)


def csv_line(cells: list) -> str:
    buffer = io.StringIO()
    csv.writer(buffer, lineterminator="").writerow(cells)
    return buffer.getvalue()


def write_extract(
    path: Path, rows: list[dict], columns: list[str] = REQUIRED_SCHEMA.names
) -> Path:
    """Write rows to a CSV file, gzip-compressed if the path ends in `.gz`."""
    lines = [
        csv_line(columns),
        *(csv_line([row.get(name) for name in columns]) for row in rows),
    ]
    content = "".join(f"{line}\n" for line in lines).encode()
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_bytes(gzip.compress(content) if path.suffix == ".gz" else content)
    return path


def make_edge_case_tables(seed: int = 1) -> dict[str, list[dict]]:
    """Generate rows for every table with frequent ties, duplicates, nulls, non-finite numbers and edge-case strings."""
    rng = random.Random(seed)
    history = _make_edge_case_rows(rng, range(1_200))
    history += [
        _inject_edge_cases(rng, _make_valid_row(rng, 0), 0.2) for _ in range(900)
    ]
    reissue = [
        _inject_edge_cases(rng, row, 0.02)
        for row in history
        if row["code_departement"] in ("75", "", None)
    ]
    reissue = rng.sample(reissue, len(reissue) * 3 // 4)
    reissue += [
        row
        for row in _make_edge_case_rows(rng, range(1_200, 1_300))
        if row["code_departement"] not in ("06", "2A")
    ]
    surrogate_keys = rng.sample(range(5, 500), 40)
    codes = sorted({row["code_commune"] for row in history} - {None}) + [
        "gone1",
        "gone2",
    ]
    return {
        "mutation_rows": history,
        "reissued_rows": reissue,
        "location_keys": [
            {"location_sk": key} | {name: row[name] for name in LOCATION_COLUMNS}
            for key, row in zip(
                surrogate_keys, rng.choices(history, k=len(surrogate_keys))
            )
        ],
        "departement_regions": [
            {"code_departement": code, "region_name": name}
            for code, name in (
                ("75", "Capital"),
                ("06", "South"),
                ("6", "South"),
                ("", "Other"),
                ("99", "Unused"),
            )
        ],
        "commune_mergers": [
            {
                "old_code": rng.choice(codes),
                "new_code": rng.choice(codes),
                "effective_date": date(year, 1, 1),
            }
            for year in rng.choices([2019, 2020], k=2 * len(codes))
        ],
        "load_ledger": [
            dict(
                zip(
                    LEDGER_SCHEMA.names,
                    (entry_id, *entry, datetime(2024, 6, 1, tzinfo=timezone.utc)),
                )
            )
            for entry_id, entry in enumerate(
                [
                    (2023, "06", "loaded"),
                    (2023, "06", "failed"),
                    (2023, "75", "started"),
                    (2024, "2A", "LOADED"),
                ]
            )
        ],
        **_make_edge_case_landing(rng, history),
        "landing_deliveries": [
            {
                "delivery_id": delivery_id,
                "file_name": f"extract_2023_dep{rng.choice(['06', '06', '75'])}.csv{rng.choice(['', '.gz', '.part'])}",
                "delivered_at": datetime(
                    2024, rng.choice([5, 6, 7]), 1, tzinfo=timezone.utc
                ),
                "size_bytes": rng.choice([0, 10, 10]),
                "checksum": rng.choice([None, "a", "b"]),
            }
            for delivery_id in rng.sample(range(100), 30)
        ],
    }


def _make_valid_row(rng: random.Random, sale_id: int) -> dict:
    departement = rng.choice(["75", "75", "06", "2A"])
    commune = rng.choice([1, 1, 1, 2, 3, 4, 5])
    sale_date = date(2022, 1, 1) + timedelta(days=rng.randrange(1_096))
    area = float(rng.choice([20, 40, 50, 64, 80, 125]))
    return raw_row(
        id_mutation=f"M{sale_id}",
        date_mutation=sale_date.isoformat(),
        nature_mutation=rng.choice(
            ["Vente", "Vente", "Vente", "Echange", "Adjudication"]
        ),
        valeur_fonciere=area
        * (rng.randrange(20, 60) * 100 + rng.choice([0, 0.5, 1.5]))
        * rng.choice([1] * 30 + [8]),
        code_postal=f"{departement}{rng.choice([1, 2])}00",
        code_commune=f"{departement}00{commune}",
        nom_commune=(
            f"Bourg {commune}"
            if sale_date.year < 2024 or commune > 2
            else f"Ville {departement}{commune}"
        ),
        code_departement=departement,
        type_local=rng.choice(
            ["Maison", "Maison", "Appartement", "Appartement", "Dépendance", None]
        ),
        surface_reelle_bati=area,
        nombre_pieces_principales=rng.randrange(1, 8),
        id_parcelle=f"P{rng.randrange(900)}",
        longitude=round(rng.gauss(0.002 * commune, 0.01), 3),
        latitude=round(rng.gauss(45, 0.01), 6) if rng.random() < 0.9 else 45.0,
        received_at=datetime(*sale_date.timetuple()[:3], tzinfo=timezone.utc)
        + timedelta(hours=rng.randrange(-50, 9_000)),
    )


def _inject_edge_cases(rng: random.Random, row: dict, rate: float) -> dict:
    corrupted = row | {
        name: rng.choice(values)
        for name, values in _EDGE_CASE_VALUES.items()
        if rng.random() < rate
    }
    # Pin the longitude at these latitudes to create a hotspot while avoiding distance ties to its east and west.
    return (
        corrupted | {"longitude": 0.001}
        if corrupted["latitude"] in (45.0, 0.0)
        else corrupted
    )


def _make_edge_case_rows(rng: random.Random, sale_ids: range) -> list[dict]:
    rows = []
    for sale_id in sale_ids:
        base_row = _make_valid_row(rng, sale_id)
        for _ in range(rng.choice([1, 1, 2, 3])):
            received_at = base_row["received_at"] + timedelta(
                days=rng.choice([0, 0, 700])
            )
            parcel = rng.choice([base_row["id_parcelle"], f"P{rng.randrange(900)}"])
            rows.append(
                _inject_edge_cases(
                    rng,
                    base_row | {"received_at": received_at, "id_parcelle": parcel},
                    0.04,
                )
            )
    return rows + rng.sample(rows, len(rows) // 20)


def _make_edge_case_landing(
    rng: random.Random, history: list[dict]
) -> dict[str, list[dict]]:
    standard_header = PUBLISHED_SCHEMA.names
    headers_by_file = {
        "extract_2023_dep75.csv.gz": standard_header,
        "extract_2023_dep75.csv": standard_header[::-1],
        "extract_2023_dep75.csv.gz.part": standard_header,
        "extract_2023_dep06.csv": ["\ufeffid_mutation", *standard_header[1:]],
        "extract_2024_dep2A.csv.gz": [
            "note",
            *[f'"{name}"' for name in REQUIRED_SCHEMA.names],
            "note",
            "",
            "ID_MUTATION",
        ],
        "extract_2024_dep06.csv.gz": [
            name
            for name in standard_header
            if name not in ("code_postal", "type_local")
        ],
        "extract_2024_dep75.csv.gz": [*standard_header, "valeur_fonciere"],
        "extract_2024_dep971.csv.gz": standard_header,
        "extract_2024_dep13.csv.gz": [],
        "extract_2024_dep2a.csv": standard_header,
        "_notes [1].txt": standard_header,
    }
    files, lines = [], []
    for hour, (name, header) in enumerate(headers_by_file.items()):
        landed_at = datetime(2025, 1, 1, hour, tzinfo=timezone.utc)
        files.append(
            {"file_name": name, "landed_at": landed_at, "header_line": ",".join(header)}
        )
        for row in rng.sample(history, 0 if "971" in name else 150):
            values = [row.get(column.strip('\ufeff"')) for column in header]
            cells = [
                "" if value is None else str(value).replace("\n", "")
                for value in values
            ]
            cells = [
                rng.choice(_EDGE_CASE_CELLS) if rng.random() < 0.04 else cell
                for cell in cells
            ]
            cells = rng.choice(
                [cells] * 20 + [cells[:5], [*cells, "surplus"], ["", ""]]
            )
            text = rng.choice([csv_line(cells)] * 30 + ["", " \t", ",".join(header)])
            lines.append(
                {"line_id": 3 * len(lines), "file_name": name, "line_text": text}
            )
    lines.append(
        {
            "line_id": 1,
            "file_name": "extract_2022_dep75.csv",
            "line_text": "of a file that is not listed",
        }
    )
    return {"landing_files": files, "landing_lines": lines}
