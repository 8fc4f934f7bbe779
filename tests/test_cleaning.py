"""Test the cleaning rules and star schema against hand-computed expected results."""

from datetime import date

import pytest
from pyspark.sql.functions import count

from deedhouse.errors import MissingColumnsError
from deedhouse.model.cleaning import clean_sales, is_valid, rejection_reason, typed_rows
from deedhouse.model.dimensions import (
    build_calendar,
    build_locations,
    build_property_types,
    extract_dimension_members,
)
from deedhouse.model.star import build_star, flatten
from deedhouse.schema import (
    DIM_DATE_SCHEMA,
    DIM_LOCATION_SCHEMA,
    DIM_PROPERTY_TYPE_SCHEMA,
    FACTS_SCHEMA,
    SALES_SCHEMA,
)
from deedhouse.sources.csv_files import scan_csv
from deedhouse.sources.tables import read_history
from tests.compare import assert_same_rows
from tests.tables import INF, NAN, make_raw_df, raw_row

# Synthetic data: one line per edge case, with reordered columns and one extra column.
EDGE_CASES = """\
note,date_mutation,id_mutation,numero_disposition,nature_mutation,valeur_fonciere,code_postal,\
code_commune,nom_commune,code_departement,type_local,surface_reelle_bati,nombre_pieces_principales
plain,2023-12-29,E01,000001,Vente,300000,06000,06088,Nice,06,Appartement,60,3
duplicate key,2023-12-29,E01,1,Vente,300000,06000,06088,Nice,06,Dépendance,,
zero price,2023-12-29,E02,1,Vente,0,06000,06088,Nice,06,Maison,90,4
bad price,2023-12-29,E03,1,Vente,abc,06000,06088,Nice,06,Maison,90,4
house without area,2023-12-30,E04,1,Vente,200000,06000,06088,Nice,06,Maison,,4
annex without area,2023-12-30,E05,1,Vente,15000,06000,06088,Nice,06,Dépendance,,
annex with zero area,2023-12-30,E06,1,Vente,15000,06000,06088,Nice,06,Dépendance,0,
no type and no area,2023-12-31,E07,1,Vente,50000,06000,06088,Nice,06,,,
no type,2023-12-31,E08,1,Vente,50000,06000,06088,Nice,06,,25,
rounding tie,2024-01-02,E09,1,Vente,100025,20000,2A004,Ajaccio,2A,Appartement,50,2
bad date,2023-02-30,E10,1,Vente,120000,20000,2A004,Ajaccio,2A,Maison,80,x
no postcode,2024-01-02,E11,1,Echange,90000,,2A004,Ajaccio,2A,Maison,45,2
second spelling,2024-01-02,E12,1,Vente,80000,06000,06088,"Nice, ""centre""\",06,Appartement,20,1
no departement,2024-01-02,E13,1,Vente,70000,99000,99001,Nowhere,,Maison,70,3
"""


@pytest.fixture(scope="module")
def edge_rows(spark, tmp_path_factory):
    path = tmp_path_factory.mktemp("edge") / "edge.csv"
    path.write_text(EDGE_CASES, encoding="utf-8")
    return scan_csv(spark, str(path))


def test_clean_sales_drops_invalid_and_duplicate_rows(edge_rows):
    sales_df = clean_sales(edge_rows)
    assert sales_df.schema.simpleString() == SALES_SCHEMA.simpleString()
    assert {sale.id_mutation: sale.prix_m2 for sale in sales_df.collect()} == {
        **{"E01": 5000, "E05": None, "E06": None, "E08": 2000, "E09": 2000},
        **{"E10": 1500, "E11": 2000, "E12": 4000, "E13": 1000},
    }


def test_supports_half_up_rounding(edge_rows):
    assert (
        clean_sales(edge_rows, rounding="half_up")
        .filter("id_mutation = 'E09'")
        .first()
        .prix_m2
        == 2001
    )


def test_builds_star_schema_from_edge_cases(edge_rows):
    star = build_star(clean_sales(edge_rows))
    schemas = (
        DIM_DATE_SCHEMA,
        DIM_LOCATION_SCHEMA,
        DIM_PROPERTY_TYPE_SCHEMA,
        FACTS_SCHEMA,
    )
    assert [table.schema.simpleString() for table in star] == [
        schema.simpleString() for schema in schemas
    ]
    dates, locations, property_types, facts = (table.collect() for table in star)
    assert [len(table) for table in (dates, locations, property_types, facts)] == [
        5,
        5,
        3,
        9,
    ]

    assert (20231231, date(2023, 12, 31), 2023, 4, 12, 31, 7, True) in dates
    assert (20240101, date(2024, 1, 1), 2024, 1, 1, 1, 1, False) in dates
    regions = {row.code_departement: row.region for row in locations}
    assert regions == {"06": "Provence-Alpes-Côte d'Azur", "2A": "Other", None: None}
    assert sorted(property_types) == [
        (1, "Appartement", True),
        (2, "Dépendance", False),
        (3, "Maison", True),
    ]

    facts_by_id = {row.id_mutation: row for row in facts}
    assert facts_by_id["E12"].location_sk == facts_by_id["E01"].location_sk == 1
    assert (
        facts_by_id["E08"].property_type_sk,
        facts_by_id["E10"].date_sk,
        facts_by_id["E11"].location_sk,
    ) == (None, None, None)
    assert flatten(star).count() == 6


def test_supports_custom_region_mapping(edge_rows):
    locations_df = build_locations(
        clean_sales(edge_rows), regions={"Corse": ["2A", "2B"]}
    )
    regions = {row.code_departement: row.region for row in locations_df.collect()}
    assert regions == {"06": "Other", "2A": "Corse", None: None}


def test_parses_only_valid_dates_in_published_format(spark):
    valid = {
        "2023-03-07": date(2023, 3, 7),
        "2024-2-29": date(2024, 2, 29),
        "0001-1-1": date(1, 1, 1),
    }
    invalid = ["2023-2-29", "2023", "2023-03", "0000-01-01", "07/03/2023"]
    invalid += ["2023-03-07T10", "2023-03-07\n", "12023-03-07", ""]
    raw_df = make_raw_df(
        spark,
        *[raw_row(id_mutation=text, date_mutation=text) for text in [*valid, *invalid]],
    )
    assert {
        row.id_mutation: row.date_mutation for row in typed_rows(raw_df).collect()
    } == valid | dict.fromkeys(invalid)


def test_rejection_reason_is_first_failed_rule(spark):
    cases = [
        ("missing_price", {"valeur_fonciere": INF, "surface_reelle_bati": None}),
        ("missing_price", {"valeur_fonciere": NAN}),
        ("non_positive_price", {"valeur_fonciere": -1.0, "surface_reelle_bati": 0.0}),
        ("residential_without_area", {"surface_reelle_bati": NAN}),
        ("untyped_without_area", {"type_local": None, "surface_reelle_bati": -3.0}),
        (None, {"type_local": None}),
        (None, {"type_local": "maison", "surface_reelle_bati": None}),
    ]
    parsed_df = typed_rows(
        make_raw_df(spark, *[raw_row(**overrides) for _, overrides in cases])
    )
    assert parsed_df.select(rejection_reason(), is_valid()).collect() == [
        (reason, not reason) for reason, _ in cases
    ]


def test_deduplication_keeps_entire_first_row_sorted_nulls_last(spark):
    raw_df = make_raw_df(
        spark,
        raw_row(date_mutation=None, valeur_fonciere=1.0),
        raw_row(date_mutation="2023-10-01", valeur_fonciere=2.0),
        raw_row(date_mutation="2023-9-30", adresse=None, longitude=1.0),
        raw_row(date_mutation="2023-9-30", adresse="B", longitude=2.0),
        raw_row(date_mutation="2023-9-30", adresse="A", longitude=3.0),
    )
    [sale] = clean_sales(
        raw_df, [*SALES_SCHEMA.names, "longitude"], copies=count("*")
    ).collect()
    assert (sale.date_mutation, sale.valeur_fonciere, sale.longitude, sale.copies) == (
        date(2023, 9, 30),
        200_000,
        3,
        5,
    )


def test_price_per_square_metre_is_null_on_overflow(spark):
    prices = {"largest": 2.0**63 - 1024, "too large": 2.0**63, "far too large": 1e300}
    rows = [
        raw_row(id_mutation=name, valeur_fonciere=price, surface_reelle_bati=1.0)
        for name, price in prices.items()
    ]
    actual = {
        sale.id_mutation: sale.prix_m2
        for sale in clean_sales(make_raw_df(spark, *rows)).collect()
    }
    assert actual == {"largest": 2**63 - 1024, "too large": None, "far too large": None}


def test_missing_column_error_includes_column_name(spark):
    with pytest.raises(MissingColumnsError, match="code_postal"):
        clean_sales(make_raw_df(spark, raw_row()).drop("code_postal"))


def test_facts_do_not_depend_on_duplicates_partitioning_or_session_config(
    spark, odd_dir, configure
):
    raw_df = read_history(spark, odd_dir)
    expected = build_star(clean_sales(raw_df)).fact_transactions.collect()
    configure(
        {
            "spark.sql.ansi.enabled": "false",
            "spark.sql.adaptive.enabled": "false",
            "spark.sql.shuffle.partitions": "3",
            "spark.sql.session.timeZone": "Pacific/Kiritimati",
        }
    )
    assert_same_rows(
        build_star(
            clean_sales(raw_df.union(raw_df).repartition(7))
        ).fact_transactions.collect(),
        expected,
    )


@pytest.mark.parametrize(
    "build", [build_calendar, build_locations, build_property_types]
)
def test_dimensions_from_extracted_members_match_dimensions_from_sales(
    edge_rows, build
):
    sales_df = clean_sales(edge_rows)
    assert_same_rows(
        build(extract_dimension_members(sales_df)).collect(), build(sales_df).collect()
    )
