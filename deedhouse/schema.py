"""Schemas for the raw records, the cleaned sales and the star schema tables."""

from pyspark.sql.types import (
    BooleanType,
    ByteType,
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)


def schema_of(**columns: DataType) -> StructType:
    """Build a schema of nullable columns in the given order."""
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


def extend_schema(base: StructType, **columns: DataType) -> StructType:
    """Return `base` with `columns` appended. Existing columns keep their position and take the new type."""
    return schema_of(**{**{field.name: field.dataType for field in base}, **columns})


def select_fields(base: StructType, *names: str) -> StructType:
    """Return a schema with the named fields of `base`, in the given order."""
    return StructType([base[name] for name in names])


SALE_KEY = ("id_mutation", "numero_disposition")
LOCATION_COLUMNS = ("code_commune", "code_postal", "nom_commune", "code_departement")
PARTITION_COLUMNS = ("year", "code_departement")

# Source labels for the two residential property types.
HOUSE = "Maison"
FLAT = "Appartement"

# Source labels for the transaction types: ordinary sale, then off-plan sale, exchange and auction.
ORDINARY_SALE = "Vente"
OTHER_NATURES = ("Vente en l'état futur d'achèvement", "Echange", "Adjudication")

# Range of valid extract years.
FIRST_EXTRACT_YEAR = 2014
LAST_EXTRACT_YEAR = 2099

# The twelve published columns required in every source. Codes are strings to preserve leading zeros.
REQUIRED_SCHEMA = schema_of(
    id_mutation=StringType(),
    date_mutation=StringType(),
    numero_disposition=IntegerType(),
    nature_mutation=StringType(),
    valeur_fonciere=DoubleType(),
    code_postal=StringType(),
    code_commune=StringType(),
    nom_commune=StringType(),
    code_departement=StringType(),
    type_local=StringType(),
    surface_reelle_bati=DoubleType(),
    nombre_pieces_principales=IntegerType(),
)

# All columns of a published extract.
PUBLISHED_SCHEMA = extend_schema(
    REQUIRED_SCHEMA,
    adresse=StringType(),
    id_parcelle=StringType(),
    lot1_numero=StringType(),
    lot1_surface_carrez=DoubleType(),
    surface_terrain=DoubleType(),
    longitude=DoubleType(),
    latitude=DoubleType(),
)

# Archived records: the published columns plus the ingestion timestamp.
RAW_SCHEMA = extend_schema(PUBLISHED_SCHEMA, received_at=TimestampType())

SALES_SCHEMA = extend_schema(
    REQUIRED_SCHEMA,
    date_mutation=DateType(),
    year=IntegerType(),
    month=ByteType(),
    prix_m2=LongType(),
)

DIM_DATE_SCHEMA = schema_of(
    date_sk=IntegerType(),
    full_date=DateType(),
    year=IntegerType(),
    quarter=ByteType(),
    month=ByteType(),
    day_of_month=ByteType(),
    day_of_week=ByteType(),
    is_weekend=BooleanType(),
)

LOCATION_KEYS_SCHEMA = schema_of(
    location_sk=LongType(), **dict.fromkeys(LOCATION_COLUMNS, StringType())
)

DIM_LOCATION_SCHEMA = extend_schema(LOCATION_KEYS_SCHEMA, region=StringType())

DIM_PROPERTY_TYPE_SCHEMA = schema_of(
    property_type_sk=LongType(), type_local=StringType(), is_residential=BooleanType()
)

FACTS_SCHEMA = schema_of(
    id_mutation=StringType(),
    numero_disposition=IntegerType(),
    date_sk=IntegerType(),
    location_sk=LongType(),
    property_type_sk=LongType(),
    nature_mutation=StringType(),
    valeur_fonciere=DoubleType(),
    surface_reelle_bati=DoubleType(),
    nombre_pieces_principales=IntegerType(),
    prix_m2=LongType(),
    year=IntegerType(),
    code_departement=StringType(),
)

LEDGER_SCHEMA = schema_of(
    entry_id=LongType(),
    extract_year=IntegerType(),
    code_departement=StringType(),
    load_status=StringType(),
    logged_at=TimestampType(),
)
