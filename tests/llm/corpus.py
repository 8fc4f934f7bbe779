"""Test corpus builders and shared assertions. All languages, texts and personal data in these tests are synthetic."""

import random
import re
from collections.abc import Sequence
from typing import NamedTuple

import duckdb
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.types import LongType, StringType

from deedhouse.definitions import load_sql_definition
from deedhouse.schema import schema_of
from deedhouse.sources.literals import literal_table
from tests.compare import assert_same_rows

DOCUMENTS_SCHEMA = schema_of(
    doc_id=LongType(),
    text=StringType(),
    lang=StringType(),
    source=StringType(),
    n_chars=LongType(),
)

# Column names that the operators use internally, plus one that needs quoting.
CONFLICTING_COLUMNS = [
    *(
        "row",
        "document",
        "count",
        "draw",
        "key",
        "offset",
        "length",
        "size",
        "number",
        "name",
        "serial",
        "rest",
    ),
    *(
        "spans",
        "Shard",
        "slot",
        "score",
        "verdict",
        "fingerprint",
        "perplexity",
        "text_key",
        "_bucket",
        "a.`b`",
    ),
]

SYLLABLES = {
    "ka": ["ka", "ki", "mu", "to", "ra", "shi", "no", "te"],
    "vo": ["vor", "ung", "sch", "ei", "lich", "ßt", "ber", "ä"],
    "el": ["ελ", "λη", "νι", "κά", "το", "μα", "ου", "ση"],
}


class Document(NamedTuple):
    doc_id: int | None
    text: str | None
    lang: str | None = "ka"
    source: str | None = "web"
    n_chars: int | None = None


def generate_text(rng: random.Random, num_words: int, lang: str = "ka") -> str:
    """Generate random text in one of the `SYLLABLES` languages, with about eight words per line."""
    words = (
        "".join(rng.choices(SYLLABLES[lang], k=rng.randint(1, 3)))
        for _ in range(num_words)
    )
    return "".join(word + rng.choice([" "] * 7 + ["\n"]) for word in words).strip()


def make_documents(count: int, seed: int = 1) -> list[Document]:
    rng = random.Random(seed)
    languages = rng.choices(list(SYLLABLES), k=count)
    sources = rng.choices(["web", "web", "books", "news"], k=count)
    texts = [generate_text(rng, rng.randint(5, 150), lang) for lang in languages]
    return [
        Document(*row, len(row[1]))
        for row in zip(range(100, 100 + count), texts, languages, sources)
    ]


def make_edge_case_documents() -> list[Document]:
    """Return regular documents plus nulls in every column, empty and very long texts, and duplicate texts, rows and IDs."""
    rng = random.Random(2)
    regular = make_documents(60)
    texts = [
        None,
        "",
        " \t\n\x0b\x0c\r",
        "one",
        "two Words",
        "1234 !",
        "\U0001f3e0 É\0x",
        generate_text(rng, 70_000),
    ]
    return [
        *regular,
        *[Document(doc_id, text) for doc_id, text in enumerate(texts)],
        *[
            regular[0],
            regular[0],
            regular[1]._replace(doc_id=-5),
            regular[2]._replace(text=generate_text(rng, 60)),
        ],
        *[
            Document(None, generate_text(rng, 40)),
            Document(None, generate_text(rng, 40)),
            Document(None, None, None, None),
        ],
        *[
            Document(20, generate_text(rng, 50), None),
            Document(21, generate_text(rng, 50), source=None),
        ],
        Document(2**63 - 1, "x" * 100_000),
    ]


def make_documents_df(spark: SparkSession, documents: Sequence[Document]) -> DataFrame:
    return literal_table(spark, documents, DOCUMENTS_SCHEMA)


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    existing = {name.lower() for name in df.columns}
    return df.select(
        "*",
        *[
            lit("mine").alias(name)
            for name in CONFLICTING_COLUMNS
            if name.lower() not in existing
        ],
    )


def assert_columns_preserved(
    result_df: DataFrame, rows: Sequence, *overwritten: str
) -> None:
    """Assert that the columns from `with_conflicting_columns` are unchanged, except those `overwritten` by outputs."""
    assert len({name.lower() for name in result_df.columns}) == len(result_df.columns)
    assert {
        row[name]
        for row in rows
        for name in CONFLICTING_COLUMNS
        if name.lower() not in overwritten
    } == {"mine"}


def assert_jvm_only_plan(df: DataFrame) -> None:
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert not re.search("Python|Pandas|Arrow|Cartesian|NestedLoop", plan)


def read_documents(data_dir: str) -> list[Document]:
    return [
        Document(**row)
        for row in pq.read_table(f"{data_dir}/documents.parquet").to_pylist()
    ]


def assert_matches_definition(
    result_df: DataFrame, definition_name: str, **tables: DataFrame
) -> None:
    with duckdb.connect() as conn:
        for table_name, df in tables.items():
            conn.register(table_name, df.toArrow())
        expected = conn.sql(load_sql_definition(definition_name))
        assert result_df.columns == expected.columns
        assert_same_rows(result_df.collect(), expected.fetchall())


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")
