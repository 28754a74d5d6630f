"""Small synthetic test corpora. All text is generated from random syllables."""

import random

import duckdb
import pyarrow as pa
from pyspark.sql.functions import lit

from tests.comparing import collect_sorted_rows

DOCUMENTS_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "text": pa.string(),
        "lang": pa.string(),
        "source": pa.string(),
        "n_chars": pa.int64(),
    }
)

SYLLABLES = {
    "en": "th er on an re he in ed nd ha at en es or nt ea ti st ing tion".split(),
    "de": "sch ung ein lich keit ber ge ie ach pf tz ver au ü ö zu heit".split(),
    "es": "ción mente ado ll rr que os as ez ñ ja ga co do ue ó í".split(),
}

# Names that the operators use for output and intermediate columns.
CONFLICTING_COLUMN_NAMES = (
    "score label kept best doc copy tokens path lot epoch ids position distance cohort words lines "
    "n_words sections start a b vertex component sketch count held_back gram _salt _block"
).split()


def words(seed: int, count: int, lang: str = "en") -> list[str]:
    rng = random.Random(seed)
    return [
        "".join(rng.choices(SYLLABLES[lang], k=rng.randint(1, 4))) for _ in range(count)
    ]


def prose(seed: int, count: int = 120, lang: str = "en") -> str:
    tokens = words(seed, count, lang)
    return "\n".join(
        " ".join(tokens[i : i + 15]).capitalize() + "." for i in range(0, count, 15)
    )


def doc(doc_id, text, lang="en", source="web") -> tuple:
    return (doc_id, text, lang, source, None if text is None else len(text))


def documents(spark, rows):
    """Build a DataFrame of `doc` rows, plus columns whose names collide with operator columns."""
    table = pa.Table.from_pylist(
        [dict(zip(DOCUMENTS_SCHEMA.names, row)) for row in rows], DOCUMENTS_SCHEMA
    )
    return (
        spark.createDataFrame(table)
        .coalesce(3)
        .withColumns(dict.fromkeys(CONFLICTING_COLUMN_NAMES, lit("x")))
    )


def make_numbered_documents(spark, texts):
    return documents(spark, [doc(*pair) for pair in enumerate(texts)])


def labels(spark, rows):
    ids, values = zip(*rows) if rows else ((), ())
    columns = {
        "doc_id": pa.array(ids, pa.int64()),
        "label": pa.array(values, pa.int32()),
    }
    return spark.createDataFrame(pa.table(columns))


def by_id(df) -> dict:
    return {row["doc_id"]: row for row in df.toArrow().to_pylist()}


def collect_sql_rows(folder, sql: str) -> list[tuple]:
    """Run `sql` in DuckDB against the documents in `folder` and return the sorted rows."""
    with duckdb.connect() as connection:
        connection.execute(
            f"CREATE VIEW documents AS FROM '{folder}/documents.parquet'"
        )
        return collect_sorted_rows(pa.table(connection.sql(sql)))
