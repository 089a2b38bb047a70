"""Helpers for building small test corpora. All prose in these tests is synthetic, generated from syllables."""

from __future__ import annotations

import random
import zlib

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from tremorgrid.definitions import load_sql_definition

SYLLABLES = {
    "en": "th er ing wh ly ou sh ble ed ea".split(),
    "de": "sch ung ei keit zu ü ß pf ge tz".split(),
    "fr": "é eau que oi ê ment ç ier aux è".split(),
    "es": "ción os ñ ll rr ja í ez ado ue".split(),
}
# Column names that the operators use internally.
CONFLICTING_COLUMNS = """doc row score start length offset rate copies fingerprint recipe chunks lines dropped kept keep_id found
    label turn base leader partition vector spans scan posteriors _salt _origin runs conv part place size rule token
    address verdict host _page _bits""".split()
_DOCUMENT_COLUMN_TYPES = {
    "doc_id": pa.int64(),
    **dict.fromkeys(["text", "lang", "source"], pa.string()),
    "n_chars": pa.int64(),
}


def generate_text(seed: int, num_words: int, lang: str = "en") -> str:
    rng = random.Random(f"{seed}{lang}")
    words = (
        "".join(rng.choices(SYLLABLES[lang], k=rng.randint(1, 4)))
        for _ in range(num_words)
    )
    return " ".join(word + "." * (rng.random() < 0.1) for word in words)


def make_documents_table(rows: list) -> pa.Table:
    """Build a documents table from texts (assigned ids from 0) or from tuples of the leading columns."""
    tuples = [
        row if isinstance(row, tuple) else (doc_id, row)
        for doc_id, row in enumerate(rows)
    ]
    return pa.Table.from_pylist(
        [dict(zip(_DOCUMENT_COLUMN_TYPES, row)) for row in tuples],
        pa.schema(_DOCUMENT_COLUMN_TYPES),
    )


def documents(spark, rows: list) -> DataFrame:
    """Build a DataFrame from :func:`make_documents_table`, with extra columns to expose name collisions."""
    return with_conflicting_columns(spark.createDataFrame(make_documents_table(rows)))


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.withColumns(
        {name: lit("extra") for name in CONFLICTING_COLUMNS if name not in df.columns}
    )


def write_data_dir(data_dir, rows: list, **tables: pa.Table) -> str:
    for name, table in {"documents": make_documents_table(rows), **tables}.items():
        pq.write_table(table, f"{data_dir}/{name}.parquet")
    return str(data_dir)


def make_labels_table(rows: list[tuple]) -> pa.Table:
    schema = pa.schema(
        {"doc_id": pa.int64(), "quality": pa.int32(), "toxic": pa.int32()}
    )
    return pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)


def run_reference_sql(name: str, rows: list, **tables: pa.Table) -> pa.Table:
    with duckdb.connect() as connection:
        for view, table in {"documents": make_documents_table(rows), **tables}.items():
            connection.register(view, table)
        return connection.sql(load_sql_definition(name)).to_arrow_table()


def is_held_out(doc_id: int) -> bool:
    return zlib.crc32(str(doc_id).encode()) % 5 == 0
