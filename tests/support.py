"""Test helpers for building small input tables and comparing results."""

from __future__ import annotations

import csv
import math
from datetime import UTC, datetime
from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame

from tremorgrid.definitions import load_sql_definition

_ID = pa.int64()
_TEXT = pa.string()
_NUMBER = pa.float64()
_TIME = pa.timestamp("us", "UTC")
_RESPONSE_COLUMNS = {"response_id": _ID, "fetched_at": _TIME, "body": _TEXT}
TABLE_SCHEMAS = {
    "quakes": {
        "record_id": _ID,
        "event_code": _TEXT,
        "tarih": _TIME,
        "buyukluk": _NUMBER,
        "derinlik_km": _NUMBER,
        "enlem": _NUMBER,
        "boylam": _NUMBER,
        "yer": _TEXT,
        "kaynak": _TEXT,
        "received_at": _TIME,
    },
    "afad_responses": _RESPONSE_COLUMNS,
    "usgs_responses": _RESPONSE_COLUMNS,
    "catalog_files": {
        "file_id": _ID,
        "folder": _TEXT,
        "file_name": _TEXT,
        "body": _TEXT,
    },
    "provinces": {
        "il": _TEXT,
        "rings": pa.list_(pa.list_(pa.struct({"x": _NUMBER, "y": _NUMBER}))),
    },
    "districts": {
        "district_id": _ID,
        "name_1": _TEXT,
        "name_2": _TEXT,
        "geojson": _TEXT,
    },
    "province_aliases": {"spelling": _TEXT, "il": _TEXT},
    "population": {
        "area_id": _ID,
        "il": _TEXT,
        "nufus_2023": _ID,
        "enlem": _NUMBER,
        "boylam": _NUMBER,
    },
    "building_stock": {
        "area_id": _ID,
        "il": _TEXT,
        "bina_sayisi": _ID,
        "eski_bina_orani": _NUMBER,
        "depreme_dayanikli_oran": _NUMBER,
    },
    "insurance": {
        "area_id": _ID,
        "il": _TEXT,
        "polife_sayisi": _ID,
        "penetrasyon_oran": _NUMBER,
        "ort_tazminat_tl": _ID,
    },
}


def parse_utc(text: str) -> datetime:
    return datetime.fromisoformat(text).replace(tzinfo=UTC)


def make_quake(record_id: int, **overrides) -> dict:
    """Build an earthquake report from default values and the given overrides."""
    defaults = {
        "event_code": f"e{record_id}",
        "tarih": parse_utc("2010-06-01 12:00"),
        "buyukluk": 4.5,
        "derinlik_km": 10.0,
        "enlem": 39.0,
        "boylam": 35.0,
        "yer": "Somewhere",
        "kaynak": "AFAD",
        "received_at": parse_utc("2010-06-01 12:05"),
    }
    return {"record_id": record_id, **defaults, **overrides}


def make_square(west: float, south: float, side: float) -> list[tuple[float, float]]:
    return [
        (west, south),
        (west + side, south),
        (west + side, south + side),
        (west, south + side),
        (west, south),
    ]


def make_arrow_table(name: str, rows: list) -> pa.Table:
    """Build an Arrow table from dicts or tuples, using the schema of the named input table."""
    records = [
        (
            row
            if isinstance(row, dict)
            else dict(zip(TABLE_SCHEMAS[name], row, strict=True))
        )
        for row in rows
    ]
    return pa.Table.from_pylist(records, pa.schema(TABLE_SCHEMAS[name]))


def table(spark, name: str, rows: list) -> DataFrame:
    return spark.createDataFrame(make_arrow_table(name, rows))


def append_to_table(folder: Path, name: str, rows: list) -> None:
    """Append rows to an input table in a data directory as a new Parquet part file."""
    table_dir = Path(folder, f"{name}.parquet")
    table_dir.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        make_arrow_table(name, rows),
        table_dir / f"part-{len(list(table_dir.iterdir())):04}.parquet",
    )


def write_tables(folder: Path, **tables: list) -> str:
    """Write all input tables to a data directory and return its path. Unspecified tables are empty."""
    for name in TABLE_SCHEMAS:
        append_to_table(folder, name, tables.get(name, []))
    return str(folder)


def run_sql(data_dir: str, sql: str) -> pa.Table:
    with duckdb.connect() as connection:
        for name in TABLE_SCHEMAS:
            path = Path(data_dir, f"{name}.parquet")
            connection.execute(
                f"CREATE VIEW {name} AS FROM '{path / '*.parquet' if path.is_dir() else path}'"
            )
        return connection.sql(sql).to_arrow_table()


def run_reference_sql(data_dir: str, name: str) -> pa.Table:
    """Run the named reference SQL query against a data directory."""
    return run_sql(data_dir, load_sql_definition(name))


def collect_rows(result: DataFrame | pa.Table) -> list[tuple]:
    """Collect rows as tuples, preserving their order and normalizing timestamps to UTC."""

    def normalize_timestamp(value):
        if isinstance(value, datetime):
            return value.astimezone(UTC) if value.tzinfo else value.replace(tzinfo=UTC)
        return value

    columns = (result.toArrow() if isinstance(result, DataFrame) else result).columns
    return [
        tuple(map(normalize_timestamp, row))
        for row in zip(*[column.to_pylist() for column in columns])
    ]


def assert_same_rows(
    actual: DataFrame | pa.Table, expected: list[tuple] | pa.Table
) -> None:
    """Assert that rows match in any order, allowing for floating-point error caused by summation order."""

    def sort_key(row: tuple) -> tuple:
        non_floats = [repr(value) for value in row if not isinstance(value, float)]
        return non_floats, [
            f"{value + 0.0:.7e}" if isinstance(value, float) else "" for value in row
        ]

    def values_match(a, b) -> bool:
        both_doubles = isinstance(a, float) and isinstance(b, float)
        return (
            math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-10) if both_doubles else a == b
        )

    actual_rows = sorted(collect_rows(actual), key=sort_key)
    expected_rows = sorted(
        expected if isinstance(expected, list) else collect_rows(expected), key=sort_key
    )
    for actual_row, expected_row in zip(actual_rows, expected_rows):
        assert len(actual_row) == len(expected_row) and all(
            map(values_match, actual_row, expected_row)
        ), f"got {actual_row}, expected {expected_row}"
    assert len(actual_rows) == len(
        expected_rows
    ), f"got {len(actual_rows)} rows, expected {len(expected_rows)}"


def assert_matches_reference_sql(result: DataFrame, data_dir: str, name: str) -> None:
    def get_column_types(arrow_table: pa.Table) -> list[tuple[str, str]]:
        return [
            (field.name, str(field.type).partition("[")[0])
            for field in arrow_table.schema
        ]

    actual = result.toArrow()
    expected = run_reference_sql(data_dir, name)
    assert get_column_types(actual) == get_column_types(
        expected
    ), f"got {get_column_types(actual)}, expected {get_column_types(expected)}"
    assert_same_rows(actual, expected)


def read_csv_records(folder: Path | str) -> list[dict[str, str]]:
    """Read a directory of CSV files in filename order using Python's csv module."""
    records = []
    for path in sorted(Path(folder).glob("*.csv")):
        with path.open(encoding="utf-8", newline="") as file:
            records += csv.DictReader(file)
    return records


def great_circle_km(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Return the haversine distance matrix in km between two arrays of (longitude, latitude) pairs."""
    (lon_a, lat_a), (lon_b, lat_b) = (
        np.radians(a).T[:, :, None],
        np.radians(b).T[:, None, :],
    )
    haversine = (
        np.sin((lat_b - lat_a) / 2) ** 2
        + np.cos(lat_a) * np.cos(lat_b) * np.sin((lon_b - lon_a) / 2) ** 2
    )
    return 2 * 6371 * np.arcsin(np.sqrt(haversine))
