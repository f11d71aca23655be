"""Helpers for building small tables and comparing results."""

import datetime as dt
import importlib.util
import json
import math
import uuid
from collections import defaultdict
from collections.abc import Iterable
from functools import reduce
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from signalbox.plans.catalog import QUERIES
from signalbox.schemas import ENTITY_PATHS, TABLE_SCHEMAS, parse_column_types

EPOCH = dt.datetime(1970, 1, 1)
# Friday 2025-04-04, 00:00:00 UTC.
T0 = 1_743_724_800

_ARROW_TYPES = {
    "string": pa.string(),
    "bigint": pa.int64(),
    "int": pa.int32(),
    "double": pa.float64(),
    "boolean": pa.bool_(),
    "binary": pa.binary(),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
}


def at(epoch_seconds: float) -> dt.datetime:
    return EPOCH + dt.timedelta(seconds=epoch_seconds)


def seconds(timestamp: dt.datetime) -> int:
    return (timestamp - EPOCH) // dt.timedelta(seconds=1)


def make_arrow_table(schema: str, rows: Iterable[dict | tuple]) -> pa.Table:
    """Build an Arrow table. ``schema`` is a table name or DDL string; columns missing from a dict row are null."""
    types = parse_column_types(TABLE_SCHEMAS.get(schema, schema))
    records = [
        row if isinstance(row, dict) else dict(zip(types, row, strict=True))
        for row in rows
    ]
    return pa.Table.from_pylist(
        records, pa.schema({name: _ARROW_TYPES[dtype] for name, dtype in types.items()})
    )


def make_df(
    spark: SparkSession, schema: str, rows: Iterable[dict | tuple]
) -> DataFrame:
    return spark.createDataFrame(
        make_arrow_table(schema, rows), TABLE_SCHEMAS.get(schema, schema)
    )


def append_table_file(folder: Path, table: str, rows: Iterable[dict | tuple]) -> None:
    """Append a Parquet file to a table atomically, as streaming file sources require."""
    table_dir = folder / f"{table}.parquet"
    table_dir.mkdir(parents=True, exist_ok=True)
    filename = f"{uuid.uuid4().hex}.parquet"
    pq.write_table(make_arrow_table(table, rows), table_dir / f".{filename}")
    (table_dir / f".{filename}").rename(table_dir / filename)


def write_tables(folder: Path, **tables: Iterable[dict | tuple]) -> str:
    """Write every input table to ``folder`` and return its path. Omitted tables are written empty."""
    for name in TABLE_SCHEMAS:
        append_table_file(folder, name, tables.get(name, []))
    return str(folder)


def read_table_rows(folder: str, table: str) -> list[dict]:
    return pq.read_table(f"{folder}/{table}.parquet").to_pylist()


def load_into_duckdb(folder: str) -> duckdb.DuckDBPyConnection:
    """Copy the tables into DuckDB, because its direct Parquet scans rely on statistics that exclude NaN."""
    connection = duckdb.connect()
    connection.execute("SET TimeZone = 'UTC'")
    for name in TABLE_SCHEMAS:
        path = Path(folder, f"{name}.parquet")
        if path.exists():
            connection.execute(
                f"CREATE TABLE {name} AS FROM '{path / '*.parquet' if path.is_dir() else path}'"
            )
    return connection


def records(df: DataFrame) -> list[dict]:
    return df.toArrow().to_pylist()


def to_sorted_tuples(result) -> list[tuple]:
    """Convert a Spark, Arrow or DuckDB result, or any iterable of rows, to deterministically sorted tuples."""
    if isinstance(result, DataFrame):
        result = result.toArrow()
    if isinstance(result, pa.Table):
        result = zip(*(column.to_pylist() for column in result.columns))
    elif hasattr(result, "fetchall"):
        result = result.fetchall()
    return sorted((tuple(row) for row in result), key=_row_sort_key)


def _row_sort_key(row: tuple) -> tuple:
    non_floats = [repr(value) for value in row if not isinstance(value, float)]
    return non_floats, [
        math.inf if math.isnan(value) else value
        for value in row
        if isinstance(value, float)
    ]


def _values_match(a, b) -> bool:
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=1e-10, abs_tol=1e-7) or (
            math.isnan(a) and math.isnan(b)
        )
    return a == b


def assert_same_rows(actual, expected) -> None:
    """Assert that two results are equal as multisets, within floating-point tolerance."""
    actual = to_sorted_tuples(actual)
    expected = to_sorted_tuples(expected)
    for row, expected_row in zip(actual, expected):
        if row != expected_row and not (
            len(row) == len(expected_row) and all(map(_values_match, row, expected_row))
        ):
            raise AssertionError(
                f"got {row}, expected {expected_row}; {len(actual)} rows against {len(expected)}"
            )
    assert len(actual) == len(expected), f"{len(actual)} rows against {len(expected)}"


def great_circle_m(lat_a: float, lon_a: float, lat_b: float, lon_b: float) -> float:
    def unit_vector(lat: float, lon: float) -> tuple[float, float, float]:
        lat, lon = math.radians(lat), math.radians(lon)
        return (
            math.cos(lat) * math.cos(lon),
            math.cos(lat) * math.sin(lon),
            math.sin(lat),
        )

    return (
        2
        * 6_371_000
        * math.asin(
            min(
                1.0, math.dist(unit_vector(lat_a, lon_a), unit_vector(lat_b, lon_b)) / 2
            )
        )
    )


def report_to_entity(report: dict) -> dict:
    """Convert a flat report to a nested feed entity, omitting null fields."""
    entity: dict = {}
    for field, path in ENTITY_PATHS.items():
        if report.get(field) is not None:
            *parents, leaf = path.split(".")
            reduce(lambda node, key: node.setdefault(key, {}), parents, entity)[
                leaf
            ] = report[field]
    return entity


def flatten_entity(entity: dict) -> dict:
    """Flatten a nested feed entity into the fields defined by ``ENTITY_PATHS``."""

    def get_child(node, key):
        return node.get(key) if isinstance(node, dict) else None

    return {
        field: reduce(get_child, path.split("."), entity)
        for field, path in ENTITY_PATHS.items()
    }


def group_rows(rows: Iterable[dict], *keys: str) -> dict[tuple, list[dict]]:
    groups = defaultdict(list)
    for row in rows:
        groups[tuple(row[key] for key in keys)].append(row)
    return groups


def query_records(folder: str, sql: str) -> list[dict]:
    connection = load_into_duckdb(folder)
    result = connection.sql(sql)
    return [dict(zip(result.columns, row)) for row in result.fetchall()]


def get_reference_sql(name: str) -> str | None:
    """Return the DuckDB reference SQL for the named query, or None if it has none."""
    module = f"{QUERIES[name].__module__}_sql"
    return (
        getattr(importlib.import_module(module), name.upper(), None)
        if importlib.util.find_spec(module)
        else None
    )


def assert_matches_sql(actual: DataFrame, folder: str, name: str) -> None:
    connection = load_into_duckdb(folder)
    expected = connection.sql(get_reference_sql(name))
    assert actual.columns == expected.columns
    assert_same_rows(actual, expected)


def make_message(offset: int, train_id: str, timestamp: int = T0) -> tuple:
    entity = report_to_entity(
        {
            "train_id": train_id,
            "latitude": 1,
            "longitude": offset,
            "timestamp": timestamp,
        }
    )
    return offset, json.dumps([entity]), at(T0 + offset)


def report(offset: int, train_id: str, elapsed_s: int, trip_id: str = "t") -> dict:
    position = {
        "latitude": 1.0,
        "longitude": 2.0,
        "timestamp": T0 + elapsed_s,
        "proctime": at(T0 + elapsed_s),
    }
    return {
        "msg_offset": offset,
        "entity_pos": 0,
        "train_id": train_id,
        "trip_id": trip_id,
    } | position
