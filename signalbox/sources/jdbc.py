"""A keyed table in a database that supports ``MERGE``, such as PostgreSQL 15 or later.

Spark's JDBC writer can only insert. Executors therefore load each batch into a staging table, and
a single ``MERGE`` statement applies it atomically.
"""

import uuid
from collections.abc import Iterator, Sequence
from contextlib import closing, contextmanager

from pyspark.sql import DataFrame, SparkSession

from signalbox.schemas import parse_column_types

# Standard SQL types; the VARCHAR length is the largest that is portable across common databases.
_SQL_TYPES = {
    "string": "VARCHAR(32672)",
    "double": "DOUBLE PRECISION",
    "bigint": "BIGINT",
    "int": "INTEGER",
    "timestamp_ntz": "TIMESTAMP",
}


def _quote_identifier(identifier: str) -> str:
    return '"' + identifier.replace('"', '""') + '"'


class Database:
    """A JDBC database client. ``properties`` holds connection settings such as ``user`` and ``password``."""

    def __init__(
        self,
        spark: SparkSession,
        url: str,
        properties: dict[str, str] | None = None,
        num_connections: int = 8,
    ):
        self._spark = spark
        self._url = url
        self._properties = properties or {}
        self._connections = num_connections

    def columns(self, table: str) -> list[str]:
        """Return the table's column names, or an empty list if it does not exist."""
        with self._connect() as connection:
            exists = (
                connection.getMetaData()
                .getTables(None, connection.getSchema(), table, None)
                .next()
            )
        return self.read(table).columns if exists else []

    def read(self, table: str) -> DataFrame:
        reader = self._spark.read.option("preferTimestampNTZ", True).option(
            "fetchsize", 10_000
        )
        return reader.jdbc(
            self._url, _quote_identifier(table), properties=self._properties
        )

    def append(self, table: str, df: DataFrame) -> None:
        """Append ``df`` to ``table`` from the executors, creating the table if it does not exist."""
        writer = df.repartition(self._connections).write.option("batchsize", 10_000)
        writer.jdbc(
            self._url,
            _quote_identifier(table),
            mode="append",
            properties=self._properties,
        )

    def execute(self, sql: str) -> None:
        with self._connect() as connection, closing(
            connection.createStatement()
        ) as statement:
            statement.executeUpdate(sql)

    def _connect(self):
        java = self._spark._jvm.java
        properties = java.util.Properties()
        for name, value in self._properties.items():
            properties.setProperty(name, value)
        return closing(java.sql.DriverManager.getConnection(self._url, properties))


class JdbcKeyedTable:
    """A keyed JDBC table, created from ``schema`` if missing. Statements reference only that schema's columns."""

    def __init__(
        self, database: Database, name: str, schema: str, key_cols: Sequence[str]
    ):
        self.keys = list(key_cols)
        self.columns = list(parse_column_types(schema))
        self._database = database
        self._name = name
        self._types = parse_column_types(schema)
        existing_cols = database.columns(name)
        if not existing_cols:
            self._create()
        elif missing_cols := [
            column for column in self.columns if column not in existing_cols
        ]:
            raise ValueError(
                f"table {name} lacks the columns {', '.join(missing_cols)}"
            )

    def read(self) -> DataFrame:
        return self._database.read(self._name).select(*self._types)

    def upsert(self, df: DataFrame, guard: Sequence[str] = ()) -> None:
        source_exprs = {
            _quote_identifier(column): self._staged_value(column)
            for column in self._types
        }
        quoted_keys = {_quote_identifier(key) for key in self.keys}
        set_clause = ", ".join(
            f"{column} = {expr}"
            for column, expr in source_exprs.items()
            if column not in quoted_keys
        )
        self._merge(
            df.select(*self._types),
            f"WHEN MATCHED AND {self._not_lower(guard)} THEN UPDATE SET {set_clause} "
            f"WHEN NOT MATCHED THEN INSERT ({', '.join(source_exprs)}) VALUES ({', '.join(source_exprs.values())})",
        )

    def delete(self, keys_df: DataFrame) -> None:
        self._merge(keys_df.select(*self.keys).distinct(), "WHEN MATCHED THEN DELETE")

    def _staged_value(self, column: str) -> str:
        return (
            f"CAST(s.{_quote_identifier(column)} AS {_SQL_TYPES[self._types[column]]})"
        )

    def _not_lower(self, guard: Sequence[str]) -> str:
        """Build a SQL predicate for source >= target, comparing ``guard`` columns lexicographically, nulls first."""
        condition = "1 = 1"
        for column in reversed(guard):
            source = self._staged_value(column)
            target = f"t.{_quote_identifier(column)}"
            is_greater = (
                f"{source} > {target} OR ({source} IS NOT NULL AND {target} IS NULL)"
            )
            is_equal = f"{source} = {target} OR ({source} IS NULL AND {target} IS NULL)"
            condition = f"({is_greater} OR (({is_equal}) AND {condition}))"
        return condition

    def _merge(self, df: DataFrame, when_clauses: str) -> None:
        merge_condition = " AND ".join(
            f"t.{_quote_identifier(key)} = {self._staged_value(key)}"
            for key in self.keys
        )
        with self._staged(df) as staging_table:
            self._database.execute(
                f"MERGE INTO {_quote_identifier(self._name)} t USING {staging_table} s ON {merge_condition} {when_clauses}"
            )

    @contextmanager
    def _staged(self, df: DataFrame) -> Iterator[str]:
        staging_table = f"staging_{uuid.uuid4().hex}"
        self._database.append(staging_table, df.limit(0))
        try:
            self._database.append(staging_table, df)
            yield _quote_identifier(staging_table)
        finally:
            self._database.execute(f"DROP TABLE {_quote_identifier(staging_table)}")

    def _create(self) -> None:
        column_defs = [
            f"{_quote_identifier(column)} {_SQL_TYPES[data_type]}{' NOT NULL' if column in self.keys else ''}"
            for column, data_type in self._types.items()
        ]
        primary_key = f"PRIMARY KEY ({', '.join(map(_quote_identifier, self.keys))})"
        self._database.execute(
            f"CREATE TABLE {_quote_identifier(self._name)} ({', '.join([*column_defs, primary_key])})"
        )
