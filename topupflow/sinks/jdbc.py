"""JDBC sink that writes result tables to a relational database for dashboards."""

import re
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from topupflow.operators.reuse import create_local_dataframe
from topupflow.sinks.tables import validate_run_id

KEY_HASH = "key_hash"

# Per JDBC subprotocol: the largest string type that still supports comparison.
_TEXT_TYPES = {
    "derby": "VARCHAR(32672)",
    "oracle": "VARCHAR(4000)",
    "db2": "VARCHAR(4000)",
}

# Per JDBC subprotocol: a SQL template that makes string comparison sensitive to case and trailing spaces.
_MYSQL_EXACT_MATCH_SQL = "SHA2(CONVERT({} USING utf8mb4), 256)"
_EXACT_MATCH_SQL_BY_DIALECT = {
    "mysql": _MYSQL_EXACT_MATCH_SQL,
    "mariadb": _MYSQL_EXACT_MATCH_SQL,
    "sqlserver": "HASHBYTES('SHA2_256', CAST({} AS NVARCHAR(MAX)))",
}
_DEFAULT_EXACT_MATCH_SQL = "LENGTH({})"


def _hash_columns(columns: Sequence[str]) -> Column:
    return F.sha2(
        F.to_json(
            F.array(F.lit(""), *(F.col(name).cast("string") for name in columns))
        ),
        256,
    )


def _text_columns(df: DataFrame) -> list[str]:
    return [name for name, dtype in df.dtypes if dtype == "string" and name != KEY_HASH]


@dataclass(frozen=True)
class JdbcDatabase:
    """A JDBC database. Pass credentials in ``properties``; they are never printed or stored.

    Executors load rows into the staging table ``<table>_incoming`` in parallel, then a single transaction
    copies them to the target table. Writes are atomic and idempotent.
    """

    url: str = field(repr=False)
    properties: Mapping[str, str] = field(default_factory=dict, repr=False)
    names: Mapping[str, str] = field(default_factory=dict)
    """Overrides for the jobs' default table names."""
    connections: int = 8

    @property
    def _subprotocol(self) -> str:
        return self.url.split(":")[1]

    def upsert(self, df: DataFrame, table: str, keys: Sequence[str]) -> None:
        """Upsert rows into a table with the job's schema, creating the table if it does not exist.

        Rows are matched on an extra key hash column, so matching is null-safe and keys of any length stay
        distinct regardless of the database's collation and padding rules. Without keys, all rows are replaced.
        """
        table = self.names.get(table, table)
        hashed_df = df.withColumn(KEY_HASH, _hash_columns(keys))
        self._load(hashed_df.limit(0), table, "ignore")
        if keys:
            self.replace_rows(hashed_df, table, KEY_HASH)
        else:
            self._transact(
                df.sparkSession,
                f"DELETE FROM {table}",
                self._staged_insert(hashed_df, table),
            )

    def read(self, spark: SparkSession, table: str) -> DataFrame:
        return spark.read.jdbc(
            self.url, self.names.get(table, table), properties=dict(self.properties)
        ).drop(KEY_HASH)

    def replace_rows(self, df: DataFrame, table: str, key: str) -> None:
        """Upsert rows into an existing table, using an exact string match on column ``key``."""
        insert_sql = self._staged_insert(df, table)
        match_sql = f"SELECT 1 FROM {table}_incoming i WHERE {self.key_match(df.sparkSession, table, key)}"
        self._transact(
            df.sparkSession,
            f"DELETE FROM {table} WHERE EXISTS ({match_sql})",
            insert_sql,
        )

    def append_rows(self, df: DataFrame, table: str, label: str) -> None:
        """Append distinct rows to an existing table, unless ``label`` is already recorded in ``<table>_published``."""
        validate_run_id(label)
        spark = df.sparkSession
        published_table = f"{table}_published"
        self._load(
            create_local_dataframe(spark, [], "label string"), published_table, "ignore"
        )
        if self.read(spark, published_table).filter(F.col("label") == label).isEmpty():
            self._transact(
                spark,
                self._staged_insert(df, table),
                f"INSERT INTO {published_table} VALUES ('{label}')",
            )

    def key_match(self, spark: SparkSession, table: str, key: str) -> str:
        """Build an equi-join condition on ``key`` so the database can use a hash join instead of a nested loop."""
        staged_key, target_key = (
            f"{qualifier}.{self._quote(spark, key)}" for qualifier in ("i", table)
        )
        if key == KEY_HASH:
            return f"{staged_key} = {target_key}"
        exact_expr = _EXACT_MATCH_SQL_BY_DIALECT.get(
            self._subprotocol, _DEFAULT_EXACT_MATCH_SQL
        ).format
        coalesced_key = f"COALESCE({target_key}, '')"
        null_flag_match = f"i.{self._quote(spark, key + '_given')} = CASE WHEN {target_key} IS NULL THEN 0 ELSE 1 END"
        return f"{staged_key} = {coalesced_key} AND {exact_expr(staged_key)} = {exact_expr(coalesced_key)} AND {null_flag_match}"

    def _quote(self, spark: SparkSession, name: str) -> str:
        return spark._jvm.org.apache.spark.sql.jdbc.JdbcDialects.get(
            self.url
        ).quoteIdentifier(name)

    def _staged_insert(self, df: DataFrame, table: str) -> str:
        """Stage rows in ``<table>_incoming`` and return the INSERT statement that copies them to the target table."""
        spark = df.sparkSession
        text_columns = _text_columns(df)
        # Spark binds null strings as CLOBs, which some databases reject for VARCHAR, so encode nulls as flag columns.
        flagged_df = df.withColumns(
            {
                f"{name}_given": F.col(name).isNotNull().cast("int")
                for name in text_columns
            }
        )
        if KEY_HASH not in df.columns:
            flagged_df = flagged_df.withColumn(KEY_HASH, _hash_columns(df.columns))
        self._load(
            flagged_df.fillna("", text_columns), f"{table}_incoming", "overwrite"
        )

        def build_select_expr(name: str) -> str:
            staged_value, not_null_flag = (
                f"i.{self._quote(spark, column)}" for column in (name, f"{name}_given")
            )
            return (
                f"CASE WHEN {not_null_flag} = 1 THEN {staged_value} END"
                if name in text_columns
                else staged_value
            )

        columns = ", ".join(self._quote(spark, name) for name in df.columns)
        # DISTINCT removes duplicates from task retries. The hash prevents it from dropping any other rows.
        distinct_subquery = f"(SELECT DISTINCT * FROM {table}_incoming) i"
        return f"INSERT INTO {table} ({columns}) SELECT {', '.join(map(build_select_expr, df.columns))} FROM {distinct_subquery}"

    def _load(self, df: DataFrame, table: str, mode: str) -> None:
        if not re.fullmatch(r"\w+(\.\w+)?", table):
            raise ValueError(f"{table!r} is not a plain table name")
        text_type = _TEXT_TYPES.get(self._subprotocol)
        column_types = [
            f"{name} {text_type}" for name in _text_columns(df) if text_type
        ]
        column_types += [f"{KEY_HASH} CHAR(64)"] * (KEY_HASH in df.columns)
        writer = df.write.option("numPartitions", self.connections)
        if column_types:
            writer.option("createTableColumnTypes", ", ".join(column_types))
        writer.jdbc(self.url, table, mode, dict(self.properties))

    def _transact(self, spark: SparkSession, *statements: str) -> None:
        properties = spark._jvm.java.util.Properties()
        for name, value in self.properties.items():
            properties.setProperty(name, value)
        connection = spark._jvm.java.sql.DriverManager.getConnection(
            self.url, properties
        )
        try:
            connection.setAutoCommit(False)
            for statement in statements:
                connection.createStatement().executeUpdate(statement)
            connection.commit()
        except Exception:
            connection.rollback()
            raise
        finally:
            connection.close()
