"""Database sinks that jobs can mirror their tables to for dashboards."""

from collections.abc import Sequence
from typing import Protocol

from pyspark.sql import DataFrame

from topupflow.sinks.jdbc import JdbcDatabase
from topupflow.sinks.redis_hashes import RedisHashSink


class Database(Protocol):
    def upsert(self, df: DataFrame, table: str, keys: Sequence[str]) -> None:
        """Insert rows, replacing existing rows with the same keys. This operation is idempotent."""


def open_database(url: str, **settings) -> Database:
    """Create the sink for a JDBC or Redis URL, passing ``settings`` to its constructor."""
    scheme = url.partition(":")[0]
    if scheme == "jdbc":
        return JdbcDatabase(url, **settings)
    if scheme in ("redis", "rediss"):
        return RedisHashSink(url, **settings)
    raise ValueError("a database URL begins with jdbc:, redis: or rediss:")
