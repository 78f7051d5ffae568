"""Redis sink that mirrors counters to hashes for dashboards to poll."""

from collections.abc import Callable, Iterator, Mapping, Sequence
from dataclasses import dataclass, field
from itertools import batched

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

# Some producers send the literal string "null" as a province code, so null keys need a distinct sentinel.
NULL_KEY = "(none)"


def _redis_connector() -> Callable:
    try:
        import redis
    except ImportError as error:
        raise ImportError(
            "mirroring into Redis needs the redis package: pip install 'topupflow[redis]'"
        ) from error
    return redis.Redis.from_url


@dataclass(frozen=True)
class RedisHashSink:
    """Writes one Redis hash per table. A row's field is its keys joined by ``--``, or ``total`` if there are none.

    The value is the row's metric, or a JSON object if it has several. Executors set running totals
    rather than incrementing, so task retries and batch replays cannot double-count.
    """

    url: str = field(repr=False)
    names: Mapping[str, str] = field(default_factory=dict)
    """Hash name overrides, keyed by table name."""
    connections: int = 8
    fields_per_command: int = 1000
    connect: Callable | None = None
    """Factory that creates a client from the URL, to replace ``redis.Redis`` with e.g. a cluster client."""

    def upsert(self, df: DataFrame, table: str, keys: Sequence[str]) -> None:
        connect = self.connect or _redis_connector()
        url = self.url
        hash_name = self.names.get(table, table)
        chunk_size = self.fields_per_command

        def write_partition(rows: Iterator[Row]) -> None:
            with connect(url) as client:
                for chunk in batched(rows, chunk_size):
                    client.hset(hash_name, mapping=dict(chunk))

        key_parts = [
            F.coalesce(F.col(key).cast("string"), F.lit(NULL_KEY)) for key in keys
        ] or [F.lit("total")]
        metrics = [column for column in df.columns if column not in keys]
        value = (
            F.col(metrics[0])
            if len(metrics) == 1
            else F.to_json(F.struct(*metrics), {"ignoreNullFields": "false"})
        )
        df.select(F.concat_ws("--", *key_parts), value).coalesce(
            self.connections
        ).foreachPartition(write_partition)
