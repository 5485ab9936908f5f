"""Key-value hash sink (a Redis-style ``HSET``)."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame


def write_hash(df: DataFrame, hash_name: str, field_col: str, value_col: str, client_factory: Callable[[], object],
               batch_size: int = 1000) -> None:
    """Set ``field -> value`` in hash ``hash_name`` from every row.

    Each task opens one client with ``client_factory()`` and sends fields in batches through
    ``client.hset(hash_name, mapping=...)``. Setting a field is idempotent, so retried tasks
    are harmless; give at most one row per field (see ``latest_per_key``) so the result does
    not depend on task order.
    """

    def send(rows) -> None:
        client = client_factory()
        batch: dict[str, str] = {}
        for row in rows:
            batch[row[0]] = row[1]
            if len(batch) >= batch_size:
                client.hset(hash_name, mapping=batch)
                batch = {}
        if batch:
            client.hset(hash_name, mapping=batch)
        close = getattr(client, "close", None)
        if close:
            close()

    df.select(field_col, value_col).foreachPartition(send)


def redis_factory(host: str = "localhost", port: int = 6379, db: int = 0) -> Callable[[], object]:
    """A client factory for a Redis server (needs the ``redis`` package on the executors)."""

    def make():
        import redis

        return redis.Redis(host=host, port=port, db=db)

    return make
