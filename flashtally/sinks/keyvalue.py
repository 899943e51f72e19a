"""Writing key-value pairs and hash fields.

Rows are ``key, value`` (plain keys) or ``hash, field, value`` (hash fields).
Each task opens one client from a caller-supplied factory and sends its rows
in pipelined batches; nothing passes through the driver. When the same key
appears several times, ``latest_pairs`` keeps the row with the greatest
sequence value first, so the store ends in the same state whatever the order
of the writes.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame

from flashtally.operators.keyed import latest_per_key

DEFAULT_BATCH = 500


def latest_pairs(rows: DataFrame, keys: Sequence[str], seq_col: str) -> DataFrame:
    """One row per key: the one with the greatest ``seq_col``."""
    return latest_per_key(rows, list(keys), seq_col).drop(seq_col)


def _send(rows: DataFrame, columns: list[str], client_factory: Callable[[], object],
          method: str, batch_size: int) -> None:
    def write_partition(it):
        client = client_factory()
        batch = []
        try:
            for r in it:
                batch.append(tuple(r[c] for c in columns))
                if len(batch) >= batch_size:
                    getattr(client, method)(batch)
                    batch = []
            if batch:
                getattr(client, method)(batch)
        finally:
            client.close()

    rows.select(*columns).foreachPartition(write_partition)


def set_keys(pairs: DataFrame, client_factory: Callable[[], object],
             batch_size: int = DEFAULT_BATCH) -> None:
    """``SET key value`` for each row; ``client.set_many(list of (key, value))``."""
    _send(pairs, ["key", "value"], client_factory, "set_many", batch_size)


def set_hash_fields(fields: DataFrame, client_factory: Callable[[], object],
                    batch_size: int = DEFAULT_BATCH) -> None:
    """``HSET hash field value`` for each row; ``client.hset_many(list of (hash, field, value))``."""
    _send(fields, ["hash", "field", "value"], client_factory, "hset_many", batch_size)
