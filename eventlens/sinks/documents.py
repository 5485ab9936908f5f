"""Search-index sink (Elasticsearch-style bulk indexing)."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame


def index_documents(df: DataFrame, index: str, id_col: str, client_factory: Callable[[], object],
                    batch_size: int = 500) -> None:
    """Index every row as a document of string fields under ``_id = id_col``.

    Each task opens one client and sends ``client.bulk(index, [(doc_id, document), ...])``
    batches. A stable document id means a retried task replaces documents instead of adding
    copies.
    """
    fields = [c for c in df.columns]

    def send(rows) -> None:
        client = client_factory()
        batch = []
        for row in rows:
            doc = {f: (None if row[f] is None else str(row[f])) for f in fields if f != id_col}
            batch.append((str(row[id_col]), doc))
            if len(batch) >= batch_size:
                client.bulk(index, batch)
                batch = []
        if batch:
            client.bulk(index, batch)
        close = getattr(client, "close", None)
        if close:
            close()

    df.foreachPartition(send)
