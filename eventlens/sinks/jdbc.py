"""JDBC sinks: appends and key upserts.

Upserts write the rows to a staging table in parallel, then run one statement in the
database; no row passes through the driver. A version column makes the merge idempotent: a
row replaces the stored one only when it is newer, so a retried or replayed batch changes
nothing.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventlens.operators.sequence import order_key


def jdbc_append(df: DataFrame, url: str, table: str, properties: dict[str, str] | None = None) -> None:
    """Append rows to ``table``."""
    df.write.jdbc(url, table, mode="append", properties=properties or {})


def execute_statement(df: DataFrame, url: str, statement: str, properties: dict[str, str]) -> None:
    """Run one SQL statement in the database (from the driver; no rows are moved)."""
    jvm = df.sparkSession.sparkContext._jvm
    props = jvm.java.util.Properties()
    for k, v in properties.items():
        props.setProperty(k, v)
    conn = jvm.java.sql.DriverManager.getConnection(url, props)
    try:
        stmt = conn.createStatement()
        stmt.execute(statement)
        stmt.close()
    finally:
        conn.close()


def jdbc_upsert(df: DataFrame, url: str, table: str, key: str, values: Sequence[str], version: str | None = None,
                staging: str | None = None, properties: dict[str, str] | None = None,
                staging_types: str | None = None) -> None:
    """Insert or update ``table`` by ``key`` from ``df`` (at most one row per key).

    ``version`` (optional) names a column stored with the row; an existing row is only
    replaced by a strictly newer version. ``staging_types`` gives database column types for
    the staging table (for example ``"sensor VARCHAR(64)"``) so they compare with the target's.
    """
    props = dict(properties or {})
    if staging_types:
        props["createTableColumnTypes"] = staging_types
    staging = staging or f"{table}_staging"
    cols = [key, *values] + ([version] if version else [])
    df.select(*cols).write.jdbc(url, staging, mode="overwrite", properties=props)
    # The staging columns are created by Spark with the dialect's quoting; quote them alike.
    dialect = df.sparkSession.sparkContext._jvm.org.apache.spark.sql.jdbc.JdbcDialects.get(url)
    execute_statement(df, url, upsert_statement(url, table, staging, key, cols, version, dialect.quoteIdentifier), props)
    execute_statement(df, url, f"DROP TABLE {staging}", props)


def upsert_statement(url: str, table: str, staging: str, key: str, cols: Sequence[str], version: str | None,
                     quote: Callable[[str], str]) -> str:
    """The statement that moves staged rows into ``table``: ``INSERT ... ON DUPLICATE KEY UPDATE`` for
    MySQL and MariaDB, whose key column needs a unique index, and ``MERGE`` elsewhere."""
    q = {c: "s." + quote(c) for c in cols}
    names, staged = ", ".join(cols), ", ".join(q[c] for c in cols)
    others = [c for c in cols if c != key]
    if url.startswith(("jdbc:mysql:", "jdbc:mariadb:")):
        # Assignments run from left to right, so the version, which the others test, comes last.
        keep = lambda c: f"IF({q[version]} > {table}.{version}, {q[c]}, {table}.{c})" if version else q[c]
        sets = ", ".join(f"{table}.{c} = {keep(c)}" for c in sorted(others, key=lambda c: c == version))
        return f"INSERT INTO {table} ({names}) SELECT {staged} FROM {staging} s ON DUPLICATE KEY UPDATE {sets}"
    newer = f" AND {q[version]} > t.{version}" if version else ""
    sets = ", ".join(f"{c} = {q[c]}" for c in others)
    return (f"MERGE INTO {table} t USING {staging} s ON t.{key} = {q[key]} WHEN MATCHED{newer} THEN UPDATE SET {sets} "
            f"WHEN NOT MATCHED THEN INSERT ({names}) VALUES ({staged})")


def latest_per_key(df: DataFrame, key: str, order: Sequence[str], values: Sequence[str]) -> DataFrame:
    """The last row of each key in ``order`` (an aggregate; skew-safe)."""
    ordering = order_key(order)
    return df.groupBy(key).agg(*[F.max_by(F.col(c), ordering).alias(c) for c in (*order, *values)])


def upsert_each_batch(url: str, table: str, key: str, values: Sequence[str], order: Sequence[str],
                      version: str, properties: dict[str, str] | None = None, staging_types: str | None = None):
    """A ``foreachBatch`` function: reduce each micro-batch to the latest row per key and
    upsert it; ``version`` must be a column computed from ``order`` that rises with it."""

    def run(batch: DataFrame, batch_id: int) -> None:
        latest = latest_per_key(batch, key, order, [*values, version])
        jdbc_upsert(latest, url, table, key, values, version, f"{table}_staging_{batch_id}", properties,
                    staging_types)

    return run
