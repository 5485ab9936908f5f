"""The event tables and their fixed schemas.

Every table is one Parquet dataset ``<folder>/<name>.parquet``. Reading with a declared schema
keeps batch and streaming reads identical and avoids schema inference on large folders.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from eventlens.session import use_utc

SCHEMAS: dict[str, str] = {
    "user_behavior": "user_id BIGINT, item_id BIGINT, category_id INT, behavior STRING, epoch_s BIGINT",
    "access_lines": "line_id BIGINT, line STRING",
    "cdn_lines": "line_id BIGINT, line STRING",
    "app_marketing": "user_id STRING, behavior STRING, channel STRING, epoch_ms BIGINT",
    "ad_clicks": "seq BIGINT, user_id BIGINT, ad_id BIGINT, province STRING, city STRING, epoch_s BIGINT",
    "login_events": "seq BIGINT, user_id BIGINT, ip STRING, event_type STRING, epoch_s BIGINT",
    "order_events": "seq BIGINT, order_id BIGINT, event_type STRING, tx_id STRING, epoch_s BIGINT",
    "receipts": "seq BIGINT, tx_id STRING, pay_channel STRING, epoch_s BIGINT",
    "sensor_readings": "seq BIGINT, sensor_id STRING, epoch_ms BIGINT, temperature DOUBLE",
    "sensor_lines": "msg_offset BIGINT, published_at TIMESTAMP, line STRING",
    "student_lines": "line_id BIGINT, line STRING",
    "socket_lines": "line_id BIGINT, received_at TIMESTAMP, value STRING",
    "region": "r_regionkey INT, r_name STRING",
    "nation": "n_nationkey INT, n_name STRING, n_regionkey INT",
    "customer": "c_custkey BIGINT, c_name STRING, c_nationkey INT, c_acctbal DOUBLE, c_mktsegment STRING",
    "orders": ("o_orderkey BIGINT, o_custkey BIGINT, o_orderstatus STRING, o_totalprice DOUBLE, "
               "o_orderdate TIMESTAMP, o_orderpriority STRING"),
}


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read table ``name`` from ``folder``; known tables get their declared column types."""
    use_utc(spark)
    df = spark.read.parquet(table_path(folder, name))
    if name in SCHEMAS:
        wanted = spark.createDataFrame([], SCHEMAS[name]).schema
        df = df.select(*[df[f.name].cast(f.dataType).alias(f.name) for f in wanted.fields])
    return df


def stream_table(spark: SparkSession, folder: str, name: str,
                 max_files_per_trigger: int | None = None) -> DataFrame:
    """Read table ``name`` as a stream of its Parquet files, with the fixed schema.

    New files dropped into ``<folder>/<name>.parquet/`` are picked up as new micro-batches. A table may
    also be a single file, which Spark takes as a stream only if a pattern names it.
    """
    use_utc(spark)
    reader = spark.readStream.schema(SCHEMAS[name])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(f"{folder.rstrip('/')}/{name}[.]parquet")
