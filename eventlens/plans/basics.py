"""Everyday relational and text jobs: student records, word counts, joins, SQL over a table,
counters, side files and broadcast enrichment."""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from eventlens.functions.parsing import field, is_integer_text, split_fields
from eventlens.sinks.files import write_csv
from eventlens.sinks.outputs import new_folder, set_aside
from eventlens.sources.tables import read_table
from eventlens.sources.text import read_text

WHITESPACE = "[ \\t\\n\\r\\f]+"


# Students -----------------------------------------------------------------------------------

def parse_student_lines(lines: DataFrame) -> DataFrame:
    """Split ``id name age`` lines at single spaces. ``valid``: at least 3 fields and 32-bit
    decimal integers in fields 0 and 2; the name is kept exactly as written."""
    f = split_fields("line", " ")
    parsed = lines.select("line_id", "line", f.alias("_f"))
    sid, name, age = (field(F.col("_f"), i) for i in range(3))
    id_val = F.when(is_integer_text(sid), sid.try_cast("int"))
    age_val = F.when(is_integer_text(age), age.try_cast("int"))
    valid = (F.size("_f") >= 3) & id_val.isNotNull() & age_val.isNotNull()
    return parsed.select("line_id", "line", id_val.cast("bigint").alias("id"), name.alias("name"),
                         age_val.alias("age"), valid.alias("valid"))


def students(lines: DataFrame) -> DataFrame:
    """Valid student records: ``line_id, id, name, age``."""
    return parse_student_lines(lines).where("valid").select("line_id", "id", "name", "age")


def student_rejects(lines: DataFrame) -> DataFrame:
    """Invalid lines, set aside with their ``line_id``."""
    return parse_student_lines(lines).where(~F.col("valid")).select("line_id", "line")


def student_table_rows(lines: DataFrame) -> DataFrame:
    """Rows appended to the ``student`` table: ``name, age`` (the id is parsed, not written)."""
    return students(lines).select("name", "age")


def student_age_sum(lines: DataFrame) -> DataFrame:
    """Total age per exact name."""
    return students(lines).groupBy("name").agg(F.sum("age").cast("bigint").alias("total_age"))


def student_distinct_by_name(lines: DataFrame) -> DataFrame:
    """One record per name; the survivor is the record of the smallest ``line_id`` (any record
    would do; this choice is deterministic and computed as an aggregate)."""
    first = students(lines).groupBy("name").agg(F.min_by("id", "line_id").alias("id"),
                                                F.min_by("age", "line_id").alias("age"))
    return first.select("id", "name", "age")


def table_api_chain(lines: DataFrame, value: int = 20) -> DataFrame:
    """Scan, rename, select, filter ``value = 20`` and keep the first row."""
    t = students(lines).select("id", "name", "age").toDF("id", "name", "value")
    return t.select("id", "name", "value").where(F.col("value") == value).limit(1)


# Words --------------------------------------------------------------------------------------

def tokenize_whitespace(lines: DataFrame, col: str = "value") -> DataFrame:
    """One row per whitespace-separated token (case and punctuation kept)."""
    tok = lines.select("*", F.explode(F.split(F.col(col), WHITESPACE)).alias("word"))
    return tok.where(F.col("word") != "")


def tokenize_delimited(lines: DataFrame, col: str = "value", sep: str = ",") -> DataFrame:
    """Lower-case, split at every ``sep``, drop empty tokens; no trimming."""
    tok = lines.select("*", F.explode(split_fields(F.lower(F.col(col)), sep)).alias("word"))
    return tok.where(F.col("word") != "")


def word_count(lines: DataFrame, col: str = "value") -> DataFrame:
    """Token frequencies, highest count first, then by token."""
    counts = tokenize_whitespace(lines, col).groupBy("word").agg(F.count(F.lit(1)).alias("count"))
    return counts.orderBy(F.col("count").desc(), F.col("word").asc())


def word_count_delimited(lines: DataFrame, col: str = "value") -> DataFrame:
    """Frequencies of lower-cased comma-separated tokens."""
    return tokenize_delimited(lines, col).groupBy("word").agg(F.count(F.lit(1)).alias("count"))


def windowed_word_count(lines: DataFrame, time_col: str = "received_at", size: str = "10 seconds",
                        col: str = "value") -> DataFrame:
    """Token counts per tumbling window of the line's time (batch or stream input)."""
    tok = tokenize_whitespace(lines.select(time_col, col), col)
    counts = tok.groupBy(F.window(time_col, size).alias("w"), "word").agg(F.count(F.lit(1)).alias("count"))
    return counts.select(F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), "word", "count")


# Counters and text copies -------------------------------------------------------------------

def counted_text_copy(lines: DataFrame, out_path: str, counter: str = "ele-counts-scala",
                      col: str = "value") -> DataFrame:
    """Write ``col`` as text lines to ``out_path`` (overwriting) and report the rows written as
    a named job counter. The counter is an observed metric of the write itself: it is collected
    from successful tasks only, so retried tasks are not counted twice."""
    obs = Observation(counter)
    lines.select(col).observe(obs, F.count(F.lit(1)).alias("rows")).write.mode("overwrite").text(out_path)
    spark = lines.sparkSession
    return spark.createDataFrame([(counter, int(obs.get["rows"]))], "counter STRING, value BIGINT")


# Relational ---------------------------------------------------------------------------------

def sales_log(orders: DataFrame) -> DataFrame:
    """Orders read as a sales log: ``transaction_id, customer_id, amount_paid``."""
    return orders.select(F.col("o_orderkey").alias("transaction_id"), F.col("o_custkey").alias("customer_id"),
                         F.col("o_totalprice").alias("amount_paid"))


SALES_BY_CUSTOMER_SQL = """
SELECT customer_id, sum(CAST(amount_paid AS DECIMAL(38, 2))) AS money
FROM {table}
GROUP BY customer_id
"""


def sales_by_customer(sales: DataFrame, table: str = "sales") -> DataFrame:
    """Register ``sales`` as a table and answer with SQL text: money paid per customer, each
    amount rounded half away from zero to cents from its shortest decimal form, summed exactly."""
    sales.createOrReplaceTempView(table)
    return sales.sparkSession.sql(SALES_BY_CUSTOMER_SQL.format(table=table))


def building_customers(customer: DataFrame, segment: str = "BUILDING") -> DataFrame:
    return customer.where(F.col("c_mktsegment") == segment).select(
        F.col("c_custkey").alias("id"), F.col("c_name").alias("name"))


def big_order_counts(orders: DataFrame, min_price: float = 450_000.0) -> DataFrame:
    return (orders.where((F.col("o_totalprice") > min_price) & F.col("o_custkey").isNotNull())
            .groupBy(F.col("o_custkey").alias("id")).agg(F.count(F.lit(1)).alias("big_orders")))


def inner_join(left: DataFrame, right: DataFrame) -> DataFrame:
    """Equi-join on ``id``."""
    return left.join(right, "id", "inner").select("id", "name", "big_orders")


def full_outer_join(left: DataFrame, right: DataFrame) -> DataFrame:
    """Full outer equi-join on ``id``; a missing name becomes ``'-'`` and a missing count 0."""
    l2 = left.withColumn("_in_left", F.lit(True))
    j = l2.join(right, "id", "full")
    return j.select("id", F.when(F.col("_in_left").isNull(), F.lit("-")).otherwise(F.col("name")).alias("name"),
                    F.coalesce("big_orders", F.lit(0)).cast("long").alias("big_orders"))


def cross_join(region: DataFrame, nation: DataFrame) -> DataFrame:
    """Cartesian product of two dimension tables ; Spark broadcasts the smaller one if its size allows."""
    return region.select("r_regionkey", "r_name").crossJoin(nation.select("n_nationkey", "n_name"))


def broadcast_enrich(rows: DataFrame, small: DataFrame, value_col: str, out_col: str) -> DataFrame:
    """Attach all values of ``small.value_col``, sorted and each followed by a space, to every
    row. The small side is first reduced to one row, so the broadcast is one value."""
    one = small.agg(F.concat(F.array_join(F.array_sort(F.collect_list(value_col)), " "),
                             F.lit(" ")).alias(out_col))
    return rows.crossJoin(F.broadcast(one))


def side_file_lookup(rows: DataFrame, side_path: str, key_col: str, out_col: str) -> DataFrame:
    """Enrich ``rows`` from a ``key,value`` text file; unmatched rows get NULL. Spark ships the
    file to every task if its size allows, and joins by key otherwise."""
    spark = rows.sparkSession
    side = read_text(spark, side_path).select(F.split("value", ",", 2).alias("_kv"))
    side = side.select(F.col("_kv")[0].alias("_side_key"), F.col("_kv")[1].alias(out_col))
    return rows.join(side, rows[key_col].cast("string") == side["_side_key"], "left").drop("_side_key")


# Jobs ----------------------------------------------------------------------------------------

def _student_lines(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "student_lines")


def student_jdbc_append_job(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Rows for the ``student`` table; invalid lines are set aside with their line id."""
    return set_aside(parse_student_lines(_student_lines(spark, folder)), "students", out).select("name", "age")


def student_age_sum_job(spark: SparkSession, folder: str) -> DataFrame:
    return student_age_sum(_student_lines(spark, folder))


def student_distinct_by_name_job(spark: SparkSession, folder: str) -> DataFrame:
    return student_distinct_by_name(_student_lines(spark, folder))


def table_api_chain_job(spark: SparkSession, folder: str) -> DataFrame:
    return table_api_chain(_student_lines(spark, folder))


def word_count_job(spark: SparkSession, folder: str) -> DataFrame:
    return word_count(read_table(spark, folder, "socket_lines"))


def word_count_delimited_job(spark: SparkSession, folder: str) -> DataFrame:
    return word_count_delimited(read_table(spark, folder, "socket_lines"))


def sales_by_customer_job(spark: SparkSession, folder: str) -> DataFrame:
    return sales_by_customer(sales_log(read_table(spark, folder, "orders")))


def inner_join_job(spark: SparkSession, folder: str) -> DataFrame:
    return inner_join(building_customers(read_table(spark, folder, "customer")),
                      big_order_counts(read_table(spark, folder, "orders")))


def full_outer_join_job(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Write the join as CSV and return it."""
    joined = full_outer_join(building_customers(read_table(spark, folder, "customer")),
                             big_order_counts(read_table(spark, folder, "orders")))
    write_csv(joined, out or new_folder(joined, "customer-orders"))
    return joined


def cross_join_job(spark: SparkSession, folder: str) -> DataFrame:
    return cross_join(read_table(spark, folder, "region"), read_table(spark, folder, "nation"))


def broadcast_enrich_job(spark: SparkSession, folder: str) -> DataFrame:
    nation = read_table(spark, folder, "nation").select("n_nationkey", "n_name")
    return broadcast_enrich(nation, read_table(spark, folder, "region"), "r_name", "regions")
