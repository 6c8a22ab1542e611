"""Running totals kept up to date while rows arrive as a stream.

Both jobs are Structured Streaming aggregations in complete mode: the state
holds one row per paying customer (or per month), however many rows stream
by, and each micro-batch replaces the small output table. Offsets and state
live in the checkpoint folder, so a stopped job resumes where it left off
without counting a row twice or missing one. No watermark is set, and files
count however old they are when they arrive: a late row still counts.

The state is split into ``spark.sql.shuffle.partitions`` parts when a query
is first started (and kept on restart).
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from diecast.functions.dates import month_name
from diecast.functions.money import TOTAL_TYPE
from diecast.operators.relations import customer_offices
from diecast.session import work_dir
from diecast.sources.output import replace_table
from diecast.sources.schemas import SCHEMAS
from diecast.sources.tables import SalesTables, check_schema

#: Files read by a micro-batch, unless told otherwise: a backlog is taken in
#: steps that each end with an up-to-date output table.
FILES_PER_BATCH = 1000


def _replace(output_path: str, finish: Callable[[DataFrame], DataFrame]):
    """Writes what ``finish`` makes of a micro-batch over the last output."""
    ours = False

    def write(batch: DataFrame, batch_id: int) -> None:
        nonlocal ours
        # Only tables that this query wrote itself are removed.
        replace_table(finish(batch), output_path, remove_old=ours)
        ours = True

    return write


def _start(
    totals: DataFrame,
    output_path: str,
    checkpoint_path: str,
    available_now: bool,
    processing_time: str | None,
    finish: Callable[[DataFrame], DataFrame] = lambda batch: batch,
) -> StreamingQuery:
    writer = (
        totals.writeStream.outputMode("complete")
        .option("checkpointLocation", checkpoint_path)
        .foreachBatch(_replace(output_path, finish))
    )
    if available_now:
        writer = writer.trigger(availableNow=True)
    elif processing_time:
        writer = writer.trigger(processingTime=processing_time)
    return writer.start()


def parquet_stream(
    spark: SparkSession,
    source: str,
    table: str,
    files_per_trigger: int | None = None,
) -> DataFrame:
    """Rows of ``table`` from the Parquet files under ``source``, as they arrive.

    ``source`` is normally a folder that new files land in. A single file is
    watched through its folder, restricted to that file's name. Files are
    taken oldest first, ``files_per_trigger`` per micro-batch. If there are
    files already, their columns are checked: ``SchemaMismatch`` names one
    that is missing or of another type.
    """
    path = spark._jvm.org.apache.hadoop.fs.Path(source)
    files = path.getFileSystem(spark._jsc.hadoopConfiguration())
    try:
        check_schema(table, spark.read.parquet(source))
    except AnalysisException as error:
        if error.getCondition() != "UNABLE_TO_INFER_SCHEMA":  # no file has arrived yet
            raise
    reader = (
        spark.readStream.schema(SCHEMAS[table])
        .option("maxFilesPerTrigger", files_per_trigger or FILES_PER_BATCH)
        # By default, files a week older than the newest are never read.
        .option("maxFileAge", "36500d")
    )
    if files.getFileStatus(path).isFile():
        return reader.option("pathGlobFilter", path.getName()).parquet(path.getParent().toString())
    return reader.parquet(source)


def payment_stream(
    spark: SparkSession, source: str, files_per_trigger: int | None = None
) -> DataFrame:
    """Payments arriving as Parquet files under ``source`` (a folder or file)."""
    return parquet_stream(spark, source, "payments", files_per_trigger)


def order_stream(
    spark: SparkSession, source: str, files_per_trigger: int | None = None
) -> DataFrame:
    """Customer orders arriving as Parquet files under ``source``."""
    return parquet_stream(spark, source, "customer_orders", files_per_trigger)


def customer_cities(tables: SalesTables) -> DataFrame:
    """Each customer that reaches an office, with the office's city key."""
    return customer_offices(tables).select("customerNumber", "cityKey")


def receipts_by_customer(payments: DataFrame) -> DataFrame:
    """Streaming payment totals per customer: what the state keeps.

    Payments are added up before they meet any other table, so a customer
    with a third of them is one row per task.

    Columns: customerNumber, paid.
    """
    return payments.groupBy("customerNumber").agg(F.sum("amount").alias("paid"))


def receipts_by_office_city_totals(paid: DataFrame, mapping: DataFrame) -> DataFrame:
    """Totals per office city from totals per customer (same rows as the
    batch report) and the customer -> city ``mapping`` (see
    :func:`customer_cities`).

    Columns: office, total_money.
    """
    return (
        paid.join(mapping, "customerNumber")
        .groupBy("cityKey")
        .agg(F.sum("paid").cast(TOTAL_TYPE).alias("total_money"))
        .select(F.col("cityKey").alias("office"), "total_money")
    )


def orders_by_month_totals(orders: DataFrame) -> DataFrame:
    """Streaming order counts per calendar month, all years pooled.

    Columns: month, num_of_orders.
    """
    return (
        orders.groupBy(F.month("orderDate").alias("m"))
        .agg(F.count(F.lit(1)).alias("num_of_orders"))
        .select(month_name("m").alias("month"), "num_of_orders")
    )


def start_receipts_by_customer(
    spark: SparkSession,
    payments_source: str,
    output_path: str,
    checkpoint_path: str,
    *,
    files_per_trigger: int | None = None,
    available_now: bool = True,
    processing_time: str | None = None,
) -> StreamingQuery:
    """Start keeping ``output_path`` equal to the payment totals per customer.

    They depend on payments alone, so they stay right when customers, reps or
    offices change; :func:`receipts_by_office_city_totals` makes city totals
    of them.
    """
    paid = receipts_by_customer(payment_stream(spark, payments_source, files_per_trigger))
    return _start(paid, output_path, checkpoint_path, available_now, processing_time)


def start_receipts_by_office_city(
    spark: SparkSession,
    payments_source: str,
    tables: SalesTables,
    output_path: str,
    checkpoint_path: str,
    *,
    files_per_trigger: int | None = None,
    available_now: bool = True,
    processing_time: str | None = None,
) -> StreamingQuery:
    """Start keeping ``output_path`` equal to the payment totals per city.

    The customer -> city mapping is computed once from the fixed tables and
    written to a new folder under the session's shared checkpoint folder, so
    every micro-batch joins a narrow two-column table instead of re-joining
    customers, employees and offices.

    With ``available_now`` the query consumes what has arrived and stops;
    otherwise it keeps running (every ``processing_time`` if given).
    Restarting with the same ``checkpoint_path`` resumes from saved progress.
    The totals per customer are kept there, too: on a restart they are first
    added up anew by the ``tables`` given, which may have changed.
    """
    mapping_path = work_dir(spark, "customer-cities")
    customer_cities(tables).write.mode("errorifexists").parquet(mapping_path)
    mapping = spark.read.parquet(mapping_path)
    by_customer = f"{checkpoint_path.rstrip('/')}/receipts-by-customer"
    keep = _replace(by_customer, lambda batch: batch)

    def city_totals() -> DataFrame:
        return receipts_by_office_city_totals(spark.read.parquet(by_customer), mapping)

    def finish(batch: DataFrame) -> DataFrame:
        keep(batch, 0)
        return city_totals()

    path = spark._jvm.org.apache.hadoop.fs.Path(by_customer)
    if path.getFileSystem(spark._jsc.hadoopConfiguration()).exists(path):
        replace_table(city_totals(), output_path)
    paid = receipts_by_customer(payment_stream(spark, payments_source, files_per_trigger))
    return _start(paid, output_path, checkpoint_path, available_now, processing_time, finish)


def start_orders_by_month(
    spark: SparkSession,
    orders_source: str,
    output_path: str,
    checkpoint_path: str,
    *,
    files_per_trigger: int | None = None,
    available_now: bool = True,
    processing_time: str | None = None,
) -> StreamingQuery:
    """Start keeping ``output_path`` equal to the order counts per month."""
    totals = orders_by_month_totals(order_stream(spark, orders_source, files_per_trigger))
    return _start(totals, output_path, checkpoint_path, available_now, processing_time)
