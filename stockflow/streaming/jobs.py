"""Streaming jobs: daily demand from order lines, the backtest ledger, and
per-SKU service level, each kept current while raw rows arrive.

Every job reads its raw table with ``readStream`` (files in arrival
order), and handles each micro-batch in ``foreachBatch``:

1. append the batch's raw rows to a landed table, partitioned so that
   later batches can prune to what they need;
2. recompute the result for the keys the batch touched, from all landed
   rows of those keys, so late rows, corrections and re-sent copies land
   in the right place however late they come; the ledger does so only for
   late rows, and otherwise continues from a state kept per SKU;
3. append the recomputed rows to a result log tagged with the batch id.

The stream checkpoint makes a restart resume after the last committed
batch; a batch re-run after a failure appends identical copies, which
readers collapse (see :mod:`stockflow.streaming.state`). Nothing is
deleted, and no state lives in executor memory.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from stockflow import schema as S
from stockflow.functions.dates import utc_day
from stockflow.operators.cleaning import clean_daily_demand, clean_dim_sku, clean_ledger, first_row_per_key, with_day
from stockflow.operators.ledger import LEDGER_STATE, continue_replay, ledger_state, replay_fitted_policy, value_ledger
from stockflow.operators.reports import sku_service_level
from stockflow.operators.series import demand_series, lines_daily_totals
from stockflow.sources import raw
from stockflow.streaming import state

LANDED = "landed"
RESULTS = "results"
STATES = "states"
CHECKPOINT = "checkpoint"


def _start(
    stream: DataFrame,
    process: Callable[[DataFrame, int], None],
    root: str,
    available_now: bool,
    processing_time: str | None,
) -> StreamingQuery:
    writer = stream.writeStream.foreachBatch(process).option("checkpointLocation", f"{root}/{CHECKPOINT}")
    if available_now:
        writer = writer.trigger(availableNow=True)
    elif processing_time:
        writer = writer.trigger(processingTime=processing_time)
    return writer.start()


def _read_stream(spark: SparkSession, source: str, schema, max_files_per_trigger: int | None) -> DataFrame:
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(source)


def _landed_for(spark: SparkSession, root: str, schema, touched: DataFrame, keys: list[str]) -> DataFrame:
    """All landed rows of the touched keys, read from their buckets alone."""
    landed = spark.read.schema(state.with_batch_id(schema)).parquet(f"{root}/{LANDED}")
    buckets = [row[0] for row in touched.select(state.BUCKET).distinct().collect()]  # at most one per bucket
    landed = landed.where(F.col(state.BUCKET).isin(buckets))
    return landed.join(touched, keys, "left_semi").drop(state.BATCH_ID)


def _with_whole_demand(demand: DataFrame) -> DataFrame:
    """Demand rows of SKUs whose first row of every day has a demand.

    Where a copy without demand came first, the valid row may still be on
    its way: the SKU keeps its earlier result until that row arrives.
    """
    first = first_row_per_key(with_day(demand, "daily_demand date"), ["sku_id", "date"])
    waiting = first.where(F.col("demand_units").isNull()).select("sku_id").distinct()
    return demand.join(waiting, "sku_id", "left_anti")


def _states_before(spark: SparkSession, root: str, batch_id: int | None = None) -> DataFrame:
    """The ledger state of every SKU at the start of a batch, or now.

    Each batch writes one row per SKU, so only the latest batch is read.
    """
    log = state.read_log(spark, f"{root}/{STATES}", state.with_batch_id(LEDGER_STATE))
    if log is None:
        return spark.createDataFrame([], LEDGER_STATE)
    if batch_id is not None:
        log = log.where(F.col(state.BATCH_ID) < batch_id)
    latest = log.agg(F.max(state.BATCH_ID)).first()[0]
    return log.where(F.col(state.BATCH_ID).eqNullSafe(latest)).drop(state.BATCH_ID).dropDuplicates(["sku_id"])


def start_ledger_stream(
    spark: SparkSession,
    demand_source: str,
    sku_master: DataFrame,
    root: str,
    max_files_per_trigger: int | None = None,
    available_now: bool = True,
    processing_time: str | None = None,
) -> StreamingQuery:
    """Keep the backtest ledger of every SKU current as daily demand rows
    arrive. The catalogue is read as a table.

    After each batch a SKU's state is kept: its stock, open order, latest
    demand and levels. Days that follow the last one continue from there and
    only their ledger rows are written. A SKU is rebuilt from all its landed
    rows if a row came late, its policy is not fully fitted yet, or it waits for
    a demand (see :func:`waiting_skus`)."""

    def process(batch: DataFrame, batch_id: int) -> None:
        session = batch.sparkSession
        rows = batch.withColumn(state.BUCKET, state.sku_bucket()).persist()
        state.append_rows(rows, f"{root}/{LANDED}", batch_id, partition_by=[state.BUCKET])
        dim = clean_dim_sku(sku_master)
        before = _states_before(session, root, batch_id)
        arrived = with_day(rows, "daily_demand date").groupBy("sku_id", state.BUCKET).agg(
            F.min("date").alias("first_day"), F.count_if(F.col("demand_units").isNull()).alias("missing")
        )
        arrived = arrived.join(dim.select("sku_id"), "sku_id", "left_semi").join(before.select("sku_id", "last_date", "n_days"), "sku_id", "left")
        follows = (F.col("first_day") > F.col("last_date")) & (F.col("n_days") >= S.DEFAULT_POLICY_WINDOW) & (F.col("missing") == 0)
        touched = arrived.select("sku_id", state.BUCKET, F.coalesce(follows, F.lit(False)).alias("follows")).persist()

        continued = before.join(touched.where("follows"), "sku_id", "left_semi")
        new_days = clean_daily_demand(rows.join(touched.where("follows"), "sku_id", "left_semi"), dim)
        onward = continue_replay(continued, new_days, dim).persist()
        rebuilt = touched.where("NOT follows").select("sku_id", state.BUCKET)
        landed = _landed_for(session, root, _with_extra(S.RAW_DAILY_DEMAND_SCHEMA, _BUCKET_FIELD), rebuilt, ["sku_id", state.BUCKET])
        whole = clean_daily_demand(_with_whole_demand(landed.drop(state.BUCKET)), dim)
        anew = replay_fitted_policy(demand_series(whole), dim).persist()

        state.append_rows(value_ledger(onward.unionByName(anew)), f"{root}/{RESULTS}", batch_id)
        known = ledger_state(onward, continued).unionByName(ledger_state(anew))
        waiting = touched.join(known, "sku_id", "left_anti").select("sku_id")
        now = known.unionByName(waiting, allowMissingColumns=True).unionByName(before.join(touched, "sku_id", "left_anti"))
        state.append_rows(now, f"{root}/{STATES}", batch_id)
        for held in (anew, onward, touched, rows):
            held.unpersist()

    stream = _read_stream(spark, demand_source, S.RAW_DAILY_DEMAND_SCHEMA, max_files_per_trigger)
    return _start(stream, process, root, available_now, processing_time)


def start_sku_service_stream(
    spark: SparkSession,
    ledger_source: str,
    sku_master: DataFrame,
    root: str,
    max_files_per_trigger: int | None = None,
    available_now: bool = True,
    processing_time: str | None = None,
) -> StreamingQuery:
    """Keep per-SKU fill rate and lost sales current as loaded ledger rows
    arrive, cleaning first-row-wins by ``src_line`` over all rows so far."""

    def process(batch: DataFrame, batch_id: int) -> None:
        session = batch.sparkSession
        rows = batch.withColumn(state.BUCKET, state.sku_bucket()).persist()
        state.append_rows(rows, f"{root}/{LANDED}", batch_id, partition_by=[state.BUCKET])
        touched = rows.select("sku_id", state.BUCKET).where(F.col("sku_id").isNotNull()).distinct()
        landed = _landed_for(session, root, _with_extra(S.RAW_STOCK_LEDGER_SCHEMA, _BUCKET_FIELD), touched, ["sku_id", state.BUCKET])
        dim = clean_dim_sku(sku_master)
        result = sku_service_level(clean_ledger(landed.drop(state.BUCKET), dim))
        state.append_rows(result, f"{root}/{RESULTS}", batch_id)
        rows.unpersist()

    stream = _read_stream(spark, ledger_source, S.RAW_STOCK_LEDGER_SCHEMA, max_files_per_trigger)
    return _start(stream, process, root, available_now, processing_time)


def start_daily_demand_stream(
    spark: SparkSession,
    lines_source: str,
    root: str,
    max_files_per_trigger: int | None = None,
    available_now: bool = True,
    processing_time: str | None = None,
) -> StreamingQuery:
    """Keep daily demand per SKU and UTC order day current as order lines
    arrive. Each ``line_id`` counts once across the whole stream; a late
    line updates the day it was ordered on."""

    def process(batch: DataFrame, batch_id: int) -> None:
        session = batch.sparkSession
        rows = batch.withColumns({"order_day": utc_day(F.col("ordered_at")), state.BUCKET: state.sku_bucket()}).persist()
        state.append_rows(rows, f"{root}/{LANDED}", batch_id, partition_by=[state.BUCKET])
        keys = ["sku_id", "order_day", state.BUCKET]
        touched = rows.where(F.col("sku_id").isNotNull()).select(*keys).distinct()
        schema = _with_extra(
            _with_extra(S.RAW_DEMAND_LINES_SCHEMA, T.StructField("order_day", T.DateType())), _BUCKET_FIELD
        )
        landed = _landed_for(session, root, schema, touched, keys)
        totals = lines_daily_totals(landed.drop("order_day", state.BUCKET))
        state.append_rows(totals.select("sku_id", "date", F.col("n_lines").cast("long"), "demand_units"), f"{root}/{RESULTS}", batch_id)
        rows.unpersist()

    stream = _read_stream(spark, lines_source, S.RAW_DEMAND_LINES_SCHEMA, max_files_per_trigger)
    return _start(stream, process, root, available_now, processing_time)


SKU_SERVICE_SCHEMA = T.StructType(
    [
        T.StructField("sku_id", T.StringType()),
        T.StructField("total_demand", T.LongType()),
        T.StructField("units_sold", T.DecimalType(22, 2)),
        T.StructField("service_level_pct", T.DoubleType()),
        T.StructField("stockout_days", T.LongType()),
        T.StructField("total_lost_sales", T.DecimalType(24, 2)),
    ]
)

DAILY_DEMAND_SCHEMA = T.StructType(
    [
        T.StructField("sku_id", T.StringType()),
        T.StructField("date", T.DateType()),
        T.StructField("n_lines", T.LongType()),
        T.StructField("demand_units", T.DoubleType()),
    ]
)


def _current(spark: SparkSession, root: str, schema: T.StructType, key: list[str], row_key: list[str]) -> DataFrame:
    log = state.read_log(spark, f"{root}/{RESULTS}", state.with_batch_id(schema))
    if log is None:
        return spark.createDataFrame([], schema)
    return state.current_results(log, key, row_key).select(*[f.name for f in schema.fields])


def current_ledger(spark: SparkSession, root: str) -> DataFrame:
    """The ledger as the stream has it now, one row per SKU and day."""
    return _current(spark, root, S.FACT_INVENTORY_SCHEMA, ["sku_id", "date"], ["sku_id", "date"])


def waiting_skus(spark: SparkSession, root: str) -> DataFrame:
    """SKUs whose ledger stands still until the demand of some day arrives:
    the first row of that day came without one."""
    return _states_before(spark, root).where("last_date IS NULL").select("sku_id")


def current_sku_service(spark: SparkSession, root: str) -> DataFrame:
    """Per-SKU service level as the stream has it now."""
    return _current(spark, root, SKU_SERVICE_SCHEMA, ["sku_id"], ["sku_id"])


def current_daily_demand(spark: SparkSession, root: str) -> DataFrame:
    """Daily demand per SKU and order day as the stream has it now."""
    return _current(spark, root, DAILY_DEMAND_SCHEMA, ["sku_id", "date"], ["sku_id", "date"])


def _run(query: StreamingQuery) -> None:
    query.awaitTermination()
    error = query.exception()
    if error is not None:
        raise error


def streaming_ledger(spark: SparkSession, data_dir: str, state_dir: str | None = None) -> DataFrame:
    """Stream the landed daily demand table through the ledger job until
    everything available is processed, then return the current ledger."""
    source = raw.stream_glob(data_dir, S.RAW_DAILY_DEMAND)
    root = state.state_root(spark, "ledger", source, state_dir)
    _run(start_ledger_stream(spark, source, raw.read_sku_master(spark, data_dir), root))
    return current_ledger(spark, root)


def streaming_sku_service_level(spark: SparkSession, data_dir: str, state_dir: str | None = None) -> DataFrame:
    """Stream the landed stock ledger through the per-SKU service job, then
    return the current per-SKU results."""
    source = raw.stream_glob(data_dir, S.RAW_STOCK_LEDGER)
    root = state.state_root(spark, "sku_service_level", source, state_dir)
    _run(start_sku_service_stream(spark, source, raw.read_sku_master(spark, data_dir), root))
    return current_sku_service(spark, root)


def streaming_daily_demand(spark: SparkSession, data_dir: str, state_dir: str | None = None) -> DataFrame:
    """Stream the landed order lines through the daily demand job, then
    return the current daily totals."""
    source = raw.stream_glob(data_dir, S.RAW_DEMAND_LINES)
    root = state.state_root(spark, "daily_demand", source, state_dir)
    _run(start_daily_demand_stream(spark, source, root))
    return current_daily_demand(spark, root)


_BUCKET_FIELD = T.StructField(state.BUCKET, T.IntegerType())


def _with_extra(schema: T.StructType, field: T.StructField) -> T.StructType:
    return T.StructType(schema.fields + [field])
