"""Building blocks shared by the streaming jobs.

* Sources: a topic (Kafka) when a broker is given, otherwise a folder of
  files read as a file stream.  Either way the job code after the source is
  the same DataFrame code the batch jobs use.
* Sinks: ``foreachBatch`` writers that put each micro-batch under its batch
  id and overwrite it on replay, so the at-least-once delivery of
  ``foreachBatch`` becomes an idempotent result.  The query checkpoint
  records progress only after a batch's output is written; a restarted query
  resumes from there.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from functools import reduce

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import LongType, StructField, StructType


def table_stream(spark: SparkSession, root: str, name: str,
                 max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream the Parquet table ``name`` of the folder ``root`` as a file stream.

    A table stored as a folder of files streams file by file; a table stored
    as one file is picked from ``root`` with a name filter.  The schema is
    taken from the table's footer, never inferred per batch.
    """
    path = f"{root.rstrip('/')}/{name}.parquet"
    schema = spark.read.parquet(path).schema
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if _is_dir(spark, path):
        return reader.parquet(path)
    return reader.option("pathGlobFilter", f"{name}.parquet").parquet(root)


def topic_stream(spark: SparkSession, servers: str, topics: str, starting: str = "earliest",
                 max_offsets_per_trigger: int | None = None) -> DataFrame:
    """Records of Kafka topics with string keys and values (needs the Kafka connector)."""
    reader = (spark.readStream.format("kafka")
              .option("kafka.bootstrap.servers", servers)
              .option("subscribe", topics)
              .option("startingOffsets", starting))
    if max_offsets_per_trigger:
        reader = reader.option("maxOffsetsPerTrigger", max_offsets_per_trigger)
    df = reader.load()
    return df.selectExpr(
        "CAST(partition AS INT) AS kafka_partition", "offset AS kafka_offset",
        "timestamp AS kafka_ts", "CAST(key AS STRING) AS msg_key", "CAST(value AS STRING) AS value",
    )


def _is_dir(spark: SparkSession, path: str) -> bool:
    p = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(p) and fs.getFileStatus(p).isDirectory()


def write_batch(df: DataFrame, out_dir: str, batch_id: int, fmt: str = "parquet") -> None:
    """Write one micro-batch's output under its batch id, replacing an earlier attempt."""
    df.write.mode("overwrite").format(fmt).save(f"{out_dir}/batch_id={batch_id}")


def read_batches(spark: SparkSession, out_dir: str, schema=None) -> DataFrame:
    """All batch outputs of a sink folder, with their ``batch_id``."""
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(out_dir)


#: Batches of one day that are merged into one folder when the day is written again.
MERGE = 64


def _subfolders(spark: SparkSession, path: str) -> dict[str, str]:
    """The folders right below ``path`` by name; none when it doesn't exist."""
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(p):
        return {}
    return {f.getPath().getName(): f.getPath().toString() for f in fs.listStatus(p) if f.isDirectory()}


def day_folders(spark: SparkSession, store: str, day: int) -> tuple[list[str], list[tuple[int, str]]]:
    """The folders that hold one day of a store: merged ones, and those of later single batches with their ids."""
    found = _subfolders(spark, f"{store}/day={day}")
    merged = {int(name.removeprefix("merged=")): path for name, path in found.items()
              if name.startswith("merged=") and _exists(spark, f"{path}/_SUCCESS")}  # others were cut off while written
    newest = max(merged, default=-2)
    single = sorted((int(name.removeprefix("batch=")), path) for name, path in found.items() if name.startswith("batch="))
    return [merged[b] for b in sorted(merged)], [(b, path) for b, path in single if b > newest]


def _exists(spark: SparkSession, path: str) -> bool:
    p = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(p)


def put_by_day(rows: DataFrame, time: str, store: str, batch_id: int) -> list[int]:
    """Add a micro-batch's ``rows`` to a store kept by day of ``time``; returns the days written.

    Each day is a folder with one folder for each batch, so a batch lists the days that it
    touches and no others, whatever the age of the store.  When a day has ``MERGE``
    folders of single batches, those before this batch are written together into one.
    A replayed batch replaces its own rows.
    """
    spark = rows.sparkSession
    by_day = rows.withColumn("batch_id", F.lit(batch_id).cast("bigint")).withColumn("batch", F.lit(batch_id)) \
        .withColumn("day", F.coalesce(F.unix_date(F.to_date(time)), F.lit(0))).persist()
    days = sorted(r[0] for r in by_day.select("day").distinct().collect())
    if days:
        by_day.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("day", "batch").parquet(store)
    by_day.unpersist()
    for day in days:
        single = [(b, path) for b, path in day_folders(spark, store, day)[1] if b < batch_id]
        if len(single) >= MERGE:
            merged = spark.read.schema(_with_batch(rows.schema)).parquet(*[path for _, path in single])
            merged.write.mode("overwrite").parquet(f"{store}/day={day}/merged={single[-1][0]}")
    return days


def _with_batch(schema: StructType) -> StructType:
    return StructType([*schema.fields, StructField("batch_id", LongType())])


def stored_days(spark: SparkSession, store: str) -> list[int]:
    """The days that a store holds, as days since 1970."""
    return sorted(int(name.removeprefix("day=")) for name in _subfolders(spark, store) if name.startswith("day="))


def get_days(spark: SparkSession, store: str, schema: StructType, days: Iterable[int] | None = None) -> DataFrame:
    """The rows of some days of a store, or of all days, with their ``batch_id``."""
    paths = []
    for day in stored_days(spark, store) if days is None else sorted(set(days)):
        merged, single = day_folders(spark, store, day)
        paths += merged + [path for _, path in single]
    if not paths:
        return spark.createDataFrame([], _with_batch(schema))
    return spark.read.schema(_with_batch(schema)).parquet(*paths)


def add_by_day(rows: DataFrame, time: str, store: str, batch_id: int, around: int = 0) -> DataFrame:
    """Add a micro-batch's ``rows`` to a store kept by day of ``time``.

    Returns the stored rows of the days that the batch touches (and of
    ``around`` days before and after them), from this batch and earlier ones,
    with their ``batch_id``.  Rows may come however late.
    """
    days = put_by_day(rows, time, store, batch_id)
    near = {day + n for day in days for n in range(-around, around + 1)}
    return get_days(rows.sparkSession, store, rows.schema, near).where(F.col("batch_id") <= batch_id)


#: Parts of a store of current rows; each batch writes one of them anew.
BUCKETS = 64


def upsert(rows: DataFrame, key: str, latest: Callable[[DataFrame], DataFrame], store: str, batch_id: int) -> None:
    """Bring the current rows of a store up to date with a micro-batch.

    ``latest`` keeps the current one of each ``key``.  A batch writes its own rows, and
    merges the changes of one bucket of keys, in turn, into a new snapshot of it.  So its
    cost follows the batch and not the number of keys, and reading meets at most
    ``BUCKETS`` batches of changes beside the snapshots.  A replayed batch replaces its own rows.
    """
    spark, bucket = rows.sparkSession, batch_id % BUCKETS
    changed = latest(rows).withColumn("bucket", F.pmod(F.xxhash64(key), F.lit(BUCKETS)))
    write_batch(changed.sortWithinPartitions("bucket"), f"{store}/changes", batch_id)
    if batch_id > 0:
        merged = latest(_current(spark, store, rows.schema, [bucket], batch_id - 1))
        merged.write.mode("overwrite").parquet(f"{store}/bucket={bucket}/upto={batch_id - 1}")


def current_rows(spark: SparkSession, store: str, schema: StructType, latest: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """The current row of each key in a store that ``upsert`` keeps."""
    return latest(_current(spark, store, schema, range(BUCKETS)))


def _current(spark: SparkSession, store: str, schema: StructType, buckets: Iterable[int], upto: int | None = None) -> DataFrame:
    """The snapshots of some buckets and the changes since, up to a batch."""
    done, snapshots = {}, []
    for bucket in buckets:
        found = {int(name.removeprefix("upto=")): path for name, path in _subfolders(spark, f"{store}/bucket={bucket}").items()
                 if _exists(spark, f"{path}/_SUCCESS")}
        done[bucket] = max((b for b in found if upto is None or b <= upto), default=-2)
        if done[bucket] >= 0:
            snapshots.append(found[done[bucket]])
    first = min(done.values())
    changes = [path for name, path in _subfolders(spark, f"{store}/changes").items()
               if first < (b := int(name.removeprefix("batch_id="))) and (upto is None or b <= upto)]
    parts = [spark.createDataFrame([], schema)]
    if snapshots:
        parts.append(spark.read.schema(schema).parquet(*snapshots))
    if changes:  # what a snapshot holds already is left out
        since = F.create_map(*[F.lit(x) for pair in done.items() for x in pair])
        held = StructType([*schema.fields, StructField("bucket", LongType()), StructField("batch_id", LongType())])
        rows = spark.read.schema(held).option("basePath", f"{store}/changes").parquet(*changes)
        parts.append(rows.where(F.col("bucket").isin(list(done)) & (F.col("batch_id") > F.try_element_at(since, F.col("bucket").cast("int"))))
                     .drop("bucket", "batch_id"))
    return reduce(DataFrame.unionByName, parts)


def note(spark: SparkSession, path: str, batch_id: int) -> Row | None:
    """What the batch before this one noted at ``path``.

    Notes are one-row tables written with ``write_batch``.  They carry small facts from one
    batch to the next, such as how far the stream has come, also over a restart.
    """
    before = f"{path}/batch_id={batch_id - 1}"
    return spark.read.parquet(before).first() if _exists(spark, before) else None


def arrivals(table: DataFrame, time: str, folder: str, slices: int = 3) -> Iterator[DataFrame]:
    """Stream a stored topic table again in the order in which its records arrived.

    The table is cut into time ranges of about equal size, which land in ``folder``
    one after the other.  Each step yields a stream over the folder; a query that resumes from
    its checkpoint takes the slice that has landed since.
    """
    spark = table.sparkSession
    at = F.unix_micros(time)
    cuts = table.agg(F.percentile_approx(at, [i / slices for i in range(1, slices)])).first()[0] or []
    cuts = sorted(set(cuts))
    for low, high in zip([None, *cuts], [*cuts, None]):
        part = table if low is None else table.where(at > low)
        (part if high is None else part.where(at <= high)).write.mode("append").parquet(folder)
        yield spark.readStream.schema(table.schema).parquet(folder)


def first_deliveries(batch: DataFrame, key: list[str], arrival: str, seen_dir: str, batch_id: int) -> DataFrame:
    """The records of a micro-batch that no earlier batch delivered, one of each key.

    ``seen_dir`` keeps the keys of every batch by arrival day.  Copies of a
    record carry the same arrival time, so only the days that the batch touches
    are read, however late it comes.  A replayed batch ignores its own keys.
    """
    fresh = batch.dropDuplicates(key)
    seen = add_by_day(fresh.select(*dict.fromkeys([*key, arrival])), arrival, seen_dir, batch_id) \
        .where(F.col("batch_id") < batch_id).select(*[F.col(k).alias(f"_seen_{k}") for k in key])
    same = F.lit(True)
    for k in key:
        same = same & F.col(k).eqNullSafe(F.col(f"_seen_{k}"))
    return fresh.join(seen, same, "left_anti")


def run(writer, checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """Start a stream writer with its checkpoint and wait until it has processed
    everything available (``availableNow``) or, with another trigger, return it running."""
    trigger = trigger or {"availableNow": True}
    query = writer.option("checkpointLocation", checkpoint).trigger(**trigger).start()
    if trigger.get("availableNow") or trigger.get("once"):
        query.awaitTermination()
        if query.exception() is not None:
            raise query.exception()
    return query


def for_each_batch(stream: DataFrame, fn: Callable[[DataFrame, int], None], checkpoint: str,
                   trigger: dict | None = None, query_name: str | None = None,
                   output_mode: str = "append") -> StreamingQuery:
    """Run ``fn(batch, batch_id)`` on every micro-batch.

    A run that ends without any batch gives ``fn`` an empty one numbered -1,
    so the outputs of an empty feed exist with all their columns.
    """
    done = []

    def counted(batch: DataFrame, batch_id: int) -> None:
        fn(batch, batch_id)
        done.append(batch_id)

    writer = stream.writeStream.outputMode(output_mode).foreachBatch(counted)
    if query_name:
        writer = writer.queryName(query_name)
    query = run(writer, checkpoint, trigger)
    if not query.isActive and not done:
        fn(stream.sparkSession.createDataFrame([], stream.schema), -1)
    return query


def keep_lookup(df: DataFrame, path: str) -> DataFrame:
    """Load a lookup once for the life of a query: written to ``path`` and read from there."""
    df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
