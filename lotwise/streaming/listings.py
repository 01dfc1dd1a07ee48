"""Structured Streaming versions of the listing reports.

Inputs are folders that receive new Parquet files over time (the raw
extract, or one file per text file of price lines). Every query keeps its
progress in a checkpoint folder, so a restart resumes where it stopped
without losing or repeating input, and writes its results through
:class:`~lotwise.streaming.versioned.VersionedOutput`, so a replayed batch
rewrites the same epoch instead of adding to it.

The running state lives in Spark's state store as ordinary streaming
aggregations; each batch only turns the aggregated state into the report.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from lotwise.functions.bands import price_band
from lotwise.functions.numbers import clean_double, parse_decimal, parse_int, price_sum, rounded_mean
from lotwise.functions.text import long_words, not_stopword, strip_ws
from lotwise.operators.cleaning import latest_snapshot
from lotwise.operators.model_stats import finish_price_stats, price_aggregates
from lotwise.operators.segments import SEGMENT_KEYS, attach, segment_top_words
from lotwise.plans import layouts
from lotwise.sources import listing_lines
from lotwise.streaming.partitioned import PartitionedTable
from lotwise.streaming.versioned import VersionedOutput

DAY_MICROS = 86_400_000_000


def read_stream(
    spark: SparkSession, path: str, schema: StructType, files_per_batch: int | None = 1000
) -> DataFrame:
    """New Parquet files under ``path`` as a stream, oldest file first."""
    reader = spark.readStream.schema(schema).option("latestFirst", "false")
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(path)


def _run(stream_writer, checkpoint: str) -> None:
    query = (
        stream_writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    )
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


# ----------------------------------------------------- model price stats


def model_stats_state(listings: DataFrame) -> DataFrame:
    """Running per-model aggregates over the raw extract stream."""
    rows = listings.select(
        strip_ws("make_name").alias("make_name"),
        strip_ws("model_name").alias("model_name"),
        clean_double(parse_decimal("price")).alias("price"),
        parse_int("year").alias("year"),
    )
    return rows.groupBy("make_name", "model_name").agg(*price_aggregates())


def stream_model_price_stats(
    spark: SparkSession, source: str, schema: StructType, output: str, checkpoint: str
) -> DataFrame:
    """Keep model price statistics current as extract files arrive."""
    out = VersionedOutput(output)
    state = model_stats_state(read_stream(spark, source, schema))

    def publish(batch: DataFrame, epoch: int) -> None:
        out.write(finish_price_stats(batch, ["make_name", "model_name"]), epoch)

    _run(state.writeStream.outputMode("complete").foreachBatch(publish), checkpoint)
    return _read_latest(spark, out)


def _read_latest(spark: SparkSession, out: VersionedOutput, fmt: str = "parquet") -> DataFrame:
    path = out.latest(spark)
    if path is None:
        raise RuntimeError(f"no complete output under {out.root}")
    if fmt == "text":
        return spark.read.option("lineSep", "\n").text(path).select(F.col("value").alias("line"))
    return spark.read.parquet(path)


# ------------------------------------------------------- market report


def market_report_state(listings: DataFrame, stopwords: Iterable[str]) -> DataFrame:
    """Running counts behind the market report, in one streaming aggregate.

    Each advert contributes one ``row`` item (listings and days), one
    ``model`` item (for distinct models) and one ``term`` item per keyword;
    all are counted per segment in a single state store.
    """
    price = clean_double(parse_decimal("price"))
    rows = listings.where(price.isNotNull()).select(
        strip_ws("city").alias("city"),
        parse_int("year").alias("year"),
        price_band(price).alias("fascia"),
        strip_ws("model_name").alias("model_name"),
        parse_int("daysonmarket").alias("days"),
        "description",
    )
    items_type = "array<struct<kind:string,item:string,days:int>>"
    no_days = F.lit(None).cast("int").alias("days")

    def entry(kind: str, item, days=no_days):
        return F.struct(F.lit(kind).alias("kind"), item.alias("item"), days)

    own = F.array(
        entry("row", F.lit(None).cast("string"), F.col("days")),
        entry("model", F.col("model_name")),
    ).cast(items_type)
    words = F.transform(long_words("description"), lambda t: entry("term", t))
    words = F.coalesce(words.cast(items_type), F.array().cast(items_type))
    items = rows.select(*SEGMENT_KEYS, F.explode(F.concat(own, words)).alias("x"))
    flat = items.select(*SEGMENT_KEYS, "x.kind", "x.item", "x.days").where(
        ((F.col("kind") == "row"))
        | ((F.col("kind") == "model") & F.col("item").isNotNull())
        | ((F.col("kind") == "term") & not_stopword("item", stopwords))
    )
    return flat.groupBy(*SEGMENT_KEYS, "kind", "item").agg(
        F.count(F.lit(1)).alias("n"),
        F.sum(F.col("days").cast("long")).alias("days_total"),
        F.count("days").alias("days_count"),
    )


def report_from_state(state: DataFrame) -> DataFrame:
    """The market segment report from the aggregated stream state."""
    stats = state.where(F.col("kind") == "row").select(
        *SEGMENT_KEYS, F.col("n").alias("num_auto"), "days_total", "days_count"
    )
    models = (
        state.where(F.col("kind") == "model")
        .groupBy(*SEGMENT_KEYS)
        .agg(F.count(F.lit(1)).alias("num_modelli"))
    )
    terms = state.where(F.col("kind") == "term").select(
        *SEGMENT_KEYS, F.col("item").alias("term"), "n"
    )
    top = segment_top_words(terms).select(
        *SEGMENT_KEYS, F.transform("top_words", lambda x: x["term"]).alias("words")
    )
    joined = attach(attach(stats, models), top)
    return joined.select(
        *SEGMENT_KEYS,
        F.coalesce("num_modelli", F.lit(0)).cast("long").alias("num_modelli"),
        F.col("num_auto").cast("long").alias("num_auto"),
        rounded_mean(F.col("days_total"), F.col("days_count")).alias("avg_daysonmarket"),
        F.array_join(F.coalesce("words", F.array().cast("array<string>")), ",").alias("top3_str"),
    )


def stream_market_report(
    spark: SparkSession,
    source: str,
    schema: StructType,
    stopwords: Iterable[str],
    output: str,
    checkpoint: str,
) -> DataFrame:
    """Keep the market segment report current as extract files arrive."""
    out = VersionedOutput(output)
    state = market_report_state(read_stream(spark, source, schema), list(stopwords))

    def publish(batch: DataFrame, epoch: int) -> None:
        # the report reads the state three times; keep it instead of re-running the batch
        batch.persist(StorageLevel.MEMORY_AND_DISK)
        try:
            out.write(report_from_state(batch), epoch)
        finally:
            batch.unpersist()

    _run(state.writeStream.outputMode("complete").foreachBatch(publish), checkpoint)
    return _read_latest(spark, out)


# ------------------------------------------------------ snapshot upsert


def stream_listing_snapshot(
    spark: SparkSession, source: str, schema: StructType, output: str, checkpoint: str
) -> DataFrame:
    """Merge each arriving batch into a current-advert table keyed by id.

    A stored row is replaced only by a later scrape; a new id is inserted. A batch
    rewrites only the parts of the table that hold its adverts.
    """
    table = PartitionedTable(output, "listing_id")
    stream = read_stream(spark, source, schema).writeStream
    _run(stream.foreachBatch(lambda batch, epoch: table.merge(batch, epoch, latest_snapshot)), checkpoint)
    return table.read(spark).select(*schema.names)


# ----------------------------------------------------------- price cuts


def price_history(rows: DataFrame) -> DataFrame:
    """Every advert's prices in order of scraping, each with the one before it."""
    in_order = Window.partitionBy("listing_id").orderBy("scraped_at")
    prices = rows.groupBy("listing_id", "scraped_at").agg(F.max("price").alias("price"))
    return prices.withColumn("old_price", F.lag("price").over(in_order))


def stream_price_cuts(
    spark: SparkSession, source: str, schema: StructType, output: str, checkpoint: str
) -> DataFrame:
    """Keep the price cuts of all adverts current as extract files arrive.

    The table holds each advert's price history, so a late row takes its place in
    it, and cuts found before are corrected. Rows without a price are passed over.
    """
    table = PartitionedTable(output, "listing_id")
    prices = read_stream(spark, source, schema).select("listing_id", "scraped_at", parse_decimal("price").alias("price"))
    stream = prices.where("price is not null").writeStream
    _run(stream.foreachBatch(lambda batch, epoch: table.merge(batch, epoch, price_history)), checkpoint)
    cuts = table.read(spark).where("price < old_price")
    return cuts.select("listing_id", "scraped_at", "old_price", F.col("price").alias("new_price"))


# --------------------------------------------------- daily new listings


def stream_daily_new_listings(
    spark: SparkSession, source: str, schema: StructType, output: str, checkpoint: str
) -> DataFrame:
    """Daily scrape and distinct-listing counts by event time.

    Each batch writes its own counts per (UTC day, listing) as one epoch, and
    the result sums the epochs. Nothing waits for a watermark, so a row counts
    in its own day however late it comes, and a replayed batch replaces its
    epoch.
    """
    out = VersionedOutput(output, keep_all=True)

    def publish(batch: DataFrame, epoch: int) -> None:
        day = F.date_from_unix_date(F.floor(F.unix_micros("scraped_at") / F.lit(DAY_MICROS)).cast("int"))
        counts = batch.groupBy(day.alias("scrape_day"), "listing_id").agg(F.count(F.lit(1)).alias("n"))
        out.write(counts, epoch)

    _run(read_stream(spark, source, schema).writeStream.foreachBatch(publish), checkpoint)
    epochs = out.epochs(spark)
    if not epochs:
        raise RuntimeError(f"no complete output under {out.root}")
    counts = spark.read.parquet(*[p for _, p in epochs]).groupBy("scrape_day", "listing_id").agg(F.sum("n").alias("n"))
    return counts.groupBy("scrape_day").agg(
        F.sum("n").cast("long").alias("row_count"),
        F.count(F.lit(1)).cast("long").alias("listing_count"),
    )


# ----------------------------------------------- model stats text lines


def stream_model_stats_lines(
    spark: SparkSession, source: str, schema: StructType, output: str, checkpoint: str
) -> DataFrame:
    """Job 1 over price-line files that keep arriving; result lines rewritten."""
    lines = read_stream(spark, source, schema)
    rows = listing_lines.ingest_price_lines(lines)
    state = rows.groupBy("make_name", "model_name").agg(
        F.count(F.lit(1)).alias("n"),
        F.min("price").alias("lo"),
        F.max("price").alias("hi"),
        price_sum("price").alias("total"),
        F.array_sort(F.collect_set("year")).alias("years"),
    )
    out = VersionedOutput(output)

    def publish(batch: DataFrame, epoch: int) -> None:
        out.write(layouts.model_stats_csv_lines(batch), epoch, fmt="text")

    _run(state.writeStream.outputMode("complete").foreachBatch(publish), checkpoint)
    return _read_latest(spark, out, fmt="text")
