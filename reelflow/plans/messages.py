"""Queries over the record topic, read as a batch.

The streaming job's per-message logic (parse, fill, decade, stream rules) is
``validated_messages``; every query here reuses it, so a batch answer and the
stream's answer agree by construction.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession, Window, functions as F

from reelflow.functions.messages import malformed_reason, parse_messages, parse_payload, payload_fields, payload_text
from reelflow.functions.records import fill_defaults, film_key, with_decade
from reelflow.operators import rules as R
from reelflow.operators.sequences import BUCKET_ROWS, fitted_time_bucket, offset_bucket, with_previous, with_running_max_before, with_running_sums
from reelflow.operators.related import most_similar
from reelflow.operators.shifts import share_shifts
from reelflow.operators.typos import close_pairs
from reelflow.schema import DOCUMENT_FIELDS, RECORD_FIELDS, STREAM_INDEX
from reelflow.sources import tables

COORDS = ["topic", "msg_partition", "msg_offset"]
HOUR_MICROS = 3600 * 1_000_000
DAY_MICROS = 24 * HOUR_MICROS


def hour_start(ts: str = "msg_time") -> Column:
    """Start of the UTC hour holding ``ts`` (independent of the session zone)."""
    return F.timestamp_micros(F.floor(F.unix_micros(F.col(ts)) / HOUR_MICROS) * HOUR_MICROS)


def minute_start(ts: str = "msg_time") -> Column:
    return F.timestamp_micros(F.floor(F.unix_micros(F.col(ts)) / 60_000_000) * 60_000_000)


def utc_day(ts: str = "msg_time") -> Column:
    return F.date_from_unix_date(F.floor(F.unix_micros(F.col(ts)) / DAY_MICROS).cast("int"))


def validated_messages(messages: DataFrame, last_year: int = R.LAST_YEAR) -> DataFrame:
    """Messages as the streaming job judges them.

    Columns: coordinates, ``msg_time``, the six fields filled with the
    stream defaults, ``decade``, ``corrupt``, ``title_was_null``, ``valid``
    and ``failed_rules``.  Malformed messages have null fields and so fail
    the rules; nothing is dropped.
    """
    parsed = parse_messages(messages).withColumn("title_was_null", F.col("title").isNull())
    prepared = with_decade(fill_defaults(parsed))
    rules = R.stream_rules(last_year)
    return prepared.withColumn("failed_rules", R.failed_rules(rules)).withColumn(
        "valid", F.size("failed_rules") == 0
    )


def _messages(spark: SparkSession, folder: str) -> DataFrame:
    return tables.topic_messages(spark, folder)


def _valid(spark: SparkSession, folder: str) -> DataFrame:
    return validated_messages(_messages(spark, folder)).filter("valid")


def _keyed_valid(spark: SparkSession, folder: str) -> DataFrame:
    """Valid rows that had a title before filling, with their film key."""
    return _titled_valid(spark, folder).withColumn("title_key", film_key("title"))


def _titled_valid(spark: SparkSession, folder: str) -> DataFrame:
    """Valid rows that had a title before filling (film key not yet added).

    Film-level queries aggregate these by raw (title, year) first and key
    the much smaller result, so the key's Python UDF runs once per distinct
    title per task instead of once per message, and the hot film is
    collapsed before any shuffle.
    """
    return _valid(spark, folder).filter(~F.col("title_was_null"))


# Parsing -------------------------------------------------------------------------


def parse_record_messages(spark: SparkSession, folder: str) -> DataFrame:
    """Every message parsed against the record schema, with a corrupt flag."""
    return parse_messages(_messages(spark, folder))


def malformed_messages(spark: SparkSession, folder: str) -> DataFrame:
    """Messages whose payload is not a well-formed record, with the reason."""
    parsed = parse_messages(_messages(spark, folder), keep=(*COORDS, "msg_time", "value")).filter("corrupt")
    reason = malformed_reason("value", corrupt=F.col("corrupt"))
    return parsed.select(*COORDS, "msg_time", payload_text("value").alias("payload"), reason.alias("reason"))


def fill_record_defaults(spark: SparkSession, folder: str) -> DataFrame:
    """Parsed messages with the stream defaults applied."""
    return fill_defaults(parse_messages(_messages(spark, folder))).select(*COORDS, *RECORD_FIELDS)


def unknown_message_fields(spark: SparkSession, folder: str) -> DataFrame:
    """Top-level payload keys the record schema does not know, with the
    number of messages holding each."""
    keys = F.map_keys(payload_fields(payload_text("value")))
    unknown = F.array_except(F.array_distinct(keys), F.array(*[F.lit(f) for f in RECORD_FIELDS]))
    return (
        _messages(spark, folder)
        .select(F.explode(unknown).alias("field"))
        .groupBy("field")
        .agg(F.count("*").alias("messages"))
    )


def message_field_type_errors(spark: SparkSession, folder: str) -> DataFrame:
    """Per field, messages where a value is present but cannot be converted.

    Only object payloads count.  String fields never have type errors, since
    any JSON value has a text form.
    """
    text = payload_text("value")
    msgs = _messages(spark, folder).select(payload_fields(text).alias("raw"), parse_payload(text).alias("p"))
    typed_fields = ("year", "rating", "vote_count")
    counts = msgs.filter(F.col("raw").isNotNull()).agg(
        *[F.count_if(F.col("raw")[f].isNotNull() & F.col(f"p.{f}").isNull()).alias(f) for f in typed_fields]
    )
    pairs = F.array(
        *[F.struct(F.lit(f).alias("field"), F.col(f).cast("bigint").alias("messages")) for f in typed_fields]
    )
    return counts.select(F.inline(pairs)).filter(F.col("messages") > 0)


# Topic hygiene ---------------------------------------------------------------------


def dedupe_redelivered_messages(spark: SparkSession, folder: str, bucket_width: int = 1 << 20) -> DataFrame:
    """Drop producer re-sends: a message equal in payload bytes and producer
    time to the message just before it in its partition."""
    msgs = _messages(spark, folder)
    with_prev = with_previous(
        msgs,
        group=["topic", "msg_partition"],
        order=["msg_offset"],
        carry=["value", "msg_time"],
        bucket=offset_bucket("msg_offset", bucket_width),
    )
    resend = (
        F.col("prev_exists")
        & F.col("prev_value").eqNullSafe(F.col("value"))
        & (F.col("prev_msg_time") == F.col("msg_time"))
    )
    return with_prev.filter(~resend).select(*COORDS, "msg_time", "msg_key", "value")


def late_messages(
    spark: SparkSession,
    folder: str,
    lateness: dt.timedelta = dt.timedelta(minutes=5),
    bucket_width: int = 1 << 20,
) -> DataFrame:
    """Messages whose producer time lags the partition's high-water mark of
    earlier offsets by more than ``lateness``."""
    msgs = _messages(spark, folder).select(*COORDS, "msg_time")
    hw = with_running_max_before(
        msgs, ["topic", "msg_partition"], ["msg_offset"], "msg_time", offset_bucket("msg_offset", bucket_width), "high_water"
    )
    lag_us = F.unix_micros("high_water") - F.unix_micros("msg_time")
    return hw.filter(lag_us > F.lit(int(lateness.total_seconds() * 1_000_000))).select(
        *COORDS, "msg_time", "high_water", (lag_us / F.lit(1_000_000.0)).alias("delay_seconds")
    )


def stream_throughput_per_minute(spark: SparkSession, folder: str) -> DataFrame:
    """Messages and payload bytes per UTC minute of producer time."""
    return (
        _messages(spark, folder)
        .groupBy(minute_start("msg_time").alias("minute"))
        .agg(F.count("*").alias("messages"), F.coalesce(F.sum(F.octet_length("value")), F.lit(0)).cast("bigint").alias("payload_bytes"))
    )


STREAM_THROUGHPUT_PER_MINUTE_SQL = """
SELECT time_bucket(INTERVAL 1 minute, msg_time) AS minute, count(*) AS messages,
       CAST(coalesce(sum(octet_length(value)), 0) AS BIGINT) AS payload_bytes
FROM topic_messages GROUP BY 1
"""


def most_published_films(spark: SparkSession, folder: str, top: int = 20) -> DataFrame:
    """The ``top`` film keys by number of messages, hottest first.

    Counting is a hash aggregate with map-side combining, so the hot film
    costs one partial row per task; the top-k is taken per task before the
    final merge (no global sort of all keys).
    """
    parsed = parse_messages(_messages(spark, folder), keep=()).filter(F.col("year").isNotNull())
    per_title = parsed.groupBy("title", "year").agg(F.count("*").alias("n"))
    counts = (
        per_title.withColumn("title_key", film_key("title"))
        .filter(F.col("title_key").isNotNull() & (F.col("title_key") != ""))
        .groupBy("title_key", "year")
        .agg(F.sum("n").alias("messages"))
    )
    order = [F.col("messages").desc(), F.col("title_key").asc(), F.col("year").asc()]
    best = counts.orderBy(*order).limit(top)
    return best.select(
        F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"), "title_key", "year", "messages"
    )


# Validation views ------------------------------------------------------------------


def valid_films_by_rating(spark: SparkSession, folder: str) -> DataFrame:
    """Which incoming films are fit to index, with decade, best rated first.

    Ratings take few distinct values, so a sort on rating alone would send
    each rating to one range partition; the unique message coordinates break
    ties (equal ratings may come in any order) and let the range partitioner
    split a popular rating across tasks.
    """
    ordered = _valid(spark, folder).orderBy(F.col("rating").desc(), *COORDS)
    return ordered.select(*DOCUMENT_FIELDS)


def stream_valid_rows(spark: SparkSession, folder: str) -> DataFrame:
    """The rows the streaming job delivers to the stream index."""
    return _valid(spark, folder).select(*DOCUMENT_FIELDS)


def revalidated_range(messages: DataFrame, start: dt.datetime | None, end: dt.datetime | None) -> DataFrame:
    """Valid messages with start <= msg_time < end; no bound where None.

    The time predicate is applied to the scan, so Parquet row groups outside
    the interval are skipped.
    """
    if start is not None:
        messages = messages.filter(F.col("msg_time") >= F.lit(start))
    if end is not None:
        messages = messages.filter(F.col("msg_time") < F.lit(end))
    return validated_messages(messages).filter("valid")


def rejection_reasons(spark: SparkSession, folder: str) -> DataFrame:
    """Rejected messages broken down by the stream rule they fail."""
    rules = R.stream_rules()
    prepared = validated_messages(_messages(spark, folder))
    counts = prepared.agg(*[F.count_if(r.violation()).alias(r.name) for r in rules])
    rows = F.array(
        *[
            F.struct(F.lit(r.name).alias("rule"), F.lit(i + 1).alias("position"), F.col(r.name).cast("bigint").alias("rejected"))
            for i, r in enumerate(rules)
        ]
    )
    return counts.select(F.inline(rows))


def rule_failure_shifts(spark: SparkSession, folder: str, penalty: float | None = None) -> DataFrame:
    """When the share of messages failing each stream rule changed lastingly.

    One row per rule and period between two changes, by UTC hours of producer time.
    """
    rules = R.stream_rules()
    counts = validated_messages(_messages(spark, folder)).groupBy(hour_start("msg_time").alias("hour")).agg(
        F.count("*").alias("messages"), *[F.count_if(r.violation()).alias(r.name) for r in rules]
    )
    rows = F.array(*[F.struct(F.lit(r.name).alias("rule"), F.col(r.name).alias("failed")) for r in rules])
    periods = share_shifts(counts.select("hour", "messages", F.inline(rows)), "rule", "hour", penalty)
    end = F.timestamp_micros(F.unix_micros("last") + HOUR_MICROS)
    return periods.select("rule", F.col("first").alias("period_start"), end.alias("period_end"), "messages", "failed", "failure_share")


def misspelled_titles(spark: SparkSession, folder: str, max_distance: int = 2) -> DataFrame:
    """Titles that may be typing errors of a more frequent one."""
    from reelflow.storage import ensure_checkpoint_dir

    ensure_checkpoint_dir(spark)
    titles = parse_messages(_messages(spark, folder), keep=()).groupBy("title").agg(F.count("*").alias("n"))
    keyed = titles.withColumn("title_key", film_key("title")).filter(F.col("title_key") != "")
    counts = keyed.groupBy("title_key").agg(F.sum("n").alias("messages")).checkpoint()
    pairs = close_pairs(counts, "title_key", max_distance)
    for side in ("a", "b"):
        pairs = pairs.join(counts.select(F.col("title_key").alias(side), F.col("messages").alias(f"n_{side}")), side)
    better = F.col("n_a") >= F.col("n_b")  # a is the first in code point order
    pick = lambda first, a, b: F.when(first, F.col(a)).otherwise(F.col(b))
    return pairs.select(
        pick(better, "b", "a").alias("title_key"), pick(better, "n_b", "n_a").alias("messages"),
        pick(better, "a", "b").alias("suggested_key"), pick(better, "n_a", "n_b").alias("suggested_messages"), "distance",
    )


def daily_rule_violations(spark: SparkSession, folder: str) -> DataFrame:
    """The six batch rules over the parsed (unfilled) messages, per UTC day."""
    rules = R.batch_rules()
    parsed = parse_messages(_messages(spark, folder), keep=("msg_time",))
    per_day = parsed.groupBy(utc_day("msg_time").alias("day")).agg(
        F.count("*").alias("messages"), *[F.count_if(r.violation()).alias(f"_v{i}") for i, r in enumerate(rules)]
    )
    rows = F.array(
        *[F.struct(F.lit(r.name).alias("rule"), F.col(f"_v{i}").cast("bigint").alias("violations")) for i, r in enumerate(rules)]
    )
    return per_day.select("day", F.inline(rows), "messages").select("day", "rule", "violations", "messages")


def daily_value_drift(spark: SparkSession, folder: str, values_per_bucket: int = 1000) -> DataFrame:
    """How far the values of each numeric field moved from one day with values to the next.

    The distance is the largest gap between the two days' cumulative shares
    (Kolmogorov-Smirnov).  Messages collapse to counts per day and distinct
    value first; the running counts go over ranges of values, so a field with
    many values spreads over many tasks.
    """
    from reelflow.storage import ensure_checkpoint_dir

    ensure_checkpoint_dir(spark)
    parsed = parse_messages(_messages(spark, folder), keep=("msg_time",))
    fields = [F.struct(F.lit(f).alias("field"), F.col(f).cast("double").alias("value")) for f in ("year", "rating", "vote_count")]
    values = parsed.select(utc_day("msg_time").alias("day"), F.inline(F.array(*fields)))
    usable = values.filter(F.col("value").isNotNull() & ~F.isnan("value"))
    counts = usable.groupBy("field", "day", "value").agg(F.count("*").alias("n")).checkpoint()

    by_day = Window.partitionBy("field").orderBy("day")
    days = counts.groupBy("field", "day").agg(F.sum("n").alias("value_count"))
    pairs = days.withColumns(
        {"prev_day": F.lag("day").over(by_day), "prev_value_count": F.lag("value_count").over(by_day)}
    ).filter("prev_day IS NOT NULL")
    pair = ["field", "day", "prev_day", "value_count", "prev_value_count"]
    zero = F.lit(0).cast("long")
    own = counts.join(pairs, ["field", "day"]).select(*pair, "value", F.col("n").alias("own"), zero.alias("prev"))
    before = counts.withColumnRenamed("day", "prev_day").join(pairs, ["field", "prev_day"]).select(
        *pair, "value", zero.alias("own"), F.col("n").alias("prev")
    )
    both = own.unionByName(before).groupBy(*pair, "value").agg(F.sum("own").alias("own"), F.sum("prev").alias("prev"))
    bucket = F.floor(F.col("value") / values_per_bucket)
    running = with_running_sums(both, ["field", "day"], ["value"], ["own", "prev"], bucket)
    gap = F.abs(F.col("total_own") / F.col("value_count") - F.col("total_prev") / F.col("prev_value_count"))
    return running.groupBy(*pair).agg(F.max(gap).alias("distance")).select(
        "field", "day", "prev_day", "value_count", "prev_value_count", "distance"
    )


# Film state -------------------------------------------------------------------------

_STATE_FIELDS = ["title", "image", "rating", "vote_count", "plot", "decade"]


def latest_film_state(valid_keyed: DataFrame) -> DataFrame:
    """One row per film key with the state of its latest message.

    Latest is greatest (msg_time, msg_partition, msg_offset).  ``max`` of a
    struct is an aggregate with partial, map-side results, so a hot film is
    reduced inside each task before the shuffle.
    """
    latest = F.max(F.struct("msg_time", "msg_partition", "msg_offset", *_STATE_FIELDS))
    agg = valid_keyed.groupBy("title_key", "year").agg(latest.alias("l"), F.count("*").alias("observations"))
    return agg.select(
        "title_key",
        "year",
        *[F.col(f"l.{f}").alias(f) for f in _STATE_FIELDS],
        F.col("l.msg_time").alias("updated_at"),
        "observations",
    )


def upsert_latest_film_state(spark: SparkSession, folder: str) -> DataFrame:
    """The film table keyed by (title_key, year) with each film's latest state."""
    latest = F.max(F.struct("msg_time", "msg_partition", "msg_offset", *_STATE_FIELDS))
    per_title = _titled_valid(spark, folder).groupBy("title", "year").agg(
        latest.alias("l"), F.count("*").alias("n")
    )
    keyed = per_title.withColumn("title_key", film_key("title"))
    agg = keyed.groupBy("title_key", "year").agg(F.max("l").alias("l"), F.sum("n").alias("observations"))
    return agg.select(
        "title_key",
        "year",
        *[F.col(f"l.{f}").alias(f) for f in _STATE_FIELDS],
        F.col("l.msg_time").alias("updated_at"),
        "observations",
    )


def related_films(spark: SparkSession, folder: str, top: int = 10) -> DataFrame:
    """The films whose plots are most closely related to each film's."""
    films = upsert_latest_film_state(spark, folder).select("title_key", "year", "plot")
    return most_similar(films, ["title_key", "year"], "plot", top).select(
        "title_key", "year", "related_title_key", "related_year", "similarity"
    )


def top_rated_per_decade(spark: SparkSession, folder: str, top: int = 10) -> DataFrame:
    """The ``top`` best-rated films of each decade, from the latest film states.

    ``row_number() <= k`` lets Spark insert a partial per-task group limit
    before the shuffle, so a decade holding most films still moves only k
    rows per task.
    """
    films = upsert_latest_film_state(spark, folder)
    w = Window.partitionBy("decade").orderBy(
        F.col("rating").desc(), F.col("vote_count").desc(), F.col("title_key").asc(), F.col("year").asc()
    )
    ranked = films.withColumn("rank", F.row_number().over(w)).filter(F.col("rank") <= top)
    return ranked.select("decade", F.col("rank").cast("int"), "title_key", "year", "title", "rating", "vote_count")


def film_vote_growth(spark: SparkSession, folder: str) -> DataFrame:
    """Vote growth of each film between its first and last valid message."""
    obs = F.struct("msg_time", "msg_partition", "msg_offset", "vote_count")
    per_title = _titled_valid(spark, folder).groupBy("title", "year").agg(
        F.min(obs).alias("f"), F.max(obs).alias("l"), F.count("*").alias("n")
    )
    keyed = per_title.withColumn("title_key", film_key("title"))
    agg = keyed.groupBy("title_key", "year").agg(
        F.min("f").alias("f"), F.max("l").alias("l"), F.sum("n").alias("observations")
    )
    return agg.select(
        "title_key",
        "year",
        F.col("f.msg_time").alias("first_time"),
        F.col("l.msg_time").alias("last_time"),
        F.col("f.vote_count").alias("first_votes"),
        F.col("l.vote_count").alias("last_votes"),
        (F.col("l.vote_count").cast("bigint") - F.col("f.vote_count").cast("bigint")).alias("growth"),
        "observations",
    )


def rating_change_anomalies(
    spark: SparkSession, folder: str, threshold: float = 0.5, bucket_rows: int = BUCKET_ROWS
) -> DataFrame:
    """Consecutive valid observations of a film whose ratings differ by at
    least ``threshold`` (after rounding the change to one decimal)."""
    from reelflow.storage import ensure_checkpoint_dir

    ensure_checkpoint_dir(spark)
    # The neighbour scan reads its input twice (rows and bucket summaries);
    # checkpointing these few narrow columns once keeps the parse,
    # validation and film key from running twice.
    rows = _keyed_valid(spark, folder).select(*COORDS, "msg_time", "title_key", "year", "rating").checkpoint(eager=True)
    paired = with_previous(
        rows,
        group=["title_key", "year"],
        order=["msg_time", "msg_partition", "msg_offset"],
        carry=["msg_time", "rating"],
        bucket=fitted_time_bucket(rows, ["title_key", "year"], "msg_time", bucket_rows),
    )
    change = F.round(F.col("rating") - F.col("prev_rating"), 1)
    return (
        paired.filter("prev_exists")
        .withColumn("change", change)
        .filter(F.abs("change") >= F.lit(threshold))
        .select(*COORDS, "title_key", "year", F.col("prev_msg_time").alias("prev_time"), "msg_time", F.col("prev_rating"), "rating", "change")
    )


# Event-time views ----------------------------------------------------------------------


def hourly_top_rated(spark: SparkSession, folder: str, top: int = 10) -> DataFrame:
    """Per UTC hour of producer time, the ``top`` best-rated films."""
    rows = _titled_valid(spark, folder).select(hour_start("msg_time").alias("window_start"), "title", "year", "rating", "vote_count")
    per_title = rows.groupBy("window_start", "title", "year").agg(F.max(F.struct("rating", "vote_count")).alias("b"))
    keyed = per_title.withColumn("title_key", film_key("title"))
    best = keyed.groupBy("window_start", "title_key", "year").agg(F.max("b").alias("b"))
    w = Window.partitionBy("window_start").orderBy(
        F.col("b.rating").desc(), F.col("b.vote_count").desc(), F.col("title_key").asc(), F.col("year").asc()
    )
    ranked = best.withColumn("rank", F.row_number().over(w)).filter(F.col("rank") <= top)
    return ranked.select("window_start", F.col("rank").cast("int"), "title_key", "year", F.col("b.rating").alias("rating"), F.col("b.vote_count").alias("vote_count"))


def approx_distinct_films_hourly(spark: SparkSession, folder: str, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct films per UTC hour (HyperLogLog++, ~1% error)."""
    per_title = _titled_valid(spark, folder).select(hour_start("msg_time").alias("window_start"), "title", "year").distinct()
    keyed = per_title.withColumn("title_key", film_key("title"))
    return keyed.groupBy("window_start").agg(
        F.approx_count_distinct(F.struct("title_key", "year"), rsd).cast("double").alias("films_estimate")
    )


def rating_quantiles_by_decade(spark: SparkSession, folder: str, accuracy: int = 10_000) -> DataFrame:
    """Approximate median and 90th percentile of valid ratings per decade."""
    rows = _valid(spark, folder)
    q = F.percentile_approx("rating", [0.5, 0.9], accuracy)
    return rows.groupBy("decade").agg(F.count("*").alias("rows"), q.alias("q")).select(
        "decade", "rows", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90")
    )


def hourly_validity_counts_batch(spark: SparkSession, folder: str) -> DataFrame:
    """Valid and invalid messages per UTC hour of producer time (batch form)."""
    return (
        validated_messages(_messages(spark, folder))
        .groupBy(hour_start("msg_time").alias("window_start"))
        .agg(F.count_if("valid").alias("valid"), F.count_if(~F.col("valid")).alias("invalid"))
    )


# Entity resolution and imputation ------------------------------------------------------


def film_entity_resolution(spark: SparkSession, folder: str) -> DataFrame:
    """Cluster messages describing the same film.

    Messages with a non-empty title key are nodes; they link through equal
    (title_key, year) or an equal non-empty image, transitively.  Messages
    with the same (title, year, image) always share a cluster, so the work
    runs on those combinations: each carries its smallest member, gets its
    film key once, and links its film-key value to its image value.  The
    component search runs on the graph of those attribute values, and the
    messages join back once, on their combination, to take their cluster's
    smallest member; those of a hot film do so where they are.  A node with neither a year nor an image is a cluster
    of its own.
    """
    from reelflow.operators.components import connected_components
    from reelflow.operators.joins import join_by_share
    from reelflow.storage import ensure_checkpoint_dir

    ensure_checkpoint_dir(spark)
    titled = parse_messages(_messages(spark, folder), keep=tuple(COORDS)).filter(F.col("title").isNotNull())
    # Inside a struct a null equals a null, so messages without a year or an image combine like others.
    parsed = titled.select(*COORDS, F.struct("title", "year", "image").alias("combo")).checkpoint()
    member = F.struct(*COORDS)
    combos = parsed.groupBy("combo").agg(F.min(member).alias("_min"), F.count("*").alias("_n"))
    keyed = combos.withColumn("title_key", film_key(F.col("combo.title"))).filter(F.col("title_key") != "")
    year, image = F.col("combo.year"), F.col("combo.image")
    film_attr = F.when(year.isNotNull(), F.concat(F.lit("f\u0000"), F.col("title_key"), F.lit("\u0000"), year.cast("string")))
    image_attr = F.when(image.isNotNull() & (image != ""), F.concat(F.lit("i\u0000"), image))
    attrs = keyed.select("combo", "_min", "_n", film_attr.alias("fa"), image_attr.alias("ia")).checkpoint(eager=True)

    edges = attrs.filter(F.col("fa").isNotNull() & F.col("ia").isNotNull()).select(F.col("fa").alias("u"), F.col("ia").alias("v")).distinct()
    comps = connected_components(edges)
    placed = attrs.withColumn("_attr", F.coalesce("fa", "ia")).join(comps.withColumnRenamed("node", "_attr"), "_attr", "left")
    labelled = placed.withColumn("_comp", F.coalesce(F.col("component"), F.col("_attr")))
    smallest = labelled.filter(F.col("_comp").isNotNull()).groupBy("_comp").agg(F.min("_min").alias("_cmin"))
    clusters = labelled.join(smallest, "_comp", "left").select("combo", "_n", "_cmin").checkpoint()
    joined = join_by_share(parsed, clusters, ["combo"], "_n", parsed.count())
    cluster = F.coalesce(F.col("_cmin"), member)
    return joined.select(
        *COORDS,
        cluster["topic"].alias("cluster_topic"),
        cluster["msg_partition"].alias("cluster_partition"),
        cluster["msg_offset"].alias("cluster_offset"),
    )


def impute_missing_rating(spark: SparkSession, folder: str) -> DataFrame:
    """Predict a rating for messages that arrive without one.

    Candidates are well-formed messages whose rating is missing or NaN and
    whose other fields pass the stream rules (so a rating is all they lack).
    The model learns from valid observations in the topic and the snapshot
    table (see ``operators.imputation``).  Output: coordinates, title_key,
    year, decade, predicted_rating, basis.

    Both sides need the same few columns of each message, which are
    checkpointed so that the topic is parsed once.
    """
    from reelflow.operators import imputation
    from reelflow.storage import ensure_checkpoint_dir

    ensure_checkpoint_dir(spark)
    of_rating = [r for r in R.stream_rules() if r.name == "rating"]
    others = [r for r in R.stream_rules() if r.name != "rating"]
    usable = with_decade(parse_messages(_messages(spark, folder))).filter(F.col("title").isNotNull() & R.is_valid(others))
    keyed = usable.withColumn("title_key", film_key("title")).select(*COORDS, "title_key", "year", "decade", "rating").checkpoint()
    missing = keyed.filter(F.col("rating").isNull() | F.isnan("rating"))
    train_stream = keyed.filter(R.is_valid(of_rating)).select("title_key", "year", "decade", "rating")
    records = tables.chart_records(spark, folder)
    train_snapshot = with_decade(records).withColumn("title_key", film_key("title")).filter(
        F.col("rating").between(1.0, 10.0) & F.col("title_key").isNotNull() & (F.col("title_key") != "")
        & F.col("year").between(R.FIRST_YEAR, R.LAST_YEAR)
    ).select("title_key", "year", "decade", "rating")
    model = imputation.fit(train_stream.unionByName(train_snapshot))
    return imputation.predict(missing.select(*COORDS, "title_key", "year", "decade"), model).select(
        *COORDS, "title_key", "year", "decade", "predicted_rating", "basis"
    )
