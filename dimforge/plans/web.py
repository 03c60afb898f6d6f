"""Click-stream models: deduplicated events, sessions and web reports.

Client retries repeat an event with a later `received_at`; every model
below except the visitor counts starts from one row per event id (the first
received copy).
"""

from __future__ import annotations


from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from dimforge.functions.columns import email_or_null, month_start, utc_date
from dimforge.operators.dedupe import first_per_key
from dimforge.operators.joins import left_join_skip_null_keys, salted_join
from dimforge.operators.sequences import previous_value
from dimforge.operators.sessions import assign_session_start, sessionize

SESSION_GAP_SECONDS = 30 * 60
EVENT_COLUMNS = ["event_id", "anonymous_id", "customer_email", "event_type",
                 "event_timestamp", "session_id", "page_url", "received_at"]
SESSION_COLUMNS = ["anonymous_id", "session_start", "session_end", "event_count",
                   "customer_email", "converted"]


def dedupe_web_events(raw_web_events: DataFrame, *columns: str) -> DataFrame:
    """One row per event id: the earliest received copy, columns as stored.

    Names of `columns` limit what is read and carried through the shuffle.
    """
    columns = columns or tuple(EVENT_COLUMNS)
    needed = raw_web_events.select(*dict.fromkeys(["event_id", "received_at", *columns]))
    return first_per_key(needed, ["event_id"], ["received_at"]).select(*columns)


#: What sessions are made of.
CLICK_COLUMNS = ["anonymous_id", "event_id", "event_timestamp", "event_type", "customer_email"]


def session_aggregates(ts: str = "event_timestamp"):
    """Per-session attributes, all algebraic so they combine map-side."""
    typ = F.col("event_type")
    email = F.col("_email")
    return [
        F.min(F.when(email.isNotNull(), F.struct(F.col(ts).alias("t"), email.alias("e"))))
        .getField("e").alias("customer_email"),
        F.max(typ == F.lit("checkout_complete")).alias("converted"),
        F.max(typ == F.lit("add_to_cart")).alias("_has_cart"),
        F.max(typ == F.lit("checkout_start")).alias("_has_checkout_start"),
    ]


def sessions_with_flags(events: DataFrame, gap_seconds: int = SESSION_GAP_SECONDS) -> DataFrame:
    """Sessions of deduplicated events, with funnel flags kept."""
    prepared = events.select("anonymous_id", "event_id", "event_timestamp", "event_type",
                             email_or_null("customer_email").alias("_email"))
    return sessionize(prepared, "anonymous_id", "event_timestamp", "event_id",
                      session_aggregates(), gap_seconds)


def web_sessions(raw_web_events: DataFrame, gap_seconds: int = SESSION_GAP_SECONDS) -> DataFrame:
    """Session fact: a visitor's clicks split at gaps of more than 30 minutes.

    The browser's own session id plays no part.
    """
    return sessions_with_flags(dedupe_web_events(raw_web_events, *CLICK_COLUMNS), gap_seconds).select(
        *SESSION_COLUMNS)


def session_funnel_daily(raw_web_events: DataFrame) -> DataFrame:
    """Per session day: sessions reaching cart, checkout start and completion."""
    s = sessions_with_flags(dedupe_web_events(raw_web_events, *CLICK_COLUMNS))
    return (s.groupBy(utc_date("session_start").alias("session_date"))
            .agg(F.count(F.lit(1)).alias("sessions"),
                 F.count(F.when(F.col("_has_cart"), 1)).alias("with_add_to_cart"),
                 F.count(F.when(F.col("_has_checkout_start"), 1)).alias("with_checkout_start"),
                 F.count(F.when(F.col("converted"), 1)).alias("with_checkout_complete")))


def stitched_web_events(raw_web_events: DataFrame) -> DataFrame:
    """Give anonymous clicks the email their visitor logged in with.

    The visitor's email is that of its earliest event carrying one (by
    event time, then event id); it applies to events before and after the
    login alike. Cookies with a large share of the clicks (a monitoring
    probe) are salted in the join back to the events.
    """
    events = dedupe_web_events(raw_web_events, "event_id", "anonymous_id", "event_timestamp",
                               "customer_email").select(
        "event_id", "anonymous_id", "event_timestamp",
        email_or_null("customer_email").alias("known_email"))
    visitor = (events.where(F.col("known_email").isNotNull()).groupBy("anonymous_id")
               .agg(F.min(F.struct("event_timestamp", "event_id", "known_email"))
                    .getField("known_email").alias("_visitor_email")))
    j = salted_join(events, visitor, "anonymous_id", "left", spread_by="event_id",
                    detect_on=raw_web_events)
    resolved = F.coalesce(F.col("known_email"), F.col("_visitor_email"))
    return j.select("event_id", "anonymous_id", "event_timestamp", "known_email",
                    resolved.alias("resolved_email"),
                    (F.col("known_email").isNull() & resolved.isNotNull()).alias("is_stitched"))


def late_arrival_report(raw_web_events: DataFrame, late_seconds: int = 3600) -> DataFrame:
    """Per event day: events, events more than an hour late, worst delay."""
    e = dedupe_web_events(raw_web_events, "event_timestamp", "received_at")
    delay_us = F.unix_micros("received_at") - F.unix_micros("event_timestamp")
    return (e.groupBy(utc_date("event_timestamp").alias("event_date"))
            .agg(F.count(F.lit(1)).alias("events"),
                 F.count(F.when(delay_us > F.lit(late_seconds * 1_000_000), 1)).alias("late_events"),
                 F.floor(F.max(delay_us) / F.lit(1_000_000)).cast("long").alias("max_delay_seconds")))


def web_event_counts_hourly(raw_web_events: DataFrame) -> DataFrame:
    """Per UTC hour and event type: events and distinct visitors."""
    e = dedupe_web_events(raw_web_events, "event_timestamp", "event_type", "anonymous_id")
    return (e.groupBy(F.date_trunc("hour", "event_timestamp").alias("window_start"), "event_type")
            .agg(F.count(F.lit(1)).alias("event_count"),
                 F.count_distinct("anonymous_id").alias("visitors")))


def approx_distinct_visitors_daily(raw_web_events: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Per event day: HyperLogLog++ estimate of distinct visitors."""
    return (raw_web_events.groupBy(utc_date("event_timestamp").alias("event_date"))
            .agg(F.approx_count_distinct("anonymous_id", rsd).cast("long").alias("approx_visitors")))


def top_pages_monthly(raw_web_events: DataFrame, k: int = 10, spread: int = 64) -> DataFrame:
    """The k most viewed paths (URL without query string) of each month.

    Top-k in two steps: first within (month, hash(path) mod `spread`), then
    over the at most k x `spread` survivors of each month, so no task ranks
    all paths of a month.
    """
    e = dedupe_web_events(raw_web_events, "event_timestamp", "event_type", "page_url").where(
        (F.col("event_type") == F.lit("page_view")) & F.col("page_url").isNotNull())
    views = (e.groupBy(month_start(utc_date("event_timestamp")).alias("month_start"),
                       F.substring_index("page_url", "?", 1).alias("path"))
             .agg(F.count(F.lit(1)).alias("views")))
    order = [F.col("views").desc(), F.col("path").asc()]
    shard = F.pmod(F.hash("path"), F.lit(spread))
    local = (views.withColumn("_r", F.row_number().over(
        Window.partitionBy("month_start", shard).orderBy(*order))).where(F.col("_r") <= k))
    ranked = local.withColumn("rank", F.row_number().over(
        Window.partitionBy("month_start").orderBy(*order)).cast("long"))
    return ranked.where(F.col("rank") <= k).select("month_start", "rank", "path", "views")


def visitor_to_customer_match(raw_web_events: DataFrame, stg_customers: DataFrame) -> DataFrame:
    """Identified visitors with their first login email and CRM customer."""
    e = raw_web_events.select("anonymous_id", "event_id", "event_timestamp",
                              email_or_null("customer_email").alias("email")).where(
        F.col("email").isNotNull())
    per_visitor = (e.groupBy("anonymous_id")
                   .agg(F.min(F.struct("event_timestamp", "event_id", "email"))
                        .getField("email").alias("visitor_email"),
                        F.count_distinct("email").alias("emails_seen")))
    crm = (stg_customers.where(F.col("email").isNotNull()).groupBy("email")
           .agg(F.min("crm_id").alias("crm_id"))).withColumnRenamed("email", "visitor_email")
    # One mailbox may be shared by a large part of all visitors.
    return (salted_join(per_visitor, crm, "visitor_email", "left", spread_by="anonymous_id")
            .select("anonymous_id", "visitor_email", "emails_seen", "crm_id"))


def _hour_number(c: str):
    return F.floor(F.unix_micros(F.col(c)) / F.lit(3_600_000_000))


def order_attribution_last_session(stg_orders: DataFrame, sessions: DataFrame,
                                   lookback_days: int = 7) -> DataFrame:
    """Attribute each order to the buyer's latest session started within the
    `lookback_days` before it (inclusive), ties by smallest visitor id.

    An as-of join done without pairing a buyer's orders with all of their
    sessions: sessions are reduced to one per (email, start) (smallest
    visitor); candidates in the order's own hour come from a running max over
    that hour's sessions and orders of the email, and candidates from the
    previous hours from a rolling max over one summary row per (email, hour).
    Every window is bounded by one hour of one email, or by the number of
    active hours of one email, so a buyer with a huge share of the orders
    never lands in one task.
    """
    orders = (stg_orders.where((F.col("status") != F.lit("refunded"))
                               & F.col("customer_email").isNotNull()
                               & (F.col("customer_email") != F.lit("")))
              .select("order_id", F.col("customer_email").alias("email"), "order_timestamp")
              .dropDuplicates(["order_id"]))
    sess = (sessions.where(F.col("customer_email").isNotNull())
            .groupBy(F.col("customer_email").alias("email"), "session_start")
            .agg(F.min("anonymous_id").alias("anonymous_id")))
    cand = F.struct(F.col("session_start").alias("s"), F.col("anonymous_id").alias("a"))
    # Same-hour candidates: running max over the hour's sessions, sessions
    # ordered before orders at equal times (the window end is inclusive).
    stream = (sess.select("email", F.col("session_start").alias("t"), F.lit(0).alias("_kind"),
                          cand.alias("_cand"), F.lit(None).cast("string").alias("order_id"))
              .unionByName(orders.select("email", F.col("order_timestamp").alias("t"),
                                         F.lit(1).alias("_kind"),
                                         F.lit(None).cast(
                                             "struct<s:timestamp,a:string>").alias("_cand"),
                                         "order_id"))
              .withColumn("_hour", _hour_number("t")))
    w_same = (Window.partitionBy("email", "_hour").orderBy("t", "_kind")
              .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    same_hour = (stream.withColumn("_same", F.max("_cand").over(w_same))
                 .where(F.col("_kind") == 1)
                 .select("order_id", "email", F.col("t").alias("order_timestamp"), "_hour", "_same"))
    # Earlier hours: latest session per (email, hour), rolling max over the
    # previous `lookback_days` x 24 hours of that email.
    hourly = sess.groupBy("email", _hour_number("session_start").alias("_hour")).agg(
        F.max(cand).alias("_best"))
    order_hours = orders.select("email", _hour_number("order_timestamp").alias("_hour")).distinct()
    marks = (hourly.unionByName(order_hours.withColumn(
        "_best", F.lit(None).cast("struct<s:timestamp,a:string>")))
             .groupBy("email", "_hour").agg(F.max("_best").alias("_best")))
    w_prev = Window.partitionBy("email").orderBy("_hour").rangeBetween(-lookback_days * 24, -1)
    prev = marks.select("email", "_hour", F.max("_best").over(w_prev).alias("_prev"))
    j = same_hour.join(prev, ["email", "_hour"], "left")
    lo = F.col("order_timestamp") - F.expr(f"INTERVAL {lookback_days} DAYS")
    prev_ok = F.when(F.col("_prev.s") >= lo, F.col("_prev"))
    same_ok = F.when(F.col("_same.s") >= lo, F.col("_same"))
    best = F.greatest(same_ok, prev_ok)
    return j.select(
        "order_id", best.getField("a").alias("anonymous_id"),
        best.getField("s").alias("session_start"),
        F.floor((F.unix_micros("order_timestamp") - F.unix_micros(best.getField("s")))
                / F.lit(60_000_000)).cast("long").alias("minutes_before_order"))


def sessions_by_acquisition_channel(sessions: DataFrame, stg_customers: DataFrame) -> DataFrame:
    """Daily sessions and converted sessions by the acquisition channel of
    the CRM customer behind the session's email (the smallest crm_id when
    several CRM records share the email); sessions without an email or
    without a CRM match form the NULL channel.

    Sessions are counted per day and email before the join, and CRM customers
    reduced to one row per email; sessions without an email bypass it.
    """
    channel = (stg_customers.where(F.col("email").isNotNull()).groupBy("email")
               .agg(F.min(F.struct("crm_id", "acquisition_channel"))
                    .getField("acquisition_channel").alias("acquisition_channel")))
    s = (sessions.groupBy(utc_date("session_start").alias("session_date"),
                          F.col("customer_email").alias("email"))
         .agg(F.count(F.lit(1)).alias("_sessions"),
              F.count(F.when(F.col("converted"), 1)).alias("_converted")))
    joined = left_join_skip_null_keys(s, channel, "email")
    return (joined.groupBy("session_date", "acquisition_channel")
            .agg(F.sum("_sessions").alias("sessions"),
                 F.sum("_converted").alias("converted_sessions"))
            .select("session_date", "acquisition_channel", "sessions", "converted_sessions",
                    (F.col("converted_sessions") / F.col("sessions")).alias("conversion_rate")))


def page_flow(raw_web_events: DataFrame, gap_seconds: int = SESSION_GAP_SECONDS) -> DataFrame:
    """How often visitors went from one page path to the next within a session.

    The first view of a session comes from '(entry)', the last goes to '(exit)'.
    `share` is a step's part of all steps from its page. Views are ordered in
    windows of one hour, so a probe whose session never ends does not gather in one
    task.
    """
    events = dedupe_web_events(raw_web_events, "anonymous_id", "event_id", "event_timestamp", "event_type", "page_url")
    views = (assign_session_start(events, "anonymous_id", "event_timestamp", "event_id", gap_seconds)
             .where((F.col("event_type") == "page_view") & F.col("page_url").isNotNull())
             .select(F.struct("anonymous_id", "session_start").alias("session"), "event_timestamp", "event_id",
                     F.substring_index("page_url", "?", 1).alias("path")))
    moves = previous_value(views, "session", "event_timestamp", "event_id", "path", "before", bucket_seconds=3600)
    exits = views.groupBy("session").agg(
        F.max(F.struct("event_timestamp", "event_id", "path")).getField("path").alias("from_path"))
    count = F.count(F.lit(1)).alias("steps")
    steps = (moves.groupBy(F.coalesce("before", F.lit("(entry)")).alias("from_path"), F.col("path").alias("to_path"))
             .agg(count)
             .unionByName(exits.groupBy("from_path", F.lit("(exit)").alias("to_path")).agg(count)))
    return steps.withColumn("share", F.col("steps") / F.sum("steps").over(Window.partitionBy("from_path")))


def abandoned_carts(raw_web_events: DataFrame, stg_orders: DataFrame, days: int = 7) -> DataFrame:
    """Sessions of known visitors that filled a cart, did not check out and were not
    followed by an order within `days` days.

    Orders are reduced to the first and last of each email and day, and sessions
    look at the days they wait for. So a buyer with many orders and sessions never
    has all of them paired.
    """
    events = dedupe_web_events(raw_web_events, *CLICK_COLUMNS).select(
        "anonymous_id", "event_id", "event_timestamp", "event_type", email_or_null("customer_email").alias("_email"))
    carts = F.count_if(F.col("event_type") == "add_to_cart").alias("cart_additions")
    filled = (sessionize(events, "anonymous_id", "event_timestamp", "event_id", [*session_aggregates(), carts])
              .where(F.col("customer_email").isNotNull() & (F.col("cart_additions") > 0) & ~F.col("converted"))
              .select("anonymous_id", "session_start", "session_end", "customer_email", "cart_additions"))
    until = F.col("session_end") + F.expr(f"INTERVAL {days} DAYS")
    waiting = filled.withColumn("_day", F.explode(F.sequence(utc_date("session_start"), utc_date(until))))
    ordered = (stg_orders.where(F.coalesce(F.col("status") != "refunded", F.lit(True)))
               .groupBy("customer_email", utc_date("order_timestamp").alias("_day"))
               .agg(F.min("order_timestamp").alias("_first"), F.max("order_timestamp").alias("_last")))
    followed = (waiting.join(ordered, ["customer_email", "_day"])
                .where((F.col("_last") >= F.col("session_start")) & (F.col("_first") <= until))
                .select("anonymous_id", "session_start").distinct())
    return filled.join(followed, ["anonymous_id", "session_start"], "left_anti")
