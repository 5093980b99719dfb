"""Market revisions: the effective market table, arrival replay and lateness.

A property's effective market row is its newest revision: greatest ``as_of``,
then ``received_at``, then ``update_id``. Choosing it is a ``max`` over an
ordering struct, so it aggregates partially in every task (one property may get
very many revisions) and gives the same answer for any order or batching of the
revisions. Properties without revisions keep their ``market_equity`` rows.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from refilens.functions import columns as C
from refilens.functions.rules import DEFAULT_RULES, Rules
from refilens.operators.joins import skew_join
from refilens.sources.schemas import MARKET_MEASURES
from refilens.sources.tables import Sources

REVISION_ORDER = ("as_of", "received_at", "update_id")


def revision_key() -> Column:
    """Ordering struct followed by the payload; ``max`` of it is the newest revision."""
    return F.struct(
        *[F.col(c) for c in REVISION_ORDER],
        *[C.nan_to_null(F.col(m)).alias(m) for m in MARKET_MEASURES],
    )


def newest_revisions(updates: DataFrame) -> DataFrame:
    """One row per property: its newest revision's measures, ``as_of``, ``received_at`` and ``update_id``."""
    best = updates.groupBy("property_id").agg(F.max(revision_key()).alias("r"))
    return best.select("property_id", *[F.col(f"r.{c}").alias(c) for c in (*MARKET_MEASURES, *REVISION_ORDER)])


def apply_revisions(market: DataFrame, newest: DataFrame, *, keep_received: bool = False) -> DataFrame:
    """The effective market table: revised properties take their newest revision, others keep their rows.

    ``keep_received`` also keeps the revision's ``received_at`` (needed to merge
    later revisions into a stored table).
    """
    extra = ["received_at"] if keep_received else []
    revised = newest.select("property_id", *MARKET_MEASURES, "as_of", "update_id", *extra)
    untouched = (skew_join(market, newest.select("property_id"), ["property_id"], "left_anti")
                 .select("property_id", *[C.nan_to_null(F.col(m)).alias(m) for m in MARKET_MEASURES])
                 .withColumns({"as_of": F.lit(None).cast("timestamp"), "update_id": F.lit(None).cast("bigint"),
                               **{c: F.lit(None).cast("timestamp") for c in extra}}))
    return revised.unionByName(untouched)


def effective_market(market: DataFrame, updates: DataFrame) -> DataFrame:
    """The market table with every revised property replaced by its newest revision."""
    return apply_revisions(market, newest_revisions(updates))


def visible_day(received: str = "received_at", as_of: str = "as_of") -> Column:
    """First UTC day at whose end a revision is both received and in effect."""
    return F.greatest(C.utc_date(received), C.utc_date(as_of))


def update_lateness(updates: DataFrame, late_after: dt.timedelta = dt.timedelta(hours=24)) -> DataFrame:
    """Per source file: rows, distinct revisions, late revisions and revisions stale on arrival.

    Stale: another revision of the same property has a greater ``as_of`` and an
    earlier ``received_at``. Revisions are first reduced to one row per
    ``(property, as_of)`` with the earliest arrival, so the suffix minimum runs
    over a handful of rows per property, never over all of a hot property's rows.
    """
    per_id = updates.groupBy("update_id").agg(
        F.min("received_at").alias("received_at"),
        F.first("as_of").alias("as_of"), F.first("property_id").alias("property_id"))
    by_as_of = per_id.groupBy("property_id", "as_of").agg(F.min("received_at").alias("first_received"))
    later = Window.partitionBy("property_id").orderBy(F.col("as_of").desc()).rowsBetween(
        Window.unboundedPreceding, -1)
    newer_first = by_as_of.select("property_id", "as_of",
                                  F.min("first_received").over(later).alias("newer_first_received"))
    flagged = skew_join(per_id, newer_first, ["property_id", "as_of"], "inner", detect_on=updates).select(
        "update_id",
        (F.col("received_at") > F.col("as_of") + F.expr(f"INTERVAL {int(late_after.total_seconds())} SECONDS"))
        .alias("late"),
        F.coalesce(F.col("newer_first_received") < F.col("received_at"), F.lit(False)).alias("stale"),
    )
    files = updates.groupBy("source_file").agg(
        F.count(F.lit(1)).alias("row_count"), F.count_distinct("update_id").alias("distinct_updates"))
    per_file_ids = updates.select("source_file", "update_id").distinct()
    flags = (skew_join(per_file_ids, flagged, ["update_id"], "inner", detect_on=updates)
             .groupBy("source_file").agg(F.count_if("late").alias("late_updates"),
                                         F.count_if("stale").alias("stale_updates")))
    return (files.join(flags, "source_file", "left")
            .select("source_file", "row_count", "distinct_updates",
                    F.coalesce("late_updates", F.lit(0)).cast("long").alias("late_updates"),
                    F.coalesce("stale_updates", F.lit(0)).cast("long").alias("stale_updates")))


def daily_versions(updates: DataFrame, start: dt.date, end: dt.date) -> DataFrame:
    """``property_id, from_day, to_day, ltv_ratio, market_rate_offer``: the newest revision visible at each day's end.

    Revisions visible before ``start`` count from it. At most one row per property and
    day, so the running maximum over a property's days is bounded by the calendar.
    """
    first_day, last_day = F.lit(start), F.lit(end)
    staged = updates.withColumn("day", F.greatest(visible_day(), first_day)).where(F.col("day") <= last_day)
    per_day = staged.groupBy("property_id", "day").agg(F.max(revision_key()).alias("r"))
    by_day = Window.partitionBy("property_id").orderBy("day")
    return per_day.select(
        "property_id", "day",
        F.max("r").over(by_day.rowsBetween(Window.unboundedPreceding, 0)).alias("w"),
        F.lead("day").over(by_day).alias("next_day"),
    ).select(
        "property_id", F.col("day").alias("from_day"),
        F.coalesce(F.date_sub("next_day", 1), last_day).alias("to_day"),
        F.col("w.ltv_ratio").alias("ltv_ratio"), F.col("w.market_rate_offer").alias("market_rate_offer"),
    )


def audience_size_by_day(rate_rows: DataFrame, market: DataFrame, updates: DataFrame,
                         start: dt.date, end: dt.date, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Audience size at the end of each day, replaying revisions by arrival.

    ``rate_rows`` has one row per linked loan row without market figures:
    ``(property_id, current_interest_rate)`` where ``property_id`` is the
    borrower's property. The plan never materialises an audience per day:

    1. loan rates are counted per ``(property, rate)``;
    2. each property's market versions (its base rows, then the newest revision
       visible at the end of each day that brings a change) are scored against
       those counts, giving per-version tier counts;
    3. each version contributes its difference to the base from its first day
       to its last, as a +delta/-delta pair; a running sum over the calendar
       (one row per day) adds them up.
    """
    spark = market.sparkSession
    rates = (rate_rows.where(F.col("current_interest_rate").isNotNull() & F.col("property_id").isNotNull())
             .groupBy("property_id", "current_interest_rate").agg(F.count(F.lit(1)).alias("n")))

    def score(versions: DataFrame, keys: list[str], hot: list[tuple] | None = None) -> DataFrame:
        spread = F.col("current_interest_rate") - F.col("market_rate_offer")
        ok = C.is_eligible("ltv_ratio", spread, rules)
        tier = C.marketing_category(spread, rules)
        top, second = rules.tiers[0][1], rules.tiers[1][1]
        joined = skew_join(versions, rates, ["property_id"], "inner", hot=hot)
        return joined.groupBy(*keys).agg(
            F.sum(F.when(ok, F.col("n")).otherwise(0)).alias("audience"),
            F.sum(F.when(ok & (tier == top), F.col("n")).otherwise(0)).alias("immediate"),
            F.sum(F.when(ok & (tier == second), F.col("n")).otherwise(0)).alias("hot"),
        )

    base_rows = market.select("property_id", C.nan_to_null(F.col("ltv_ratio")).alias("ltv_ratio"),
                              C.nan_to_null(F.col("market_rate_offer")).alias("market_rate_offer"))
    base = score(base_rows, ["property_id"])

    first_day, last_day = F.lit(start), F.lit(end)
    versions = daily_versions(updates, start, end)
    # A property has at most one version per calendar day, so no property can be crowded here.
    scored = score(versions, ["property_id", "from_day", "to_day"], hot=[])
    # Every version replaces the whole base of its property while it is in effect.
    versions_all = versions.select("property_id", "from_day", "to_day").distinct()
    deltas = (
        versions_all.join(scored, ["property_id", "from_day", "to_day"], "left")
        .join(base.withColumnsRenamed({"audience": "b_a", "immediate": "b_i", "hot": "b_h"}), "property_id", "left")
        .select(
            "from_day", "to_day",
            (F.coalesce("audience", F.lit(0)) - F.coalesce("b_a", F.lit(0))).alias("d_a"),
            (F.coalesce("immediate", F.lit(0)) - F.coalesce("b_i", F.lit(0))).alias("d_i"),
            (F.coalesce("hot", F.lit(0)) - F.coalesce("b_h", F.lit(0))).alias("d_h"),
        )
    )
    steps = deltas.select(F.col("from_day").alias("day"), "d_a", "d_i", "d_h").unionByName(
        deltas.select(F.date_add("to_day", 1).alias("day"), (-F.col("d_a")).alias("d_a"),
                      (-F.col("d_i")).alias("d_i"), (-F.col("d_h")).alias("d_h")))
    changes = steps.groupBy("day").agg(F.sum("d_a").alias("d_a"), F.sum("d_i").alias("d_i"),
                                       F.sum("d_h").alias("d_h"))
    totals = base.agg(F.sum("audience").alias("t_a"), F.sum("immediate").alias("t_i"), F.sum("hot").alias("t_h"))
    n_days = (end - start).days + 1
    calendar = spark.range(n_days).select(F.date_add(first_day, F.col("id").cast("int")).alias("day"))
    # The calendar has one row per day: the running sum is over a small, fixed table.
    running = Window.orderBy("day").rowsBetween(Window.unboundedPreceding, 0)
    t_a, t_i, t_h = (totals.select(c).scalar() for c in ("t_a", "t_i", "t_h"))
    return (
        calendar.join(changes, "day", "left")
        .select(
            "day",
            (F.coalesce(t_a, F.lit(0)) + F.sum(F.coalesce("d_a", F.lit(0))).over(running)).cast("long").alias(
                "audience_rows"),
            (F.coalesce(t_i, F.lit(0)) + F.sum(F.coalesce("d_i", F.lit(0))).over(running)).cast("long").alias(
                "immediate_action_rows"),
            (F.coalesce(t_h, F.lit(0)) + F.sum(F.coalesce("d_h", F.lit(0))).over(running)).cast("long").alias(
                "hot_lead_rows"),
        )
        .orderBy("day")
    )


def _best_rates(src: Sources) -> DataFrame:
    """``borrower_id, property_id, best_rate``: what decides whether a market row makes an offer.

    Of a borrower's loans the one with the highest rate has the widest spread, so it
    alone settles eligibility and tier. Borrowers without an engagement row are left
    out, as they are in the linked rows. Loans and engagement are reduced to one row
    for each borrower before they are joined.
    """
    rates = src.loans.groupBy("borrower_id").agg(F.max("current_interest_rate").alias("best_rate")).dropna()
    engaged = src.engagement.select("borrower_id").distinct()
    held = src.borrowers.select("borrower_id", "property_id").dropna().distinct()
    return skew_join(held, rates.join(engaged, "borrower_id"), ["borrower_id"], detect_on=src.borrowers)


def terms_at(questions: DataFrame, updates: DataFrame, slot: dt.timedelta = dt.timedelta(hours=1)) -> DataFrame:
    """``questions`` (``property_id, at, ...``) with ``r``: the newest revision in effect and received by ``at``, or null.

    A revision is visible from the later of its two times, so the newest visible one
    is a running maximum in that order. A property's events are cut into time slots:
    each slot starts from the maximum of all earlier ones and runs on alone, so
    a property with very many revisions or questions is spread over tasks.
    """
    number = F.floor(F.unix_micros("at") / F.lit(slot // dt.timedelta(microseconds=1)))
    asked = questions.select("property_id", "at", F.struct(*questions.columns).alias("question"))
    news = updates.select("property_id", F.greatest("as_of", "received_at").alias("at"), revision_key().alias("r"))
    events = asked.unionByName(news, allowMissingColumns=True).withColumn("slot", number)
    by_slot = Window.partitionBy("property_id").orderBy("slot").rowsBetween(Window.unboundedPreceding, -1)
    earlier = (events.groupBy("property_id", "slot").agg(F.max("r").alias("r"))
               .select("property_id", "slot", F.max("r").over(by_slot).alias("earlier")))
    # Events of one moment are peers in this frame, so a revision counts from its very moment on.
    so_far = Window.partitionBy("property_id", "slot").orderBy("at")
    seen = events.withColumn("r", F.max("r").over(so_far)).where(F.col("question").isNotNull())
    return (seen.join(earlier, ["property_id", "slot"])
            .select("question.*", F.greatest("r", "earlier").alias("r")))


def contact_terms(contacts: DataFrame, src: Sources, updates: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Each contact with the refinance terms known when it was made.

    ``eligible``, the greatest ``rate_spread`` and ``monthly_savings_est`` among the
    borrower's offers at that time, and the tier of that spread. A revision that took
    effect or arrived later changes nothing, however late it is applied.
    """
    once = contacts.groupBy("response_id").agg(
        F.min(F.struct("borrower_id", "contacted_at")).alias("c")).select("response_id", "c.*")
    asked = skew_join(once, _best_rates(src), ["borrower_id"], detect_on=contacts).select(
        "response_id", "property_id", "best_rate", F.col("contacted_at").alias("at"))
    known = terms_at(asked, updates)
    measures = ("ltv_ratio", "market_rate_offer", "monthly_savings_est")
    revised = known.where(F.col("r").isNotNull()).select("response_id", "best_rate", *[f"r.{m}" for m in measures])
    market = src.market.select("property_id", *[C.nan_to_null(F.col(m)).alias(m) for m in measures]).distinct()
    unrevised = skew_join(known.where(F.col("r").isNull()), market, ["property_id"], detect_on=src.borrowers).select(
        "response_id", "best_rate", *measures)
    spread = F.col("best_rate") - F.col("market_rate_offer")
    offers = (revised.unionByName(unrevised).withColumn("rate_spread", spread)
              .where(C.is_eligible("ltv_ratio", "rate_spread", rules))
              .groupBy("response_id").agg(F.max("rate_spread").alias("rate_spread"),
                                          F.max("monthly_savings_est").alias("monthly_savings_est")))
    eligible = F.col("rate_spread").isNotNull()
    return once.join(offers, "response_id", "left").select(
        "response_id", "borrower_id", "contacted_at", eligible.alias("eligible"), "rate_spread", "monthly_savings_est",
        F.when(eligible, C.marketing_category("rate_spread", rules)).otherwise(rules.fallback_tier)
        .alias("marketing_category"))


def audience_changes(src: Sources, updates: DataFrame, start: dt.date, end: dt.date,
                     rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Who enters the audience, leaves it or changes tier on each day after ``start``.

    Every market version of a property adds its tier to its borrowers on the day it
    takes effect and removes it on the day it is replaced. A running sum over a
    borrower's few days of change then tells the highest tier that is left. No day's
    audience is ever built.
    """
    versions = daily_versions(updates, start, end)
    first_change = versions.groupBy("property_id").agg(F.min("from_day").alias("first"))
    market = src.market.select("property_id", *[C.nan_to_null(F.col(m)).alias(m) for m in ("ltv_ratio", "market_rate_offer")])
    base = (market.distinct().join(first_change, "property_id", "left")
            .select("property_id", F.lit(start).alias("from_day"),
                    F.coalesce(F.date_sub("first", 1), F.lit(end)).alias("to_day"), "ltv_ratio", "market_rate_offer")
            .where(F.col("to_day") >= F.col("from_day")))
    spread = F.col("best_rate") - F.col("market_rate_offer")
    offers = (skew_join(_best_rates(src), versions.unionByName(base), ["property_id"], detect_on=src.borrowers)
              .where(C.is_eligible("ltv_ratio", spread, rules))
              .withColumn("tier", C.marketing_category(spread, rules)))
    steps = offers.select("borrower_id", "tier", F.explode(F.array(
        F.struct(F.col("from_day").alias("day"), F.lit(1).alias("by")),
        F.struct(F.date_add("to_day", 1).alias("day"), F.lit(-1).alias("by")))).alias("step"))
    labels = rules.tier_labels
    by_day = steps.groupBy("borrower_id", "step.day").agg(
        *[F.sum(F.when(F.col("tier") == label, F.col("step.by")).otherwise(0)).alias(f"t{i}") for i, label in enumerate(labels)])
    days = Window.partitionBy("borrower_id").orderBy("day")  # a borrower has at most one row for each day
    category = F.coalesce(*[F.when(F.sum(f"t{i}").over(days) > 0, F.lit(label)) for i, label in enumerate(labels)])
    previous = F.lag("new_category").over(days)
    change = (F.when(F.col("previous_category").isNull(), "entered").when(F.col("new_category").isNull(), "left")
              .otherwise("moved"))
    return (by_day.select("borrower_id", "day", category.alias("new_category"))
            .withColumn("previous_category", previous)
            .where((F.col("day") > F.lit(start)) & (F.col("day") <= F.lit(end))
                   & ~F.col("previous_category").eqNullSafe(F.col("new_category")))
            .select("day", "borrower_id", change.alias("change"), "previous_category", "new_category"))
