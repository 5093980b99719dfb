"""Past outreach: response and conversion rates, contact suppression, threshold sweeps and propensity.

The outreach feed carries re-sent copies (same ``response_id``), so every
measure first keeps one row per ``response_id``.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from refilens.functions import columns as C
from refilens.functions.rules import (
    DEFAULT_REVENUE_ASSUMPTIONS, DEFAULT_RULES, FLAG_COLUMNS, RevenueAssumption, Rules,
)
from refilens.operators.joins import find_hot_keys, skew_join
from refilens.sources.storage import materialize

UNKNOWN_SEGMENT = "Unknown"
CHANNELS = ("phone", "email", "sms", "mail")
PRIOR_CONTACTS = 20  # how many contacts of average outcome a rate starts from
DEFAULT_THRESHOLDS = (0.50, 0.75, 1.00, 1.25, 1.50, 1.75, 2.00)


def distinct_responses(responses: DataFrame) -> DataFrame:
    """One row per ``response_id`` (re-sent copies are identical)."""
    return responses.dropDuplicates(["response_id"])


def segment_key(c: str = "segment", rules: Rules = DEFAULT_RULES) -> Column:
    """Trimmed, case-insensitive tier label in its canonical spelling, else 'Unknown'."""
    folded = F.lower(C.strip_blank(F.col(c)))
    expr = None
    for label in rules.tier_labels[:-1]:
        cond = folded == F.lit(label.lower())
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    return expr.otherwise(F.lit(UNKNOWN_SEGMENT))


def channel_key(c: str = "channel") -> Column:
    """Channel trimmed and lower-cased ('EMAIL ' and 'email' are one channel)."""
    return F.lower(C.strip_blank(F.col(c)))


def conversion_rates(responses: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Contacts, responses, conversions and their rates per tier at contact time."""
    return (
        distinct_responses(responses)
        .groupBy(segment_key("segment", rules).alias("segment_key"))
        .agg(F.count(F.lit(1)).alias("contacts"),
             F.count_if(F.col("responded")).alias("responses"),
             F.count_if(F.col("converted")).alias("conversions"))
        .withColumns({"response_rate": F.col("responses") / F.col("contacts"),
                      "conversion_rate": F.col("conversions") / F.col("contacts")})
    )


def rates_by_segment_and_channel(responses: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Contacts, responses, conversions and their rates per tier at contact time and channel."""
    return (
        distinct_responses(responses)
        .groupBy(segment_key("segment", rules).alias("segment_key"), channel_key("channel").alias("channel_key"))
        .agg(F.count(F.lit(1)).alias("contacts"),
             F.count_if(F.col("responded")).alias("responses"),
             F.count_if(F.col("converted")).alias("conversions"))
        .withColumns({"response_rate": F.col("responses") / F.col("contacts"),
                      "conversion_rate": F.col("conversions") / F.col("contacts")})
    )


def response_rate_by_prior_contacts(responses: DataFrame) -> DataFrame:
    """Contacts, responses and response rate by how often the borrower had been contacted before.

    Contacts of one instant are not prior to each other. Earlier contacts are
    counted over a borrower's hours first and then within the hour, so that no
    task has to hold all contacts of one borrower.
    """
    instants = (distinct_responses(responses)
                .groupBy("borrower_id", F.floor(F.unix_seconds("contacted_at") / 3600).alias("hour"), "contacted_at")
                .agg(F.count(F.lit(1)).alias("n"), F.count_if(F.col("responded")).alias("answered")))

    def earlier(by: list[str], order: str) -> Column:
        window = Window.partitionBy(*by).orderBy(order).rowsBetween(Window.unboundedPreceding, -1)
        return F.coalesce(F.sum("n").over(window), F.lit(0))

    hours = (instants.groupBy("borrower_id", "hour").agg(F.sum("n").alias("n"))
             .select("borrower_id", "hour", earlier(["borrower_id"], "hour").alias("before_hour")))
    counted = instants.withColumn("in_hour", earlier(["borrower_id", "hour"], "contacted_at"))
    return (counted.join(hours, ["borrower_id", "hour"])
            .groupBy((F.col("before_hour") + F.col("in_hour")).alias("prior_contacts"))
            .agg(F.sum("n").alias("contacts"), F.sum("answered").alias("responses"))
            .withColumn("response_rate", F.col("responses") / F.col("contacts")))


def credited_revenue(responses: DataFrame, rules: Rules = DEFAULT_RULES,
                     assumptions: Sequence[RevenueAssumption] = DEFAULT_REVENUE_ASSUMPTIONS) -> DataFrame:
    """Conversions and their revenue per campaign and channel, shared among the contacts that led to them.

    A conversion's path is the conversion and all contacts of the borrower since the
    one before; each gets an equal share. Earlier conversions are counted over a
    borrower's hours first and then within the hour, and paths are summed up by
    campaign and channel before their shares are taken, so that no task has to hold
    all contacts of one borrower.
    """
    revenue = F.lit(0.0)
    for a in assumptions:
        revenue = F.when(segment_key("segment", rules) == F.lit(a.segment), F.lit(a.revenue_per_conversion)).otherwise(revenue)
    won = F.coalesce(F.col("converted"), F.lit(False))
    contacts = distinct_responses(responses).select(
        "borrower_id", "campaign", channel_key().alias("channel_key"), "contacted_at", "response_id",
        F.floor(F.unix_seconds("contacted_at") / 3600).alias("hour"),
        won.cast("long").alias("won"), F.when(won, revenue).otherwise(F.lit(0.0)).alias("revenue"))

    def won_before(by: list[str], *order: str) -> Column:
        window = Window.partitionBy(*by).orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
        return F.coalesce(F.sum("won").over(window), F.lit(0))

    hours = (contacts.groupBy("borrower_id", "hour").agg(F.sum("won").alias("won"))
             .select("borrower_id", "hour", won_before(["borrower_id"], "hour").alias("before_hour")))
    path = Window.partitionBy("borrower_id", "path")
    steps = (contacts.withColumn("in_hour", won_before(["borrower_id", "hour"], "contacted_at", "response_id"))
             .join(hours, ["borrower_id", "hour"])
             .groupBy("borrower_id", (F.col("before_hour") + F.col("in_hour")).alias("path"), "campaign", "channel_key")
             .agg(F.count(F.lit(1)).alias("n"), F.sum("won").alias("won"), F.sum("revenue").alias("revenue"))
             .withColumn("share", F.col("n") / F.sum("n").over(path))
             .withColumns({"credit": F.col("share") * F.sum("won").over(path),
                           "credited": F.col("share") * F.sum("revenue").over(path)}))
    return (steps.groupBy("campaign", "channel_key")
            .agg(F.sum("n").alias("contacts"), F.sum("won").alias("conversions"),
                 F.sum("credit").alias("credited_conversions"), F.sum("credited").alias("credited_revenue"))
            .withColumn("revenue_per_contact", F.col("credited_revenue") / F.col("contacts")))


def learned_response_rates(responses: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """``marketing_category, channel, response_probability`` for every tier and channel, learned from past contacts.

    A tier's rate on a channel starts from the channel's rate over all tiers, and that
    from the rate of all contacts, as if ``PRIOR_CONTACTS`` contacts had shown it. So
    rare combinations get a sensible value, and common ones their own.
    """
    seen = (distinct_responses(responses).where(F.col("responded").isNotNull())
            .groupBy(segment_key("segment", rules).alias("marketing_category"), channel_key().alias("channel"))
            .agg(F.count(F.lit(1)).alias("n"), F.count_if("responded").alias("yes")))

    def rate(table: DataFrame, by: list[str], name: str) -> DataFrame:
        return table.groupBy(*by).agg(F.sum("n").alias(f"{name}_n"), F.sum("yes").alias(f"{name}_yes"))

    def drawn_to(prior: Column, name: str) -> Column:
        n, yes = (F.coalesce(F.col(f"{name}_{c}"), F.lit(0)) for c in ("n", "yes"))
        return (yes + PRIOR_CONTACTS * prior) / (n + PRIOR_CONTACTS)

    grid = seen.sparkSession.range(1).select(F.explode(F.array(*map(F.lit, rules.tier_labels))).alias("marketing_category"))
    grid = grid.select("*", F.explode(F.array(*map(F.lit, CHANNELS))).alias("channel"))
    known = (grid.join(rate(seen, ["marketing_category", "channel"], "own"), ["marketing_category", "channel"], "left")
             .join(rate(seen, ["channel"], "channel"), "channel", "left")
             .join(rate(seen.withColumn("all", F.lit(1)), ["all"], "all").drop("all"), F.lit(True), "left"))
    overall = drawn_to(F.lit(0.5), "all")
    return known.select("marketing_category", "channel",
                        drawn_to(drawn_to(overall, "channel"), "own").alias("response_probability"))


def preferred_channels(audience: DataFrame, borrowers: DataFrame, engagement: DataFrame, rates: DataFrame,
                       rules: Rules = DEFAULT_RULES) -> DataFrame:
    """``borrower_id, channel, response_probability, preference``: the channels open to each borrower, best first.

    Phone and e-mail need an entry in some borrower record, text messages a phone and
    consent in every engagement row; mail is always open. ``rates`` has a row per tier
    and channel, so it is broadcast.
    """
    def given(c: str) -> Column:
        return F.coalesce(F.bool_or(C.strip_blank(c) != ""), F.lit(False)).alias(c)

    tiers = audience.groupBy("borrower_id").agg(C.marketing_category(F.max("rate_spread"), rules).alias("marketing_category"))
    reach = borrowers.groupBy("borrower_id").agg(given("phone"), given("email"))
    consent = engagement.groupBy("borrower_id").agg(F.bool_and(C.to_flag("sms_opt_in", rules)).alias("sms"))
    is_open = {"phone": F.col("phone"), "email": F.col("email"), "mail": F.lit(True),
               "sms": F.col("phone") & F.coalesce("sms", F.lit(False))}
    channels = F.array_compact(F.array(*[F.when(is_open[c], F.lit(c)) for c in CHANNELS]))
    best_first = Window.partitionBy("borrower_id").orderBy(F.desc("response_probability"), "channel")
    return (tiers.join(reach, "borrower_id").join(consent, "borrower_id", "left")
            .select("borrower_id", "marketing_category", F.explode(channels).alias("channel"))
            .join(F.broadcast(rates), ["marketing_category", "channel"])
            .select("borrower_id", "channel", "response_probability", F.row_number().over(best_first).alias("preference")))


def suppressed_borrowers(responses: DataFrame, as_of: dt.datetime, window: dt.timedelta) -> DataFrame:
    """Borrowers who converted, or were contacted in ``[as_of - window, as_of)``."""
    start = as_of - window
    recent = (F.col("contacted_at") >= F.lit(start)) & (F.col("contacted_at") < F.lit(as_of))
    return responses.where(F.coalesce(F.col("converted"), F.lit(False)) | recent).select("borrower_id").distinct()


def suppress_contacts(audience: DataFrame, responses: DataFrame, as_of: dt.datetime,
                      window: dt.timedelta = dt.timedelta(days=30), *, hot: list[tuple] | None = None) -> DataFrame:
    """Audience rows whose borrower is not suppressed (repeats kept); ``hot`` as in ``skew_join``."""
    return skew_join(audience, suppressed_borrowers(responses, as_of, window), ["borrower_id"], "left_anti", hot=hot)


def _stack(row: DataFrame, thresholds: Sequence[float], cols: dict[str, str]) -> DataFrame:
    entries = [F.struct(F.lit(float(t)).alias("threshold"),
                        *[F.col(f"{prefix}{i}").alias(name) for name, prefix in cols.items()])
               for i, t in enumerate(thresholds)]
    return row.select(F.explode(F.array(*entries)).alias("r")).select("r.*")


def threshold_sweep(linked: DataFrame, responses: DataFrame, thresholds: Sequence[float] = DEFAULT_THRESHOLDS,
                    rules: Rules = DEFAULT_RULES) -> DataFrame:
    """For each minimum spread: audience rows and borrowers, and the observed conversion rate of past outreach.

    A borrower is in the audience for threshold t iff their widest eligible
    spread is at least t, so one row per borrower, stored once, answers every threshold.
    """
    spread = C.rate_spread()
    rows = linked.where(F.col("ltv_ratio") <= F.lit(rules.max_ltv)).select("borrower_id", spread.alias("s")).where(
        F.col("s").isNotNull())
    per_borrower = materialize(
        rows.groupBy("borrower_id").agg(F.max("s").alias("m"), *[
            F.count_if(F.col("s") >= F.lit(t)).alias(f"r{i}") for i, t in enumerate(thresholds)]), "widest-spreads")
    audience = per_borrower.agg(*[c for i, t in enumerate(thresholds) for c in (
        F.coalesce(F.sum(f"r{i}"), F.lit(0)).alias(f"r{i}"), F.count_if(F.col("m") >= F.lit(t)).alias(f"b{i}"))])
    labelled = distinct_responses(responses).where(F.col("converted").isNotNull()).select(
        "response_id", "borrower_id", "converted")
    matched = skew_join(labelled, per_borrower.select("borrower_id", "m"), ["borrower_id"], "inner")
    outcomes = matched.agg(*[c for i, t in enumerate(thresholds) for c in (
        F.count_if(F.col("m") >= F.lit(t)).alias(f"l{i}"),
        F.count_if((F.col("m") >= F.lit(t)) & F.col("converted")).alias(f"c{i}"))])
    out = (_stack(audience, thresholds, {"audience_rows": "r", "audience_borrowers": "b"})
           .join(_stack(outcomes, thresholds, {"labelled_responses": "l", "conversions": "c"}), "threshold"))
    return out.select(
        "threshold", F.col("audience_rows").cast("long"), F.col("audience_borrowers").cast("long"),
        F.col("labelled_responses").cast("long"), F.col("conversions").cast("long"),
        F.when(F.col("labelled_responses") > 0, F.col("conversions") / F.col("labelled_responses")).alias(
            "conversion_rate"),
    ).orderBy("threshold")


def propensity_examples(responses: DataFrame, borrowers: DataFrame, engagement: DataFrame,
                        rules: Rules = DEFAULT_RULES) -> DataFrame:
    """One row per response with the features known at contact time (``responded`` is not one)."""
    scores = borrowers.groupBy("borrower_id").agg(F.max("credit_score").cast("double").alias("credit_score"))
    flags = (engagement.select("borrower_id", *[C.to_flag(f, rules).cast("double").alias(f) for f in FLAG_COLUMNS])
             .groupBy("borrower_id").agg(*[F.max(f).alias(f) for f in FLAG_COLUMNS]))
    base = distinct_responses(responses).select(
        "response_id", "borrower_id", F.col("converted"),
        segment_key("segment", rules).alias("segment_key"),
        channel_key("channel").alias("channel_key"),
        F.lower(C.strip_blank(F.col("campaign"))).alias("campaign_key"),
        F.floor(F.pmod(F.unix_seconds("contacted_at"), F.lit(86400)) / 3600).cast("double").alias("contact_hour"),
        F.dayofweek(C.utc_date("contacted_at")).cast("double").alias("contact_weekday"),
    )
    hot = find_hot_keys(responses, ["borrower_id"])
    joined = skew_join(skew_join(base, scores, ["borrower_id"], "left", hot=hot), flags, ["borrower_id"], "left",
                       hot=hot)
    return joined.withColumns({
        "score_missing": F.col("credit_score").isNull().cast("double"),
        "credit_score": F.coalesce(F.col("credit_score"), F.lit(0.0)) / F.lit(850.0),
        **{f: F.coalesce(F.col(f), F.lit(0.0)) for f in FLAG_COLUMNS},
    })


def holdout_flag(id_col: str = "response_id", share: float = 0.2, seed: int = 17) -> Column:
    """Deterministic pseudo-random split by id hash: the same rows are held out on every recomputation."""
    buckets = 1000
    return F.pmod(F.xxhash64(F.col(id_col), F.lit(seed)), F.lit(buckets)) < F.lit(int(share * buckets))


def fit_propensity(examples: DataFrame, holdout: Column | None = None):
    """Fit a logistic regression on labelled, non-held-out examples; returns the fitted pipeline."""
    from pyspark.ml import Pipeline
    from pyspark.ml.classification import LogisticRegression
    from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler

    holdout = holdout if holdout is not None else holdout_flag()
    train = examples.where(F.col("converted").isNotNull() & ~holdout).withColumn(
        "label", F.col("converted").cast("double"))
    cats = ["segment_key", "channel_key", "campaign_key"]
    numeric = ["credit_score", "score_missing", "contact_hour", "contact_weekday", *FLAG_COLUMNS]
    stages = [
        StringIndexer(inputCols=cats, outputCols=[f"{c}_idx" for c in cats], handleInvalid="keep"),
        OneHotEncoder(inputCols=[f"{c}_idx" for c in cats], outputCols=[f"{c}_vec" for c in cats],
                      handleInvalid="keep"),
        VectorAssembler(inputCols=[f"{c}_vec" for c in cats] + numeric, outputCol="features",
                        handleInvalid="keep"),
        LogisticRegression(featuresCol="features", labelCol="label", regParam=0.01, maxIter=50),
    ]
    return Pipeline(stages=stages).fit(train)


def score_propensity(model, examples: DataFrame) -> DataFrame:
    """``response_id, borrower_id, propensity`` (probability of conversion) for every example."""
    from pyspark.ml.functions import vector_to_array

    scored = model.transform(examples)
    return scored.select("response_id", "borrower_id",
                         vector_to_array(F.col("probability")).getItem(1).alias("propensity"))
