"""Records per real person: the single borrower view, the do-not-contact list and the registry of persons.

One person may be registered under several borrower ids, and a shared placeholder
phone can tie very many ids together. Loans, contacts and ids are therefore
aggregated before they meet under a person, and joins that bring all ids of a
person together split crowded persons.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from refilens.functions import columns as C
from refilens.functions.rules import DEFAULT_RULES, Rules
from refilens.operators.identity import connected_persons, linked_borrowers, resolve_identities
from refilens.operators.joins import find_hot_keys, skew_join
from refilens.operators.outreach import distinct_responses
from refilens.sources.storage import Scratch

# What agents write when a person must not be contacted again, by the reason it gives.
REFUSALS = {"no_calls": "do not call again", "refinanced": "already refinanced elsewhere"}


def person_records(borrowers: DataFrame, loans: DataFrame, market: DataFrame, responses: DataFrame,
                   rules: Rules = DEFAULT_RULES) -> DataFrame:
    """One row per person with all ids, loans, balance, best offer and past contacts.

    An offer pairs any of the person's loans with any market row of their registered
    properties. The pairs are never formed: with one market row the loan of the highest
    rate always gives the widest spread, so that rate alone decides.
    """
    scratch = Scratch(borrowers.sparkSession, "person-records")
    ids = scratch.store(resolve_identities(borrowers).groupBy("borrower_id")
                        .agg(F.min("match_id").alias("person_id")), "ids")
    crowded = find_hot_keys(ids, ["person_id"])

    held = skew_join(loans.select("borrower_id", "loan_id", "remaining_balance", "current_interest_rate"), ids,
                     ["borrower_id"])
    holdings = scratch.store(
        held.groupBy("person_id", "loan_id")
        .agg(F.min("remaining_balance").alias("balance"), F.max("current_interest_rate").alias("rate"))
        .groupBy("person_id")
        .agg(F.count("loan_id").alias("loan_count"), F.sum("balance").alias("total_balance"),
             F.max("rate").alias("highest_rate")), "holdings")

    homes = (skew_join(borrowers.select("borrower_id", "property_id").dropna().distinct(), ids, ["borrower_id"], hot=[])
             .select("person_id", "property_id").distinct())
    priced = (market.where(F.col("ltv_ratio") <= F.lit(rules.max_ltv))
              .select("property_id", "market_rate_offer", "monthly_savings_est"))
    offers = (skew_join(skew_join(homes, priced, ["property_id"], detect_on=borrowers),
                        holdings.select("person_id", "highest_rate"), ["person_id"], hot=crowded)
              .withColumn("rate_spread", C.rate_spread("highest_rate"))
              .where(F.col("rate_spread") >= F.lit(rules.min_spread))
              .groupBy("person_id")
              .agg(F.max("rate_spread").alias("rate_spread"), F.max("monthly_savings_est").alias("monthly_savings_est")))

    contacts = (distinct_responses(responses).groupBy("borrower_id")
                .agg(F.count(F.lit(1)).alias("contacts"), F.max("contacted_at").alias("last_contacted_at"))
                .join(ids, "borrower_id").groupBy("person_id")
                .agg(F.sum("contacts").alias("contacts"), F.max("last_contacted_at").alias("last_contacted_at")))

    people = ids.groupBy("person_id").agg(F.sort_array(F.collect_set("borrower_id")).alias("borrower_ids"))
    return (people.join(holdings, "person_id", "left").join(offers, "person_id", "left").join(contacts, "person_id", "left")
            .select("person_id", "borrower_ids", F.coalesce("loan_count", F.lit(0)).alias("loan_count"), "total_balance",
                    "rate_spread", "monthly_savings_est",
                    C.marketing_category("rate_spread", rules).alias("marketing_category"),
                    F.coalesce("contacts", F.lit(0)).alias("contacts"), "last_contacted_at"))


def do_not_contact(responses: DataFrame, borrowers: DataFrame, refusals: Mapping[str, str] = REFUSALS) -> DataFrame:
    """``borrower_id, reason, noted_at, response_id``: every id of each person whose contacts gave a reason.

    A phrase counts in any case, with any white space between its words and anywhere
    in a note. The person's earliest contact with it is reported.
    """
    scratch = Scratch(responses.sparkSession, "do-not-contact")
    said = [F.when(F.col("agent_notes").rlike("(?i)" + r"\s+".join(phrase.split())), F.lit(reason))
            for reason, phrase in refusals.items()]
    noted = (responses.select("borrower_id", "contacted_at", "response_id", F.explode(F.array_compact(F.array(*said))).alias("reason"))
             .groupBy("borrower_id", "reason").agg(F.min(F.struct("contacted_at", "response_id")).alias("first")))
    linked = linked_borrowers(borrowers)
    noted = scratch.store(noted.join(linked, "borrower_id", "left"), "noted")
    # An id that shares no key with others, registered or not, is a person of its own.
    alone = noted.where(F.col("label").isNull()).drop("label")
    reasons = noted.where(F.col("label").isNotNull()).groupBy("label", "reason").agg(F.min("first").alias("first"))
    return (skew_join(linked, reasons, ["label"]).drop("label").unionByName(alone)
            .select("borrower_id", "reason", F.col("first.contacted_at").alias("noted_at"), "first.response_id"))


def update_registry(registry: DataFrame, borrowers: DataFrame) -> DataFrame:
    """``borrower_id, previous_person_id, person_id, change`` after a delivery of borrower records.

    ``registry`` has the ``borrower_id, person_id`` known before, ``borrowers`` all
    records delivered so far. A person keeps the smallest id that it had, so an id
    only changes when persons turn out to be one; new persons are named after their
    smallest borrower id. ``change`` is ``kept`` or ``merged`` for known borrowers,
    ``joined`` (a known person) or ``new`` for others.
    """
    known = registry.select("borrower_id", F.col("person_id").alias("previous_person_id"))
    scratch = Scratch(borrowers.sparkSession, "registry-update")
    now = scratch.store(connected_persons(borrowers).select("borrower_id", "component_id")
                        .join(known, "borrower_id", "left"), "now")
    names = now.groupBy("component_id").agg(F.min("previous_person_id").alias("kept_id"))
    before, person = F.col("previous_person_id"), F.coalesce("kept_id", "component_id")
    return skew_join(now, names, ["component_id"]).select(
        "borrower_id", "previous_person_id", person.alias("person_id"),
        F.when(before == person, "kept").when(before.isNotNull(), "merged")
        .when(F.col("kept_id").isNotNull(), "joined").otherwise("new").alias("change"))
