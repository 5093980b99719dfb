"""Persons with several borrower ids, on small made-up tables; learned response rates on held-out contacts."""

from __future__ import annotations

import datetime as dt
import os

import numpy as np
from pyspark.sql import functions as F

from conftest import DATA_DIR
from refilens.operators import outreach as O
from refilens.operators import persons as P
from refilens.plans import outreach_jobs
from refilens.sources import schemas as S
from refilens.sources.storage import Scratch
from refilens.sources.tables import read_table

DAY = dt.datetime(2026, 1, 1, tzinfo=dt.timezone.utc)


def borrowers_with(spark, keys):
    return spark.createDataFrame([(b, "Ann", "Lee", email, phone, None, None, None, None) for b, email, phone in keys],
                                 S.BORROWER_INFORMATION)


def contacts_with(spark, rows):
    return spark.createDataFrame(
        [(i, b, "c", "phone", None, DAY + dt.timedelta(days=d), DAY, None, None, note) for i, b, d, note in rows],
        S.CAMPAIGN_RESPONSES)


def test_refusals_hold_for_all_ids_of_a_person(spark):
    # 1, 2 and 3 are one person by e-mail and phone; 9 is not registered. All people and notes are made up.
    people = borrowers_with(spark, [(1, "a@x.example", "1"), (2, "A@x.example ", "2"), (3, None, "2"), (4, "b@x.example", "4"),
                                    (1, "a@x.example", "1"), (5, None, None)])
    notes = [(10, 3, 5, "x" * 50_000 + " Do  not\tcall\nAGAIN, already refinanced elsewhere"), (11, 1, 4, "do not call again."),
             (12, 2, 4, "do not call again"), (12, 2, 4, "do not call again"), (13, 1, 9, "happy to talk"), (14, 4, 1, None),
             (15, 9, 2, "Already refinanced elsewhere"), (16, 5, 1, "do not call"), (17, 9, 1, "")]
    got = sorted((r["borrower_id"], r["reason"], (r["noted_at"].replace(tzinfo=None) - DAY.replace(tzinfo=None)).days, r["response_id"])
                 for r in P.do_not_contact(contacts_with(spark, notes), people).collect())
    assert got == sorted([(b, "no_calls", 4, 11) for b in (1, 2, 3)] + [(b, "refinanced", 5, 10) for b in (1, 2, 3)]
                         + [(9, "refinanced", 2, 15)])
    assert P.do_not_contact(contacts_with(spark, notes).limit(0), people).count() == 0


def test_refusals_leave_uninvolved_borrowers_alone(spark, monkeypatch):
    # Made-up people: only 1 and 2 share a phone, and one contact of 2 and one of 7 are refusals.
    people = borrowers_with(spark, [(b, f"e{b}@x.example", str(max(b, 2))) for b in range(1, 301)])
    notes = [(10, 2, 1, "do not call again"), (11, 7, 2, "do not call again"), (12, 8, 1, "call again")]
    stored = []
    store = Scratch.store

    def counted(self, df, name):
        table = store(self, df, name)
        stored.append(table.count())
        return table

    monkeypatch.setattr(Scratch, "store", counted)
    got = {(r["borrower_id"], r["response_id"]) for r in P.do_not_contact(contacts_with(spark, notes), people).collect()}
    assert got == {(1, 10), (2, 10), (7, 11)} and sum(stored) < 20


def test_registry_keeps_ids_until_persons_merge(spark):
    people = borrowers_with(spark, [(2, "a@x.example", "1"), (4, "b@x.example", "2"), (3, "a@x.example", "2"), (6, "c@x.example", "6"),
                                    (1, "c@x.example", None), (7, None, "7"), (5, None, "7"), (8, None, None)])
    registry = spark.createDataFrame([(2, 2), (4, 4), (6, 6), (8, 8)], "borrower_id long, person_id long")
    updated = P.update_registry(registry, people)
    got = {r["borrower_id"]: tuple(r)[1:] for r in updated.collect()}
    assert got == {2: (2, 2, "kept"), 4: (4, 2, "merged"), 3: (None, 2, "joined"), 6: (6, 6, "kept"), 1: (None, 6, "joined"),
                   7: (None, 5, "new"), 5: (None, 5, "new"), 8: (8, 8, "kept")}
    again = P.update_registry(updated, people).collect()
    assert {(r["borrower_id"], r["person_id"], r["change"]) for r in again} == {(b, p, "kept") for b, (_, p, _) in got.items()}


def test_learned_rates_tell_who_responds(spark):
    root = os.path.join(DATA_DIR, "sf0.1")
    contacts = read_table(spark, root, "campaign_responses").where("responded is not null")
    rates = O.learned_response_rates(contacts.where(~O.holdout_flag()))
    held_out = O.distinct_responses(contacts.where(O.holdout_flag())).select(
        O.segment_key().alias("marketing_category"), O.channel_key().alias("channel"), "responded")
    scored = held_out.join(rates, ["marketing_category", "channel"]).select("response_probability", "responded").toPandas()
    ranks, yes = scored["response_probability"].rank().to_numpy(), scored["responded"].to_numpy(bool)
    auc = (ranks[yes].sum() - yes.sum() * (yes.sum() + 1) / 2) / (yes.sum() * (~yes).sum())
    assert len(scored) > 1000 and auc >= 0.55 and np.isfinite(auc)


def test_open_channels(spark):
    root = os.path.join(DATA_DIR, "odd")
    rows = outreach_jobs.channel_preference(spark, root).collect()
    audience = {r["borrower_id"] for r in outreach_jobs.qualified_audience(spark, root).collect()}
    phones = {r["borrower_id"] for r in read_table(spark, root, "borrower_information").where(F.trim("phone") != "").collect()}
    opened = {}
    for r in rows:
        assert 0 <= r["response_probability"] <= 1
        opened.setdefault(r["borrower_id"], {})[r["channel"]] = (r["preference"], -r["response_probability"])
    assert set(opened) == audience
    for borrower, channels in opened.items():
        assert "mail" in channels and ("phone" in channels) == (borrower in phones) and ("sms" not in channels or "phone" in channels)
        assert [p for p, _ in sorted(channels.values())] == list(range(1, len(channels) + 1))
        assert [x for _, x in sorted(channels.values())] == sorted(x for _, x in channels.values())
