"""Linking the four source tables into borrower-loan rows.

Three link modes exist, and they are different queries:

* ``borrower`` (production): each loan joins its borrower on ``borrower_id``;
  the market row is the one of the **borrower's** registered property, so a loan
  on a second property is priced against the first property's market figures.
* ``strict``: the loan must be on the borrower's registered property
  (join on ``borrower_id`` and ``property_id``); other loans drop out.
* ``wide`` is ``borrower`` with every source column kept; the loan's own
  property is ``property_id_loan``.

All joins are inner; NULL keys never match; repeated rows multiply.

Plan shape: the borrower-level tables (borrower, market, engagement; about one
row per borrower) are joined first, then the loan table (the largest, and
skewed by institutional borrowers) joins that profile once on ``borrower_id``
through ``skew_join``, so loans are shuffled exactly once.
"""

from __future__ import annotations

import itertools
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from refilens.operators.joins import skew_join
from refilens.sources.schemas import STRICT_COLUMNS, UNIFIED_COLUMNS, WIDE_COLUMNS
from refilens.sources.tables import Sources

LINK_MODES = ("borrower", "strict", "wide")


def borrower_profile_rows(src: Sources, detect_on: Sources | None = None) -> DataFrame:
    """Borrower rows with the market row of their registered property and their engagement rows.

    ``detect_on`` holds tables with the same rows (for example the originals of
    landed copies) on which crowded keys are counted, once per table.
    """
    base = detect_on or src
    with_market = skew_join(src.borrowers, src.market, ["property_id"], "inner", detect_on=base.borrowers)
    return skew_join(with_market, src.engagement, ["borrower_id"], "inner", detect_on=base.borrowers)


def link(src: Sources, mode: str = "borrower", *, hot: Sequence[tuple] | None = None,
         detect_on: Sources | None = None, keep: Sequence[str] = ()) -> DataFrame:
    """Linked rows with all 25 source columns (``property_id`` is the borrower's), and further ones named in ``keep``.

    ``hot`` lists the loan table's crowded join keys; otherwise they are counted
    on ``detect_on`` (tables with the same rows) or on ``src``.
    """
    if mode not in LINK_MODES:
        raise ValueError(f"unknown link mode {mode!r}; expected one of {LINK_MODES}")
    base = detect_on or src
    profile = borrower_profile_rows(src, detect_on)
    if mode == "strict":
        joined = skew_join(src.loans, profile, ["borrower_id", "property_id"], hot=hot, detect_on=base.loans)
        joined = joined.withColumn("property_id_loan", F.col("property_id"))
    else:
        loans = src.loans.withColumnRenamed("property_id", "property_id_loan")
        joined = skew_join(loans, profile, ["borrower_id"], hot=hot, detect_on=base.loans)
    return joined.select(*WIDE_COLUMNS, *keep)


def link_without_market(src: Sources, *, hot: Sequence[tuple] | None = None) -> DataFrame:
    """Loan rows joined to their borrower and engagement rows, keyed by the borrower's property.

    The market figures are left out so that many market versions can be scored
    against the same loans (``property_id`` is the borrower's registered property).
    """
    profile = skew_join(src.borrowers, src.engagement, ["borrower_id"], "inner")
    loans = src.loans.withColumnRenamed("property_id", "property_id_loan")
    return skew_join(loans, profile, ["borrower_id"], hot=hot)


def unified_columns(linked: DataFrame) -> DataFrame:
    """The 11 columns the qualification and dashboards use."""
    return linked.select(*UNIFIED_COLUMNS)


def strict_columns(linked: DataFrame) -> DataFrame:
    """Strict-link columns: the shared ``property_id`` plus borrower, rate, market and flag columns."""
    return linked.select(*STRICT_COLUMNS)


def enrich(audience: DataFrame, lookup: DataFrame, key: Sequence[str] = ("borrower_id",),
           take: Sequence[str] = (), *, hot: Sequence[tuple] | None = None) -> DataFrame:
    """Left-join ``lookup`` on ``key`` and add its ``take`` columns; audience rows without a match stay.

    A column that the audience has already keeps its values, and only its NULLs are filled.
    n audience rows and m lookup rows of one key give n x m rows. ``hot`` as in ``skew_join``.
    """
    take = [c for c in take if c not in key]
    own = [c for c in take if c in audience.columns]
    found = lookup.select(*key, *[F.col(c).alias(f"__found_{c}") if c in own else F.col(c) for c in take])
    joined = skew_join(audience, found, list(key), "left", hot=hot)
    return joined.select(*[F.coalesce(c, f"__found_{c}").alias(c) if c in own else F.col(c) for c in audience.columns],
                         *[c for c in take if c not in own])


def densify(counts: DataFrame, domains: dict[str, Sequence], fill: dict[str, object]) -> DataFrame:
    """Add a row for every combination of the fixed label domains that has no data.

    The domains are short literal label lists (tiers, bands); their product is
    built as a literal table of at most a few dozen rows and left-joined to the
    already aggregated counts.
    """
    spark = counts.sparkSession
    names = list(domains)
    schema = ", ".join(f"{n} {counts.schema[n].dataType.simpleString()}" for n in names)
    grid = spark.createDataFrame(list(itertools.product(*domains.values())), schema)
    return grid.join(counts, names, "left").fillna(fill)
