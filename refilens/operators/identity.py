"""Identity resolution: match keys, exact-match entities, connected persons and de-duplication.

* ``identity_keys``: roles of the borrower fields and normalised match keys.
* ``resolve_identities``: records equal on (email, phone), both present and
  non-empty, form one entity; ``match_id`` is the smallest ``borrower_id`` in it.
  One AND rule is an equivalence relation, so this is a grouping, not a graph.
* ``connected_persons``: borrowers linked by a shared email key **or** phone key,
  transitively: connected components over one link per key holder.
  ``linked_borrowers`` leaves out those who share no key.
* ``dedupe_by_identity``: one audience row per entity.

One key (a shared office phone, a placeholder e-mail) can hold a large share of all
records. Groupings are therefore aggregations (partial per task), joins back to the
records go through ``skew_join``, and the holders of a key only meet in one task
where they are few enough for it.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from refilens.functions import columns as C
from refilens.operators.components import component_labels
from refilens.operators.joins import find_hot_keys, skew_join
from refilens.sources.storage import Scratch

MATCH_RULE = "ExactMatch"
RESOLVED_COLUMNS = ("borrower_id", "email", "phone", "property_id", "match_id", "match_rule")


def identity_keys(borrowers: DataFrame) -> DataFrame:
    """Id, names and property copied; normalised ``email_key`` and ``phone_key`` as match keys."""
    return borrowers.select(
        "borrower_id", "first_name", "last_name",
        C.email_key("email").alias("email_key"),
        C.phone_key("phone").alias("phone_key"),
        "property_id",
    )


def resolve_identities(borrowers: DataFrame, keys: Iterable[str] = ("email", "phone")) -> DataFrame:
    """One row per distinct record with ``match_id`` and ``match_rule`` (exact comparison)."""
    keys = list(keys)
    records = borrowers.distinct()
    complete = F.lit(True)
    for k in keys:
        complete = complete & F.col(k).isNotNull() & (F.col(k).cast("string") != "")
    groups = (
        records.where(complete)
        .groupBy(*keys)
        .agg(F.min("borrower_id").alias("__group_min"), F.count_distinct("borrower_id").alias("__group_ids"))
    )
    joined = skew_join(records, groups, keys, "left", detect_on=borrowers)
    return joined.select(
        "borrower_id", "email", "phone", "property_id",
        F.coalesce(F.col("__group_min"), F.col("borrower_id")).alias("match_id"),
        F.when(F.col("__group_ids") >= 2, F.lit(MATCH_RULE)).alias("match_rule"),
    )


def hash_fields(resolved: DataFrame, hashed: Iterable[str] = ()) -> DataFrame:
    """Replace the chosen fields with their SHA-256 hex digests (matching was already done in clear)."""
    hashed = set(hashed)
    return resolved.select(*[C.sha256_hex(c).alias(c) if c in hashed else F.col(c) for c in RESOLVED_COLUMNS])


def write_resolved(resolved: DataFrame, root: str, hashed: Iterable[str] = ()) -> str:
    """Write the resolved identities to ``<root>/resolved`` (optionally hashing fields)."""
    path = f"{root.rstrip('/')}/resolved"
    hash_fields(resolved, hashed).write.mode("overwrite").parquet(path)
    return path


def dedupe_by_identity(audience: DataFrame, resolved: DataFrame, *, hot: list[tuple] | None = None) -> DataFrame:
    """One audience row per ``match_id``: most savings, then widest spread, smallest id, smallest name.

    The choice is a ``min`` over an ordering struct, which aggregates partially in
    every task, so one huge entity never lands in a single task. ``hot`` are the
    crowded borrower ids of the audience (for example those of the loan table).
    """
    ids = resolved.groupBy("borrower_id").agg(F.min("match_id").alias("match_id"))
    tagged = skew_join(audience, ids, ["borrower_id"], "inner", hot=hot)
    m, s, b, n = (F.col(c) for c in ("monthly_savings_est", "rate_spread", "borrower_id", "name"))
    order = F.struct(
        m.isNull().alias("k1"), (-m).alias("k2"), s.isNull().alias("k3"), (-s).alias("k4"),
        b.isNull().alias("k5"), b.alias("k6"), n.isNull().alias("k7"), n.alias("k8"),
        F.col("marketing_category").alias("k9"),
    )
    best = tagged.groupBy("match_id").agg(F.min(F.struct(order.alias("o"), F.struct(
        "borrower_id", "name", "rate_spread", "monthly_savings_est", "marketing_category").alias("row"))).alias("b"))
    return best.select("match_id", "b.row.*")


def test_arm(test_name: str, person: str, arms: Sequence[str] = ("A", "B")) -> Column:
    """The arm of a person in a test, each equally likely, from a hash of the person's id keyed by the test's name."""
    return F.element_at(F.array(*[F.lit(a) for a in arms]),
                        (F.pmod(F.xxhash64(F.lit(test_name), F.col(person)), F.lit(len(arms))) + 1).cast("int"))


def _keys_held(borrowers: DataFrame) -> DataFrame:
    """``borrower_id, key`` for every email and phone key of a record; repeats stay."""
    return (identity_keys(borrowers).where(F.col("borrower_id").isNotNull())
            .select("borrower_id", F.explode(F.array_compact(F.array(
                F.concat(F.lit("e:"), "email_key"), F.concat(F.lit("p:"), "phone_key")))).alias("key")))


def _links(borrowers: DataFrame) -> DataFrame:
    """``borrower_id, first``: every other holder of a key with the key's smallest borrower id; repeats stay.

    All holders of a key meet in one task, which takes one shuffle of the keys. Only
    the few keys with more holders than a task should take are looked up instead.
    """
    held = _keys_held(borrowers)
    crowded = F.col("key").isin([key for key, _ in find_hot_keys(held, ["key"])])
    few = held.where(~crowded).withColumn("first", F.min("borrower_id").over(Window.partitionBy("key")))
    many = held.where(crowded)
    many = many.join(F.broadcast(many.groupBy("key").agg(F.min("borrower_id").alias("first"))), "key")
    return few.unionByName(many).where(F.col("borrower_id") != F.col("first")).select("borrower_id", "first")


def linked_borrowers(borrowers: DataFrame) -> DataFrame:
    """``borrower_id, label``: borrowers who share an email or phone key with others; equal labels mean one person.

    Every holder of a key is linked to the key's smallest borrower id: one link per
    holder, however many share the key. Chains of any length are followed to the end.
    """
    return component_labels(_links(borrowers), "borrower_id", "first").withColumnRenamed("node", "borrower_id")


def connected_persons(borrowers: DataFrame) -> DataFrame:
    """``borrower_id, component_id, component_size``: persons linked through shared email or phone keys.

    Borrowers without a shared key are components of one.
    """
    scratch = Scratch(borrowers.sparkSession, "persons")
    labels = linked_borrowers(borrowers)
    persons = labels.groupBy("label").agg(F.min("borrower_id").alias("component_id"), F.count(F.lit(1)).alias("component_size"))
    linked = labels.join(persons, "label").select("borrower_id", "component_id", "component_size")
    everyone = borrowers.where(F.col("borrower_id").isNotNull()).select("borrower_id").distinct()
    return scratch.store(
        everyone.join(linked, "borrower_id", "left")
        .select("borrower_id", F.coalesce("component_id", "borrower_id").alias("component_id"),
                F.coalesce("component_size", F.lit(1)).alias("component_size")), "components")
