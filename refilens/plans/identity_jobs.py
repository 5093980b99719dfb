"""Identity jobs: match keys, resolved identities, connected persons and de-duplicated audience."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from refilens.functions import columns as C
from refilens.functions.rules import FLAG_COLUMNS
from refilens.operators import audience as A
from refilens.operators import identity as I
from refilens.operators.joins import find_hot_keys
from refilens.plans.audience_jobs import QUALIFIED_AUDIENCE_SQL, qualified_audience
from refilens.plans.sql_fragments import flag_sql
from refilens.sources.storage import work_root
from refilens.sources.tables import read_table


def identity_keys(spark: SparkSession, root: str) -> DataFrame:
    """Borrower records with normalised email and phone match keys."""
    return I.identity_keys(read_table(spark, root, "borrower_information"))


IDENTITY_KEYS_SQL = r"""
WITH k AS (
  SELECT borrower_id, first_name, last_name,
         lower(regexp_replace(email, '^\s+|\s+$', '', 'g')) AS e,
         regexp_replace(phone, '[^0-9]', '', 'g') AS d, property_id
  FROM borrower_information)
SELECT borrower_id, first_name, last_name, CASE WHEN e <> '' THEN e END AS email_key,
       CASE WHEN length(d) = 11 AND starts_with(d, '1') THEN substr(d, 2)
            WHEN d <> '' THEN d END AS phone_key, property_id
FROM k
"""


def identity_resolution(spark: SparkSession, root: str, out_root: str | None = None) -> DataFrame:
    """Records equal on email and phone grouped into entities; written to the resolved zone."""
    resolved = I.resolve_identities(read_table(spark, root, "borrower_information"))
    path = I.write_resolved(resolved, out_root or work_root(spark, "identity"))
    return spark.read.schema(resolved.schema).parquet(path)


IDENTITY_RESOLUTION_SQL = """
WITH d AS (SELECT DISTINCT * FROM borrower_information),
g AS (SELECT email, phone, min(borrower_id) AS mn, count(DISTINCT borrower_id) AS n FROM d
      WHERE email IS NOT NULL AND phone IS NOT NULL AND email <> '' AND phone <> '' GROUP BY email, phone)
SELECT d.borrower_id, d.email, d.phone, d.property_id, coalesce(g.mn, d.borrower_id) AS match_id,
       CASE WHEN g.n >= 2 THEN 'ExactMatch' END AS match_rule
FROM d LEFT JOIN g ON d.email = g.email AND d.phone = g.phone
"""


def hashed_identity_export(spark: SparkSession, root: str, out_root: str | None = None) -> DataFrame:
    """Resolved identities with email and phone replaced by SHA-256 digests, written for sharing."""
    resolved = I.resolve_identities(read_table(spark, root, "borrower_information"))
    path = I.write_resolved(resolved, out_root or work_root(spark, "identity"), hashed=("email", "phone"))
    return spark.read.schema(resolved.schema).parquet(path)


HASHED_IDENTITY_EXPORT_SQL = f"""
WITH r AS ({IDENTITY_RESOLUTION_SQL})
SELECT borrower_id, sha256(email) AS email, sha256(phone) AS phone, property_id, match_id, match_rule FROM r
"""


def identity_components(spark: SparkSession, root: str) -> DataFrame:
    """Borrower ids grouped into persons through shared normalised email or phone, transitively."""
    return I.connected_persons(read_table(spark, root, "borrower_information"))


def entity_dedupe_audience(spark: SparkSession, root: str) -> DataFrame:
    """The audience collapsed to one row per matched person."""
    resolved = I.resolve_identities(read_table(spark, root, "borrower_information"))
    # Audience rows come from loan rows: the loan table's crowded borrowers are the audience's.
    hot = find_hot_keys(read_table(spark, root, "loan_information"), ["borrower_id"])
    return I.dedupe_by_identity(qualified_audience(spark, root), resolved, hot=hot)


ENTITY_DEDUPE_AUDIENCE_SQL = f"""
WITH a AS ({QUALIFIED_AUDIENCE_SQL}),
r AS ({IDENTITY_RESOLUTION_SQL}),
ids AS (SELECT borrower_id, min(match_id) AS match_id FROM r GROUP BY borrower_id),
t AS (SELECT ids.match_id, a.* FROM a JOIN ids ON a.borrower_id = ids.borrower_id),
ranked AS (SELECT *, row_number() OVER (PARTITION BY match_id ORDER BY monthly_savings_est DESC NULLS LAST,
             rate_spread DESC NULLS LAST, borrower_id ASC NULLS LAST, name ASC NULLS LAST) AS rn FROM t)
SELECT match_id, borrower_id, name, rate_spread, monthly_savings_est, marketing_category FROM ranked WHERE rn = 1
"""


def message_test_assignment(spark: SparkSession, root: str, test_name: str = "message-test") -> DataFrame:
    """The deduplicated audience split at random into arms A and B for testing two messages.

    A person's arm depends on the test's name and the person alone, so it stays the
    same in every run, and another test splits the audience anew.
    """
    people = entity_dedupe_audience(spark, root)
    return people.select("match_id", "borrower_id", "marketing_category", I.test_arm(test_name, "match_id").alias("arm"))


def engagement_flags(spark: SparkSession, root: str) -> DataFrame:
    """Raw engagement flag texts parsed to booleans with the count of active channels."""
    parsed = A.parse_flags(read_table(spark, root, "borrower_engagement"))
    return parsed.select("borrower_id", *FLAG_COLUMNS, C.engagement_score(*FLAG_COLUMNS).alias("engagement_score"))


ENGAGEMENT_FLAGS_SQL = "WITH p AS (SELECT borrower_id, " + ", ".join(
    f"{flag_sql(f)} AS {f}" for f in FLAG_COLUMNS) + " FROM borrower_engagement)\nSELECT *, CAST(" + " + ".join(
    f"CAST({f} AS INT)" for f in FLAG_COLUMNS) + " AS INT) AS engagement_score FROM p"
