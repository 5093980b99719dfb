"""Run outputs, the manifest, latest-run selection, the empty-source gate and the fallback run."""

from __future__ import annotations

import datetime as dt
import os

import pytest

from refilens.operators.quality import EmptySourceError, require_non_empty
from refilens.plans.audience_jobs import qualified_audience
from refilens.plans.pipeline import audience_with_fallback, run_pipeline
from refilens.sources import runs as RN
from refilens.sources.schemas import AUDIENCE, AUDIENCE_RUNS
from refilens.sources.tables import read_sources

from compare import assert_same_rows
from conftest import SF_SMALL

T0 = dt.datetime(2026, 1, 1, tzinfo=dt.timezone.utc)


def _listing(spark, rows):
    return spark.createDataFrame(rows, AUDIENCE_RUNS)


def test_older_empty_primary_wins_unless_skipped(spark):
    rows = [
        ("p1", "output/p1.csv", False, T0, 0, 10),
        ("f1", "output/fallback-f1.csv", True, T0 + dt.timedelta(hours=1), 5, 10),
        ("p1", "output/p1.csv.metadata", False, T0 + dt.timedelta(hours=2), None, 1),
    ]
    assert RN.latest_run(_listing(spark, rows)).first().run_id == "p1"
    assert RN.latest_run(_listing(spark, rows), skip_empty=True).first().run_id == "f1"


def test_ties_go_to_smaller_run_id(spark):
    rows = [("b", "output/b.csv", False, T0, 1, 1), ("a", "output/a.csv", False, T0, 0, 1)]
    assert RN.latest_run(_listing(spark, rows)).first().run_id == "a"


def test_no_candidate_fails(spark):
    rows = [("x", "output/x.csv.metadata", False, T0, None, 1), ("y", "output/notes.txt", False, T0, None, 1)]
    with pytest.raises(FileNotFoundError):
        RN.latest_run(_listing(spark, rows))


@pytest.mark.parametrize("fmt", ["parquet", "csv"])
def test_write_run_round_trip_and_manifest(spark, scratch_dir, fmt):
    df = spark.createDataFrame(
        [(1, "A B", 1.2999999999999998, 100.0, "Immediate Action"), (2, "", 1.0, None, "Hot Lead"),
         (3, None, 1.1, 50.5, "Hot Lead"), (4, '  quo"te, x ', 1.5, 1.0, "Immediate Action")], AUDIENCE)
    first = RN.write_run(df, scratch_dir, fmt=fmt)
    second = RN.write_run(df.limit(1), scratch_dir, fmt=fmt)
    assert first.row_count == 4 and second.row_count == 1
    manifest = RN.read_manifest(spark, scratch_dir).collect()
    assert {r.run_id for r in manifest} == {first.run_id, second.run_id}
    back = [tuple(r) for r in RN.read_run(spark, first.path).collect()]
    if fmt == "parquet":
        assert_same_rows(back, [tuple(r) for r in df.collect()])
    else:
        # CSV cannot tell an empty name from a missing one; everything else survives.
        assert_same_rows([r for r in back if r[0] != 2], [tuple(r) for r in df.collect() if r[0] != 2])
    assert RN.read_latest(spark, scratch_dir, fmt=fmt).count() == 1


def test_gate_names_every_empty_table(spark):
    tables = {
        "a": spark.range(3),
        "b": spark.range(0),
        "c": spark.range(0),
    }
    with pytest.raises(EmptySourceError) as err:
        require_non_empty(tables)
    assert "b" in str(err.value) and "c" in str(err.value) and err.value.empty == ("b", "c")
    assert require_non_empty({"a": spark.range(3)}).first().row_count == 3


def test_pipeline_publishes_the_audience(spark, scratch_dir):
    result = run_pipeline(spark, SF_SMALL, scratch_dir)
    assert_same_rows([tuple(r) for r in result.audience.collect()],
                     [tuple(r) for r in qualified_audience(spark, SF_SMALL).collect()])
    assert os.path.isdir(os.path.join(scratch_dir, "raw", "loan_information"))
    assert result.resolved_path and os.path.isdir(result.resolved_path)
    manifest = RN.read_manifest(spark, scratch_dir).collect()
    assert len(manifest) == 1 and manifest[0].row_count == result.run.row_count and not manifest[0].is_fallback
    again = run_pipeline(spark, SF_SMALL, scratch_dir)
    assert again.run.run_id != result.run.run_id
    assert RN.read_manifest(spark, scratch_dir).count() == 2


def test_empty_primary_falls_back_to_strict_link(spark, scratch_dir):
    empty = spark.createDataFrame([], AUDIENCE)
    run, rows = audience_with_fallback(empty, read_sources(spark, SF_SMALL), scratch_dir)
    assert run.is_fallback and "fallback-" in run.path
    got = rows.collect()
    assert got and all(r.is_fallback for r in got)
    run2, rows2 = audience_with_fallback(qualified_audience(spark, SF_SMALL), read_sources(spark, SF_SMALL),
                                         scratch_dir)
    assert not run2.is_fallback and not any(r.is_fallback for r in rows2.collect())
    # Any primary output outranks a fallback.
    assert RN.latest_run(RN.read_manifest(spark, scratch_dir), extension=".parquet").first().run_id == run2.run_id


def test_landing_round_trip_csv_and_inferred_read(spark, scratch_dir):
    from refilens.sources.landing import land_raw, raw_path, read_inferred, read_landed, register_sources

    src = read_sources(spark, SF_SMALL, raw=True)
    land_raw(src.by_name(), scratch_dir, fmt="csv")
    back = read_landed(spark, scratch_dir, "loan_information", "csv")
    assert back.schema == src.loans.schema
    assert back.count() == src.loans.count()
    inferred = read_inferred(spark, raw_path(scratch_dir, "loan_information"))
    assert inferred.columns == src.loans.columns
    assert dict(inferred.dtypes)["loan_id"] in ("bigint", "int")
    views = register_sources(spark, scratch_dir, "csv")
    assert set(views) == {"borrower_information", "loan_information", "market_equity", "borrower_engagement"}
    assert spark.table("loan_information").count() == src.loans.count()


def _copy_tables(spark, target, empty=()):
    src = read_sources(spark, SF_SMALL, raw=True)
    for name, df in src.by_name().items():
        (df.limit(0) if name in empty else df).write.parquet(os.path.join(target, f"{name}.parquet"))


def test_pipeline_stops_on_empty_sources_and_publishes_nothing(spark, scratch_dir):
    tables = os.path.join(scratch_dir, "tables")
    _copy_tables(spark, tables, empty=("market_equity", "borrower_engagement"))
    zone = os.path.join(scratch_dir, "zone")
    with pytest.raises(EmptySourceError) as err:
        run_pipeline(spark, tables, zone)
    assert set(err.value.empty) == {"market_equity", "borrower_engagement"}
    assert not os.path.exists(os.path.join(zone, "output"))
    assert not os.path.exists(os.path.join(zone, "manifest"))


def test_identity_failure_does_not_stop_the_run(spark, scratch_dir, monkeypatch):
    from refilens.plans import pipeline

    def broken(*_args, **_kwargs):
        raise RuntimeError("matching service unavailable")

    monkeypatch.setattr(pipeline.I, "resolve_identities", broken)
    result = run_pipeline(spark, SF_SMALL, scratch_dir)
    assert result.resolved_path is None
    assert result.run.row_count == qualified_audience(spark, SF_SMALL).count()


@pytest.mark.parametrize("fmt", ["parquet", "csv"])
def test_catalog_tables_can_be_declared_again(spark, scratch_dir, fmt):
    from refilens.sources.landing import land_raw, register_tables

    src = read_sources(spark, SF_SMALL, raw=True)
    land_raw(src.by_name(), scratch_dir, fmt=fmt)
    db = f"refi_{fmt}"
    first = register_tables(spark, scratch_dir, db, fmt)
    again = register_tables(spark, scratch_dir, db, fmt)
    assert first["loan_information"].schema == src.loans.schema
    assert again["loan_information"].count() == src.loans.count()
    assert spark.sql(f"SELECT count(*) AS n FROM {db}.borrower_engagement").first().n == src.engagement.count()
