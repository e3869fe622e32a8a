"""The employment history jobs against a plain-Python model of the same changes."""

import datetime as _dt

import pytest
from pyspark.sql import functions as F

from lanewise import workspace
from lanewise.operators import changes, history
from lanewise.plans import employment_jobs as J
from tests.conftest import data_dir
from tests.history_model import Conflict, Model

UTC = _dt.timezone.utc


def _rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def _model(tables):
    """The model over every batch, or up to the batch before the first conflicting one."""
    try:
        return Model(tables), None
    except Conflict as stop:
        return Model(tables, until=stop.args[0] - 1), stop.args[0]


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def built(request, spark):
    tables = data_dir(request.param)
    model, stopped_at = _model(tables)
    until = None if stopped_at is None else stopped_at - 1
    return tables, J.build_history(spark, tables, until=until), model, until


def _last(model):
    return model.versions[-1][0]


def test_conflicting_batch_stops_the_job(spark, built):
    tables, _, model, until = built
    if until is None:
        pytest.skip("no batch holds two different rows for one key")
    table = J.build_history(spark, tables)
    assert isinstance(table.stopped, changes.ConflictingSourceRows)
    assert table.latest_version() == until
    with pytest.raises(changes.ConflictingSourceRows):
        J.employment_current(spark, tables)


def test_every_version_reads_as_the_model(built):
    _, table, model, _ = built
    for version in range(0, _last(model) + 1):
        assert _rows(table.as_of(version)) == model.rows(version), version


def test_sizes_of_every_version(built):
    _, table, model, _ = built
    sizes = {r["version"]: r for r in table.version_sizes().collect()}
    added = {r["version"]: r["rows_added"] for r in table.history().collect()}
    assert set(sizes) == set(range(_last(model) + 1))
    for version, r in sizes.items():
        assert r["row_count"] == len(model.rows(version))
        assert r["rows_written"] == added[version]
        assert (r["bytes_written"] > 0) == (added[version] > 0)


def test_history_counts_and_order(built):
    _, table, model, _ = built
    got = [tuple(r) for r in table.history().collect()]
    want = [(v, ts.astimezone(UTC).replace(tzinfo=None), op, a, r)
            for v, ts, op, a, r in sorted(model.versions, reverse=True)]
    got = [(v, ts.replace(tzinfo=None) if ts.tzinfo is None else ts.astimezone(UTC).replace(tzinfo=None), op, a, r)
           for v, ts, op, a, r in got]
    assert [g[0] for g in got] == list(range(_last(model), -1, -1))
    assert [(g[0], g[2], g[3], g[4]) for g in got] == [(w[0], w[2], w[3], w[4]) for w in want]


def test_version_changes(built):
    _, table, model, _ = built
    for version in [v for v in (2, 4, 9, 11) if v <= _last(model)]:
        assert _rows(table.changes(version)) == model.changes(version), version


def test_as_of_timestamp_picks_latest_at_or_before(built):
    _, table, model, _ = built
    t = _dt.datetime(2024, 3, 15, tzinfo=UTC)
    expected = max(v for v, ts, *_ in model.versions if ts <= t)
    assert table.version_at("2024-03-15") == expected
    assert _rows(table.as_of_timestamp("2024-03-15")) == model.rows(expected)
    with pytest.raises(history.VersionError):
        table.version_at("2023-12-31")
    with pytest.raises(history.VersionError):
        table.as_of(99)


def test_retention_preview(built):
    _, table, model, _ = built
    now = _dt.datetime(2024, 4, 20, tzinfo=UTC)
    got = _rows(table.retention_preview("Line_Number", 168, now))
    assert got == model.retired(now - _dt.timedelta(hours=168))


def test_restore_then_compact_keep_every_version(spark, built):
    tables, _, model, until = built
    table = J.build_history(spark, tables, until=until)
    last = _last(model)
    assert table.restore(1) == last + 1
    assert _rows(table.current()) == model.rows(1)
    assert table.current().columns == J.schemas.EMPLOYMENT_COLUMNS
    files_before = table.file_profile().count()
    assert table.compact() == last + 2
    assert table.file_profile().count() < files_before
    assert _rows(table.current()) == model.rows(1)
    for version in [v for v in (0, 5, 7, 12) if v <= last]:
        assert _rows(table.as_of(version)) == model.rows(version), version


def test_purge_guard_and_result(spark, built):
    tables, _, model, until = built
    table = J.build_history(spark, tables, until=until)
    with pytest.raises(history.RetentionGuard):
        table.purge(5, "2024-05-01T00:00:00+00:00")
    now = _dt.datetime(2024, 5, 1, tzinfo=UTC)
    expired = model.retired(now)
    result = table.purge(0, now, guard=False)
    assert result["purged"] == len(expired)
    assert table.purge(0, now, guard=False)["purged"] == 0
    assert result["oldest_readable_version"] == max(r[2] for r in expired)
    assert _rows(table.current()) == model.rows(_last(model))
    assert [r[0] for r in table.history().collect()] == list(range(_last(model), -1, -1))
    with pytest.raises(history.VersionError):
        table.as_of(result["oldest_readable_version"] - 1)


def test_a_stopped_purge_loses_no_current_row(spark, monkeypatch):
    path, now = workspace.new_run_dir(spark, "stopped-purge"), _dt.datetime(2024, 5, 1, tzinfo=UTC)
    rows = spark.range(6).select(F.col("id").alias("k"))
    table = history.VersionedTable.create(spark, path, rows, committed_at=_dt.datetime(2024, 1, 1, tzinfo=UTC))
    table.delete_keys(rows.where("k < 2"), "k", _dt.datetime(2024, 1, 2, tzinfo=UTC))

    def stop(*_):
        raise KeyboardInterrupt

    with monkeypatch.context() as patched:
        patched.setattr(workspace, "_rename", stop)
        with pytest.raises(KeyboardInterrupt):
            table.purge(0, now, guard=False)
    reopened = history.VersionedTable(spark, path)
    assert sorted(r["k"] for r in reopened.current().collect()) == [2, 3, 4, 5]
    with pytest.raises(history.VersionError):
        reopened.as_of(0)
    assert reopened.purge(0, now, guard=False)["purged"] == 0


def test_batch_audit(spark, built):
    tables = built[0]
    model = Model(tables, skip_conflicts=True)
    got = sorted(tuple(r) for r in J.change_batch_audit(spark, tables).collect())
    assert got == sorted(model.audit)


def test_small_files_merge_and_every_version_reads_as_before(spark, built):
    tables, _, model, until = built
    report = {r["version"]: r for r in J.compaction_after_loads(spark, tables).collect()}
    added = sum(a for v, _, _, a, _ in model.versions if v)
    assert set(report) == {v for v, *_ in model.versions if v}
    assert all(r["files"] <= 5 and r["row_count"] == len(model.rows(v)) for v, r in report.items())
    assert sum(r["rows_rewritten"] for r in report.values()) <= 4 * added
    table = J.build_history(spark, tables, until=until, after=lambda table, version: table.merge_small_files())
    for version in range(_last(model) + 1):
        assert _rows(table.as_of(version)) == model.rows(version), version
    assert _rows(table.changes(min(9, _last(model)))) == model.changes(min(9, _last(model)))
    now = _dt.datetime(2024, 5, 1, tzinfo=UTC)
    assert table.purge(0, now, guard=False)["purged"] == len(model.retired(now))
    assert table.purge(0, now, guard=False)["purged"] == 0
    assert _rows(table.current()) == model.rows(_last(model))
    assert table.merge_small_files() == 0


def test_a_stopped_merge_loses_and_doubles_nothing(spark, monkeypatch):
    for stop_at in ("_rename", "_set_aside_merged"):
        path = workspace.new_run_dir(spark, "stopped-merge")
        table = history.VersionedTable.create(spark, path, spark.range(3).select(F.col("id").alias("k")))
        for i in range(1, 4):
            table.insert(spark.range(10 * i, 10 * i + 4).select(F.col("id").alias("k")))
        want = _rows(table.current())

        def stop(*_):
            raise KeyboardInterrupt

        with monkeypatch.context() as patched:
            patched.setattr(workspace if stop_at == "_rename" else history.VersionedTable, stop_at, stop)
            with pytest.raises(KeyboardInterrupt):
                table.merge_small_files()
        assert _rows(history.VersionedTable(spark, path).current()) == want


def test_changes_of_purged_versions_raise(spark):
    path = workspace.new_run_dir(spark, "purged-changes")
    rows = spark.range(6).select(F.col("id").alias("k"))
    table = history.VersionedTable.create(spark, path, rows, committed_at=_dt.datetime(2024, 1, 1, tzinfo=UTC))
    table.delete_keys(rows.where("k < 2"), "k", _dt.datetime(2024, 1, 2, tzinfo=UTC))
    table.insert(rows.where("k = 1"), _dt.datetime(2024, 1, 3, tzinfo=UTC))
    counts = {r["version"]: r["rows_added"] + r["rows_removed"] for r in table.history().collect()}
    assert {v: table.changes(v).count() for v in counts} == counts
    table.purge(0, _dt.datetime(2024, 5, 1, tzinfo=UTC), guard=False)
    assert table.changes(2).count() == counts[2]
    for version in (0, 1):
        with pytest.raises(history.VersionError):
            table.changes(version)


def test_a_follower_receives_every_change_once(spark, built):
    tables, _, model, _ = built
    found = J.employment_change_feed(spark, tables).collect()
    times = {v: ts for v, ts, *_ in model.versions}
    assert {(r["version"], history.collected_instant(r["committed_at"])) for r in found} == {
        (v, times[v].astimezone(UTC)) for v, _, _, a, r in model.versions if a + r}
    for version in times:
        got = sorted((tuple(r)[2:] for r in found if r["version"] == version), key=repr)
        assert [tuple(g[:9]) for g in got] == [tuple(w[:9]) for w in model.changes(version)], version
