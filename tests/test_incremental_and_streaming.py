"""Incremental stores and streaming jobs end equal to the batch results."""

import uuid

from learnflow.config import Config
from learnflow.operators import features, incremental, profile
from learnflow.sources import EVENT_COLUMNS
from learnflow.sources.versioned import VersionedStore
from learnflow.streaming import jobs
from tests import logs

CFG = Config(pass_threshold=2)


def _rows(df):
    return sorted(tuple(r) for r in df.collect())


def _noting_reads(log, folder):
    """``log``, adding a file to ``folder`` whenever one of its batches of rows is read."""
    folder.mkdir()
    path = str(folder)

    def noted(frames):
        for f in frames:
            if len(f):
                open(f"{path}/{uuid.uuid4().hex}", "w").close()
            yield f

    return log.mapInPandas(noted, log.schema)


def test_profile_merge_in_batches_is_idempotent(spark, tmp_path):
    ev, sub = logs.events(spark), logs.submissions(spark)
    store = VersionedStore(spark, str(tmp_path / "state"))
    parts = [(logs.EDGE_EVENTS[:4], logs.EDGE_SUBMISSIONS[:3]), (logs.EDGE_EVENTS[4:9], logs.EDGE_SUBMISSIONS[3:]), (logs.EDGE_EVENTS[9:], [])]
    for i, (e, s) in enumerate(parts):
        assert incremental.merge_profile(store, str(i), logs.events(spark, e), logs.submissions(spark, s), CFG)
    assert not incremental.merge_profile(store, "1", logs.events(spark, parts[1][0]), logs.submissions(spark, parts[1][1]), CFG)
    assert _rows(incremental.stored_profile(store, CFG)) == _rows(profile.user_profile(ev, sub, CFG))


def test_streaming_daily_active_users_restart(spark, tmp_path):
    src = tmp_path / "src"
    rows = logs.EDGE_EVENTS
    store = VersionedStore(spark, str(tmp_path / "table"))
    for i, chunk in enumerate([rows[:6], rows[6:]]):
        logs.events(spark, chunk).coalesce(1).write.parquet(str(src / f"{i:04d}"))
        jobs.daily_active_users(jobs.read_log_stream(spark, str(src), EVENT_COLUMNS), store, str(tmp_path / "ck"))
    from learnflow.operators import activity

    assert _rows(store.read("daily")) == _rows(activity.daily_active_users(logs.events(spark)))


def test_alerts_read_each_arriving_batch_once(spark, tmp_path):
    for i, chunk in enumerate([logs.EDGE_EVENTS[:6], logs.EDGE_EVENTS[6:]]):
        logs.events(spark, chunk).coalesce(1).write.parquet(str(tmp_path / "src" / f"{i:04d}"))
    arriving = jobs.read_log_stream(spark, str(tmp_path / "src"), EVENT_COLUMNS)
    store = VersionedStore(spark, str(tmp_path / "alerts"))
    jobs.inactivity_alerts(_noting_reads(arriving, tmp_path / "reads"), store, str(tmp_path / "ck"), CFG)
    assert len(list((tmp_path / "reads").iterdir())) == 2
    gone = profile.user_profile(logs.events(spark), logs.submissions(spark), CFG).where("is_gone_user")
    assert _rows(store.read("alerts").select("user_id")) == _rows(gone.select("user_id"))


def test_early_features_read_older_rows_once_per_update(spark, tmp_path):
    # The last event is early: it moves the start of a learner whose window has closed.
    rows, answers = [*logs.EDGE_EVENTS, (2, 10, -100, "viewed")], logs.EDGE_SUBMISSIONS
    store = VersionedStore(spark, str(tmp_path / "features"))
    for i, (e, s) in enumerate([(7, 4), (12, 8), (13, 8)]):
        (e0, s0) = [(0, 0), (7, 4), (12, 8)][i]
        received = _noting_reads(logs.events(spark, rows[:e]).coalesce(1), tmp_path / f"reads-{i}")
        new = logs.events(spark, rows[e0:e]), logs.submissions(spark, answers[s0:s])
        assert incremental.update_features(store, str(i), received, logs.submissions(spark, answers[:s]), *new, CFG)
    assert len(list((tmp_path / "reads-2").iterdir())) == 1
    ev, sub = logs.events(spark, rows), logs.submissions(spark, answers)
    closed = features.starts(ev).where(f"start + {CFG.window_seconds} < {logs.BASE + 8640000}")
    assert _rows(store.read("features")) == _rows(features.early_features(ev, sub, CFG).join(closed.select("user_id"), "user_id"))
