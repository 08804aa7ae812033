"""Streaming jobs, stopped and restarted, end where the batch jobs end."""

import os

import pytest
from pyspark.sql import functions as F

from gapmap.operators import aggregates as A
from gapmap.operators import cleaning as CL
from gapmap.operators.filtering import default_filter
from gapmap.streaming import feeds
from tests.compare import assert_same


@pytest.fixture(scope="module")
def landed(spark, small_dir, tmp_path_factory):
    """The export landed as files in two waves, for two runs on one checkpoint."""
    root = tmp_path_factory.mktemp("feed")
    raw = spark.read.parquet(os.path.join(small_dir, "demand_export.parquet"))
    cut = raw.agg(F.percentile_approx("exported_at", 0.5)).first()[0]
    waves = [raw.where(F.col("exported_at") <= cut), raw.where(F.col("exported_at") > cut)]
    return raw, waves, str(root)


def _run_in_waves(spark, raw, waves, root, job):
    landing = os.path.join(root, "landing")
    for n, wave in enumerate(waves):
        wave.repartition(3).write.parquet(os.path.join(landing, f"wave-{n}"))
        stream = feeds.file_stream(spark, os.path.join(landing, "*"), raw.schema, max_files_per_trigger=2)
        job(stream)


def test_ingest_survives_restart(spark, landed):
    raw, waves, root = landed
    base = os.path.join(root, "ingest")
    table, quarantine, ckpt = (os.path.join(base, x) for x in ("clean", "quarantine", "ckpt"))
    _run_in_waves(spark, raw, waves, base, lambda s: feeds.ingest(s, table, quarantine, ckpt))
    keep = ("row_id", "export_file", "exported_at")
    want = CL.clean_bookings(raw, day_mode=CL.NUMERIC, keep=keep)
    assert_same(feeds.appended_output(spark, table).toPandas(), want.toPandas())
    assert feeds.appended_output(spark, quarantine).count() == CL.quarantine(raw).count()


def test_ingest_stores_no_batch_in_memory(spark, landed, monkeypatch):
    raw, waves, root = landed
    base, unstored = os.path.join(root, "unstored"), []
    cached = spark._jsparkSession.sharedState().cacheManager()
    monkeypatch.setattr(feeds, "_write_batch", lambda *_: unstored.append(cached.isEmpty()))
    _run_in_waves(spark, raw, waves[:1], base, lambda s: feeds.ingest(s, "clean", "quarantine", os.path.join(base, "ckpt")))
    assert unstored and all(unstored)


def test_kpis_stream_locates_no_cells(spark, landed, monkeypatch):
    raw, waves, root = landed
    base = os.path.join(root, "no-cells")
    out, want = os.path.join(base, "out"), A.kpis(default_filter(CL.clean_bookings(waves[0]))).toPandas()
    monkeypatch.setattr(CL, "with_hex_cell", lambda points: pytest.fail("the headline needs no cells"))
    _run_in_waves(spark, raw, waves[:1], base, lambda s: feeds.kpis_stream(s, out, os.path.join(base, "ck")))
    assert_same(feeds.latest_answer(spark, out).toPandas(), want)


def test_export_hour_totals_stream(spark, landed):
    raw, waves, root = landed
    base = os.path.join(root, "hours")
    out = os.path.join(base, "out")
    _run_in_waves(spark, raw, waves, base, lambda s: feeds.export_hour_totals_stream(s, out, os.path.join(base, "ck")))
    got = feeds.latest_answer(spark, out).toPandas()
    pdf = CL.classify_export(raw, day_mode=CL.NUMERIC, keep=("exported_at",)).toPandas()
    pdf["w"] = pdf.exported_at.dt.floor("h")
    kept = pdf.reject_reason.isna()
    want = pdf.assign(k=kept, b=pdf.total_bookings.where(kept, 0)).groupby("w").agg(
        rows_read=("k", "size"), rows_kept=("k", "sum"), bookings_kept=("b", "sum")
    )
    got = got.set_index("window_start").sort_index()
    assert list(got.index) == list(want.index)
    assert list(got.rows_read) == list(want.rows_read) and list(got.bookings_kept) == list(want.bookings_kept)
    assert list(got.rows_kept) == list(want.rows_kept)
