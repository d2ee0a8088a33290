"""The streaming marts equal the batch marts, whatever the file split, and
resume without losing or double-counting files."""

import os
import time

import pandas as pd
import pyarrow.parquet as pq
import pytest

from farebox.operators.marts import mart_daily_kpis, mart_trip_summary
from farebox.plans import catalog
from farebox.streaming.daily_kpis import run_daily_kpis_stream, run_trip_summary_stream


def _rows(df):
    return sorted(map(tuple, df.collect()), key=str)


@pytest.mark.parametrize("run, mart", [(run_daily_kpis_stream, mart_daily_kpis), (run_trip_summary_stream, mart_trip_summary)])
def test_stream_equals_batch_and_resumes(spark, sf001, tmp_path, run, mart):
    landing = tmp_path / "landing"
    landing.mkdir()
    table = pq.read_table(f"{sf001}/trip_records.parquet")
    frame = table.to_pandas()
    first, second = frame.iloc[: len(frame) // 3], frame.iloc[len(frame) // 3 :]
    pd.DataFrame(first).to_parquet(landing / "part-000.parquet", index=False)
    zones = catalog.zones(spark, sf001)
    out, ckpt = str(tmp_path / "out"), str(tmp_path / "ckpt")
    run(spark, str(landing), zones, out, ckpt, max_files_per_trigger=1)
    # More files arrive; the same checkpoint resumes.
    for i in range(3):
        pd.DataFrame(second.iloc[i::3]).to_parquet(landing / f"part-{i + 1:03d}.parquet", index=False)
    # One of them was written a month ago; it counts all the same.
    month_ago = time.time() - 30 * 86400
    os.utime(landing / "part-002.parquet", (month_ago, month_ago))
    result = run(spark, str(landing), zones, out, ckpt, max_files_per_trigger=1)
    assert _rows(result) == _rows(mart(catalog.enrich_trips(spark, sf001)))
    # A rerun with nothing new changes nothing.
    again = run(spark, str(landing), zones, out, ckpt)
    assert _rows(again) == _rows(result)
