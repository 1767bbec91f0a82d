"""Files that become bundles as notices of them arrive. All files are made up for the tests."""

import glob
import os
from datetime import datetime, timedelta

import pytest

from wattline import jobs
from wattline.operators.units import default_catalog
from wattline.plans import export
from wattline.streaming import landing

HEADER = "building,device,timestamp,pointName,value\n"
START = datetime(2025, 2, 1, 12)


def line(building, value):
    return f"{building},m1,2025-01-15T00:00:00,kW,{value}\n"


FILES = {"b.csv": HEADER + line("B1", 2), "a.csv": HEADER + line("B1", 1), "empty.csv": "",
         "_hidden.csv": HEADER + line("B2", 3), "torn.xlsx": "no workbook", "c.csv": HEADER + line("B3", 4)}


def bundles(out_dir):
    return {os.path.relpath(p, out_dir): open(p, encoding="utf-8").read() for p in glob.glob(f"{out_dir}/*/*.csv")}


def test_a_stopped_stream_ends_as_one_run_over_all_files(spark, tmp_path, monkeypatch):
    inbox, notices = tmp_path / "inbox", str(tmp_path / "notices")
    inbox.mkdir()
    for name, text in FILES.items():
        (inbox / name).write_text(text)

    def land(*names):
        spark.createDataFrame([(str(inbox / n), START + timedelta(hours=list(FILES).index(n))) for n in names],
                              landing.NOTICE_SCHEMA).coalesce(1).write.mode("append").parquet(notices)

    def run():
        return landing.stream_delivered_files(landing.notice_stream(spark, notices), default_catalog(spark),
                                              str(tmp_path / "out"), str(tmp_path / "progress"))

    land("b.csv", "empty.csv", "_hidden.csv")
    run()
    land("a.csv", "torn.xlsx", "c.csv")
    with monkeypatch.context() as patch:  # the run dies after it has written, before it is recorded
        def die(*_):
            raise RuntimeError("stopped")
        patch.setattr(landing, "_append_batch", die)
        with pytest.raises(Exception, match="stopped"):
            run()
    found = {os.path.basename(r.source_file): r for r in run().collect()}

    whole = jobs.export_paths(spark, [str(inbox)], str(tmp_path / "once"))
    expected = {os.path.basename(r.source_file): r for r in whole.collect()}
    assert found.keys() == expected.keys() == FILES.keys()
    for i, name in enumerate(FILES):
        columns = ("ok", "reason", "folders", "data_rows")
        assert [found[name][c] for c in columns] == [expected[name][c] for c in columns]
        assert found[name].landed_at == START + timedelta(hours=i)
    assert bundles(tmp_path / "out") == bundles(tmp_path / "once") != {}
    assert export.current_audit(spark, str(tmp_path / "out")).count() == 4


def test_no_notices(spark, tmp_path):
    (tmp_path / "notices").mkdir()
    stream = landing.notice_stream(spark, str(tmp_path / "notices"))
    assert landing.stream_delivered_files(stream, default_catalog(spark), str(tmp_path / "out"),
                                          str(tmp_path / "progress")).count() == 0
