"""Exports of real files and repeated exports into one folder. All rows are made up for the tests."""

import glob
import os

import pytest

from landing_rows import make_listing, make_readings
from test_workbook import package
from wattline import jobs
from wattline.operators.status import supported_listing
from wattline.operators.units import default_catalog
from wattline.plans import export, ledger, storage

HEADER = "building,device,timestamp,pointName,value\n"


def bundles(out_dir):
    return {os.path.relpath(p, out_dir): open(p, encoding="utf-8").read()
            for p in glob.glob(f"{out_dir}/*/*.csv") if "_wattline" not in p}


def cells(*texts):
    return "".join(f'<c t="inlineStr"><is><t>{t}</t></is></c>' for t in texts)


def test_folder_of_files_becomes_bundles(spark, tmp_path):
    inbox, out = tmp_path / "in [1]", tmp_path / "out"
    (inbox / "sub").mkdir(parents=True)
    (inbox / "a.CSV").write_text(HEADER + "B1,m1,2025-01-15T00:00:00,kW,1.5\n")
    (inbox / "long.csv").write_text(HEADER + "B2,m1,2025-01-15T00:00:00,kW,1.5,more\n")
    (inbox / "notes.txt").write_text("not listed")
    (inbox / "old.xls").write_bytes(b"no workbook")
    (inbox / "sub" / "deep.csv").write_text(HEADER + "B3,m1,2025-01-15T00:00:00,kW,1.5\n")
    rows = [("building", "device", "timestamp", "pointName", "value"),
            ("B4", "m2", "2025-01-15T00:00:00", "kWh", "7")]
    (inbox / "w.xlsx").write_bytes(package("".join(f"<row>{cells(*r)}</row>" for r in rows)))
    (inbox / "short.xlsx").write_bytes(package(f"<row>{cells('building', 'device')}</row>"))
    (inbox / "empty.csv").write_text("")
    (inbox / "_hidden.csv").write_text(HEADER + "B5,m1,2025-01-15T00:00:00,kW,1\n")
    whole = (inbox / "w.xlsx").read_bytes()
    (inbox / "torn.xlsx").write_bytes(whole[:700] + b"\xff\x00\xff" + whole[703:])
    lone = tmp_path / "lone.txt"
    lone.write_text("named, but of no known format")

    status = jobs.export_paths(spark, [str(inbox), str(lone), str(tmp_path / "gone.csv")], str(out))
    assert {os.path.basename(r.source_file): (r.reason, r.series) for r in status.collect()} == {
        "a.CSV": (None, 1), "long.csv": ("unreadable", 0), "old.xls": ("unreadable", 0),
        "w.xlsx": (None, 1), "short.xlsx": ("missing_columns", 0), "gone.csv": ("unreadable", 0),
        "empty.csv": ("unreadable", 0), "_hidden.csv": (None, 1), "torn.xlsx": ("unreadable", 0),
        "lone.txt": ("unsupported_format", 0)}
    written = bundles(out)
    assert written["B1_m1_2025-01-15_2025-01-15/B1_m1.csv"] == (
        '"timestamp","kW"\n"2025-01-15 00:15:00-08:00","1.5"\n')
    assert len(written) == 6


@pytest.fixture()
def deliver(spark, out_dir):
    def run(files, **options):
        listing = supported_listing(make_listing(spark, files))
        return {(r.source_file, r.building, r.device, r.superseded) for r in export.run_export(
            spark, make_readings(spark, files), listing, default_catalog(spark), out_dir,
            **options).collect()}
    return run


def reading(value="1", building="B"):
    return [(building, "m", "2025-01-15T00:00:00", "kW", value)]


def test_rejected_file_no_longer_supersedes(deliver):
    deliver({"b.csv": reading()})
    assert deliver({"a.csv": reading()}) == {("b.csv", "B", "m", False), ("a.csv", "B", "m", True)}
    assert deliver({"a.csv": reading(), "b.csv": reading("oops")}) == {("a.csv", "B", "m", False)}


def test_resumed_run_restores_a_truncated_file(deliver, out_dir):
    files = {"a.csv": reading(), "b.csv": reading(building="C")}
    deliver(files)
    before = bundles(out_dir)
    cut = os.path.join(out_dir, "B_m_2025-01-15_2025-01-15", "B_m.csv")
    kept = os.path.join(out_dir, "C_m_2025-01-15_2025-01-15", "C_m.csv")
    with open(cut, "w", encoding="utf-8") as f:
        f.write('"timestamp"')
    written_at = os.stat(kept).st_mtime_ns
    deliver(files, resume=True)
    assert bundles(out_dir) == before
    assert os.stat(kept).st_mtime_ns == written_at


def test_run_that_dies_keeps_the_earlier_audit(spark, deliver, out_dir, monkeypatch):
    first = deliver({"a.csv": reading()})

    def die(*args, **options):
        raise RuntimeError("lost")
    with monkeypatch.context() as patch:
        patch.setattr(storage, "write_text_files", die)
        with pytest.raises(RuntimeError, match="lost"):
            deliver({"a.csv": reading("2")})
    assert {(r.source_file, r.building, r.device, r.superseded)
            for r in export.current_audit(spark, out_dir).collect()} == first


def test_scans_report_their_files(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.001")
    for job, reason in ((jobs.scan_csv_texts, "unreadable"), (jobs.scan_workbooks, "unreadable"),
                        (jobs.coerce_numeric_values, "non_numeric_value")):
        rows = job(spark, folder)
        status = storage.reported_files(spark, job.__name__)
        assert rows.join(status.filter("not ok"), "source_file").isEmpty()
        assert set(status.filter("reason is not null").toPandas()["reason"]) <= {reason, "missing_columns"}
        assert not status.isEmpty()


def test_folders_follow_their_holder_through_deliveries(spark, deliver, out_dir):
    folder = "B_m_2025-01-15_2025-01-15"
    value = lambda: open(os.path.join(out_dir, folder, "B_m.csv"), encoding="utf-8").read().split('"')[-2]
    deliver({"a.csv": reading("1"), "b.csv": reading("2")})
    assert value() == "2"
    assert deliver({"b.csv": reading("oops")}, resume=True) == {("a.csv", "B", "m", False)}
    assert value() == "1"  # b.csv was rejected, and a.csv was not delivered again
    deliver({"c.csv": reading("3")})
    assert value() == "3"
    deliver({"a.csv": reading("1"), "c.csv": reading("4")}, resume=True)
    assert value() == "4"  # new content is written even by a resumed run
    moved = [("B", "m", "2025-02-01T00:00:00", "kW", "5")]
    assert deliver({"c.csv": moved}) == {("a.csv", "B", "m", False), ("c.csv", "B", "m", False)}
    assert value() == "1"


def test_folders_of_a_run_that_died_are_settled(spark, deliver, out_dir, monkeypatch):
    deliver({"a.csv": reading("1")})
    clean = bundles(out_dir)
    with monkeypatch.context() as patch:
        patch.setattr(ledger.Ledger, "compact", lambda self: None)
        append = ledger.Ledger.append

        def die(self, name, rows, run):
            if name == "files":
                raise RuntimeError("lost")
            append(self, name, rows, run)
        patch.setattr(ledger.Ledger, "append", die)
        with pytest.raises(RuntimeError, match="lost"):
            deliver({"b.csv": reading("2")})
    assert bundles(out_dir) != clean
    deliver({"x.csv": reading("oops")})
    assert bundles(out_dir) == clean


def test_record_is_compacted(spark, deliver, out_dir, monkeypatch):
    monkeypatch.setattr(ledger, "RUNS_KEPT", 2)
    deliver({"a.csv": reading("1"), "b.csv": reading("2")})
    deliver({"c.csv": reading("3", "C")})
    first = ledger.Ledger(spark, out_dir)
    assert not first.folder.endswith("0" * 20) and first.table("status").select("run").distinct().count() == 1
    assert deliver({"b.csv": reading("oops")}) == {("a.csv", "B", "m", False), ("c.csv", "C", "m", False)}
    assert '"1"' in bundles(out_dir)["B_m_2025-01-15_2025-01-15/B_m.csv"]
    assert ledger.stale_folders(spark, out_dir).count() == 0
