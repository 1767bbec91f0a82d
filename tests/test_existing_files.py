"""Listing what an output folder holds."""

from pathlib import Path

from wattline.plans import storage


def test_every_file_but_the_record_is_listed(spark, tmp_path):
    names = ["B_D_2025-01-01_2025-01-02/B_D.csv", "_B_D_2025-01-01_2025-01-02/_B_D.csv", ".B/x y%20.csv", "loose.csv", "a/b/c.csv"]
    for name in [*names, f"{storage.RECORD}/status"]:
        Path(tmp_path, name).parent.mkdir(parents=True, exist_ok=True)
        Path(tmp_path, name).write_text("é\n", encoding="utf-8")
    Path(tmp_path, "empty").mkdir()
    for root in (str(tmp_path), f"file://{tmp_path}/"):
        assert sorted(map(tuple, storage.existing_files(spark, root).collect())) == sorted((n, 3) for n in names)
    assert storage.existing_files(spark, f"{tmp_path}/absent").count() == 0
