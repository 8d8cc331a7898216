import os

from compare import data_dir

from staylens.__main__ import main


def test_keywords_and_alternatives_from_the_command_line(spark, tmp_path, capsys):
    folder = data_dir("sf0.001")
    main(["keywords", folder, str(tmp_path / "kw"), "--neighbourhood", "Quarry Terrace"])
    main(["alternatives", folder, str(tmp_path / "alt"), "1144813", "2026-07-08", "10", "5", "10"])
    out = capsys.readouterr().out
    assert "100 rows written" in out
    parts = [f for f in os.listdir(tmp_path / "kw") if f.startswith("part-")]
    assert len(parts) == 1
