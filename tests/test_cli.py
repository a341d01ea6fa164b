import pandas as pd
import pytest

from fleetlens import cli
from fleetlens.jobs import JOBS
from tests.support import append_input_rows, collect_rows


def test_passes_options_to_job_and_writes_result(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(cli, "build_session", lambda *_: spark)
    source = append_input_rows(
        tmp_path, driver=[("a", False), ("b", False), ("c", None)]
    )
    cli.main(
        [
            "real_driver_share",
            source,
            "--truncate",
            "--result",
            str(tmp_path / "result"),
        ]
    )
    assert collect_rows(pd.read_parquet(tmp_path / "result")) == [(3, 2, 66.0)]


def test_help_lists_every_job(capsys):
    with pytest.raises(SystemExit):
        cli.main(["--help"])
    help_text = capsys.readouterr().out
    assert all(name in help_text for name in JOBS)
