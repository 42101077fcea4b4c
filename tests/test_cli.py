from datetime import UTC, datetime
from pathlib import Path

import pytest

from tastemill import cli
from tests.support import collect_by_key


@pytest.fixture
def run(spark, out, monkeypatch):
    monkeypatch.setattr(cli, "build_session", lambda name: spark)
    # Skip cleanup: other tests share this process and may still read their staged data.
    monkeypatch.setattr(cli, "clear_staged", lambda session: None)
    return lambda *args: cli.main([*args, "--out", out.folder])


@pytest.mark.parametrize(
    ("text", "value"),
    [
        ("n=5", 5),
        ("shares=[0.7, 0, 0.3]", [0.7, 0, 0.3]),
        ("measure=cosine", "cosine"),
        ("at=2024-06-15", datetime(2024, 6, 15, tzinfo=UTC)),
        ("at=2024-06-15T02:00+02:00", datetime(2024, 6, 15, tzinfo=UTC)),
    ],
)
def test_parse_setting_infers_value_type(text, value):
    assert cli.parse_setting(text)[1] == value


def test_job_writes_tables_with_given_settings(run, sample_dir, out):
    run("train_latest", sample_dir, "--set", "n=2")
    recommendations = collect_by_key(
        out.table("latest_model").read(), "appid", "uid", "entries"
    )
    assert set(map(len, recommendations.values())) == {2}


def test_save_option_writes_result_table(run, sample_dir, out, capsys):
    run("app_counts", sample_dir, "--save", "counts", "--show", "1")
    assert out.table("counts").read().count() == 6
    assert "action_count" in capsys.readouterr().out


def test_readme_lists_every_job():
    readme = (Path(__file__).parent.parent / "README.md").read_text()
    assert [name for name in cli.discover_jobs() if f"`{name}`" not in readme] == []
