"""Tests for the command-line interface."""

from __future__ import annotations

from pathlib import Path

import pytest

from aislemap import cli
from tests.support import DAY, make_categories, click, item, rows_of, write_tables


def test_list_prints_every_job_with_description(capsys):
    cli.main(["list"])
    lines = capsys.readouterr().out.splitlines()
    assert [line.split()[0] for line in lines] == sorted(cli.find_jobs())
    assert all(line.endswith(".") for line in lines)


def test_readme_lists_every_job():
    readme = (Path(__file__).parents[1] / "README.md").read_text(encoding="utf-8")
    assert [name for name in cli.find_jobs() if f"`{name}`" not in readme] == []


def test_run_applies_day_and_options_and_saves_output(spark, tmp_path, out):
    log = [click("new app", version="10.0", pt=DAY - 1), click("too late")]
    data_dir = write_tables(tmp_path / "in", search_log=log)
    io_args = ["--data", data_dir, "--out", out.root.path, "--save-as", "scores"]
    cli.main(
        [
            "run",
            "query_item_scores",
            "--day",
            str(DAY - 1),
            "--numeric-versions",
            *io_args,
        ]
    )
    assert rows_of(out.table("scores").read(), "key_word") == [("new app",)]


def test_run_accepts_dictionary_from_external_segmenter(spark, tmp_path, out):
    partition_dir = tmp_path / "delivery" / "corpus=query" / f"pt={DAY}"
    partition_dir.mkdir(parents=True)
    (partition_dir / "out.txt").write_text(
        "loading\n1\t1\t奶粉\t奶粉\t奶粉:1.0\n", encoding="utf-8"
    )
    data_dir = write_tables(
        tmp_path / "in",
        search_log=[click("奶粉")],
        item_snapshot=[item(1, 100)],
        category_snapshot=make_categories(),
    )
    io_args = ["--data", data_dir, "--out", out.root.path]
    cli.main(
        [
            "run",
            "segmenter_output_load",
            *io_args,
            "--delivery",
            str(tmp_path / "delivery"),
        ]
    )
    scoring_args = [
        "--day",
        str(DAY),
        "--dictionary",
        out.path("query_segments"),
        "--save-as",
        "result",
    ]
    cli.main(["run", "predict_query_categories", *io_args, *scoring_args])
    predicted = rows_of(out.table("result").read(), "term_query", "cate_id")
    assert predicted == [("奶粉", 1), ("奶粉", 10), ("奶粉", 100)]


@pytest.mark.parametrize(
    ("arguments", "complaint"),
    [
        (["daily_run", "--out", "x"], "needs --day"),
        (["daily_run", "--day", "20240722"], "needs --out"),
        (["daily_run", "--day", "20240231"], "not a day"),
        (["late_log_report", "--numeric-versions"], "takes no options"),
    ],
)
def test_run_rejects_invalid_arguments(capsys, arguments, complaint):
    with pytest.raises(SystemExit):
        cli.main(["run", *arguments, "--data", "x"])
    assert complaint in capsys.readouterr().err
