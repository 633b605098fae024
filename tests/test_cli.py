"""The command line runs a refresh and a feed update."""

import os

from ordermart.__main__ import main


def test_refresh_prints_report_and_grades(spark, sf0001, scratch, capsys):
    root = os.path.join(scratch, "warehouse")
    assert main(["refresh", "--sources", sf0001, "--root", root, "--tables", "stg_regions"], spark) == 0
    lines = capsys.readouterr().out.strip().splitlines()
    assert [ln.split("\t")[2] for ln in lines] == ["not_null", "unique", "not_null"]
    code = main(
        ["refresh", "--sources", sf0001, "--root", root, "--tables", "stg_regions", "--fail-on-error"], spark
    )
    failing = any(ln.endswith("\tfail") for ln in capsys.readouterr().out.splitlines())
    assert code == (1 if failing else 0)


def test_feed_update(spark, sf0001, scratch, capsys):
    root = os.path.join(scratch, "feed")
    assert main(["feed", "--sources", sf0001, "--root", root], spark) == 0
    first = capsys.readouterr().out
    assert main(["feed", "--sources", sf0001, "--root", root], spark) == 0
    assert capsys.readouterr().out == first
