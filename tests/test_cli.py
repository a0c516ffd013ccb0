"""The command line runs the jobs on the active session."""

from shoplens import cli
from shoplens.plans import jobs


def test_etl_then_report(spark, sf_small, scratch_dir, capsys):
    assert cli.main(["etl", "--raw", sf_small, "--out", scratch_dir], spark) == 0
    assert "daily_overview" in capsys.readouterr().out
    assert jobs.read_stored_mart(spark, scratch_dir, "retention").count() > 0
    assert cli.main(["report", "--marts", scratch_dir], spark) == 0
    printed = capsys.readouterr().out
    assert "== kpis" in printed and "== retention" in printed


def test_every_job_command_runs(spark, sf_small, scratch_dir, capsys):
    import os

    from shoplens.sources import raw
    assert cli.main(["etl-csv", "--raw", sf_small, "--out", f"{scratch_dir}/csv"], spark) == 0
    assert sorted(os.listdir(f"{scratch_dir}/csv")) == ["category_sales", "daily_overview", "top_items"]
    assert cli.main(["export-bom", "--raw", sf_small, "--out", f"{scratch_dir}/bom"], spark) == 0
    assert len([f for f in os.listdir(f"{scratch_dir}/bom") if f.endswith(".csv")]) == 4
    assert cli.main(["catalog", "--raw", sf_small, "--database", "shoplens_cli"], spark) == 0
    assert spark.table("shoplens_cli.retention").count() > 0
    jobs.store_raw_events(spark, raw.load_events(spark, sf_small), f"{scratch_dir}/store", "first_load")
    assert cli.main(["refresh", "--store", f"{scratch_dir}/store", "--late", sf_small,
                     "--out", f"{scratch_dir}/marts"], spark) == 0
    assert jobs.read_stored_mart(spark, f"{scratch_dir}/marts", "daily_overview").count() > 0
    assert "row_count" in capsys.readouterr().out


def test_stream_command_processes_available_files(spark, sf_small, scratch_dir):
    import os
    import shutil

    from shoplens.plans import marts
    from shoplens.sources import raw
    from shoplens.streaming import marts as stream_marts
    os.makedirs(f"{scratch_dir}/in")
    shutil.copy(f"{sf_small}/shop_events.parquet", f"{scratch_dir}/in/a.parquet")
    assert cli.main(["stream", "--source", f"{scratch_dir}/in", "--mart", "retention",
                     "--work", f"{scratch_dir}/work", "--once"], spark) == 0
    got = stream_marts.read_stream_mart(spark, stream_marts.stream_marts()["retention"], f"{scratch_dir}/work")
    assert sorted(map(tuple, got.collect())) == sorted(map(tuple, marts.retention(raw.load_events(spark, sf_small)).collect()))
