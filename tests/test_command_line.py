import pytest

from tillhouse.__main__ import main
from tillhouse.jobs import discover_jobs
from tillhouse.sinks.exports import Export


def test_list_prints_every_job_with_description(capsys):
    main(["list"])
    lines = capsys.readouterr().out.splitlines()
    assert [line.partition("(")[0] for line in lines[::2]] == list(discover_jobs())
    assert all(line.endswith(".") for line in lines[1::2])


def test_run_applies_options_and_exports_result(spark, tiny_shop, warehouse, tmp_path):
    export_path = str(tmp_path / "sample.csv")
    options = [
        "--target",
        warehouse.location,
        "--set",
        "fraction=0.5",
        "--export",
        export_path,
    ]
    main(["run", "sample_orders", tiny_shop, *options])
    sample_size = (
        warehouse.table("sample_orders").read().select("id").distinct().count()
    )
    assert Export(spark, export_path).read().count() == sample_size > 500


def test_run_rejects_unknown_option(capsys):
    with pytest.raises(SystemExit):
        main(["run", "order_totals", "anywhere", "--set", "colour=red"])
    assert "has no option colour" in capsys.readouterr().err


def test_compact_preserves_rows_and_prints_obsolete_folders(spark, warehouse, capsys):
    table = warehouse.table("t").replace(spark.range(2)).append(spark.range(3), mark=7)
    main(["compact", warehouse.location, "t"])
    assert sorted(capsys.readouterr().out.split()) == [
        f"{table.path}/commit_no={number}" for number in (1, 2)
    ]
    assert (table.read().count(), table.mark()) == (5, 7)
