"""End-to-end tests of the weekly CLI workflow using synthetic hospital data."""

import inspect

from bedcensus.cli import main
from bedcensus.plans.analyses import ANALYSES
from bedcensus.schema import CMS_HEADERS, HHS_FIELDS
from tests.support import hhs_row, write_csv


def test_create_load_report_and_query(spark, tmp_path, capsys):
    def run(command, *args, status=0):
        assert main([command, str(tmp_path / "warehouse"), *args], spark) == status
        captured = capsys.readouterr()
        return captured.err if status else captured.out.replace(" ", "")

    bed_metrics = {
        "adult_beds": "60",
        "ped_beds": "15",
        "adult_used": "20",
        "ped_used": "5",
    }
    hhs_path = write_csv(
        tmp_path / "week.csv", HHS_FIELDS, [hhs_row(0, "007", **bed_metrics)]
    )
    cms_row = {
        "Facility ID": "007",
        "Facility Name": "Alder",
        "ZIP Code": "1",
        "Hospital overall rating": "4",
    }
    cms_path = write_csv(tmp_path / "ratings.csv", CMS_HEADERS.values(), [cms_row])

    assert "no warehouse" in run("load-hhs", hhs_path, status=1)
    assert "|hospital_quality|quality_rating|int|false|0|0|" in run("create")
    assert "|hhs|1|loaded|2022-10-07|hospital_beds|1|0|0|0|" in run(
        "load-hhs", hhs_path
    )
    assert "does not exist" in run("load-hhs", f"{hhs_path}.gone", status=1)
    assert "bad_date" in run("load-cms", "yesterday", cms_path, status=1)
    assert "|cms|2|loaded|2022-07-01|hospitals|0|1|0|0|" in run(
        "load-cms", "2022-07-01", cms_path
    )
    assert run("log").count("|loaded|") == 4
    assert "|beds_by_quality|2022-10-07|1|" in run("report")
    assert "|0.25|4|007|" in run("show", "reports/2022-10-07/beds_by_quality")
    assert "|Alder|" in run(
        "sql",
        "SELECT hospital_name FROM hospitals WHERE hospital_pk = :id",
        "--param",
        "id=007",
    )
    assert "|007|1|20.0|" in run("analyse", "forecast_beds_used")
    assert "|4|1|0.25|0.25|" in run(
        "analyse", "box_stats_by_rating", "--as-of", "2022-10-07"
    )
    assert "/hospitals/write=" in run("stale")
    assert "week=2022-10-07" in run("export")
    assert "/errors/cms_quality_update_errors" in run("show")
    assert "|ok|1|0|0|" in run("check", "hhs", hhs_path) and "|missing_column|" in run(
        "check", "cms", hhs_path
    )
    assert "|outcome|" in run("retry")


def test_analyses_require_only_warehouse_inputs():
    parameters = (
        p
        for analysis in ANALYSES.values()
        for p in inspect.signature(analysis).parameters.values()
    )
    assert {p.name for p in parameters if p.default is p.empty} == {
        "hospitals",
        "beds",
        "quality",
        "as_of",
    }
