"""End-to-end CLI tests, from the publisher's page to the marts. A local directory simulates the publisher's site."""

from datetime import datetime

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tests.support import TRIP_TYPES, make_arrow_table, make_trip, zip_bytes
from triplake.cli import main
from triplake.cli.commands import STREAMS
from triplake.schemas import YELLOW_RAW_TYPES
from triplake.sources import storage
from triplake.workspace import get_work_root


@pytest.fixture
def site(tmp_path):
    site_dir = tmp_path / "site"
    site_dir.mkdir()
    files = [site_dir / f"yellow_tripdata_2024-0{month}.parquet" for month in (1, 2)]
    for file in files:
        pq.write_table(
            make_arrow_table(
                [make_trip(), make_trip(), make_trip(vendorid=5)], YELLOW_RAW_TYPES
            ),
            file,
        )
    (site_dir / "index.html").write_text(
        "".join(f'<a href="{file.as_uri()}">' for file in files)
    )
    (site_dir / "zones.csv").write_text(
        "id,borough,zone,service\n1,North,Park,Core\n2,South,Dock,Outer\n"
    )
    (site_dir / "zones.zip").write_bytes(zip_bytes([("zones.shp", b"shapes")]))
    return site_dir.as_uri()


@pytest.fixture
def run(spark, tmp_path):
    """Return a function that runs a command on a new lake, named after the test, and returns its exit code."""
    return lambda *args: main(
        [*args, "--lake", str(tmp_path / "lake"), "--name", tmp_path.name.lower()]
    )


def ingest_and_load_zones(run, site):
    urls = ("--lookup-url", f"{site}/zones.csv", "--archive-url", f"{site}/zones.zip")
    assert run("ingest-zones", *urls, "--schemes", "file") == run("load-zones") == 0


def test_jobs_accept_trailing_slash_in_prefix_and_clean_up_work_dir(spark, run, site):
    before = storage.children(spark, get_work_root(spark))
    scheme_args = ("--schemes", "file")
    prefix_args = ("--prefix", "./trips/")
    zone_urls = (
        "--lookup-url",
        f"{site}/zones.csv",
        "--archive-url",
        f"{site}/zones.zip",
    )
    assert (
        run("ingest-zones", *zone_urls, *scheme_args, *prefix_args)
        == run("load-zones", *prefix_args)
        == 0
    )
    assert (
        run(
            "ingest-trips",
            "--page-url",
            f"{site}/index.html",
            "--year",
            "2024",
            *scheme_args,
            *prefix_args,
        )
        == 0
    )
    assert run("trusted", "--month", "2024-01", *prefix_args) == run("deliver") == 0
    assert (
        run(
            "build-year",
            "--year",
            "2024",
            "--page-urls",
            f"{site}/index.html",
            *scheme_args,
        )
        == 0
    )
    assert storage.children(spark, get_work_root(spark)) == before


def test_every_streaming_job_populates_its_tables(run, site, tmp_path):
    feeds = {
        "trips": make_arrow_table(
            [make_trip()] * 3 + [make_trip(pickup=None)], TRIP_TYPES
        ),
        "links": pa.Table.from_pylist(
            [
                {
                    "page_id": 1,
                    "page_url": "u",
                    "fetched_at": datetime(2024, 1, 1),
                    "html": "<a href=x.parquet>",
                }
            ]
        ),
    }
    for name, table in feeds.items():
        pq.write_to_dataset(table, tmp_path / name)
    ingest_and_load_zones(run, site)
    for job in STREAMS:
        feed_dir = tmp_path / (job if job in feeds else "trips")
        assert (
            run(
                "stream",
                job,
                "--feed",
                str(feed_dir),
                "--checkpoints",
                str(tmp_path / "progress"),
            )
            == 0
        )
    assert (
        len(
            {
                file.parent.parent
                for file in tmp_path.glob("lake/*/*/live_*/*/*.parquet")
            }
        )
        == 9
    )


def test_lists_and_runs_builtin_queries(spark, folders, capsys):
    with pytest.raises(SystemExit):
        main(["query", "--help"])
    assert "stratified_trip_sample" in capsys.readouterr().out
    assert main(["query", "quality_anomalies", "--data-dir", folders["sf0.001"]]) == 0
    assert "passenger_count" in capsys.readouterr().out


def test_pipeline_end_to_end(spark, site, tmp_path):
    def run(*args):
        lake_args = (
            "--lake",
            str(tmp_path / "lake"),
            "--name",
            "cli",
            "--analytics-database",
            "cli_marts",
        )
        return main([*args, *lake_args])

    def run_report(*args):
        assert run(*args, "--output", str(tmp_path / args[0])) == 0
        return pq.read_table(tmp_path / args[0]).to_pylist()

    scheme_args = ("--schemes", "file")
    assert (
        run(
            "ingest-trips",
            "--page-url",
            f"{site}/absent.html",
            "--year",
            "2024",
            *scheme_args,
            "--attempts",
            "1",
        )
        == 1
    )
    assert (
        run(
            "ingest-trips",
            "--page-url",
            f"{site}/index.html",
            "--year",
            "2024",
            *scheme_args,
        )
        == 0
    )
    assert (
        run(
            "ingest-zones",
            "--lookup-url",
            f"{site}/zones.csv",
            "--archive-url",
            f"{site}/zones.zip",
            *scheme_args,
        )
        == 0
    )
    for step in (
        ["setup"],
        ["load-zones"],
        ["backfill"],
        ["trusted", "--month", "2024-01"],
        ["quarantine"],
    ):
        assert run(*step) == 0
    assert spark.table("cli.yellow_tripdata").count() == 6
    assert spark.table("trusted_cli.yellow_tripdata_quarantine").count() == 3

    assert [(row["job"], row["problem"]) for row in run_report("problems")] == [
        ("trips", "no_page")
    ]
    assert {row["n_rows"] for row in run_report("profile")} == {6}
    rule_results = run_report("quality", "--rulesets", "anomalies")
    assert [
        (row["column_name"], row["n_failed"])
        for row in rule_results
        if not row["passed"]
    ] == [("vendorid", 3)]
    assert sorted(
        (row["n_before"], row["n_after"]) for row in run_report("compact")
    ) == [(3, 2), (6, 2)]
    assert run("deliver") == 0

    spark.sql("DROP TABLE cli_marts.summarized_trip_cost")
    sql = "SELECT sum_total_amount FROM IDENTIFIER(:cost) WHERE partition_dt = :month"
    sql_args = (
        "--input",
        "cost=cli_marts.summarized_trip_cost",
        "--argument",
        "month=2024-02",
    )
    assert run_report("sql", sql, *sql_args) == [{"sum_total_amount": 25.0}]
    spark.sql("DROP TABLE cli.yellow_tripdata")
    assert (
        run(
            "sql",
            "SELECT count(*) FROM IDENTIFIER(:raw)",
            "--input",
            "raw=cli.yellow_tripdata",
        )
        == 0
    )


def test_rejects_malformed_month_before_starting_spark(capsys):
    with pytest.raises(SystemExit):
        main(["trusted", "--lake", "unused", "--month", "2024-1"])
    assert "expected YYYY-MM" in capsys.readouterr().err
