import pytest

from cabstand.cli import main
from cabstand.jobs.reissues import read_current_trips
from cabstand.plans import demand
from cabstand.session import overriding
from cabstand.sources.stored_table import StoredTable
from cabstand.sources.tables import read_raw, read_trips
from tests.building import trip, write_tables
from tests.comparing import assert_rows, rows
from tests.test_sources import ENVIRONMENT


@pytest.fixture
def run(spark, capsys):
    def run_command(*args: str, **options: object) -> str:
        main([*args, *(f"--{name}={value}" for name, value in options.items())], spark)
        return capsys.readouterr().out

    return run_command


def test_report_runs_and_figures(run, awkward_csv, tmp_path):
    inputs = {name: f"{awkward_csv}/{name}" for name in ("yellow", "green")}
    inputs["zones"] = f"{awkward_csv}/zones.csv"
    stdout = run("report", "--multiline", **inputs, output=tmp_path, stamp="today")
    assert (
        "dropoff_service_zone" in stdout
        and f"published {tmp_path}/cw_out_today" in stdout
    )
    assert run("runs", root=tmp_path) == "today: 16 datasets finished\n"
    stdout = run("figures", root=tmp_path, stamp="today", output=tmp_path / "points")
    assert "task8/yellow_trimmed" in stdout
    assert "half_sample" in run(
        "check", root=tmp_path, stamp="today", output=tmp_path / "half"
    )
    assert "task" not in run("compare", root=tmp_path, old="today", new="today")


def test_report_commands_use_object_store_buckets_from_env(
    run, spark, awkward_csv, tmp_path, monkeypatch
):
    for name, value in ENVIRONMENT.items():
        monkeypatch.setenv(name, value)
    # Mount local directories as buckets to exercise S3A paths and config without network requests.
    mounts = {
        "fs.s3a.impl": "org.apache.hadoop.fs.viewfs.ViewFileSystemOverloadScheme",
        "fs.viewfs.mounttable.deliveries.link./in": f"file://{awkward_csv}",
        "fs.viewfs.mounttable.reports.link./out": f"file://{tmp_path}",
        "mapreduce.outputcommitter.factory.scheme.s3a": "",
    }
    input_keys = {"yellow": "in/yellow", "green": "in/green", "zones": "in/zones.csv"}
    with overriding(spark, mounts):
        stdout = run(
            "report", "--object-store", **input_keys, output="out", stamp="today"
        )
        assert "published s3a://reports/out/cw_out_today" in stdout
        assert (
            run("runs", "--object-store", root="out") == "today: 16 datasets finished\n"
        )
        run("figures", "--object-store", root="out", stamp="today", output="out/points")
    assert (tmp_path / "points" / "_SUCCESS").exists()
    checkpoint_hadoop_conf = spark.sparkContext._jsc.hadoopConfiguration()
    assert (
        checkpoint_hadoop_conf.get("fs.s3a.bucket.reports.endpoint")
        == "store.invalid:9000"
    )


def test_ingest_reads_real_files(run, tmp_path):
    (tmp_path / "raw").mkdir()
    (tmp_path / "raw" / "odd.csv").write_text("a,b\n1,2\n1,2,3\n")
    stdout = run("ingest", csv=tmp_path / "raw", output=tmp_path / "ingested")
    assert "unknown_layout" in stdout and "wrong_field_count" in stdout


def test_incremental_loads_report_new_data(run, tmp_path):
    data_dir = write_tables(tmp_path, [trip()], [trip("2023-02-01 10:00:00")])
    for n_months, status in ((2, "merged"), (0, "already merged")):
        assert f"of {n_months} months" in run(
            "load", data=data_dir, table=tmp_path / "trips"
        )
        stdout = run(
            "merge-counts", data=data_dir, table=tmp_path / "counts", delivery="winter"
        )
        assert stdout == f"winter: {status}\n"


def test_stream_processes_all_input_files(
    run, spark, awkward_tables, awkward_csv, tmp_path
):
    input_dirs = {service: str(tmp_path / service) for service in ("yellow", "green")}
    for service, input_dir in input_dirs.items():
        read_raw(spark, awkward_tables, service).repartition(2).write.parquet(input_dir)
    with pytest.raises(SystemExit, match="needs --zones"):
        run("stream", "borough-counts", **input_dirs, output=tmp_path / "job")
    options = input_dirs | {
        "output": tmp_path / "job",
        "zones": f"{awkward_csv}/zones.csv",
    }
    run("stream", "borough-counts", "--files-per-batch=1", **options)
    table = StoredTable(spark, str(tmp_path / "job" / "table"))
    assert len(table.commits()) == 2
    n_trip_ends = sum(row[3] for row in rows(table.read()))
    assert n_trip_ends == 2 * read_trips(spark, awkward_tables).count()


def test_query_prints_or_saves_results(run, spark, small_tables, tmp_path):
    assert "month_name" in run("query", "busiest_month", data=small_tables)
    run("query", "top_boroughs", data=small_tables, output=tmp_path / "top")
    saved_df = spark.read.parquet(str(tmp_path / "top"))
    assert_rows(saved_df, rows(demand.top_boroughs(spark, small_tables)))


def test_output_path_is_passed_to_query_with_custom_writer(run, small_tables, tmp_path):
    run(
        "query",
        "fare_per_mile_half_sample",
        data=small_tables,
        output=tmp_path / "half",
    )
    assert {file.suffix for file in (tmp_path / "half").glob("part-*")} == {".csv"}


def test_query_and_analyse_accept_csv_input(
    run, spark, awkward_tables, awkward_csv, tmp_path
):
    table_names = {
        "yellow": "yellow_trips",
        "green": "green_trips",
        "zones.csv": "zone_lookup",
    }
    for name, table in table_names.items():
        (tmp_path / f"{table}.csv").symlink_to(f"{awkward_csv}/{name}")
    run("query", "top_boroughs", data=tmp_path, output=tmp_path / "queried")
    csv_args = (f"--csv={awkward_csv}/{service}" for service in ("yellow", "green"))
    zones_path = f"{awkward_csv}/zones.csv"
    assert "set aside" in run(
        "analyse", "top_boroughs", *csv_args, zones=zones_path, output=tmp_path
    )
    expected = rows(demand.top_boroughs(spark, awkward_tables))
    for output_dir in ("queried", "top_boroughs"):
        assert_rows(spark.read.parquet(str(tmp_path / output_dir)), expected)
