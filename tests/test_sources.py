import gzip
from pathlib import Path
from unittest.mock import Mock

import pytest

from cabstand.operators.frames import create_local_df
from cabstand.session import overriding
from cabstand.sources import csv_files, filesystem
from cabstand.sources.csv_folders import read_csv_folder
from cabstand.sources.object_store import ObjectStore
from cabstand.sources.stored_table import LEDGER, StoredTable
from tests.building import ZONES
from tests.comparing import assert_rows, rows

# The endpoint, credentials and bucket names are dummy test values.
ENVIRONMENT = {
    "S3_ENDPOINT_URL": "store.invalid",
    "BUCKET_PORT": "9000",
    "AWS_ACCESS_KEY_ID": "made-up-id",
    "AWS_SECRET_ACCESS_KEY": "made-up-secret",
    "DATA_REPOSITORY_BUCKET": "deliveries",
    "BUCKET_NAME": "reports",
}


def test_csv_round_trip_preserves_zone_names(spark, zones, tmp_path):
    path = str(tmp_path / "zones")
    csv_files.write_single_csv(
        zones.toDF(*csv_files.ZONE_HEADERS), path, ["LocationID"]
    )
    assert_rows(csv_files.read_zone_csv(spark, path), ZONES)


def test_csv_round_trip_preserves_special_characters(spark, tmp_path):
    texts = ['"', '""', '"a"', 'a",', "\\", '\\"', "#a", "null", "😀"]
    texts += [" ", "\t", "\n", "a\r\nb", "a\rb"]
    input_df = create_local_df(
        spark, [(text, text) for text in texts], {"a": "string", "b": "string"}
    )
    csv_files.write_csv(input_df, str(tmp_path / "texts"))
    assert_rows(
        csv_files.read_csv(spark, str(tmp_path / "texts"), multiline=True),
        rows(input_df),
    )


def test_zone_lookup_resolves_columns_by_header_name(spark, tmp_path):
    lookup_path = tmp_path / "zones.csv"
    lookup_path.write_text(
        'ZONE,extra,service_zone,locationid,Borough\r\n"",x,N/A,7,\r\n', "utf-8-sig"
    )
    assert rows(csv_files.read_zone_csv(spark, str(lookup_path))) == [
        (7, None, None, "N/A")
    ]


@pytest.mark.parametrize(
    ("text", "complaint"),
    [
        ("LocationID,Borough,Zone\n1,a,b\n", "lacks the columns"),
        (
            "LocationID,Borough,Zone,service_zone\n1,a,b,c\n1.0,d,e,f\n",
            "repeats LocationID 1",
        ),
        (
            "LocationID,Borough,Zone,service_zone\none,a,b,c\n",
            "without a whole LocationID",
        ),
    ],
)
def test_rejects_invalid_zone_lookup(spark, tmp_path, text, complaint):
    (tmp_path / "zones.csv").write_text(text)
    with pytest.raises(ValueError, match=complaint):
        csv_files.read_zone_csv(spark, str(tmp_path / "zones.csv"))


def test_read_csv_folder_parses_each_file_with_its_own_header(spark, tmp_path):
    (tmp_path / "2023").mkdir()
    (tmp_path / "first.csv").write_text("a,b\n1,2\n")
    (tmp_path / "2023" / "swapped 100% [2].csv").write_text("\nB,A\n4,3\n")
    (tmp_path / "wider.csv.gz").write_bytes(gzip.compress(b"c,a\n6,5\n"))
    (tmp_path / "empty.csv").touch()
    raw_df = read_csv_folder(spark, str(tmp_path)).select("a", "b", "c")
    assert_rows(raw_df, [("1", "2", None), ("3", "4", None), ("5", None, "6")])


def test_line_numbers_are_consecutive_across_file_splits(spark, tmp_path):
    folder = tmp_path / "raw files"
    files = {
        "yellow/a+b é.csv": [f"line {n}" * (n % 4) for n in range(900)],
        "green.csv": ["only"],
    }
    for name, lines in files.items():
        (folder / name).parent.mkdir(parents=True, exist_ok=True)
        (folder / name).write_text("\n".join(lines) + "\n")
    small_splits = overriding(spark, {"spark.sql.files.maxPartitionBytes": "1000"})
    with small_splits, csv_files.numbered_lines(spark, str(folder)) as df:
        actual = rows(df)
    expected = [
        (name, *line) for name, lines in files.items() for line in enumerate(lines, 1)
    ]
    assert_rows(actual, expected)


def test_object_store_builds_per_bucket_config_from_environment():
    store = ObjectStore.from_environment(ENVIRONMENT)
    options = {
        "endpoint": "store.invalid:9000",
        "access.key": "made-up-id",
        "secret.key": "made-up-secret",
        "path.style.access": "true",
        "connection.ssl.enabled": "true",
    }
    assert store.hadoop_options() == {
        f"fs.s3a.bucket.{bucket}.{option}": value
        for bucket in ("deliveries", "reports")
        for option, value in options.items()
    }
    assert store.input_path("/trips/2023/") == "s3a://deliveries/trips/2023"
    assert store.output_path("runs") == "s3a://reports/runs"
    assert "made-up" not in repr(store)


def test_http_endpoint_disables_tls():
    store = ObjectStore.from_environment(
        ENVIRONMENT | {"S3_ENDPOINT_URL": "http://store.invalid"}
    )
    assert (
        store.hadoop_options()["fs.s3a.bucket.reports.connection.ssl.enabled"]
        == "false"
    )


def test_object_store_reports_missing_environment_variables():
    with pytest.raises(ValueError, match="BUCKET_PORT"):
        ObjectStore.from_environment(ENVIRONMENT | {"BUCKET_PORT": ""})


def make_key_value_df(spark, *pairs: tuple):
    return create_local_df(spark, pairs, {"key": "string", "value": "int"})


def test_stored_table_supports_append_upsert_and_replace(spark, table):
    table.append(make_key_value_df(spark, ("a", 1), (None, 2)), "first delivery: 1/2")
    table.append(make_key_value_df(spark, (None, 3)), "second")
    assert table.has("first delivery: 1/2") and not table.has("first")
    assert_rows(table.read(), [("a", 1), (None, 2), (None, 3)])
    assert_rows(table.read_newest(["key"]), [("a", 1), (None, 3)])
    table.replace(make_key_value_df(spark, ("b", 4)), "snapshot")
    table.append(make_key_value_df(spark, ("c", 5)), "after")
    assert_rows(table.read(), [("b", 4), ("c", 5)])
    assert [Path(folder).exists() for folder in table.unused_folders()] == [True, True]


def test_stored_table_merges_schemas_across_commits(spark, table):
    table.append(spark.sql("SELECT 1 AS id, 'old' AS note"), "first")
    table.append(spark.sql("SELECT 2.5d AS fee, 2 AS id"), "second")
    assert_rows(
        table.read().select("id", "note", "fee"), [(1, "old", None), (2, None, 2.5)]
    )


def test_incomplete_commit_is_not_visible_to_readers(spark, table, stop_at_commit):
    table.append(
        make_key_value_df(spark),
        "empty",
        ["key"],
        ledger=make_key_value_df(spark, ("kept", 0)),
    )
    with stop_at_commit(1):
        table.append(
            make_key_value_df(spark, ("a", 1)),
            "lost",
            ["key"],
            ledger=make_key_value_df(spark, ("lost", 0)),
        )
    assert rows(table.read()) == [] and rows(table.read(LEDGER)) == [("kept", 0)]
    assert not table.has("lost") and len(table.unused_folders()) == 2


def test_append_fails_when_concurrent_writer_commits_first(spark, table):
    class ConflictingTable(StoredTable):
        def finish(self, name: str) -> None:
            table.append(make_key_value_df(spark, ("faster", 1)), "faster")
            super().finish(name)

    with pytest.raises(RuntimeError, match="changed since"):
        ConflictingTable(spark, table.folder).append(
            make_key_value_df(spark, ("slower", 1)), "slower"
        )
    assert rows(table.read()) == [("faster", 1)]


def test_append_rejects_stale_head(spark, table):
    initial_head = table.head()
    table.append(make_key_value_df(spark, ("a", 1)), "load", after=initial_head)
    with pytest.raises(RuntimeError, match="changed since"):
        table.append(make_key_value_df(spark, ("a", 1)), "load", after=initial_head)
    assert rows(table.read()) == [("a", 1)]


def test_empty_commit_marker_is_skipped(spark, table):
    table.append(make_key_value_df(spark, ("a", 1)), "first")
    Path(table.folder, "commits", "0000000001").touch()
    assert table.append(make_key_value_df(spark, ("b", 2)), "second").number == 2
    assert_rows(table.read(), [("a", 1), ("b", 2)])


def test_compaction_preserves_duplicates_partitions_and_ledger(spark, table):
    for i in range(2):
        table.append(
            make_key_value_df(spark, ("a", 1)),
            "load",
            ["key"],
            make_key_value_df(spark, ("file", i)),
        )
    table.compact()
    assert table.remove_own_unused() == table.unused_folders() == []
    assert rows(table.read()) == [(1, "a")] * 2
    assert_rows(table.read(LEDGER), [("file", 0), ("file", 1)])
    assert len(list(Path(table.folder).glob("rows/*/key=a/*.parquet"))) == 1


def test_compaction_coalesces_small_files_without_shuffle(spark, table):
    table.append(spark.range(0, 600, numPartitions=6), "load")
    table.compact()
    ids = [row.id for row in table.read().collect()]
    chunks = sorted(ids[start : start + 100] for start in range(0, len(ids), 100))
    assert chunks == [list(range(start, start + 100)) for start in range(0, 600, 100)]
    assert len(table.read().inputFiles()) == 1


@pytest.mark.parametrize(("fills", "files"), [(3, 3), (100, 6)])
def test_compacted_file_count_scales_with_size_up_to_original_count(
    spark, table, monkeypatch, fills, files
):
    table.append(spark.range(0, 600, numPartitions=6), "load")
    total_bytes = filesystem.folder_bytes(spark, f"{table.folder}/rows")
    monkeypatch.setattr(
        "cabstand.sources.stored_table._SMALL_FILE_BYTES", total_bytes // fills
    )
    table.compact(rows=table.read().repartition(12))
    assert len(table.read().inputFiles()) == files
    assert_rows(table.read(), [(i,) for i in range(600)])


def test_cleanup_lists_but_does_not_delete_folders_from_earlier_runs(spark, table):
    StoredTable(spark, table.folder).append(
        make_key_value_df(spark, ("a", 1)), "earlier run"
    )
    table.compact()
    (remaining_folder,) = table.remove_own_unused()
    assert Path(remaining_folder).exists()


def test_merge_recent_limits_folder_count_and_keeps_latest_rows(spark, table):
    for i in range(6):
        head = table.append(
            make_key_value_df(spark, ("all", i), (f"only {i}", 0)), str(i)
        )
        head = table.merge_recent(head, ["key"], fan_in=2)
    assert list(head.rows.values()) == [4, 2] and table.head().label == "5"
    assert_rows(
        table.read_newest(["key"]), [("all", 5), *((f"only {n}", 0) for n in range(6))]
    )


def test_append_to_long_commit_log_uses_few_lookups_and_no_listing(
    spark, table, monkeypatch
):
    table.append(make_key_value_df(spark, ("a", 1)), "first")
    commits_folder = Path(table.folder, "commits")
    marker_text = (commits_folder / "0000000000").read_text()
    for commit_number in range(1, 10_000):
        (commits_folder / f"{commit_number:010d}").write_text(marker_text)
    spies = {
        name: Mock(wraps=getattr(filesystem, name)) for name in ("exists", "read_file")
    }
    for name, spy in (spies | {"list_names": None}).items():
        monkeypatch.setattr(filesystem, name, spy)
    assert table.append(make_key_value_df(spark, ("b", 2)), "late").number == 10_000
    assert spies["exists"].call_count < 25 and spies["read_file"].call_count == 2


def test_rejects_unsupported_commit_marker_format(table):
    Path(table.folder, "commits").mkdir(parents=True)
    Path(table.folder, "commits", "0000000000-0a1b2c-adds-load").touch()
    with pytest.raises(ValueError, match="another format"):
        table.unused_folders()
