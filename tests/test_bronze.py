"""Tests for CSV feed parsing and bronze loads. All data is synthetic, some deliberately malformed."""

import gzip
from random import Random

import pytest

from smeltery.loads.audit import AuditLog
from smeltery.loads.bronze import RejectLimitError, load_bronze, read_rejected_lines
from smeltery.schemas import CATEGORIES, DEMOGRAPHICS, LOCATIONS
from smeltery.session import build_session
from smeltery.sources.archive import ARCHIVE_DDL, restore_delivery
from smeltery.sources.feeds import (
    accepted_rows,
    count_files,
    parse_lines,
    read_feed,
    rejected_rows,
)
from tests.helpers import as_multiset, create_df, explain_plan, settings, write_feed


def test_every_line_is_accepted_or_rejected(spark, tmp_path):
    accepted = {
        "a,2000-01-01,M\r": ("a", "2000-01-01", "M"),
        '"b", 2000-01-01 ," f"\r\r': ('"b"', "2000-01-01", '" f"\r'),
        ",,": (None, None, None),
        f"{'😀' * 50},, ": ("😀" * 50, None, " "),
    }
    rejected = {
        "": "field_count",
        '"a,b",,M': "field_count",
        f"{'x' * 51},no date,": "too_long",
        "a, ,M": "bad_value",
        "cid,bdate,gen": "bad_value",
    }
    write_feed(tmp_path, DEMOGRAPHICS, [*accepted, *rejected], suffix=" 100%+")

    parsed_df = read_feed(spark, str(tmp_path), DEMOGRAPHICS)
    assert (count_files(parsed_df), parsed_df.count()) == (1, 9)
    assert as_multiset(accepted_rows(parsed_df, DEMOGRAPHICS)) == as_multiset(
        accepted.values()
    )
    assert as_multiset(rejected_rows(parsed_df, DEMOGRAPHICS)) == as_multiset(
        (
            "erp_cust_az12",
            "source_erp/CUST_AZ12 100%+.csv",
            line,
            line.count(",") + 1,
            reason,
        )
        for line, reason in rejected.items()
    )
    assert "Exchange" not in explain_plan(parsed_df)


@pytest.mark.parametrize("split_bytes", ["7", "300", "1000000"])
def test_skips_one_header_per_file_for_any_split_size(spark, tmp_path, split_bytes):
    lines = ["cid,cntry", "a,b"] * 60
    for suffix in ("_1", "_2", "_3"):
        write_feed(tmp_path, LOCATIONS, lines, suffix)
    write_feed(tmp_path, LOCATIONS, [], "_header_only")

    file_packing_conf = {
        "spark.sql.files.maxPartitionBytes": split_bytes,
        "spark.sql.files.openCostInBytes": "1",
        "spark.sql.files.minPartitionNum": "1",
        "spark.sql.files.maxPartitionNum": "2",
    }
    with settings(spark, file_packing_conf):
        parsed_df = read_feed(spark, str(tmp_path), LOCATIONS)
        assert as_multiset(accepted_rows(parsed_df, LOCATIONS)) == as_multiset(
            line.split(",") for line in lines * 3
        )
        assert (count_files(parsed_df), parsed_df.count()) == (4, 360)
        assert parsed_df.filter("cid = 'a'").count() == 180
        assert spark.conf.get("spark.sql.files.openCostInBytes") == "1"


def test_reads_feed_in_session_reused_with_different_config(spark, tmp_path):
    write_feed(tmp_path, LOCATIONS, ["a,b"])
    reused_session = build_session(settings={"spark.executor.memory": "3g"})
    assert read_feed(reused_session, str(tmp_path), LOCATIONS).count() == 1


def test_parse_lines_requires_one_file_per_task(spark):
    with pytest.raises(ValueError, match="line_settings"):
        parse_lines(spark.range(1), LOCATIONS)


def test_file_discovery_ignores_case_includes_gzip_and_skips_partial_uploads(
    spark, tmp_path
):
    feed_dir = write_feed(tmp_path, LOCATIONS, ["a,plain"]).parent
    (feed_dir / "LOC_A101_2.CSV").write_text(
        "﻿cid,cntry\nb,no final line feed", encoding="utf-8"
    )
    (feed_dir / "loc_a101_3.csv.gz").write_bytes(
        gzip.compress(b"cid,cntry\nc,zipped\n")
    )
    (feed_dir / "loc_a101_4.csv.partial").write_text("cid,cntry\nd,unfinished\n")

    accepted_df = accepted_rows(read_feed(spark, str(tmp_path), LOCATIONS), LOCATIONS)
    assert sorted(row.cid for row in accepted_df.collect()) == ["a", "b", "c"]


def test_archived_file_is_restored_byte_for_byte(spark, tmp_path):
    lines = ["﻿cid,cntry\r", *(f"{n},é\r" for n in range(200)), "", " "]
    archive_rows = [
        ("x.csv", n, LOCATIONS.name, text) for n, text in enumerate(lines, start=1)
    ]
    shuffled_df = create_df(
        spark, ARCHIVE_DDL, Random(7).sample(archive_rows, len(archive_rows))
    ).repartition(4)

    restore_delivery(shuffled_df, str(tmp_path / "source"))
    [restored_file] = (tmp_path / "source/source_erp").rglob("part-*")
    assert restored_file.read_bytes() == "".join(f"{line}\n" for line in lines).encode()


@pytest.mark.parametrize(
    "name", ["../_odd ~@* name é", "所在地" * 40 + ".csv"], ids=["odd", "long"]
)
def test_restored_part_files_load_as_one_source_file(spark, tmp_path, name):
    archive_rows = [
        (name, n, LOCATIONS.name, f"{n},x" if n < 25 else "bad") for n in range(1, 26)
    ]
    restore_delivery(
        create_df(spark, ARCHIVE_DDL, archive_rows),
        f"{tmp_path}/source",
        lines_per_part=10,
    )

    assert len(list(tmp_path.rglob("part-*.txt"))) == 3
    parsed_df = read_feed(spark, f"{tmp_path}/source", LOCATIONS)
    assert count_files(parsed_df) == 1
    assert as_multiset(accepted_rows(parsed_df, LOCATIONS)) == as_multiset(
        (str(n), "x") for n in range(2, 25)
    )
    assert rejected_rows(parsed_df, LOCATIONS).first().file_name == name


def test_bronze_load_is_idempotent(warehouse, tmp_path):
    write_feed(tmp_path, LOCATIONS, ["a,b", "a,b", "bad"])
    for _ in range(2):
        load_bronze(warehouse, str(tmp_path), [LOCATIONS])

    assert as_multiset(warehouse.read(LOCATIONS.bronze)) == as_multiset(
        [("a", "b")] * 2
    )
    assert read_rejected_lines(warehouse, [LOCATIONS]).count() == 1
    [entry] = AuditLog(warehouse).status("bronze").collect()
    assert (entry.rows_read, entry.rows_written, entry.rows_rejected) == (3, 2, 1)
    assert entry.status == "loaded" and entry.seconds > 0


def test_exceeding_reject_limit_fails_load_and_preserves_tables(warehouse, tmp_path):
    feeds = [LOCATIONS, CATEGORIES]
    write_feed(tmp_path, LOCATIONS, ["old,row", *["bad"] * 10])
    write_feed(tmp_path, CATEGORIES, ["old,,,"])
    load_bronze(warehouse, str(tmp_path), feeds)

    write_feed(tmp_path, LOCATIONS, ["new,row", *["bad"] * 11])
    write_feed(tmp_path, CATEGORIES, ["new,,,"])
    with pytest.raises(RejectLimitError, match="11 bad lines"):
        load_bronze(warehouse, str(tmp_path), feeds)

    assert [warehouse.read(feed.bronze).first()[0] for feed in feeds] == ["old", "old"]
    assert read_rejected_lines(warehouse, feeds).count() == 11
    assert as_multiset(
        AuditLog(warehouse).status("bronze").select("status", "error_class")
    ) == as_multiset([("failed", "RejectLimitError"), ("not_run", None)])


def test_missing_feed_truncates_table_only_with_missing_ok(warehouse, tmp_path):
    write_feed(tmp_path / "first", LOCATIONS, ["a,b"])
    load_bronze(warehouse, f"{tmp_path}/first", [LOCATIONS])

    with pytest.raises(FileNotFoundError, match="loc_a101"):
        load_bronze(warehouse, f"{tmp_path}/second", [LOCATIONS])
    assert warehouse.read(LOCATIONS.bronze).count() == 1

    load_bronze(warehouse, f"{tmp_path}/second", [LOCATIONS], missing_ok=True)
    assert warehouse.read(LOCATIONS.bronze).isEmpty()
