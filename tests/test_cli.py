"""End-to-end CLI tests covering the warehouse lifecycle."""

import uuid

from smeltery.cli import CHECKS_FAILED, FAILED, main
from smeltery.schemas import CUSTOMERS, FEEDS, SALES, STAR_TABLES
from tests.helpers import as_multiset, csv_line, write_feed
from tests.shop import BRONZE, GOLD


def test_refresh_check_merge_and_query(warehouse, tmp_path, capsys):
    base_args = [
        "--warehouse",
        str(warehouse.root),
        "--catalog-prefix",
        f"test_{uuid.uuid4().hex}_",
    ]
    for feed in FEEDS:
        write_feed(tmp_path / "full", feed, map(csv_line, BRONZE[feed]))
    write_feed(tmp_path / "delivery", SALES, ["SO9,P1,2,20250102,,,4321,1,4321"])

    assert main([*base_args, "init"]) == 0
    assert len(warehouse.tables()) == 12
    assert (
        main([*base_args, "refresh", f"{tmp_path}/full", "--as-of", "2025-01-01"]) == 0
    )
    for table in STAR_TABLES:
        assert as_multiset(warehouse.read(table)) == as_multiset(GOLD[table])
    assert main([*base_args, "check", "--as-of", "2025-01-01"]) == CHECKS_FAILED
    assert (
        "FAILED crm_sales_details sales_measures: 5 violations"
        in capsys.readouterr().out
    )
    assert main([*base_args, "inspect", "check_sales_dates"]) == 0
    assert "SO3" in capsys.readouterr().out

    assert main([*base_args, "merge", f"{tmp_path}/mistyped"]) == FAILED
    assert "There is no delivery at" in capsys.readouterr().err
    assert main([*base_args, "merge", f"{tmp_path}/delivery"]) == 0
    assert main([*base_args, "gold", "--mode", "update"]) == FAILED
    assert main([*base_args, "gold"]) == 0
    assert main([*base_args, "sql", "SELECT max(sales_amount) FROM fact_sales"]) == 0
    assert "4321" in capsys.readouterr().out

    assert main([*base_args, "compact", str(SALES.silver)]) == 0
    assert main([*base_args, "superseded"]) == 0
    assert "silver/crm_sales_details/load_id=" in capsys.readouterr().out

    assert main([*base_args, "marts", "--only", "sales_kpis"]) == 0
    assert (
        main(
            [*base_args, "sql", "SELECT concat(order_count, ' orders') FROM sales_kpis"]
        )
        == 0
    )
    assert "9 orders" in capsys.readouterr().out

    assert main([*base_args, "audit", "--rows", "3"]) == 0
    assert "loaded" in capsys.readouterr().out


def test_per_layer_loads_with_streaming_ingest_and_views(warehouse, tmp_path, capsys):
    base_args = [
        "--warehouse",
        str(warehouse.root),
        "--catalog-prefix",
        f"test_{uuid.uuid4().hex}_",
    ]
    for feed in FEEDS:
        write_feed(
            tmp_path / "full",
            feed,
            [*map(csv_line, BRONZE[feed]), "a made-up bad line"],
        )
    write_feed(tmp_path / "inbox", SALES, ["SO9,P1,2,20250102,,,4321,1,4321"])

    assert main([*base_args, "silver"]) == FAILED
    assert (
        main([*base_args, "bronze", f"{tmp_path}/full", "--reject-limit", "0"])
        == FAILED
    )
    assert "bronze.crm_cust_info_rejects" in capsys.readouterr().err
    assert (
        main([*base_args, "bronze", f"{tmp_path}/full", "--reject-limit", "none"]) == 0
    )
    strict_sequential_flags = ["--strict-dates", "--one-by-one"]
    assert (
        main(
            [
                *base_args,
                "silver",
                "--as-of",
                "2025-01-01T00:00+01:00",
                *strict_sequential_flags,
            ]
        )
        == 0
    )
    release_before_resume = warehouse.release()
    assert (
        main([*base_args, "silver", "--as-of", "2025-01-01T00:00+01:00", "--resume"])
        == 0
    )
    assert warehouse.release() == release_before_resume

    assert main([*base_args, "erase", "2024-03-01"]) == 0
    assert warehouse.read(CUSTOMERS.silver).filter("cst_lastname IS NULL").count() == 2

    assert main([*base_args, "ingest", f"{tmp_path}/inbox"]) == 0
    assert (
        main([*base_args, "sql", "--views", "SELECT max(sales_amount) FROM fact_sales"])
        == 0
    )
    assert "4321" in capsys.readouterr().out
