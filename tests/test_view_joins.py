"""SQL on the star schema views avoids sorting order lines, provided the dimension partitions are small."""

import re

import pytest

from smeltery.queries.gold import publish_gold_views
from smeltery.queries.reference_sql import reference_sql
from smeltery.session import with_hash_joins
from tests.helpers import (
    as_multiset,
    explain_plan,
    run_sql,
    settings,
    write_data_folder,
)
from tests.odd_rows import generate_edge_case_tables

NO_BROADCAST_CONF = {"spark.sql.autoBroadcastJoinThreshold": "-1"}


def get_executed_joins(df) -> list[tuple[str, str]]:
    """Return the strategy and details of each join in the final plan of an already collected DataFrame."""
    final_plan = explain_plan(df, "simple").rpartition("\n+- == Initial Plan ==")[0]
    return re.findall(r"(\w+Join)(.*)", final_plan)


def test_order_lines_with_null_and_duplicate_keys_use_shuffled_hash_joins(
    spark, tmp_path
):
    data_dir = write_data_folder(tmp_path, generate_edge_case_tables(3))
    with settings(spark, NO_BROADCAST_CONF):
        totals_df = publish_gold_views(spark, data_dir)
        assert as_multiset(totals_df) == as_multiset(
            run_sql(data_dir, reference_sql("publish_gold_views"))[1]
        )

    join_key_pattern = "source_product|source_customer|product_key|customer_key"
    strategies = [
        strategy
        for strategy, details in get_executed_joins(totals_df)
        if re.search(join_key_pattern, details)
    ]
    assert strategies == ["ShuffledHashJoin"] * 4


@pytest.mark.parametrize(
    "member_key, limits, expected",
    [
        ("id", {}, "BroadcastHashJoin.*BuildRight"),
        ("id", NO_BROADCAST_CONF, "ShuffledHashJoin.*BuildRight"),
        ("if(id % 2 = 0, -1, id)", NO_BROADCAST_CONF, "SortMergeJoin"),
    ],
)
def test_hash_join_requires_small_build_side_partitions(
    spark, member_key, limits, expected
):
    with settings(spark, {**limits, "spark.smeltery.hashJoin.maxBytes": "100000"}):
        session = with_hash_joins(spark)
    fact_df = session.range(200_000).selectExpr(
        "if(id % 3 = 0, 7, id) AS key", "id AS line"
    )
    dim_df = session.range(40_000).selectExpr(f"{member_key} AS key", "id AS member")
    totals_df = fact_df.join(dim_df, "key", "left").selectExpr(
        "count(*)", "max(line)", "max(member)"
    )

    assert totals_df.collect()[0][0] == 200_000
    [join] = get_executed_joins(totals_df)
    assert re.match(expected, "".join(join))


def test_cloned_session_inherits_temp_views_and_leaves_original_unchanged(spark):
    spark.range(3).createOrReplaceTempView("targets")
    original_conf = spark.conf.getAll

    assert with_hash_joins(spark).table("targets").count() == 3
    assert spark.conf.getAll == original_conf
    assert spark.catalog.dropTempView("targets")
