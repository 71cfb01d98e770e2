"""Tests that marts and inspections on a persisted warehouse match their reference SQL."""

from functools import partial

import pytest

from smeltery.loads.gold import publish_marts, publish_star
from smeltery.loads.silver import load_silver
from smeltery.plans.inspections import INSPECTIONS, Loaded
from smeltery.queries.reference_sql import reference_sql
from smeltery.schemas import FEEDS
from smeltery.session import in_parallel
from smeltery.sources.layers import read_extract, read_bronze_layer, read_silver_layer
from smeltery.sources.warehouse import Warehouse
from tests.helpers import as_multiset, run_sql, write_data_folder
from tests.odd_rows import generate_edge_case_tables
from tests.shop import AS_OF


@pytest.fixture(scope="module")
def data_dir(tmp_path_factory):
    return write_data_folder(
        tmp_path_factory.mktemp("odd"), generate_edge_case_tables(7)
    )


@pytest.fixture(scope="module")
def loaded(spark, data_dir, tmp_path_factory):
    warehouse = Warehouse(spark, str(tmp_path_factory.mktemp("warehouse")))
    extract = read_extract(spark, data_dir)
    in_parallel(
        spark,
        [partial(warehouse.replace, feed.bronze, extract[feed]) for feed in FEEDS],
    )
    load_silver(warehouse, AS_OF)
    publish_star(warehouse)
    publish_marts(warehouse, AS_OF)
    return warehouse


@pytest.mark.parametrize("name", INSPECTIONS)
def test_inspection_matches_reference_sql(loaded, data_dir, name):
    actual_df = INSPECTIONS[name](
        Loaded(read_bronze_layer(loaded), read_silver_layer(loaded), AS_OF)
    )
    assert as_multiset(actual_df) == as_multiset(
        run_sql(data_dir, reference_sql(name))[1]
    )
