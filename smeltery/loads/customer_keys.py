"""Stable customer surrogate keys. The dimension's own keys are regenerated on every rebuild."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from smeltery.loads.delivery import receive
from smeltery.operators.ordering import add_surrogate_key
from smeltery.schemas import CUSTOMERS, Table
from smeltery.sources.releases import StagedChange, Release
from smeltery.sources.warehouse import Warehouse

CUSTOMER_KEYS = Table(
    "gold", "customer_keys", "customer_id bigint, customer_key bigint"
)


def assign_customer_keys(warehouse: Warehouse, customers: DataFrame) -> DataFrame:
    """Assign the next surrogate keys in ``CUSTOMER_KEYS`` to new customers, in ascending id order.

    Returns the full key map, with ``is_new`` marking the keys assigned by this call.
    """
    return _extend_key_map(warehouse, warehouse.release(), customers)


def assign_delivered_customer_keys(warehouse: Warehouse, source_dir: str) -> DataFrame:
    """Like ``assign_customer_keys``, but read the customers from the delivery in ``source_dir``."""
    release = warehouse.release()
    delivery = receive(warehouse, release, source_dir, CUSTOMERS)
    return _extend_key_map(warehouse, release, delivery.rows, delivery.quarantine)


def _extend_key_map(
    warehouse: Warehouse,
    release: Release,
    customers: DataFrame,
    *extra_changes: StagedChange,
) -> DataFrame:
    ids = customers.selectExpr("cst_id AS customer_id").dropna().distinct()
    max_key = 0
    if CUSTOMER_KEYS in release:
        existing_keys = warehouse.read(CUSTOMER_KEYS, release)
        ids = ids.join(existing_keys, "customer_id", "left_anti")
        max_key = existing_keys.select(F.max("customer_key")).collect()[0][0] or 0
    new_keys = add_surrogate_key(ids, ["customer_id"], "position")
    new_keys = new_keys.withColumn("customer_key", col("position") + max_key)
    change = warehouse.stage_addition(CUSTOMER_KEYS, new_keys, release)
    key_map = warehouse.read(CUSTOMER_KEYS, warehouse.publish(change, *extra_changes))
    return key_map.withColumn("is_new", col("customer_key") > max_key)
