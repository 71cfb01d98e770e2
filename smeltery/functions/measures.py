"""Expressions that validate and repair line-item measures using amount = quantity x price."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from smeltery.functions.quoting import identifier


class Measures:
    """Validation and repair expressions for integer amount, quantity and unit price columns.

    Select both repairs in the same projection: each must read the other's raw value.
    """

    def __init__(self, amount: str, quantity: str, price: str) -> None:
        self._amount, self._quantity, self._price = map(
            identifier, (amount, quantity, price)
        )
        # Cast to bigint so the products used in comparisons cannot overflow.
        self._product = f"{self._quantity} * bigint({self._price})"
        self._implied_amount = f"{self._quantity} * abs(bigint({self._price}))"

    def amount_fault(self) -> Column:
        """Return the amount's repair reason: ``missing``, ``not_positive``, ``mismatch`` or null."""
        return F.expr(f"""
            CASE WHEN {self._amount} IS NULL THEN 'missing'
                 WHEN {self._amount} <= 0 THEN 'not_positive'
                 WHEN {self._amount} != {self._implied_amount} THEN 'mismatch' END
        """)

    def price_fault(self) -> Column:
        """Return the price's repair reason: ``missing``, ``not_positive`` or null."""
        return F.expr(f"""
            CASE WHEN {self._price} IS NULL THEN 'missing'
                 WHEN {self._price} <= 0 THEN 'not_positive' END
        """)

    def repaired_amount(self) -> Column:
        """Return quantity x abs(price). If either is null, use the raw amount if positive."""
        return F.expr(f"""
            CASE WHEN {self._quantity} IS NOT NULL AND {self._price} IS NOT NULL
                     THEN {_checked_int(self._implied_amount)}
                 WHEN {self._amount} > 0 THEN {self._amount} END
        """)

    def repaired_price(self) -> Column:
        """Return the raw price if positive, otherwise amount / quantity truncated toward zero."""
        return F.expr(f"""
            CASE WHEN {self._price} > 0 THEN {self._price}
                 WHEN {self._amount} IS NOT NULL AND {self._quantity} != 0
                     THEN {_checked_int(f"{self._amount} div {self._quantity}")} END
        """)

    def is_consistent(self) -> Column:
        """Check that all measures are positive and amount = quantity x price. Nulls yield false."""
        are_positive = f"{self._quantity} > 0 AND {self._amount} > 0"
        return F.expr(f"({are_positive} AND {self._amount} = {self._product}) IS TRUE")

    def inconsistency(self) -> Column:
        """Return the inconsistency reason: ``missing``, ``not_positive``, ``mismatch`` or null."""
        difference = f"{self._amount} - {self._product}"
        min_value = f"least({self._amount}, {self._quantity}, {self._price})"
        return F.expr(f"""
            CASE WHEN {difference} IS NULL THEN 'missing'
                 WHEN {min_value} <= 0 THEN 'not_positive'
                 WHEN {difference} != 0 THEN 'mismatch' END
        """)


def _checked_int(expr: str) -> str:
    """Cast a non-null expression to a 32-bit int, raising on overflow even outside ANSI mode."""
    return (
        f"coalesce(try_cast({expr} AS int), raise_error('A repair overflows 32 bits.'))"
    )
