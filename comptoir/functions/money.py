"""Parsing of raw numeric text and money arithmetic in exact decimals.

Money is computed in ``DecimalType`` and only cast to double on output: sums of
doubles depend on row order, decimal sums do not, so totals are the same
whatever the partitioning.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

#: Parsed invoice quantity and unit price.
QUANTITY_TYPE = "decimal(15,0)"
PRICE_TYPE = "decimal(22,8)"
#: Order-line unit count and price, and the rounded line amounts.
UNITS_TYPE = "decimal(10,0)"
LINE_PRICE_TYPE = "decimal(27,10)"
INVOICE_AMOUNT_TYPE = "decimal(36,2)"
SALES_AMOUNT_TYPE = "decimal(35,3)"

_INTEGER_TEXT = r"^\s*([+-]?[0-9]+)\s*$"
_DECIMAL_TEXT = r"^\s*([+-]?[0-9]+(?:\.[0-9]+)?)\s*$"


def parse_integer(text: Column, to: str = "bigint") -> Column:
    """Integer text with optional sign and surrounding white space, else NULL."""
    digits = F.regexp_extract(text, _INTEGER_TEXT, 1)
    return F.when(digits != "", digits.try_cast(to))


def parse_decimal(text: Column, to: str = PRICE_TYPE) -> Column:
    """Decimal text with a point (``2.50``), else NULL; ``2,50`` is NULL."""
    digits = F.regexp_extract(text, _DECIMAL_TEXT, 1)
    return F.when(digits != "", digits.try_cast(to))


def rounded_product(a: Column, b: Column, scale: int, result_type: str) -> Column:
    """``round(a * b, scale)`` half up, in exact decimal arithmetic."""
    return F.round(a * b, scale).cast(result_type)


def invoice_amount(quantity_text: Column, price_text: Column) -> Column:
    """Invoice line amount: parsed quantity x parsed price, 2 places, half up."""
    qty = parse_integer(quantity_text).try_cast(QUANTITY_TYPE)
    price = parse_decimal(price_text, PRICE_TYPE)
    return rounded_product(qty, price, 2, INVOICE_AMOUNT_TYPE)


def sales_amount(numunits: Column, totalprice: Column) -> Column:
    """Order line amount: units x price, 3 places, half up, NULL if either is NULL."""
    return rounded_product(numunits.try_cast(UNITS_TYPE), totalprice.try_cast(LINE_PRICE_TYPE), 3,
                           SALES_AMOUNT_TYPE)


def flat_discount(amount: Column, threshold: float = 15, value: int = 3) -> Column:
    """``value`` when the amount is above ``threshold``, else 0 (also 0 for NULL)."""
    return F.when(amount > threshold, F.lit(value)).otherwise(F.lit(0))


def tiered_discount(amount: Column, low: float = 15, high: float = 20,
                    middle_value: int = 3, top_value: int = 4) -> Column:
    """0 below ``low``; ``middle_value`` from ``low`` to ``high`` inclusive;
    ``top_value`` above ``high``; NULL when the amount is NULL."""
    return (F.when(amount < low, F.lit(0))
            .when(amount.between(low, high), F.lit(middle_value))
            .when(amount > high, F.lit(top_value)))


def net_income(amount: Column, reduction: Column) -> Column:
    """Amount minus the absolute discount."""
    return amount - reduction


def to_double(total: Column) -> Column:
    """Output form of a decimal money value."""
    return total.cast("double")
