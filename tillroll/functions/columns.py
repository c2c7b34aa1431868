"""Column expressions shared by every job: standardisation, line predicates.

Everything here returns a Spark ``Column`` so that callers stay inside
Catalyst and whole-stage code generation; no Python runs per row.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Service and fee codes that are not merchandise.
SERVICE_CODES = ("POST", "DOT", "M", "BANK CHARGES", "D", "CRUK", "AMAZONFEE")

# The eight business columns of an invoice line, in delivery order.
LINE_COLUMNS = (
    "invoice_no",
    "stock_code",
    "description",
    "quantity",
    "invoice_date",
    "unit_price",
    "customer_id",
    "country",
)

# Transaction types assigned by cleaning, in the order the rules are tried.
CANCELLATION = "Cancellation"
NEGATIVE_QUANTITY = "Negative Quantity"
ZERO_QUANTITY = "Zero Quantity"
INVALID_PRICE = "Invalid Price"
SALE = "Sale"


def blank_to_null(col: str | Column) -> Column:
    """Trim spaces; an empty result becomes NULL."""
    c = F.trim(F.col(col) if isinstance(col, str) else col)
    return F.when(c != "", c)


def standard_code(col: str | Column) -> Column:
    """Product code as compared everywhere: trimmed, upper-cased, blank -> NULL."""
    return blank_to_null(F.upper(F.col(col) if isinstance(col, str) else col))


def parse_customer_id(col: str | Column) -> Column:
    """Customer id text -> int: digits with an optional ``.0`` tail, else NULL."""
    c = F.trim(F.col(col) if isinstance(col, str) else col)
    digits = F.regexp_extract(c, r"^([0-9]+)(\.0)?$", 1)
    return F.when(digits != "", digits.try_cast("int"))


def has_cancel_prefix(col: str | Column = "invoice_no") -> Column:
    """Invoice number starts with ``C`` or ``c``."""
    c = F.col(col) if isinstance(col, str) else col
    return F.substring(c, 1, 1).isin("C", "c")


def is_product_code(col: str | Column = "stock_code") -> Column:
    """Merchandise code: starts with five digits."""
    c = F.col(col) if isinstance(col, str) else col
    return c.rlike("^[0-9]{5}")


def is_not_service(col: str | Column = "stock_code") -> Column:
    c = F.col(col) if isinstance(col, str) else col
    return c.isNotNull() & ~c.isin(*SERVICE_CODES)


def is_sale() -> Column:
    return F.col("transaction_type") == SALE


def is_cancellation() -> Column:
    return F.col("transaction_type") == CANCELLATION


def is_known_customer() -> Column:
    return F.col("customer_id").isNotNull()


def is_prod_line() -> Column:
    """Sale of merchandise to a known customer: the base of customer analytics."""
    return is_sale() & is_known_customer() & is_product_code()


def transaction_type(
    invoice_no: str = "invoice_no", quantity: str = "quantity", unit_price: str = "unit_price"
) -> Column:
    """First matching rule wins; a NULL quantity or price falls through to Sale."""
    q, p = F.col(quantity), F.col(unit_price)
    return (
        F.when(has_cancel_prefix(invoice_no) & (q < 0), F.lit(CANCELLATION))
        .when(q < 0, F.lit(NEGATIVE_QUANTITY))
        .when(q == 0, F.lit(ZERO_QUANTITY))
        .when(p <= 0, F.lit(INVALID_PRICE))
        .otherwise(F.lit(SALE))
    )


def line_revenue(quantity: str = "quantity", unit_price: str = "unit_price") -> Column:
    """quantity * unit_price as decimal(14,2); NULL when it does not fit."""
    return (F.col(quantity) * F.col(unit_price)).try_cast("decimal(14,2)")


def pct(numerator: Column, denominator: Column) -> Column:
    """100 * a / b as double, NULL when b is NULL or 0."""
    return F.try_divide(numerator.cast("double") * 100.0, denominator.cast("double"))


def ratio(numerator: Column, denominator: Column) -> Column:
    """a / b as double, NULL when b is NULL or 0."""
    return F.try_divide(numerator.cast("double"), denominator.cast("double"))
