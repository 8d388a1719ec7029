"""Baskets: the nested list of items each booking carries as text.

A basket is readable when its text is a list (Python-literal or JSON). It
yields line items only when every element is an object whose ``product_id``
and ``quantity`` are integers (quoted integer text accepted); a missing key
gives null and extra keys are ignored. Anything else yields no lines, like
the warehouse's line-item view which would reject it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cartwheel.functions.literals import json_kind, with_canonical

INT_TEXT = r"^-?[0-9]+\z"
NUMBER_TEXT = r"^-?[0-9]+(\.[0-9]+)?([eE][-+]?[0-9]+)?\z"

LINE_COLUMNS = ["booking_id", "session_id", "customer_id", "created_at", "product_id", "quantity",
                "item_price", "payment_method", "payment_status", "promo_amount", "promo_code",
                "shipment_fee", "shipment_date_limit", "total_amount"]


def with_basket(df: DataFrame, col: str = "product_metadata", name: str = "basket") -> DataFrame:
    """Add the canonical JSON text of the basket (null when unreadable)."""
    return with_canonical(df, col, name)


def basket_size(basket: Column) -> Column:
    """Number of elements of a readable list basket; null otherwise."""
    return F.when(json_kind(basket) == "list", F.json_array_length(basket))


def basket_elements(basket: Column) -> Column:
    """Elements as ``map<string,string>``; null unless the basket is a list whose
    every element is an object (``from_json`` gives null for anything else)."""
    return F.from_json(basket, "array<map<string,string>>")


def _field(m: Column, name: str) -> Column:
    return F.try_element_at(m, F.lit(name))


def _try_cast(text: Column, sql_type: str) -> Column:
    return text.try_cast(sql_type)


def element_ok(m: Column) -> Column:
    """An element the line-item view accepts: integer product and quantity."""
    pid, qty = _field(m, "product_id"), _field(m, "quantity")
    return (m.isNotNull() & (pid.isNull() | (pid.rlike(INT_TEXT) & _try_cast(pid, "bigint").isNotNull())) &
            (qty.isNull() | (qty.rlike(INT_TEXT) & _try_cast(qty, "int").isNotNull())))


def element_typed(m: Column) -> Column:
    """An element that also has a numeric (or missing) price."""
    price = _field(m, "item_price")
    return element_ok(m) & (price.isNull() | (price.rlike(NUMBER_TEXT) &
                                              _try_cast(price, "decimal(18,2)").isNotNull()))


def items_from_elements(elems: Column) -> Column:
    """Typed items from parsed elements; null when the basket yields no lines."""
    items = F.transform(elems, lambda m: F.struct(
        _try_cast(_field(m, "product_id"), "bigint").alias("product_id"),
        _try_cast(_field(m, "quantity"), "int").alias("quantity"),
        _try_cast(_field(m, "item_price"), "decimal(18,2)").alias("item_price")))
    return F.when(F.forall(elems, element_ok), items)


def with_items(df: DataFrame, basket_col: str = "basket") -> DataFrame:
    """Add ``items`` (typed elements, null when the basket yields no lines).

    Parsed elements are a column of their own so the parse runs once per row
    even though two expressions read it.
    """
    return (df.withColumn("_elems", basket_elements(F.col(basket_col)))
            .withColumn("items", items_from_elements(F.col("_elems"))).drop("_elems"))


def line_items(bookings: DataFrame, basket_col: str | None = None) -> DataFrame:
    """One row per element of each basket that yields lines.

    ``bookings`` are cleaned bookings; ``basket_col`` names an already
    computed canonical basket column (computed here when absent). The
    generator is an inner explode: empty, null and unreadable baskets give no
    rows, and a product repeated in a basket gives repeated rows.
    """
    if basket_col is None:
        bookings = with_basket(bookings)
        basket_col = "basket"
    return lines_of(with_items(bookings, basket_col))


def lines_of(bookings: DataFrame) -> DataFrame:
    """One row per element of ``items``, for bookings whose baskets are parsed."""
    exploded = bookings.withColumn("_item", F.explode("items"))
    return exploded.select(*[F.col(f"_item.{c}").alias(c) if c in ("product_id", "quantity", "item_price")
                             else F.col(c) for c in LINE_COLUMNS])


def line_revenue(quantity: Column, price: Column) -> Column:
    """quantity x item_price, exact in decimal."""
    return quantity.cast("decimal(10,0)") * price
