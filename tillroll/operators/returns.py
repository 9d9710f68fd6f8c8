"""Take cancelled units off the sales that they undo.

A cancellation gives back units of the customer's latest earlier sales of the
product. With sales and cancellations in order of time, the sales not given back
yet are a stack: a cancellation takes from its top.

Scale: only products that a customer cancelled take part; all other sales pass
through. Their rows arrive sorted and are read as a stream, so a task holds the
sales of one customer and product, and no more.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import batched, groupby

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.functions.lines import line_total
from tillroll.operators.cleaning import cancelled_lines, valid_sales

_SALE = ["invoice_no", "stock_code", "customer_id", "invoice_ts", "quantity", "unit_price"]
_PRODUCT = ["customer_id", "stock_code"]


def units_given_back(events: list[tuple[bool, int]]) -> list[int]:
    """Units given back of every sale; ``events`` in order, each a sale or a cancellation and its units."""
    taken, stack = [], []
    for is_sale, units in events:
        if is_sale:
            stack.append(len(taken))
            taken.append([units, 0])
            continue
        while units and stack:
            sale = taken[stack[-1]]
            part = min(units, sale[0] - sale[1])
            sale[1] += part
            units -= part
            if sale[0] == sale[1]:
                stack.pop()
    return [back for _, back in taken]


def _matched(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Sales with the units given back; rows of a customer and product stand together, in order."""
    types = None

    def rows() -> Iterator[dict]:
        nonlocal types
        for batch in batches:
            types = batch.schema
            yield from batch.to_pylist()

    def sales() -> Iterator[dict]:
        for _, product in groupby(rows(), lambda r: (r["customer_id"], r["stock_code"])):
            product = list(product)
            back = units_given_back([(r["is_sale"], abs(r["quantity"])) for r in product])
            yield from ({**r, "units_cancelled": n} for r, n in zip((r for r in product if r["is_sale"]), back))

    for found in batched(sales(), 10_000):
        schema = pa.schema([*(types.field(c) for c in _SALE), ("units_cancelled", pa.int32())])
        yield pa.RecordBatch.from_pylist(list(found), schema=schema)


def net_sales(typed: DataFrame) -> DataFrame:
    """Every valid sale with ``units_cancelled`` and ``net_total``, the line total of the units left.

    A cancelled line gives back units sold to the same customer under the same
    stock code, at its own time or before. It takes from the latest sale first,
    and at equal times from the higher price, the larger invoice number and the
    larger quantity. A unit is given back once; cancelled units that find no sale
    are ignored, and so are lines without a customer, code or time.
    """
    named = F.col("customer_id").isNotNull() & F.col("stock_code").isNotNull() & F.col("invoice_ts").isNotNull()
    returns = cancelled_lines(typed).where((F.col("quantity") < 0) & named).select(*_SALE)
    cancelled = returns.select(*(F.col(c).alias(f"back_{c}") for c in _PRODUCT)).distinct()
    same = [F.col(c) == F.col(f"back_{c}") for c in _PRODUCT]
    sales = valid_sales(typed).select(*_SALE).join(cancelled, same, "left")
    involved = F.col("back_stock_code").isNotNull() & F.col("invoice_ts").isNotNull()
    events = (
        sales.where(involved)
        .select(*_SALE, F.lit(True).alias("is_sale"))
        .union(returns.withColumn("is_sale", F.lit(False)))
        .repartition(*_PRODUCT)
        .sortWithinPartitions(*_PRODUCT, "invoice_ts", F.desc("is_sale"), "unit_price", "invoice_no", "quantity")
    )
    schema = ", ".join(f"{c} {typed.schema[c].dataType.simpleString()}" for c in _SALE) + ", units_cancelled int"
    matched = events.mapInArrow(_matched, schema)
    every = matched.union(sales.where(~involved).select(*_SALE, F.lit(0).alias("units_cancelled")))
    return every.withColumn("left", F.col("quantity") - F.col("units_cancelled")).select(
        *_SALE, "units_cancelled", line_total("left", "unit_price").alias("net_total")
    )
