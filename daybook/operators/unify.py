"""Map each channel's source columns to the common fact schema."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, struct, xxhash64

from daybook.channels import DROPS, ORDERS, Channel
from daybook.days import collect_distinct_dates, date_filter
from daybook.functions.dates import parse_iso_date, parse_order_date
from daybook.functions.money import units_sold
from daybook.functions.numbers import parse_price, parse_integer
from daybook.operators.gate import QualityGate
from daybook.operators.repeats import split_duplicates
from daybook.operators.screening import validate_channels
from daybook.operators.versions import SALE_KEY
from daybook.runtime import union_all
from daybook.schemas import FACT, INT, LONG

FACT_KEY = ("run_date", *SALE_KEY)


def _order_values() -> dict[str, Column]:
    return {
        "txn_id": col("order_id").cast("string"),
        "txn_date": parse_order_date(col("order_date")),
    }


def _drop_values() -> dict[str, Column]:
    return {
        "customer_id": parse_integer(col("cust_id"), LONG),
        "product_name": col("item"),
        "quantity": parse_integer(col("qty"), INT),
        "unit_price": parse_price(col("price")),
        "txn_date": parse_iso_date(col("txn_date")),
    }


_TYPED_VALUES = {ORDERS: _order_values, DROPS: _drop_values}


def with_typed_values(rows: DataFrame, channel: Channel) -> DataFrame:
    """Add the channel's values using the fact schema's names and types. Unparseable values become null."""
    return rows.withColumns(_TYPED_VALUES[channel]())


def unify_channels(rows_by_channel: Mapping[Channel, DataFrame]) -> DataFrame:
    """Union all channels as fact rows. Negative quantities are data entry errors, and are corrected and flagged."""
    quantity = col("quantity")
    corrections = {"was_negative_qty": quantity < 0, "quantity": units_sold(quantity)}
    return union_all(
        with_typed_values(rows, channel)
        .withColumns({**corrections, "source_channel": lit(channel.name)})
        .select(*FACT.names)
        for channel, rows in rows_by_channel.items()
    )


def deduplicate_sales(fact: DataFrame) -> DataFrame:
    """Keep one full row per sale and run date, chosen deterministically.

    Validated rows normally contain no duplicates, which the key hashes alone can confirm.
    In that case ``fact`` is returned unchanged.
    """
    if fact.groupBy(xxhash64(*FACT_KEY)).count().filter(col("count") > 1).isEmpty():
        return fact
    split = split_duplicates(fact, FACT_KEY)
    values = struct(*(name for name in fact.columns if name not in FACT_KEY))
    deduplicated = split.repeated.groupBy(*FACT_KEY).agg(F.max(values).alias("kept"))
    return split.unique.unionByName(deduplicated.select(*FACT_KEY, "kept.*")).select(
        *fact.columns
    )


def build_validated_fact(
    raw_by_channel: Mapping[Channel, DataFrame], gate: QualityGate = QualityGate()
) -> DataFrame:
    """Build the fact table that the daily job would produce from the raw rows, without writing any stage's output."""
    validations = validate_channels(raw_by_channel, gate.duplicates)
    by_date = union_all(
        validation.tallies() for validation in validations.values()
    ).groupBy("run_date")
    gate_results = by_date.agg(*gate.verdict(F.sum("rejected"), F.sum("total")))
    passed_gate = date_filter(collect_distinct_dates(gate_results.filter("passed")))
    return unify_channels(
        {
            channel: validation.valid().filter(passed_gate)
            for channel, validation in validations.items()
        }
    )
