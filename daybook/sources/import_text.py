"""Parse text exports of the operational table: positional fields with no header or quoting."""

from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    count_if,
    get,
    isnotnull,
    lit,
    octet_length,
    replace,
    split,
    substring_index,
    when,
)

from daybook.channels import ORDERS
from daybook.days import collect_distinct_dates
from daybook.functions.dates import parse_utc_timestamp
from daybook.functions.numbers import cast_matching
from daybook.functions.text import EXPORT_NULL, null_if_in
from daybook.runtime import materialize
from daybook.schemas import IMPORT_LINE, INT, LONG, ORDER_SCHEMA, PRICE
from daybook.sources.tables import read_table
from daybook.storage.lake import Lake

_INTEGER_PATTERN = "-?[0-9]+"
_PRICE_PATTERN = r"-?[0-9]{1,8}(?:\.[0-9]{1,2})?"
_TIMESTAMP_PREFIX_PATTERN = r"\A[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}"


def _has_all_fields(line: Column) -> Column:
    comma_count = octet_length(line) - octet_length(replace(line, lit(",")))
    return comma_count == len(ORDER_SCHEMA) - 1


def parse_import_lines(lines: DataFrame) -> DataFrame:
    """Parse each non-empty line into a ``status`` and either typed fields (if ``ok``) or the raw text.

    The status is ``field_count`` if a line does not have exactly eight fields (e.g. a product name
    contains a comma), and ``bad_value`` if a number or timestamp cannot be parsed.
    """
    line = col("line")
    raw_fields = {
        name: null_if_in(get("fields", index), "", EXPORT_NULL)
        for index, name in enumerate(ORDER_SCHEMA.names)
    }
    cast_exprs = {
        "order_id": cast_matching(col("order_id"), _INTEGER_PATTERN, LONG),
        "customer_id": cast_matching(col("customer_id"), _INTEGER_PATTERN, LONG),
        "quantity": cast_matching(col("quantity"), _INTEGER_PATTERN, INT),
        "unit_price": cast_matching(col("unit_price"), _PRICE_PATTERN, PRICE),
        "created_at": parse_utc_timestamp(col("created_at")),
    }
    typed_cols = {
        name: col(f"read_{name}" if name in cast_exprs else name)
        for name in ORDER_SCHEMA.names
    }
    has_bad_value = reduce(
        or_, (isnotnull(name) & typed_cols[name].isNull() for name in cast_exprs)
    )
    status = when(~_has_all_fields(line), "field_count").when(
        has_bad_value, "bad_value"
    )
    return (
        lines.filter(line != "")
        .withColumn("fields", split(line, ",", len(ORDER_SCHEMA)))
        .withColumns(raw_fields)
        .withColumns({f"read_{name}": expr for name, expr in cast_exprs.items()})
        .withColumn("status", status.otherwise("ok"))
        .select(
            *IMPORT_LINE.names,
            "status",
            *(
                when(col("status") == "ok", typed_cols[name]).alias(name)
                for name in ORDER_SCHEMA.names
            ),
        )
        .withColumn("line", when(col("status") != "ok", line))
    )


def detect_column_order(lines: DataFrame) -> DataFrame:
    """Detect whether each file's columns are in ``pinned`` or ``alphabetical`` order.

    ``created_at`` is last in the pinned order and first in the alphabetical order that an export may
    fall back to. The layout is chosen by majority vote among lines with the expected field count.
    """
    line = col("line")
    has_all_fields = _has_all_fields(line)

    def count_timestamps_at(position: int) -> Column:
        return count_if(
            has_all_fields
            & substring_index(line, ",", position).rlike(_TIMESTAMP_PREFIX_PATTERN)
        )

    vote_margin = col("time_last") - col("time_first")
    layout = (
        when(vote_margin > 0, "pinned")
        .when(vote_margin < 0, "alphabetical")
        .otherwise("unknown")
    )
    return (
        lines.groupBy("file_name", "run_date")
        .agg(
            count_if(line != "").alias("line_count"),
            count_if((line != "") & ~has_all_fields).alias("wrong_width"),
            count_timestamps_at(-1).alias("time_last"),
            count_timestamps_at(1).alias("time_first"),
        )
        .withColumn("layout", layout)
    )


def read_import_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse all import lines into typed rows and quarantine invalid lines with their raw text."""
    lines = read_table(spark, data_dir, "import_lines")
    parsed_df = materialize(parse_import_lines(lines), "parsed_lines")
    invalid_df = parsed_df.filter(col("status") != "ok")
    Lake.scratch(spark).unreadable[ORDERS].replace(
        invalid_df, collect_distinct_dates(lines)
    )
    return parsed_df.drop("line")


def check_import_column_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect each import file's column order, since a wrong order would corrupt all downstream stages."""
    return detect_column_order(read_table(spark, data_dir, "import_lines"))
