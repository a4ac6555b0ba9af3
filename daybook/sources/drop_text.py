"""Parse CSV files from outlets: a header line, optionally quoted fields and one record per line.

Spark's CSV parser silently repairs stray quotes. Malformed lines must be quarantined instead,
so this module validates each line strictly against the format.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    array_join,
    arrays_overlap,
    coalesce,
    col,
    concat,
    count_if,
    get,
    isnull,
    length,
    lit,
    regexp_extract_all,
    regexp_replace,
    replace,
    size,
    sort_array,
    split,
    when,
)

from daybook.channels import DROPS
from daybook.days import collect_distinct_dates
from daybook.functions.text import full_match, null_if_in
from daybook.operators.skew import salted_join
from daybook.runtime import materialize
from daybook.schemas import DELIVERY, CSV_DROP, DROP_LINE
from daybook.sources.tables import read_table
from daybook.storage.lake import Lake

_BYTE_ORDER_MARK = "\N{BYTE ORDER MARK}"
# Possessive quantifiers keep matching linear and avoid stack overflows on long lines.
_FIELD_PATTERN = r'(?:"(?:[^"]++|"")*+"|[^,"]*+)'
_RECORD_PATTERN = ",".join([_FIELD_PATTERN] * len(CSV_DROP))
_HEADER_PATTERN = f"{_BYTE_ORDER_MARK}?" + ",".join(
    f'(?:{name}|"{name}")' for name in CSV_DROP.names
)


def _is_data_line() -> Column:
    return (col("line_no") > 1) & (col("line") != "")


def _split_record(line: Column) -> Column:
    quote_aware_split = regexp_extract_all(
        concat(line, lit(",")), lit(f"({_FIELD_PATTERN}),")
    )
    return when(line.contains('"'), quote_aware_split).otherwise(split(line, ","))


def _unquote(field: Column) -> Column:
    unquoted = replace(field.substr(lit(2), length(field) - 2), lit('""'), lit('"'))
    return null_if_in(when(field.startswith('"'), unquoted).otherwise(field), "")


def parse_drop_lines(lines: DataFrame) -> DataFrame:
    """Parse each data line into a ``status`` and either seven fields (if ``ok``) or the raw text.

    If a delivery does not start with the expected header, its columns cannot be trusted, so all its
    lines are rejected as ``bad_header``. Otherwise, lines that violate the format are ``malformed``.
    """
    line = col("line")
    valid_headers_df = lines.filter(
        (col("line_no") == 1) & full_match(line, _HEADER_PATTERN)
    ).select(*DELIVERY.names, lit(True).alias("accepted"))
    status = when(isnull("accepted"), "bad_header").when(
        ~full_match(line, _RECORD_PATTERN), "malformed"
    )
    fields = [
        _unquote(get("fields", index)).alias(name)
        for index, name in enumerate(CSV_DROP.names)
    ]
    return (
        salted_join(
            lines.filter(_is_data_line()), valid_headers_df, DELIVERY.names, "left"
        )
        .withColumn("status", status.otherwise("ok"))
        .withColumn("fields", when(col("status") == "ok", _split_record(line)))
        .select(*DROP_LINE.names, "status", *fields)
        .withColumn("line", when(col("status") != "ok", line))
    )


def detect_header_drift(lines: DataFrame) -> DataFrame:
    """Compare each delivery's header with the expected columns and count its data lines."""
    cleaned_header = regexp_replace("line", rf'\A{_BYTE_ORDER_MARK}|"', "")
    headers_df = lines.filter((col("line_no") == 1) & (col("line") != "")).select(
        *DELIVERY.names, split(cleaned_header, ",").alias("names")
    )
    line_counts_df = lines.groupBy(*DELIVERY.names).agg(
        count_if(_is_data_line()).alias("data_lines")
    )
    actual = coalesce("names", array())
    expected = lit(CSV_DROP.names)
    status = (
        when(actual == expected, "ok")
        .when(sort_array(actual) == sort_array(expected), "reordered")
        .when(arrays_overlap(actual, expected), "changed")
        .otherwise("no_header")
    )
    return line_counts_df.join(headers_df, DELIVERY.names, "left").select(
        *DELIVERY.names,
        status.alias("status"),
        array_join(array_except(expected, actual), ",").alias("missing_names"),
        size(F.filter(actual, lambda name: ~name.isin(CSV_DROP.names))).alias(
            "unexpected_names"
        ),
        "data_lines",
    )


def read_drop_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse all deliveries and quarantine invalid lines with their raw text."""
    lines = read_table(spark, data_dir, "drop_lines")
    parsed_df = materialize(parse_drop_lines(lines), "parsed_lines")
    invalid_df = parsed_df.filter(col("status") != "ok")
    Lake.scratch(spark).unreadable[DROPS].replace(
        invalid_df, collect_distinct_dates(lines)
    )
    return parsed_df.drop("line")


def check_drop_headers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect schema drift in the delivered files so that changes can be reported to the outlet."""
    return detect_header_drift(read_table(spark, data_dir, "drop_lines"))
