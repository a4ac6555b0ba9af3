"""Parsing and validation rules as DuckDB expressions, shared by each package's ``sql`` module.

Those modules provide a simple reference implementation of every exact result for tests to compare against.
"""

SALE_VALUE = "(quantity::DECIMAL(20, 0) * unit_price)"
MONTH_START = "date_trunc('month', run_date)::DATE"

CURRENT_SALES = """current_sales AS (
    SELECT * FROM txn_history
    QUALIFY run_date = max(run_date) OVER (PARTITION BY txn_id, source_channel)
)"""

# Maps each order date format to its regex and strptime format.
DATE_FORMATS = {
    "yyyy-MM-dd": (r"\d{4}-\d\d-\d\d", "%Y-%m-%d"),
    "dd/MM/yyyy": (r"\d\d/\d\d/\d{4}", "%d/%m/%Y"),
    "MM-dd-yyyy": (r"\d\d-\d\d-\d{4}", "%m-%d-%Y"),
    "dd-MMM-yyyy": (r"\d\d-[A-Za-z]{3}-\d{4}", "%d-%b-%Y"),
}


def is_null_marker(expr: str) -> str:
    """Return SQL that checks whether ``expr`` is a null marker."""
    return rf"upper(trim({expr}, ' ')) IN ('NULL', '\N')"


def cast_matching(expr: str, pattern: str, data_type: str) -> str:
    """Return SQL that casts ``expr`` to ``data_type`` if it fully matches ``pattern`` and is in range."""
    return f"CASE WHEN regexp_full_match({expr}, '{pattern}') THEN TRY_CAST({expr} AS {data_type}) END"


def parse_date(expr: str, date_format: str) -> str:
    """Return SQL that parses ``expr`` as a date in ``date_format``."""
    pattern, strptime_format = DATE_FORMATS[date_format]
    is_well_formed = (
        f"regexp_full_match({expr}, '{pattern}') AND NOT contains({expr}, '0000')"
    )
    return f"CASE WHEN {is_well_formed} THEN try_strptime({expr}, '{strptime_format}')::DATE END"


def utc_day(timestamp: str) -> str:
    """Return SQL for the UTC date of a timestamp."""
    return f"make_timestamp(epoch_us({timestamp}))::DATE"


REGION_MISSING = f"(coalesce(region, '') = '' OR {is_null_marker('region')})"
ORDER_INCOMPLETE = f"(order_id IS NULL OR customer_id IS NULL OR coalesce(product_name, '') = '' OR {REGION_MISSING})"
DROP_INCOMPLETE = (
    "(txn_id != '' AND cust_id != '' AND item != '' AND region != '') IS NOT TRUE"
)

ORDER_DATE = (
    f"coalesce({', '.join(parse_date('order_date', name) for name in DATE_FORMATS)})"
)
DROP_CUSTOMER = cast_matching("cust_id", r" *[+-]?\d+ *", "BIGINT")
DROP_QUANTITY = cast_matching("qty", r" *[+-]?\d+ *", "INTEGER")
DROP_PRICE = cast_matching("price", r" *[+-]?\d+(\.\d+)? *", "DECIMAL(10, 2)")
DROP_DATE = parse_date("txn_date", "yyyy-MM-dd")
