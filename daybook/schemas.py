"""Explicit schemas for all job inputs. Readers never rely on schema inference."""

from pyspark.sql.types import (
    BinaryType,
    BooleanType,
    DataType,
    DateType,
    DecimalType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

STRING = StringType()
INT = IntegerType()
LONG = LongType()
DOUBLE = DoubleType()
BOOLEAN = BooleanType()
BINARY = BinaryType()
DATE = DateType()
TIMESTAMP = TimestampType()
PRICE = DecimalType(10, 2)
# Store totals as decimals so that re-aggregation is exact regardless of row order.
MONEY = DecimalType(38, 2)


def build_schema(*base_schemas: StructType, **columns: DataType) -> StructType:
    """Build a schema from the fields of ``base_schemas`` followed by ``columns``."""
    base_fields = [field for schema in base_schemas for field in schema.fields]
    return StructType(
        base_fields
        + [StructField(name, data_type) for name, data_type in columns.items()]
    )


ORDER_SCHEMA = build_schema(
    order_id=LONG,
    customer_id=LONG,
    product_name=STRING,
    region=STRING,
    quantity=INT,
    unit_price=PRICE,
    order_date=STRING,
    created_at=TIMESTAMP,
)
CSV_DROP = build_schema(
    txn_id=STRING,
    cust_id=STRING,
    item=STRING,
    region=STRING,
    qty=STRING,
    price=STRING,
    txn_date=STRING,
)
LANDED_ORDER = build_schema(ORDER_SCHEMA, run_date=DATE)
LANDED_CSV_DROP = build_schema(CSV_DROP, run_date=DATE)

IMPORT_LINE = build_schema(file_name=STRING, run_date=DATE, line_no=LONG, line=STRING)
DELIVERY = build_schema(file_name=STRING, run_date=DATE, received_at=TIMESTAMP)
DROP_LINE = build_schema(DELIVERY, line_no=LONG, line=STRING)


def _build_fact_schema(quantity: DataType) -> StructType:
    return build_schema(
        txn_id=STRING,
        customer_id=LONG,
        product_name=STRING,
        region=STRING,
        quantity=quantity,
        unit_price=PRICE,
        txn_date=DATE,
        was_negative_qty=BOOLEAN,
        source_channel=STRING,
        run_date=DATE,
    )


# Quantity is 64-bit because abs() overflows on the minimum 32-bit value. Archived runs used 32 bits.
FACT = _build_fact_schema(quantity=LONG)
ARCHIVED_FACT = _build_fact_schema(quantity=INT)

SALES_BY_REGION = build_schema(
    region=STRING,
    total_revenue=MONEY,
    total_units=LONG,
    total_transactions=LONG,
    txn_date=DATE,
)
SALES_BY_REGION_PRODUCT = build_schema(
    region=STRING,
    product_name=STRING,
    total_revenue=MONEY,
    total_units=LONG,
    txn_date=DATE,
)
TOP_PRODUCTS = build_schema(
    product_name=STRING, total_revenue=MONEY, total_units=LONG, txn_date=DATE
)

_ATTEMPT_KEY = build_schema(
    dag_id=STRING, run_id=STRING, run_date=DATE, task_id=STRING, try_number=INT
)
TASK_ATTEMPT = build_schema(
    _ATTEMPT_KEY, state=STRING, start_date=TIMESTAMP, end_date=TIMESTAMP
)
ALERT = build_schema(
    _ATTEMPT_KEY, alert_at=TIMESTAMP, blocked_tasks=LONG, message=STRING
)

METRIC = build_schema(
    run_date=DATE, stage=STRING, channel=STRING, metric=STRING, value=DOUBLE
)
