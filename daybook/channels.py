"""The two sales channels and their row validation rules."""

from dataclasses import dataclass, field

from pyspark.sql.types import StructType

from daybook import schemas


@dataclass(frozen=True, eq=False)
class Channel:
    """The schemas and validation rules for one source of sales data.

    Attributes:
        name: the value of ``source_channel`` and the channel's folder name.
        schema: schema of a landed row: the source columns plus ``run_date``.
        line_schema: schema of a landed raw line, when the channel is delivered as text.
        key: the id column, which must be unique per run date.
        required: columns that must be neither null nor empty, in priority order.
        marked: required columns in which a null marker such as ``NULL`` also counts as missing.
        seniority: the non-key source columns, in the sort order used to rank rows with a duplicate key.
    """

    name: str
    schema: StructType = field(repr=False)
    line_schema: StructType = field(repr=False)
    key: str
    required: tuple[str, ...]
    marked: tuple[str, ...]
    seniority: tuple[str, ...]

    @property
    def source_columns(self) -> list[str]:
        """The columns provided by the source, in schema order."""
        return [name for name in self.schema.names if name != "run_date"]


ORDERS = Channel(
    name="mysql",
    schema=schemas.LANDED_ORDER,
    line_schema=schemas.IMPORT_LINE,
    key="order_id",
    required=("order_id", "customer_id", "product_name", "region"),
    marked=("region",),
    seniority=(
        "created_at",
        "customer_id",
        "product_name",
        "region",
        "quantity",
        "unit_price",
        "order_date",
    ),
)
DROPS = Channel(
    name="csv",
    schema=schemas.LANDED_CSV_DROP,
    line_schema=schemas.DROP_LINE,
    key="txn_id",
    required=("txn_id", "cust_id", "item", "region"),
    marked=(),
    seniority=("cust_id", "item", "region", "qty", "price", "txn_date"),
)
CHANNELS = (ORDERS, DROPS)
