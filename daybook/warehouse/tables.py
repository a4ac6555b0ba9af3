"""The warehouse: two analyst-facing catalog tables, partitioned by date only.

Region is deliberately not a partition column. It has only a few distinct values, and partitioning
by it would just multiply the number of small files.
"""

import re
from collections.abc import Sequence
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from daybook import schemas
from daybook.days import collect_distinct_dates, date_filter
from daybook.operators.rollups import MEASURES, roll_up, daily_totals
from daybook.runtime import run_concurrently, persisted, scratch_folder, unique_name
from daybook.storage import folders
from daybook.storage.dated import (
    DatePartitionedTable,
    DatePartitioned,
    get_or_create_table,
)

# Quoted text and hints are matched only so that their contents are not mistaken for comments.
_COMMENT_PATTERN = re.compile(
    r"""('(?:\\.|[^'\\])*'|"(?:\\.|[^"\\])*"|`[^`]*`|/\*\+.*?\*/)|--[^\n]*|/\*.*?\*/""",
    re.S,
)
_EXPLAIN_PATTERN = re.compile(
    r"(?:EXPLAIN\s+(?:(?:EXTENDED|CODEGEN|COST|FORMATTED)\s+)?)?", re.I
)
_METADATA_QUERY_PATTERN = re.compile(r"(?:DESC|DESCRIBE|SHOW)\s", re.I)


class Warehouse:
    """A database with ``sales_by_region`` and ``sales_by_region_product``, created if they do not exist.

    With a ``location`` the tables are external, so a session without a persistent catalog can recover
    them from that path. Otherwise they are managed tables. Existing tables are used as is.
    """

    def __init__(self, spark: SparkSession, database: str, location: str | None = None):
        if not re.fullmatch(r"\w+", database, re.ASCII):
            raise ValueError(f"not a database name: {database!r}")
        self.spark = spark
        self.database = database
        self._location = folders.qualify_path(spark, location) if location else None
        statement = f"CREATE DATABASE IF NOT EXISTS `{database}`"
        if location:
            spark.sql(statement + " LOCATION {path}", path=self._location)
        else:
            spark.sql(statement)
        self.by_region = self.dated_table("sales_by_region", schemas.SALES_BY_REGION)
        self.by_region_product = self.dated_table(
            "sales_by_region_product", schemas.SALES_BY_REGION_PRODUCT
        )
        self.tables = (self.by_region, self.by_region_product)

    @classmethod
    def scratch(cls, spark: SparkSession) -> "Warehouse":
        """Create an empty scratch warehouse in the cluster's shared directory."""
        return cls(spark, unique_name("daybook"), scratch_folder(spark, "warehouse"))

    def name_of(self, table_name: str) -> str:
        """Return the qualified name of a table in this warehouse."""
        return f"`{self.database}`.{table_name}"

    def location_of(self, table_name: str) -> str | None:
        """Return a table's storage path, or ``None`` if this warehouse uses managed tables."""
        return self._location and f"{self._location}/{table_name}"

    def dated_table(
        self, name: str, schema: StructType, layout: str = ""
    ) -> DatePartitionedTable:
        """Return a date-partitioned table in this warehouse, creating it if needed."""
        return get_or_create_table(
            self.spark, self.name_of(name), schema, self.location_of(name), layout
        )

    def sql(self, query: str, **parameters: object) -> DataFrame:
        """Run a read-only query, binding ``parameters`` to its ``:name`` markers.

        Both tables can be referenced by their unqualified names. The query is wrapped in a subquery, so
        statements that modify data fail to parse, and the session's current database is unchanged.
        ``EXPLAIN``, ``DESCRIBE`` and ``SHOW`` are read-only and are passed through.
        """
        table_names = {
            table.name.rpartition(".")[2]: table.name for table in self.tables
        }
        cleaned_query = (
            _COMMENT_PATTERN.sub(lambda match: match[1] or " ", query)
            .strip()
            .rstrip("; \t\r\n")
        )
        if _METADATA_QUERY_PATTERN.match(cleaned_query):
            table_name_pattern = rf"(?i)(?<=\s)({'|'.join(table_names)})\b"
            qualified_query = re.sub(
                table_name_pattern,
                lambda match: table_names[match[1].lower()],
                cleaned_query,
            )
            return self.spark.sql(
                re.sub(
                    r"(?i)^SHOW\s+TABLES$",
                    f"SHOW TABLES IN `{self.database}`",
                    qualified_query,
                )
            )
        explain_prefix = _EXPLAIN_PATTERN.match(cleaned_query)[0]
        ctes = ", ".join(
            f"{alias} AS (TABLE {qualified_name})"
            for alias, qualified_name in table_names.items()
        )
        statement = f"{explain_prefix}WITH {ctes} SELECT * FROM (\n{cleaned_query.removeprefix(explain_prefix)}\n)"
        return self.spark.sql(statement, args=parameters or None)


def load_rollups_from_fact(
    fact_df: DataFrame, *tables: DatePartitioned, dates: Sequence[date] | None = None
) -> list[date]:
    """Aggregate ``fact_df`` to each table's grain in one scan, and overwrite the partitions for ``dates``.

    For any two tables, the dimensions of one must be a superset of the other's. If ``dates`` is omitted,
    all run dates in ``fact_df`` are overwritten. Returns the dates for which rows were written.
    """

    def get_dimensions(table: DatePartitioned) -> list[str]:
        return [
            name for name in table.schema.names if name not in ("txn_date", *MEASURES)
        ]

    finest_table, *coarser_tables = sorted(
        tables, key=lambda table: -len(get_dimensions(table))
    )
    totals_df = daily_totals(
        fact_df if dates is None else fact_df.filter(date_filter(dates)),
        *get_dimensions(finest_table),
    )
    rollups = {finest_table: totals_df}
    for table in coarser_tables:
        rollups[table] = totals_df = roll_up(totals_df, *get_dimensions(table))
    with persisted(*rollups.values()):
        loaded_dates = collect_distinct_dates(totals_df, column="txn_date")
        overwrite_dates = loaded_dates if dates is None else dates
        run_concurrently(
            partial(table.replace, rollup_df, overwrite_dates)
            for table, rollup_df in rollups.items()
        )
    return loaded_dates
