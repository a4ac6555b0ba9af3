"""Row-level validation rules: required fields first, then duplicate ids within a run date."""

from collections.abc import Mapping
from enum import Enum
from functools import partial, reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    isnull,
    lit,
    monotonically_increasing_id,
    struct,
    when,
)

from daybook.channels import Channel
from daybook.functions.text import is_null_marker
from daybook.operators.repeats import split_duplicates
from daybook.operators.skew import subtract_rows
from daybook.runtime import run_concurrently, materialize
from daybook.schemas import STRING

INCOMPLETE = "null_required_field"


class DuplicatePolicy(Enum):
    """How to handle an id that appears on multiple complete rows of a run date."""

    ONE_PER_KEY = (
        "one_per_key"  # no copy is valid, and one representative is quarantined
    )
    KEEP_FIRST = "keep_first"  # the first copy is valid, and the others are quarantined
    ALL_COPIES = "all_copies"  # every copy is quarantined

    def rejected_count(self, copies: Column) -> Column:
        """Return the number of rows quarantined for an id that appears on ``copies`` complete rows."""
        count_by_policy = {
            DuplicatePolicy.ONE_PER_KEY: lit(1),
            DuplicatePolicy.KEEP_FIRST: copies - 1,
            DuplicatePolicy.ALL_COPIES: copies,
        }
        return when(copies > 1, count_by_policy[self]).otherwise(0)


def is_missing(channel: Channel, field_name: str) -> Column:
    """Check whether a required field is missing. A string of only spaces counts as present. Never null."""
    value = col(field_name)
    missing = value.isNull()
    if channel.schema[field_name].dataType == STRING:
        missing |= value == ""
    if field_name in channel.marked:
        missing |= is_null_marker(value)
    return missing


def is_incomplete(channel: Channel) -> Column:
    """Check whether any required field is missing. Never null."""
    return reduce(or_, (is_missing(channel, name) for name in channel.required))


def first_missing_field(channel: Channel) -> Column:
    """Return the name of the highest-priority missing field, or null for a complete row."""
    return coalesce(
        *(when(is_missing(channel, name), name) for name in channel.required)
    )


def id_if_complete(channel: Channel) -> Column:
    """Return the row's id, or null if it is incomplete, since incomplete rows never count as duplicates."""
    return when(~is_incomplete(channel), col(channel.key))


class ChannelValidation:
    """One channel's raw rows, split into valid and rejected rows.

    The constructor eagerly counts each date's rows and finds the duplicate ``ids``. Only rejected rows are
    aggregated, and partial aggregation first reduces even a heavily duplicated id to one row per task.

    Set ``for_quarantine`` if the rejected rows will be read, so that incomplete rows are materialized
    whenever the duplicates are.
    """

    def __init__(
        self,
        rows: DataFrame,
        channel: Channel,
        policy: DuplicatePolicy = DuplicatePolicy.ONE_PER_KEY,
        *,
        for_quarantine: bool = False,
    ):
        self._channel = channel
        self._policy = policy
        raw_rows = rows.select(*channel.schema.names)
        self.ids = split_duplicates(
            raw_rows,
            ["run_date", channel.key],
            is_incomplete(channel),
            with_totals=True,
            store_exempt=for_quarantine,
        )
        self._first = _deduplicate_by_id(self.ids.repeated, channel)
        if policy is DuplicatePolicy.KEEP_FIRST:
            self._first = materialize(self._first, "first_copies")

    def valid(self) -> DataFrame:
        """Return the valid rows, one per run date and id, with the id's row count in ``copies``."""
        valid = _with_single_copy_count(self.ids.unique)
        return (
            valid.unionByName(self._first)
            if self._policy is DuplicatePolicy.KEEP_FIRST
            else valid
        )

    def rejected(self) -> DataFrame:
        """Return the rows to quarantine, with ``reject_reason`` and the number of ``copies`` each represents."""
        incomplete = is_incomplete(self._channel)
        invalid_rows = self.ids.exempt_or_repeated
        if self._policy is DuplicatePolicy.ONE_PER_KEY and invalid_rows is not None:
            # A unique row id puts each incomplete row in its own group, so it is not deduplicated.
            row_id = when(incomplete, monotonically_increasing_id())
            rows = _deduplicate_by_id(
                invalid_rows.withColumn("_place", row_id), self._channel, "_place"
            )
        else:
            rows = _with_single_copy_count(self.ids.exempt).unionByName(
                self._duplicates()
            )
        reason = when(incomplete, INCOMPLETE).otherwise(
            f"duplicate_{self._channel.key}"
        )
        return rows.withColumn("reject_reason", reason)

    def tallies(self) -> DataFrame:
        """Return partial counts that sum to each run date's ``total`` and ``rejected``, without reading full rows."""
        row_counts = self.ids.rows.select(
            "run_date", lit(1), is_incomplete(self._channel).cast("int")
        )
        duplicate_counts = self.ids.keys.select(
            "run_date", lit(0), self._policy.rejected_count(col("copies"))
        )
        return row_counts.union(duplicate_counts).toDF("run_date", "total", "rejected")

    def _duplicates(self) -> DataFrame:
        if self._policy is DuplicatePolicy.ALL_COPIES:
            return _with_single_copy_count(self.ids.repeated)
        if self._policy is DuplicatePolicy.KEEP_FIRST:
            return _with_single_copy_count(
                subtract_rows(self.ids.repeated, self._first.drop("copies"))
            )
        return self._first


def validate_channels(
    raw_by_channel: Mapping[Channel, DataFrame],
    policy: DuplicatePolicy,
    *,
    for_quarantine: bool = False,
) -> dict[Channel, ChannelValidation]:
    """Validate all channels concurrently."""
    validations = run_concurrently(
        partial(ChannelValidation, rows, channel, policy, for_quarantine=for_quarantine)
        for channel, rows in raw_by_channel.items()
    )
    return dict(zip(raw_by_channel, validations, strict=True))


def _deduplicate_by_id(
    rows: DataFrame, channel: Channel, *extra_key_cols: str
) -> DataFrame:
    """Keep the first row per run date and id by ``channel.seniority``, nulls last, and count its ``copies``.

    Rows that differ in ``extra_key_cols`` are not treated as duplicates.
    """
    sort_fields = []
    for name in channel.seniority:
        if name not in channel.required:
            sort_fields.append(isnull(name).alias(f"no_{name}"))
        sort_fields.append(col(name))
    return (
        rows.groupBy("run_date", channel.key, *extra_key_cols)
        .agg(F.min(struct(*sort_fields)).alias("first"), count("*").alias("copies"))
        .select("run_date", channel.key, "first.*", "copies")
        .select(*channel.schema.names, "copies")
    )


def _with_single_copy_count(rows: DataFrame) -> DataFrame:
    return rows.withColumn("copies", lit(1).cast("long"))
