"""Feeds that ingest a channel's data into the landing zone by run date."""

import logging
from collections.abc import Collection, Sequence
from dataclasses import dataclass
from datetime import date
from typing import Protocol

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from daybook.channels import ORDERS, Channel
from daybook.runtime import persisted, small_frame, union_all
from daybook.schemas import DELIVERY
from daybook.sources.deliveries import land_deliveries
from daybook.sources.drop_text import parse_drop_lines
from daybook.sources.import_text import parse_import_lines
from daybook.sources.jdbc import Database, import_orders
from daybook.sources.text_files import list_inbox, read_inbox
from daybook.storage.dated import is_small_write
from daybook.storage.lake import Lake

log = logging.getLogger(__name__)

HIDDEN_FILE = "hidden_file"


class Feed(Protocol):
    """Data source for a single channel."""

    channel: Channel

    def land(self, lake: Lake, dates: Sequence[date]) -> Collection[date] | None:
        """Overwrite the channel's landing and quarantine partitions for ``dates``.

        Feeds that can distinguish empty input from missing input return the dates with missing input.
        """


@dataclass(frozen=True)
class RowFeed:
    """Feed backed by a DataFrame that already has the channel's columns and a ``run_date``."""

    channel: Channel
    rows: DataFrame

    def land(self, lake: Lake, dates: Sequence[date]) -> None:
        lake.landing[self.channel].replace(
            self.rows, dates, cluster=is_small_write(self.rows)
        )
        lake.unreadable[self.channel].clear(dates)


@dataclass(frozen=True)
class DatabaseFeed:
    """Feed that imports a current snapshot of the operational table."""

    database: Database
    table: str
    channel = ORDERS

    def land(self, lake: Lake, dates: Sequence[date]) -> None:
        if len(dates) > 1:
            raise ValueError(
                "a live table has no past states, so it can feed only one run date"
            )
        import_orders(lake, self.database, self.table, dates[0])
        lake.unreadable[self.channel].clear(dates)


@dataclass(frozen=True)
class LineFeed:
    """Feed of numbered text lines in the channel's format. The raw text is stored before parsing."""

    channel: Channel
    lines: DataFrame

    def land(self, lake: Lake, dates: Sequence[date]) -> None:
        _land_text(lake, self.channel, self.lines, dates)
        _parse_landed_text(lake, self.channel, dates)


@dataclass(frozen=True)
class InboxFeed:
    """Feed that reads text files in the channel's format from ``<inbox>/<run date>/``.

    Every file under that folder is a delivery, and an empty file deletes its previously landed lines.
    Files that Spark treats as hidden are recorded in quarantine. Dates without files keep their existing
    data, so clearing the inbox is safe. Dates with neither are reported as missing input.
    """

    channel: Channel
    inbox: str

    def land(self, lake: Lake, dates: Sequence[date]) -> Collection[date]:
        spark, channel = lake.spark, self.channel
        files = list_inbox(spark, self.inbox, dates)
        visible_files, hidden_files = (
            [file for file in files if file.is_hidden == hidden]
            for hidden in (False, True)
        )
        if delivered_dates := sorted({file.run_date for file in visible_files}):
            lines = read_inbox(spark, self.inbox, delivered_dates)
            _land_text(
                lake,
                channel,
                lines,
                delivered_dates,
                small_frame(spark, visible_files, DELIVERY),
            )
        for file in hidden_files:
            log.warning(
                "%s/%s/%s is not read because of its name",
                self.inbox,
                file.run_date,
                file.file_name,
            )

        # Retain hidden-file records until the inbox contains files for their date again.
        dates_without_files = set(dates).difference(file.run_date for file in files)
        existing_hidden_df = (
            lake.unreadable[channel]
            .read(dates_without_files)
            .filter(col("status") == HIDDEN_FILE)
        )
        new_hidden_df = small_frame(spark, hidden_files, DELIVERY).withColumn(
            "status", lit(HIDDEN_FILE)
        )
        dates_with_text = sorted(
            lake.text[channel].dates().intersection(dates).union(delivered_dates)
        )
        _parse_landed_text(
            lake, channel, dates_with_text, existing_hidden_df, new_hidden_df
        )
        return set(dates).difference(dates_with_text, lake.landing[channel].dates())


def _land_text(
    lake: Lake,
    channel: Channel,
    lines: DataFrame,
    dates: Sequence[date],
    files_df: DataFrame | None = None,
) -> None:
    """Store raw text, overwriting date partitions for order exports and upserting CSV drops by file."""
    if channel is ORDERS:
        lake.text[ORDERS].replace(lines, dates, cluster=False)
    else:
        land_deliveries(lake, lines, dates, files_df)


def _parse_landed_text(
    lake: Lake, channel: Channel, dates: Sequence[date], *skipped_file_dfs: DataFrame
) -> None:
    parse = parse_import_lines if channel is ORDERS else parse_drop_lines
    is_valid = col("status") == "ok"
    parsed_df = parse(lake.text[channel].read(dates))
    with persisted(parsed_df):
        lake.landing[channel].replace(parsed_df.filter(is_valid), dates, cluster=False)
        lake.unreadable[channel].replace(
            union_all([parsed_df.filter(~is_valid), *skipped_file_dfs]), dates
        )
