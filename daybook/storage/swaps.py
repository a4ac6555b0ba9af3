"""Swap partition folders for rewritten ones, such that any later process can recover an interrupted swap.

New folders are staged in ``_swapping/<name>/new`` under the table root. Each partition is swapped with two
renames: the live folder moves to ``_swapping/<name>/old``, then the staged folder takes its place. On completion,
``<name>`` is archived under ``_retired``. Nothing is deleted, and the folder layout alone records swap progress.
"""

from pyspark.sql import SparkSession

from daybook.runtime import unique_name
from daybook.storage import folders

UNFINISHED, RETIRED = "_swapping", "_retired"


class PartitionSwap:
    """A partition swap for the table at ``root``. Pass ``name`` to resume an existing swap."""

    def __init__(self, spark: SparkSession, root: str, name: str | None = None):
        self._spark = spark
        self._root = root
        self._name = name or unique_name("swap")
        self._home = f"{root}/{UNFINISHED}/{self._name}"
        self.staging = f"{self._home}/new"

    def exchange(self, partition: str) -> None:
        """Replace the live ``partition`` folder with the staged one."""
        folders.create(self._spark, f"{self._home}/old")
        folders.move(
            self._spark, f"{self._root}/{partition}", f"{self._home}/old/{partition}"
        )
        self._fill(partition)

    def finish(self) -> None:
        """Promote staged partitions whose swap was interrupted between the two renames."""
        old_partitions = folders.list_dir(self._spark, f"{self._home}/old")
        for partition in set(old_partitions).intersection(
            folders.list_dir(self._spark, self.staging)
        ):
            self._fill(partition)

    def retire(self) -> None:
        """Finish and archive the swap. Staged partitions that were not swapped in are never published."""
        self.finish()
        folders.create(self._spark, f"{self._root}/{RETIRED}")
        folders.move(self._spark, self._home, f"{self._root}/{RETIRED}/{self._name}")

    def _fill(self, partition: str) -> None:
        live_path = f"{self._root}/{partition}"
        try:
            folders.move(self._spark, f"{self.staging}/{partition}", live_path)
        except OSError:
            # A concurrent reader may have already completed the swap.
            if not folders.exists(self._spark, live_path):
                raise


def list_pending_swaps(spark: SparkSession, root: str) -> list[PartitionSwap]:
    """List the in-progress or interrupted swaps for the table at ``root``."""
    return [
        PartitionSwap(spark, root, name)
        for name in folders.list_dir(spark, f"{root}/{UNFINISHED}")
    ]
