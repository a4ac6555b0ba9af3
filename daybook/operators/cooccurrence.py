"""Exact top-k co-occurring partners per item, without generating every pair in a long basket.

Short baskets are counted directly, which yields a bounded number of pairs per row. In a long basket
an item is paired only with the *prefix*: the most frequent items, plus the first by name because names
break ties. The rest of the basket, the *suffix*, gives an upper bound for every other partner. An item
is resolved once the exact counts of its top partners beat all those bounds. Unresolved items are counted
in tiles of the item-by-partner matrix, where a basket takes one row per tile regardless of its size.
"""

import math
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    desc,
    explode,
    least,
    lit,
    pmod,
    struct,
    when,
    xxhash64,
)

from daybook.operators.ranking import number_rows, top_rows
from daybook.operators.skew import ROWS_PER_SALT_BUCKET, salted_join
from daybook.runtime import run_concurrently, core_count, materialize, union_all

# Up to this size, counting a basket's pairs directly is cheaper than the multi-pass prefix search.
MAX_SHORT_BASKET_SIZE = 64
TILE_ITEMS = 1024
_PREFIX_WIDTH = 24
_SHORTLIST_FACTOR = 3
_PAIR_KEY = ["item", "partner"]


def top_partners(
    items: DataFrame,
    basket: Sequence[str],
    count: int,
    longest_short: int = MAX_SHORT_BASKET_SIZE,
) -> DataFrame:
    """Return the top ``count`` partners per ``item``: ``partner``, ``shared`` (basket count) and ``place`` (rank).

    ``items`` holds distinct rows of the ``basket`` columns and the string column ``item``. It is read several times.
    """
    basket = list(basket)
    basket_sizes = items.groupBy(*basket).count()
    long_baskets = materialize(
        basket_sizes.filter(col("count") > longest_short), "long_baskets"
    )
    if long_baskets.isEmpty():
        return _top_pairs(_count_pairs(items, basket), "shared", count)

    short_basket_items = salted_join(items, long_baskets, basket, "left_anti")
    long_basket_items = salted_join(items, long_baskets, basket, "left_semi")
    short_pairs, members = run_concurrently(
        [
            lambda: materialize(
                _count_pairs(short_basket_items, basket), "short_pairs"
            ),
            lambda: materialize(
                _with_prefix_depth(long_basket_items, items, basket), "members"
            ),
        ]
    )
    query_items = members.drop("depth")
    prefix_width = max(count + 1, min(longest_short, _PREFIX_WIDTH))
    top_pairs, unresolved = _PrefixSearch(
        query_items, members, basket, prefix_width
    ).run(short_pairs, count)
    unresolved = materialize(unresolved, "unsettled")
    results = [
        _top_pairs(short_pairs, "shared", count).join(
            _distinct_items(query_items), "item", "left_anti"
        ),
        top_pairs.join(unresolved, "item", "left_anti"),
    ]
    if not unresolved.isEmpty():
        results.append(
            _count_in_tiles(unresolved, query_items, short_pairs, basket, count)
        )
    # Spark 4.1 can misplan a join with a union of identically partitioned inputs, so materialize the union.
    return materialize(union_all(results), "partners")


class _PrefixSearch:
    """Search for top partners by pairing ``query_items`` with the prefix of each long basket they are in."""

    def __init__(
        self,
        query_items: DataFrame,
        members: DataFrame,
        basket: list[str],
        prefix_width: int,
    ):
        partners = members.withColumnRenamed("item", "partner")
        self.asking = query_items
        self.basket = basket
        self.width = prefix_width
        self.front = partners.filter(col("depth") <= prefix_width).drop("depth")
        self.hidden = partners.filter(col("depth") > prefix_width).drop("depth")

    def run(self, short_pairs: DataFrame, count: int) -> tuple[DataFrame, DataFrame]:
        """Return each query item's provisional top partners, and the unresolved items that may have better ones."""
        suffix_counts, basket_stats = run_concurrently(
            [self._times_hidden, self._exposure]
        )
        max_uncounted = least(
            col("long_baskets") - col("met"),
            "cut_baskets",
            coalesce("times_hidden", lit(0)),
        )
        bounded_pairs = (
            materialize(self._seen_pairs(short_pairs), "seen_pairs")
            .transform(salted_join, basket_stats, ["item"])
            .transform(salted_join, suffix_counts, ["partner"], "left")
            .select(
                *_PAIR_KEY, "shared", (col("shared") + max_uncounted).alias("at_most")
            )
        )
        shortlist_size = count * _SHORTLIST_FACTOR
        shortlist = materialize(
            _top_pairs(bounded_pairs, "at_most", shortlist_size), "shortlist"
        )
        top_pairs = materialize(
            _top_pairs(self._count_in_full(shortlist), "shared", count), "best"
        )

        # An observed partner outside the shortlist cannot beat the upper bound of the last shortlisted one.
        cutoff_bounds = shortlist.filter(col("place") == shortlist_size).select(
            "item", "at_most", "partner"
        )
        bounds = cutoff_bounds.unionByName(
            _unseen_partner_bounds(basket_stats, suffix_counts)
        )
        bounds = bounds.select("item", _partner_sort_key("at_most").alias("rival"))
        return top_pairs, _distinct_items(
            top_pairs.join(bounds, "item").filter(
                col("rival") < _partner_sort_key("shared")
            )
        )

    def _times_hidden(self) -> DataFrame:
        return materialize(
            self.hidden.groupBy("partner").agg(F.count("*").alias("times_hidden")),
            "hidden",
        )

    def _exposure(self) -> DataFrame:
        """Per item, count its long baskets and those with a suffix, and find the min and max suffix start name."""
        suffix_starts = self.hidden.groupBy(*self.basket).agg(
            F.min("partner").alias("cut")
        )
        baskets_by_item = salted_join(
            self.asking, suffix_starts, self.basket, "left"
        ).groupBy("item")
        basket_stats = baskets_by_item.agg(
            F.count("*").alias("long_baskets"),
            F.count("cut").alias("cut_baskets"),
            F.min("cut").alias("first_cut"),
            F.max("cut").alias("last_cut"),
        )
        return materialize(basket_stats, "exposure")

    def _seen_pairs(self, short_pairs: DataFrame) -> DataFrame:
        """Count each pair's known co-occurrences (``shared``) and how many came from a prefix (``met``)."""
        repartitioned = self.asking.repartition(
            core_count(self.asking.sparkSession), "item", *self.basket
        )
        prefix_pairs = (
            salted_join(
                repartitioned,
                self.front,
                self.basket,
                rows_per_lane=max(ROWS_PER_SALT_BUCKET // self.width, 1),
            )
            .filter("item != partner")
            .groupBy(*_PAIR_KEY)
            .agg(F.count("*").alias("shared"), F.count("*").alias("met"))
        )
        query_short_pairs = salted_join(
            short_pairs, _distinct_items(self.asking), ["item"], "left_semi"
        )
        combined = prefix_pairs.unionByName(query_short_pairs.withColumn("met", lit(0)))
        return combined.groupBy(*_PAIR_KEY).agg(
            F.sum("shared").alias("shared"), F.sum("met").alias("met")
        )

    def _count_in_full(self, shortlist: DataFrame) -> DataFrame:
        """Compute exact counts by adding the baskets where a shortlisted partner is in the suffix."""
        inexact_pairs = shortlist.filter("at_most > shared").select(*_PAIR_KEY)
        probes = salted_join(self.asking, inexact_pairs, ["item"])
        suffix_matches = probes.join(
            self.hidden, [*self.basket, "partner"], "left_semi"
        )
        combined = union_all([shortlist, suffix_matches.withColumn("shared", lit(1))])
        return combined.groupBy(*_PAIR_KEY).agg(F.sum("shared").alias("shared"))


def _count_in_tiles(
    targets: DataFrame,
    members: DataFrame,
    short_pairs: DataFrame,
    basket: list[str],
    count: int,
) -> DataFrame:
    """Return the top partners of ``targets``. One task aggregates each tile and emits only its top pairs."""
    row_tiles, column_tiles = (
        math.ceil(_distinct_items(rows).count() / TILE_ITEMS)
        for rows in (targets, members)
    )
    row = pmod(xxhash64("item"), row_tiles).alias("row")
    column = pmod(xxhash64("partner"), column_tiles).alias("column")
    target_members, target_pairs = (
        salted_join(rows, targets, ["item"], "left_semi")
        for rows in (members, short_pairs)
    )
    items = target_members.groupBy(*basket, row).agg(
        collect_list("item").alias("items")
    )
    partners = members.withColumnRenamed("item", "partner").groupBy(*basket, column)
    long_entries = salted_join(
        items,
        partners.agg(collect_list("partner").alias("partners"), lit(1).alias("shared")),
        basket,
        rows_per_lane=max(ROWS_PER_SALT_BUCKET // TILE_ITEMS // column_tiles, 1),
    )
    short_entries = target_pairs.select(
        row,
        column,
        array("item").alias("items"),
        array("partner").alias("partners"),
        "shared",
    )

    def aggregate_tile(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        indexes = {"items": {}, "partners": {}}
        counts = np.zeros((0, 0), np.int64)
        for entry in (
            batch.slice(i, 1).to_pylist()[0]
            for batch in batches
            for i in range(len(batch))
        ):
            cells = [
                [index.setdefault(name, len(index)) for name in entry[axis]]
                for axis, index in indexes.items()
            ]
            if (required_size := max(map(len, indexes.values()))) > len(counts):
                counts = np.pad(counts, (0, required_size))
            counts[np.ix_(*cells)] += entry["shared"]
        names = sorted(indexes["partners"])
        counts_by_name = counts[:, [indexes["partners"][name] for name in names]]
        records = []
        for item, item_index in indexes["items"].items():
            # Take one extra, since an item is also paired with itself.
            top_indices = np.argsort(-counts_by_name[item_index], kind="stable")[
                : count + 1
            ]
            records += [
                {
                    "item": item,
                    "partner": names[i],
                    "shared": counts_by_name[item_index, i],
                }
                for i in top_indices
            ]
        yield pa.RecordBatch.from_pylist(records)

    tiles = (
        long_entries.select(*short_entries.columns)
        .unionByName(short_entries)
        .groupBy("row", "column")
    )
    pairs = tiles.applyInArrow(
        aggregate_tile, "item string, partner string, shared long"
    )
    return _top_pairs(pairs.filter("item != partner AND shared > 0"), "shared", count)


def _unseen_partner_bounds(
    basket_stats: DataFrame, suffix_counts: DataFrame
) -> DataFrame:
    """Return, per item, the highest basket count and earliest name that an unobserved partner could have."""
    cut_baskets = col("cut_baskets")
    max_suffix_count = suffix_counts.agg(F.max("times_hidden")).scalar()
    # To be in the suffix of all of an item's baskets, a partner cannot sort before any of their suffix starts.
    min_name = when(max_suffix_count >= cut_baskets, col("last_cut")).otherwise(
        col("first_cut")
    )
    upper_bound = least(cut_baskets, max_suffix_count).alias("at_most")
    return basket_stats.filter(cut_baskets > 0).select(
        "item", upper_bound, min_name.alias("partner")
    )


def _with_prefix_depth(
    members: DataFrame, items: DataFrame, basket: list[str]
) -> DataFrame:
    """Add ``depth``, the smallest prefix width that includes each member of a long basket."""
    members = salted_join(members, items.groupBy("item").count(), ["item"])
    members = number_rows(members, basket, [desc("count"), "item"], "by_popularity")
    members = number_rows(members, basket, ["item"], "by_name")
    return members.select(
        *basket, "item", least("by_popularity", "by_name").alias("depth")
    )


def _count_pairs(items: DataFrame, basket: list[str]) -> DataFrame:
    return (
        items.groupBy(*basket)
        .agg(collect_list("item").alias("items"))
        .select(explode("items").alias("item"), "items")
        .select("item", explode("items").alias("partner"))
        .filter("item != partner")
        .groupBy(*_PAIR_KEY)
        .agg(F.count("*").alias("shared"))
    )


def _distinct_items(rows: DataFrame) -> DataFrame:
    return rows.select("item").distinct()


def _top_pairs(pairs: DataFrame, score_col: str, count: int) -> DataFrame:
    return top_rows(pairs, ["item"], [desc(score_col), "partner"], count, "place")


def _partner_sort_key(count_col: str) -> Column:
    """Build a sort key that orders partners by descending basket count, then by name."""
    return struct((-col(count_col)).alias("fewer"), "partner")
