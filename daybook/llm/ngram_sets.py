"""Represent texts as sets of n-gram hashes and count the n-grams unique to each set."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from daybook.llm.batches import (
    Columns,
    from_list_array,
    map_slices,
    lengths_to_offsets,
    offsets_to_parent_indices,
    to_list_array,
)
from daybook.llm.corpus import KEY_TYPE
from daybook.llm.words import (
    TokenizedTexts,
    splitmix64,
    ngram_hashes,
    whitespace_char_map,
)

POSTINGS_PER_RANGE = 1 << 20
MULTIPLE_OWNERS = 0


class NgramSets:
    """Distinct word n-grams for a batch of texts, stored as sorted ``hashes`` with per-text ``offsets``.

    A text with fewer than ``n`` words is treated as a single n-gram.
    """

    def __init__(self, texts: pa.Array, n: int):
        words = TokenizedTexts(texts, whitespace_char_map())
        # Zero-pad each text so that a short text's n-gram does not include words from the next text.
        positions = np.arange(len(words)) + words.text_numbers * n
        padded = np.zeros(len(words) + len(texts) * n, np.uint64)
        padded[positions] = words.hashes()
        ngrams = splitmix64(ngram_hashes(padded, range(n)))

        word_counts = np.diff(words.offsets)
        counts = np.maximum(word_counts - n + 1, word_counts > 0)
        starts = words.offsets[:-1] + np.arange(len(texts)) * n
        sorted_hashes = np.concatenate(
            [
                np.sort(ngrams[start : start + count])
                for start, count in zip(starts, counts)
            ]
        )
        ngram_offsets = lengths_to_offsets(counts)
        is_first = _run_starts(sorted_hashes)
        is_first[ngram_offsets[:-1][counts > 0]] = True
        self.hashes = sorted_hashes[is_first]
        self.offsets = lengths_to_offsets(is_first)[ngram_offsets]

    def fingerprints(self, half: int = 0) -> np.ndarray:
        """Return the requested 64-bit half of each set's fingerprint."""
        prefix_sums = np.zeros(len(self.hashes) + 1, np.uint64)
        np.cumsum(splitmix64(self.hashes) if half else self.hashes, out=prefix_sums[1:])
        return np.diff(prefix_sums[self.offsets]).view(np.int64)


def fingerprint_sets(texts: DataFrame, n: int) -> DataFrame:
    """Return the n-gram set ``size`` and fingerprint (``high``, ``low``) for each row of keyed ``texts``."""

    def fingerprint_batch(batch: pa.RecordBatch) -> Columns:
        sets = NgramSets(batch["text"], n)
        fingerprint_cols = {"high": sets.fingerprints(0), "low": sets.fingerprints(1)}
        return {"doc": batch["doc"], "size": np.diff(sets.offsets), **fingerprint_cols}

    return map_slices(
        texts, fingerprint_batch, f"doc {KEY_TYPE}, size long, high long, low long"
    )


def build_ngram_sets(texts: DataFrame, n: int) -> DataFrame:
    """Return the ``size`` and n-gram hashes (``grams``) of each ``set``, computed from its ``text``."""

    def extract_ngrams(batch: pa.RecordBatch) -> Columns:
        sets = NgramSets(batch["text"], n)
        ngrams = to_list_array(sets.hashes.view(np.int64), sets.offsets)
        return {"set": batch["set"], "size": np.diff(sets.offsets), "grams": ngrams}

    return map_slices(
        texts.select("set", "text"),
        extract_ngrams,
        "set long, size long, grams array<long>",
    )


def count_private_ngrams(
    texts: DataFrame, n: int, fraction: float, total_ngrams: int
) -> DataFrame:
    """Return a lower bound on the n-grams unique to each set (``private``), keyed by ``high`` fingerprint.

    Counts are exact within the lowest ``fraction`` of the hash space. That sample is split into ranges,
    sized from ``total_ngrams`` and counted independently. N-grams are deduplicated within each batch slice
    before the shuffle.
    """
    num_partitions = int(texts.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    num_ranges = max(num_partitions, int(total_ngrams * fraction / POSTINGS_PER_RANGE))
    range_width = max(int(fraction * 2**32 / num_ranges), 1)

    def build_postings(batch: pa.RecordBatch) -> Columns:
        sets = NgramSets(batch["text"], n)
        in_sample = sets.hashes >> np.uint64(32) < range_width * num_ranges
        ngrams, owners = _merged(
            sets.hashes[in_sample],
            sets.fingerprints()[offsets_to_parent_indices(sets.offsets)[in_sample]],
        )
        # 32 bits are enough within a range: a collision can only make an n-gram look shared.
        return _pack_by_key(
            (ngrams >> np.uint64(32)) // range_width,
            grams=ngrams.astype(np.int32),
            owners=owners,
        )

    def count_range(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ngrams = np.empty(0, np.int32)
        owners = np.empty(0, np.int64)
        for batch in batches:
            batch_ngrams = from_list_array(batch["grams"])[0]
            batch_owners = from_list_array(batch["owners"])[0]
            ngrams, owners = _merged(
                np.append(ngrams, batch_ngrams), np.append(owners, batch_owners)
            )
        owners, counts = np.unique(
            owners[owners != MULTIPLE_OWNERS], return_counts=True
        )
        yield pa.record_batch(
            _pack_by_key(
                owners % num_ranges, owners=owners, counts=counts.astype(np.int32)
            )
        )

    def sum_counts(partial_counts: pa.Table) -> pa.Table:
        flattened = pa.table(
            {
                name: pc.list_flatten(partial_counts[name])
                for name in ("owners", "counts")
            }
        )
        totals = flattened.group_by("owners", use_threads=False).aggregate(
            [("counts", "sum")]
        )
        return totals.rename_columns({"owners": "high", "counts_sum": "private"})

    return (
        map_slices(
            texts.select("text"),
            build_postings,
            "address long, grams array<int>, owners array<long>",
        )
        .groupBy("address")
        .applyInArrow(
            count_range, "address long, owners array<long>, counts array<int>"
        )
        .groupBy("address")
        .applyInArrow(sum_counts, "high long, private long")
    )


def _pack_by_key(keys: np.ndarray, **columns: np.ndarray) -> Columns:
    """Group the values of ``columns`` into lists, with one row per distinct key (``address``).

    Spark shuffles a few large rows much faster than one row per value.
    """
    order = np.argsort(keys)
    starts = np.flatnonzero(_run_starts(keys[order]))
    list_cols = {
        name: to_list_array(values[order], np.append(starts, len(order)))
        for name, values in columns.items()
    }
    return {"address": keys[order[starts]].astype(np.int64), **list_cols}


def _merged(ngrams: np.ndarray, owners: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted distinct n-grams and the owner of each, or ``MULTIPLE_OWNERS`` if it is shared."""
    order = np.argsort(ngrams)
    ngrams, owners = ngrams[order], owners[order]
    starts = np.flatnonzero(_run_starts(ngrams))
    min_owner = np.minimum.reduceat(owners, starts)
    max_owner = np.maximum.reduceat(owners, starts)
    return ngrams[starts], np.where(min_owner == max_owner, min_owner, MULTIPLE_OWNERS)


def _run_starts(values: np.ndarray) -> np.ndarray:
    is_start = np.ones(len(values), bool)
    is_start[1:] = values[1:] != values[:-1]
    return is_start
