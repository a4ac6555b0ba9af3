"""Benchmark contamination detection using spaced seeds (Ma, Tromp and Li, Bioinformatics 2002).

An overlap is a span of ``WINDOW`` aligned words with at least ``MIN_EQUAL`` matches, so it tolerates the
substitution of every fourth word. A seed is the hash of the words selected by a mask's 1 bits. At least one
mask avoids the substitutions wherever they occur, so every overlap shares a seed with its benchmark item.
Items shorter than the window require the same match ratio and use length-specific masks.

Training and benchmark seeds are joined, and each hit is verified by comparing the surrounding words. A
size-bounded Bloom filter drops most training seeds before the shuffle. An oversized benchmark only raises
the filter's false positive rate.
"""

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    array_min,
    arrays_zip,
    bit_or,
    ceil,
    coalesce,
    col,
    count,
    explode,
    get,
    greatest,
    inline,
    least,
    lit,
    monotonically_increasing_id,
    sequence,
    shiftright,
    size,
    struct,
    transform,
    when,
)

from daybook.functions.hashes import bit_mask
from daybook.llm.batches import (
    Columns,
    map_slices,
    lengths_to_offsets,
    concat_ranges,
    to_list_array,
)
from daybook.llm.corpus import (
    KEY_TYPE,
    to_keyed_rows,
    to_keyed_texts,
    read_corpus_table,
    join_results_to_docs,
    text_or_empty,
)
from daybook.llm.expressions import let
from daybook.llm.words import TokenizedTexts, unicode_char_map, ngram_hashes
from daybook.operators.skew import salted_join
from daybook.runtime import materialize

WINDOW, MIN_EQUAL = 16, 12
SEED_MASKS = (
    "111111",
    "111001101",
    "1101000111",
    "10100101011",
    "110100010011",
    "1110000000000111",
)
# Seed masks keyed by minimum item length in words.
MASKS_BY_MIN_LENGTH = {
    15: SEED_MASKS,
    6: (
        "11111",
        "101111",
        "110111",
        "111011",
        "111101",
        "1100111",
        "1101011",
        "1101101",
        "1110011",
    ),
    5: ("1111", "10111", "11011", "11101"),
    4: ("111", "1011", "1101"),
    3: ("111",),
    2: ("11",),
    1: ("1",),
}

BLOOM_BITS_PER_SEED = 128
MAX_SIEVE_BITS = 1 << 28
BLOOM_PROBE_SHIFTS = (36, 18, 0)
SEEDED_WORDS_SCHEMA = "words array<long>, seeds array<long>, seed_places array<long>"


def find_overlaps(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Find overlaps between ``docs`` and the items (``item_id``, ``text``) in ``benchmark``.

    Each output row has the ``doc`` key, the ``item_id``, the ``start`` and exclusive ``end`` code point offsets
    in the document, the span length ``n_words`` and the match count ``n_equal``. Case and punctuation are ignored.
    Items shorter than ``WINDOW`` must match on three quarters of their words, rounded up, so an item of a few
    common words can match by chance. Null and empty texts never match. Duplicate rows are counted once.
    """
    items = materialize(
        _prepare_benchmark_items(benchmark).withColumn(
            "item", monotonically_increasing_id()
        ),
        "items",
    )
    item_seeds = _explode_seeds(items, "item", "item_place")
    regions = _find_candidate_regions(
        to_keyed_texts(docs),
        _collect_seed_masks(items),
        _build_bloom_filter(item_seeds),
    )
    regions = materialize(
        regions.withColumn("region", monotonically_increasing_id()), "regions"
    )

    hits = salted_join(_explode_seeds(regions, "region", "place"), item_seeds, ["seed"])
    alignments = hits.select(
        "region", "item", (col("place") - col("item_place")).alias("shift")
    ).distinct()
    item_words = items.select("item", "item_id", col("words").alias("item_words"))
    aligned = salted_join(alignments, item_words, ["item"]).join(regions, "region")
    return aligned.select(
        "doc", "item_id", inline(let(_matching_positions(), _verify_overlap))
    ).distinct()


def detect_contamination(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Return each row's ``doc_id``, ``contaminated`` flag and ``n_overlaps``, plus the ``item_id`` and match
    count ``n_equal`` of its largest overlap. Ties go to the smallest ``item_id``, which is null without overlaps.

    Duplicate rows and rows with null ids are preserved. An empty benchmark flags nothing as contaminated.
    """
    largest_overlap = F.min(struct((-col("n_equal")).alias("shortfall"), "item_id"))
    overlaps = find_overlaps(docs, benchmark)
    overlap_stats = overlaps.groupBy("doc").agg(
        count("*").alias("count"), largest_overlap.alias("largest")
    )
    return join_results_to_docs(docs, overlap_stats).select(
        "doc_id",
        col("count").isNotNull().alias("contaminated"),
        coalesce("count", lit(0)).alias("n_overlaps"),
        coalesce(-col("largest.shortfall"), lit(0)).alias("n_equal"),
        "largest.item_id",
    )


def drop_contaminated(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Drop the rows of ``docs`` that overlap a benchmark item, leaving the rest unchanged."""
    contaminated_keys = materialize(
        find_overlaps(docs, benchmark).select("doc").distinct(), "contaminated"
    )
    return (
        to_keyed_rows(docs).join(contaminated_keys, "doc", "left_anti").select("row.*")
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each document contains a benchmark passage, allowing for word substitutions."""
    return detect_contamination(
        read_corpus_table(spark, data_dir),
        read_corpus_table(spark, data_dir, "benchmark"),
    )


def _seed_masks(item_length: int) -> tuple[str, ...]:
    """Return masks that guarantee a seed hit under any substitutions tolerated at this item length."""
    return next(
        (
            masks
            for min_length, masks in MASKS_BY_MIN_LENGTH.items()
            if item_length >= min_length
        ),
        (),
    )


def _masks_for_lengths(lengths: Iterable[int]) -> list[str]:
    return sorted(
        {mask for length in lengths for mask in _seed_masks(length)} or SEED_MASKS
    )


def _collect_seed_masks(items: DataFrame) -> list[str]:
    lengths = items.select(least(size("words"), lit(WINDOW))).distinct().collect()
    return _masks_for_lengths(length for (length,) in lengths)


def _compute_seeds(
    words: TokenizedTexts,
    hashes: np.ndarray,
    masks: list[str],
    selector: Callable[[str, np.ndarray], np.ndarray],
) -> tuple[np.ndarray, np.ndarray]:
    """Return the seeds that ``selector`` picks for each mask and their starting word positions, sorted by position."""

    def iter_mask_seeds() -> Iterator[tuple[np.ndarray, np.ndarray]]:
        remaining = words.remaining()
        for mask in masks:
            seeds = ngram_hashes(
                hashes, [offset for offset, bit in enumerate(mask) if bit == "1"]
            ).view(np.int64)
            positions = selector(mask, seeds)
            positions = positions[remaining[positions] >= len(mask)]
            yield seeds[positions], positions

    seeds, positions = map(np.concatenate, zip(*iter_mask_seeds()))
    order = np.argsort(positions, kind="stable")
    return seeds[order], positions[order]


def _prepare_benchmark_items(benchmark: DataFrame) -> DataFrame:
    def compute_item_seeds(batch: pa.RecordBatch) -> Columns:
        words = TokenizedTexts(batch["text"], unicode_char_map())
        hashes = words.hashes()
        lengths = np.minimum(np.diff(words.offsets), WINDOW).tolist()

        def select_positions(mask: str, _: np.ndarray) -> np.ndarray:
            return np.flatnonzero(
                np.array([mask in _seed_masks(length) for length in lengths])[
                    words.text_numbers
                ]
            )

        seeds, positions = _compute_seeds(
            words, hashes, _masks_for_lengths(lengths), select_positions
        )
        seed_offsets = np.searchsorted(positions, words.offsets)
        return {
            "item_id": batch["item_id"],
            "words": to_list_array(hashes.view(np.int64), words.offsets),
            "seeds": to_list_array(seeds, seed_offsets),
            "seed_places": to_list_array(
                positions - words.offsets[words.text_numbers[positions]], seed_offsets
            ),
        }

    texts = benchmark.select(
        col("item_id").cast("long"), text_or_empty().alias("text")
    ).distinct()
    return map_slices(texts, compute_item_seeds, f"item_id long, {SEEDED_WORDS_SCHEMA}")


def _find_candidate_regions(
    texts: DataFrame, masks: list[str], bloom_filter: np.ndarray
) -> DataFrame:
    """Find the spans of each text within ``WINDOW`` words of a seed that passes the Bloom filter."""
    bloom_bc = texts.sparkSession.sparkContext.broadcast(bloom_filter)

    def extract_regions(batch: pa.RecordBatch) -> Columns:
        words = TokenizedTexts(batch["text"], unicode_char_map())
        hashes = words.hashes()
        seeds, positions = _compute_seeds(
            words,
            hashes,
            masks,
            lambda _, all_seeds: _probe_bloom_filter(all_seeds, bloom_bc.value),
        )
        doc_indices = words.text_numbers[positions]
        first_hits = np.flatnonzero(
            (np.diff(doc_indices, prepend=-1) > 0)
            | (np.diff(positions, prepend=0) > 2 * WINDOW)
        )
        seed_offsets = np.append(first_hits, len(positions))
        region_starts = np.maximum(
            positions[first_hits] - WINDOW, words.offsets[doc_indices[first_hits]]
        )
        region_ends = np.minimum(
            positions[seed_offsets[1:] - 1] + WINDOW,
            words.offsets[doc_indices[first_hits] + 1],
        )
        word_indices = concat_ranges(region_starts, region_ends - region_starts)
        offsets = lengths_to_offsets(region_ends - region_starts)
        return {
            "doc": batch["doc"].take(doc_indices[first_hits]),
            "starts": to_list_array(words.starts(word_indices), offsets),
            "ends": to_list_array(
                words.starts(word_indices) + words.lengths[word_indices], offsets
            ),
            "words": to_list_array(hashes[word_indices].view(np.int64), offsets),
            "seeds": to_list_array(seeds, seed_offsets),
            "seed_places": to_list_array(
                positions - np.repeat(region_starts, np.diff(seed_offsets)),
                seed_offsets,
            ),
        }

    return map_slices(
        texts,
        extract_regions,
        f"doc {KEY_TYPE}, starts array<long>, ends array<long>, {SEEDED_WORDS_SCHEMA}",
    )


def _explode_seeds(df: DataFrame, key: str, position_col: str) -> DataFrame:
    return df.select(
        key, inline(arrays_zip("seeds", "seed_places")).alias("seed", position_col)
    )


def _build_bloom_filter(item_seeds: DataFrame) -> np.ndarray:
    """Build a Bloom filter over the benchmark seeds and return it as a byte array."""
    num_bits = min(
        1 << max(item_seeds.count() * BLOOM_BITS_PER_SEED, 63).bit_length(),
        MAX_SIEVE_BITS,
    )
    probes = array(
        *(
            shiftright("seed", shift).bitwiseAND(num_bits - 1)
            for shift in BLOOM_PROBE_SHIFTS
        )
    )
    bitmap_words = (
        item_seeds.select(explode(probes).alias("bit"))
        .groupBy(shiftright("bit", 6).alias("index"))
        .agg(bit_or(bit_mask(col("bit"))).alias("word"))
        .toArrow()
    )
    bloom_filter = np.zeros(num_bits // 64, "<i8")
    bloom_filter[bitmap_words["index"].to_numpy()] = bitmap_words["word"].to_numpy()
    return bloom_filter.view(np.uint8)


def _probe_bloom_filter(seeds: np.ndarray, bloom_filter: np.ndarray) -> np.ndarray:
    """Return the indices of the ``seeds`` that may be in ``bloom_filter``."""

    def is_bit_set(probe_seeds: np.ndarray, shift: int) -> np.ndarray:
        bit_indices = (probe_seeds >> shift) & (len(bloom_filter) * 8 - 1)
        return (
            bloom_filter.take(bit_indices >> 3) >> (bit_indices.astype(np.uint8) & 7)
            & 1
        ).view(bool)

    candidates = np.flatnonzero(is_bit_set(seeds, BLOOM_PROBE_SHIFTS[0]))
    for shift in BLOOM_PROBE_SHIFTS[1:]:
        candidates = candidates[is_bit_set(seeds[candidates], shift)]
    return candidates


def _matching_positions() -> Column:
    """Return the positions in a region whose words match the item aligned at offset ``shift``."""
    shift = col("shift").cast("int")
    last_position = least(size("words"), size("item_words") + shift) - 1
    aligned_positions = sequence(greatest(shift, lit(0)), last_position)
    return F.filter(
        aligned_positions,
        lambda pos: col("words")[pos] == col("item_words")[pos - shift],
    )


def _verify_overlap(matches: Column) -> Column:
    """Return the span from the first to the last window with enough ``matches`` as a one-element array, or null."""
    min_matches = least(
        ceil(size("item_words") / WINDOW * MIN_EQUAL), lit(MIN_EQUAL)
    ).cast("int")
    window_starts = transform(
        matches,
        lambda pos, i: when(get(matches, i + min_matches - 1) - pos < WINDOW, i),
    )

    def build_overlap(start_indices: Column) -> Column:
        first = array_min(start_indices)
        last = array_max(start_indices) + min_matches - 1
        overlap = struct(
            col("starts")[matches[first]].alias("start"),
            col("ends")[matches[last]].alias("end"),
            (matches[last] - matches[first] + 1).cast("long").alias("n_words"),
            (last - first + 1).cast("long").alias("n_equal"),
        )
        return when(first.isNotNull(), array(overlap))

    return let(window_starts, build_overlap)
