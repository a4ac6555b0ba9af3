"""Remove blocks of lines that already appear in an earlier document, using pairwise alignment.

Each document is paired with earlier ones by the hashes of its rarest shared lines. Each pair is aligned
with patience diff, and the common blocks are removed from the later document.

Rarity is relative, so there is no frequency cutoff. A previously seen line is compared with the earliest
document containing the rarest line in each of three scopes: the line itself, the line and its neighbours, and
its whole run of previously seen lines. The number of pairs is therefore linear, not quadratic, in the number
of documents sharing a passage, and each pair carries only the positions of its common lines.

All of those candidates may contain a short line in a different context, so a line is also compared with the
earliest document containing each minimal block it belongs to. A minimal block extends forwards or backwards
from a line until it reaches the minimum block size. Every block is a union of minimal blocks, so none is missed.
"""

from collections.abc import Iterator
from itertools import groupby, product

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_except,
    array_join,
    array_max,
    array_min,
    array_size,
    array_union,
    btrim,
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    explode,
    flatten,
    length,
    lit,
    posexplode,
    row_number,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

from daybook.llm.batches import Columns, map_slices
from daybook.llm.corpus import (
    KEY_TYPE,
    to_keyed_rows,
    to_keyed_texts,
    read_corpus_table,
)
from daybook.llm.expressions import let, total
from daybook.llm.patience import patience_matches
from daybook.operators.skew import salted_join
from daybook.runtime import materialize

MIN_BLOCK_CHARS = 30
LINE_PADDING = " \t\v\f\r"


def find_common_blocks(
    docs: DataFrame, min_block_chars: int = MIN_BLOCK_CHARS
) -> DataFrame:
    """Return the blocks that each ``doc`` shares with an earlier document, ``source_id``.

    A block spans ``first_line`` to ``last_line`` (zero-based), and its lines are consecutive in both
    documents. Lines are trimmed before comparison, and blank lines are skipped. A block must have at least
    ``min_block_chars`` characters, since short lines repeat by chance. Blocks may overlap, and together they
    cover every compared line that belongs to a block of any earlier document.
    """
    shared = materialize(
        _find_duplicate_lines(materialize(_hash_lines(to_keyed_texts(docs)), "lines")),
        "shared_lines",
    )
    later = (
        _with_candidate_sources(
            shared.filter(col("first") < col("doc")),
            _find_block_sources(shared, min_block_chars),
        )
        .groupBy("doc", "partner", "line", "chars")
        .agg(collect_list(array("place", "number")).alias("later"))
    )
    earlier = shared.groupBy(col("doc").alias("partner"), "line").agg(
        collect_list("place").alias("earlier")
    )
    pairs = (
        salted_join(later, earlier, ["partner", "line"])
        .groupBy("doc", "partner")
        .agg(
            collect_list(struct("chars", "later", "earlier")).alias("common"),
            F.sum(col("chars") * F.size("later")).alias("common_chars"),
        )
        .filter(col("common_chars") >= min_block_chars)
    )

    def align_batch(batch: pa.RecordBatch) -> Columns:
        common = enumerate(batch["common"].to_pylist())
        blocks = [
            (row, *block)
            for row, lines in common
            for block in _aligned_blocks(lines, min_block_chars)
        ]
        indices, starts, ends = (
            pa.array([block[i] for block in blocks], pa.int32()) for i in range(3)
        )
        source_ids = batch["partner"].field("id").take(indices)
        return {
            "doc": batch["doc"].take(indices),
            "source_id": source_ids,
            "first_line": starts,
            "last_line": ends,
        }

    return map_slices(
        pairs,
        align_batch,
        f"doc {KEY_TYPE}, source_id long, first_line int, last_line int",
    )


def deduplicate_lines(
    docs: DataFrame, min_block_chars: int = MIN_BLOCK_CHARS
) -> DataFrame:
    """Return each row's ``doc_id``, its ``text`` with common blocks removed, ``n_lines_removed`` and
    ``n_chars_removed``.

    Documents are ordered by id, nulls last, with a hash of the text as the tiebreaker. A line is always kept in
    the earliest document containing it. Duplicate rows count as one document and get the same text. Null and
    empty texts are unchanged, and a text becomes empty if all of its lines are removed.
    """
    return _with_remaining_text(docs, min_block_chars).select(
        "row.doc_id",
        col("remainder").alias("text"),
        coalesce(array_size("removed"), lit(0)).cast("long").alias("n_lines_removed"),
        coalesce(length("row.text") - length("remainder"), lit(0))
        .cast("long")
        .alias("n_chars_removed"),
    )


def drop_common_blocks(
    docs: DataFrame, min_block_chars: int = MIN_BLOCK_CHARS
) -> DataFrame:
    """Return ``docs`` with the texts from ``deduplicate_lines``, dropping documents that become blank."""
    is_emptied = col("removed").isNotNull() & ~col("remainder").rlike(r"\S")
    retained_docs = _with_remaining_text(docs, min_block_chars).filter(~is_emptied)
    return retained_docs.select(
        col("row").withField("text", col("remainder")).alias("row")
    ).select("row.*")


def deduplicated_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's text without the blocks of lines that appear in an earlier document."""
    return deduplicate_lines(read_corpus_table(spark, data_dir))


def _hash_lines(texts: DataFrame) -> DataFrame:
    """Hash each non-blank ``line``, with its index among non-blank lines (``place``) and all lines (``number``)."""

    def to_line_struct(line: Column, number: Column) -> Column:
        return struct(
            number.alias("number"),
            xxhash64(line).alias("line"),
            length(line).alias("chars"),
        )

    trimmed = transform(
        split("text", "\n"), lambda line: btrim(line, lit(LINE_PADDING))
    )
    non_blank = F.filter(
        transform(trimmed, to_line_struct), lambda line: line["chars"] > 0
    )
    return texts.select("doc", posexplode(non_blank).alias("place", "found")).select(
        "doc", "place", "found.*"
    )


def _find_duplicate_lines(lines: DataFrame) -> DataFrame:
    """Return duplicate lines with their number of ``occurrences`` and the ``first`` document containing them."""
    line_stats = lines.groupBy("line").agg(
        count("*").alias("occurrences"), F.min("doc").alias("first")
    )
    return salted_join(
        lines, line_stats.filter("occurrences > 1"), ["line"], counted_in="occurrences"
    ).distinct()


def _with_run_ids(lines: DataFrame) -> DataFrame:
    """Add a ``run`` id shared by lines at consecutive positions in a document."""
    return lines.withColumn(
        "run",
        col("place") - row_number().over(Window.partitionBy("doc").orderBy("place")),
    )


def _find_block_sources(shared_lines: DataFrame, min_block_chars: int) -> DataFrame:
    """Find the earliest sources (``holders``) of minimal multi-line blocks covering each ``doc`` and ``place``."""
    run_window = Window.partitionBy("doc", "run")
    max_offset = max(min_block_chars - 1, 0)
    lines = collect_list(struct("place", "line", "chars"))
    forward_lines = lines.over(
        run_window.orderBy(col("end") - col("chars")).rangeBetween(0, max_offset)
    )
    backward_lines = lines.over(run_window.orderBy("end").rangeBetween(-max_offset, 0))
    blocks = materialize(
        _with_run_ids(shared_lines)
        .withColumn(
            "end", F.sum("chars").over(Window.partitionBy("doc").orderBy("place"))
        )
        .withColumn(
            "both_ways", array(sort_array(forward_lines), sort_array(backward_lines))
        )
        .filter(col("chars") < min_block_chars)
        .select("doc", explode("both_ways").alias("lines"))
        .filter(total(col("lines.chars")) >= min_block_chars)
        .select(
            "doc",
            xxhash64("lines.line").alias("block"),
            array_min("lines.place").alias("first_place"),
            array_max("lines.place").alias("last_place"),
        ),
        "shortest_blocks",
    )
    block_stats = blocks.groupBy("block").agg(
        count("*").alias("occurrences"), F.min("doc").alias("holder")
    )
    return (
        salted_join(
            blocks,
            block_stats.filter("occurrences > 1"),
            ["block"],
            counted_in="occurrences",
        )
        .filter(col("holder") < col("doc"))
        .select(
            "doc",
            "holder",
            explode(F.sequence("first_place", "last_place")).alias("place"),
        )
        .groupBy("doc", "place")
        .agg(collect_set("holder").alias("holders"))
    )


def _with_candidate_sources(
    seen_lines: DataFrame, block_sources: DataFrame
) -> DataFrame:
    run_window = Window.partitionBy("doc", "run")
    rarest = F.min(struct("occurrences", "first"))
    candidates = array(
        "first",
        rarest.over(run_window.orderBy("place").rowsBetween(-1, 1))["first"],
        rarest.over(run_window)["first"],
    )
    return (
        _with_run_ids(
            seen_lines.join(
                materialize(block_sources, "block_holders"), ["doc", "place"], "left"
            )
        )
        .withColumn("partners", array_union(candidates, coalesce("holders", array())))
        .withColumn("partner", explode("partners"))
    )


def _aligned_blocks(
    common: list[dict], min_block_chars: int
) -> Iterator[tuple[int, int]]:
    """Yield the first and last line numbers of a pair's blocks, given the positions of its ``common`` lines."""
    line_numbers = {pos: number for line in common for pos, number in line["later"]}
    later, positions = _build_alignment_sequence(
        {pos: n for n, line in enumerate(common) for pos, _ in line["later"]}
    )
    earlier, _ = _build_alignment_sequence(
        {pos: n for n, line in enumerate(common) for pos in line["earlier"]}
    )
    matches = patience_matches(later, earlier)
    lengths = {n: line["chars"] for n, line in enumerate(common)}

    covered = set()
    for shift, run in groupby(
        range(len(later)), lambda i: matches[i] - i if i in matches else None
    ):
        block = list(run)
        if (
            shift is not None
            and sum(lengths[later[index]] for index in block) >= min_block_chars
        ):
            covered.update(block)
            yield line_numbers[positions[block[0]]], line_numbers[positions[block[-1]]]
    if len(covered) == len(line_numbers):
        return

    # The diff preserves order, so it misses moved or repeated lines, which can still form blocks.
    source_starts = {
        tuple(earlier[start:end]): start
        for start, end in _shortest_blocks(earlier, lengths, min_block_chars)[::-1]
    }
    for start, end in _shortest_blocks(later, lengths, min_block_chars):
        if (
            not covered.issuperset(range(start, end))
            and (lines := tuple(later[start:end])) in source_starts
        ):
            shift = source_starts[lines] - start
            while later[end] == earlier[end + shift]:
                end += 1
            covered.update(range(start, end))
            yield line_numbers[positions[start]], line_numbers[positions[end - 1]]


def _shortest_blocks(
    sequence: list, lengths: dict[int, int], min_block_chars: int
) -> list[tuple[int, int]]:
    """Return the sorted (start, exclusive end) ranges of the minimal blocks that begin or end at each line."""
    blocks = set()
    for origin, step in product(range(len(sequence)), (1, -1)):
        pos, size = origin, 0
        while (
            sequence[pos] in lengths
            and (size := size + lengths[sequence[pos]]) < min_block_chars
        ):
            pos += step
        if sequence[pos] in lengths:
            blocks.add((min(origin, pos), max(origin, pos) + 1))
    return sorted(blocks)


def _build_alignment_sequence(lines: dict[int, int]) -> tuple[list, list[int]]:
    """Return the common ``lines`` with unique sentinels around each run, and the position of every element."""
    positions = sorted({pos + step for pos in lines for step in (-1, 0, 1)})
    return [lines[pos] if pos in lines else object() for pos in positions], positions


def _with_remaining_text(docs: DataFrame, min_block_chars: int) -> DataFrame:
    """Return each ``row``, its ``removed`` line numbers (null if none) and the ``remainder`` of its text."""
    line_numbers = array_distinct(
        flatten(collect_list(F.sequence("first_line", "last_line")))
    )
    removals = (
        find_common_blocks(docs, min_block_chars)
        .groupBy("doc")
        .agg(line_numbers.alias("removed"))
    )

    def join_remaining_lines(lines: Column) -> Column:
        retained_numbers = array_except(
            F.sequence(lit(0), F.size(lines) - 1), "removed"
        )
        return array_join(
            transform(retained_numbers, lambda number: lines[number]), "\n"
        )

    text = col("row.text").cast("string")
    joined = to_keyed_rows(docs).join(
        materialize(removals, "removed_lines"), "doc", "left"
    )
    updated_text = when(
        col("removed").isNotNull(), let(split(text, "\n"), join_remaining_lines)
    )
    return joined.select(
        "row", "removed", coalesce(updated_text, text).alias("remainder")
    )
