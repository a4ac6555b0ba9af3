"""Detect credentials with regex patterns and randomness tests, without running Python on the executors.

The scan outputs only offsets, digests and test results, so secrets never reach a shuffle or a scratch table.
"""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    coalesce,
    col,
    collect_list,
    concat_ws,
    inline,
    inline_outer,
    length,
    lit,
    posexplode,
    regexp_extract,
    regexp_extract_all,
    sha2,
    size,
    sort_array,
    split,
    struct,
    substring,
    transform,
    unhex,
    when,
    zip_with,
)

from daybook.llm.corpus import to_keyed_texts, read_corpus_table, join_results_to_docs
from daybook.llm.expressions import let
from daybook.llm.randomness import filter_by_fdr, score_randomness
from daybook.runtime import materialize

# Patterns that are always reported: assignments to sensitive names, access key ids and long hex strings.
SECRET_PATTERNS = {
    "assign": r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
    "access": r"AKIA[A-Z0-9]{16,}",
    "hex": r"[0-9a-f]{24,}",
}
MIN_ASSIGNED_CHARS = 6
RANDOM_KIND = "random"
PATTERNS = {**SECRET_PATTERNS, RANDOM_KIND: r"[A-Za-z0-9+/_-]{20,}"}
# A candidate with separators from both pairs matches no encoding. An embedded key may itself contain either
# pair or neither, so all three splits are tested. Plain words at either end of a part are excluded.
SEPARATOR_PAIRS = ("+/", "_-")
PART_START = r"(?<![A-Za-z0-9])(?![a-z]{3,30}[+/_-])"
PART_END = r"(?![A-Za-z0-9])(?<![+/_-][a-z]{3,30})"
PART_PATTERNS = (
    r"[A-Za-z0-9]{20,}",
    *(f"{PART_START}[A-Za-z0-9{pair}]{{20,}}{PART_END}" for pair in SEPARATOR_PAIRS),
)


def find_secrets(docs: DataFrame, false_discovery_rate: float = 0.05) -> DataFrame:
    """Return each row's ``doc_id`` and secret ``spans``, sorted by start and then by kind in ``PATTERNS`` order.

    A span has a ``kind`` and code point offsets ``start`` and ``end`` (exclusive). Each kind in ``SECRET_PATTERNS``
    reports its own leftmost non-overlapping matches. A ``random`` span is a token not covered by those matches
    that the tests classify as random, with the false discovery rate controlled over the distinct tokens of the
    whole corpus; it also has an ``encoding`` and a ``p_value``. A token that matches no encoding, such as a
    path, is split into parts that are tested separately, and overlapping random parts are merged into one span.

    Null or empty text has no spans. Duplicate rows and tokens are all reported but count once in the
    statistics. Ids may be null. Texts are scanned in full, regardless of length.
    """
    matches = materialize(
        _with_match_offsets(_extract_matches(to_keyed_texts(docs))), "secret_matches"
    )
    scored = matches.filter(col("p_value").isNotNull())
    findings = matches.filter("has_form").unionByName(
        filter_by_fdr(scored, false_discovery_rate, "token_digest")
    )

    max_pattern_end = F.max(when(col("has_form"), col("end")).otherwise(0))
    doc_window = Window.partitionBy("doc").orderBy("start", "rank")
    sorted_spans = sort_array(
        collect_list(struct("start", "rank", "end", "kind", "encoding", "p_value"))
    )
    spans = (
        _merged(findings)
        .withColumn("reach", max_pattern_end.over(doc_window))
        .filter(col("has_form") | (col("end") > col("reach")))
        .groupBy("doc")
        .agg(
            transform(sorted_spans, lambda span: span.dropFields("rank")).alias("spans")
        )
    )
    return join_results_to_docs(docs, spans).withColumn(
        "spans", coalesce("spans", array())
    )


def secret_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's secret counts by kind, a digest of its ``SECRET_PATTERNS`` spans and all spans as text."""

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span["kind"].isin(*kinds))

    def format_spans(spans: Column) -> Column:
        return array_join(
            transform(spans, lambda s: concat_ws(":", s["kind"], s["start"], s["end"])),
            ",",
        )

    return find_secrets(read_corpus_table(spark, data_dir)).select(
        "doc_id",
        *(
            size(filter_spans(kind)).cast("long").alias(f"n_{kind}")
            for kind in SECRET_PATTERNS
        ),
        sha2(format_spans(filter_spans(*SECRET_PATTERNS)), 256).alias("base_sha256"),
        format_spans(col("spans")).alias("spans"),
        size(filter_spans(RANDOM_KIND)).cast("long").alias("n_random"),
    )


def _extract_matches(texts: DataFrame) -> DataFrame:
    """Return one row per match of each pattern, with its length and the gap since the previous match.

    Full matches have ``split`` 0. Higher splits hold a candidate's parts, with gaps measured within the candidate.
    """
    text = col("text")
    kind = col("kind")
    full_match = col("hit.match")
    match = col("part.match")
    searches = (
        struct(
            lit(kind).alias("kind"),
            lit(rank).alias("rank"),
            _matches_with_gaps(text, pattern).alias("hits"),
        )
        for rank, (kind, pattern) in enumerate(PATTERNS.items())
    )
    has_base64_sep, has_base64url_sep = (
        full_match.rlike(f"[{pair}]") for pair in SEPARATOR_PAIRS
    )
    unsplit = array(struct(full_match.alias("match"), lit(0).alias("gap")))
    all_splits = array(
        unsplit, *(_matches_with_gaps(full_match, pattern) for pattern in PART_PATTERNS)
    )
    splits = when(
        (kind == RANDOM_KIND) & has_base64_sep & has_base64url_sep, all_splits
    ).otherwise(array(unsplit))
    hit_cols = ("doc", "kind", "rank", "number", "gap", "whole_length")
    meets_min_length = (
        length(regexp_extract(match, SECRET_PATTERNS["assign"], 2))
        >= MIN_ASSIGNED_CHARS
    )
    return (
        texts.select("doc", inline(array(*searches)))
        .select("doc", "kind", "rank", posexplode("hits").alias("number", "hit"))
        .withColumns({"gap": col("hit.gap"), "whole_length": length(full_match)})
        .select(*hit_cols, posexplode(splits).alias("split", "parts"))
        .select(*hit_cols, "split", posexplode("parts").alias("part_number", "part"))
        .select(
            *(*hit_cols, "split", "part_number"),
            col("part.gap").alias("part_gap"),
            length(match).alias("length"),
            when(kind == "assign", meets_min_length)
            .otherwise(kind != RANDOM_KIND)
            .alias("has_form"),
            when(kind == RANDOM_KIND, unhex(substring(sha2(match, 256), 1, 32))).alias(
                "token_digest"
            ),
            inline_outer(when(kind == RANDOM_KIND, array(score_randomness(match)))),
        )
        .distinct()
    )


def _matches_with_gaps(text: Column, pattern: str) -> Column:
    def attach_gaps(matches: Column) -> Column:
        gaps = F.slice(split(text, pattern), 1, size(matches))
        hits = zip_with(
            matches,
            gaps,
            lambda m, gap: struct(m.alias("match"), length(gap).alias("gap")),
        )
        return when(size(matches) > 0, hits)

    return let(regexp_extract_all(text, lit(pattern), 0), attach_gaps)


def _with_match_offsets(matches: DataFrame) -> DataFrame:
    offset_delta = when(col("split") == 0, col("gap") + col("whole_length"))
    match_start = F.sum(offset_delta).over(
        Window.partitionBy("doc", "rank").orderBy("number")
    ) - col("whole_length")
    split_window = Window.partitionBy("doc", "rank", "number", "split").orderBy(
        "part_number"
    )
    end = match_start + F.sum(col("part_gap") + col("length")).over(split_window)
    with_offsets = matches.withColumn("end", end).withColumn(
        "start", col("end") - col("length")
    )
    return with_offsets.drop(
        "number", "gap", "whole_length", "split", "part_number", "part_gap"
    )


def _merged(findings: DataFrame) -> DataFrame:
    """Merge overlapping spans of the same kind, keeping the lowest p-value and its encoding."""
    doc_window = Window.partitionBy("doc").orderBy("rank", "start", "end")
    prev_max_end = F.max(array("rank", "end")).over(
        doc_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        findings.withColumn(
            "opens", when(array("rank", "start") < prev_max_end, 0).otherwise(1)
        )
        .withColumn("span", F.sum("opens").over(doc_window))
        .groupBy("doc", "span", "rank", "kind", "has_form")
        .agg(
            F.min("start").alias("start"),
            F.max("end").alias("end"),
            F.min(struct("p_value", "encoding")).alias("best"),
        )
        .select("*", "best.*")
    )
