"""Line-level quality filtering: remove low-quality lines, then reject documents that lose too much text.

All rules are per-row column expressions, so they run in a single scan with no shuffle or Python UDFs.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_join,
    col,
    concat_ws,
    flatten,
    greatest,
    least,
    lit,
    regexp_count,
    regexp_extract_all,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

from daybook.llm.corpus import read_corpus_table, text_or_empty
from daybook.llm.expressions import let, total, zip_with_next

WORD = r"[^\x20\x09-\x0D]+"
SYMBOL = r"[#*$%&|<>]"
REPEAT_WINDOW = 5

SENTENCE_END = r"""[.!?:…।؟]["'”’»)\]]*+(?:\s|$)|[。！？]"""
NOISE_SYMBOL = r"[#*$%&|<>{}~^]|(?<=[!?])[!?]"
MENU_SEPARATOR = r"\||\s[»›>·•/]\s"
# Link and button labels, matched against the whole line.
MENU_LABELS = (
    "home",
    "menu",
    "search",
    "about us",
    "contact(?: us)?",
    "(?:log|sign) ?(?:in|out|up)",
    "register",
    "(?:next|previous)(?: page| post| article)?",
    "back to top",
    "skip to (?:main )?content",
    "(?:read|learn|show|load) more",
    "share(?: this)?",
    r"page \d+ of \d+",
)
# Phrases from legal footers, consent banners, calls to action and placeholder text.
BOILERPLATE_PHRASES = (
    "all rights reserved",
    "alle rechte vorbehalten",
    "tous droits réservés",
    "todos los derechos reservados",
    "privacy policy",
    "cookie policy",
    "terms of (?:use|service)",
    "(?:uses?|use of|accept) cookies",
    "enable javascript",
    "javascript is (?:disabled|required)",
    "subscribe to our",
    "follow us on",
    "click here",
    "lorem ipsum",
)
LINE_RULES = ("navigation", "boilerplate", "punctuation")


@dataclass(frozen=True)
class QualityRules:
    """Thresholds for the line-level and document-level quality filters."""

    max_menu_entry_chars: int = 30
    max_boilerplate_chars: int = 200
    max_stray_mark_share: float = 0.08
    max_lost_share: float = 0.4
    min_words: int = 10
    max_repeat_pct: int = 20


def clean_documents(docs: DataFrame, rules: QualityRules = QualityRules()) -> DataFrame:
    """Return each row's ``doc_id``, ``clean_text``, quality metrics and ``kept`` flag.

    A line is removed by the first rule it violates and is counted in ``n_<rule>_lines``:

    - navigation: the line is a menu label, or short entries split by separators such as ``|``.
    - boilerplate: the line is short and contains a phrase such as "all rights reserved".
    - punctuation: the line has no sentence terminator, or too many symbols and repeated ``!`` or ``?``.

    A document is kept unless the removed lines account for more than ``max_lost_share`` of its characters
    (``lost_share``), or the original text is too short or too repetitive (``base_failed``). The other metrics
    describe the original text: ``n_words`` and ``word_chars`` count words and their characters, ``n_symbols``
    counts symbols, ``n_dup_lines`` counts non-blank lines that duplicate an earlier line, and
    ``n_repeat_words`` counts words covered by 5-grams that occur more than once.

    Null text is treated as empty: all counts are 0 and ``kept`` is false. Blank lines are preserved, as are
    duplicate rows and rows with null ids. Runs in O(n log n) for a text of n words.
    """
    text = text_or_empty()
    metrics = docs.select(
        "doc_id",
        let(regexp_extract_all(text, lit(WORD), 0), _word_metrics).alias("words"),
        regexp_count(text, lit(SYMBOL)).cast("long").alias("n_symbols"),
        let(_classify_lines(text, rules), _line_metrics).alias("lines"),
    ).select("doc_id", "words.*", "n_symbols", "lines.*")
    n_words = col("n_words")
    base_failed = (n_words < rules.min_words) | (
        100 * col("n_repeat_words") > rules.max_repeat_pct * n_words
    )
    return metrics.withColumns(
        {
            "base_failed": base_failed,
            "kept": ~base_failed & (col("lost_share") <= rules.max_lost_share),
        }
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality metrics, line removal statistics and ``kept`` flag."""
    return clean_documents(read_corpus_table(spark, data_dir)).select(
        *(
            "doc_id",
            "n_words",
            "word_chars",
            "n_symbols",
            "n_dup_lines",
            "n_repeat_words",
        ),
        *("base_failed", "kept", "lost_share"),
        *(f"n_{rule}_lines" for rule in LINE_RULES),
        F.length("clean_text").cast("long").alias("clean_chars"),
    )


def _classify_lines(text: Column, rules: QualityRules) -> Column:
    def classify(line: Column, length: Column) -> Column:
        return struct(
            line.alias("text"),
            length.alias("chars"),
            _first_violated_rule(line, length, rules).alias("rule"),
        )

    return transform(
        split(text, "\n"), lambda line: let(F.length(line), lambda n: classify(line, n))
    )


def _first_violated_rule(line: Column, length: Column, rules: QualityRules) -> Column:
    is_menu = let(
        regexp_count(line, lit(MENU_SEPARATOR)),
        lambda n_separators: (n_separators >= 2)
        & (length / (n_separators + 1) <= rules.max_menu_entry_chars),
    )
    is_label = (length <= rules.max_menu_entry_chars) & line.rlike(
        rf"(?iU)^\W*(?:{'|'.join(MENU_LABELS)})\W*$"
    )
    is_boilerplate = (length <= rules.max_boilerplate_chars) & line.rlike(
        f"(?iu){'|'.join(BOILERPLATE_PHRASES)}"
    )
    is_noisy = let(
        regexp_count(line, lit(NOISE_SYMBOL)),
        lambda n_symbols: (n_symbols > 2)
        & (n_symbols > length * rules.max_stray_mark_share),
    )
    return (
        when(~line.rlike(WORD), None)
        .when(is_menu | is_label, "navigation")
        .when(is_boilerplate, "boilerplate")
        .when(~line.rlike(SENTENCE_END) | is_noisy, "punctuation")
    )


def _line_metrics(lines: Column) -> Column:
    def count_violations(rule: str) -> Column:
        return size(F.filter(lines, lambda line: line["rule"] == rule)).cast("long")

    non_blank = F.filter(lines["text"], lambda line: line.rlike(WORD))
    removed_chars = total(
        F.filter(lines, lambda line: line["rule"].isNotNull())["chars"]
    )
    return struct(
        let(non_blank, lambda texts: size(texts) - size(array_distinct(texts)))
        .cast("long")
        .alias("n_dup_lines"),
        *(count_violations(rule).alias(f"n_{rule}_lines") for rule in LINE_RULES),
        (removed_chars / greatest(total(lines["chars"]), lit(1))).alias("lost_share"),
        array_join(
            F.filter(lines, lambda line: line["rule"].isNull())["text"], "\n"
        ).alias("clean_text"),
    )


def _word_metrics(words: Column) -> Column:
    windows = transform(
        sequence(lit(0), size(words) - REPEAT_WINDOW),
        lambda start: xxhash64(
            *(words[start + offset] for offset in range(REPEAT_WINDOW))
        ),
    )
    n_repeat_words = when(
        size(words) > REPEAT_WINDOW, let(windows, _words_in_repeated_windows)
    ).otherwise(0)
    return struct(
        size(words).cast("long").alias("n_words"),
        F.length(concat_ws("", words)).cast("long").alias("word_chars"),
        n_repeat_words.alias("n_repeat_words"),
    )


def _words_in_repeated_windows(windows: Column) -> Column:
    """Find duplicate windows by sorting their hashes, then count the words they cover, counting overlaps once."""

    def starts_if_equal(left: Column, right: Column) -> Column:
        return when(left["hash"] == right["hash"], array(left["start"], right["start"]))

    def count_covered(starts: Column) -> Column:
        increments = zip_with_next(
            starts,
            lambda start, next_start: least(next_start - start, lit(REPEAT_WINDOW)),
        )
        return total(increments) + REPEAT_WINDOW

    indexed = transform(
        windows,
        lambda window, start: struct(window.alias("hash"), start.alias("start")),
    )
    duplicate_pairs = let(
        sort_array(indexed),
        lambda sorted_windows: zip_with_next(sorted_windows, starts_if_equal),
    )
    starts = sort_array(
        flatten(F.filter(duplicate_pairs, lambda pair: pair.isNotNull()))
    )
    return when(
        size(array_distinct(windows)) < size(windows), let(starts, count_covered)
    ).otherwise(0)
