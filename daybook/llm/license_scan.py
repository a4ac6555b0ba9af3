"""Licence detection using sentence-matching rules (based on German, Manabe and Inoue, ASE 2010).

Text is split into sentences, each legal sentence is normalised and mapped to the identifiers of known
licence sentences, and ordered rules map identifier sequences to licences. All logic is written as per-row
column expressions, so it runs in a single scan with no shuffle or Python UDFs.
"""

from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    array_join,
    array_max,
    array_remove,
    array_union,
    coalesce,
    get,
    inline,
    lit,
    lower,
    regexp_extract_all,
    regexp_replace,
    size,
    sort_array,
    split,
    struct,
    transform,
    trim,
    when,
)

from daybook.llm import license_rules as known
from daybook.llm.corpus import read_corpus_table, text_or_empty
from daybook.llm.expressions import let

# A single line break does not end a sentence, since licence text is wrapped and prefixed with comment markers.
SENTENCE_BREAK = (
    r"(?<=[.!?])(?<!\b[vV]\.)\s+|\n[^\p{L}\p{N}\n]*+\n|\n(?=\W{0,8}(?i:licen[cs]e):)"
)
NORMALISATIONS = (
    (r"(?<=\d)\+", " or later"),
    (r"(?<!\d)\.|\.(?!\d)|[^\p{L}\p{N}.]", " "),
    (r" {2,}", " "),
    ("licenc", "licens"),
    (r"(?:\bversion |\bv ?)(?=\d)", ""),
    (r"(?<=gpl)v?(?=\d)", " "),
)
LICENSE_MENTION = rf"\b(?:licensed under|permission is (?:hereby )?granted|{known.GRANTED_UNDER} .{{0,80}}\blicenses?)\b"
SPDX_TAG = r"SPDX-License-Identifier:[ \t(]*+([\w.+-]++(?:[ ()]++(?:AND|OR|WITH)[ (]++[\w.+-]++){0,50})"
UNKNOWN = "unknown"
# Allow headings, list numbers and similar text between two steps of a rule.
RULE_GAP_PATTERN = r"(?:<(?:unknown|copyright)?>){0,3}"


def scan_licenses(docs: DataFrame) -> DataFrame:
    """Return each row's ``doc_id``, its sorted ``licenses``, their strictest ``category``, and the supporting
    ``sentence_ids`` in text order.

    Licences use SPDX names, and those declared in an SPDX tag are returned verbatim. The category is
    ``unknown`` for names not in ``CATEGORIES`` and for licence sentences that match no rule, which flags them
    for manual review. Null texts, empty texts and texts with no licence information get the category ``none``
    and empty lists. Every input row produces an output row, including duplicates and rows with null ids.
    Texts are never truncated.
    """
    return docs.select("doc_id", inline(array(let(text_or_empty(), _scan_text))))


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's licence category, with its licences and sentence ids as comma-separated strings."""
    return scan_licenses(read_corpus_table(spark, data_dir)).select(
        "doc_id",
        array_join("licenses", ",").alias("licenses"),
        "category",
        array_join("sentence_ids", ",").alias("sentence_ids"),
    )


def _scan_text(text: Column) -> Column:
    def build_result(sequence: Column) -> Column:
        sentence_ids = regexp_extract_all(sequence, lit("<([^>]+)>"))
        return let(
            _match_licenses(text, sequence),
            lambda licenses: struct(
                licenses.alias("licenses"),
                _strictest_category(licenses, sentence_ids).alias("category"),
                sentence_ids.alias("sentence_ids"),
            ),
        )

    sentences = transform(
        split(text, SENTENCE_BREAK),
        lambda sentence: let(lower(sentence), _classify_sentence),
    )
    return let(
        when(
            let(lower(text), _has_legal_keywords), array_join(sentences, "")
        ).otherwise(""),
        build_result,
    )


def _has_legal_keywords(lower_text: Column) -> Column:
    return reduce(
        or_, (lower_text.contains(keyword) for keyword in known.LEGAL_KEYWORDS)
    )


def _classify_sentence(lower_text: Column) -> Column:
    """Return one ``<identifier>`` per match, ``<unknown>`` for an unrecognised licence mention, or else ``<>``."""

    def extract_tags(tagged: Column) -> Column:
        tags = array_join(regexp_extract_all(tagged, lit("<[^>]+>"), 0), "")
        return when(tagged.contains("<"), tags).when(
            tagged.rlike(LICENSE_MENTION), f"<{UNKNOWN}>"
        )

    normalised = trim(_apply_replacements(lower_text, NORMALISATIONS))
    tagged = _apply_replacements(
        normalised,
        [(pattern, f"<{name}>") for name, pattern in known.SENTENCE_PATTERNS],
    )
    return coalesce(
        when(_has_legal_keywords(lower_text), let(tagged, extract_tags)), lit("<>")
    )


def _match_licenses(text: Column, sequence: Column) -> Column:
    rules = [
        (RULE_GAP_PATTERN.join(f"<{step}>" for step in steps), f"[{name}]")
        for name, steps in known.RULES
    ]
    matched = regexp_extract_all(
        _apply_replacements(sequence, rules), lit(r"\[([^\]]+)\]")
    )
    spdx_tags = array_join(regexp_extract_all(text, lit(SPDX_TAG)), " ")
    declared = regexp_extract_all(
        spdx_tags, lit(r"(?<![\w.+-])(?<!WITH )(?!(?:AND|OR|WITH)\b)[\w.+-]*[\w+]"), 0
    )
    is_reserved = sequence.contains(f"<{known.RESERVED_SENTENCE}>")
    return let(
        sort_array(array_union(matched, declared)),
        lambda names: when(
            (size(names) == 0) & is_reserved, lit([known.RESERVED_LICENSE])
        ).otherwise(names),
    )


def _strictest_category(licenses: Column, sentence_ids: Column) -> Column:
    categories = list(known.CATEGORIES)

    def get_rank(name: Column) -> Column:
        ranks = (
            when(name.rlike(f"^(?:{pattern})"), rank)
            for rank, pattern in enumerate(known.CATEGORIES.values())
            if pattern
        )
        return coalesce(*ranks, lit(categories.index(UNKNOWN)))

    fallback = when(
        size(array_remove(sentence_ids, "copyright")) > 0, UNKNOWN
    ).otherwise("none")
    return coalesce(
        get(lit(categories), array_max(transform(licenses, get_rank))), fallback
    )


def _apply_replacements(text: Column, replacements) -> Column:
    return reduce(
        lambda acc, replacement: regexp_replace(acc, *replacement), replacements, text
    )
