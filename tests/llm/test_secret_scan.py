"""Tests for secret spans against reference regexes, and for randomness scoring of random and non-random tokens.

Every key, token and password here is made up for the test.
"""

import base64
import hashlib
import random
import re
import string
from collections import Counter

import pytest
from pyspark.sql.functions import col

from daybook.llm.corpus import read_corpus_table
from daybook.llm.randomness import filter_by_fdr, score_randomness
from daybook.llm.secret_scan import find_secrets, secret_findings
from tests.llm.texts import EDGE_CASE_ROWS, collect_by_id, make_corpus, make_prose

SECRET_RULES = {
    "assign": (
        r"""(?ia)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        2,
        6,
    ),
    "access": (r"AKIA[A-Z0-9]+", 0, 20),
    "hex": (r"[0-9a-f]+", 0, 24),
}
NOUNS = "request handler element session transaction listener container response iterator settings".split()


def reference_secret_spans(text):
    matches = [
        (match.start(), rank, match.end(), kind)
        for rank, (kind, (pattern, group, min_length)) in enumerate(
            SECRET_RULES.items()
        )
        for match in re.finditer(pattern, text or "")
        if len(match[group]) >= min_length
    ]
    return tuple((kind, start, end) for start, _, end, kind in sorted(matches))


def test_known_pattern_spans_match_brute_force(spark):
    rng = random.Random(2)
    fragments = [
        "token",
        "PassWord",
        "api_key",
        "=",
        ": ",
        '"',
        " ",
        "AKIA",
        "Q7" * 4,
        "0af9" * 3,
        "🙂",
        "\n",
        "ſecret",
    ]
    texts = ["".join(rng.choices(fragments, k=rng.randint(1, 40))) for _ in range(400)]
    texts += [
        "token=token: abcdefgh",
        f"{make_prose(1, 30_000)} " + "secret=hunter22 " * 3000,
        "f" * 200_000,
    ]
    rows = [*enumerate(texts), *EDGE_CASE_ROWS, *[(None, "passwd: letmein")] * 2]
    actual = Counter(
        (
            row.doc_id,
            tuple((s.kind, s.start, s.end) for s in row.spans if s.kind != "random"),
        )
        for row in find_secrets(make_corpus(spark, rows)).collect()
    )
    assert actual == Counter(
        (doc_id, reference_secret_spans(text)) for doc_id, text in rows
    )


def test_detects_random_tokens_among_words_and_identifiers(spark):
    rng = random.Random(3)
    keys = [base64.b64encode(rng.randbytes(30)).decode() for _ in range(60)]
    keys += [
        "".join(rng.choices(string.ascii_letters + string.digits, k=32))
        for _ in range(60)
    ]
    phrases = [rng.sample(NOUNS, 4) for _ in range(150)]
    non_secrets = [
        separator.join(phrase) for phrase in phrases for separator in ("", "_", "/")
    ]
    non_secrets += ["get" + "".join(map(str.title, phrase)) + "2" for phrase in phrases]
    non_secrets += [
        string.digits + string.ascii_uppercase + string.ascii_lowercase,
        "Ab3" * 20,
        "-" * 40,
    ]
    actual = collect_by_id(
        find_secrets(
            make_corpus(spark, [f"é {token} end" for token in keys + non_secrets])
        )
    )

    flagged_ids = [doc_id for doc_id, row in actual.items() if row.spans]
    assert sum(doc_id < len(keys) for doc_id in flagged_ids) >= 0.9 * len(keys)
    assert sum(doc_id >= len(keys) for doc_id in flagged_ids) <= 0.05 * len(flagged_ids)
    (span,) = actual[min(flagged_ids)].spans
    assert (span.kind, span.start, span.end) == ("random", 2, 42)


def test_repeated_identifier_does_not_suppress_keys_in_other_documents(spark):
    rng = random.Random(6)
    keys = [
        "".join(rng.choices(string.ascii_letters + string.digits, k=32))
        for _ in range(5)
    ]

    def get_flagged_ids(n_copies):
        texts = [*keys, *keys, *["getRequestHandlerSessionElements2"] * n_copies]
        return {
            row.doc_id
            for row in find_secrets(make_corpus(spark, texts)).collect()
            if row.spans
        }

    baseline_ids = get_flagged_ids(1)
    assert len(baseline_ids) >= 8 and baseline_ids <= set(range(10))
    assert get_flagged_ids(5000) == baseline_ids


def test_key_in_mixed_alphabet_path_yields_one_complete_span(spark):
    rng = random.Random(7)
    key_a, key_b = (
        "".join(rng.choices(string.ascii_letters + string.digits, k=40))
        for _ in range(2)
    )
    key_with_slash = f"{key_b[:25]}/{key_b[25:]}+{key_a[:9]}"
    keys_by_template = {
        "🙂 https://example.com/my-app/hooks/{} end": [key_a],
        "an_ordinary_identifier_first web-hooks/{}/status/our_app/{}-old/x": [
            key_a,
            key_b,
        ],
        "example.com/hooks/{}/send": [f"{key_a[:14]}-{key_a[14:28]}_{key_a[28:]}"],
        "signing_{}": [key_with_slash],
    }
    texts = [template.format(*keys) for template, keys in keys_by_template.items()]
    # Short words next to a key are indistinguishable from the key itself, so the span may include them.
    ambiguous_cases = {
        f"a-b/{key_a}/status/my_app": key_a,
        f"my-key_{key_with_slash}": key_with_slash,
    }
    actual = collect_by_id(
        find_secrets(
            make_corpus(
                spark,
                [
                    *texts,
                    *ambiguous_cases,
                    (-1, "example.com/my-app/request_handler/settings"),
                ],
            )
        )
    )
    assert [
        [text[s.start : s.end] for s in actual[i].spans] for i, text in enumerate(texts)
    ] == list(keys_by_template.values())
    for doc_id, (text, key) in enumerate(ambiguous_cases.items(), len(texts)):
        (span,) = actual[doc_id].spans
        assert key in text[span.start : span.end]
    assert actual[-1].spans == []


def test_random_value_inside_known_pattern_is_reported_once(spark):
    key = base64.b64encode(random.Random(4).randbytes(48)).decode()
    actual = collect_by_id(
        find_secrets(make_corpus(spark, [f"token={key}", f"nonce={key}"]))
    )
    assert [[span.kind for span in actual[doc_id].spans] for doc_id in (0, 1)] == [
        ["assign"],
        ["random"],
    ]


def test_infers_encoding_and_longer_tokens_have_lower_p_values(spark):
    random_bytes = random.Random(5).randbytes(90)
    encoders = (
        base64.b16encode,
        base64.b32encode,
        base64.b64encode,
        base64.urlsafe_b64encode,
    )
    tokens = [encode(random_bytes).decode() for encode in encoders]
    tokens += [tokens[2][:20], "mixed+of/two-alphabets_"]
    actual = collect_by_id(
        make_corpus(spark, tokens).select(
            "doc_id", score_randomness(col("text")).alias("result")
        )
    )
    assert [actual[i].result.encoding for i in range(4)] == [
        "hex",
        "base32",
        "base64",
        "base64url",
    ]
    assert actual[2].result.p_value < 1e-8 and actual[4].result.p_value > 1e-4
    assert actual[5].result is None


@pytest.mark.parametrize(("crowd_length", "expected"), [(100, 2), (20, 0)])
def test_fdr_threshold_depends_only_on_candidates_of_same_length(
    spark, crowd_length, expected
):
    rows = [("base62", 20, p) for p in (0.01, 0.02, 0.5)] + [
        ("base62", crowd_length, 0.9)
    ] * 50
    assert filter_by_fdr(
        spark.createDataFrame(rows, "encoding string, length int, p_value double"), 0.05
    ).count() == (expected)


def test_empty_corpus_returns_no_rows(spark):
    assert find_secrets(make_corpus(spark, [])).collect() == []


def test_report_has_counts_and_digest_for_every_document(spark, medium_dir):
    findings = collect_by_id(secret_findings(spark, medium_dir))
    assert any(row.n_assign for row in findings.values())
    for doc in read_corpus_table(spark, medium_dir).collect():
        spans, row = reference_secret_spans(doc.text), findings.pop(doc.doc_id)
        serialized_spans = [":".join(map(str, span)) for span in spans]
        assert [row[f"n_{kind}"] for kind in SECRET_RULES] == [
            sum(span[0] == kind for span in spans) for kind in SECRET_RULES
        ]
        assert (
            row.base_sha256
            == hashlib.sha256(",".join(serialized_spans).encode()).hexdigest()
        )
        assert set(serialized_spans) <= set(row.spans.split(","))
    assert not findings
