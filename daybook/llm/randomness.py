"""Column expressions that distinguish random strings from words and identifiers.

A token's encoding is the smallest alphabet containing all its characters. Relative to that alphabet, a set of
tests measures character uniformity (chi-squared, by class and by symbol), how often consecutive characters cross
the alphabet's midpoint (runs test) and their dependence (serial correlation). For a random token, the sum of
these statistics is approximately chi-squared distributed. For a non-random token, it grows with the length.

A discovery is a token classified as random, so the null hypothesis is that the token is non-random: the sum
has a noncentrality of at least ``ORDINARY_DEPARTURE`` per character. A short token can therefore
never have a very small p-value, however random it looks.
"""

import math
import re
from dataclasses import dataclass
from string import ascii_lowercase, ascii_uppercase, digits

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    broadcast,
    ceil,
    coalesce,
    col,
    exp,
    floor,
    greatest,
    instr,
    lit,
    log10,
    log2,
    size,
    sort_array,
    split,
    sqrt,
    struct,
    transform,
    translate,
    when,
    zip_with,
)

from daybook.llm.expressions import let, total, zip_with_next

ORDINARY_DEPARTURE = 0.8
# A token scoring more than this many standard deviations above chance is non-random, regardless of length.
MAX_DEVIATIONS = 4.0
P_VALUE_STEPS_PER_DECADE = 20
SMALLEST_P_VALUE = 1e-30

# Words and identifiers are heavily skewed across these classes. The first has the most common letters in prose.
CHARACTER_CLASSES = (
    "etaoinsr",
    "bcdfghjklmpquvwxyz",
    "ETAOINSR",
    "BCDFGHJKLMPQUVWXYZ",
    digits + "+/-_",
)


@dataclass(frozen=True)
class Encoding:
    """An alphabet used to encode keys. Single-case base32 and base36 only match tokens that contain a digit."""

    name: str
    alphabet: str
    needs_digit: bool = False

    def holds(self, token: Column) -> Column:
        """Return whether ``token`` matches this encoding."""
        digit_lookahead = r"(?=\D*+\d)" if self.needs_digit else ""
        return token.rlike(f"^{digit_lookahead}[{re.escape(self.alphabet)}]++$")

    def described(self) -> Column:
        """Return a struct of the name, the alphabet and the fraction of the alphabet in each character class."""
        class_probs = [
            len(set(chars) & set(self.alphabet)) / len(self.alphabet)
            for chars in CHARACTER_CLASSES
        ]
        fields = {"name": self.name, "alphabet": self.alphabet, "shares": class_probs}
        return struct(*(lit(value).alias(name) for name, value in fields.items()))


ENCODINGS = (
    Encoding("hex", digits + "abcdef"),
    Encoding("hex", digits + "ABCDEF"),
    Encoding("base32", ascii_uppercase + "234567", needs_digit=True),
    Encoding("base32", ascii_lowercase + "234567", needs_digit=True),
    Encoding("base36", digits + ascii_uppercase, needs_digit=True),
    Encoding("base36", digits + ascii_lowercase, needs_digit=True),
    Encoding("letters", ascii_uppercase + ascii_lowercase),
    Encoding("base62", digits + ascii_uppercase + ascii_lowercase),
    Encoding("base64", ascii_uppercase + ascii_lowercase + digits + "+/"),
    Encoding("base64url", ascii_uppercase + ascii_lowercase + digits + "-_"),
)


def score_randomness(token: Column) -> Column:
    """Return a struct of a multi-character token's ``encoding`` and ``p_value``, or null if no encoding matches."""
    encoding = coalesce(
        *(
            when(candidate.holds(token), candidate.described())
            for candidate in ENCODINGS
        )
    )
    return let(
        encoding,
        lambda matched: when(matched.isNotNull(), _score_token(token, matched)),
    )


def filter_by_fdr(
    scored: DataFrame, false_discovery_rate: float, token_key: str | None = None
) -> DataFrame:
    """Return the rows of ``scored`` that the Benjamini-Hochberg procedure classifies as random.

    ``scored`` must have ``encoding``, ``length`` and ``p_value`` columns. The procedure is stratified by
    encoding and length band, so a large number of long words does not tighten the threshold for real keys. Rows
    with the same value in the ``token_key`` column count as one test and share its result; without a key, each
    row is a test. P-values are rounded up to a grid, which preserves FDR control and replaces a global sort with
    a histogram of bounded size.
    """
    log_p_value = log10(greatest("p_value", lit(SMALLEST_P_VALUE)))
    binned = scored.withColumns(
        {
            "band": floor(2 * log2("length")),
            "step": ceil(log_p_value * P_VALUE_STEPS_PER_DECADE),
        }
    )
    tests = (
        binned.select("encoding", "band", "step", token_key).distinct()
        if token_key
        else binned
    )
    stratum = Window.partitionBy("encoding", "band")
    cumulative_fraction = F.sum("count").over(stratum.orderBy("step")) / F.sum(
        "count"
    ).over(stratum)
    p_value = F.pow(10.0, col("step") / P_VALUE_STEPS_PER_DECADE)
    # Small enough to broadcast: at most one row per encoding for each of the 62 length bands.
    cutoffs = (
        tests.groupBy("encoding", "band", "step")
        .count()
        .withColumn("passes", p_value <= false_discovery_rate * cumulative_fraction)
        .filter("passes")
        .groupBy("encoding", "band")
        .agg(F.max("step").alias("last_step"))
    )
    discoveries = binned.join(broadcast(cutoffs), ["encoding", "band"]).filter(
        "step <= last_step"
    )
    return discoveries.select(*scored.columns)


def _score_token(token: Column, encoding: Column) -> Column:
    length = F.length(token).cast("double")
    alphabet_size = F.length(encoding["alphabet"]).cast("double")
    values = transform(
        split(token, ""), lambda character: instr(encoding["alphabet"], character) - 1
    )

    def sum_squared_scores(char_values: Column) -> Column:
        scores = (
            test(char_values, length, alphabet_size)
            for test in (_uniformity_score, _runs_score, _serial_score)
        )
        return sum(F.pow(score, 2) for score in scores)

    statistic = _class_chi_squared(token, length, encoding["shares"]) + let(
        values, sum_squared_scores
    )
    num_classes = size(F.filter(encoding["shares"], lambda prob: prob > 0))
    degrees_of_freedom = (num_classes - 1) + 3

    # The square root of a chi-squared variable is approximately normal, centered on sqrt(mean - 1).
    def to_p_value(sqrt_statistic: Column) -> Column:
        p_value = _normal_cdf(
            sqrt_statistic - sqrt(ORDINARY_DEPARTURE * length + degrees_of_freedom - 1)
        )
        z_score = (sqrt_statistic - sqrt(degrees_of_freedom - 0.5)) * math.sqrt(2)
        return when(z_score <= MAX_DEVIATIONS, p_value).otherwise(1.0)

    return struct(
        encoding["name"].alias("encoding"),
        let(sqrt(statistic), to_p_value).alias("p_value"),
    )


def _class_chi_squared(token: Column, length: Column, class_probs: Column) -> Column:
    counts = array(
        *(length - F.length(translate(token, chars, "")) for chars in CHARACTER_CLASSES)
    )

    def compute_term(count: Column, prob: Column) -> Column:
        return when(
            prob > 0, F.pow(count - length * prob, 2) / (length * prob)
        ).otherwise(0.0)

    return total(zip_with(counts, class_probs, compute_term), "double")


def _uniformity_score(values: Column, length: Column, alphabet_size: Column) -> Column:
    """Return the per-symbol chi-squared z-score, clipped at 0, using run lengths of the sorted values as counts."""

    def make_state(value: Column, run_length: Column, sum_squares: Column) -> Column:
        return struct(
            value.alias("value"),
            run_length.alias("copies"),
            sum_squares.alias("squares"),
        )

    def update(acc: Column, value: Column) -> Column:
        prev_count = when(value == acc["value"], acc["copies"]).otherwise(0.0)
        return make_state(value, prev_count + 1, acc["squares"] + 2 * prev_count + 1)

    sum_squares = aggregate(
        sort_array(values), make_state(lit(-1), lit(0.0), lit(0.0)), update
    )["squares"]
    chi_squared = sum_squares * alphabet_size / length - length
    return greatest(chi_squared - (alphabet_size - 1), lit(0.0)) / sqrt(
        2 * (alphabet_size - 1)
    )


def _runs_score(values: Column, length: Column, alphabet_size: Column) -> Column:
    crossings = zip_with_next(
        values,
        lambda x, y: ((2 * x < alphabet_size) != (2 * y < alphabet_size)).cast("int"),
    )
    return (2 * total(crossings) - (length - 1)) / sqrt(length - 1)


def _serial_score(values: Column, length: Column, alphabet_size: Column) -> Column:
    mean = (alphabet_size - 1) / 2
    variance = (alphabet_size * alphabet_size - 1) / 12
    products = zip_with_next(values, lambda x, y: (x - mean) * (y - mean))
    return total(products, "double") / (variance * sqrt(length - 1))


def _normal_cdf(z_score: Column) -> Column:
    """Approximate the standard normal CDF (Börjesson and Sundberg, 1979). The tails are accurate to 0.3%."""
    density = exp(-z_score * z_score / 2) / math.sqrt(2 * math.pi)
    tail = density / (0.661 * F.abs(z_score) + 0.339 * sqrt(z_score * z_score + 5.51))
    return when(z_score < 0, tail).otherwise(1 - tail)
