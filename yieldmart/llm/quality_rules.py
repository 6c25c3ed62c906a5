"""Rule-based quality filtering with a guaranteed bound on the false rejection rate.

Each rule compares a ratio, such as symbols per word, with a cutoff. All cutoffs scale together over
a fixed grid of levels, so a document has one *severity*: the lowest level at which it passes every
rule. The level (the ``rung`` column) is selected per stratum by Learn-then-Test (Angelopoulos et
al. 2021). No rule was fitted on the labels, so all labels serve as the holdout set:

1. Each level is tested against the null hypothesis "it rejects more than ``risk`` of the good
   documents" using the exact binomial tail, which is equivalent to the Clopper-Pearson bound.
2. Levels are tested in a fixed sequence, from loose to strict, and alpha is divided among the
   strata (Bonferroni). The guarantee therefore holds jointly for all certified levels in all
   strata, with the given ``confidence``.
3. The certified level with the fewest errors on the labels is selected, so good documents are not
   rejected merely because the risk budget allows it.
"""

from __future__ import annotations

import math
import string

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    count_distinct,
    greatest,
    least,
    lit,
    struct,
    try_divide,
    when,
)

from yieldmart.llm.arrays import numbers, row_sums, to_struct_array
from yieldmart.llm.frames import (
    read_corpus_table,
    get_consistent_labels,
    apply_text_kernel,
    temp_column_name,
    with_struct_fields,
)
from yieldmart.llm.words import LineBatch
from yieldmart.sources.scratch import materialize

SYMBOLS = "#*$%&|<>"
MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50

# Rule name -> (numerator column, denominator column, cutoff at the highest level).
RULES = {
    "symbols_per_word": ("n_symbols", "n_words", 0.5),
    "duplicate_line_share": ("n_dup_lines", "n_lines", 1.5),
    "repeated_word_share": ("n_repeat_words", "n_words", 1.5),
    "capital_word_share": ("n_capital_words", "n_words", 1.0),
    "letterless_word_share": ("n_letterless_words", "n_words", 1.0),
    "mean_word_length": ("word_chars", "n_words", 50.0),
}
CUTOFF_LEVELS = 100
# No rule rejects anything above the grid, so this level does not need to be certified.
NO_CUTOFF = CUTOFF_LEVELS + 1

_METRICS_SCHEMA = (
    "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, "
    "n_lines long, n_capital_words long, n_letterless_words long"
)
_CALIBRATION_SCHEMA = (
    "stratum string, rung int, n_good long, n_good_rejected long, p_value double"
)


def with_quality_metrics(docs: DataFrame) -> DataFrame:
    """Add the counts used by the rules and a ``base_failed`` flag for short or repetitive text.

    A null or empty ``text`` has no words and fails; long texts are not truncated. Duplicate rows
    get identical metrics, and empty input gives empty output. Existing columns with the same names
    are replaced.
    """
    is_repetitive = 100 * col("n_repeat_words") > MAX_REPEAT_PERCENT * col("n_words")
    metrics_df = with_struct_fields(
        docs, apply_text_kernel(lambda: _compute_text_metrics, _METRICS_SCHEMA)
    )
    return metrics_df.withColumn(
        "base_failed", (col("n_words") < MIN_WORDS) | is_repetitive
    )


def calibrate_cutoffs(
    metrics_df: DataFrame,
    labels: DataFrame,
    stratum_col: str = "lang",
    risk: float = 0.05,
    confidence: float = 0.95,
) -> DataFrame:
    """Return each stratum's cutoff level (``rung``), test statistics and per-rule ``cutoffs``.

    ``risk`` bounds the rejection rate of documents with ``quality`` 1 that pass the base rules.
    Strata with too few such documents to certify a level, and rows without a stratum, are pooled
    under the null stratum; the guarantee then holds for the pool. Cutoffs are null if no level is
    certified, and ties resolve to the middle level. Duplicate rows are counted once.
    """
    passed_df = metrics_df.filter(~col("base_failed")).select(
        "doc_id",
        col(stratum_col).cast("string").alias("stratum"),
        _severity().alias("severity"),
    )
    histogram = materialize(
        passed_df.distinct()
        .join(get_consistent_labels(labels, "quality"), "doc_id")
        .groupBy("stratum", "severity")
        .agg(F.sum("label").alias("good"), F.sum(1 - col("label")).alias("bad")),
        "severities",
    )
    alpha = (1 - confidence) / (histogram.agg(count_distinct("stratum")).first()[0] + 1)
    min_samples = math.log(alpha) / math.log1p(-risk)
    stratum_sizes = histogram.groupBy("stratum").agg(F.sum("good").alias("size"))

    def calibrate_stratum(stratum_histogram: pa.Table) -> pa.Table:
        return _select_cutoff_level(stratum_histogram, risk, alpha)

    cutoff_cols = [
        (col("rung") * max_cutoff / CUTOFF_LEVELS).alias(name)
        for name, (_, _, max_cutoff) in RULES.items()
    ]
    return materialize(
        histogram.join(stratum_sizes, "stratum", "left")
        .groupBy(
            when(col("size") >= min_samples, col("stratum")).alias("stratum"),
            "severity",
        )
        .agg(F.sum("good").alias("good"), F.sum("bad").alias("bad"))
        .groupBy("stratum")
        .applyInArrow(calibrate_stratum, _CALIBRATION_SCHEMA)
        .withColumn("cutoffs", when(col("rung") < NO_CUTOFF, struct(*cutoff_cols))),
        "cutoffs",
    )


def apply_quality_rules(
    metrics_df: DataFrame, cutoffs: DataFrame, stratum_col: str = "lang"
) -> DataFrame:
    """Add a ``kept`` flag to every row. Without a certified level, only the base rules apply."""
    pooled_row = cutoffs.filter(col("stratum").isNull()).first()
    join_key = temp_column_name()
    level_col = temp_column_name()
    levels_df = cutoffs.select(
        col("stratum").alias(join_key), col("rung").alias(level_col)
    )
    max_severity = coalesce(
        level_col, lit(pooled_row.rung if pooled_row else NO_CUTOFF)
    )
    return (
        metrics_df.join(
            levels_df, col(stratum_col).cast("string") == col(join_key), "left"
        )
        .withColumn("kept", ~col("base_failed") & (_severity() <= max_severity))
        .drop(join_key, level_col)
    )


def filter_by_quality(
    docs: DataFrame, labels: DataFrame, stratum_col: str = "lang"
) -> DataFrame:
    """Return the rows that pass the calibrated rules.

    Metrics are computed twice to avoid shuffling the text.
    """
    cutoffs = calibrate_cutoffs(with_quality_metrics(docs), labels, stratum_col)
    row_col = temp_column_name()
    flagged_df = apply_quality_rules(
        with_quality_metrics(docs.withColumn(row_col, struct("*"))),
        cutoffs,
        stratum_col,
    )
    return flagged_df.filter("kept").select(f"{row_col}.*")


def binomial_cdf(trials: int, prob: float, successes: np.ndarray) -> np.ndarray:
    """Return the binomial P(X <= k) for each k in ``successes``, to double precision."""
    # Terms further than this from the mean sum to less than 1e-100.
    radius = 40 * math.sqrt(trials * prob * (1 - prob)) + 200
    low = max(0, int(trials * prob - radius))
    high = min(trials, int(trials * prob + radius))
    counts = np.arange(low, high)
    log_ratios = np.log((trials - counts) * prob / ((counts + 1) * (1 - prob)))
    log_terms = np.append(0.0, np.cumsum(log_ratios))
    tail_sums = np.append(0.0, np.cumsum(np.exp(log_terms - log_terms.max())))
    return (
        tail_sums[np.clip(successes - low + 1, 0, len(tail_sums) - 1)] / tail_sums[-1]
    )


def _compute_text_metrics(texts: pa.Array) -> pa.Array:
    lines = LineBatch.of(texts)
    words = lines.words_by_text()
    lengths = numbers(pc.utf8_length(words.vocabulary))
    is_letterless = words.characters(string.punctuation + string.digits) == lengths
    return to_struct_array(
        n_words=np.diff(words.offsets),
        word_chars=words.total(lengths),
        n_symbols=words.total(words.characters(SYMBOLS)),
        n_dup_lines=row_sums(lines.repeats(), lines.offsets),
        n_repeat_words=row_sums(words.in_repeated_window(3), words.offsets),
        n_lines=row_sums(np.diff(lines.words.offsets) > 0, lines.offsets),
        n_capital_words=words.total(
            numbers(pc.utf8_is_upper(words.vocabulary)) & (lengths > 1)
        ),
        n_letterless_words=words.total(is_letterless),
    )


def _severity() -> Column:
    scaled_ratios = [
        try_divide(num, denom) / max_cutoff for num, denom, max_cutoff in RULES.values()
    ]
    return least(ceil(greatest(*scaled_ratios) * CUTOFF_LEVELS), lit(NO_CUTOFF))


def _select_cutoff_level(histogram: pa.Table, risk: float, alpha: float) -> pa.Table:
    severity = numbers(histogram["severity"])
    good_kept, bad_kept = (
        np.cumsum(
            np.bincount(severity, numbers(histogram[name]), NO_CUTOFF + 1)
        ).astype(np.int64)
        for name in ("good", "bad")
    )
    n_good = int(good_kept[-1])
    good_rejected = n_good - good_kept
    p_values = np.append(binomial_cdf(n_good, risk, good_rejected[:NO_CUTOFF]), 0.0)
    certified_levels = np.flatnonzero(
        np.logical_and.accumulate(p_values[::-1] <= alpha)[::-1]
    )
    errors = good_rejected[certified_levels] + bad_kept[certified_levels]
    best_levels = certified_levels[errors == errors.min()]
    # Break ties with the middle level to leave a margin on both sides.
    cutoff_level = best_levels[[len(best_levels) // 2]]
    return pa.table(
        {
            "stratum": histogram["stratum"][:1],
            "rung": cutoff_level.astype(np.int32),
            "n_good": [n_good],
            "n_good_rejected": good_rejected[cutoff_level],
            "p_value": p_values[cutoff_level],
        }
    )


def rule_verdicts(spark: SparkSession, location: str) -> DataFrame:
    """Return each document's metrics and whether it passes its language's calibrated rules."""
    docs = read_corpus_table(spark, location, "documents").select(
        "doc_id", "lang", "text"
    )
    metrics_df = materialize(with_quality_metrics(docs).drop("text"), "measures")
    cutoffs = calibrate_cutoffs(
        metrics_df, read_corpus_table(spark, location, "labels")
    )
    return apply_quality_rules(metrics_df, cutoffs).select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
        "kept",
    )
