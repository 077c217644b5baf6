"""Quality rules whose cutoffs come with a guarantee on how many good documents they reject.

The procedure is "learn then test" (Angelopoulos et al., 2021), in built-in functions only:

1. A quarter of the labelled texts shows, per stratum, the mean and spread of each rule's measure
   among good documents. That gives a ladder of candidates: all cutoffs so many spreads out.
2. On the other labelled texts, the holdout, each rung gets an exact binomial test of the claim
   that the rules together reject too many good documents.
3. Rungs are nested, so testing them from lenient to strict needs no correction within a stratum.
   Across strata the error level is divided (Bonferroni).
4. Of the rungs that pass, the one with the fewest errors is used, and of those the most lenient.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dwelltrace.functions.barrier import with_column_barrier
from dwelltrace.llm.columns import null_safe_key
from dwelltrace.llm.sampling import clean_binary_labels
from dwelltrace.llm.text_statistics import text_statistics
from dwelltrace.plans.scratch import materialize, materialize_with_totals
from dwelltrace.plans.skew import Lookup

# How many spreads from the mean a cutoff may lie: 2 to 64, in steps of a quarter octave.
_THRESHOLD_GRID = [2 ** (step / 4) for step in range(4, 25)]
_PROPOSAL_FOLDS = 4


@dataclass(frozen=True)
class Rule:
    """A measure that is high in bad documents, and the least spread to assume for it."""

    name: str
    measure: Callable[[], Column]
    min_spread: float


def _ratio(part: str, whole: str) -> Callable[[], Column]:
    return lambda: F.col(part) / F.greatest(whole, F.lit(1))


RULES = (
    Rule("symbols", _ratio("n_symbols", "word_chars"), 0.005),
    Rule("capitals", _ratio("n_capitals", "word_chars"), 0.02),
    Rule("repeated_lines", _ratio("n_dup_lines", "n_lines"), 0.05),
    Rule("repeated_words", _ratio("n_repeat_words", "n_words"), 0.03),
    Rule("long_words", _ratio("word_chars", "n_words"), 0.5),
    Rule("short_words", _ratio("n_words", "word_chars"), 0.02),
)


@dataclass(frozen=True)
class RiskPolicy:
    """The rules, and the risk that they may take.

    Attributes:
        max_false_rejection: The share that `rules` may reject, in every stratum, of the good
            documents that pass the two base rules.
        error_level: The chance that this fails in any stratum, for labels drawn at random.
        min_words: Base rule: a document has at least so many words.
        max_repeat_percent: Base rule: at most so many of them lie in repeated windows.
        rules: The rules whose cutoffs are learnt.
    """

    max_false_rejection: float = 0.05
    error_level: float = 0.05
    min_words: int = 50
    max_repeat_percent: int = 50
    rules: Sequence[Rule] = RULES


def apply_quality_rules(
    docs: DataFrame,
    labels: DataFrame,
    stratum: Column | str = "lang",
    policy: RiskPolicy = RiskPolicy(),
) -> DataFrame:
    """Judge each whole `text` by the base rules, and by cutoffs certified for its stratum.

    A null or empty text has no words and fails the base rules. Null is a stratum of its own. A
    stratum with too few labels to certify anything gets the base rules only. A measure that ties
    with its cutoff passes. Labels that are null or contradict each other are left out, and equal
    texts count once. A repeated row is answered each time, as is one without an id. Other columns
    are ignored, and an empty table gives no rows.

    Args:
        docs: Rows with `doc_id` and `text`.
        labels: Rows with `doc_id` and `quality`, 1 for good and 0 for bad.
        stratum: What divides the documents into groups with guarantees of their own.
        policy: The rules and their risk.

    Returns:
        Per row: `doc_id`, the `text_statistics`, `base_failed`, `kept`, the comma-joined names of
        the `failed_rules`, and whether its stratum's cutoffs are `certified`.
    """
    measured = materialize(
        compute_document_metrics(docs, stratum, policy), columnar=True
    )
    cutoffs = Lookup(calibrate_cutoffs(measured, labels, policy), "stratum")
    failures = (
        F.when(rule.measure() > F.col("cutoffs")[place], rule.name)
        for place, rule in enumerate(policy.rules)
    )
    return (
        cutoffs.select("cutoffs")
        .attach(measured, "left")
        .withColumn("failed_rules", F.concat_ws(",", *failures))
        .withColumn("kept", ~F.col("base_failed") & (F.col("failed_rules") == ""))
        .withColumn("certified", F.col("cutoffs").isNotNull())
        .drop("stratum", "text_hash", "cutoffs")
    )


def compute_document_metrics(
    docs: DataFrame, stratum: Column | str, policy: RiskPolicy
) -> DataFrame:
    """`doc_id`, a key of its `stratum`, a `text_hash`, the `text_statistics` and `base_failed`."""
    rows = docs.select("doc_id", "text", null_safe_key(stratum).alias("stratum"))
    too_repetitive = 100 * F.col("n_repeat_words") > policy.max_repeat_percent * F.col(
        "n_words"
    )
    return (
        with_column_barrier(rows, "counts", text_statistics("text"))
        .select("doc_id", "stratum", F.xxhash64("text").alias("text_hash"), "counts.*")
        .withColumn(
            "base_failed", (F.col("n_words") < policy.min_words) | too_repetitive
        )
    )


def calibrate_cutoffs(
    measured: DataFrame, labels: DataFrame, policy: RiskPolicy
) -> DataFrame:
    """Per `stratum` that has any: the `cutoffs` in the order of the rules, and their evidence.

    That is the number of `good` holdout texts, how many were `rejected`, and the `p_value`.
    """
    labelled = materialize(
        measured.where(~F.col("base_failed"))
        .join(clean_binary_labels(labels, "quality"), "doc_id")
        .select(
            "stratum",
            "text_hash",
            (F.col("label") == 1).alias("is_good"),
            F.array(*(rule.measure() for rule in policy.rules)).alias("measures"),
        )
        .distinct()
    )
    is_proposal = F.pmod("text_hash", F.lit(_PROPOSAL_FOLDS)) == 0
    scales = _compute_stratum_stats(
        labelled.where(is_proposal & F.col("is_good")), policy.rules
    )
    tested, totals = materialize_with_totals(
        _count_errors_per_threshold(scales.attach(labelled.where(~is_proposal))),
        strata=F.count_distinct("stratum"),
    )
    p_value = binomial_cdf(F.col("rejected"), F.col("good"), policy.max_false_rejection)
    evidence = F.struct("cutoffs", "good", "rejected", "p_value")
    return (
        tested.where(F.col("rejected") < F.col("good") * policy.max_false_rejection)
        .withColumn("p_value", p_value)
        .where(F.col("p_value") * totals["strata"] <= policy.error_level)
        .groupBy("stratum")
        .agg(F.min_by(evidence, F.struct("errors", -F.col("rung"))).alias("best"))
        .select("stratum", "best.*")
    )


def binomial_cdf(hits: Column, trials: Column, rate: float) -> Column:
    """The exact chance of at most `hits` in `trials`, with each term built up in logarithms."""

    def add_term(state: Column, k: Column) -> Column:
        growth = F.log((trials - k) / (k + 1) * (rate / (1 - rate)))
        total = state["total"] + F.exp(state["log_term"])
        return F.struct(
            (state["log_term"] + growth).alias("log_term"), total.alias("total")
        )

    first = F.struct(
        (trials * F.log1p(F.lit(-rate))).alias("log_term"), F.lit(0.0).alias("total")
    )
    return F.aggregate(F.sequence(F.lit(0), hits), first, add_term)["total"]


def _compute_stratum_stats(good: DataFrame, rules: Sequence[Rule]) -> Lookup:
    """Per stratum the `means` and `spreads`, rounded so that the order of summing cannot show."""
    measures = [F.col("measures")[place] for place in range(len(rules))]
    means = (F.round(F.avg(measure), 6) for measure in measures)
    spreads = (
        F.greatest(F.round(F.stddev_pop(measure), 6), F.lit(rule.min_spread))
        for measure, rule in zip(measures, rules)
    )
    scales = good.groupBy("stratum").agg(
        F.array(*means).alias("means"), F.array(*spreads).alias("spreads")
    )
    return Lookup(scales, "stratum")


def _count_errors_per_threshold(holdout: DataFrame) -> DataFrame:
    cutoffs = F.zip_with(
        "means", "spreads", lambda mean, spread: mean + F.col("rung") * spread
    )
    is_rejected = F.array_contains(
        F.zip_with("measures", "cutoffs", lambda m, c: m > c), True
    )
    return (
        holdout.withColumn("rung", F.explode(F.lit(_THRESHOLD_GRID)))
        .withColumn("cutoffs", cutoffs)
        .withColumn("is_rejected", is_rejected)
        .groupBy("stratum", "rung", "cutoffs")
        .agg(
            F.count_if("is_good").alias("good"),
            F.count_if(F.col("is_good") & F.col("is_rejected")).alias("rejected"),
            F.count_if(F.col("is_good") == F.col("is_rejected")).alias("errors"),
        )
    )
