"""Rule-based URL classification, with a character n-gram model as the fallback.

Two character-level Markov models are trained, one on allowed URLs and one on blocked URLs. A URL's
score is its mean log-likelihood ratio per character, calibrated to a probability on held-out examples.
Only built-in DataFrame functions are used; the models are DataFrames and are never collected.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tabflow.execution import materialize
from tabflow.functions.columns import hash_uniform, nested_literal
from tabflow.llm.documents import ascii_lower, digest, pack_row, unpack_row
from tabflow.operators.joins import lookup_join

ALLOW, BLOCK = "allow", "block"

# Control characters that pad the start and end of every URL.
_START, _END = "\x02", "\x03"
# Base probability of a character, before any context is applied.
_UNIFORM_PROBABILITY = 1 / 256
_MIN_VARIANCE = 1e-4


@dataclass(frozen=True)
class Rule:
    """Matches URLs on the lowercase ``host`` or its subdomains whose path starts with ``path``."""

    verdict: str
    host: str
    path: str = "/"

    def __post_init__(self):
        if self.verdict not in (ALLOW, BLOCK):
            raise ValueError(
                f"A rule's verdict is {ALLOW} or {BLOCK}, not {self.verdict!r}."
            )

    @property
    def name(self) -> str:
        return self.host + self.path


@dataclass(frozen=True)
class UrlModel:
    """The two Markov models and a linear calibration from score to the log-odds of being allowed.

    The ``allow`` and ``block`` columns of ``counts`` hold how often each ``symbol`` followed a ``context``
    of up to ``order`` characters. Each model is variable-order: it uses only contexts seen at least
    ``min_count`` times, interpolating each with the next shorter one using Witten-Bell smoothing.
    """

    counts: DataFrame
    order: int
    min_count: int
    slope: float = 0.0
    midpoint: float = 0.0

    def scores(self, urls: DataFrame) -> DataFrame:
        """Replace ``url`` with its ``score``. The other columns must uniquely identify each row.

        Each distinct n-gram is scored only once.
        """
        ngrams = urls.select("*", _explode_ngrams(self.order))
        log_ratios = materialize(
            self._log_ratios(materialize(ngrams.select("gram").distinct()))
        )
        scored = lookup_join(ngrams, log_ratios, ["gram"])
        return scored.groupBy(*urls.drop("url").columns).agg(
            F.avg("log_ratio").cast("double").alias("score")
        )

    def allow_probability(self, score: Column) -> Column:
        return 1 / (1 + F.exp(-self.slope * (score - self.midpoint)))

    def _log_ratios(self, ngrams: DataFrame) -> DataFrame:
        context_stats = self.counts.groupBy("context").agg(
            *(F.sum(verdict).alias(f"{verdict}_total") for verdict in (ALLOW, BLOCK)),
            *(
                F.count_if(F.col(verdict) > 0).alias(f"{verdict}_kinds")
                for verdict in (ALLOW, BLOCK)
            ),
        )
        steps = ngrams.select("gram", *_explode_contexts(self.order))
        steps = lookup_join(steps, materialize(context_stats), ["context"])
        steps = lookup_join(steps, self.counts, ["context", "symbol"])
        step = F.struct(
            F.length("context"), *steps.drop("gram", "context", "symbol").columns
        )
        backoff_chains = steps.groupBy("gram").agg(
            F.sort_array(F.collect_list(step)).alias("steps")
        )

        def smoothed_probability(verdict: str) -> Column:
            def interpolate(lower_order_prob: Column, step: Column) -> Column:
                total = step[f"{verdict}_total"]
                num_distinct = step[f"{verdict}_kinds"]
                prob = (
                    F.coalesce(step[verdict], F.lit(0))
                    + num_distinct * lower_order_prob
                ) / (total + num_distinct)
                return F.when(total >= self.min_count, prob).otherwise(lower_order_prob)

            return F.aggregate("steps", F.lit(_UNIFORM_PROBABILITY), interpolate)

        # Cast to decimal so that sums are order-independent and reruns are deterministic.
        log_ratio = F.log(
            smoothed_probability(ALLOW) / smoothed_probability(BLOCK)
        ).cast("decimal(14, 9)")
        return backoff_chains.select("gram", log_ratio.alias("log_ratio"))


def fit_url_model(
    examples: DataFrame, order: int = 4, min_count: int = 3, held_out: float = 0.2
) -> UrlModel:
    """Fit both models on the distinct ``url`` and ``verdict`` pairs, excluding a held-out fraction.

    Calibration fits two normal distributions with equal variance and equal priors to the held-out scores.
    A class with no held-out examples falls back to its training examples. If a class has no examples at
    all, or the scores do not separate the classes, every URL gets probability 0.5.
    """
    if order < 0 or min_count < 1 or not 0 <= held_out < 1:
        raise ValueError(
            "Needs an order from 0, a least count from 1 and a held-out share below 1."
        )
    labelled = examples.filter(F.col("verdict").isin(ALLOW, BLOCK))
    deduped = labelled.select(_url_or_empty().alias("url"), "verdict").distinct()
    examples = materialize(
        deduped.select(
            "*", _url_key(), (hash_uniform("url") < held_out).alias("held_out")
        )
    )
    counts = (
        examples.filter("NOT held_out")
        .select("verdict", _explode_ngrams(order))
        .groupBy("gram")
        .agg(
            *(
                F.count_if(F.col("verdict") == verdict).alias(verdict)
                for verdict in (ALLOW, BLOCK)
            )
        )
        .select(*_explode_contexts(order), ALLOW, BLOCK)
        .groupBy("context", "symbol")
        .agg(*(F.sum(verdict).alias(verdict) for verdict in (ALLOW, BLOCK)))
    )
    model = UrlModel(materialize(counts), order, min_count)

    held_out_verdicts = [
        row.verdict
        for row in examples.filter("held_out").select("verdict").distinct().collect()
    ]
    scores = model.scores(
        examples.filter(F.col("held_out") | ~F.col("verdict").isin(held_out_verdicts))
    )
    moments = scores.groupBy("verdict").agg(
        F.avg("score").alias("mean"), F.var_pop("score").alias("variance")
    )
    class_stats = {row.verdict: row for row in moments.collect()}
    if len(class_stats) < 2 or class_stats[ALLOW].mean <= class_stats[BLOCK].mean:
        return model
    allow_stats = class_stats[ALLOW]
    block_stats = class_stats[BLOCK]
    variance = max((allow_stats.variance + block_stats.variance) / 2, _MIN_VARIANCE)
    slope = (allow_stats.mean - block_stats.mean) / variance
    midpoint = (allow_stats.mean + block_stats.mean) / 2
    return replace(model, slope=round(slope, 6), midpoint=round(midpoint, 9))


def classify_urls(
    pages: DataFrame,
    rules: Sequence[Rule],
    model: UrlModel | None = None,
    min_probability: float = 0.5,
) -> DataFrame:
    """Add ``host``, ``path``, ``rule``, ``score``, ``allow_probability`` and ``verdict`` for each ``url``.

    The longest matching rule sets the verdict, with ties broken by rule order. Unmatched URLs are blocked
    if their probability is below ``min_probability``. If no ``model`` is given, one is fitted on the URLs
    that match a rule.

    The host follows the first ``://`` and is lowercased; the path follows the host and excludes the query
    and fragment. Both are empty if there is no ``://``. Null URLs are treated as empty strings, and long
    URLs are never truncated. Duplicate URLs count once and get the same verdict. Other columns pass
    through unless an output column of the same name overwrites them. Empty input gives empty output.
    """
    host, path = (
        F.regexp_extract(_url_or_empty(), r"://([^/?#]*)([^?#]*)", group)
        for group in (1, 2)
    )
    parsed = pack_row(
        pages, _url_or_empty().alias("url"), host.alias("host"), path.alias("path")
    )
    with_rules = (
        parsed.withColumn("host", ascii_lower(F.col("host")))
        .withColumn("fit", _longest_matching_rule(rules))
        .select("*", "fit.*", _url_key())
    )
    model = fit_url_model(with_rules) if model is None else model
    scores = materialize(
        model.scores(materialize(with_rules.select("url", "url_key").distinct()))
    )
    probability = model.allow_probability(F.col("score"))
    output_columns = {name: name for name in ("host", "path", "rule", "score")} | {
        "allow_probability": probability,
        "verdict": F.coalesce(
            "verdict", F.when(probability < min_probability, BLOCK).otherwise(ALLOW)
        ),
    }
    return unpack_row(lookup_join(with_rules, scores, ["url_key"]), output_columns)


def _url_or_empty() -> Column:
    return F.coalesce(F.col("url").cast("string"), F.lit(""))


def _url_key() -> Column:
    """Hash the URL to a fixed-size key, so that n-gram rows need not carry the full URL."""
    return digest(F.col("url")).alias("url_key")


def _longest_matching_rule(rules: Sequence[Rule]) -> Column:
    """Return a struct with the longest matching ``rule`` and its ``verdict``, or null if none matches."""
    sorted_rules = sorted(rules, key=lambda rule: -len(rule.name))
    rule_array = nested_literal(
        [
            {
                "suffix": f".{r.host}",
                "prefix": r.path,
                "rule": r.name,
                "verdict": r.verdict,
            }
            for r in sorted_rules
        ],
        "array<struct<suffix: string, prefix: string, rule: string, verdict: string>>",
    )
    dotted_host = F.concat(F.lit("."), "host")
    path = F.col("path")
    return F.get(
        F.filter(
            rule_array,
            lambda rule: dotted_host.endswith(rule.suffix)
            & path.startswith(rule.prefix),
        ),
        0,
    )


def _explode_ngrams(order: int) -> Column:
    """Emit a row per URL character and one for the end marker, each with its ``order`` preceding characters."""
    padded = F.concat(F.lit(_START * order), "url", F.lit(_END))
    return F.explode(
        F.regexp_extract_all(padded, F.lit(f"(?s)(?=(.{{{order + 1}}}))."), 1)
    ).alias("gram")


def _explode_contexts(order: int) -> list[Column]:
    """Emit a row per context of an n-gram's last ``symbol``, for context lengths 0 to ``order``."""
    contexts = F.array(
        *(
            F.substring("gram", order + 1 - length, length)
            for length in range(order + 1)
        )
    )
    return [
        F.explode(contexts).alias("context"),
        F.substring("gram", order + 1, 1).alias("symbol"),
    ]
