"""Allowing and blocking URLs by rules, and by what the rules teach, with built-in functions only.

Rules decide the URLs that they fit. Those train two character language models, one of allowed and
one of blocked URLs. Each is a variable-order Markov model: contexts seen too rarely are pruned, and
longer contexts are blended with shorter ones by Witten-Bell smoothing. Any other URL is scored by
the difference of its log-likelihoods per character, which is calibrated to the probability that a
rule would block it. Rules see host and path; the models read everything after the scheme.

A URL that is null or lacks ``://`` has an empty host and path, which no rule fits, and is scored
like any other. Repeated URLs count once in training and get equal verdicts. Without examples of
both verdicts there is no model, and whatever no rule blocks is allowed.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ordermill.llm.columns import (
    ascii_lower,
    digest,
    assign_fold,
    unused_column_name,
    null_to_empty,
    with_struct_fields,
)
from ordermill.llm.training import Calibration
from ordermill.operators.joins import broadcast_if_small
from ordermill.scratch import materialize
from ordermill.session import get_shuffle_partitions

ALLOW, BLOCK = "allow", "block"

_HOST_AND_PATH_PATTERN = r"://([^/?#]*)([^?#]*)"
_AFTER_SCHEME_PATTERN = r"(?s)://(.*)"

# The models read lower-case printable ASCII with every digit as 0, so capitals are free as marks.
_START, _END, _OTHER = "S", "E", "X"
_ALPHABET_SIZE = 94 - 26 - 9 + 2

# Held-out scores are counted in steps of this many nats, which bounds what calibration collects.
_SCORE_STEP = 0.01


class UrlRule(NamedTuple):
    """Fits ``host`` and its subdomains, where the URL's path starts with ``path``."""

    verdict: str
    host: str
    path: str = "/"


def apply_rules(pages: DataFrame, rules: Sequence[UrlRule]) -> DataFrame:
    """Add ``host``, ``path``, and the ``rule`` that fits ``url`` with its ``verdict``, else nulls.

    The longest rule wins, and of equally long ones the first. Columns of these names are replaced.
    """
    url = null_to_empty("url")
    host = F.col("host")
    path = F.col("path")
    parts = {
        "host": ascii_lower(F.regexp_extract(url, _HOST_AND_PATH_PATTERN, 1)),
        "path": F.regexp_extract(url, _HOST_AND_PATH_PATTERN, 2),
    }

    def outcome(rule: UrlRule) -> Column:
        fits = ((host == rule.host) | host.endswith(f".{rule.host}")) & path.startswith(
            rule.path
        )
        name = F.lit(rule.host + rule.path)
        verdict = F.lit(rule.verdict)
        return F.when(fits, F.struct(name.alias("rule"), verdict.alias("verdict")))

    outcomes = map(outcome, sorted(rules, key=lambda rule: -len(rule.host + rule.path)))
    undecided = F.lit(None).cast("struct<rule: string, verdict: string>")
    return with_struct_fields(
        pages.withColumns(parts), F.coalesce(*outcomes, undecided)
    )


def _normalize_url() -> Column:
    """All of ``url`` after its scheme, query and fragment included, in the models' alphabet."""
    address = F.regexp_extract(null_to_empty("url"), _AFTER_SCHEME_PATTERN, 1)
    printable = F.regexp_replace(ascii_lower(address), "[^!-~]", _OTHER)
    return F.regexp_replace(printable, "[1-9]", "0")


def _explode_ngrams(urls: DataFrame, order: int, *carried: Column | str) -> DataFrame:
    """For each character of a ``spelling`` and for its end, the ``gram`` that ends there.

    The spellings are dealt out first, because this multiplies rows. As bytes they can be cut at any
    position in constant time.
    """
    spread = urls.distinct().repartition(
        get_shuffle_partitions(urls.sparkSession), "spelling"
    )
    padded = F.concat(F.lit(_START * order), "spelling", F.lit(_END)).cast("binary")
    kept = spread.select(*carried, padded.alias("padded"))
    placed = kept.withColumn(
        "at", F.explode(F.sequence(F.lit(1), F.length("padded") - order))
    )
    gram = F.substring("padded", F.col("at"), order + 1).cast("string")
    return placed.withColumn("gram", gram).drop("padded", "at")


def _compute_context_stats(
    examples: DataFrame, order: int, min_count: int
) -> DataFrame:
    """The statistics of every context that is kept, one row each.

    Per verdict, a character's probability is its entry in ``own`` plus ``escape`` times its
    probability after the next shorter context.
    """
    longest = _explode_ngrams(examples, order, "verdict").groupBy("gram")
    counted = longest.agg(
        *(F.count_if(F.col("verdict") == v).alias(v) for v in (ALLOW, BLOCK))
    )
    suffixes = F.explode(
        F.array(*(_ngram_context(size, order) for size in range(order + 1)))
    )
    counts = (
        counted.withColumn("context", suffixes)
        .groupBy("context", F.right("gram", F.lit(1)).alias("symbol"))
        .agg(F.sum(ALLOW).alias(ALLOW), F.sum(BLOCK).alias(BLOCK))
    )

    # A context has at most one row per letter of the alphabet.
    context = Window.partitionBy("context")
    masses = {
        f"{v}_mass": F.sum(F.col(v) + F.signum(v)).over(context) for v in (ALLOW, BLOCK)
    }

    def smoothed(verdict: str) -> Column:
        seen = F.col(verdict) > 0
        mass = F.col(f"{verdict}_mass")
        own = F.collect_list(F.when(seen, F.struct("symbol", F.col(verdict) / mass)))
        escape = F.coalesce(F.try_divide(F.count_if(seen), F.max(mass)), F.lit(1.0))
        return F.struct(
            F.map_from_entries(own).alias("own"), escape.alias("escape")
        ).alias(verdict)

    occurrences = F.sum(F.col(ALLOW) + F.col(BLOCK)).alias("occurrences")
    table = counts.withColumns(masses).groupBy("context")
    table = table.agg(smoothed(ALLOW), smoothed(BLOCK), occurrences)
    return table.filter(f"occurrences >= {min_count:d} OR context = ''").drop(
        "occurrences"
    )


def _ngram_context(size: int, order: int) -> Column:
    return F.substring("gram", order + 1 - size, size)


def _compute_log_likelihood_ratios(
    urls: DataFrame, contexts: DataFrame, order: int, *carried: str
) -> DataFrame:
    """Per distinct ``spelling``, its ``digest`` and its mean log-likelihood ``ratio``."""
    grams = _explode_ngrams(
        urls, order, digest(F.col("spelling")).alias("digest"), *carried
    )
    grams = grams.withColumns(dict.fromkeys((ALLOW, BLOCK), F.lit(1 / _ALPHABET_SIZE)))
    known = contexts.select(F.struct("*").alias("known"))
    symbol = F.right("gram", F.lit(1))

    def blended(verdict: str) -> Column:
        model = F.col("known")[verdict]
        own = F.coalesce(F.try_element_at(model["own"], symbol), F.lit(0.0))
        return own + F.coalesce(model["escape"], F.lit(1.0)) * F.col(verdict)

    for size in range(order + 1):
        grams = grams.join(
            known, _ngram_context(size, order) == F.col("known.context"), "left"
        )
        grams = grams.withColumns({v: blended(v) for v in (ALLOW, BLOCK)}).drop("known")
    ratio = F.avg(F.log(F.col(BLOCK) / F.col(ALLOW))).alias("ratio")
    return grams.groupBy("digest", *carried).agg(ratio)


@dataclass(frozen=True)
class UrlLanguageModel:
    """Both language models, as one table of contexts of up to ``order`` characters."""

    contexts: DataFrame
    order: int
    calibration: Calibration

    @classmethod
    def fit(
        cls, judged: DataFrame, order: int = 4, min_count: int = 3
    ) -> UrlLanguageModel | None:
        """Learn from all rows of ``url`` and ``verdict`` that have a verdict.

        Four fifths of the distinct spellings are counted, and the other fifth calibrates. A context
        that occurs fewer than ``min_count`` times is pruned.
        """
        decided = judged.filter(F.col("verdict").isin(ALLOW, BLOCK))
        examples = decided.select(
            _normalize_url().alias("spelling"), "verdict"
        ).distinct()
        examples = materialize(examples, "url-examples")
        held_out = assign_fold("spelling", 5) == 0
        if examples.filter(~held_out).select("verdict").distinct().count() < 2:
            return None

        contexts = broadcast_if_small(
            _compute_context_stats(examples.filter(~held_out), order, min_count)
        )
        scored = _compute_log_likelihood_ratios(
            examples.filter(held_out), contexts, order, "verdict"
        )
        step = (F.round(F.col("ratio") / _SCORE_STEP) * _SCORE_STEP).alias("ratio")
        bins = sorted(scored.groupBy(step, F.col("verdict") == BLOCK).count().collect())
        return cls(
            contexts, order, Calibration.fit(*zip(*bins)) if bins else Calibration()
        )

    def score(self, urls: DataFrame) -> DataFrame:
        """Add ``log_ratio`` and ``block_probability`` to rows that have a ``url``."""
        name = unused_column_name(urls, "scored")
        ratios = _compute_log_likelihood_ratios(
            urls.select(_normalize_url().alias("spelling")), self.contexts, self.order
        )
        scored = broadcast_if_small(ratios.select(F.struct("*").alias(name)))
        joined = urls.join(
            scored, digest(_normalize_url()) == F.col(name)["digest"], "left"
        )
        ratio = F.col(name)["ratio"]
        added = {
            "log_ratio": ratio,
            "block_probability": self.calibration.probability(ratio),
        }
        return joined.withColumns(added).drop(name)


def classify_urls(
    pages: DataFrame, rules: Sequence[UrlRule], block_from: float = 0.9
) -> DataFrame:
    """Give every row a ``verdict``: its rule's, else block from the probability ``block_from`` on.

    Adds the columns of :func:`apply_rules` and :meth:`UrlModel.score`, replacing namesakes.
    """
    ruled = apply_rules(pages, rules)
    if model := UrlLanguageModel.fit(ruled):
        scored = model.score(ruled)
    else:
        unknown = F.lit(None).cast("double")
        scored = ruled.withColumns({"log_ratio": unknown, "block_probability": unknown})
    learned = F.when(F.col("block_probability") >= block_from, BLOCK).otherwise(ALLOW)
    return scored.withColumn("verdict", F.coalesce("verdict", learned))
