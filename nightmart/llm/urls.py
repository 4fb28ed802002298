"""URL filtering by explicit rules, falling back to a character language-model likelihood ratio.

One Markov model is trained on the URLs the rules allow and another on those they block. Both are
variable-order: Witten-Bell smoothing weights a long context by how often it was observed and
interpolates with shorter ones. A URL's score is its log-likelihood ratio per character. Held-out
URLs are used to calibrate that score into a block probability.

Only DataFrame functions are used. The models are n-gram count tables over all training URLs.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    avg,
    broadcast,
    coalesce,
    col,
    collect_list,
    concat,
    count_if,
    exp,
    explode,
    expr,
    left,
    length,
    lit,
    log,
    max_by,
    md5,
    pmod,
    regexp_extract,
    regexp_extract_all,
    right,
    sort_array,
    struct,
    substring_index,
    translate,
    unhex,
    var_pop,
    when,
    xxhash64,
)

from nightmart.llm.tables import create_literal_table
from nightmart.operators.joins import broadcast_if_small, join_on
from nightmart.sources.scratch import materialize

ALLOW, BLOCK = "allow", "block"

_ASCII_UPPERCASE = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
_HOST_AND_PATH_PATTERN = r"://([^/?#]*)([^?#]*)"
_START, _END = "\x02", "\x03"
# Smoothing falls back to a uniform distribution over this many characters.
_ALPHABET_SIZE = 128
# Variance floor that keeps the calibration finite when a verdict's held-out scores are all equal.
_MIN_VARIANCE = 1e-4


class UrlRule(NamedTuple):
    """An allow or block rule matching a host, including its subdomains, and a path prefix."""

    verdict: str
    host: str
    path: str = "/"


@dataclass(frozen=True)
class UrlModelSettings:
    """Settings for training and applying the allow and block models."""

    max_context: int = 4
    held_out_every: int = 5
    """One in N rule-matched URLs, selected by hash, is held out of training for calibration."""
    block_above: float = 0.5
    """The calibrated probability above which a URL with no matching rule is blocked."""


def filter_urls(
    pages: DataFrame,
    rules: Sequence[UrlRule],
    settings: UrlModelSettings = UrlModelSettings(),
) -> DataFrame:
    """Return host, path, rule, verdict, score and block_probability for each (page_id, url) row.

    The host follows the first '://' and has A-Z lowercased; the path ends at '?' or '#'. Both are
    empty if the URL is null or has no '://'. A null URL is scored as an empty string.

    The longest matching rule wins, with ties broken by block over allow, then by the longer host.
    Unmatched URLs are classified by the models, or allowed if either model has no training data.
    URLs are deduplicated before training. Other input columns are ignored.
    """
    url = coalesce(col("url").cast("string"), lit(""))
    keyed_pages = pages.select(
        "page_id", url.alias("url"), unhex(md5(url)).alias("key")
    )
    is_held_out = pmod(xxhash64("url"), lit(settings.held_out_every)) == 0
    urls = materialize(
        apply_rules(keyed_pages.select("key", "url").distinct(), rules).withColumn(
            "held_out", is_held_out
        )
    )
    scored = materialize(
        urls.drop("url").join(_score_urls(urls, settings.max_context), "key")
    )
    probability = _calibrate_block_probability(scored)
    model_verdict = when(probability > settings.block_above, BLOCK).otherwise(ALLOW)
    return join_on(keyed_pages.drop("url"), scored, ["key"]).select(
        "page_id",
        "host",
        "path",
        "rule",
        coalesce("verdict", model_verdict).alias("verdict"),
        "score",
        probability.alias("block_probability"),
    )


def apply_rules(urls: DataFrame, rules: Sequence[UrlRule]) -> DataFrame:
    """Add the host, path, best matching rule and its verdict to distinct (key, url) rows."""
    if invalid_verdicts := {rule.verdict for rule in rules} - {ALLOW, BLOCK}:
        raise ValueError(
            f"a rule must {ALLOW} or {BLOCK}, not {sorted(invalid_verdicts)}"
        )
    schema = "verdict: STRING, domain: STRING, start: STRING"
    rules_df = create_literal_table(urls.sparkSession, rules, schema)
    parsed_urls = urls.select(
        "key",
        "url",
        _ascii_lower(regexp_extract("url", _HOST_AND_PATH_PATTERN, 1)).alias("host"),
        regexp_extract("url", _HOST_AND_PATH_PATTERN, 2).alias("path"),
    )
    # Joining on the host's domain suffixes keeps this an equi-join regardless of the rule count.
    max_depth = max((rule.host.count(".") + 1 for rule in rules), default=1)
    domains = array(
        *(substring_index("host", ".", -depth) for depth in range(1, max_depth + 1))
    )
    matches = (
        parsed_urls.select(
            "key", "path", explode(array_distinct(domains)).alias("domain")
        )
        .join(
            broadcast(rules_df.withColumn("domain", _ascii_lower(col("domain")))),
            "domain",
        )
        .filter("startswith(path, start)")
        .withColumn("rule", concat("domain", "start"))
    )
    precedence = struct(length("rule"), col("verdict") == BLOCK, length("domain"))
    best_match = max_by(struct("rule", "verdict"), precedence).alias("winner")
    return parsed_urls.join(
        matches.groupBy("key").agg(best_match).select("key", "winner.*"), "key", "left"
    )


def _ascii_lower(text: Column) -> Column:
    return translate(text, _ASCII_UPPERCASE, _ASCII_UPPERCASE.lower())


def _score_urls(urls: DataFrame, max_context: int) -> DataFrame:
    """Return (key, score): the mean block/allow log-ratio over a URL's characters and end token."""
    padded = concat(lit(_START * max_context), _ascii_lower(col("url")), lit(_END))
    # A lookahead extracts overlapping n-grams in one scan; substring would rescan for each one.
    ngrams = regexp_extract_all(
        padded, lit(f"(?s)(?=(.{{{max_context + 1}}})).")
    ).alias("grams")
    occurrences = urls.select("key", "verdict", "held_out", ngrams).selectExpr(
        "key", "if(held_out, NULL, verdict) AS teaches", "explode_outer(grams) AS gram"
    )
    ngram_counts = materialize(
        occurrences.groupBy("gram").agg(
            *(
                count_if(col("teaches") == verdict).alias(verdict)
                for verdict in (ALLOW, BLOCK)
            )
        )
    )
    log_ratios = broadcast_if_small(
        materialize(_compute_log_ratios(ngram_counts, max_context))
    )
    return (
        join_on(occurrences, log_ratios, ["gram"], "inner")
        .groupBy("key")
        .agg((F.sum("log_ratio").cast("double") / F.count("*")).alias("score"))
    )


def _compute_log_ratios(ngram_counts: DataFrame, max_context: int) -> DataFrame:
    """Return (gram, log_ratio) for each n-gram's last character, given the preceding context."""
    suffixes = ngram_counts.selectExpr(
        "*", f"explode(sequence(0, {max_context})) AS depth"
    ).withColumn("ending", right("gram", col("depth") + 1))
    suffix_counts = (
        suffixes.filter(f"{ALLOW} + {BLOCK} > 0")
        .groupBy("ending", left("ending", "depth").alias("context"))
        .agg(*(F.sum(model).alias(f"{model}_seen") for model in (ALLOW, BLOCK)))
    )
    context_counts = suffix_counts.groupBy("context").agg(
        *(F.sum(f"{model}_seen").alias(f"{model}_total") for model in (ALLOW, BLOCK)),
        *(
            expr(f"count_if({model}_seen > 0) AS {model}_kinds")
            for model in (ALLOW, BLOCK)
        ),
    )
    lookup_keys = suffixes.select(
        "gram", "depth", "ending", left("ending", "depth").alias("context")
    )
    level_stats = join_on(
        join_on(lookup_keys, suffix_counts.drop("context"), ["ending"]),
        context_counts,
        ["context"],
    )
    levels = sort_array(collect_list(struct("depth", *level_stats.columns[4:])))

    def smoothed_probability(model: str) -> Column:
        def interpolate(lower_order: Column, level: Column) -> Column:
            count, total, n_distinct = (
                level[f"{model}_{name}"] for name in ("seen", "total", "kinds")
            )
            return when(
                total > 0, (count + n_distinct * lower_order) / (total + n_distinct)
            ).otherwise(lower_order)

        return aggregate("levels", lit(1 / _ALPHABET_SIZE), interpolate)

    # Cast to decimal so the score does not depend on summation order.
    log_ratio = log(smoothed_probability(BLOCK) / smoothed_probability(ALLOW)).cast(
        "DECIMAL(8, 5)"
    )
    levels_by_ngram = level_stats.fillna(0).groupBy("gram").agg(levels.alias("levels"))
    return levels_by_ngram.select("gram", log_ratio.alias("log_ratio"))


def _calibrate_block_probability(scored: DataFrame) -> Column:
    """Return P(block), modeling each verdict's held-out scores as normal with a pooled variance.

    The priors are equal, because the number of URLs the rules happen to cover says nothing about
    the unmatched ones. If either verdict has no held-out URLs, the raw score is used as the logit.
    """
    held_out_score = when(col("held_out"), col("score"))
    labeled = scored.filter("verdict IS NOT NULL")
    stats = labeled.groupBy("verdict").agg(
        count_if(~col("held_out")).alias("trained"),
        F.count(held_out_score).alias("n"),
        F.round(avg(held_out_score), 9).alias("mean"),
        F.round(var_pop(held_out_score), 9).alias("variance"),
    )
    model_stats = {row.verdict: row for row in stats.collect() if row.trained}
    if len(model_stats) < 2:
        return lit(0.0)
    allowed = model_stats[ALLOW]
    blocked = model_stats[BLOCK]
    slope, midpoint = 1.0, 0.0
    if allowed.n and blocked.n:
        pooled_variance = sum(row.n * row.variance for row in model_stats.values()) / (
            allowed.n + blocked.n
        )
        slope = max(blocked.mean - allowed.mean, 0) / max(
            pooled_variance, _MIN_VARIANCE
        )
        midpoint = (allowed.mean + blocked.mean) / 2
    return 1 / (1 + exp(-slope * (col("score") - midpoint)))
