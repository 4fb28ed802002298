"""Media mix model: attribute booking revenue to ad platforms, with adstock and saturation.

Each client's daily revenue is modeled as a baseline (trend, weekday and unpaid web sessions) plus
a non-negative response to each platform's spend. The effect of spend decays at the daily rate
`carry_over` (adstock) and saturates, reaching half its maximum at `half_saturation` dollars a day.
Each platform has its own response curve.

Curves are estimated by backfitting: each is fitted in turn to the residuals of the others. Spark
aggregates the rows into daily series and hash-partitions a client's platforms into blocks. A task
fits one block against the summed daily effect of all other blocks, so its memory use grows only
with the number of days.
The data is observational, so interpret the results alongside the holdout error.
"""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, col, count_distinct, expr, lit, nvl, struct

from nightmart.functions.labels import match_key
from nightmart.functions.measures import nullable_sums, sums_or_zero
from nightmart.functions.money import cast_decimals_to_double, to_money_decimal
from nightmart.marts.calendar import CLIENT_KEY
from nightmart.marts.days import SOURCE_DAY_KEY
from nightmart.models.response_curves import ResponseCurves, fit_curves
from nightmart.operators.combine import aggregate_on_spine, stack
from nightmart.operators.joins import (
    join_on,
    semi_join,
    add_group_aggregates,
    anti_join,
)
from nightmart.run import Run
from nightmart.session import run_in_parallel, register_pickle_by_value
from nightmart.sources.scratch import materialize

register_pickle_by_value(__name__)

PLATFORMS_PER_BLOCK = 32
HOLDOUT_FRACTION = 0.2
# Carry-over is treated as zero after this many days, regardless of the decay rate.
MAX_CARRYOVER_DAYS = 366
# Refit a client's blocks until their losses agree within this tolerance, up to the cycle limit.
LOSS_TOLERANCE, MAX_CYCLES = 1e-3, 25

_BLOCK_KEYS = ["client_id", "block"]
_EPOCH_DAY_EXPR = "unix_date(source_date) AS day"
_FITS_SCHEMA = """client_id STRING, block BIGINT, platform STRING, spend DOUBLE, fitted_spend DOUBLE,
    carry_over DOUBLE, half_saturation DOUBLE, max_daily_revenue DOUBLE, attributed_revenue DOUBLE,
    marginal_return DOUBLE, days BIGINT, booking_revenue DOUBLE, held_out_error DOUBLE,
    baseline_error DOUBLE, loss DOUBLE, settled BOOLEAN, day ARRAY<INT>, effect ARRAY<DOUBLE>,
    early_effect ARRAY<DOUBLE>"""


def get_unpaid_sessions(ads: DataFrame, web: DataFrame) -> DataFrame:
    """Return web sessions whose campaign matches none of the client's ads (organic demand)."""
    paid_campaigns = ads.select(*CLIENT_KEY, match_key("matched_ga4_campaign")).dropna()
    sessions = web.select(*SOURCE_DAY_KEY, match_key("campaign"), "sessions")
    return anti_join(sessions, paid_campaigns, paid_campaigns.columns).drop("match_key")


def media_mix(
    spend: DataFrame,
    revenue: DataFrame,
    run: Run,
    sessions: DataFrame | None = None,
    block_platforms: int = PLATFORMS_PER_BLOCK,
) -> DataFrame:
    """Fit the model and return one row per client and platform (including null), with total spend.

    The fit covers the `days` from the client's first to last date in `revenue`, up to yesterday.
    Missing dates count as zero revenue, unless the client has had no data for over a year, such
    as after an outlier date. `fitted_spend` is the spend on those days, and `attributed_revenue`
    is the platform's incremental revenue on them. An effect that cannot be identified, for example
    from a very short history, is 0 and has no curve; with no days to fit, it is null.
    `marginal_return` is the revenue from one additional dollar. `held_out_error` is the mean
    absolute error on a holdout of the client's most recent days; `baseline_error` is the same
    metric without media effects. `converged` indicates that the fit stopped improving.
    """
    platform_count = count_distinct(struct("platform"))
    daily_spend = cast_decimals_to_double(
        spend.groupBy(*SOURCE_DAY_KEY, "platform").agg(
            *sums_or_zero(spend=to_money_decimal("spend"))
        )
    )
    media = add_group_aggregates(
        daily_spend, CLIENT_KEY, ceil(platform_count / block_platforms).alias("blocks")
    )
    media = media.selectExpr(
        *CLIENT_KEY,
        "pmod(xxhash64(platform), blocks) AS block",
        "platform",
        _EPOCH_DAY_EXPR,
        "spend",
    )
    media, outcomes = run_in_parallel(
        spend.sparkSession,
        lambda: materialize(media),
        lambda: materialize(_build_daily_outcomes(daily_spend, revenue, sessions, run)),
    )

    fits = None
    for _ in range(MAX_CYCLES):
        for block in range((media.agg(F.max("block")).first()[0] or 0) + 1):
            fits = materialize(
                _refit_block(media.where(media.block == block), outcomes, fits)
            )
        unconverged_clients = _summarize_fits_by_client(fits).where("NOT blocks_agree")
        if unconverged_clients.isEmpty():
            break
        media = semi_join(media, unconverged_clients, CLIENT_KEY)

    return join_on(fits, _summarize_fits_by_client(fits), CLIENT_KEY).selectExpr(
        "client_id",
        "platform",
        "days",
        "spend",
        "fitted_spend",
        "booking_revenue",
        "carry_over",
        "half_saturation",
        "max_daily_revenue",
        "attributed_revenue",
        "marginal_return",
        "final_error AS held_out_error",
        "baseline_error",
        "try_divide(attributed_revenue, fitted_spend) AS return_on_spend",
        "try_divide(attributed_revenue, booking_revenue) AS revenue_share",
        "blocks_agree AND all_settled AS converged",
    )


def _build_daily_outcomes(
    spend: DataFrame, revenue: DataFrame, sessions: DataFrame | None, run: Run
) -> DataFrame:
    """Return revenue and sessions per client and day with data. Revenue is null if it has no row."""
    revenue_df = revenue.select(
        *SOURCE_DAY_KEY,
        nvl(to_money_decimal("booking_revenue"), lit(0)).alias("revenue"),
    )
    series_dfs = [
        df.withColumn("sessions", lit(0))
        for df in (revenue_df, spend.select(SOURCE_DAY_KEY))
    ]
    series_dfs += [] if sessions is None else [sessions]
    daily_df = aggregate_on_spine(series_dfs, SOURCE_DAY_KEY).where(
        col("source_date") <= run.yesterday
    )
    return daily_df.selectExpr(
        *CLIENT_KEY,
        _EPOCH_DAY_EXPR,
        "double(revenue) revenue",
        "double(sessions) sessions",
    )


def _refit_block(
    media: DataFrame, outcomes: DataFrame, fits: DataFrame | None
) -> DataFrame:
    """Refit one block per client, holding the fits of all other blocks fixed."""
    other_fits = []
    daily_df = outcomes.selectExpr("*", "0D AS effect", "0D AS early_effect")
    if fits is not None:
        other_fits = [anti_join(fits, media, _BLOCK_KEYS)]
        other_effects = other_fits[0].selectExpr(
            *CLIENT_KEY, "inline(arrays_zip(day, effect, early_effect))"
        )
        daily_df = semi_join(stack([daily_df, other_effects]), media, CLIENT_KEY)
        daily_df = daily_df.groupBy(*CLIENT_KEY, "day").agg(
            *nullable_sums(*daily_df.columns[2:])
        )
    block_fits = (
        media.groupBy(CLIENT_KEY)
        .cogroup(daily_df.groupBy(CLIENT_KEY))
        .applyInArrow(_fit_block, _FITS_SCHEMA)
    )
    return stack([*other_fits, block_fits])


def _summarize_fits_by_client(fits: DataFrame) -> DataFrame:
    return fits.groupBy(CLIENT_KEY).agg(
        expr(
            f"max(loss) - min(loss) <= {LOSS_TOLERANCE} * min(loss) + 1e-6 AS blocks_agree"
        ),
        expr("bool_and(settled) AS all_settled"),
        expr("max_by(held_out_error, block) AS final_error"),
    )


def _get_fit_days(outcomes: pa.Table) -> np.ndarray:
    revenue_days, observed_days = (
        outcomes["day"].filter(outcomes[name].is_valid()).to_numpy()
        for name in ("revenue", "sessions")
    )
    if not len(revenue_days):
        return np.arange(0)
    days = np.unique(observed_days[:, None] + np.arange(MAX_CARRYOVER_DAYS))
    return days[(days >= revenue_days.min()) & (days <= revenue_days.max())]


def _fit_block(media: pa.Table, outcomes: pa.Table) -> pa.Table:
    """Fit one block on all days, and again on the training split to measure holdout error."""
    if not media.num_rows:
        return pa.table({})
    media = media.sort_by([("platform", "ascending"), ("day", "ascending")])
    encoded_platforms = (
        media["platform"].combine_chunks().dictionary_encode(null_encoding="encode")
    )
    platform_idx = encoded_platforms.indices.to_numpy()
    n_platforms = len(encoded_platforms.dictionary)
    spend_days = media["day"].to_numpy()
    amounts = media["spend"].fill_null(0).to_numpy()
    fit_days = _get_fit_days(outcomes)

    def get_series(name: str) -> np.ndarray:
        row_indices = pc.index_in(pa.array(fit_days, pa.int32()), outcomes["day"])
        return outcomes[name].take(row_indices).fill_null(0).to_numpy()

    # Include a warm-up period, because spend from before the first day still carries over.
    warmup_days = (fit_days[:1, None] - np.arange(MAX_CARRYOVER_DAYS, 0, -1)).ravel()
    timeline = np.append(warmup_days, fit_days)
    spend = np.zeros((n_platforms, len(timeline)))
    in_timeline = np.isin(spend_days, timeline)
    spend[
        platform_idx[in_timeline], np.searchsorted(timeline, spend_days[in_timeline])
    ] = amounts[in_timeline]

    revenue = get_series("revenue")
    n_train = int(len(fit_days) * (1 - HOLDOUT_FRACTION))
    baseline_features = np.column_stack(
        [np.eye(7)[fit_days % 7], fit_days - fit_days[:1], get_series("sessions")]
    )
    curves = ResponseCurves(spend, len(fit_days))
    full_fit = fit_curves(
        curves, baseline_features, revenue - get_series("effect"), len(fit_days)
    )
    train_fit = fit_curves(
        curves, baseline_features, revenue - get_series("early_effect"), n_train
    )
    baseline_fit = fit_curves(
        ResponseCurves(spend[:0], len(fit_days)), baseline_features, revenue, n_train
    )

    def compute_holdout_mae(residuals: np.ndarray) -> float:
        return np.abs(residuals[n_train:]).mean() if n_train else np.nan

    metrics = curves.describe(full_fit) | {
        "spend": np.bincount(platform_idx, amounts, n_platforms),
        "fitted_spend": spend[:, len(warmup_days) :].sum(axis=1),
        "days": len(fit_days),
        "booking_revenue": revenue.sum(),
        "held_out_error": compute_holdout_mae(train_fit.misses),
        "baseline_error": compute_holdout_mae(baseline_fit.misses),
        "loss": full_fit.misses @ full_fit.misses,
        "settled": full_fit.settled and train_fit.settled,
    }
    return pa.table(
        {name: media[name][:n_platforms] for name in _BLOCK_KEYS}
        | {"platform": encoded_platforms.dictionary}
        | {
            name: pa.array(np.full(n_platforms, value), from_pandas=True)
            for name, value in metrics.items()
        }
        | {
            "day": pa.array(
                [fit_days.astype(np.int32)] * n_platforms, pa.list_(pa.int32())
            ),
            "effect": pa.array(list(full_fit.effects), pa.list_(pa.float64())),
            "early_effect": pa.array(list(train_fit.effects), pa.list_(pa.float64())),
        }
    )
