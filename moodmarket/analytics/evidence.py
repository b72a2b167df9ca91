"""Statistical analysis of sentiment-price alignment: correlations, significance tests and regression.

All inputs derive from the daily fact table, so rows per symbol are bounded by the date range, not by post volume.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from moodmarket.functions.market import NEGATIVE_DAY, POSITIVE_DAY, to_basis_points
from moodmarket.functions.sentiment import net_sentiment
from moodmarket.functions.stats import (
    calendar_day_window,
    mean_rank,
    pearson,
    has_multiple_values,
)

_COLLINEARITY_TOLERANCE = 1e-12


def sentiment_return_correlation(fact: DataFrame) -> DataFrame:
    """Compute the Pearson and Spearman correlations between daily net sentiment and price change per symbol."""
    observations = fact.select(
        "symbol", net_sentiment().alias("net"), "price_change_pct"
    ).dropna()
    ranks = {
        "net_rank": mean_rank("net", "symbol"),
        "change_rank": mean_rank("price_change_pct", "symbol"),
    }
    return (
        observations.withColumns(ranks)
        .groupBy("symbol")
        .agg(
            F.count("*").alias("days"),
            pearson("net", "price_change_pct").alias("pearson"),
            pearson("net_rank", "change_rank").alias("spearman"),
        )
    )


def lead_lag_correlation(fact: DataFrame, max_lag: int = 7) -> DataFrame:
    """Correlate each symbol's net sentiment with its price change `lag_days` later (earlier for negative lags)."""
    nearby_changes = F.collect_list(F.struct("event_date", "price_change_pct")).over(
        calendar_day_window(-max_lag, max_lag)
    )
    return (
        fact.select(
            "symbol",
            "event_date",
            net_sentiment().alias("net"),
            nearby_changes.alias("nearby"),
        )
        .select(
            "symbol",
            "event_date",
            "net",
            F.inline("nearby").alias("price_date", "change"),
        )
        .dropna()
        .groupBy("symbol", F.datediff("price_date", "event_date").alias("lag_days"))
        .agg(F.count("*").alias("pairs"), pearson("net", "change").alias("correlation"))
    )


def alignment_significance(fact: DataFrame) -> DataFrame:
    """Compute each symbol's contingency table, one-sided Fisher's exact p-value and Benjamini-Hochberg q-value."""
    sentiments = {"pos": POSITIVE_DAY, "neg": NEGATIVE_DAY}
    moves = {"up": POSITIVE_DAY, "down": NEGATIVE_DAY}
    cells = {
        f"{sentiment}_{move}": (F.col("sentiment_direction") == sentiments[sentiment])
        & (F.col("price_direction") == moves[move])
        for sentiment in sentiments
        for move in moves
    }
    contingency_tables = fact.groupBy("symbol").agg(
        *[F.count_if(cell).alias(name) for name, cell in cells.items()]
    )
    p_values = _fisher_exact(contingency_tables.filter(F.greatest(*cells) > 0))
    # Only symbols with keywords can have sentiment, so the keyword list bounds these unpartitioned windows.
    ascending = Window.orderBy("p_value")
    descending = Window.orderBy(F.desc("p_value"))
    adjusted = p_values.withColumn(
        "q_value", F.col("p_value") / F.cume_dist().over(ascending)
    )
    return adjusted.withColumn("q_value", F.min("q_value").over(descending))


def alignment_bootstrap(
    fact: DataFrame, resamples: int = 2000, confidence: float = 0.95, seed: int = 0
) -> DataFrame:
    """Compute a percentile bootstrap confidence interval for the alignment rate of each symbol with any mentions.

    Aligned days take the lowest indices, so a draw is aligned if its index is below the aligned count. Draws use
    hashes rather than random numbers, so the result is deterministic regardless of partitioning or task retries.
    """
    symbol_counts = (
        fact.groupBy("symbol")
        .agg(
            F.count("*").alias("days"),
            F.sum("aligned_flag").alias("aligned"),
            F.sum("total_mentions").alias("posts"),
        )
        .filter(F.col("posts") > 0)
        .repartition(
            fact.sparkSession.sparkContext.defaultParallelism, F.xxhash64("symbol")
        )
    )
    draws = (
        symbol_counts.withColumn(
            "resample", F.explode(F.sequence(F.lit(1), F.lit(resamples)))
        )
        .withColumn("stream", F.xxhash64(F.lit(seed), "symbol", "resample"))
        .withColumn("draw", F.explode(F.sequence(F.lit(1), "days")))
    )
    is_aligned = F.pmod(F.xxhash64("stream", "draw"), F.col("days")) < F.col("aligned")
    resample_counts = draws.groupBy("symbol", "days", "aligned", "resample").agg(
        F.count_if(is_aligned).alias("hits")
    )
    tail_prob = (1 - confidence) / 2
    low, high = (
        F.expr(f"percentile_disc({quantile:.12f}) WITHIN GROUP (ORDER BY hits)")
        for quantile in (tail_prob, 1 - tail_prob)
    )
    return resample_counts.groupBy("symbol", "days").agg(
        *[
            (100 * count / F.col("days")).alias(name)
            for name, count in (
                ("alignment_pct", F.max("aligned")),
                ("low_pct", low),
                ("high_pct", high),
            )
        ]
    )


def build_daily_factors(fact: DataFrame, assets: DataFrame) -> DataFrame:
    """Return each tracked asset's daily `change`, `net` sentiment and `market` factor (other assets' mean change)."""
    date_window = Window.partitionBy("event_date")
    change_bps = to_basis_points(F.col("price_change_pct"))
    market_return = (
        F.try_divide(
            F.sum(change_bps).over(date_window) - change_bps,
            F.count(change_bps).over(date_window) - 1,
        )
        / 100
    )
    tracked = fact.join(assets, "symbol", "left_semi")
    return tracked.select(
        "symbol",
        F.col("price_change_pct").alias("change"),
        net_sentiment().alias("net"),
        market_return.alias("market"),
    ).dropna()


def fit_market_factor_regression(
    daily_factors: DataFrame, min_days: int = 10
) -> DataFrame:
    """Fit a per-symbol OLS regression of price change on the market and sentiment factors from `build_daily_factors`.

    The normal equations are solved from covariances, computed for all symbols in a single aggregation. The estimates
    are null if the price change is constant, or if the factors are constant or collinear.
    """
    var_market = F.var_pop("market")
    var_net = F.var_pop("net")
    cov_market_net = F.covar_pop("market", "net")
    cov_change_market = F.covar_pop("change", "market")
    cov_change_net = F.covar_pop("change", "net")
    determinant = var_market * var_net - cov_market_net * cov_market_net
    is_solvable = (
        has_multiple_values("change")
        & has_multiple_values("market")
        & has_multiple_values("net")
        & (determinant > _COLLINEARITY_TOLERANCE * var_market * var_net)
    )
    market_beta = F.when(
        is_solvable,
        F.try_divide(
            cov_change_market * var_net - cov_change_net * cov_market_net, determinant
        ),
    )
    sentiment_beta = F.when(
        is_solvable,
        F.try_divide(
            cov_change_net * var_market - cov_change_market * cov_market_net,
            determinant,
        ),
    )
    estimates = daily_factors.groupBy("symbol").agg(
        F.count("*").alias("days"),
        (
            F.avg("change")
            - market_beta * F.avg("market")
            - sentiment_beta * F.avg("net")
        ).alias("intercept"),
        market_beta.alias("market_beta"),
        sentiment_beta.alias("sentiment_beta"),
        F.try_divide(
            market_beta * cov_change_market + sentiment_beta * cov_change_net,
            F.var_pop("change"),
        ).alias("r_squared"),
    )
    return estimates.filter(F.col("days") >= min_days)


def _fisher_exact(contingency_tables: DataFrame) -> DataFrame:
    """Add a one-sided `p_value` by enumerating the hypergeometric weight of every `pos_up` the margins allow.

    Consecutive weights differ by a simple ratio. A cumulative sum of the log ratios avoids factorials and overflow.
    """
    positive = F.col("pos_up") + F.col("pos_down")
    negative = F.col("neg_up") + F.col("neg_down")
    up = F.col("pos_up") + F.col("neg_up")
    k = F.col("k")
    k_min = F.greatest(F.lit(0), up - negative)
    k_max = F.least(positive, up)
    ratio = F.try_divide((positive - k + 1) * (up - k + 1), k * (negative - up + k))
    symbol_window = Window.partitionBy("symbol")
    weighted = (
        contingency_tables.withColumn("k", F.explode(F.sequence(k_min, k_max)))
        .withColumn(
            "log_weight",
            F.sum(F.when(k > k_min, F.log(ratio)).otherwise(0)).over(
                symbol_window.orderBy(k)
            ),
        )
        .withColumn(
            "weight",
            F.exp(F.col("log_weight") - F.max("log_weight").over(symbol_window)),
        )
    )
    tail_weight = F.sum(F.when(k >= F.col("pos_up"), F.col("weight")))
    return weighted.groupBy(*contingency_tables.columns).agg(
        (tail_weight / F.sum("weight")).alias("p_value")
    )
