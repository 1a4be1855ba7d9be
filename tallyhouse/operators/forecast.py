"""Revenue forecasts from monthly revenue.

Monthly revenue is aggregated by Spark; the fits then run on one row per
month (a few dozen rows per series), never on the sales themselves.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def monthly_revenue(enriched: DataFrame, by: list[str] | tuple[str, ...] = ()) -> DataFrame:
    """Revenue per month (and series), skipping NULL amounts."""
    return enriched.groupBy(*by, "month_start").agg(F.sum("total_revenue").alias("revenue"))


def forecast_revenue(enriched: DataFrame, horizon: int = 12) -> DataFrame:
    """Straight-line trend of monthly revenue, projected ``horizon`` months on.

    ``t`` counts months since the first month with sales; the trend is the
    ordinary least-squares fit of revenue on ``t`` (Spark's ``regr_*``
    aggregates, one pass over the monthly rows). One row per month after
    the last month with sales; none when fewer than two months have revenue.
    """
    everything = Window.partitionBy()
    monthly = monthly_revenue(enriched).withColumns(
        {
            "first": F.min("month_start").over(everything),
            "last": F.max("month_start").over(everything),
        }
    )
    t = F.months_between("month_start", "first").cast("int")
    fit = (
        monthly.groupBy("first", "last")
        .agg(
            F.regr_slope(F.col("revenue").cast("double"), t.cast("double")).alias("b"),
            F.regr_intercept(F.col("revenue").cast("double"), t.cast("double")).alias("a"),
        )
        .filter(F.col("b").isNotNull() & F.col("a").isNotNull())
    )
    ahead = fit.select(
        "first", "a", "b", F.explode(F.sequence(F.lit(1), F.lit(horizon))).alias("k"), "last"
    ).withColumn("month_start", F.add_months("last", F.col("k")))
    return ahead.select(
        "month_start",
        (
            F.col("a")
            + F.col("b") * F.months_between("month_start", "first").cast("int").cast("double")
        ).alias("forecast_revenue"),
    )


def forecast_series(enriched: DataFrame, by: tuple[str, ...], horizon: int = 12) -> DataFrame:
    """The straight-line trend of each series in ``by``, ``horizon`` months on.

    All series are fitted over the same months, those with any sales; a series
    without sales in one of them has a revenue of 0 there. Months at 0 add
    nothing to the sums of a least-squares fit, so they are never made as rows:
    the sums of the months themselves come from one row that all series share.
    ``prior_year_revenue`` is the revenue of the series twelve months earlier.
    """
    month = F.year("month_start") * 12 + F.month("month_start")
    monthly = monthly_revenue(enriched, by).withColumn("revenue", F.coalesce("revenue", F.lit(0)))
    months = monthly.select("month_start", month.alias("m")).distinct()
    shared = months.agg(
        F.struct(
            F.count(F.lit(1)).alias("n"),
            F.sum("m").alias("m"),
            F.sum(F.col("m") * F.col("m")).alias("mm"),
            F.max("month_start").alias("last"),
        )
    )
    n, m, mm = F.col("shared.n"), F.col("shared.m"), F.col("shared.mm")
    series = monthly.groupBy(*by).agg(
        F.sum("revenue").alias("y"),
        F.sum(F.col("revenue") * month).alias("my"),
        F.map_from_entries(F.collect_list(F.struct("month_start", "revenue"))).alias("past"),
    )
    slope = (n * F.col("my") - m * F.col("y")).cast("double") / (n * mm - m * m)
    ahead = (
        series.withColumn("shared", shared.scalar())
        .filter(n > 1)
        .withColumn("slope", slope)
        .withColumn("k", F.explode(F.sequence(F.lit(1), F.lit(horizon))))
        .withColumn("month_start", F.add_months("shared.last", F.col("k")))
    )
    trend = F.col("y").cast("double") / n + F.col("slope") * (month - m / n)
    prior = F.coalesce(F.col("past")[F.add_months("month_start", -12)], F.lit(0))
    return ahead.select(
        *by,
        "month_start",
        trend.alias("forecast_revenue"),
        prior.cast("decimal(23,2)").alias("prior_year_revenue"),
    )


def make_series_smoother(horizon: int = 12, season: int = 12):
    """Returns ``smooth(months, revenue) -> pandas.DataFrame`` for one monthly series.

    The forecast uses additive Holt-Winters (level, trend and a 12-month
    season) when at least two full seasons are present, Holt's linear trend
    otherwise; smoothing weights are chosen by the smallest one-step-ahead
    squared error over a small grid. Missing months count as 0 revenue.
    Everything is nested so the function ships to executors by value.
    """

    def holt_winters(y, alpha, beta, gamma):
        # Start from the first season detrended around its middle, with the
        # level moved back to just before the first month.
        middle = (season - 1) / 2
        centre = y[:season].mean()
        trend = (y[season : 2 * season].mean() - centre) / season
        seasonal = [y[i] - (centre + (i - middle) * trend) for i in range(season)]
        level = centre - (middle + 1) * trend
        sse = 0.0
        for i, value in enumerate(y):
            s = seasonal[i % season]
            sse += (value - (level + trend + s)) ** 2
            prev_level = level
            level = alpha * (value - s) + (1 - alpha) * (level + trend)
            trend = beta * (level - prev_level) + (1 - beta) * trend
            seasonal[i % season] = gamma * (value - level) + (1 - gamma) * s
        return sse, level, trend, seasonal

    def holt_linear(y, alpha, beta):
        level, trend = y[0], y[1] - y[0]
        sse = 0.0
        for value in y[1:]:
            sse += (value - (level + trend)) ** 2
            prev = level
            level = alpha * value + (1 - alpha) * (level + trend)
            trend = beta * (level - prev) + (1 - beta) * trend
        return sse, level, trend

    grid = (0.02, 0.05, 0.1, 0.2, 0.3, 0.5, 0.7, 0.9)

    def smooth(months, revenue):
        import itertools

        import pandas as pd

        frame = pd.DataFrame({"m": pd.to_datetime(months), "y": pd.Series(revenue).astype(float)})
        frame = frame.dropna(subset=["m"])
        if frame.empty:
            return pd.DataFrame({"month_start": [], "forecast_revenue": []})
        series = frame.groupby("m")["y"].sum()
        full = pd.date_range(series.index.min(), series.index.max(), freq="MS")
        y = series.reindex(full).fillna(0.0).to_numpy()
        future = pd.date_range(full[-1] + pd.offsets.MonthBegin(1), periods=horizon, freq="MS")
        if len(y) >= 2 * season:
            fits = (
                holt_winters(y, a, b, g) for a, b, g in itertools.product(grid, grid, grid)
            )
            _, level, trend, seasonal = min(fits, key=lambda f: f[0])
            n = len(y)
            values = [level + (h + 1) * trend + seasonal[(n + h) % season] for h in range(horizon)]
        elif len(y) >= 2:
            fits = (holt_linear(y, a, b) for a, b in itertools.product(grid, grid))
            _, level, trend = min(fits, key=lambda f: f[0])
            values = [level + (h + 1) * trend for h in range(horizon)]
        else:
            values = [float(y[0])] * horizon
        return pd.DataFrame({"month_start": future.date, "forecast_revenue": values})

    return smooth


def smoothed_revenue_forecast(
    enriched: DataFrame, by: list[str] | tuple[str, ...] = (), horizon: int = 12
) -> DataFrame:
    """Seasonal exponential-smoothing forecast of monthly revenue per series.

    Spark aggregates revenue to one row per series and month; each series
    (a few dozen rows) is then fitted in a grouped pandas function.
    """
    keys = list(by) or ["_series"]
    monthly = monthly_revenue(enriched, by)
    if not by:
        monthly = monthly.withColumn("_series", F.lit(0))
    key_schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in monthly.select(*keys).schema)
    schema = f"{key_schema}, month_start date, forecast_revenue double"

    smooth = make_series_smoother(horizon)

    def fit(pdf):
        out = smooth(pdf["month_start"], pdf["revenue"])
        for k in keys:
            out.insert(0, k, pdf[k].iloc[0])
        return out[keys + ["month_start", "forecast_revenue"]]

    result = monthly.groupBy(*keys).applyInPandas(fit, schema)
    return result.drop("_series") if not by else result


def forecast_backtest(monthly: DataFrame, held_back: int = 12) -> DataFrame:
    """Both revenue forecasts of the latest months, made from the months before them, against what was earned.

    ``monthly`` has total_revenue by month_start. The last ``held_back`` calendar months, up to the last
    one with sales, are kept from the models. One row per model and held-back month that it
    forecasts: the forecast, the actual revenue (0 without sales), the error in percent (NULL if nothing was
    earned) and the model's mean absolute error, by which to choose one.
    """
    revenue = F.coalesce("total_revenue", F.lit(0)).cast("decimal(23,2)").alias("actual_revenue")
    last = monthly.agg(F.max("month_start").alias("last"))
    first = F.add_months("last", 1 - held_back)
    months = last.select(F.explode(F.sequence(first, "last", F.expr("interval 1 month"))).alias("month_start"))
    actual = months.join(monthly.select("month_start", revenue), "month_start", "left").na.fill(0)
    earlier = monthly.join(last, F.col("month_start") < first).drop("last")
    models = {"straight line": forecast_revenue, "seasonal smoothing": smoothed_revenue_forecast}
    made = [fit(earlier, horizon=held_back).withColumn("model", F.lit(name)) for name, fit in models.items()]
    error = 100 * (F.col("forecast_revenue") - F.col("actual_revenue").cast("double")) / F.col("actual_revenue").cast("double")
    found = made[0].unionByName(made[1]).join(actual, "month_start")
    found = found.withColumn("error_pct", F.when(F.col("actual_revenue") != 0, error))
    mean = F.avg(F.abs("error_pct")).over(Window.partitionBy("model"))
    columns = ["model", "month_start", "forecast_revenue", "actual_revenue", "error_pct"]
    return found.select(*columns, mean.alias("mean_abs_error_pct"))
