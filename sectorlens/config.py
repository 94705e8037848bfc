"""Default parameters of the analytics.

These are the numbers the dashboard and the volatility study are defined by;
every operator takes them as arguments with these defaults.
"""

# Rolling window of one trading year, in rows.
YEAR_ROWS = 252
# Small constant added to the rolling standard deviation before dividing.
ZSCORE_EPS = 1e-10
# One-sided dispersion z-score threshold that marks a spike.
STRESS_THRESHOLD = 1.65
# Business days marked as stressed after a spike, and the largest calendar gap
# (in days) inside one merged stress interval.
STRESS_BDAYS = 21
STRESS_GAP_DAYS = 3
# Span of the smoothing EWMA on the combined chart, and the spans of the
# recursive trend lines.
OVERLAY_SPAN = 21
TREND_SPANS = (20, 60, 200)
# Rows skipped before the model series start (two years of rolling warm-up),
# and the length of the moving average that smooths them.
WARMUP_ROWS = 2 * YEAR_ROWS
SMOOTH_ROWS = 3
# Label of the equal-weight pseudo-sector appended to the heatmap.
BENCHMARK_LABEL = "섹터평균"
# First dates requested by loaders that have no stored rows.
VALUATION_START = "2010-01-01"
PRICE_START = "2010-01-01"
INDEX_START = "1990-01-01"
# Calendar days re-read by every incremental valuation load.
VALUATION_REREAD_DAYS = 30
# Walk-forward backtests: training rows, test rows (slide), forecast horizons.
DAILY_TRAIN, DAILY_TEST, DAILY_HORIZONS = 252, 21, (1, 5, 21)
WEEKLY_TRAIN, WEEKLY_TEST = 52, 4
EXPANDING_TRAIN_SHARE = 0.8
# Forecast steps reported after a whole-series fit.
FORECAST_STEPS = 21
# Multiplier applied to a series before a volatility model is fitted.
MODEL_SCALE = 100.0
# Two-sided 95% normal quantile used for bands and intervals.
Z95 = 1.96
