"""tickerlens: daily market bars and news text turned into features, per-ticker
models, sentiment signals and daily buy/sell reports, as Spark DataFrame jobs.

Every operator is a function from DataFrames to a DataFrame, keyed by ticker
(or by ticker and as-of date in a backtest), so one plan covers every ticker
and every backtest date at once.
"""

__version__ = "0.1.0"
