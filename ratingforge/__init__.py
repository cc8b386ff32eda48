"""ratingforge: a PySpark engine for board-game rating crawls and recommendations.

The package turns an item catalogue into paged API request plans, turns logs
of raw XML API responses into item and rating tables with dense user ids,
trains, tunes and evaluates ALS factorisation models, scores and recommends
from fitted or stored factors, and exchanges data through Parquet, JDBC,
CSV, JSON lines and SequenceFiles.

Every operator is a function from DataFrames to a DataFrame; the jobs in
``ratingforge.plans`` and ``ratingforge.streaming`` compose them over a
folder of Parquet tables.
"""

__all__ = ["operators", "sources", "functions", "plans", "streaming"]
