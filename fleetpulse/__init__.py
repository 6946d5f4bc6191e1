"""Trip and shift analytics for taxi fleets, built on Spark DataFrames.

The package turns raw taxi trip records into clean trips, taxi-day facts,
work sessions and three published answers (top tip earners, overworkers and
holiday impact), plus data-quality checks, incremental refreshes and
streaming variants. Every job is a lazy DataFrame plan; Spark does the work.
"""

__all__ = ["functions", "operators", "plans", "sources", "streaming"]
