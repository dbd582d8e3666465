"""tipoff: head-to-head sports analytics on Spark.

Schedules, box scores, player ratings, raw odds sheets and score forecasts go
in; point-in-time player form, lineup matchup features, trained score models
and betting backtests come out, all as lazy DataFrame plans over any number of
leagues and seasons.
"""

__version__ = "0.1.0"
