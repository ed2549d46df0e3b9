"""oddsforge: a bookmaker price pipeline on Apache Spark.

Raw captures of a price feed (nested JSON, one document per capture) are
landed as bronze files, flattened into one silver row per outcome, and
modelled into a star schema of team, bookmaker and calendar dimensions around
an incrementally merged fact table.  On top of that sit data-quality checks,
type 2 histories and market analytics (line movement, consensus, margins,
arbitrage), plus streaming variants of the incremental jobs.

Everything is a function from DataFrames to a DataFrame; I/O sits at the
edges in :mod:`oddsforge.sources`.
"""

__version__ = "0.1.0"
