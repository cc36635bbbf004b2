"""Chess game analytics on Spark: from raw PGN dumps to a warehouse and outcome forecasts."""

__version__ = "0.1.0"
