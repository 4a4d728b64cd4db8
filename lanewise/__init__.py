"""Order-fulfilment analytics on Spark: cleaning, a star schema, KPIs, streaming and forecasting."""

__version__ = "0.2.0"
