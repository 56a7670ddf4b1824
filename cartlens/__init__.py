"""cartlens: behaviour-log analytics for e-commerce sites, built on Spark DataFrames.

The library cleans shopper event logs (views, favourites, cart adds, purchases),
computes traffic and sales reports, derives chart-ready datasets and localized
exports, ingests landed CSV deliveries, and keeps reports current from streams.
Every operator is a DataFrame-to-DataFrame function, so the same code runs on a
laptop or a cluster.
"""

__version__ = "0.1.0"
