"""pricewatch: build, score and monitor tabular price models on Spark.

The library profiles and cleans raw listings, encodes features, trains and
evaluates a random-forest price model, scores tables and streams, detects
drift with a distributed two-sample Kolmogorov-Smirnov test, and retrains and
promotes a model when the data shifts. Every step is a DataFrame (or Spark ML)
job; used-vehicle pricing is the worked example preset.
"""

__version__ = "0.1.0"
