"""gridsight: Spark-native feature engineering and forecasting for grid-balancing data.

The library aligns quarter-hour balance data, irregular grid-frequency readings and a
sparse minute indicator on a common 15-minute raster per control area, derives lagged,
seasonally normalised and calendar features, and trains and evaluates boosted-tree
regressors of the imbalance, all as Spark DataFrame plans.

Layout:

* ``sources``   -- typed, validated readers for the Parquet tables and the raw CSV feed.
* ``functions`` -- ``Column`` helpers: UTC rasters, local wall time, deadband, ratios.
* ``operators`` -- ``DataFrame -> DataFrame`` building blocks (current rows, lags,
  seasonal profiles, bucket statistics, spines, audits, metrics).
* ``plans``     -- end-to-end jobs ``job(spark, tables_dir, ...)`` composed from the
  operators, each returning a DataFrame.
* ``streaming`` -- Structured Streaming jobs that keep results tables up to date.
"""

__version__ = "0.1.0"
