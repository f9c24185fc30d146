"""Model fitting and evaluation. Spark aggregates the rows; only model-sized results are collected to the driver."""
