"""Daily conversion and quarterly forecasting for business indicator feeds on Apache Spark."""
