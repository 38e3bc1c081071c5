"""Return and risk models. Spark processes the data; only coefficients and summaries are collected to the driver."""
