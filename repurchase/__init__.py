"""Repeat-purchase analytics on Spark.

From a log of customer transactions the package cleans and types the records,
summarises sales by week and by customer, derives point-in-time features from
the gaps between purchase days, labels who bought again, trains and compares
classifiers with Spark MLlib and predicts which customers will buy in the coming
week. Streaming jobs keep weekly totals, features and predictions current while
new deliveries of the log arrive.

Every job is a DataFrame, MLlib or Structured Streaming plan; no data passes
through the Spark driver.
"""

__version__ = "0.1.0"
