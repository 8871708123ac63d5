"""churnkit: churn analytics on Apache Spark.

From a payment log and versioned user profiles, churnkit builds a labelled
churn feature table, splits users into time-ordered cohorts, trains
histogram boosted trees with Spark aggregations, scores churn risk, and
reports ranking metrics, data quality and score monitoring figures.  Every
job is a lazy DataFrame plan; only small aggregates reach the driver.
"""

__all__ = ["operators", "sources", "functions", "plans", "streaming"]
