"""churnwise: customer-churn analytics as Spark DataFrame and pyspark.ml jobs.

The library turns customer transaction tables into churn features, rule labels,
class-balanced random-forest models, scored customer tables, model explanations
and at-risk reports. Every operator is a function from DataFrame to DataFrame
(or a small result DataFrame), so the work is planned by Catalyst and runs on
the cluster; only bounded statistics and the fitted model reach the driver.
"""

__version__ = "0.1.0"
