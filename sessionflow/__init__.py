"""sessionflow: clickstream analytics on Spark.

Lazy DataFrame-to-DataFrame operators that clean landed web events, derive
user sessions from inactivity gaps, compute daily engagement and funnel
metrics, check them against data-quality rules and publish them to Parquet
or a warehouse.  Only sinks, jobs and the raising quality gate run actions.
"""

__version__ = "0.1.0"
