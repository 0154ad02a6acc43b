"""Payment-risk analytics on Spark.

Raw JSON payment messages are decoded, assigned to the micro-batches of the
scoring stream, scored with a large-amount rule and a rapid-activity rule,
turned into classified alerts and folded into user and merchant profiles.
Around that core sit behavioural detectors, history features, a learned fraud
score, delivery-quality and backlog reports, and stream-health checks.

Every operator is a ``DataFrame -> DataFrame`` function of Spark built-ins, so
a historical backfill and a Structured Streaming job share the same logic.
"""

__version__ = "0.1.0"
