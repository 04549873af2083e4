"""lanes: freight service-performance analytics on Apache Spark.

Consignment (lorry receipt) service reporting against route targets, journey-stage
delay attribution, period and hub reports, live operations views, improvement
suggestions and delay-risk models; plus parcel-shipment data quality, cleaning,
delay analytics, recommendations and risk models.  Every job is a Spark
DataFrame / SQL / ML / Structured Streaming plan.
"""

from lanes.config import Rules, SNAPSHOT

__all__ = ["Rules", "SNAPSHOT"]
