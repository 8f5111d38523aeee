"""shopfloor: manufacturing effectiveness and downtime analytics on Spark.

Raw production, telemetry, downtime and quality events are validated,
quarantined, deduplicated and typed into curated facts; daily and hourly
pre-aggregates are built from them; OEE, reliability, Pareto, fleet, rule and
incident queries read those facts. Every operator is a lazy DataFrame
function built on Spark SQL expressions.
"""

__all__ = ["session"]
