"""eventlens: product-event analytics on Spark.

Composable ``DataFrame -> DataFrame`` operators for an online shop's
interaction events: parsing raw topic messages, validating and enriching
events, dashboard metrics, sessions and funnels, and statistical and
model-based anomaly detection. The same operators serve batch tables and
Structured Streaming wherever Spark allows it.
"""

__version__ = "0.1.0"
