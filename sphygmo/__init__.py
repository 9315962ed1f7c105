"""sphygmo: blood-pressure observation analytics on Spark.

The package decodes FHIR blood-pressure observations landed from a message
broker, validates and enriches them, classifies each reading, tracks
per-patient trends and sustained hypertensive crises, routes results to
archives, anomaly stores, alerts and dead letters, and offers monitoring,
approximate and machine-learning queries. Every operator is a
``DataFrame -> DataFrame`` function or a ``Column`` expression, so the same
code serves batch backfills and Structured Streaming jobs.
"""

from sphygmo.config import Settings

__all__ = ["Settings"]
