"""Spark-native analytics for routine health-facility reporting data.

Monthly indicator records exported from a health information system are
validated, resolved against metadata and the organisation tree, typed and
flagged, and modelled as a star schema. Reports (completeness, reporting
rates, service volumes, trends, rankings, anomalies) and data-quality
checks are DataFrame functions on top of that schema.
"""

__all__ = ["__version__"]
__version__ = "0.1.0"
