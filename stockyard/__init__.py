"""stockyard: Spark-native analytics over daily stock-price history.

The package turns raw daily price bars and company listings into the
enriched ``quotes`` table and the yearly reports built on it (per ticker and
per industry), parses raw CSV exports of quotes, resolves restated bars, and
generates large reproducible synthetic datasets for scale tests.  Every
operator is a ``DataFrame -> DataFrame`` function built from Spark's own
expressions, so Catalyst plans the whole job.
"""

__version__ = "0.1.0"
