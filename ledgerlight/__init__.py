"""Load, validate and analyse campaign-finance and lobbying disclosures with Apache Spark."""

__version__ = "0.1.0"
