"""loom: PySpark jobs for flight analytics, churn modelling, panel forecasting and
scoring files as they arrive, built from DataFrame operators, MLlib pipelines and
Structured Streaming."""

__version__ = "0.1.0"
