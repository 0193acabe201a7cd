"""shopflow: layered e-commerce analytics on Apache Spark.

Raw landings (database extracts, CSV, JSON, text, workbook and image files) are
landed in bronze with lineage columns, cleaned into silver behind a quality
gate, and turned into KPI tables, dashboard views, point-in-time churn features,
churn models and drift monitoring. Every step is a DataFrame transformation, so
Spark plans, partitions and shuffles the work.
"""

__version__ = "0.1.0"
