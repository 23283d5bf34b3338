"""Models trained on the stored readings using Spark aggregations and MLlib."""
