"""Models of posting behaviour, trained with Spark aggregations and MLlib."""
