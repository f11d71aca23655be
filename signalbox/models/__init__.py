"""Models trained on the report archive. Both training and scoring use Spark aggregations and joins."""
