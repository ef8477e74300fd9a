"""Feature preparation as `pyspark.ml` stages, for pipelines, tuning and ML persistence."""
