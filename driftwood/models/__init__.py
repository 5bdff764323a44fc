"""Model fitting, tuning and scoring jobs built on pyspark.ml."""
