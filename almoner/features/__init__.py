"""Spark ML feature stages that are fitted on training data and then applied unchanged to any DataFrame."""
