"""Runnable jobs: each function takes a SparkSession and the folder of raw tables."""
