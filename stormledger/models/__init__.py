"""Spark ML models for imputing missing source values and clustering locations."""
