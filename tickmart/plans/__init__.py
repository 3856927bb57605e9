"""Composed jobs: marts, feed-health reports, models and load pipelines."""
