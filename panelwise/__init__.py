"""Longitudinal questionnaire analytics on Spark.

The library reads landed form submissions, assigns them to academic years,
collapses repeated submissions to the newest non-null answer per pupil,
school and year, harmonises answers across form versions and answers
"mean and n per period by dimension" queries with small-group suppression.
Entity, audit-log, dataset-builder and streaming jobs sit beside it.
"""

__all__ = ["session"]
