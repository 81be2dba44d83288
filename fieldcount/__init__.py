"""fieldcount: survey-count analytics as composable Spark DataFrame operators.

Field surveys record repeated shorebird counts and falcon sightings on visits to
known coastal sites.  This package cleans the raw exports, reduces readings to one
row per survey (recording logged surveys that found nothing as zeros), and answers
per-site questions -- abundance, share of total, detection probability -- for any
choice of years and months, plus map-ready tables, data-quality reports, trend
analyses, streaming maintenance jobs and a few statistical models.

Every operator is a function from DataFrames to a DataFrame built from Spark's
built-in expressions, so the same plan runs on a laptop or a large cluster.
"""

__version__ = "0.1.0"
