"""DataFrame operators: each takes DataFrames and returns a DataFrame built from
Spark's built-in expressions, so operators compose with ``DataFrame.transform``
and Catalyst optimises the whole chain.

Modules: ``clean`` (entry filters), ``facts`` (per-survey fact tables),
``summaries`` (per-site metrics of a selection), ``scales`` (colour scales and
legends), ``geo`` (extent, clusters, proximity, regions), ``quality`` (defect
reports), ``trends`` (analyses over distinct surveys), ``ordering`` (global
positions without a single-partition window), ``sketches`` (approximate
aggregates), ``occupancy`` and ``models`` (statistical models).
"""
