"""strata: a layered snapshot-feed analytics engine on Spark.

Raw JSON catalogue pages land in an append-only snapshot history (bronze),
are flattened and merged into keyed entity and child tables (silver), and
are summarised into grouped counts, member lists, distributions, rankings,
histograms and pivots (gold). Every step is a DataFrame transformation, so
Catalyst plans it and the cluster runs it.
"""

__version__ = "0.1.0"
