"""Race-results warehouse on Spark.

Ingests landed CSV exports of ultramarathon results, cleans them into a typed,
validated and deduplicated silver table with stable hash keys, models them as a
star schema with serving marts, and offers participation, speed, profiling and
reconciliation queries. Every operator is a function from DataFrames to a
DataFrame built from Spark's own expressions, so Catalyst plans the work and
the same code runs on a laptop or a large cluster.
"""

from trailhouse.rules import CURRENT_RULES, FULL_DATE_RULES, LEGACY_RULES, CleaningRules

__all__ = ["CleaningRules", "CURRENT_RULES", "LEGACY_RULES", "FULL_DATE_RULES"]
