"""ledgerlint: data-quality checks and reconciliations for sales-forecast tables on Spark.

Every check is a lazily built DataFrame of *violations*: an empty result means the
check passed. The checks are thin configurations of generic operators
(``ledgerlint.operators``) over tables loaded with declared schemas
(``ledgerlint.sources``); ``ledgerlint.plans.suite`` runs them as one suite and
writes violations as JSON Lines with a count per check.
"""

__version__ = "0.1.0"
