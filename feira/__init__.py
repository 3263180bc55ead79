"""Feira: a Spark data platform for an online marketplace.

Transforms raw exports and an exchange-rate feed into validated, typed and privacy-safe tables.
"""

__version__ = "0.1.0"
