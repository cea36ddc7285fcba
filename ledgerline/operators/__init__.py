"""Reusable DataFrame operators composed by the jobs in ``ledgerline.plans``."""
