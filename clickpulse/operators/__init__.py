"""Operators: the KPIs, dashboard reports, session analytics, data-quality
checks and the distributed traffic generator."""
