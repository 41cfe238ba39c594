"""The service's business logic, implemented as DataFrame transformations.

Inputs follow the schemas in ``sources.schemas``, with non-finite numbers already replaced by null.
String comparisons are exact and null keys never match.
"""
