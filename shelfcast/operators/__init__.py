"""DataFrame transformations and fitted models.

Operators expect missing numeric values to be null rather than NaN, matching the output of ``sources.dataset``.
"""
