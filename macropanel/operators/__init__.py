"""Generic DataFrame transformations over keys, periods and values, with no economics-specific logic.

Statistical operators take long-format input, ``(keys..., value)``, so the same plan handles any number of series.
They expect non-null values, as produced by ``reshape.unpivot_measures``.
"""
