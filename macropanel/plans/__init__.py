"""Economic models, implemented as DataFrame transformations composed from the operators.

They neither read sources nor write outputs, so queries, batch jobs and streaming jobs can all reuse them.
"""
