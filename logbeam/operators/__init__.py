"""DataFrame operators: each takes and returns a DataFrame.

They compose with ``df.transform(op)`` and leave planning to Catalyst.
"""
