"""DataFrame transformations. None of them modifies a stored table.

The ``_qm_`` prefix is reserved for internal helper columns.
"""
