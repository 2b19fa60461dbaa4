"""DataFrame operators. Each takes DataFrames (usually a ``Warehouse``) and returns one."""
