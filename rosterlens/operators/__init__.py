"""DataFrame operators: each takes DataFrames and parameters and returns a lazy DataFrame.

The ``*.sql`` files beside them state, in DuckDB SQL over the same tables,
what the query of the same name returns; the tests compare the two.
"""
