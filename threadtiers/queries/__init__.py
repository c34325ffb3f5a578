"""Named queries over a folder of input tables.

Each public function here takes a session and the folder that :class:`Catalog` reads, and returns
a DataFrame. Those that store something also take an ``output`` folder. Where a result can be
stated in SQL, the ``_sql`` module beside the query does so for DuckDB, and the tests compare the
two.
"""
