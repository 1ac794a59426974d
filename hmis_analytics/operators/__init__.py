"""DataFrame-to-DataFrame operators of the warehouse.

Operators do no I/O and run no actions, with two stated exceptions: a
broadcast decision reads a table's row count from Parquet footers, and the
coverage matrix lists the (few) countries before pivoting.
"""
