"""End-to-end jobs over a folder of tables.

Each job takes the session and the folder (``root``) holding the tables as
``<root>/<name>.parquet`` and returns a DataFrame.  Jobs that store a table
write it under the shared folder named by ``spark.checkpoint.dir`` (or an
explicit ``out``) and return the stored table read back.  The ``*_SQL``
constants state the same results in plain SQL over tables of the same names.
"""
