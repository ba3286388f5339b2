"""Entry points that expose each load and report as a function of a Spark session and a directory of input tables.

`query(spark, data_dir)` returns a DataFrame. Reports are computed directly from the input tables, without a warehouse.
Jobs that write also accept `warehouse_dir`; if it is omitted, the job does a trial run against a new warehouse in the
shared scratch directory. Results that can be expressed in SQL have an equivalent query in `sql/`, and the tests check
that the two match.
"""
