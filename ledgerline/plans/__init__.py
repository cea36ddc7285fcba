"""The analyses: each job takes a Spark session and the folder of input tables.

Jobs that end in a table (clean tables, deduplicated exports, dashboard datasets, status
tables, monitoring counts) write it under :func:`ledgerline.session.output_root` and return
the written table. Every job can also be composed from the operators it is built on.
"""
