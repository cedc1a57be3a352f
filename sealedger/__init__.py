"""Spark jobs for ship energy and emission reports.

``sources`` reads the delivery and stores tables and workbooks, ``functions``
holds the row-level expressions, ``operators`` the checks, reports and audits,
``plans`` the ingest and report-pack jobs, ``streaming`` their continuous forms,
and ``jobs`` ready-made entry points over a folder of input tables.
"""
