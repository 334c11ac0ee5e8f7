"""Runnable jobs. Each public job takes ``(spark, tables_dir)`` and returns a DataFrame.

``tables_dir`` is a folder holding the landed topic tables (``click_records``,
``product_records``, ``promo_records``) and the catalog feed
(``catalog_snapshots``) as Parquet. Jobs that write tables put them under the
session's checkpoint folder (see :func:`basketflow.session.job_dir`).
"""
