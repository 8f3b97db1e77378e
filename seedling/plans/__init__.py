"""Runnable jobs: each reads the tables of a collection folder and returns a DataFrame.

A job is ``job(spark, base)``, where ``base`` is a folder holding one Parquet
dataset per table (``repos.parquet``, ``commits.parquet``, ...). Jobs compose the
operators of :mod:`seedling.operators`; their side outputs go under the shared
checkpoint folder of the session.
"""
