"""The jobs: each takes ``(spark, landing_dir, ...)`` and returns a DataFrame.

``landing_dir`` holds the landed tables (bronze state of earlier loads and the
raw API responses of the next load). Jobs that write tables keep them in a
:class:`~aerolake.storage.Lakehouse` under the session's warehouse directory,
unless a ``warehouse`` root is passed.
"""
