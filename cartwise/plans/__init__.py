"""Named jobs of the package.

Each job is a function ``(spark, data_dir) -> DataFrame`` that reads the
tables stored in ``data_dir`` (``event_log``, ``export_lines``,
``scored_users``, ``model_runs``) and returns its result lazily; jobs that
produce tables also write them under the session's shared checkpoint folder.
"""
