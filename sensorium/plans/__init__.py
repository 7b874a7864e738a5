"""Jobs: each takes ``(spark, tables_dir)`` and returns the job's result DataFrame.

Jobs read the stored tables from ``tables_dir``; jobs with side outputs write
them under the workspace folder of :func:`sensorium.session.workspace_dir`.
"""
