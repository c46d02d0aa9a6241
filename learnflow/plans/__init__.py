"""End-to-end jobs: each reads the course tables from a folder and returns one result.

Every job takes ``(spark, data_dir)``, where ``data_dir`` holds
``step_events.parquet``, ``step_submissions.parquet`` and
``course_steps.parquet``. Reference SQL for a job, where its result can be
stated in SQL, sits beside the job as a ``*_SQL`` constant over views of the
same names.
"""
