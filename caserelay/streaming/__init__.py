"""Structured Streaming jobs.

Rows can arrive days late and must still be processed, so no job uses a watermark. Each job keeps
its state in stored tables and commits a micro-batch's writes atomically with the batch ID.
Like the batch jobs, they take ``(spark, data_dir, work_dir=None)``; rerunning a job with the
same ``work_dir`` resumes it from its checkpoint.
"""
