"""Structured Streaming jobs over the change feed and the upload feed.

Every job takes ``(spark, source, target, options)``, runs until its query terminates and returns its output.
Progress is checkpointed in ``target``, so rerunning a job with the same target resumes where it stopped.
"""
