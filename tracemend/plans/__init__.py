"""Built-in jobs that run on an archive. Each takes ``(spark, archive)`` and returns a DataFrame.

Jobs that write tables also accept ``output``, the destination directory. It defaults to a
temporary directory on shared storage that exists until the application ends.
"""
