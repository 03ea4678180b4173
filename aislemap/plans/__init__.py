"""Jobs: functions taking ``(spark, data_dir, ...)`` that connect operators to tables.

Every job returns its result as a DataFrame. A job that accepts an ``out_dir`` also writes the
result there and reads it back. If ``out_dir`` is omitted, it writes to a new directory under
``spark.checkpoint.dir``, which is useful for trial runs.
"""
