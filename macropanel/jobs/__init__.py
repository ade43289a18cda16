"""Batch jobs that write outputs.

Each entry point takes ``(spark, data_dir, output_dir)``, reads its input tables from ``data_dir`` and writes to
``output_dir``, which defaults to a new directory under ``spark.checkpoint.dir``. The returned result is read back
from the written output. Jobs are idempotent: a rerun produces the same outputs, even after an interruption.
"""
