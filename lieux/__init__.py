"""lieux: tourism point-of-interest analytics as composable Spark DataFrame operators.

Operators live in ``lieux.operators`` (DataFrame -> DataFrame functions),
column-level helpers in ``lieux.functions``, readers and writers in
``lieux.sources``, streaming jobs in ``lieux.streaming`` and end-to-end jobs
that read a folder of source tables in ``lieux.plans``.
"""

__version__ = "0.1.0"
