"""Farm credit scoring and loan assessment on Apache Spark.

Jobs are defined in ``plans`` and ``streaming``. They are built from ``operators`` (DataFrame
transformations), ``functions`` (column expressions), ``models`` and ``sources``.
"""

__version__ = "0.1.0"
