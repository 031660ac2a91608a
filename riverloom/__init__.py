"""River-network and watershed analytics on Apache Spark.

``plans`` and ``streaming`` contain the jobs, which read a directory of tables. They are built from
DataFrame transformations in ``operators``, column functions in ``functions`` and file readers in ``sources``.
"""
