"""tracksift: DataFrame operators for player tracking, row-set indexes, product
quantization and linear-model scoring, built on Spark SQL.

Subpackages:

* ``sources``   -- typed scans of tracking data, model bundles, report writers and
                   the idempotent tracking-table merge.
* ``functions`` -- Column expressions (court geometry, unit conversion, fixed point,
                   vector distances).
* ``operators`` -- DataFrame -> DataFrame building blocks (kinematics, shots, row
                   sets, bitmap and bit-sliced indexes, PQ, kNN, scoring).
* ``plans``     -- whole jobs over a folder of tables, each ``(spark, data_dir)``.
* ``streaming`` -- Structured Streaming jobs that keep the trajectory reports current.
"""

__version__ = "0.1.0"
