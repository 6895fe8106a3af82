"""quarry: exploratory analysis and applied machine learning on Spark DataFrames.

The package is a set of plain functions over ``pyspark.sql.DataFrame``:

* ``quarry.sources``   -- declared schemas, table readers, image decoding, table writers
* ``quarry.functions`` -- Column-level helpers (strict number parsing, rounding, dates)
* ``quarry.operators`` -- reusable DataFrame operators (profiling, statistics, ranking,
  sampling, features, neighbours, models, metrics, geometry, images)
* ``quarry.plans``     -- end-to-end analyses composed from the operators
* ``quarry.streaming`` -- incremental versions of analyses over appended files
"""

__version__ = "0.1.0"
