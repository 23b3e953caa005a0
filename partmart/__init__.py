"""partmart: spare-parts pricing, stock-cost audit and sales analytics on Spark.

The package is organised as:

* ``sources``   -- readers for the input tables and the delimited files
  users upload, and writers for marts and reports;
* ``functions`` -- ``Column`` building blocks: part-number normalisation,
  locale number parsing, exact distributed quantiles, t-distribution tails;
* ``operators`` -- DataFrame -> DataFrame operators grouped by domain;
* ``plans``     -- complete jobs of the form ``(spark, tables_root)`` that
  read the input tables and compose operators into one lazy plan;
* ``streaming`` -- incremental versions of batch marts.
"""

__version__ = "0.1.0"
