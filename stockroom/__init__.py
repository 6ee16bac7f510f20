"""stockroom: Spark-native analytics for a marketplace reseller.

The package loads messy marketplace exports and stored supplier catalog pages
into append-only tables, and answers the seller's questions over them: what to
delist, reactivate or post, which supplier product each listing most likely is,
what to charge, and what each order earned.

Layout:

* ``functions`` - column expressions (cleaning, keys, labels), no I/O.
* ``operators`` - ``DataFrame -> DataFrame`` building blocks.
* ``sources``   - readers and loaders for workbooks, HTML pages and the warehouse.
* ``streaming`` - incremental, restartable versions of the loads and views.
* ``plans``     - ready-made jobs of ``(spark, folder)`` that read the stored
  tables from a folder and run one report each.
"""

from stockroom.shop import DEFAULT_PROFILE, ShopProfile

__all__ = ["DEFAULT_PROFILE", "ShopProfile"]
