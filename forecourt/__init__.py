"""forecourt: Spark jobs for a multi-site fuel retail network.

The package turns the raw tables of a fuel station network (sites, products,
tanks, staff, customers, deliveries, sales, sale requests and column changes)
into validated tables, posted sales, keyed updates and reports. Every job is a
function from DataFrames (or a table folder) to DataFrames, planned by Spark.

Sub-packages:

* ``sources``   -- table schemas, integrity specs, readers and writers.
* ``functions`` -- column expressions shared by the jobs (rounding, derived columns, periods).
* ``operators`` -- integrity checks, loads, id assignment, sale posting, mutations, record linkage.
* ``plans``     -- reports and marts over the validated tables.
* ``streaming`` -- Structured Streaming versions of the posting, loading and stock jobs.
"""

__version__ = "0.1.0"


def _ship_by_value() -> None:
    """Send this package's code to Python workers with each task.

    Pandas functions defined here run in Spark's Python workers, which may not
    have the package installed; registering it with cloudpickle serialises its
    functions by value instead of by import path.
    """
    import sys

    from pyspark import cloudpickle

    cloudpickle.register_pickle_by_value(sys.modules[__name__])


_ship_by_value()
