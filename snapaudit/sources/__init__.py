"""Reading snapshots and ledgers as delivered, and writing the stores the audit keeps."""

from __future__ import annotations

from pyspark import cloudpickle


def ship_package() -> None:
    """Send this package's code to Python workers together with the tasks that use it.

    Readers and file copies run Python on executors. Pickling the package's
    classes and functions by value means workers need only PySpark and
    PyArrow installed, not this package.
    """
    import snapaudit

    cloudpickle.register_pickle_by_value(snapaudit)
