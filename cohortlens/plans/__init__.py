"""Domain analyses: hospital operations, the photo-sharing network and ad campaigns.

Each analysis comes in two forms: a function of DataFrames (the reusable logic) and a
``*_from(spark, location)`` function that loads the checked tables of one data set and runs it.
Reference SQL for an analysis, where its result can be stated in SQL, sits beside this module as
``<analysis>.sql`` and is used by the test suite to check the Spark plan against DuckDB.
"""

from importlib import resources


def reference_sql(name: str) -> str:
    """Text of the reference SQL file for one analysis."""
    return resources.files(__package__).joinpath(f"{name}.sql").read_text()
