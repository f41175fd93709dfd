"""Named queries over a data folder and the batch jobs that chain them.

``retainlens.plans.queries`` holds one function per named result, each taking a
``SparkSession`` and the folder holding the input tables. ``retainlens.plans.jobs``
holds the jobs that write member tables, models and reports.
"""
