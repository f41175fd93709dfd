"""Intermediate tables on the cluster's shared folder."""

from __future__ import annotations

import functools
from collections.abc import Callable

from pyspark.sql import DataFrame

from retainlens.session import new_work_dir


def stored(frame: DataFrame, purpose: str) -> DataFrame:
    """The frame written once as Parquet on shared storage and read back.

    It cuts the lineage: later stages reread the files, also after an executor is lost.
    """
    spark = frame.sparkSession
    path = new_work_dir(spark, purpose)
    frame.write.parquet(path)
    return spark.read.schema(frame.schema).parquet(path)


def spares_input_columns(operator: Callable[..., DataFrame]) -> Callable[..., DataFrame]:
    """Lets an operator call its own columns ``_name`` where its input has such columns too.

    Input columns that start with an underscore get longer names than any column has while
    the operator works, and come back under their own.
    """

    @functools.wraps(operator)
    def spared(docs: DataFrame, *args, **kwargs) -> DataFrame:
        prefix = "i" * max(map(len, docs.columns))
        names = {name: prefix + name for name in docs.columns if name.startswith("_")}
        result = operator(docs.withColumnsRenamed(names), *args, **kwargs)
        return result.withColumnsRenamed({new: old for old, new in names.items()})

    return spared
