"""Intermediate tables in the folder that all machines of the cluster share.

Writing a result that several later steps read keeps them from computing it again, also
after the loss of an executor, and gives its rows an order and ids that stay the same.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from kestrel.session import scratch_table_dir


def staged(df: DataFrame, name: str) -> DataFrame:
    """``df`` written below the shared checkpoint folder and read back."""
    path = scratch_table_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def spare_names(df: DataFrame, *names: str) -> list[str]:
    """The given names, lengthened where ``df`` has a column of that name already."""
    taken = {c.lower() for c in df.columns}
    out = []
    for name in names:
        while name.lower() in taken:
            name += "_"
        out.append(name)
    return out
