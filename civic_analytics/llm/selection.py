"""Selecting documents by id, and column names that clash with none of theirs."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def free_name(df: DataFrame, wanted: str) -> str:
    """``wanted``, with underscores added until no column of ``df`` has that name."""
    taken = {c.lower() for c in df.columns}
    while wanted.lower() in taken:
        wanted += "_"
    return wanted


def keep_ids(docs: DataFrame, ids: DataFrame, id_col: str) -> DataFrame:
    """The rows of ``docs`` whose id is in the first column of ``ids``, columns unchanged.

    Lists of documents grow with the corpus, so they are merged and never broadcast.
    """
    ids = ids.select(F.col(ids.columns[0]).alias(free_name(docs, "kept")))
    return docs.join(ids.hint("merge"), docs[id_col] == ids[ids.columns[0]], "left_semi")


def drop_ids(docs: DataFrame, ids: DataFrame, id_col: str) -> DataFrame:
    """The rows of ``docs`` whose id is not in the first column of ``ids``; rows without an id stay."""
    ids = ids.select(F.col(ids.columns[0]).alias(free_name(docs, "dropped")))
    return docs.join(ids.hint("merge"), docs[id_col] == ids[ids.columns[0]], "left_anti")
