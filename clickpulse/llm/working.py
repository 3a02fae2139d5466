"""Working tables and the word pattern that the text operators share."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickpulse.session import run_folder

#: A word is a run of characters other than space and the control characters tab to carriage return.
WORD = r"[^\x20\x09-\x0D]+"


def working_table(df: DataFrame, job: str) -> DataFrame:
    """Write ``df`` as Parquet under the shared checkpoint folder and read it back.

    Later steps then start from files that every executor can read, so a lost
    executor costs a few tasks rather than the whole history of ``df``.  The
    files stay after the job, as its lazy result still reads them.
    """
    path = run_folder(df.sparkSession, f"llm-{job}")
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def lower_ascii(text: Column) -> Column:
    """Lower-case A-Z only; accented letters stay as they are."""
    return F.translate(text, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
