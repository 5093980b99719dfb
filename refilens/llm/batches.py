"""How many texts Python workers receive at a time."""

from __future__ import annotations

from pyspark.sql import DataFrame

TEXTS_A_BATCH = 1000
_SETTING = "spark.sql.execution.arrow.maxRecordsPerBatch"


def in_small_batches(texts: DataFrame) -> DataFrame:
    """The same table, in a session that hands Python at most ``TEXTS_A_BATCH`` rows at once.

    Spark's usual 10,000 rows suit numbers; of whole documents they can fill a
    worker's memory. A smaller setting of the session stays.
    """
    conf = texts.sparkSession.conf
    now = int(conf.get(_SETTING))
    if now <= 0 or now > TEXTS_A_BATCH:
        conf.set(_SETTING, str(TEXTS_A_BATCH))
    return texts
