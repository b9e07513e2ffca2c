"""Tests for the size limit on Arrow batches sent to Python workers."""

import pyarrow as pa
from pyspark.sql.functions import col, lit, repeat

from tabwright.llm.corpus import BATCH_BYTES_SETTING, BYTES_PER_BATCH, select_texts


def test_select_texts_limits_arrow_batch_size(spark):
    def measure_batches(batches):
        return (
            pa.record_batch({"rows": [len(batch)], "bytes": [batch.nbytes]})
            for batch in batches
        )

    docs_df = spark.range(0, 2000, 1, 1).select(
        col("id").alias("doc_id"), repeat(lit("word "), 1000).alias("text")
    )
    batch_stats = (
        select_texts(docs_df)
        .mapInArrow(measure_batches, "rows long, bytes long")
        .collect()
    )
    assert sum(batch.rows for batch in batch_stats) == 2000
    assert max(batch.bytes for batch in batch_stats) < 1.1 * BYTES_PER_BATCH


def test_select_texts_preserves_configured_batch_size(spark, session_setting):
    session_setting(BATCH_BYTES_SETTING, "12345678")
    select_texts(spark.createDataFrame([], "doc_id long, text string"))
    assert spark.conf.get(BATCH_BYTES_SETTING) == "12345678"
