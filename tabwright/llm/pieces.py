"""SentencePiece encoding and decoding of documents. Neither requires a shuffle."""

from __future__ import annotations

import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, coalesce, col

from tabwright.llm.corpus import select_texts
from tabwright.llm.lattice import Encoder
from tabwright.llm.transducer import Transducer, compile_model
from tabwright.llm.words import slice_batches, to_list_array

DEFAULT_MODEL = "piece_bpe_32k.model"


def encode_documents(docs: DataFrame, model_path: str | None = None) -> DataFrame:
    """Tokenize each row and return ``doc_id, ids, round_trips``. The ids match SentencePiece's output.

    ``round_trips`` is true if decoding the ids restores the text. It is false if normalization changed
    the text or if the text contains the whitespace marker U+2581. The model can be read from any file
    system Spark supports, by default from the directory in the ``TOKENIZER_DIR`` environment variable.

    Null or empty text produces no token ids. Rows are encoded independently, including those with a null
    or duplicate ``doc_id``. Other columns are ignored, and empty input produces empty output.
    """
    broadcast_tables = _broadcast_model(docs.sparkSession, model_path)

    def encode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        transducer = Transducer(**broadcast_tables.value)
        encoder = Encoder(transducer)
        for batch in slice_batches(batches):
            texts = batch["text"].to_pylist()
            ids = encoder.encode(texts)
            round_trips = [
                transducer.decode(tokens) == text
                for tokens, text in zip(ids, texts, strict=True)
            ]
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "ids": to_list_array(ids),
                    "round_trips": round_trips,
                }
            )

    texts = select_texts(docs).select("doc_id", "text")
    return texts.mapInArrow(
        encode_batches, "doc_id long, ids array<int>, round_trips boolean"
    )


def decode_documents(encoded: DataFrame, model_path: str | None = None) -> DataFrame:
    """Decode each ``doc_id, ids`` row and return ``doc_id, text``.

    Null or empty ``ids`` decode to an empty string, control pieces are skipped, and null or out-of-vocabulary
    ids are treated as the unknown piece. Other columns are ignored, and empty input produces empty output.
    """
    broadcast_tables = _broadcast_model(encoded.sparkSession, model_path)

    def decode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        transducer = Transducer(**broadcast_tables.value)
        for batch in batches:
            texts = [
                transducer.decode(np.asarray(ids.values.fill_null(-1)))
                for ids in batch["ids"]
            ]
            yield pa.record_batch(
                {"doc_id": batch["doc_id"], "text": pa.array(texts, pa.string())}
            )

    ids = coalesce(col("ids").cast("array<long>"), array()).alias("ids")
    return encoded.select(col("doc_id").cast("long"), ids).mapInArrow(
        decode_batches, "doc_id long, text string"
    )


def _broadcast_model(spark: SparkSession, model_path: str | None) -> Broadcast:
    """Compile the model and broadcast its tables. Their size depends on the vocabulary, not the corpus."""
    path = (
        model_path
        or f"file://{os.path.abspath(os.environ['TOKENIZER_DIR'])}/{DEFAULT_MODEL}"
    )
    model_bytes = bytes(spark.read.format("binaryFile").load(path).first()["content"])
    return spark.sparkContext.broadcast(vars(compile_model(model_bytes)))
