"""Tests that the transducer's encoding and decoding match the SentencePiece library."""

import os
import random
from collections import Counter
from pathlib import Path

import numpy as np
import pytest
from sentencepiece import SentencePieceNormalizer, SentencePieceProcessor
from sentencepiece.sentencepiece_model_pb2 import ModelProto, TrainerSpec

from tabwright.llm.jobs import tokenize_documents
from tabwright.llm.lattice import Encoder
from tabwright.llm.pieces import DEFAULT_MODEL, decode_documents, encode_documents
from tabwright.llm.transducer import compile_model
from tabwright.runtime import create_small_dataframe
from tests.helpers import read_rows
from tests.llm.corpora import make_documents, random_text

PIECE_TYPES = ModelProto.SentencePiece
TEXT_FRAGMENTS = [
    *"aeinrst .,=\n\t\r\0▁éßﬁ²Ａ梦龘𝄞😀́ ",
    "the",
    "tion",
    "   ",
    " " * 17,
    "<s>",
    "<0x41>",
    "<mask>",
]


@pytest.fixture(scope="module")
def model_bytes():
    return (Path(os.environ["TOKENIZER_DIR"]) / DEFAULT_MODEL).read_bytes()


def unchanged(model):
    pass


def as_unigram(model):
    model.trainer_spec.model_type = TrainerSpec.UNIGRAM
    rng = random.Random(0)
    for piece in model.pieces:
        # Sums of these scores are exact in float32, so both implementations break ties the same way.
        piece.score = -rng.randrange(256, 1024) / 64


def with_normaliser(model):
    rules = SentencePieceNormalizer(rule_name="nmt_nfkc").serialized_model_proto()
    model.normalizer_spec.precompiled_charsmap = ModelProto.FromString(
        rules
    ).normalizer_spec.precompiled_charsmap
    model.normalizer_spec.remove_extra_whitespaces = True


def with_symbol_and_no_fallback(model):
    del model.pieces[3:259]
    model.pieces.add(piece="<mask>", type=PIECE_TYPES.USER_DEFINED)
    model.trainer_spec.byte_fallback = model.normalizer_spec.add_dummy_prefix = False


@pytest.mark.parametrize(
    "change", [unchanged, as_unigram, with_normaliser, with_symbol_and_no_fallback]
)
def test_encode_and_decode_match_sentencepiece_on_random_input(model_bytes, change):
    model = ModelProto.FromString(model_bytes)
    rng = random.Random(1)
    change(model)
    reference = SentencePieceProcessor(model_proto=model.SerializeToString())
    transducer = compile_model(model.SerializeToString())
    encoder = Encoder(transducer)
    pieces = [piece.piece.replace("▁", " ") for piece in model.pieces]
    texts = [
        "".join(rng.choices(TEXT_FRAGMENTS if i % 2 else pieces, k=i % 31))
        for i in range(3000)
    ]
    texts += [
        "".join(rng.choices(alphabet, k=500)) for alphabet in ("ab", "tion", " ", "=-")
    ]
    assert [token_ids.tolist() for token_ids in encoder.encode(["", ""])] == [[], []]
    for text, encoded in zip(texts, encoder.encode(texts), strict=True):
        assert encoded.tolist() == reference.encode(text), text
        token_ids = rng.choices(
            [*range(300), 28705, *reference.encode(text) * 10], k=len(text) % 9
        )
        assert transducer.decode(np.array(token_ids, int)) == reference.decode(
            token_ids
        ), token_ids


def test_rejects_unsupported_model_type(model_bytes):
    model = ModelProto.FromString(model_bytes)
    model.trainer_spec.model_type = TrainerSpec.WORD
    with pytest.raises(ValueError, match="unigram and BPE"):
        compile_model(model.SerializeToString())


def test_tokenize_documents_matches_sentencepiece_and_round_trips(
    spark, medium_dir, model_bytes
):
    reference = SentencePieceProcessor(model_proto=model_bytes)
    token_ids_by_doc = {
        row["doc_id"]: reference.encode(row["text"])
        for row in read_rows(medium_dir, "documents")
    }
    expected = [
        (doc_id, len(token_ids), token_ids, True)
        for doc_id, token_ids in sorted(token_ids_by_doc.items())
    ]
    assert sorted(tokenize_documents(spark, medium_dir).collect()) == expected


def test_edge_case_rows_round_trip(spark):
    rows = [
        (1, None),
        (2, ""),
        (3, " a"),
        (3, " a"),
        (None, "x" * 300_000),
        (4, random_text(0, 100_000)),
        (5, "a▁b"),
    ]
    encoded_df = encode_documents(make_documents(spark, rows))
    assert [row.doc_id for row in encoded_df.filter("NOT round_trips").collect()] == [5]
    invalid_ids_df = create_small_dataframe(
        spark, [(6, None), (7, [1, None, 10**6, 2])], "doc_id long, ids array<int>"
    )
    decoded_df = decode_documents(
        encoded_df.unionByName(invalid_ids_df, allowMissingColumns=True)
    )
    expected = [(doc_id, (text or "").replace("▁", " ")) for doc_id, text in rows] + [
        (6, ""),
        (7, " ⁇  ⁇ "),
    ]
    assert Counter(decoded_df.collect()) == Counter(expected)
