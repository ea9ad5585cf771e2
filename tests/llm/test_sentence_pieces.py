import os
import random

import pytest
from sentencepiece import SentencePieceNormalizer, SentencePieceProcessor, sentencepiece_model_pb2

from dispatchlake.llm.sentence_pieces import PieceCodec, decode_pieces, encode_pieces
from tests.llm.texts import documents, odd_texts


@pytest.fixture(scope="module")
def model_file():
    return f"{os.environ['TOKENIZER_DIR']}/piece_bpe_32k.model"


def spans_of(codec, text):
    """Own spans and the library's, but for single bytes, which the library does not place."""
    pieces = codec.processor.encode(text, return_type="proto").pieces
    spans = zip(*codec.spans(text, codec.encode(text)), pieces, strict=True)
    return [(int(s), int(e)) for s, e, p in spans if p.piece[:3] != "<0x"], [(p.begin, p.end) for p in pieces if p.piece[:3] != "<0x"]


def test_ids_and_spans_equal_the_library(model_file):
    with open(model_file, "rb") as file:
        codec = PieceCodec(file.read())
    rng = random.Random(1)
    texts = ["".join(rng.choice(" \n\tab▁é🙂<0x0A>.") for _ in range(rng.randrange(30))) for _ in range(3000)]
    for text in [*texts, "", " ", "  ", "a ", " a", "a  b"]:
        assert codec.encode(text).tolist() == codec.processor.encode(text)
        own, library = spans_of(codec, text)
        assert own == library


def test_spans_through_a_character_map(model_file):
    with open(model_file, "rb") as file:
        proto = sentencepiece_model_pb2.ModelProto.FromString(file.read())
    rules = SentencePieceNormalizer(rule_name="nmt_nfkc").serialized_model_proto()
    rules = sentencepiece_model_pb2.ModelProto.FromString(rules).normalizer_spec
    proto.normalizer_spec.precompiled_charsmap = rules.precompiled_charsmap
    codec = PieceCodec(proto.SerializeToString())
    for text in ["ﬁne Ａ① é ½ x", "①②③ ㍿ a", "plain words"]:
        assert codec.map.normalise(text.encode())[0].decode() == SentencePieceNormalizer(rule_name="nmt_nfkc", remove_extra_whitespaces=False, escape_whitespaces=False, add_dummy_prefix=False).normalize(text)
        own, library = spans_of(codec, text)
        assert own == library


def test_columns_come_back_as_text(spark, model_file):
    rows, processor = odd_texts(), SentencePieceProcessor(model_file=model_file)
    found = documents(spark, rows).withColumn("hits", encode_pieces("text", model_file))
    found = found.withColumn("back", decode_pieces(found["hits.ids"], model_file)).collect()
    assert len(found) == len(rows)
    for row in found:
        assert row.hits.ids == processor.encode(row.text or "")
        assert row.back == processor.decode(row.hits.ids)
