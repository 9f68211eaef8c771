import os
import random

import pyarrow as pa
import pytest
import sentencepiece
from sentencepiece import sentencepiece_model_pb2

from dockyard.llm import pieces

MODEL = os.path.join(os.environ.get("TOKENIZER_DIR", ""), "piece_bpe_32k.model")


def test_ids_and_texts_equal_the_models_own(spark):
    rng = random.Random(5)
    letters = "ab  the in  1290\n\t.,!é漢字😀aaaa    ----"
    words = "the of and to information there other 2024 ==== ######## \r\n naïve can't".split(" ")
    texts = [None, "", " ", "x" * 3000, " " * 100, "\x00\x1f", "Straße 漢字"]
    texts += ["".join(rng.choice(letters) for _ in range(rng.randint(0, 40))) for _ in range(400)]
    texts += ["".join(rng.choice(words)[: rng.randint(1, 9)] for _ in range(9)) for _ in range(400)]
    docs = spark.createDataFrame([(i, t, "kept") for i, t in enumerate(texts)], "doc_id long, text string, known string")
    got = {r.doc_id: r for r in pieces.encoded_documents(docs, MODEL).collect()}
    model = sentencepiece.SentencePieceProcessor(model_file=MODEL)
    for i, t in enumerate(texts):
        assert got[i].pieces == model.encode(t or ""), repr(t)
        assert got[i].round_trip and got[i].n_pieces == len(got[i].pieces) and got[i].known == "kept"


def test_bytes_that_are_not_text_and_empty_table(spark):
    model = sentencepiece.SentencePieceProcessor(model_file=MODEL)
    cut = model.encode("a漢字")[:-1]
    rows = spark.createDataFrame([(cut,), ([],), (None,)], "pieces array<int>")
    assert [r.decoded for r in pieces.with_text(rows, MODEL).collect()] == [model.decode(cut), "", ""]
    assert pieces.encoded_documents(spark.createDataFrame([], "doc_id long, text string"), MODEL).count() == 0


def test_documents_come_back(spark, small):
    got = pieces.document_pieces(spark, small, MODEL)
    assert got.count() == spark.read.parquet(f"{small}/documents.parquet").count()
    assert got.where(~got.round_trip).count() == 0


def small_model(kind, rule):
    """A model whose pieces and scores are made up for the test, with one of the library's normalisers."""
    model = sentencepiece_model_pb2.ModelProto()
    normaliser = sentencepiece.SentencePieceNormalizer(rule_name=rule).serialized_model_proto()
    model.normalizer_spec.CopyFrom(sentencepiece_model_pb2.ModelProto.FromString(normaliser).normalizer_spec)
    model.trainer_spec.model_type, model.trainer_spec.byte_fallback = kind, True
    rng = random.Random(6)
    letters = [*"abcdehilnorst.,é가かが", pieces.MARK]
    words = ["th", "he", "in", "er", "an", "ab", "bc", "st", "es", "が가", pieces.MARK * 2, pieces.MARK + "th", "ing", "and", "abc", "est", pieces.MARK + "the"]
    for piece, type_ in [("<unk>", 2), ("<s>", 3), ("</s>", 3), *[(f"<0x{b:02X}>", 6) for b in range(256)]]:
        model.pieces.add(piece=piece, score=0, type=type_)
    for i, piece in enumerate(words + letters):
        model.pieces.add(piece=piece, score=-i if kind == 2 else -rng.uniform(2, 9), type=1)
    return model.SerializeToString()


@pytest.mark.parametrize("kind", [1, 2])
@pytest.mark.parametrize("rule", ["nmt_nfkc_cf", "nfkc", "identity"])
def test_other_models_and_normalisers(kind, rule):
    proto = small_model(kind, rule)
    model, encoder = sentencepiece.SentencePieceProcessor(model_proto=proto), pieces.Encoder(pieces.compile_model(proto))
    rng = random.Random(7)
    parts = ["the", "The", "ING", "and", "  ", " ", "\t", "ﬁ", "①", "か\u3099", "が가", "가", "Ａbc", "abcest", "é", "e\u0301", "漢", "\n", "x", "\u200b", "thest.", "ſ"]
    for text in ["", " ", "\u200b", *("".join(rng.choices(parts, k=rng.randint(1, 12))) for _ in range(500))]:
        assert list(memoryview(encoder.encode(text)).cast("i")) == model.encode(text), repr(text)


def test_models_without_byte_fallback_are_refused():
    model = sentencepiece_model_pb2.ModelProto()
    model.pieces.add(piece="a", score=0, type=1)
    with pytest.raises(ValueError):
        pieces.compile_model(model.SerializeToString())


def test_batches_are_cut_by_size(monkeypatch):
    monkeypatch.setattr(pieces, "PART_BYTES", 10)
    for texts in ([], [""], ["a" * 50], ["abc", "", "é" * 9, "x"] * 7 + ["y" * 40, ""]):
        parts = pieces._parts(pa.array(texts, pa.string()))
        assert [t for p in parts for t in p.to_pylist()] == texts
        assert all(len("".join(p.to_pylist()[1:]).encode()) < 10 for p in parts)
