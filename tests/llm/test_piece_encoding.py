"""Piece encoding against the library, and offsets against the text."""

import hashlib
import os
from array import array

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from sentencepiece import SentencePieceNormalizer, SentencePieceProcessor
from sentencepiece.sentencepiece_model_pb2 import ModelProto

from cadence.llm import piece_encoding as P

MODEL = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
# Made-up odd texts.
ODD = ["", " ", "   ", "a", " a  b\n\n c \t", "▁x ▁▁ y▁", "héllo 😀☃ wörld", "<s> </s> <unk> <0x0A>", "\x00\x01 a\x7f",
       "x" * 5000, "日本語 テキスト ｶﾞ ﬁ ①", "a b　c", "é ‮"]


def test_ids_equal_the_library_and_offsets_cover_the_text(sf0001):
    enc, lib = P.PieceEncoder(MODEL), SentencePieceProcessor(model_file=MODEL)
    texts = pq.read_table(os.path.join(sf0001, "documents.parquet"))["text"].to_pylist()
    texts = [*ODD, *(t or "" for t in texts)]
    for text, (ids, offsets) in [*zip(texts, enc.encode(pa.array(texts)), strict=True),
                                  *zip(texts[20:], enc.encode(pa.array(texts)[20:]), strict=True)]:
        assert ids.tolist() == lib.encode(text, add_eos=True)
        raw = text.encode()
        assert len(offsets) == len(ids) + 1 and offsets[0] == 0 and offsets[-1] == len(raw)
        assert enc.decode(ids.tolist()) == lib.decode(ids.tolist())
        for piece, a, b in zip(lib.id_to_piece(ids[:-1].tolist()), offsets, offsets[1:]):
            if not piece.startswith("<0x"):
                assert raw[a:b].decode() == piece.replace(P.SPACE, " ") or a == 0 or P.SPACE in text


@pytest.mark.parametrize("squeeze", [True, False])
@pytest.mark.parametrize("rule", ["nmt_nfkc", "nfkc_cf"])
def test_character_map_equals_the_library(rule, squeeze):
    lib = SentencePieceNormalizer(rule_name=rule, add_dummy_prefix=True, remove_extra_whitespaces=squeeze,
                                  escape_whitespaces=True)
    model = ModelProto()
    model.ParseFromString(lib.serialized_model_proto())
    own = P.Normalizer(model.normalizer_spec)
    for text in ODD:
        shown, origin = own(text)
        assert shown.decode() == lib.normalize(text).replace(P.SPACE, " "), text
        assert len(origin) == len(shown) + 1
        assert (origin[1:] >= origin[:-1]).all() and origin[-1] <= len(text.encode())


def test_rows_in_rows_out(spark):
    rows = [(1, None, 0), (1, None, 0), (2, "ab c", 1)]
    df = spark.createDataFrame(rows, "doc_id long, text string, ids int")
    got = P.encode_pieces(df, MODEL).collect()
    assert [r.ids for r in got[:2]] == [[2], [2]] and got[2].offsets[-1] == 4
    assert [r.decoded for r in P.round_trip(df, MODEL).collect()] == ["", "", "ab c"]
    assert P.encode_pieces(df.limit(0), MODEL).count() == 0


def test_documents_match_the_library(spark, sf0001):
    lib = SentencePieceProcessor(model_file=MODEL)
    t = pq.read_table(os.path.join(sf0001, "documents.parquet"), columns=["doc_id", "text"]).to_pydict()
    got = {r.doc_id: tuple(r)[1:] for r in P.document_pieces(spark, sf0001, MODEL).collect()}
    assert len(got) == len(t["doc_id"])
    for i, text in zip(t["doc_id"], t["text"]):
        pieces = lib.encode(text or "", out_type=str)
        ids = [*map(lib.piece_to_id, pieces), lib.eos_id()]
        sizes = [1 if p.startswith("<0x") else len(p.replace(P.SPACE, " ").encode()) for p in pieces]
        ends = [0, *(max(sum(sizes[:k + 1]) - 1, 0) for k in range(len(sizes)))] if len(sizes) < 500 else None
        assert got[i][:3] == (len(ids), hashlib.sha256(" ".join(map(str, ids)).encode()).hexdigest(),
                              hashlib.sha256(lib.decode(ids).encode()).hexdigest())
        if ends:  # the blank put before a text is no byte of it
            assert got[i][3] == hashlib.sha256(array("i", [*ends, ends[-1]]).tobytes()).hexdigest()
