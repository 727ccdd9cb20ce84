"""Token files: an exact round trip against the tokenizers library."""

import os
import random
import zlib

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from tokenizers import Tokenizer

from cadence.llm import token_files as T

FILE = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
# Made-up odd texts.
ODD = [None, "", " ", "a  b", "a\n b\t  c ", "x  y  z　 w", "é la à ß", "!\x1c x \x1f!", "don't I'll 've",
       "日本 語 текст слово", "word " * 3000, "😀 😀  😀"]


def expected(rows):
    tokenizer, start = Tokenizer.from_file(FILE), 0
    for doc_id, text in rows:
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2]
        yield doc_id, start, ids
        start += len(ids)


@pytest.mark.parametrize("by_bit", [False, True])
def test_round_trip_over_small_blocks(spark, tmp_path, by_bit):
    rows = [(-1, None), *enumerate(ODD), (3, "a  b"), (4, "z z"), (10, "again " * 400)]
    df = spark.createDataFrame([(i, t, 1) for i, t in rows], "doc_id long, text string, shard int")
    path = str(tmp_path / "tokens")
    T.write_token_files(df.repartition(5), path, FILE, 2, block_size=64, by_bit=by_bit)
    got = sorted((r.doc_id, r.start, np.frombuffer(r.ids, "<u4").tolist()) for r in T.read_token_files(spark, path).collect())
    assert got == list(expected(sorted(rows, key=lambda r: (r[0], r[1] or ""))))


def test_empty_table(spark, tmp_path):
    path = str(tmp_path / "none")
    T.write_token_files(spark.createDataFrame([], "doc_id long, text string"), path, FILE, 2)
    assert T.read_token_files(spark, path).count() == 0


def test_documents(spark, sf0001):
    table = pq.read_table(os.path.join(sf0001, "documents.parquet"), columns=["doc_id", "text"]).to_pydict()
    want = [(i, s, len(ids), zlib.crc32(np.array(ids, "<u4").tobytes()))
            for i, s, ids in expected(sorted(zip(table["doc_id"], table["text"])))]
    assert sorted(map(tuple, T.document_tokens(spark, sf0001).collect())) == want


def test_words_are_cut_only_where_the_tokenizer_cuts():
    rng = random.Random(8)
    bits = [" ", " ", "  ", "\n", "ab", "The", "é", "ß", "×", "÷", "ǆ", "ɐ", "1", "'s", "'", ",", ".", "!?", "#", "́", "\x1c", "\xa0", "語", "😀"]
    made = ["".join(rng.choices(bits, k=rng.randrange(12))) for _ in range(20_000)]  # made-up texts
    ids, borders = T._encoder(FILE).ids(pa.array(made), 2)
    plain = Tokenizer.from_file(FILE).encode_batch_fast(made, add_special_tokens=False)
    for text, want, a, z in zip(made, plain, borders, borders[1:]):
        assert ids[a:z].tolist() == [*want.ids, 2], repr(text)
