"""SentencePiece encoding that keeps, for every piece, the bytes it came from.

The text is normalised first: at each place the longest source string of the
model's compiled character map is replaced, and every normalised byte
remembers its source offset. The normalised text is then encoded word by word
(no piece spans the start of a word, so this equals encoding it whole), and
the record turns piece borders into byte offsets of the original text.
"""

from __future__ import annotations

import hashlib
import os
import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from sentencepiece import SentencePieceProcessor
from sentencepiece.sentencepiece_model_pb2 import ModelProto, NormalizerSpec

from cadence.llm.columns import documents, texts
from cadence.llm.word_ids import WordEncoder

SPACE = "▁"  # how pieces write a blank


class CharacterMap:
    """The compiled character map: a double-array trie of source strings,
    then their replacements as zero-terminated strings."""

    def __init__(self, compiled: bytes):
        size = int.from_bytes(compiled[:4], "little")
        self.units = np.frombuffer(compiled[4:4 + size], "<u4").tolist()
        self.strings = compiled[4 + size:]

    def longest(self, source: bytes, at: int) -> tuple[int, bytes] | None:
        """Length and replacement of the longest entry that starts at ``at``."""
        units, found = self.units, None
        node = self._children(units[0])
        for end in range(at, len(source)):
            node ^= source[end]
            if node >= len(units) or units[node] & 0x800000FF != source[end]:
                break
            unit = units[node]
            node ^= self._children(unit)
            if unit >> 8 & 1:
                found = end + 1 - at, units[node] & 0x7FFFFFFF
        return found and (found[0], self.strings[found[1]:self.strings.index(b"\0", found[1])])

    @staticmethod
    def _children(unit: int) -> int:
        return unit >> 10 << ((unit & 0x200) >> 6)


class Normalizer:
    """Normalised text with plain blanks, and for each of its bytes the byte
    of the source that it came from."""

    def __init__(self, spec: NormalizerSpec):
        self.map = CharacterMap(spec.precompiled_charsmap) if spec.precompiled_charsmap else None
        self.squeeze, self.prefix = spec.remove_extra_whitespaces, spec.add_dummy_prefix

    def __call__(self, text: str) -> tuple[bytes, np.ndarray]:
        source = text.encode()
        out, origin, i, blank = bytearray(), [], 0, SPACE.encode()
        while i < len(source):
            hit = self.map and self.map.longest(source, i)
            if hit:
                n, new = hit
            else:  # one character as it is
                n = 1 + sum(source[i] >= x for x in (0xC0, 0xE0, 0xF0))
                new = source[i:i + n]
            for c in new:
                if not (self.squeeze and c == 32 and (not out or out[-1] == 32)):
                    out.append(c)
                    origin.append(i)
            i += n
        end = len(source)
        while self.squeeze and out.endswith((b" ", blank)):  # written blanks count too
            n = 1 if out[-1] == 32 else 3
            end = origin[-n]
            del out[-n:], origin[-n:]
        while (at := out.find(blank)) >= 0:
            out[at:at + 3], origin[at:at + 3] = b" ", [origin[at]]
        if out and self.prefix:
            out, origin = b" " + out, [origin[0], *origin]
        return bytes(out), np.array([*origin, end])


def _word_starts(data: np.ndarray) -> np.ndarray:
    """Blanks after anything but a blank."""
    blank = data == 32
    blank[1:] &= data[:-1] != 32
    return blank


class PieceEncoder:
    """Encodes as the library does with the same model file."""

    def __init__(self, model_file: str):
        model = ModelProto()
        with open(model_file, "rb") as f:
            model.ParseFromString(f.read())
        kinds = ModelProto.SentencePiece
        if any(p.type == kinds.USER_DEFINED for p in model.pieces) or not model.trainer_spec.byte_fallback:
            raise ValueError("the model must have byte pieces and no user-defined ones")
        self.whole = SentencePieceProcessor(model_proto=model.SerializeToString())
        spec = model.normalizer_spec
        self.normalize = Normalizer(spec)
        self.as_is = not spec.precompiled_charsmap and not spec.remove_extra_whitespaces
        self.lengths = np.array([1 if p.type == kinds.BYTE else len(p.piece.replace(SPACE, " ").encode())
                                 for p in model.pieces])
        self.lengths[self.whole.eos_id()] = 0
        by_word = not any(re.search(f"[^{SPACE}]{SPACE}", p.piece) for p in model.pieces)
        model.normalizer_spec.CopyFrom(NormalizerSpec(
            name="identity", add_dummy_prefix=False, remove_extra_whitespaces=False, escape_whitespaces=True))
        plain = SentencePieceProcessor(model_proto=model.SerializeToString())
        self.words = WordEncoder(lambda words: plain.encode(words, num_threads=1),
                                 _word_starts if by_word else lambda data: np.zeros(len(data), bool))

    def encode(self, texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Per text its ids with the end id last, and ``len(ids)`` + 1 byte
        offsets of the original text: piece i covers offsets i to i + 1, the
        end id nothing."""
        if self.as_is and not pc.any(pc.match_substring(texts, SPACE)).as_py():
            # Blanks stay blanks: only the one put before each text moves bytes.
            shift, origins = int(self.normalize.prefix), None
            shown = pc.if_else(pc.equal(texts, ""), "", pc.binary_join_element_wise(" " * shift, texts, ""))
        else:
            shown, origins = zip(*map(self.normalize, texts.to_pylist()))
            shown = pa.array(shown, pa.binary())
        ids, rows = self.words.ids(shown, self.whole.eos_id())
        ends = np.concatenate([[0], np.cumsum(self.lengths[ids])])
        for i, (a, b) in enumerate(zip(rows, rows[1:])):
            borders = ends[a:b + 1] - ends[a]
            yield ids[a:b], origins[i][borders] if origins else np.maximum(borders - shift, 0)

    def decode(self, ids: list[int]) -> str:
        return self.whole.decode(ids)


@lru_cache(maxsize=2)
def encoder(model_file: str) -> PieceEncoder:
    """One encoder per Python worker and model."""
    return PieceEncoder(model_file)


def encoded_texts(batches: Iterator[pa.RecordBatch], model_file: str) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """(doc_id, ids, offsets) for each row of doc_id and text."""
    enc = encoder(model_file)
    for batch in batches:
        for at in range(0, len(batch), 500):
            part = batch.slice(at, 500)
            for doc_id, found in zip(part["doc_id"].to_pylist(), enc.encode(part["text"])):
                yield doc_id, *found


def _tables(rows: Iterator[tuple], schema: pa.Schema, size: int = 500) -> Iterator[pa.RecordBatch]:
    held = []
    for row in rows:
        held.append(row)
        if len(held) == size:
            yield pa.record_batch(list(map(list, zip(*held))), schema=schema)
            held = []
    if held:
        yield pa.record_batch(list(map(list, zip(*held))), schema=schema)


def encode_pieces(df: DataFrame, model_file: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per input row: ``doc_id``, ``ids`` with an end id, and
    ``offsets``, the byte borders of the pieces in the text. A null text is
    empty and gives the end id alone; repeated rows are encoded each."""
    schema = pa.schema([("doc_id", pa.int64()), ("ids", pa.list_(pa.int32())), ("offsets", pa.list_(pa.int32()))])
    return texts(df, id_col, text_col).mapInArrow(
        lambda batches: _tables(encoded_texts(batches, model_file), schema, 50),
        "doc_id long, ids array<int>, offsets array<int>")


def round_trip(df: DataFrame, model_file: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """As ``encode_pieces``, with the text decoded from the ids as ``decoded``
    in place of the offsets."""
    schema = pa.schema([("doc_id", pa.int64()), ("ids", pa.list_(pa.int32())), ("decoded", pa.string())])
    return texts(df, id_col, text_col).mapInArrow(
        lambda batches: _tables(((i, ids, encoder(model_file).decode(ids.tolist()))
                                 for i, ids, _ in encoded_texts(batches, model_file)), schema, 50),
        "doc_id long, ids array<int>, decoded string")


def document_pieces(spark: SparkSession, tables_root: str, model_file: str | None = None) -> DataFrame:
    """Per document: its number of ids, and digests of the ids, of the text
    decoded from them and of the pieces' byte offsets (as 32-bit integers), to
    compare encodings without moving them."""
    model_file = model_file or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    schema = pa.schema([("doc_id", pa.int64()), ("n_tokens", pa.int64()),
                        ("ids_sha256", pa.string()), ("decoded_sha256", pa.string()), ("offsets_sha256", pa.string())])

    def digests(batches):
        enc = encoder(model_file)
        written = list(map(str, range(len(enc.lengths))))
        for doc_id, ids, offsets in encoded_texts(batches, model_file):
            ids = ids.tolist()
            yield (doc_id, len(ids), hashlib.sha256(" ".join(map(written.__getitem__, ids)).encode()).hexdigest(),
                   hashlib.sha256(enc.decode(ids).encode()).hexdigest(),
                   hashlib.sha256(offsets.astype("<i4").tobytes()).hexdigest())

    return texts(documents(spark, tables_root)).mapInArrow(
        lambda batches: _tables(digests(batches), schema),
        "doc_id long, n_tokens long, ids_sha256 string, decoded_sha256 string, offsets_sha256 string")
