"""Find credentials in texts: named patterns, and strings that are random.

Fixed patterns catch keys with a known shape. For the rest, every long token
gets an inferred encoding and a battery of randomness tests over that
encoding's alphabet. A token is reported when it passes for random and, with
false discoveries controlled over all tokens of its document, cannot pass for
ordinary text. Short tokens carry little evidence and so need to look more
random than long ones.
"""

from __future__ import annotations

import math
import re
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cadence.llm.columns import documents, texts

ASSIGN = re.compile(
    r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
    re.ASCII | re.IGNORECASE)
ACCESS = re.compile(r"AKIA[A-Z0-9]+")
HEX = re.compile(r"[0-9a-f]{16,}")
#: An equals sign belongs to a token only as padding: in NAME=value and in URL
#: parameters it ends the name, so that the value is tested by itself.
TOKEN = re.compile(r"[A-Za-z0-9+/_-]{20,}(?:=+(?![A-Za-z0-9+/_=-]))?")

#: Encodings by rising alphabet; a token gets the first that holds it.
ENCODINGS = (
    ("hex", "0123456789abcdef"),
    ("HEX", "0123456789ABCDEF"),
    ("base32", "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567"),
    ("base64", "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/"),
    ("base64url", "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789-_"),
)
#: Shares of letters in running text, per thousand, e to z by frequency.
LETTERS = dict(zip("etaoinshrdlcumwfgypbvkjxqz", (
    127, 91, 82, 75, 70, 67, 63, 61, 60, 43, 40, 28, 28, 24, 24, 22, 20, 20, 19, 15, 10, 8, 2, 2, 1, 1)))

#: Share of false discoveries allowed among a document's reported tokens.
FALSE_DISCOVERIES = 0.001
#: A token this unlikely to come from a random source is not a key.
LEAST_RANDOM = 0.001


class Span(NamedTuple):
    start: int
    end: int
    kind: str


KINDS = ("assign", "access", "hex", "random")


def named_spans(text: str) -> list[Span]:
    """Matches of the fixed patterns, per kind leftmost and apart."""
    out = [Span(*m.span(), "assign") for m in ASSIGN.finditer(text) if len(m[2]) >= 12]
    if "AKIA" in text:
        out += [Span(*m.span(), "access") for m in ACCESS.finditer(text) if len(m[0]) >= 18]
    return out + [Span(*m.span(), "hex") for m in HEX.finditer(text)]


def _upper_tail(z: float) -> float:
    return math.erfc(z / math.sqrt(2)) / 2


def _chi_squared_tail(x: float, df: int) -> float:
    """Wilson-Hilferty approximation."""
    c = 2 / (9 * df)
    return _upper_tail(((x / df) ** (1 / 3) - 1 + c) / math.sqrt(c))


def randomness(token: str, alphabet: str) -> float:
    """The chance that a uniform random string over ``alphabet`` looks as
    patterned as ``token``: Fisher's combination of three tests."""
    at = [alphabet.index(c) for c in token]
    n, size = len(at), len(alphabet)
    # Uniformity over at most n / 5 equal cells, so that counts suit the test.
    cells = max(2, min(size, n // 5))
    seen = [0] * cells
    for x in at:
        seen[x * cells // size] += 1
    widths = [0] * cells
    for x in range(size):
        widths[x * cells // size] += 1
    uniform = _chi_squared_tail(
        max(1e-9, sum((o - n * w / size) ** 2 / (n * w / size) for o, w in zip(seen, widths))), cells - 1)
    # Runs above and below the middle of the alphabet.
    high = [2 * x >= size for x in at]
    a, b = sum(high), n - sum(high)
    runs = 1 + sum(x != y for x, y in zip(high, high[1:]))
    if a and b:
        mean = 1 + 2 * a * b / n
        var = max((mean - 1) * (mean - 2) / (n - 1), 1e-9)
        order = 2 * _upper_tail(abs(runs - mean) / math.sqrt(var))
    else:
        order = 2.0 ** (1 - n)
    # Correlation of each symbol with the next.
    mid = sum(at) / n
    spread = sum((x - mid) ** 2 for x in at)
    r = sum((x - mid) * (y - mid) for x, y in zip(at, at[1:])) / spread if spread else 1.0
    serial = 2 * _upper_tail(abs(r + 1 / n) * math.sqrt(n))
    x = -sum(math.log(max(p, 1e-300)) for p in (uniform, order, serial))
    return math.exp(-x) * (1 + x + x * x / 2)  # chi-squared with 6 degrees


def _text_model(alphabet: str) -> tuple[dict[str, float], float, float]:
    """Per symbol its log ratio of random to ordinary text; mean and variance
    of that ratio in ordinary names (mostly lower case, some digits and dashes)."""
    weight = {}
    for c in alphabet:
        letter = LETTERS.get(c.lower())
        weight[c] = 12.0 if letter is None else letter * (1.0 if c.islower() else 0.1)
    if not any(c.islower() for c in alphabet):  # a text in capitals
        weight = {c: w * 10 if c.isalpha() else w for c, w in weight.items()}
    total = sum(weight.values())
    ratio = {c: -math.log(len(alphabet) * w / total) for c, w in weight.items()}
    mean = sum(weight[c] / total * x for c, x in ratio.items())
    return ratio, mean, sum(weight[c] / total * (x - mean) ** 2 for c, x in ratio.items())


_MODELS = {name: (alphabet, *_text_model(alphabet)) for name, alphabet in ENCODINGS}


def _ordinary(token: str, ratio: dict[str, float], mean: float, var: float) -> float:
    """The chance that ordinary text of this length looks as random."""
    return _upper_tail((sum(map(ratio.get, token)) - len(token) * mean) / math.sqrt(len(token) * var))


def _encoding(token: str) -> str | None:
    return next((name for name, alphabet in ENCODINGS if set(token) <= set(alphabet)), None)


def _parts(token: str) -> list[tuple[int, str]]:
    """What to test of a token, and where in it: all of it where an encoding
    holds it. Else names and a key are joined, as in ``my-app/v1/KEY``: the parts
    between slashes or, if none is long, between dashes."""
    if _encoding(token):
        return [(0, token)]
    for separators in ("[^/]+", "[^-_]+"):
        parts = [(m.start(), m[0]) for m in re.finditer(separators, token)]
        if any(len(part) >= 20 and _encoding(part) for _, part in parts):
            break
    return parts


def random_spans(text: str) -> list[Span]:
    """Tokens that pass for random and, by the Benjamini-Hochberg procedure
    over all tokens of the text, not for ordinary text."""
    tests = []
    for m in TOKEN.finditer(text):
        whole = m[0].rstrip("=")
        for at, token in _parts(whole):
            name = _encoding(token)
            if name and len(token) >= 20 and any(map(str.isdigit, token)) and any(map(str.isalpha, token)):
                start = m.start() + at
                end = m.end() if at + len(token) == len(whole) else start + len(token)
                alphabet, *model = _MODELS[name]
                tests.append((_ordinary(token, *model), Span(start, end, "random"), token, alphabet))
            else:
                tests.append((1.0, None, "", ""))
    tests.sort(key=lambda t: t[0])
    accepted = max((i for i, t in enumerate(tests, 1) if t[0] <= FALSE_DISCOVERIES * i / len(tests)), default=0)
    return [span for _, span, token, alphabet in tests[:accepted]
            if span and randomness(token, alphabet) >= LEAST_RANDOM]


def find_secrets(text: str) -> list[Span]:
    """All spans by start, then kind; a random token that touches a named
    match is part of it and not told again."""
    named = sorted(named_spans(text), key=lambda s: (s.start, KINDS.index(s.kind)))
    found = [s for s in random_spans(text) if not any(s.start < n.end and n.start < s.end for n in named)]
    return sorted(named + found, key=lambda s: (s.start, KINDS.index(s.kind)))


SPANS = T.ArrayType(T.StructType([
    T.StructField("start", T.IntegerType()), T.StructField("end", T.IntegerType()),
    T.StructField("kind", T.StringType())]))
_SPANS = pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32()), ("kind", pa.string())]))


@F.arrow_udf(SPANS)
def secret_spans(text: pa.Array) -> pa.Array:
    """Spans in code points, end exclusive; none for a null text."""
    return pa.array([[s._asdict() for s in find_secrets(t or "")] for t in text.to_pylist()], _SPANS)


def scan_secrets(df: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per input row: ``doc_id`` and ``spans``. Empty and null texts
    have no spans; repeated rows are scanned each on their own."""
    return texts(df, id_col, text_col).select("doc_id", secret_spans("text").alias("spans"))


def redact(text: str) -> str:
    """``text`` with every found secret replaced by ``[secret]``."""
    out, at = [], 0
    for s in find_secrets(text):
        if s.start >= at:
            out += [text[at:s.start], "[secret]"]
        at = max(at, s.end)
    return "".join([*out, text[at:]])


@F.arrow_udf(T.StringType())
def redacted(text: pa.Array) -> pa.Array:
    """Texts without their secrets; null stays null."""
    return pa.array([None if t is None else redact(t) for t in text.to_pylist()], pa.string())


def document_secrets(spark: SparkSession, tables_root: str) -> DataFrame:
    """Per document: matches per named kind, a digest of them, and all spans
    written as ``kind:start:end``."""
    found = scan_secrets(documents(spark, tables_root))

    def written(spans):
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    def count(kind):
        return F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long")

    return found.select(
        "doc_id", count("assign").alias("n_assign"), count("access").alias("n_access"),
        count("hex").alias("n_hex"),
        F.sha2(written(F.filter("spans", lambda s: s["kind"] != "random")), 256).alias("base_sha256"),
        written(F.col("spans")).alias("spans"))
