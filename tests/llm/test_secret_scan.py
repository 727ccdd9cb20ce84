"""Secrets found in made-up texts; no credential here is real."""

import hashlib
import random
import string

from cadence.llm import secret_scan as S


def kinds(text):
    return [(s.kind, text[s.start:s.end]) for s in S.find_secrets(text)]


def test_named_patterns_follow_their_length_and_case_rules():
    # Invented credentials.
    assert kinds('PassWord: "abcdefghijkl" x') == [("assign", 'PassWord: "abcdefghijkl')]
    assert kinds("password=short token=alsoshort") == []
    assert kinds("paſſword=abcdefghijklm") == []  # long s is no s
    assert kinds("AKIA" + "A1" * 7) == [("access", "AKIA" + "A1" * 7)]
    assert kinds("AKIA" + "A" * 13) == []
    assert kinds("deadbeefdeadbee") == []
    assert kinds("xdeadbeefdeadbeefg") == [("hex", "deadbeefdeadbeef")]


def test_random_strings_are_found_and_ordinary_ones_left():
    rng = random.Random(3)
    letters = string.ascii_letters + string.digits
    made = ["".join(rng.choice(letters) for _ in range(40)) for _ in range(200)]  # invented keys
    hits = sum(bool(S.random_spans(f"the key {k} was here")) for k in made)
    assert hits >= 190
    plain = ["internationalisation_of_the_products2", "aaaaaaaaaaaaaaaaaaaaaaaaaaaaaaaaaaaa1",
             "12345678901234567890", "first-second-third-fourth-2024", "home/user/projects/reports/2024/summary",
             "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567", "=" * 200, "-" * 80]
    assert [p for p in plain if S.random_spans(p)] == []


def test_values_are_tested_apart_from_their_names():
    rng = random.Random(5)
    letters = string.ascii_letters + string.digits + "+/"
    made = ["".join(rng.choice(letters) for _ in range(40)) for _ in range(200)]  # invented keys
    for before, after in (("AWS_SECRET_ACCESS_KEY=", "\nREGION=north"), ("https://host/file?sig=", "&v=2"), ("KEY=", "==")):
        hits = 0
        for k in made:
            text = before + k + after
            hits += [(s.start, text[s.start:s.end].rstrip("=")) for s in S.random_spans(text)] == [(len(before), k)]
        assert hits >= 190, before
    assert S.redact(f"AWS_SECRET_ACCESS_KEY={made[0]}\n") == "AWS_SECRET_ACCESS_KEY=[secret]\n"


def test_keys_inside_paths_are_found(spark):
    rng = random.Random(6)
    letters = string.ascii_letters + string.digits
    made = ["".join(rng.choice(letters) for _ in range(40)) for _ in range(300)]  # invented keys
    for before in ("https://host/my-app/v1/", "key-name/", "some_folder/sub-folder/"):
        found = [[(s.start, s.end) for s in S.random_spans(before + k + " end")] for k in made]
        assert found.count([(len(before), len(before) + 40)]) >= 285, before
    plain = ["https://host/my-app/v1/documentation-of-the-product/page2", "src/main/java/org-example/some_package/ServiceFactory2.java",
             "wp-content/uploads/2024/01/holiday-pictures-from-the-coast", "s3://my-bucket/year=2024/month=01/part-00000-of-00200"]
    assert [p for p in plain if S.random_spans(p)] == []


def plain_spans(text):
    """Base matches found character by character."""
    out = []
    for kind, names, allowed, least in (
            ("assign", ("password", "passwd", "secret", "token", "apikey", "api_key"), string.ascii_letters + string.digits + "+/_.=-", 12),
            ("access", ("AKIA",), string.ascii_uppercase + string.digits, 14), ("hex", ("",), "0123456789abcdef", 16)):
        at = 0
        while at < len(text):
            seen = text[at:at + 8].lower() if kind == "assign" else text[at:at + 8]
            name = next((n for n in names if seen.startswith(n)), None)
            z = at + len(name or "")
            if kind == "assign" and name:
                z += text[z:z + 1] in ('"', "'") and text[z:z + 1] != ""
                while text[z:z + 1] == " ":
                    z += 1
                name = name if text[z:z + 1] in (":", "=") and z < len(text) else None
                z += 1
                while text[z:z + 1] == " ":
                    z += 1
                z += text[z:z + 1] in ('"', "'") and text[z:z + 1] != ""
            begin = z
            while name is not None and z < len(text) and text[z] in allowed:
                z += 1
            if name is None or z == begin:
                at += 1
                continue
            if z - begin >= least:
                out.append((at, ["assign", "access", "hex"].index(kind), f"{kind}:{at}:{z}"))
            at = z
    return [s for *_, s in sorted(out)]


def test_documents_match_a_plain_search(spark, tmp_path):
    rng = random.Random(7)
    bits = ["token", "api_key", "APIKEY", "secret", '"', "'", " ", ":", "=", "AKIA", "A1B2C3D4E5F6G7", "0123456789abcdef", "xyz", "é", "\n", "-._/"]
    rows = [(i, "".join(rng.choices(bits, k=rng.randrange(40)))) for i in range(400)] + [(900, None), (901, "")]  # made up
    spark.createDataFrame(rows, "doc_id long, text string").write.parquet(str(tmp_path / "documents.parquet"))
    got = {r.doc_id: r for r in S.document_secrets(spark, str(tmp_path)).collect()}
    some = 0
    for i, text in rows:
        want = plain_spans(text or "")
        some += len(want)
        assert [got[i][f"n_{k}"] for k in ("assign", "access", "hex")] == [sum(s.startswith(k) for s in want) for k in ("assign", "access", "hex")]
        assert got[i].base_sha256 == hashlib.sha256(",".join(want).encode()).hexdigest()
        assert set(want) <= set(got[i].spans.split(","))| {""}
    assert some > 200


def test_rows_in_rows_out(spark):
    rows = [(1, None, "a"), (1, None, "a"), (2, "", "b"), (3, "x" * 200_000, "c"),
            (4, "secret=abcdefghijklmnop then feedfacefeedface", "d")]  # invented
    df = spark.createDataFrame(rows, "doc_id long, text string, spans string")
    got = {r.doc_id: [tuple(s) for s in r.spans] for r in S.scan_secrets(df).collect()}
    assert got == {1: [], 2: [], 3: [], 4: [(0, 23, "assign"), (29, 45, "hex")]}
    assert S.scan_secrets(df).count() == 5 and S.scan_secrets(df.limit(0)).count() == 0
    clean = df.select(S.redacted("text").alias("t")).collect()
    assert clean[0].t is None and clean[4].t == "[secret] then [secret]"
