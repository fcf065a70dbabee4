import random
import re
import string
import time

from rill.llm.secrets import document_secrets, redact, scan

# Credentials here are made up for the tests.
KEY = "AKIA" + "Q7" * 8
TEXTS = {1: f'x password: "abcDEF123456" {KEY}', 2: "Token=short secret = 0123456789abcdef0123", 3: None, 4: "nothing",
         5: "\U0001f600é api_key='ABCDEFGHIJKL' api_key='ABCDEFGHIJKL'", 6: "nothing"}


def expected(text):
    assign = re.compile(r'''(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)''', re.I | re.A)
    found = [(m.start(), 0, "assign", m.end()) for m in assign.finditer(text) if len(m[2]) >= 12]
    found += [(m.start(), 1, "access", m.end()) for m in re.finditer("AKIA[A-Z0-9]+", text) if len(m[0]) >= 18]
    found += [(m.start(), 2, "hex", m.end()) for m in re.finditer("[0-9a-f]+", text) if len(m[0]) >= 16]
    return sorted(found)


def test_spans_and_unchanged_ledger(spark, make_docs, tmp_path):
    docs, ledger = make_docs([(i, t, "en", "a") for i, t in TEXTS.items()]), str(tmp_path / "ledger")
    for _ in range(2):  # the second scan finds every blob in the ledger
        found = {r["doc_id"]: [tuple(s) for s in r["spans"]] for r in scan(docs, ledger).collect()}
        assert found == {i: expected(t or "") for i, t in TEXTS.items()}
        assert spark.read.parquet(ledger).count() == 5
    assert scan(docs.limit(0), str(tmp_path / "none")).count() == 0


def test_redacted_texts(make_docs, tmp_path):
    docs = make_docs([(i, t, "en", "a") for i, t in TEXTS.items()])
    clean = redact(docs, str(tmp_path / "ledger"))
    texts = {r["doc_id"]: r["text"] for r in clean.collect()}
    assert clean.columns == docs.columns and texts[3] is None and texts[4] == "nothing"
    assert texts[5] == "\U0001f600é [secret]' [secret]'" and KEY not in texts[1]


def test_long_texts_take_seconds(make_docs, tmp_path):
    # All made up: texts of a megabyte that are full of findings, or nearly match for long.
    texts = ["0123456789abcdef " * 60_000, "z" * 500_000 + "://" + "z" * 500_000, "eyJ" * 350_000, "a://b" * 200_000, "password " * 110_000]
    docs = make_docs([(i, t, "en", "a") for i, t in enumerate(texts)])
    begun = time.monotonic()
    found = {r["doc_id"]: r["spans"] for r in scan(docs, str(tmp_path / "ledger")).collect()}
    assert [len(found[i]) for i in range(5)] == [60_000, 0, 0, 0, 0]
    assert tuple(found[0][-1]) == (17 * 59_999, 2, "hex", 17 * 59_999 + 16)
    clean = {r["doc_id"]: r["text"] for r in redact(docs, str(tmp_path / "ledger")).collect()}
    assert clean[0] == "[secret] " * 60_000 and clean[1] == texts[1]
    assert time.monotonic() - begun < 60


def test_stored_documents(spark, odd_docs, tmp_path):
    odd_docs.write.parquet(str(tmp_path / "documents.parquet"))
    assert document_secrets(spark, str(tmp_path)).filter("spans = ''").count() == 7


def test_no_part_of_a_private_key_stays(make_docs, tmp_path):
    # The keys are random letters made up for the test.
    rng = random.Random(4)
    lines = ["".join(rng.choices(string.ascii_letters + string.digits + "+/", k=64)) for _ in range(20)] + ["Zk9+/w3Q=="]
    begin, end = ("-----%s RSA PRIVATE KEY-----" % w for w in ("BEGIN", "END"))
    head = "Proc-Type: 4,ENCRYPTED\nDEK-Info: AES-128-CBC,0A1B\n\n"
    body, long = "\n".join(lines), "\n".join(lines[:20] * 800)
    texts = {
        "whole": f"{begin}\n{body}\n{end}", "encrypted": f"{begin}\n{head}{body}\n{end}", "one line": f"{begin} {' '.join(lines)} {end}",
        "in JSON": "\\n".join([begin, *lines, end]), "no end": f"{begin}\n{body}", "encrypted, no end": f"{begin}\n{head}{body}",
        "in a comment, no end": "\n# ".join([begin, *lines]), "in JSON, no end": "\\n".join([begin, *lines]),
        "short last piece": f"{begin}\n{lines[0]}\nZk9w3Q", "long": f"{begin}\n{long}\n{end}", "long, no end": f"{begin}\n{long}",
        "many dashes": f"{begin}\n{'a-' * 200_000}\n{end}", "mark only": begin}
    docs = make_docs([(i, f"Before it.\n{t}\nAfter the key - more.", "en", "a") for i, t in enumerate(texts.values())]
                     + [(99, f"{begin}\n{body}\nbetween the keys\n{begin}\n{body}\n{end}", "en", "a")])
    clean = {r["doc_id"]: r["text"] for r in redact(docs, str(tmp_path / "ledger")).collect()}
    assert clean.pop(99) == "[secret]\nbetween the keys\n[secret]"
    assert dict(zip(texts, clean.values(), strict=True)) == dict.fromkeys(texts, "Before it.\n[secret]\nAfter the key - more.")
