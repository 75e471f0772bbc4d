import hashlib
import re

from zapline.llm import secret_scan
from zapline.llm.secret_scan import redact, scan, secret_report
from zapline.session import scratch_dir

# All credentials here are made up for the test.
KEY = "AKIA" + "ABCDEFGH12345678"
HEX = "0123456789abcdef01234567"
TEXTS = [
    (1, f"été password = 'hunter22' then {KEY} and {HEX}.", 0),
    (2, "token=token :abcdef", 0),
    (3, None, 0),
    (4, "", 0),
    (5, f"API_KEY: {HEX}\nsecret: short", 0),
    (6, f"été password = 'hunter22' then {KEY} and {HEX}.", 0),
    (7, "ſecret=abcdefgh", 0),
    (8, "-----BEGIN RSA PRIVATE KEY-----", 0),
]
SCHEMA = "doc_id long, text string, n_chars int"


def base_spans(text):
    assign = re.finditer(r"""([pP][aA][sS][sS][wW][oO][rR][dD]|[tT][oO][kK][eE][nN]|[sS][eE][cC][rR][eE][tT]|[aA][pP][iI]_?[kK][eE][yY])["']?[ ]*[:=][ ]*["']?([A-Za-z0-9+/_.=-]+)""", text)
    found = [(m.start(), 0, f"assign:{m.start()}:{m.end()}") for m in assign if len(m[2]) >= 6]
    found += [(m.start(), 1, f"access:{m.start()}:{m.end()}") for m in re.finditer("AKIA[A-Z0-9]+", text) if len(m[0]) >= 20]
    found += [(m.start(), 2, f"hex:{m.start()}:{m.end()}") for m in re.finditer("[0-9a-f]+", text) if len(m[0]) >= 24]
    return ",".join(x for _, _, x in sorted(found))


def test_report_equals_a_plain_search(spark):
    docs = spark.createDataFrame(TEXTS, SCHEMA)
    got = {r.doc_id: r for r in secret_report(scan(docs, scratch_dir(spark, "ledger"))).collect()}
    for i, text, _ in TEXTS:
        want = base_spans(text or "")
        assert got[i].base_sha256 == hashlib.sha256(want.encode()).hexdigest()
        assert (got[i].n_assign, got[i].n_access, got[i].n_hex) == tuple(want.count(k) for k in ("assign", "access", "hex"))
    assert got[8].spans == "private_key:0:31"


def test_second_run_scans_only_new_texts(spark, monkeypatch):
    path = scratch_dir(spark, "ledger")
    docs = spark.createDataFrame(TEXTS, SCHEMA)
    scan(docs.where("doc_id <> 5"), path)
    assert spark.read.parquet(path).count() == 5
    spans = {r.doc_id: r.spans for r in scan(docs, path).collect()}
    assert spark.read.parquet(path).count() == 6 and len(spans) == 8 and spans[1] == spans[6] != spans[5]
    monkeypatch.setattr(secret_scan, "RULE_VERSION", "next")
    scan(docs, path)
    assert spark.read.parquet(path).where("rules = 'next'").count() == 6


def test_repeated_and_null_ids(spark):
    rows = [(1, "a", 1), (1, f"x {HEX}", 1), (None, f"y {HEX}", 1), (None, None, None)]
    got = scan(spark.createDataFrame(rows, SCHEMA), scratch_dir(spark, "ledger")).collect()
    assert sorted(len(r.spans) for r in got) == [0, 0, 1, 1]
    assert scan(spark.createDataFrame([], SCHEMA), scratch_dir(spark, "ledger")).count() == 0


def test_redaction_replaces_only_the_spans(spark):
    docs = spark.createDataFrame(TEXTS, SCHEMA)
    got = {r.doc_id: r for r in redact(docs, scan(docs, scratch_dir(spark, "ledger"))).collect()}
    assert got[1].text == "été <secret>' then <secret> and <secret>." and got[1].n_chars == len(got[1].text)
    assert got[5].text == "<secret>\nsecret: short"
    assert got[3].text is None and got[7].text == TEXTS[6][1]
