"""Results of the queries over stored tables against plain versions of the same rules."""

from __future__ import annotations

import hashlib
import random
import re

from roastery.llm import queries

ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
                    re.IGNORECASE | re.ASCII)
RULES = [("org", "/", "allow"), ("example.org", "/es/", "block"), ("example.org", "/en/1", "block"),
         ("com", "/fr/", "allow"), ("com", "/de/", "block")]


def plain_secrets(text):
    found = [(m.start(), 0, "assign", m.end()) for m in ASSIGN.finditer(text) if len(m[2]) >= 6]
    found += [(m.start(), 1, "access", m.end()) for m in re.finditer("AKIA[A-Z0-9]+", text) if len(m[0]) >= 20]
    found += [(m.start(), 2, "hex", m.end()) for m in re.finditer("[0-9a-f]+", text) if len(m[0]) >= 24]
    listed = ",".join(f"{kind}:{start}:{end}" for start, _, kind, end in sorted(found))
    return *(sum(f[1] == k for f in found) for k in range(3)), hashlib.sha256(listed.encode()).hexdigest()


def plain_verdict(url):
    _, mark, rest = (url or "").partition("://")
    host = re.split("[/?#]", rest)[0] if mark else ""
    path = re.split("[?#]", rest[len(host):])[0] if mark else ""
    host = "".join(c.lower() if c.isascii() else c for c in host)
    fits = [(len(h + p), h + p, verdict) for h, p, verdict in RULES
            if (host == h or host.endswith("." + h)) and path.startswith(p)]
    return host, path, *(max(fits)[1:] if fits else (None, "allow"))


def test_secrets_equal_a_plain_search(spark, documents, tmp_path):
    # Texts of random pieces of made-up credentials.
    rng = random.Random(5)
    pieces = ["token", "API_KEY", "apikey", "Secret", "=", ":", " ", "'", '"', "AKIA", "B7" * 9, "0a1b2c" * 4, "f", "x",
              "é", "😀", "\n", "abc123", "-", "K", "ſecret=abcdefg"]
    texts = ["".join(rng.choice(pieces) for _ in range(rng.randint(0, 60))) for _ in range(300)] + [None, ""]
    documents([(i, t, "en", "a") for i, t in enumerate(texts)]).write.parquet(f"{tmp_path}/documents.parquet")
    found = {r.doc_id: (r.n_assign, r.n_access, r.n_hex, r.base_sha256)
             for r in queries.secrets_by_document(spark, str(tmp_path)).collect()}
    assert found == {i: plain_secrets(t or "") for i, t in enumerate(texts)}
    assert sum(f[0] for f in found.values()) > 50 and sum(f[1] + f[2] for f in found.values()) > 50


def test_url_verdicts_equal_a_plain_search(spark, tmp_path):
    rng = random.Random(6)
    hosts = ["example.org", "EXAMPLE.org", "www.example.org", "badexample.org", "org", "a.com", "com", "b.com.", ".com",
             "É.com", "a..org", "", "a." * 50_000 + "com"]
    paths = ["", "/", "/es", "/es/", "/es/1", "/en/12", "/en/2", "/fr/x", "/de/", "/DE/", "/de/\n/é"]
    urls = [rng.choice(["http://", "://", "x://y://", "http:/", ""]) + rng.choice(hosts) + rng.choice(paths)
            + rng.choice(["", "?q=/de/", "#/fr/", "?a://b"]) for _ in range(500)] + [None, "", "http://" + hosts[-1] + "/de/1"]
    spark.createDataFrame(list(enumerate(urls)), "page_id long, url string").write.parquet(f"{tmp_path}/pages.parquet")
    found = {r.page_id: (r.host, r.path, r.rule, r.verdict) for r in queries.url_verdicts(spark, str(tmp_path)).collect()}
    wrong = {i: (u[-60:] if u else u) for i, u in enumerate(urls) if found[i] != plain_verdict(u)}
    assert len(found) == len(urls) and not wrong
