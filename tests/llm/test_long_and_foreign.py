"""Very long texts, long words, and archives written elsewhere. All texts, credentials and
archives here are made up for the tests."""

import base64
import gzip
import hashlib
import os
import time
import zipfile

from pyspark.sql import functions as F

from snapform.llm import credentials, decontamination, personal_data, quality, queries, web_archives
from snapform.llm.word_tokens import WordEncoder


def test_long_runs_of_blanks_take_no_time():
    start = time.monotonic()
    text = "a dot b" + " " * 200_000 + "jane at example dot org" + "\n" * 200_000 + "( at ) x [dot" + " " * 100_000
    found = personal_data.find_in_text(text)[1]
    assert [(k, text[a:b]) for k, a, b in found] == [("email", "jane at example dot org")]
    assert time.monotonic() - start < 5


def test_long_texts_are_searched_in_parts(spark):
    item = "ten plain words that no other text of this test has"
    filler = " ".join(f"w{i}" for i in range(245))
    docs = [(1, " ".join(["so it goes on"] * 50_000) + " " + item), (2, f"{filler} {item} {filler} {item}"), (3, item)]
    docs = spark.createDataFrame(docs, "doc_id long, text string")
    items = spark.createDataFrame([(1, item)], "item_id long, text string")
    start = time.monotonic()
    found = {r.doc_id: (r.n_words, r.n_hit) for r in decontamination.find_passages(docs, items).collect()}
    assert found == {1: (200_011, 11), 2: (512, 22), 3: (11, 11)}
    assert time.monotonic() - start < 60


def test_long_endpoints_are_whole_and_paths_no_secrets():
    url = "https://example.com/" + "a1" * 2500
    text = f"user: jane\npassword=Abcdef123456789 {url} /usr/local/lib/Python3/site-packages/thing/module.py"
    assert ("endpoint", text.index(url), text.index(url) + len(url)) in credentials.find_in_text(text, None)
    assert not [x for x in credentials.find_in_text(text, None) if x[0] == "secret"]
    bare = "user: jane wJa1rXUt/FEMI/K7MDENGbPxRfi2CYzEXAMPLEKEY"
    assert [x[0] for x in credentials.find_in_text(bare, None)] == ["identity", "secret"]


def test_remembered_words_stay_within_their_bytes():
    file = queries.tokenizer_file()
    texts = [" ".join(f"{'語' * 60}{i}-{j} the house" for j in range(40)) for i in range(600)]
    whole = list(WordEncoder(file, 1 << 30).encoded(texts))
    encoder, most = WordEncoder(file, 2 << 20), 0
    encoder.TEXTS_AT_ONCE = 10
    for ids, expected in zip(encoder.encoded(texts), whole, strict=True):
        assert ids == expected
        most = max(most, encoder.bytes)
    assert most < 3 << 20  # a few texts' words on top


def test_pages_without_id_revisit_an_equal_one(spark):
    pages = [(None, "a", "<p>same</p>"), (3, "b", "<p>same</p>"), (None, "c", "<p>alone</p>")]
    pages = spark.createDataFrame(pages, "page_id long, url string, html string")
    rows = web_archives.archive_round_trip(spark, pages).collect()
    digests = {r.url: r.payload_digest for r in rows}
    assert digests["b"] == base64.b32encode(hashlib.sha1(b"<p>same</p>").digest()).decode() == digests["a"]
    assert {r.url: (r.record_type, r.refers_to) for r in rows} == {"a": ("revisit", 3), "b": ("response", None), "c": ("response", None)}


def test_packages_made_elsewhere(spark, tmp_path):
    def record(kind, url, block):
        head = f"WARC/1.0\r\nWARC-Type: {kind}\r\nWARC-Record-ID: <urn:uuid:{url[-1]}>\r\nWARC-Target-URI: {url}\r\nContent-Length: {len(block)}\r\n\r\n"
        return gzip.compress(head.encode() + block + b"\r\n\r\n")

    one = record("response", "http://e.org/1", b"HTTP/1.1 200 OK\r\ncontent-length: 5\r\n\r\nhello")
    info, two = record("warcinfo", "http://e.org/0", b"software: x\r\n"), record("response", "http://e.org/2", b"HTTP/1.1 200 OK\r\n\r\nbye")
    lines = [
        f'org,e)/1 20240102030405 {{"url": "http://e.org/1", "filename": "a.warc.gz", "offset": "0", "length": "{len(one)}"}}',
        f'org,e)/2 20240102030406 {{"url": "http://e.org/2", "filename": "b.warc.gz", "offset": "{len(info)}", "length": "{len(two)}"}}',
    ]
    with zipfile.ZipFile(os.path.join(tmp_path, "crawl.wacz"), "w", zipfile.ZIP_STORED) as z:
        z.writestr("datapackage.json", "{}")
        z.writestr("archive/a.warc.gz", one)
        z.writestr("archive/b.warc.gz", info + two)
        z.writestr("indexes/index.cdxj", "!meta 0\n" + "\n".join(lines))
    entries = web_archives.index_entries(spark, str(tmp_path))
    found = web_archives.read_records(entries).collect()
    assert sorted((r.url, bytes(r.payload), r.page_id) for r in found) == [("http://e.org/1", b"hello", None), ("http://e.org/2", b"bye", None)]


def test_rules_that_reject_more_for_less_come_first(spark):
    docs = spark.createDataFrame([(i, f"{'word ' * 300}{i}") for i in range(200)], "doc_id long, text string")
    slow = F.size(F.filter("words", lambda w: w.rlike("(w|o|r|d)+x"))) == 0  # rejects all, after much work
    rules = [quality.Rule("never", F.col("n_words") > 10**6), quality.Rule("slow", slow), quality.Rule("quick", F.col("n_words") > 10)]
    assert [r.name for r in quality.ordered(rules, quality.measured(docs))] == ["quick", "slow", "never"]
