"""Archives, page text, URL rules, fingerprints and toxicity."""

from __future__ import annotations

import base64
import hashlib
import os
import struct

import pytest
import zstandard

from eventlens.llm import fingerprint, pages, toxicity, urls, warc
from eventlens.llm.files import open_path
from eventlens.session import new_work_dir

PAGE = "<html><head><title>t</title></head><body><nav>Home</nav><article><h1>A &amp; B</h1><p>one<br>two <b>th</b>ree<p>four</article><footer>f</footer>"


@pytest.fixture(scope="module")
def web(spark):
    rows = [
        (1, "http://a.example.org/x", PAGE),
        (2, "http://a.example.org/y", PAGE),
        (3, None, None),
        (4, "no url", ""),
        (5, "http://B.Example.net/es/1?q=1", "<p>Subscribe to our daily letter now</p><p>The first page speaks of rivers."),
        (6, "http://b.example.net/en/2#top", "<p>Subscribe to our daily letter now</p><p>Another page speaks of hills."),
    ]
    return spark.createDataFrame(rows, "page_id long, url string, html string")


def test_archives_read_back_with_revisits(spark, web):
    rows = warc.read_archives(warc.write_archives(web, new_work_dir(spark, "test-warc"))).orderBy("page_id").collect()
    sha1 = base64.b32encode(hashlib.sha1(PAGE.encode()).digest()).decode()
    assert tuple(rows[0]) == (1, len(PAGE), sha1, "response", None)
    assert tuple(rows[1]) == (2, len(PAGE), sha1, "revisit", 1)
    assert [row["refers_to"] for row in rows] == [None, 1, None, 3, None, None]
    large = warc.write_archives(web, new_work_dir(spark, "test-warc"), min_revisit_bytes=1)
    assert warc.read_archives(large).filter("record_type = 'revisit'").count() == 1
    assert warc.read_archives(warc.write_archives(web.filter("page_id > 9"), new_work_dir(spark, "test-warc"))).count() == 0


def test_a_damaged_payload_does_not_read_back_as_right(spark):
    # The archived payloads are damaged on purpose; their headers are not.
    record = warc.record_bytes(7, None, b"as it was", hashlib.sha1(b"as it was").hexdigest(), None, "2024-01-01T00:00:00Z")
    path = new_work_dir(spark, "test-warc") + "/damaged.warc.zst"
    system, name = open_path(path)
    system.create_dir(os.path.dirname(name), recursive=True)
    with system.open_output_stream(name) as out:
        dictionary = warc.build_dictionary([record])
        out.write(struct.pack("<II", warc.DICTIONARY_MAGIC, len(dictionary)) + dictionary)
        compressor = zstandard.ZstdCompressor(dict_data=zstandard.ZstdCompressionDict(dictionary))
        out.write(compressor.compress(record.replace(b"as it was", b"as it is!")))
    row = warc.read_archives(spark.createDataFrame([(path,)], "path string")).first()
    assert row["payload_digest"] == base64.b32encode(hashlib.sha1(b"as it is!").digest()).decode()


def test_main_text_leaves_out_what_surrounds_it(web):
    rows = {row["page_id"]: row["text"] for row in pages.main_text(web).collect()}
    assert rows[1] == rows[2] == "A & B\n\none two three\n\nfour"
    assert rows[3] == rows[4] == ""
    # Pages without an article element: what the host repeats goes.
    assert rows[5] == "The first page speaks of rivers."
    assert rows[6] == "Another page speaks of hills."


def test_boilerplate_is_found_on_hosts_of_any_size(spark):
    def page(i):
        notice = " ".join(f"notice{i % 30}x{k}" for k in range(8))
        return f"<p>{notice}</p>" * (i < 60) + f"<p>{' '.join(f'word{i}x{k}' for k in range(6))}</p>"

    rows = [(i, f"http://large.example.org/{i}", page(i)) for i in range(6000)]
    rows += [(i, f"http://small.example.org/{i}", page(70)) for i in (6000, 6001)]
    texts = {row["page_id"]: row["text"] for row in pages.main_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert [i for i in range(6000) if texts[i] != " ".join(f"word{i}x{k}" for k in range(6))] == []
    # One text under two urls repeats nothing.
    assert texts[6000] == texts[6001] == texts[70]


@pytest.mark.parametrize(
    ("source", "text"),
    [
        ('<div class="overflow-hidden"><article><p>Text <a href="/hidden-valley">of a valley</a></article></div>', "Text of a valley"),
        ('<div class="content has-sidebar"><article><p>Text</article></div><div class="sidebar">Links</div>', "Text"),
        ('<main><h1>A</h1><div class="sidebar-right"><article><p>Text</article></div></main>', "A Text"),
        ('<article><p>Text</article><div class="related"><article><p>A longer teaser</article></div>', "Text"),
        ('<article><p>Text<p hidden>No<p aria-hidden="true">No<p style="display: none">No</article>', "Text"),
    ],
)
def test_only_what_an_element_says_of_itself_drops_it(source, text):
    page = pages.read_page(source)
    assert page.has_main and " ".join(page.main) == text


def test_longest_rule_wins_and_hosts_decide_the_rest(spark, web):
    rows = {row["page_id"]: tuple(row)[1:] for row in urls.judge_urls(web).collect()}
    assert rows[3] == rows[4] == ("", "", None, "allow")
    assert rows[5] == ("b.example.net", "/es/1", "net/es/", "block")
    assert rows[6][:3] == ("b.example.net", "/en/2", None)
    spam = [(i, f"http://spam.example.net/{'fr' if i else 'en'}/{i}") for i in range(60)]
    fine = [(i, f"http://fine.example.org/en/{i}") for i in range(60, 200)]
    judged = urls.judge_urls(spark.createDataFrame(spam + fine + [(200, "http://www.example.com/en/")], "page_id long, url string"))
    verdicts = {row["page_id"]: (row["rule"], row["verdict"]) for row in judged.collect()}
    assert verdicts[0] == (None, "block")
    assert verdicts[60] == (None, "allow")
    assert verdicts[200] == ("www.example.com/en/", "allow")


def test_pages_without_a_rule_say_nothing_about_their_host(spark):
    ruled = [(i, f"http://spam.example.net/fr/{i}") for i in range(40)] + [(i, f"http://www.example.com/de/{i}") for i in range(40, 140)]
    others = [(i, f"http://{'spam.example.net' if i % 2 else 'fine.example.org'}/de/{i}") for i in range(140, 540)]
    judged = urls.judge_urls(spark.createDataFrame(ruled + others, "page_id long, url string")).filter("rule is null").collect()
    assert {(row["host"], row["verdict"]) for row in judged} == {("spam.example.net", "block"), ("fine.example.org", "allow")}
    assert urls.judge_urls(spark.createDataFrame(others[::2], "page_id long, url string")).filter("verdict = 'block'").count() == 0


def test_fingerprints_follow_edits(docs, no_docs, texts):
    rows = fingerprint.edited_likeness(docs).orderBy("doc_id").collect()
    ordered = [text or "" for _, text in sorted(texts.items())]
    for row, text, after in zip(rows, ordered, ordered[1:] + ordered[:1], strict=True):
        cut = len(text) // 4
        assert row["edited_sha256"] == hashlib.sha256((text[: len(text) - cut] + after[:cut]).encode()).hexdigest()
        assert row["n_chars"] == len(text) and 0 <= row["near_next"] <= 1
    assert rows[60]["fingerprint"] == rows[3]["fingerprint"]
    plain = rows[:39]
    assert sum(row["near_edited"] > row["near_next"] for row in plain) == len(plain)
    assert fingerprint.edited_likeness(no_docs).count() == 0


def test_large_ids_keep_their_order(spark):
    rows = [((1 << 60) + i, f"{'abcdefgh'[i] * 40}") for i in range(8)] + [(None, "first of all"), (-5, "then this")]
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(3)
    found = {row["doc_id"]: row["edited_sha256"] for row in fingerprint.edited_likeness(docs).collect()}
    ordered = [rows[8], rows[9], *rows[:8]]
    for (doc_id, text), (_, after) in zip(ordered, ordered[1:] + ordered[:1]):
        cut = len(text) // 4
        assert found[doc_id] == hashlib.sha256((text[: len(text) - cut] + after[:cut]).encode()).hexdigest()


def test_toxicity_generalizes_to_held_out_documents(spark, docs, texts):
    # "grumbleword" stands for an insult, in inflected forms.
    rows = [(i, f"{texts[i % 40]} {'grumbleword' + 'abcde'[i % 5] * (i % 7 + 1) if i % 3 == 0 else ''}", i % 3 == 0) for i in range(600)]
    table = spark.createDataFrame([(i, text) for i, text, _ in rows], "doc_id long, text string")
    labels = spark.createDataFrame([(i, int(toxic)) for i, _, toxic in rows] + [(9999, None)], "doc_id long, toxic int")
    scored = toxicity.score(table, toxicity.train_on_labels(table, labels)).withColumn("out", toxicity.held_out("doc_id"))
    held = [row for row in scored.collect() if row["out"]]
    assert len(held) > 100
    assert sum((row["score"] >= toxicity.THRESHOLD) == (row["doc_id"] % 3 == 0) for row in held) > 0.95 * len(held)
    kept = toxicity.without_toxic(docs, labels.limit(0))
    assert kept.columns == docs.columns
