"""Near copies, repeated strings and benchmark leaks against brute force."""

from __future__ import annotations

import random
import re
from collections import Counter

import pytest

from eventlens.llm import jaccard, suffixes


def shingle_set(text: str | None, size: int) -> set[tuple[str, ...]]:
    lower = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    words = re.findall(r"[^\x20\x09-\x0D]+", lower)
    return {tuple(words[i : i + size]) for i in range(max(1, len(words) - size + 1))} if words else set()


@pytest.mark.parametrize(("size", "percent"), [(3, 90), (5, 80)])
def test_links_equal_all_pairs(docs, texts, size, percent):
    sets = {i: shingle_set(text, size) for i, text in texts.items()}
    label = {i: i for i in texts}
    for _ in texts:  # the smallest label spreads over all links
        for a in texts:
            for b in texts:
                shared = len(sets[a] & sets[b])
                if shared and 100 * shared >= percent * len(sets[a] | sets[b]):
                    label[a] = label[b] = min(label[a], label[b])
        if all(label[label[i]] == label[i] for i in texts):
            break
    rows = jaccard.link_documents(docs, size, percent).collect()
    assert {row["doc_id"]: (row["n_shingles"], row["component_id"]) for row in rows} == {i: (len(sets[i]), label[i]) for i in texts}


def test_many_copies_with_gaps_are_not_all_compared(spark, monkeypatch):
    # Made-up copies of one text that each leave out two other runs of words; some have an edited copy of their own.
    rng, words, texts = random.Random(8), [f"w{i}" for i in range(150)], {}
    for i in range(0, 600, 2):
        first, second = sorted(rng.sample(range(0, 145), 2))
        texts[i] = words[:first] + words[first + 5 : max(second, first + 5)] + words[max(second, first + 5) + 5 :]
        if i % 20 == 0:
            texts[i + 1] = [*texts[i][:60], f"new{i}", *texts[i][61:]]
    compared, possible = [], jaccard.possible_pairs
    monkeypatch.setattr(jaccard, "possible_pairs", lambda pairs, *rest: compared.append(pairs.count()) or possible(pairs, *rest))
    texts = {i: " ".join(text) for i, text in texts.items()}
    rows = jaccard.link_documents(spark.createDataFrame(list(texts.items()), "doc_id long, text string"), 3, 90).collect()
    sets, label = {i: shingle_set(text, 3) for i, text in texts.items()}, {i: i for i in texts}
    links = [(a, b) for a in texts for b in texts if a < b and 100 * len(sets[a] & sets[b]) >= 90 * len(sets[a] | sets[b])]
    for _ in texts:
        for a, b in links:
            label[a] = label[b] = min(label[a], label[b])
    assert {row["doc_id"]: row["component_id"] for row in rows} == label
    assert len(set(label.values())) > 100 and sum(compared) < len(texts) ** 2 / 10, compared


def test_one_document_of_each_group_stays(docs, no_docs):
    kept = jaccard.one_of_each(docs)
    ids = {row["doc_id"] for row in kept.collect()}
    assert kept.columns == docs.columns
    assert 3 in ids and not ids & set(range(50, 62)) and {62, 63, 64, 66} <= ids and 65 not in ids
    assert jaccard.one_of_each(no_docs).count() == 0


def test_a_repeated_row_keeps_its_text_once(docs, texts):
    kept = suffixes.without_repeated(jaccard.one_of_each(docs.union(docs.filter("doc_id in (5, 6)")))).filter("doc_id in (5, 6, 7)")
    assert sorted((row["doc_id"], row["text"]) for row in kept.collect()) == [(i, texts[i]) for i in (5, 6, 7)]


@pytest.mark.parametrize("together", [2, 256])
def test_every_repeated_string_goes(docs, texts, monkeypatch, together):
    monkeypatch.setattr(suffixes, "TOGETHER", together)
    length, data = 200, {i: (text or "").encode() for i, text in texts.items()}
    counts = Counter(text[i : i + length] for text in data.values() for i in range(len(text) - length + 1))
    rows = {row["doc_id"]: row for row in suffixes.remove_repeated(docs, length).collect()}
    assert rows.keys() == data.keys()
    for doc_id, text in data.items():
        gone = bytearray(len(text))
        for i in range(len(text) - length + 1):
            if counts[text[i : i + length]] > 1:
                gone[i : i + length] = b"\1" * length
        assert bytes(rows[doc_id]["kept"]) == bytes(b for b, out in zip(text, gone) if not out)
        assert rows[doc_id]["n_removed"] == sum(gone)
        assert rows[doc_id]["n_spans"] == len(re.findall(b"\1+", bytes(gone)))


def test_cut_texts_keep_columns_and_whole_characters(docs, no_docs):
    cut = suffixes.without_repeated(docs)
    assert cut.columns == docs.columns and cut.count() == docs.count()
    assert cut.filter("instr(text, '�') > 0").count() == 0
    assert suffixes.without_repeated(no_docs).count() == 0


def test_cuts_leave_the_other_characters_as_they_are(spark):
    # Made-up texts; the replacement characters stand for damage they had before.
    passage = "é" * 20 + "".join(f"{i}ü" for i in range(80))
    rows = [(1, f"a\ufffdb ê{passage}à c\ufffd"), (2, f"Ī{passage}á"), (3, "d\ufffd"), (4, None)]
    cut = suffixes.without_repeated(spark.createDataFrame(rows, "doc_id long, text string"))
    assert sorted(map(tuple, cut.collect())) == [(1, "a\ufffdb  c\ufffd"), (2, ""), (3, "d\ufffd"), (4, None)]
