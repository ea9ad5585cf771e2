import re

import pytest

from dispatchlake.llm.decontamination import find_benchmark_text
from tests.llm.texts import documents, odd_texts

WORD = re.compile("[^\x00-\x2f\x3a-\x60\x7b-\x7f]+")


def words(text):
    return WORD.findall(re.sub("[A-Z]+", lambda m: m[0].lower(), text or ""))


def expected(text, items):
    own, hit, found = words(text), set(), set()
    for item, item_text in items:
        other = words(item_text)
        windows = {tuple(other[i : i + 10]) for i in range(max(1, len(other) - 9))} if other else set()
        for window in windows:
            for at in range(len(own) - len(window) + 1):
                if tuple(own[at : at + len(window)]) == window:
                    hit |= set(range(at, at + len(window)))
                    found.add(item)
    return len(own), len(hit), sorted(i for i in found if i is not None)


@pytest.mark.parametrize("block_chars", [10**6, 20])
def test_hits_equal_a_search_for_every_window(spark, block_chars):
    text = "The quick, brown fox jumps OVER the lazy dog and runs away from the old barn; é1 two"
    items = [("a", "quick brown fox jumps over the lazy dog and runs away from"), ("b", "old BARN"), ("c", None), (None, "two"), ("d", "..."), ("b", "fox jumps")]
    rows = [(20, text), (21, "nothing here"), (22, "the old-barn"), (23, "gold barn"), *[r for r in odd_texts() if len(r[1] or "") < 100]]
    benchmark = spark.createDataFrame(items, "item_id string, text string")
    found = find_benchmark_text(documents(spark, rows), benchmark, into="hits", block_chars=block_chars).collect()
    assert len(found) == len(rows)
    for row in found:
        assert (row.hits.n_words, row.hits.n_hit, row.hits["items"]) == expected(row.text, items)
        for span in row.hits.spans:
            assert words(row.text[span.start : span.end]) == words(row.text)[span.first_word : span.end_word]


def test_empty_tables(spark):
    none = spark.createDataFrame([], "item_id string, text string")
    docs = documents(spark, odd_texts())
    assert {r.hits.n_hit for r in find_benchmark_text(docs, none, into="hits").collect()} == {0}
    assert find_benchmark_text(docs.limit(0), none).count() == 0
