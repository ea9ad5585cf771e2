import random

import pytest

from dispatchlake.llm import jaccard_join
from dispatchlake.llm.jaccard_join import similar_documents
from dispatchlake.llm.joins import with_few, without_keys
from tests.llm.texts import documents, odd_texts


def shingles(text):
    words = (text or "").lower().split()
    width = min(5, len(words))
    return {tuple(words[i : i + width]) for i in range(len(words) - width + 1)} if words else set()


def expected(rows):
    sets, parent = {i: shingles(t) for i, t in rows}, {i: i for i, _ in rows}

    def root(i):
        while parent[i] != i:
            i = parent[i]
        return i

    for a in sets:
        for b in sets:
            if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
                low, high = sorted((root(a), root(b)))
                parent[high] = low
    return {i: (len(sets[i]), root(i)) for i in sets}


@pytest.mark.parametrize("few", [16, 2])
def test_groups_equal_a_comparison_of_all_pairs(spark, monkeypatch, few):
    monkeypatch.setattr(jaccard_join, "FEW", few)
    monkeypatch.setattr(jaccard_join, "BLOCK_DOCUMENTS", 8)
    rng = random.Random(9)
    draw = lambda n: [f"w{rng.randrange(5000)}" for _ in range(n)]
    bases = [draw(60) for _ in range(12)]
    rows = []
    for number in range(260):
        words = list(bases[0 if number % 2 else number % 12])
        for _ in range(rng.randrange(4)):
            words[rng.randrange(60)] = draw(1)[0]
        rows.append((100 + number, " ".join(words)))
    rows += [(i, t) for i, t in odd_texts() if len(t or "") < 1000]
    found = {r.doc_id: (r.n_shingles, r.component_id) for r in similar_documents(documents(spark, rows)).collect()}
    assert found == expected(rows)


def test_large_groups_with_ids_of_all_64_bits(spark):
    words = [f"w{n}" for n in range(60)]
    texts = [" ".join([*words, f"end{number}"]) for number in range(140)]
    ids = [(1 << 60) + 77 * n + 1 for n in range(70)] + [(1 << 63) - 1 - 77 * n for n in range(70)]
    found = similar_documents(documents(spark, list(zip(ids, texts, strict=True)))).collect()
    assert {r.doc_id: r.component_id for r in found} == dict.fromkeys(ids, ids[0])


def test_odd_rows(spark):
    rows = [*odd_texts(), (None, "one"), (4, "one")]
    found = similar_documents(documents(spark, rows)).collect()
    assert len(found) == len(rows)
    groups = {r.doc_id: r.component_id for r in found}
    assert (groups[1], groups[2], groups[3], groups[8], groups[6], groups[None]) == (1, 2, 3, 4, 5, None)
    assert similar_documents(documents(spark, [])).count() == 0


def test_joins_with_few_keys(spark):
    rows = spark.createDataFrame([(i if i % 5 else None, i) for i in range(200)], "k long, n long")
    keys = spark.createDataFrame([(7, "a"), (11, "b"), (None, "c"), (999, "d")], "k long, v string")
    assert {r.n for r in without_keys(rows, keys, "k").collect()} == set(range(200)) - {7, 11}
    assert {r.n: r.v for r in with_few(rows, keys, "k").collect() if r.v} == {7: "a", 11: "b"}
    assert with_few(rows, keys, "k").count() == 200
