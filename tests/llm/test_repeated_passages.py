import collections
import random

from dispatchlake.llm import repeated_passages
from dispatchlake.llm.repeated_passages import remove_repeats
from tests.llm.texts import documents, odd_texts


def expected(rows):
    texts = {i: (t or "").encode() for i, t in rows}
    windows = collections.Counter(t[at : at + 200] for t in texts.values() for at in range(len(t) - 199))
    for i, text in texts.items():
        gone = bytearray(len(text))
        for at in range(len(text) - 199):
            if windows[text[at : at + 200]] > 1:
                gone[at : at + 200] = b"\1" * 200
        yield i, bytes(b for b, g in zip(text, gone, strict=True) if not g)


def test_what_is_left_equals_a_count_of_all_windows(spark):
    rng = random.Random(8)
    letters = lambda n: "".join(rng.choice("abcdefgh é") for _ in range(n))
    passage = letters(700)
    rows = [(i, letters(rng.randrange(300)) + passage[rng.randrange(300) : rng.randrange(350, 700)] + letters(90)) for i in range(100, 160)]
    rows += [(200, "To " * 90), (201, "ab" * 400 + letters(50)), (202, "x" * 199), (203, "y" * 200), (204, "z" * 201)]
    rows += [(i, t) for i, t in odd_texts() if len(t or "") < 1000]
    found = {r.doc_id: bytes(r.cleaned.kept) for r in remove_repeats(documents(spark, rows)).collect()}
    assert found == dict(expected(rows))


def test_a_common_anchor_is_compared_in_parts(spark, monkeypatch):
    monkeypatch.setattr(repeated_passages, "STRETCHES_PER_PART", 4)
    monkeypatch.setattr(repeated_passages, "STRETCHES_AT_ONCE", 50)
    test_what_is_left_equals_a_count_of_all_windows(spark)


def test_no_documents(spark):
    assert remove_repeats(documents(spark, [])).count() == 0
