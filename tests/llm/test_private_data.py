import random
import re

from dispatchlake.llm.private_data import find_private_data, sanitised
from tests.llm.texts import documents, odd_texts

PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def valid(kind, value):
    digits = re.sub("[^0-9]", "", value)
    if kind == "ip":
        return all(int(part) <= 255 for part in value.split("."))
    if kind == "card":
        luhn = sum(int(d) if i % 2 == 0 else sum(divmod(2 * int(d), 10)) for i, d in enumerate(reversed(digits)))
        return 16 <= len(digits) <= 19 and luhn % 10 == 0
    return kind == "email" or 8 <= len(digits) <= 15


def test_base_spans_equal_plain_patterns(spark):
    # Pieces of made-up addresses and numbers, also cut and joined wrongly.
    pieces = ["a", "b@", "@", ".", "c.d", "-", " ", "1", "22", "255", "300", ".1", "+", "4111111111111111", "4111 1111 1111 1111", "(", "é", "🙂", "_", "+49 170 1234567", "x@y.z"]
    rng = random.Random(5)
    rows = [(i, "".join(rng.choice(pieces) for _ in range(rng.randrange(25)))) for i in range(100, 3000)]
    rows += [*odd_texts(), (50, "1" * 50_000), (51, "a" * 50_000), (52, "+1 " * 20_000)]
    for row in find_private_data(documents(spark, rows), into="hits").collect():
        spans = [(k, *m.span()) for k, p in PATTERNS.items() if len(row.text or "") < 40_000 for m in re.finditer(p, row.text or "") if valid(k, m[0])]
        if len(row.text or "") < 40_000:
            assert [(s.kind, s.start, s.end) for s in row.hits if s.kind != "term"] == spans, row.text


def test_a_name_that_gives_an_address_away_is_hidden(spark):
    # Invented people; the name stands by one address in varied company.
    filler = ["meeting tomorrow about budget", "invoice overdue please answer", "holiday photos arrived yesterday", "kitchen repair finally finished"]
    rows = [(i, f"{text} Zebulon zeb@mail.example writes {text[::-1]}") for i, text in enumerate(filler)]
    rows += [(10, "only Zebulon knows"), (11, "budget meeting"), (12, None)]
    found = find_private_data(documents(spark, rows), into="spans")
    texts = {r.doc_id: r.t for r in found.select("doc_id", sanitised(found["text"], found["spans"]).alias("t")).collect()}
    assert texts[10] == "only [NAME] knows"
    assert texts[11] == "budget meeting" and texts[12] is None
    assert texts[0].startswith("meeting tomorrow about budget [NAME] [EMAIL] ")


def test_a_signature_gives_its_address_away(spark):
    # An invented person with a short name, whose signature fills the nearest surroundings.
    mails = ["the budget meeting moved to tomorrow morning", "please answer my overdue invoice", "holiday photos have arrived yesterday", "our kitchen repair finally finished"]
    rows = [(i, f"{text}\nKim Oberhauser, Quandel Works, Niederbrunn, ko@mail.example") for i, text in enumerate(mails)]
    rows += [(10, "ask Kim Oberhauser about it")]
    found = find_private_data(documents(spark, rows), into="spans")
    texts = {r.doc_id: r.t for r in found.select("doc_id", sanitised(found["text"], found["spans"]).alias("t")).collect()}
    assert texts[10] == "ask [NAME] [NAME] about it"


def test_copies_of_one_passage_say_nothing_about_its_words(spark):
    rows = [(i, f"some long passage around joe@mail.example stands copied number{'x' * i}") for i in range(8)]
    assert all(s.kind != "term" for r in find_private_data(documents(spark, rows), into="s").collect() for s in r.s)
    assert find_private_data(documents(spark, [])).count() == 0
