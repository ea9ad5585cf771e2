import base64
import gzip
import random
import time
import urllib.parse

import pytest

from dispatchlake.llm import secret_scan
from dispatchlake.llm.secret_scan import all_finds, find_secrets
from tests.llm.texts import documents, odd_texts

# Invented credentials, plain and wrapped.
PLAIN = "password=hunter22"
CODED = base64.b64encode(PLAIN.encode()).decode()


@pytest.mark.parametrize(
    ("text", "finds"),
    [
        ("é PassWord : 'hunter22' x", [("assign", "PassWord : 'hunter22")]),
        ("token=abc", []),
        ("token:token:abcdefg", []),
        ("AKIA" + "A" * 15, []),
        ("see AKIA" + "B" * 16, [("access", "AKIA" + "B" * 16)]),
        ("g" + "0a" * 12 + "z", [("hex", "0a" * 12)]),
        (f"x {CODED} y", [("decoded_assign", CODED.rstrip("="))]),
        (f"x {urllib.parse.quote(urllib.parse.quote(PLAIN))} y", [("decoded_assign", "password%253Dhunter22")]),
        ("\\u0070assword=hunter22", [("decoded_assign", "\\u0070assword=hunter22")]),
        ("%", []),
    ],
)
def test_finds_and_their_places(text, finds):
    assert [(f["kind"], text[f["start"] : f["end"]]) for f in all_finds(text)] == finds


def test_packed_data_is_opened_layer_by_layer():
    packed = base64.b64encode(gzip.compress(base64.b64encode(f"the {PLAIN} of long ago".encode()))).decode()
    assert [(f["kind"], f["start"], f["end"]) for f in all_finds(f"ab {packed}")] == [("decoded_assign", 3, 3 + len(packed))]


def test_a_repeated_run_is_reported_at_every_place():
    text = f"first: {CODED}\nsecond: {CODED}\n"
    run = CODED.rstrip("=")
    starts = [text.index(run), text.rindex(run)]
    assert [(f["kind"], f["start"], f["end"]) for f in all_finds(text)] == [("decoded_assign", s, s + len(run)) for s in starts]


@pytest.mark.parametrize(
    "data",
    [
        b"\xef\xbb\xbf" + PLAIN.encode(),
        b"\xff\x00\x01 " + PLAIN.encode() + b"\x00\x00\x00",
        "größe ".encode("latin-1") + PLAIN.encode(),
        f"Я {PLAIN} ".encode("utf-16"),
        f"Я {PLAIN} ".encode("utf-16-be"),
        PLAIN.encode("utf-32"),
    ],
)
def test_coded_data_need_not_be_clean_text(data):
    # Data with made-up binary parts around the invented credential.
    for packed in (data, gzip.compress(data)):
        text = f"x {base64.b64encode(packed).decode()} y"
        assert [f["kind"] for f in all_finds(text)] == ["decoded_assign"]


@pytest.mark.parametrize("line_break", ["\n", "\r\n", "\n    ", "\\n"])
def test_wrapped_base64_is_joined(line_break):
    rng = random.Random(3)
    noise = " ".join(str(rng.random()) for _ in range(20))
    for data in (gzip.compress(f"{noise} {PLAIN}".encode()), f"{'long ago ' * 5}{PLAIN} {noise}".encode()):
        coded = base64.b64encode(data).decode()
        text = f"key:{line_break}{line_break.join(coded[i : i + 76] for i in range(0, len(coded), 76))}\nend of it"
        (find,) = all_finds(text)
        assert find["kind"] == "decoded_assign"
        assert line_break in text[find["start"] : find["end"]]


def test_separate_runs_on_lines_of_their_own_are_each_reported():
    run = base64.b64encode(b"secret=hunter2222 ").decode()
    finds = {(f["start"], f["end"]) for f in all_finds(f"{run}\n{run}")}
    assert len(finds) == 2


def test_column(spark):
    rows = [*odd_texts(), (40, PLAIN), (41, PLAIN)]
    found = {r.doc_id: r.hits for r in documents(spark, rows).withColumn("hits", find_secrets("text")).collect()}
    assert {i for i, finds in found.items() if finds} == {40, 41}


# All keys and passwords below are made up.
SECRET = "password=hunter2hunter2"


def test_all_members_of_packed_data_are_read(monkeypatch):
    packed = gzip.compress(b"nothing here ") + gzip.compress(SECRET.encode())
    text = f"see {base64.b64encode(packed).decode()} end"
    assert [f["kind"] for f in secret_scan.all_finds(text)] == ["decoded_assign"]
    # A secret that lies across two pieces of the unpacked data.
    monkeypatch.setattr(secret_scan, "PIECE", 1000)
    monkeypatch.setattr(secret_scan, "OVERLAP", 100)
    for before in (0, 985, 2990, 40_000):
        data = gzip.compress(b". " * (before // 2) + SECRET.encode() + b" ." * 700)
        found = secret_scan.all_finds(base64.b64encode(data).decode())
        assert {f["kind"] for f in found} == {"decoded_assign"}


@pytest.mark.parametrize("chain", ["%" + "25" * 100_000 + "41", "\\" + "u005c" * 40_000 + "u0041", "&" + "#38;" * 50_000 + "#65;"])
def test_long_chains_of_escapes_take_one_step(chain):
    start = time.process_time()
    finds = secret_scan.all_finds(f"AKI{chain}ABCDEFGH12345678 ")
    assert [(f["kind"], f["start"]) for f in finds if f["kind"] == "decoded_access"] == [("decoded_access", 0)]
    assert time.process_time() - start < 20
