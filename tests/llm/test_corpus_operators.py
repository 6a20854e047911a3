"""Corpus operators against brute-force versions on small rows made up for the tests."""

import hashlib
import os
import random
import re
import tracemalloc
import zlib
from collections import Counter, defaultdict
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer
from marketlens.llm import (
    curve_packing, decontamination, html_text, jaccard_join, license_scan, license_templates, line_quality,
    repeated_bytes, secret_scan, toxicity,
)

WORD = re.compile("[^\x20\x09-\x0D]+")
SCHEMA = "doc_id long, text string"
ODD = [(900, None), (901, ""), (902, " \n "), (903, "a b"), (904, "A  b"), (905, "one " * 3000)]


@pytest.fixture(scope="module")
def texts():
    """Near copies: texts drawn from a few bases with up to three words changed."""
    draw = random.Random(3)
    vocabulary = ["".join(draw.choices("abcdefgh", k=4)) for _ in range(60)]
    bases = [draw.choices(vocabulary, k=draw.randint(3, 60)) for _ in range(20)]
    rows = []
    for i in range(150):
        words = list(draw.choice(bases))
        for _ in range(draw.choice([0, 0, 1, 2, 3])):
            words[draw.randrange(len(words))] = draw.choice(vocabulary)
        rows.append((i * 7 % 151, draw.choice([" ", "\n", "  "]).join(words)))
    return rows + ODD


@pytest.fixture(scope="module")
def documents(spark, texts):
    return spark.createDataFrame(texts, SCHEMA)


def _shingles(text):
    words = WORD.findall((text or "").lower())
    return {tuple(words[i : i + 5]) for i in range(max(len(words) - 4, 1))} if words else set()


def test_near_copies_are_the_components_of_all_pairs(documents, texts, monkeypatch):
    monkeypatch.setattr(jaccard_join, "CROWD", 5)
    sets = {i: _shingles(text) for i, text in texts}
    component = {i: i for i in sets}
    for a, b in combinations(sorted(sets), 2):
        if sets[a] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
            low, high = sorted((component[a], component[b]))
            component = {i: low if c == high else c for i, c in component.items()}
    found = {row["doc_id"]: (row["n_shingles"], row["component_id"]) for row in jaccard_join.near_copies(documents).collect()}
    assert found == {i: (len(sets[i]), component[i]) for i in sets}


def test_repeated_bytes_match_every_window(documents, texts):
    data = {i: (text or "").encode() for i, text in texts}
    first = {}
    for i in sorted(data):
        for p in range(len(data[i]) - 49):
            first.setdefault(data[i][p : p + 50], i)
    for row in repeated_bytes.find_repeated_bytes(documents).collect():
        text = data[row["doc_id"]]
        marks = bytearray(len(text))
        for p in range(len(text) - 49):
            if first[text[p : p + 50]] < row["doc_id"]:
                marks[p : p + 50] = b"\1" * 50
        kept = bytes(c for c, mark in zip(text, marks) if not mark)
        spans = len([run for run in bytes(marks).split(b"\0") if run])
        assert tuple(row)[1:] == (len(text), sum(marks), spans, hashlib.sha256(kept).hexdigest())


@pytest.mark.parametrize("crowd", [3, 20_000])
def test_repeated_bytes_of_copies_and_common_passages(spark, monkeypatch, crowd):
    """Whole copies, a passage in every text, periodic text, repeated ids and a missing id, all made up for the test."""
    monkeypatch.setattr(repeated_bytes, "CROWD", crowd)
    draw = random.Random(5)
    passage = "".join(draw.choices("abcdefgh ", k=120))
    rows = [(i, "".join(draw.choices("ijklmn ", k=70)) + passage + "".join(draw.choices("opqrs ", k=70))) for i in range(40)]
    rows += [(i + 50, rows[i % 7][1]) for i in range(30)] + [(90, "ab" * 400), (91, "x" + "ba" * 100), (92, "short"), (93, "short")]
    rows += [(5, rows[6][1]), (None, rows[3][1]), (None, "yz" * 60), (None, "zy" * 60)]
    order = {i: i if i is not None else 1000 for i, _ in rows}
    first = {}
    for i, text in sorted(rows, key=lambda row: order[row[0]]):
        for p in range(len(text) - 49):
            first.setdefault(text[p : p + 50], order[i])
    expected = Counter()
    for i, text in rows:
        marks = bytearray(len(text))
        for p in range(len(text) - 49):
            if first[text[p : p + 50]] < order[i]:
                marks[p : p + 50] = b"\1" * 50
        kept = bytes(c for c, mark in zip(text.encode(), marks) if not mark)
        spans = len([run for run in bytes(marks).split(b"\0") if run])
        expected[(i, len(text), sum(marks), spans, hashlib.sha256(kept).hexdigest())] += 1
    found = repeated_bytes.find_repeated_bytes(spark.createDataFrame(rows, SCHEMA)).collect()
    assert Counter(map(tuple, found)) == expected


def test_repeated_bytes_exchange_few_rows():
    """Texts that share nothing exchange one row per run of strings, not one per position."""
    draw = random.Random(7)
    text = "".join(draw.choices("abcdefghijklmnopqrstuvwxyz", k=20_000)).encode()
    starts, counts, _ = repeated_bytes._runs(np.frombuffer(text, np.uint8), np.array([0, 12_000, 20_000]))
    assert counts.sum() == 20_000 - 2 * 49
    assert len(starts) < 20_000 / 10


def test_quality_counts(documents, texts):
    rows = {row["doc_id"]: row["measures"] for row in line_quality.judge_documents(documents).collect()}
    for i, text in texts:
        words = WORD.findall(text or "")
        windows = Counter(zip(words, words[1:], words[2:]))
        covered = {j + k for j in range(len(words) - 2) if windows[tuple(words[j : j + 3])] > 1 for k in range(3)}
        lines = [line for line in (text or "").split("\n") if WORD.search(line)]
        assert (rows[i]["n_words"], rows[i]["n_repeat_words"], rows[i]["n_dup_lines"]) == (
            len(words), len(covered), len(lines) - len(set(lines)))


def test_lines_of_symbols_and_menus_fail(spark):
    draw = random.Random(2)
    words = ["".join(draw.choices("abcdefgh", k=6)) for _ in range(120)]
    prose = [" ".join(words[i : i + 12]) for i in range(0, 120, 12)]
    texts = {
        1: ".\n".join(prose) + ".",
        2: "A heading\n\n" + "\n".join(prose) + ".",  # wrapped in the middle of sentences
        3: ".\n".join(" ".join(f"{word}###" for word in line.split()) for line in prose) + ".",  # junk made up for the test
        4: "\n".join(word.title() for word in words),
        5: "\n\n".join(word.title() for word in words),
        6: "\n".join(line.capitalize() for line in prose),
    }
    rows = line_quality.judge_documents(spark.createDataFrame(list(texts.items()), SCHEMA)).collect()
    assert {row["doc_id"] for row in rows if row["kept"]} == {1, 2}
    assert {row["doc_id"]: row["cleaned"]["text"] for row in rows}[2] == texts[2]


def test_packing_holds_every_token_once(documents, texts):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    tokenizer, pieces, sequences = Tokenizer.from_file(path), defaultdict(list), defaultdict(list)
    for row in curve_packing.pack_documents(documents, path, capacity=64).collect():
        pieces[row["doc_id"]].append(row)
        sequences[row["sequence_id"]].append(row)
    for i, text in texts:
        ids, at = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2], 0
        for row in sorted(pieces[i], key=lambda row: row["start"]):
            assert row["start"] == at and row["doc_tokens"] == len(ids)
            at += row["length"]
            assert row["ids_crc32"] == zlib.crc32(np.array(ids[row["start"] : at], "<u4").tobytes())
        assert at == len(ids)
    for rows in sequences.values():
        at = 0
        for row in sorted(rows, key=lambda row: row["offset"]):
            assert row["offset"] == at
            at += row["length"]
        assert at & (at - 1) == 0 and at <= 64


def test_edited_benchmark_items_are_found(spark):
    item = "Which of the seven northern rivers carries the most water to the sea in early spring, and why is that so?"
    edited = item.upper().replace("SEVEN", "SEVN").replace(", AND", "\n- and")
    rows = [(1, f"Before. {edited} After."), (2, "Nothing of the kind stands here."), (3, None), (4, "")]
    benchmark = spark.createDataFrame([(7, item), (8, None), (9, "")], "item_id long, text string")
    found = decontamination.find_passages(spark.createDataFrame(rows, SCHEMA), benchmark)
    assert {row["doc_id"]: [p["item_id"] for p in row["passages"]] for row in found.collect()} == {1: [7], 2: [], 3: [], 4: []}


def test_secrets_and_licences(spark):
    key = "0123456789abcdef01234567"  # made up for the test
    rows = [(1, f"x token: {key} y"), (2, None), (3, "Released under the MIT License.\nMore text follows here.")]
    documents = spark.createDataFrame(rows, SCHEMA)
    found = {row["doc_id"]: [tuple(s) for s in row["secrets"]] for row in secret_scan.scan_secrets(documents).collect()}
    assert found == {1: [("assign", 2, 33), ("hex", 9, 33)], 2: [], 3: []}
    licences = {row["doc_id"]: [m["license"] for m in row["licenses"]] for row in license_scan.find_licenses(documents).collect()}
    assert licences == {1: [], 2: [], 3: ["MIT"]}


def test_licences_within_prose_and_whole_texts():
    matcher = license_scan.LicenseMatcher()

    def names(text):
        return [m["license"] for m in matcher.matches(text)]

    assert names("This dataset is released under the MIT License.") == ["MIT"]
    assert names("Text before. Released under\nthe MIT License. More words. Licensed under CC BY 4.0. And after.") == ["MIT", "CC-BY-4.0"]
    for name, text in license_templates.TEMPLATES:
        assert name in names(f"Some words stand before it. {' '.join(text.split())} Others follow."), name
    for name in ("AGPL-3.0-or-later", "LGPL-3.0-or-later", "LGPL-2.1-or-later", "EPL-2.0"):
        assert names(dict(license_templates.NOTICES)[name]) == [name]


def test_classifier_ranks_held_out_texts(spark):
    draw = random.Random(5)

    def text(toxic):
        words = ["".join(draw.choices("aeinrst", k=draw.randint(2, 7))) for _ in range(40)]
        return " ".join([*words[:20], *(["grumblefish"] if toxic else []), *words[20:]])  # an insult made up for the test

    rows = [(i, text(i % 4 == 0), int(i % 4 == 0)) for i in range(240)]
    documents = spark.createDataFrame([row[:2] for row in rows] + [(999, None)], SCHEMA)
    labels = spark.createDataFrame([(i, label) for i, _, label in rows if i < 160], "doc_id long, toxic int")
    scores = {row["doc_id"]: row["score"] for row in toxicity.train_toxicity(documents, labels).add_scores(documents).collect()}
    assert min(scores[i] for i in range(160, 240, 4)) > 0.5 > max(scores[i] for i in range(160, 240) if i % 4)
    assert 0 <= scores[999] < 0.5


def test_counting_ngrams_takes_little_memory():
    letters = np.random.default_rng(7).integers(97, 123, 1_500_000, dtype=np.uint8).tobytes().decode()
    texts = [letters[i : i + 3000] for i in range(0, len(letters), 3000)]
    batch = pa.RecordBatch.from_arrays([pa.array([i % 2 for i in range(len(texts))], pa.int32()), pa.array(texts)], ["toxic", "text"])
    tracemalloc.start()
    try:
        held = sum(np.asarray(part["clean"]).sum() + np.asarray(part["toxic"]).sum() for part in toxicity._class_counts(iter([batch])))
        peak = tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
    assert held > 4_000_000
    assert peak < 120 << 20


def test_main_text_leaves_the_surroundings_out():
    page = ('<body><nav><a href="/">Home</a></nav><div class="ad">Buy now, this is a long advert text</div><article><h1>Head</h1>'
            "<p>One &amp;\n two.<br><p>Three</article><section id=comments><p>Nice</section><footer>(c)</footer></body>")
    assert html_text.main_text(page) == "Head\n\nOne & two.\n\nThree"
    assert html_text.main_text(None) == html_text.main_text("<p>") == ""


def test_main_text_inside_a_form_or_beside_a_sidebar():
    story = "<h1>Head</h1><p>The first of two long sentences stands here.</p><p>The second one follows it, after a break.</p>"
    expected = "Head\n\nThe first of two long sentences stands here.\n\nThe second one follows it, after a break."
    around = '<nav><a href="/">Home</a></nav><div class="{}">{}</div><footer>(c) us</footer>'
    assert html_text.main_text(around.format("content has-sidebar", story)) == expected
    assert html_text.main_text(f'<form id="aspnetForm">{around.format("content", story)}</form>') == expected
    assert html_text.main_text(f'<form id="aspnetForm">{around.format("content has-sidebar", story)}</form>') == expected


def test_main_text_is_never_a_footer_or_comments():
    legal = "All rights to everything on these pages are reserved, and nothing may be copied without written consent. " * 3
    story = "<div><p>A short story.</p><p>It has two lines.</p></div>"
    assert html_text.main_text(f"{story}<footer><p>{legal}</p></footer>") == "A short story.\n\nIt has two lines."
    assert html_text.main_text(f'{story}<div id="comments"><p>{legal}</p><p>{legal}</p></div>') == "A short story.\n\nIt has two lines."
    assert html_text.main_text("<p>So <math><mi>x</mi><mo>=</mo><mn>2</mn></math> holds.</p>") == "So x=2 holds."
