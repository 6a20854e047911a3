"""Spelling variants against comparing all words, on a vocabulary made up for the test."""

import random

import pytest

from marketlens.llm import spelling


def _one_edit(a, b):
    if len(a) > len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    return len(b) - len(a) == 1 and any(b[:i] + b[i + 1 :] == a for i in range(len(b)))


@pytest.mark.parametrize("limit", [10, 2000])
def test_forms_are_those_of_comparing_all_words(spark, monkeypatch, limit):
    monkeypatch.setattr(spelling, "GROUP_WORDS", limit)
    monkeypatch.setattr(spelling, "LIST_LETTERS", 50 * limit)
    draw = random.Random(4)
    words = {"aaaaaa": 50, "aaaaaaa": 9, "aaaaa": 9, "日本語日本語": 8, "日本語日本": 2, "y" * 400: 3, "y" * 401: 9}
    for _ in range(500):
        word = "".join(draw.choices("abcé", k=draw.randint(5, 9)))
        words.setdefault(word, draw.randint(3, 60))
    near = {a: [b for b in words if _one_edit(a, b)] for a in words}
    forms = {}
    for word, others in near.items():
        best = min(others, key=lambda other: (-words[other], other), default=None)
        if best and words[best] >= 2 * words[word]:
            forms[word] = best

    def root(word):
        return root(forms[word]) if word in forms else word

    found = spelling.spelling_variants(spark.createDataFrame(list(words.items()), "word string, n long"))
    assert {tuple(row) for row in found.collect()} == {
        (word, forms.get(word), root(word), n, len(near[word]), words.get(forms.get(word))) for word, n in words.items()}


def test_words_are_counted_over_all_texts(spark, monkeypatch):
    monkeypatch.setattr(spelling, "HELD_WORDS", 2)
    texts = ["Hello hello, HELLO!", None, "", "hellos world", "Élan-élan élané 日hello日", "wörld's " * 3, "short " * 2]
    counted = spelling.count_words(spark.createDataFrame([(text,) for text in texts], "text string"))
    assert {tuple(row) for row in counted.collect()} == {("hello", 4), ("wörld", 3)}
    assert spelling.spelling_variants(counted.where("n > 99")).isEmpty()
