"""Benchmark passages against a plain search, and keys at the edge of what counts as random; all texts are made up."""

from __future__ import annotations

import random
import tracemalloc
from collections import Counter

import pyarrow as pa

from moodscope.llm.credentials import find_credentials
from moodscope.llm.decontaminate import BenchmarkIndex

SECRET = "aq" * 30 + "Zx81Qp4m"  # made up: its first capital and digit come after sixty small letters


def _plain(text, item):
    """The greatest similarity of any window of the text to the item, or None if it is too small."""
    words, wanted = text.split(), item.split()
    size = min(5, len(wanted))
    if not wanted or len(words) < size or (size < 3 and words != wanted):
        return None

    def bag(part):
        return Counter(tuple(part[k : k + size]) for k in range(len(part) - size + 1))

    target, best = bag(wanted), 0.0
    for k in range(max(1, len(words) - len(wanted) + 1)):
        mine = bag(words[k : k + len(wanted)])
        best = max(best, (mine & target).total() / (mine | target).total())
    return round(best, 6) if best >= (0.8 if size == 5 else 1.0) else None


def test_passages_equal_a_plain_search():
    random.seed(12)
    vocabulary = [f"w{k}" for k in range(40)]
    items = [" ".join(random.choices(vocabulary, k=random.choice([1, 2, 3, 4, 5, 6, 9, 30, 60]))) for _ in range(60)] + ["who wrote hamlet", ""]
    texts = ["they asked who wrote Hamlet and when", "who wrote", ""]
    for _ in range(300):
        words = random.choices(vocabulary, k=random.randint(0, 80))
        passage = random.choice(items).split()
        if passage and random.random() < 0.5:
            passage[random.randrange(len(passage))] = random.choice(vocabulary)
        at = random.randint(0, len(words))
        texts.append(" ".join(words[:at] + passage + words[at:]))
    found = BenchmarkIndex(items).search(pa.array(texts))
    for text, leaks in zip(texts, found):
        expected = {k: s for k, item in enumerate(items) if (s := _plain(text.lower(), item)) is not None}
        assert {leak["item"]: round(leak["similarity"], 6) for leak in leaks} == expected, text
    assert found[0] == [{"item": 60, "similarity": 1.0, "first_word": 2}]


def test_a_long_text_with_passages_at_both_ends_needs_little_memory():
    item = " ".join(f"q{k}" for k in range(40))
    text = pa.array([f"{item} {'filler words go on and on ' * 40_000}{item}"])
    index = BenchmarkIndex([item])
    tracemalloc.start()
    assert [leak["first_word"] for leak in index.search(text)[0]] == [0]
    assert tracemalloc.get_traced_memory()[1] < 120 * len(text[0].as_py())
    tracemalloc.stop()


def test_keys_are_found_wherever_their_characters_stand_and_paths_are_not(spark):
    texts = [f"key {SECRET} end", "see src/main/java/App2Controller/Test now", "https://example.org/blog/2024/Some-long-title", "a/Zx81+Qp4mWv7/Lk2Rt9Bn3"]
    documents = spark.createDataFrame([(k, t, "s") for k, t in enumerate(texts)], "doc_id long, text string, source string")
    found = {r.doc_id: r.spans for r in find_credentials(documents).collect()}
    assert found == {0: f"random:4:{4 + len(SECRET)}", 1: "", 2: "", 3: "random:0:24"}
