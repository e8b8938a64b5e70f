"""Collocations and the summaries behind them, against plain counts of texts made up here."""

import random
import re
from collections import Counter

import numpy as np
import pytest

from fxflow.llm.collocations import collocations
from fxflow.llm.frequent_items import Summary, counted


def test_summaries_keep_every_frequent_item():
    rng = np.random.default_rng(1)
    for threshold in (5, 40, 400):
        items = np.concatenate([rng.zipf(1.3, 20_000) % 5000, np.repeat(7777, threshold)])
        rng.shuffle(items)
        summary = Summary(len(items), threshold)
        for block in np.array_split(items, 23):
            summary.merge(*counted(block))
        assert len(summary._keys) <= len(items) / threshold + 1
        frequent = {k for k, n in Counter(items.tolist()).items() if n >= threshold}
        assert 7777 in frequent and frequent <= set(summary.frequent().tolist())


def _plain(rows, min_count, max_words, top):
    counts, totals = Counter(), Counter()
    for lang, text in rows:
        lang = lang or "und"
        lowered = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split("[.,;:!?\n-\r]", lowered):
            words = re.findall("[^ \t]+", piece)
            totals[lang] += len(words)
            for k in range(1, max_words + 1):
                counts.update((lang, *words[i:i + k]) for i in range(len(words) - k + 1))
    known = {p: a for p, a in counts.items() if len(p) > 2 and a >= min_count}
    found = []
    for phrase, a in known.items():
        lang, *words = phrase
        if any(q[0] == lang and len(q) > len(phrase) and b >= a
               and any(list(q[i:i + len(words)]) == words for i in range(1, len(q))) for q, b in known.items()):
            continue
        score, k = min((1000 * a * totals[lang] // (counts[phrase[:k + 1]] * counts[(lang, *phrase[k + 1:])]), k)
                       for k in range(1, len(words)))
        found.append((lang, -score, -a, " ".join(words).encode(), counts[phrase[:k + 1]], counts[(lang, *phrase[k + 1:])]))
    out, ranks = [], Counter()
    for lang, score, a, phrase, l, r in sorted(found):
        ranks[lang] += 1
        if ranks[lang] <= top:
            out.append((lang, ranks[lang], phrase.decode(), -a, l, r, totals[lang], -score))
    return out


@pytest.mark.parametrize("min_count, top", [(3, 2000), (12, 5)])
def test_collocations_equal_plain_counts(spark, min_count, top):
    rng = random.Random(min_count)
    words = ["New", "york", "É", "é", "the", "of", "a\x1cb", "漢字", "\x00", "city", "x" * 60, "und", " "]
    phrases = ["new York city", "state of the ART", "the  of\tthe", "the the the the the the"]
    rows = []
    for _ in range(250):
        text = "".join(rng.choice([*words, *phrases]) + rng.choice([" ", " ", " ", "\t", ", ", ".", "\x0b", "\r\n", "  "])
                       for _ in range(rng.randrange(40)))
        rows.append((rng.choice(["en", "en", "de", None, "und"]), text))
    rows += [("en", None), ("en", ""), ("fr", " . "), *rows[:30]]
    docs = spark.createDataFrame([(lang, t, "x", 1) for lang, t in rows], "lang string, text string, phrase string, n int").repartition(6)
    got = collocations(docs, min_count, top=top).collect()
    want = _plain(rows, min_count, 5, top)
    assert len(want) > 10
    assert sorted(map(tuple, got)) == sorted(want)


def test_empty_tables_have_no_collocations(spark):
    assert collocations(spark.createDataFrame([], "lang string, text string")).count() == 0
    assert collocations(spark.createDataFrame([(None, None)], "lang string, text string")).count() == 0
