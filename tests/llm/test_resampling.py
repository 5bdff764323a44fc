"""Importance resampling against a plain rendering of its definition, on small made-up rows."""

import hashlib
import math
import re
import zlib
from collections import Counter

import numpy as np
import pytest

from driftwood.llm import resampling

WORD = re.compile("[^\\x00-\\x2F\\x3A-\\x60\\x7B-\\x7F]+")
SCHEMA = "doc_id long, text string, rank string, score string"


def expected(docs, target, percent, least):
    def buckets(text):
        words = WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        runs = [" ".join(words[i:i + n]) for n in (1, 2, 3) for i in range(len(words) - n + 1)]
        return len(words), [zlib.crc32(r.encode()) % 10000 for r in runs]

    corpus, goal = Counter(), Counter()
    for _, text in docs:
        corpus.update(buckets(text)[1])
    for text in target:
        goal.update(buckets(text)[1])
    s_all, t_all = sum(corpus.values()), sum(goal.values())
    rows = []
    for doc, text in docs:
        n, own = buckets(text)
        weight = sum(math.floor(1000 * math.log((goal[b] + 1) * (s_all + 10000) / ((corpus[b] + 1) * (t_all + 10000)))) for b in own)
        h = int(hashlib.sha256(f"42:{'' if doc is None else doc}".encode()).hexdigest()[:8], 16)
        rows.append([doc, len(own), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 4294967296))), None, n])
    fit = sorted((r for r in rows if r[5] >= least), key=lambda r: (-r[3], r[0] is None, r[0] or 0))
    for rank, row in enumerate(fit[:percent * len(fit) // 100], 1):
        row[4] = rank
    return sorted((tuple(r[:5]) for r in rows), key=repr)


@pytest.fixture(scope="module")
def docs():
    words = ["Alpha", "beta", "g4mma", "été", "ÉTÉ", "x" * 70, "naïve", "zeta-9", "_", "😀", "end."]
    texts = [" ".join(words[(i * 7 + k * k) % len(words)] for k in range(i % 43)) for i in range(300)]
    odd = [None, "", " \n\t", "...", "word", "two words", "y" * 200 + " " + "z" * 64 + " a", "na " * 5000]
    return [*enumerate(texts + odd), (None, texts[40]), (None, None), (7, texts[7]), (7, texts[7]), (41, texts[41])]


@pytest.mark.parametrize("segment_rows", [15, 1_000_000])
def test_scores_and_ranks_equal_plain_definition(spark, docs, segment_rows):
    target = ["alpha beta g4mma", None, "", "naïve zeta 9 end"]
    got = resampling.resample(spark.createDataFrame([(*d, "a", "b") for d in docs], SCHEMA).repartition(5),
                              spark.createDataFrame([(t,) for t in target], "text string"), percent=30, segment_rows=segment_rows)
    assert sorted(map(tuple, got.collect()), key=repr) == expected(docs, target, 30, 20)


def test_empty_tables(spark, docs):
    none = spark.createDataFrame([], SCHEMA)
    assert resampling.resample(none, none).collect() == []
    some = resampling.resample(spark.createDataFrame([(*d, "a", "b") for d in docs], SCHEMA), none)
    assert sorted(map(tuple, some.collect()), key=repr) == expected(docs, [], 5, 20)


def test_word_of_any_length_has_its_checksum():
    words = [bytes([97 + n % 26]) * n for n in [1, 2, 62, 63, 64, 65, 300, 5]]
    data = np.frombuffer(b" ".join(words), dtype=np.uint8)
    ends = np.cumsum([len(w) + 1 for w in words]) - 1
    starts = ends - [len(w) for w in words]
    assert resampling.word_checksums(data, starts, ends).tolist() == [zlib.crc32(w) for w in words]
