"""Importance resampling against a plain version on small made-up texts."""

import hashlib
import math
import re
import zlib
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from petroframe.llm import resampling
from tests.llm.corpus import DOCS, lower, odd_texts, prose

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def runs(text, n):
    found = WORD.findall(lower(text))
    return [" ".join(found[i : i + k]) for k in range(1, n + 1) for i in range(len(found) - k + 1)]


def expected(texts, target, n, buckets, percent, least):
    def count(rows):
        return Counter(zlib.crc32(run.encode()) % buckets for text in rows for run in runs(text, n))

    s, t = count(texts.values()), count(target)
    size, target_size = sum(s.values()), sum(t.values())

    def gain(b):
        return math.floor(1000 * math.log((t[b] + 1) * (size + buckets) / ((s[b] + 1) * (target_size + buckets))))

    out = {}
    for doc_id, text in texts.items():
        own = runs(text, n)
        weight = sum(gain(zlib.crc32(run.encode()) % buckets) for run in own)
        h = int(hashlib.sha256(f"2024:{doc_id}".encode()).hexdigest()[:8], 16)
        out[doc_id] = [len(own), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 4294967296))), None]
    able = sorted((d for d, text in texts.items() if len(runs(text, 1)) >= least), key=lambda d: (-out[d][2], d))
    for rank, doc_id in enumerate(able[: percent * len(able) // 100], 1):
        out[doc_id][3] = rank
    return out


@pytest.mark.parametrize(("n", "buckets", "scanned"), [(1, 10_000, 4 << 20), (3, 100_000, 4 << 20), (2, 50, (1 << 16) + 300)])
def test_resample(spark, monkeypatch, n, buckets, scanned):
    monkeypatch.setattr(resampling, "SCANNED", scanned)
    target = [prose(3, 40), "Wells, wells & WELLS: été 2024!", None]
    texts = dict(enumerate([*odd_texts(), *(prose(k, 5 + 4 * k) for k in range(30)), target[0] * 2, target[1] * 9, "\0a\x7fb " * 20]))
    docs = spark.createDataFrame([(d, text, "en", "s", 0) for d, text in texts.items()], DOCS).repartition(3)
    docs = docs.withColumns({name: F.lit("x") for name in ("key", "buckets", "rank", "short")})
    found = resampling.resample(docs, spark.createDataFrame([(text,) for text in target], "text string"), n, 40, buckets=buckets).collect()
    assert {r[0]: list(r[1:]) for r in found} == expected(texts, target, n, buckets, 40, 20)


def test_crc_of_joined_strings():
    parts = [b"", b"a", b" well", bytes(range(256)) * 5, b"x" * 70_000]
    first = np.array([zlib.crc32(p) for p in parts], np.uint32)
    for second in parts:
        joined = resampling.joined_crc(first, np.full(5, zlib.crc32(second), np.uint32), np.full(5, len(second)))
        assert joined.tolist() == [zlib.crc32(p + second) for p in parts]


def test_repeated_rows_and_empty_tables(spark):
    docs = spark.createDataFrame([(1, prose(1, 30)), (1, prose(1, 30)), (None, prose(2, 30)), (3, None)], "doc_id long, text string")
    target = docs.select("text")
    found = resampling.resample(docs, target, percent=100).collect()
    assert sorted(r["rank"] for r in found if r["rank"]) == [1, 2, 3] and len(found) == 4
    assert resampling.resample(docs.where("false"), target).count() == 0
    assert resampling.resample(docs, target.where("false")).count() == 4
