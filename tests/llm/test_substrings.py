"""Deletion of repeated text against a brute-force version on small made-up documents."""

import pytest
from pyspark.sql import functions as F

from petroframe.llm import substrings
from tests.llm.corpus import SPACED, odd_texts, prose


def expected(rows, least):
    """n_words, n_removed and the words that are left, for each row."""
    own = [SPACED.findall(text or "") for _, text in rows]
    first = {}
    ids = [-(1 << 63) if doc_id is None else doc_id for doc_id, _ in rows]
    for doc_id, found in zip(ids, own, strict=True):
        for i in range(len(found) - least + 1):
            window = tuple(found[i : i + least])
            first[window] = min(first.get(window, doc_id), doc_id)
    out = []
    for doc_id, found in zip(ids, own, strict=True):
        gone = set()
        for i in range(len(found) - least + 1):
            if first[tuple(found[i : i + least])] < doc_id:
                gone.update(range(i, i + least))
        out.append((len(found), len(gone), [word for k, word in enumerate(found) if k not in gone]))
    return out


def made_up_rows():
    whole, other = prose(1, 140), prose(2, 90)
    part = " ".join(whole.split()[30:85])
    texts = [
        *odd_texts(), f"{other} {whole}", whole, f"{prose(3, 20)}\n\n{part}\t{prose(4, 9)}", part.upper(), part + " " + part,
        "again and " * 90, "again and " * 60, " ".join(whole.split()[:49]), " ".join(whole.split()[:50]),
        " ".join(whole.split()[:70] + other.split()[20:80] + whole.split()[60:]), f"  {whole.replace(' ', '  ')} end", prose(5, 300)]
    rows = [(100 - 3 * k if k % 2 else 3 * k, text) for k, text in enumerate(texts)]
    return [*rows, rows[10], (rows[10][0], part), (None, part), (None, whole)]


@pytest.mark.parametrize("least", [50, 7, 120])
def test_repeated_text(spark, least):
    rows = made_up_rows()
    table = spark.createDataFrame([(*row, "x", "x") for row in rows], "doc_id long, text string, places string, copy string")
    found = substrings.delete_repeated_text(table.repartition(3), least).collect()
    got = [(r["doc_id"], r["n_words"], r["n_removed"], SPACED.findall(r["text"] or "")) for r in found]
    want = [(doc_id, *row) for (doc_id, _), row in zip(rows, expected(rows, least), strict=True)]
    assert sorted(got, key=repr) == sorted(want, key=repr)
    assert sum(r["n_removed"] > 0 for r in found) >= 5


def test_text_without_repeats_is_unchanged(spark):
    texts = [None, "", "  a \n b ", prose(8, 200) + "\n"]
    table = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    assert [r["text"] for r in substrings.delete_repeated_text(table).orderBy("doc_id").collect()] == texts
    assert substrings.delete_repeated_text(table.where(F.lit(False))).count() == 0


def test_levels_double():
    assert (substrings._levels(50), substrings._levels(200), substrings._levels(7)) == ([25, 50], [25, 50, 100, 200], [7])
