"""Join documents whose sets of word 5-grams overlap by three quarters.

1. Documents with equal sets form a class, compared once.
2. A class can only have a similar partner if at least three quarters of its n-grams
   occur in some other class. Counting that on the half of all n-grams with the lower
   hashes already rules out nearly every unique document.
3. The n-grams of the remaining sets are put in one global order, rarest first. Two
   similar sets must share one of their first few, so sets that do not are never
   compared. Chains of such shared n-grams give blocks of sets.
4. Inside a block the ordered sets go into a prefix tree, and each looks for similar
   sets in it. Large blocks are split.

The result is exact: each step only leaves out pairs that cannot reach the threshold,
or pairs whose documents are already linked through others.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from petroframe.llm import words
from petroframe.llm.components import components
from petroframe.llm.prefix_tree import PrefixTree
from petroframe.llm.tables import stored

N = 5
#: n-grams in a bucket of the shared-n-gram count, about.
BUCKET_NGRAMS = 2_000_000
#: n-grams in one prefix tree, about.
BLOCK_NGRAMS = 500_000

_KEY_BITS = np.uint64(52)  # an n-gram's hash; the rest of a sort key tells texts apart
_KEY = np.uint64((1 << 52) - 1)
_HALF = np.uint64(1 << 51)

#: Bytes sent of an n-gram. A bucket holds a range of at most an eighth of the lower half, so they tell its n-grams apart.
_SENT = 6
_LEAST_BUCKETS = 8

_CLASSES = "doc_id long, n long, low long, class long, other long"
_COUNTED = "bucket int, classes binary, sizes binary, known binary, ngrams binary"


def _sets(texts: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Each text's distinct n-grams, ascending: first text's number, all sets in a row, their sizes.

    A text of fewer words is one n-gram, one without words has an empty set.
    """
    for at, chunk in words.chunks(texts, words.SPACED):
        hashes, counts = chunk.hashes, chunk.counts
        text = np.repeat(np.arange(len(counts), dtype=np.uint64), counts)
        ngrams = words.runs(hashes, N)
        whole = text[: len(ngrams)] == text[N - 1 :] if len(ngrams) else np.zeros(0, bool)
        keys = [(text[: len(ngrams)][whole] << _KEY_BITS) | (ngrams[whole] >> np.uint64(12))]
        for n in range(1, N):
            short = np.flatnonzero(counts == n)
            if len(short):
                own = words.runs(hashes, n)[chunk.first[short]]
                keys.append((short.astype(np.uint64) << _KEY_BITS) | (own >> np.uint64(12)))
        keys = np.unique(np.concatenate(keys))
        yield at, keys & _KEY, np.bincount((keys >> _KEY_BITS).astype(np.int64), minlength=len(counts))


def _sums(values: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    total = np.concatenate([np.zeros(1, values.dtype), np.cumsum(values, dtype=values.dtype)])
    ends = np.cumsum(sizes)
    return total[ends] - total[ends - sizes]


def _fingerprints(ngrams: np.ndarray, sizes: np.ndarray, salt: int) -> np.ndarray:
    """Equal for equal sets."""
    return words.mix(_sums(words.mix(ngrams + np.uint64(salt)), sizes) + sizes.astype(np.uint64))


def _classify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for at, ngrams, sizes in _sets(batch.column("text")):
            low = _sums((ngrams < _HALF).astype(np.int64), sizes)
            marks = [pa.array(_fingerprints(ngrams, sizes, salt).view(np.int64)) for salt in (1, 2)]
            ids = batch.column("doc_id").slice(at, len(sizes)).cast(pa.int64())
            yield pa.RecordBatch.from_arrays([ids, pa.array(sizes), pa.array(low), *marks], ["doc_id", "n", "low", "class", "other"])


def _deal_ngrams(buckets: int):
    """Send the lower half of all n-grams to buckets, packed.

    An n-gram that several classes of a batch hold is known to be shared. It is sent
    once without a class, so one that a large part of all documents hold never piles up.
    """

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in chain.from_iterable(map(words.slices, batches)):
            parts = [(ngrams, sizes, _fingerprints(ngrams, sizes, 1)) for _, ngrams, sizes in _sets(batch.column("text"))]
            if not parts:
                continue
            ngrams, sizes, classes = (np.concatenate(x) for x in zip(*parts, strict=True))
            first = np.zeros(len(classes), bool)
            first[np.unique(classes, return_index=True)[1]] = True
            owner = np.repeat(np.arange(len(classes)), sizes)
            keep = first[owner] & (ngrams < _HALF)
            ngrams, owner = ngrams[keep], owner[keep]
            order = np.argsort(ngrams, kind="stable")
            ngrams, owner = ngrams[order], owner[order]
            new = np.ones(len(ngrams), bool)
            new[1:] = ngrams[1:] != ngrams[:-1]
            again = ~new
            again[:-1] |= ~new[1:]
            bucket = ((ngrams >> np.uint64(20)) * np.uint64(buckets) >> np.uint64(31)).astype(np.int64)
            nobody = len(classes)  # holds what several classes of these documents share
            holder = bucket * (nobody + 1) + owner
            shared, witness = holder[again], bucket[again & new] * (nobody + 1) + nobody
            single = np.concatenate([holder[~again], witness])
            order = np.argsort(single, kind="stable")
            tokens = np.concatenate([ngrams[~again], ngrams[again & new]])[order]
            pairs = np.unique(np.concatenate([single, shared]))
            sizes, known = (np.bincount(np.searchsorted(pairs, x), minlength=len(pairs)).astype(np.uint32) for x in (single, shared))
            of, first_pair = np.unique(pairs // (nobody + 1), return_index=True)
            ends = np.append(first_pair, len(pairs))
            sent = np.concatenate([[0], np.cumsum(sizes)])[ends]
            names = np.append(classes, np.uint64(0))[pairs % (nobody + 1)]
            packed = np.ascontiguousarray(tokens.view(np.uint8).reshape(-1, 8)[:, :_SENT])
            yield pa.RecordBatch.from_arrays(
                [pa.array(of.astype(np.int32)), *[words.packed(values, at) for values, at in ((names, ends), (sizes, ends), (known, ends), (packed, sent))]],
                ["bucket", "classes", "sizes", "known", "ngrams"])

    return deal


def _count_shared(rows: pa.Table) -> pa.Table:
    """For each class, how many of its n-grams in this bucket another class holds too."""
    classes, sizes, known, raw = (
        np.frombuffer(b"".join(rows.column(c).to_pylist()), kind)
        for c, kind in (("classes", np.uint64), ("sizes", np.uint32), ("known", np.uint32), ("ngrams", np.uint8)))
    ngrams = np.zeros((len(raw) // _SENT, 8), np.uint8)
    ngrams[:, :_SENT] = raw.reshape(-1, _SENT)
    ngrams = ngrams.view(np.uint64).ravel()
    names, number = np.unique(classes, return_inverse=True)
    holder = np.repeat(number, sizes)
    order = np.lexsort((holder, ngrams))
    ngrams, holder = ngrams[order], holder[order]
    same = ngrams[1:] == ngrams[:-1]
    # A class in several batches holds an n-gram once; entries without a class always count as another one.
    other = same & ((holder[1:] != holder[:-1]) | (names[holder[1:]] == 0))
    start = np.flatnonzero(np.concatenate([[True], ~same])) if len(ngrams) else np.zeros(0, np.int64)
    run = np.repeat(np.arange(len(start)), np.diff(np.append(start, len(ngrams))))
    shared = np.bincount(run[1:][other], minlength=len(start)) > 0
    once = np.ones(len(ngrams), bool)
    once[1:] = ~same | (holder[1:] != holder[:-1])
    count = np.bincount(holder[shared[run] & once], minlength=len(names))
    local = np.zeros(len(names), np.int64)
    np.maximum.at(local, number, known.astype(np.int64))
    count = count + local
    found = np.flatnonzero((count > 0) & (names != 0))
    return pa.table({"class": names[found].view(np.int64), "shared": count[found].astype(np.int64)})


def _possible(classes: DataFrame, docs: DataFrame) -> DataFrame:
    """Classes that may have a similar partner, by their smallest doc_id."""
    reps = classes.where("n > 0").groupBy("class", "other", "n", "low").agg(F.min("doc_id").alias("id"))
    total = classes.agg(F.sum("low")).first()[0] or 0
    buckets = max(_LEAST_BUCKETS, docs.sparkSession.sparkContext.defaultParallelism, total // BUCKET_NGRAMS + 1)
    dealt = docs.select("text").mapInArrow(_deal_ngrams(buckets), _COUNTED)
    shared = dealt.groupBy("bucket").applyInArrow(_count_shared, "class long, shared long")
    shared = shared.groupBy("class").agg(F.sum("shared").alias("shared"))
    spare = F.floor(F.col("n") / 4)  # n-grams that a similar partner may lack
    return reps.join(shared, "class", "left").where(F.coalesce("shared", F.lit(0)) >= F.col("low") - spare).select("id")


def _list_sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for at, ngrams, sizes in _sets(batch.column("text")):
            ends = pa.array(np.concatenate([[0], np.cumsum(sizes)]).astype(np.int32))
            lists = pa.ListArray.from_arrays(ends, pa.array(ngrams.view(np.int64)))
            yield pa.RecordBatch.from_arrays([batch.column("id").slice(at, len(sizes)), lists], ["id", "ngrams"])


def _ordered(sets: DataFrame) -> DataFrame:
    """Each set's shared n-grams, rarest first, as sort keys; its size; and the prefix that a partner must share.

    A key is the number of sets with the n-gram, up to 2047, above the n-gram's hash.
    """
    each = sets.select("id", F.size("ngrams").alias("size"), F.explode("ngrams").alias("ngram"))
    counts = each.groupBy("ngram").agg(F.count("*").alias("sets")).where("sets > 1")
    key = F.shiftleft(F.least("sets", F.lit(2047)), 52) + F.col("ngram")
    keys = F.array_sort(F.collect_list(key))
    by_set = each.join(counts, "ngram").groupBy("id", "size").agg(keys.alias("keys"))
    prefix = F.floor(F.col("size") / 4) + 1 - (F.col("size") - F.size("keys"))
    return by_set.where(prefix > 0).withColumn("prefix", F.slice("keys", F.lit(1), prefix.cast("int")))


def _link_block(rows: pa.Table) -> pa.Table:
    """Link each probing set with one similar set of every group it touches in this block.

    Rows with the same `group` are known to be connected.
    """
    ids, sizes = rows.column("id").to_numpy(), rows.column("size").to_numpy()
    probes = rows.column("probe").to_numpy(zero_copy_only=False).astype(bool)
    keys = rows.column("keys").combine_chunks()
    ends, flat = keys.offsets.to_numpy(), keys.values.to_numpy()
    _, first, number = np.unique(rows.column("group").to_numpy(), return_index=True, return_inverse=True)
    group = first[number].tolist()

    def root(row: int) -> int:
        while group[row] != row:
            group[row] = group[group[row]]
            row = group[row]
        return row

    tree, links = PrefixTree(), []
    # Sets that do not probe come first, so that every probing set meets them and the probing ones before it.
    for row in np.lexsort((sizes, probes)).tolist():
        own, size = flat[ends[row] : ends[row + 1]], int(sizes[row])
        if probes[row]:
            for other in tree.similar(own, size, sizes, lambda other, row=row: root(other) == root(row)):
                group[root(other)] = root(row)
                links.append((ids[row], ids[other]))
        tree.add(row, own, size)
    a, b = zip(*links, strict=True) if links else ((), ())
    return pa.table({"a": pa.array(a, pa.int64()), "b": pa.array(b, pa.int64())})


def _links(sets: DataFrame) -> DataFrame:
    """Links between similar sets, enough to connect every group of them."""
    prefixes = sets.select("id", F.explode("prefix").alias("key"))
    leaders = prefixes.groupBy("key").agg(F.min("id").alias("leader"))
    touching = prefixes.join(leaders, "key").select(F.col("id").alias("a"), F.col("leader").alias("b"))
    blocks = components(touching).withColumnRenamed("node", "id")
    members = sets.select("id", "size", "keys").join(blocks, "id")
    parts = members.groupBy("component").agg(F.ceil(F.sum(F.size("keys")) / BLOCK_NGRAMS).alias("parts"))
    members = stored(
        members.join(parts, "component").withColumn("part", F.pmod(F.xxhash64("id"), F.col("parts"))), "ngram-blocks")
    # The smallest set id of a split block visits every part, so that groups found apart meet.
    visits = members.where((F.col("id") == F.col("component")) & (F.col("parts") > 1)).withColumn(
        "part", F.explode(F.filter(F.sequence(F.lit(0), F.col("parts") - 1), lambda p: p != F.col("part"))))
    columns = ["component", "part", "id", "size", "keys"]
    inside = members.select(*columns).union(visits.select(*columns)).withColumns({"group": F.col("id"), "probe": F.lit(True)})
    found = stored(inside.groupBy("component", "part").applyInArrow(_link_block, "a long, b long"), "ngram-links")
    split = members.where("parts > 1")
    if split.isEmpty():
        return found
    # Sets of a split block outside its largest group may still have partners in other parts.
    groups = components(found).select(F.col("node").alias("id"), F.col("component").alias("group"))
    grouped = split.join(groups, "id", "left").withColumn("group", F.coalesce("group", "id"))
    sizes = grouped.groupBy("component", "group").agg(F.count("*").alias("sets"))
    largest = sizes.groupBy("component").agg(F.max(F.struct("sets", "group"))["group"].alias("main"))
    minor = stored(grouped.join(largest, "component").where("group != main"), "ngram-minor")
    fields = ["component", "part", "asked", "id", "size", "keys", "group", "probe"]
    asking = minor.withColumns({"asked": F.explode(F.sequence(F.lit(0), F.col("parts") - 1)), "probe": F.lit(True)})
    visited = asking.select("component", "part", "asked").distinct()
    answering = grouped.withColumnRenamed("part", "asked").withColumn("probe", F.lit(False)).join(visited, ["component", "asked"])
    both = asking.select(*fields).union(answering.select(*fields))
    crossing = both.groupBy("component", "part", "asked").applyInArrow(_link_block, "a long, b long")
    return stored(found.union(crossing), "ngram-links")


def similar_documents(docs: DataFrame) -> DataFrame:
    """Group documents that links of Jaccard similarity 0.75 or more connect.

    Takes doc_id and text. Returns one row per input row: doc_id, n_shingles and
    component_id, the smallest doc_id reachable. Texts without words link with
    nothing. Rows that share a doc_id count as one document. A null doc_id links with
    nothing unless its text has copies.
    """
    docs = docs.select("doc_id", "text")
    classes = stored(docs.mapInArrow(_classify, _CLASSES), "ngram-classes")
    possible = stored(_possible(classes, docs), "ngram-possible")
    texts = docs.join(possible.distinct(), F.col("doc_id") == F.col("id")).select("id", "text")
    sets = stored(texts.mapInArrow(_list_sets, "id long, ngrams array<long>"), "ngram-sets")
    groups = components(_links(stored(_ordered(sets), "ngram-order")))
    same = ["class", "other", "n"]
    reps = classes.where("n > 0").groupBy(same).agg(F.min("doc_id").alias("rep"))
    named = reps.join(groups, F.col("rep") == F.col("node"), "left").select(*same, F.coalesce("component", "rep").alias("component"))
    return classes.join(named, same, "left").select(
        "doc_id", F.col("n").alias("n_shingles"), F.coalesce("component", "doc_id").alias("component_id"))
