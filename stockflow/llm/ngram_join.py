"""Near-duplicate documents by an exact n-gram Jaccard join.

Two sets with a high Jaccard similarity must share tokens among their rarest,
their prefixes. Prefixes follow the corpus-wide frequency of each shingle, so a
document with enough text of its own shares none and costs nothing. Documents
that do share one are joined in groups. There a document whose prefix has too
many candidates gets a longer prefix, and then that many more shared tokens are
required before sets are compared.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stockflow.llm import counts
from stockflow.llm import text as tx
from stockflow.llm.components import components
from stockflow.llm.folders import stored

#: Documents compared in one task; larger groups are split into pairs of parts.
PART = 1500
#: Shared prefix tokens required, lowest first.
MATCHES = (1, 4, 16)
#: Bytes of a shingle's hash that its frequency is counted by.
_WIDTH = 6
_SETS = "doc_id {id}, n_shingles long, set_a long, set_b long, prefix array<long>, shingles binary"


def shingle_sets(texts: pa.ChunkedArray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Distinct shingles of each text, sorted within it, and how many each has.

    A text with fewer words than ``size`` has one shingle of all its words, or
    none if it has no word.
    """
    found, sizes = [np.zeros(0, np.uint64)], [np.zeros(0, np.int64)]
    for column in texts.chunks:
        for chunk in tx.chunks(column):
            words = tx.words(chunk)
            ends = np.cumsum(words.counts)
            document = np.repeat(np.arange(chunk.size), words.counts)
            left = np.repeat(ends, words.counts) - np.arange(len(words.hashes))  # words from here to the end
            short = np.minimum(words.counts, size)[document]
            hashes = np.zeros_like(words.hashes)
            for k in range(size):
                following = np.append(words.hashes[k:], np.zeros(min(k, len(hashes)), np.uint64))
                hashes = np.where(k < short, tx.mix(hashes * np.uint64(3) + following), hashes)
            begins = left >= short
            hashes, document = hashes[begins], document[begins]
            order = np.lexsort((hashes, document))
            hashes, document = hashes[order], document[order]
            fresh = np.append(True, (hashes[1:] != hashes[:-1]) | (document[1:] != document[:-1]))[: len(hashes)]
            found.append(hashes[fresh])
            sizes.append(np.bincount(document[fresh], minlength=chunk.size))
    return np.concatenate(found), np.concatenate(sizes)


def least_overlap(sizes: np.ndarray, percent: int) -> np.ndarray:
    """Tokens that a set must share with any set similar to it."""
    return -(-sizes * percent // 100)


def _prefixes(own: pa.Table, replies: pa.Table, size: int, percent: int, names: list[str]) -> pa.Table:
    """Each document's set, and those tokens of its prefix that other documents have."""
    shingles, sizes = shingle_sets(own.column("text"), size)
    document = np.repeat(np.arange(len(sizes)), sizes)
    frequency = counts.answered(replies, shingles >> np.uint64(64 - 8 * _WIDTH), 0)
    order = np.lexsort((shingles, frequency, document))
    starts = np.cumsum(sizes) - sizes
    rank = np.arange(len(shingles)) - np.repeat(starts, sizes)
    length = sizes - least_overlap(sizes, percent) + 1
    chosen = order[(rank < length[document]) & (frequency[order] > 1)]
    per_document = np.bincount(document[chosen], minlength=len(sizes))
    offsets = np.append(0, np.cumsum(per_document))
    sums = [np.append(np.uint64(0), np.cumsum(tx.mix(shingles * m))) for m in (np.uint64(5), np.uint64(7))]
    marks = [(s[starts + sizes] - s[starts]).view(np.int64) for s in sums]
    kept = [shingles[s : s + n].tobytes() if p else None for s, n, p in zip(starts, sizes, per_document, strict=True)]
    prefix = pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(shingles[chosen].view(np.int64)))
    return pa.table([own.column("doc_id"), pa.array(sizes), *map(pa.array, marks), prefix, pa.array(kept, pa.binary())], names=names)


def similar_pairs(sets: list[np.ndarray], sides: np.ndarray, percent: int) -> list[tuple[int, int]]:
    """Pairs of similar sets that connect the same sets as all similar pairs do.

    Where ``sides`` has two values, only sets of different sides are compared.
    """
    sizes = np.array([len(s) for s in sets])
    flat = np.concatenate(sets)
    _, token, frequency = np.unique(flat, return_inverse=True, return_counts=True)
    rarity = np.empty(len(frequency), np.int64)
    rarity[np.argsort(frequency, kind="stable")] = np.arange(len(frequency))
    document = np.repeat(np.arange(len(sets)), sizes)
    token = rarity[token]
    token = token[np.lexsort((token, document))]  # rarest first in each set
    starts = np.cumsum(sizes) - sizes
    spare = sizes - least_overlap(sizes, percent)
    late = np.arange(len(flat)) - np.repeat(starts + spare, sizes)  # below m: in the prefix for m matches
    listed = np.flatnonzero(late < MATCHES[-1])
    listed = listed[np.argsort(token[listed], kind="stable")]
    list_ends = np.searchsorted(token[listed], np.arange(len(frequency)), "right")
    list_starts = np.append(0, list_ends[:-1])
    group, shared, links = np.arange(len(sets)), np.zeros(len(frequency), bool), []
    two_sided = sides.min() != sides.max()

    def spread(begins: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """All positions of several ranges."""
        return np.repeat(begins - np.cumsum(lengths) + lengths, lengths) + np.arange(lengths.sum())

    for x in range(1, len(sets)):
        own, wide = token[starts[x] : starts[x] + sizes[x]], np.zeros(0, np.int64)
        for matches in MATCHES:
            prefix = own[: spare[x] + matches]
            lengths = list_ends[prefix] - list_starts[prefix]
            if matches > 1 and lengths.sum() >= sizes[wide].sum():
                break  # comparing the candidates costs less than a longer prefix
            at = listed[spread(list_starts[prefix], lengths)]
            at = at[late[at] < matches]
            times = np.bincount(document[at][document[at] < x], minlength=1)
            wide = np.flatnonzero(times >= min(matches, sizes[x] - spare[x]))
            wide = wide[group[wide] != group[x]]
            if two_sided:
                wide = wide[sides[wide] != sides[x]]
            if not len(wide):
                break
        if len(wide):
            shared[own] = True
            common = np.add.reduceat(shared[token[spread(starts[wide], sizes[wide])]].astype(np.int64), np.cumsum(sizes[wide]) - sizes[wide])
            shared[own] = False
            for y in wide[100 * common >= percent * (sizes[wide] + sizes[x] - common)].tolist():
                if group[y] != group[x]:
                    links.append((x, y))
                    group[group == group[y]] = group[x]
    return links


def near_duplicates(docs: DataFrame, size: int = 5, percent: int = 80, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Group documents that a chain of similar texts connects.

    Words are runs without ASCII white space, A-Z lower-cased; a document's set
    is its distinct shingles of ``size`` words, or all its words if fewer. Two
    documents link when their sets' Jaccard similarity is at least ``percent``
    hundredths. Returns one row per document: ``doc_id``, ``n_shingles`` and
    ``component_id``, the smallest id that links lead to, itself included.

    Null and empty texts link with nothing, nor do rows with a null id, whose
    component is null. Rows with one id are one document with the links of
    all. An empty table gives no rows. Other columns are not read.
    """
    blocks = counts.block_count(docs, text_column)
    blocked = docs.select(
        counts.block_of(id_column, text_column, blocks).alias("block"),
        F.col(id_column).alias("doc_id"),
        F.col(text_column).alias("text"),
    )
    kind = blocked.schema["doc_id"].dataType.simpleString()
    names = [f.split()[0] for f in _SETS.split(", ")]

    def ask(table: pa.Table) -> pa.Table:
        shingles, _ = shingle_sets(table.column("text"), size)
        keys = shingles >> np.uint64(64 - 8 * _WIDTH)
        return counts.table(list(counts.requests(table.column("block")[0].as_py(), keys, np.ones(len(keys)), 0, blocks, _WIDTH)), counts.COUNTS)

    by_block = blocked.groupBy("block")
    replies = counts.answers(by_block.applyInArrow(ask, counts.COUNTS), [_WIDTH]).groupBy("block")
    prefixes = by_block.cogroup(replies).applyInArrow(lambda own, told: _prefixes(own, told, size, percent, names), _SETS.format(id=kind))
    sets = stored(prefixes, "shingle-sets")

    # Equal sets are one class, named by its smallest id; only classes are compared.
    classes = sets.where("n_shingles > 0").groupBy("set_a", "set_b").agg(F.min("doc_id").alias("class_id"))
    named = sets.where("shingles IS NOT NULL").join(classes, ["set_a", "set_b"]).where("doc_id = class_id")
    tokens = stored(named.select("doc_id", F.explode("prefix").alias("token")), "prefix-tokens")
    hubs = tokens.groupBy("token").agg(F.min("doc_id").alias("hub"), F.count(F.lit(1)).alias("n")).where("n > 1")
    groups = components(tokens.join(hubs, "token").select(F.col("doc_id").alias("a"), F.col("hub").alias("b")))
    groups = groups.union(groups.select("b", "b").distinct()).toDF("doc_id", "group")

    # Large groups are split, and every pair of parts is compared in a task of its own.
    parts = groups.groupBy("group").agg(F.ceil(F.count(F.lit(1)) / PART).cast("int").alias("parts"))
    placed = groups.join(parts, "group").withColumn("part", F.pmod(F.xxhash64("doc_id"), "parts").cast("int"))
    placed = placed.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))
    members = named.select("doc_id", "shingles").join(placed, "doc_id").select(
        "group", F.least("part", "other").alias("low"), F.greatest("part", "other").alias("high"), "part", "doc_id", "shingles"
    )

    def link(table: pa.Table) -> pa.Table:
        sets = [np.frombuffer(s, np.uint64) for s in table.column("shingles").to_pylist()]
        pairs = similar_pairs(sets, table.column("part").to_numpy(), percent)
        a, b = (np.array([p[i] for p in pairs], np.int64) for i in (0, 1))
        return pa.table({"a": table.column("doc_id").take(a), "b": table.column("doc_id").take(b)})

    links = members.groupBy("group", "low", "high").applyInArrow(link, f"a {kind}, b {kind}")
    reached = components(links).toDF("class_id", "component_id")
    result = classes.join(reached, "class_id", "left").select("set_a", "set_b", F.coalesce("component_id", "class_id").alias("component_id"))
    alone = F.when(F.col("doc_id").isNotNull(), F.coalesce("component_id", "doc_id"))
    return sets.select("doc_id", "n_shingles", "set_a", "set_b").join(result, ["set_a", "set_b"], "left").select(
        "doc_id", "n_shingles", alone.alias("component_id")
    )
