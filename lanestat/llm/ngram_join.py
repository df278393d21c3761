"""Join near-duplicate texts by the Jaccard similarity of their word n-grams.

1. Each text becomes the set of its five-word shingles and a MinHash
   signature.  Texts with the same set form a class; one of them stands for all.
2. LSH forest: each tree has its own hash functions and orders the texts in a trie
   by their values.  Texts that share a long prefix in some tree are compared
   first.  Then prefixes are shortened, level by level, until the trees together
   reach the target recall at the wanted similarity.  A node whose texts already
   stand in one group has nothing left to find and isn't opened again.
3. The signatures of all classes under a node are compared with each other, in
   tiles when they are many.  Likely pairs tie the classes into groups; a tile
   passes on one tie a class, not all pairs.
4. Within each group the shingle sets of all classes are compared exactly, in
   tiles when the group is large.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, functions as F

from lanestat.llm.blocks import cut_lineage, give_back_memory
from lanestat.llm.components import connected_components, deal_tiles, local_components
from lanestat.llm.rolling import Sums, mix, word_spans, word_values

SHINGLE = 5
SIMILARITY = 0.8
TREES = 16
DEPTH = 8
SHORTEN_BY = 2
RECALL = 0.9995
TILE = 256
SKETCH_TILE = 1_000
BUCKET_ROWS = 1_500
_TEXTS_AT_ONCE = 1_000_000

U64 = np.uint64
_SEEDS = np.random.RandomState(77).randint(1, 1 << 62, TREES * DEPTH).astype(U64) | U64(1)

CLASSES = "doc_id long, class long, signature binary"
LINKS = "class long, n_links long, root long"


def prefix_length(similarity: float = SIMILARITY, recall: float = RECALL) -> int:
    """The longest prefix with which some tree joins a similar pair often enough."""
    for length in range(DEPTH, 1, -1):
        if 1 - (1 - similarity ** length) ** TREES >= recall:
            return length
    return 1


def prefix_levels(similarity: float = SIMILARITY, recall: float = RECALL) -> list[int]:
    """Prefix lengths from the whole depth of the tries to the one that reaches the recall."""
    last = prefix_length(similarity, recall)
    return [*range(DEPTH, last, -SHORTEN_BY), last]


def trie_nodes(length: int) -> Column:
    """The node of each tree under which a signature stands at this prefix length."""
    return F.expr(f"transform(sequence(0, {TREES - 1}), tree -> "
                  f"xxhash64(tree, substring(signature, tree * {2 * DEPTH} + 1, {2 * length})))")


def shingle_sets(texts: list[bytes], length: int = SHINGLE) -> list[np.ndarray]:
    """Sorted distinct shingles of every text.

    A text of fewer words has one shingle, all of its words; an empty one has
    none.
    """
    data = np.frombuffer(b"\n".join(texts), np.uint8)
    starts, ends = word_spans(data)
    sums = Sums(word_values(data, starts, ends))
    edges = np.searchsorted(starts, np.cumsum([0, *(len(t) + 1 for t in texts)]))
    out = []
    for low, high in zip(edges[:-1], edges[1:]):
        if high > low:
            first = np.arange(low, max(high - length, low) + 1)
            out.append(np.unique(sums.spans(first, np.minimum(first + length, high))))
        else:
            out.append(np.zeros(0, U64))
    return out


def _signature(shingles: np.ndarray, number: int) -> np.ndarray:
    """The least value of each hash function over the set."""
    least = np.full(number, np.iinfo(np.uint64).max, U64)
    for at in range(0, len(shingles), 2_000):
        least = np.minimum(least, ((shingles[at:at + 2_000, None] ^ (shingles[at:at + 2_000, None] >> U64(32)))
                                   * _SEEDS[:number]).min(axis=0))
    return least


def _texts(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[list, list[bytes]]]:
    """Rows of the first columns and their texts, about a megabyte at once."""
    rows, texts, size = [], [], 0
    for batch in batches:
        others = [c.to_pylist() for c in batch.columns[:-1]]
        for i, text in enumerate(batch.columns[-1]):
            rows.append([c[i] for c in others])
            texts.append(text.as_buffer().to_pybytes() if text.is_valid else b"")
            size += len(texts[-1])
            if size >= _TEXTS_AT_ONCE:
                yield rows, texts
                rows, texts, size = [], [], 0
    if rows:
        yield rows, texts


def classify(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """Class and signature of every text: 16 bits of each value, tree by tree."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, texts in _texts(batches):
            out = []
            for (doc_id,), shingles in zip(rows, shingle_sets(texts)):
                if not len(shingles):
                    out.append((doc_id, None, b""))
                    continue
                least = _signature(shingles, TREES * DEPTH)
                name = mix(np.array([shingles.sum(dtype=U64) ^ U64(len(shingles))]) + np.bitwise_xor.reduce(shingles))
                out.append((doc_id, int(name.astype(np.int64)[0]), mix(least).astype(np.uint16).tobytes()))
            kinds = (pa.int64(), pa.int64(), pa.binary())
            yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*out), kinds)],
                                             names=["doc_id", "class", "signature"])
        give_back_memory()
    return docs.select(F.col(id_col).cast("long"), F.col(text_col).cast("string")).mapInArrow(run, CLASSES)


def tie_sketches(sketches: np.ndarray, agreement: float) -> np.ndarray:
    """The first row that each row leads to, directly or not, by pairs with at
    least this share of equal values."""
    first, left = np.arange(len(sketches)), np.arange(len(sketches))
    while len(left):
        root, todo, left = left[0], [left[0]], left[1:]
        while todo and len(left):
            same = np.count_nonzero(sketches[left] == sketches[todo.pop()], axis=1)
            like = same >= agreement * sketches.shape[1]
            first[left[like]] = root
            todo.extend(left[like])
            left = left[~like]
    return first


def compare_sets(sets: list[np.ndarray], weight: np.ndarray, group: np.ndarray, side_a: np.ndarray,
                 side_b: np.ndarray, similarity: float):
    """Exact links among sets of the same group: per set the weight of what
    it is linked with, and the pairs."""
    links, pairs_a, pairs_b = np.zeros(len(sets), np.int64), [], []
    sizes = np.fromiter(map(len, sets), np.int64, len(sets))
    order = np.argsort(group, kind="stable")
    for part in np.split(order, np.flatnonzero(np.diff(group[order])) + 1):
        owner = np.repeat(np.arange(len(part)), sizes[part])
        value, code = np.unique(np.concatenate([sets[i] for i in part]), return_inverse=True)
        common = np.zeros((len(part), len(part)), np.float32)
        for low in range(0, len(value), 8_192):
            some = (code >= low) & (code < low + 8_192)
            has = np.zeros((len(part), min(8_192, len(value) - low)), np.float32)
            has[owner[some], code[some] - low] = 1
            common += has @ has.T
        union = sizes[part][:, None] + sizes[part][None, :] - common
        near = common >= similarity * union - 1e-6
        a, b = side_a[part], side_b[part]
        # A tile against itself has both sides set; a pair counts once.
        near &= (a[:, None] & b[None, :]) | (b[:, None] & a[None, :])
        both = a & b
        if not both.all() and both.any():
            near &= ~(both[:, None] & both[None, :])
        np.fill_diagonal(near, False)
        links[part] = near @ weight[part]
        x, y = np.nonzero(np.triu(near))
        pairs_a.append(part[x])
        pairs_b.append(part[y])
    join = lambda p: np.concatenate(p) if p else np.zeros(0, np.int64)
    return links, join(pairs_a), join(pairs_b)


def group_likely(classes: DataFrame, similarity: float, recall: float) -> DataFrame:
    """``id, component`` of every class (columns ``class, signature``) that is likely
    to be similar to another one."""
    sketches = classes.select("class", F.substring("signature", 1, TREES * DEPTH).alias("sketch"))

    def tie(table: pa.Table) -> pa.Table:
        name, node = table["class"].to_numpy(), table["node"].to_numpy()
        sketches = np.stack([np.frombuffer(x.as_buffer(), np.uint16) for x in table["sketch"]])
        root = name.copy()
        order = np.lexsort((name, node))  # the root is the least class of its group
        for part in np.split(order, np.flatnonzero(np.diff(node[order])) + 1):
            root[part] = name[part[tie_sketches(sketches[part], similarity - 0.3)]]
        tied = np.flatnonzero(name != root)
        return pa.table({"a": name[tied], "b": root[tied]})

    ties, grouped = None, classes.withColumn("root", F.col("class"))
    for length in prefix_levels(similarity, recall):
        keys = grouped.select("class", "root", F.explode(trie_nodes(length)).alias("node"))
        undecided = keys.groupBy("node").agg(F.min("root").alias("least"), F.max("root").alias("most"),
                                              F.count("*").alias("size")).where("least < most").select("node", "size")
        met = cut_lineage(keys.select("class", "node").join(undecided, "node"))
        tiles = deal_tiles(met, "node", "class", SKETCH_TILE, BUCKET_ROWS, size="size").select("task", "class", "node")
        found = cut_lineage(tiles.join(sketches, "class").groupBy("task").applyInArrow(tie, "a long, b long"))
        ties = found if ties is None else ties.union(found)
        # Classes tied to the same one are in one group.  Longer chains are followed at the end.
        roots = ties.groupBy(F.col("a").alias("class")).agg(F.min("b").alias("root"))
        grouped = classes.join(roots, "class", "left").withColumn("root", F.coalesce("root", "class"))
    return connected_components(ties)


def join_similar(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                 similarity: float = SIMILARITY, recall: float = RECALL) -> DataFrame:
    """Near-duplicate groups: one row for every row of ``docs``.

    Two texts are linked when the Jaccard similarity of their shingle sets is
    at least ``similarity``.  Returns ``doc_id``, ``text_class`` (the least id
    with the same set), ``n_links`` (other rows linked directly, copies
    included) and ``group_id`` (the least id reachable by links, itself
    included).  Texts without words link with nothing.  Words are runs of
    characters other than ASCII white space, compared unchanged.
    """
    rows = cut_lineage(classify(docs, id_col, text_col))
    classes = rows.where("class is not null").groupBy("class").agg(
        F.min("doc_id").alias("text_class"), F.count("*").alias("copies"))
    # One row a class: equal sets have equal signatures.
    distinct = rows.join(classes.withColumnRenamed("text_class", "doc_id"), ["class", "doc_id"]).select(
        "class", "copies", "doc_id", "signature").dropDuplicates(["class"])
    distinct = cut_lineage(distinct)
    groups = group_likely(distinct, similarity, recall)

    members = cut_lineage(groups.join(distinct.select(F.col("class").alias("id"), "doc_id", "copies"), "id"))
    dealt = deal_tiles(members.select(F.col("id").alias("class"), "component", "doc_id", "copies"),
                       "component", "class", TILE, BUCKET_ROWS)
    texts = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).cast("string").alias("text"))
    wanted = members.select("doc_id", F.col("id").alias("_class"))
    sets = cut_lineage(texts.join(wanted, "doc_id").dropDuplicates(["_class"]).select("_class", "text")
                       .mapInArrow(_store_sets, "class long, shingles binary"))

    def compare(table: pa.Table) -> pa.Table:
        get = lambda n: table[n].to_numpy()
        found = [np.frombuffer(x.as_buffer(), U64) for x in table["shingles"]]
        name = get("class")
        links, a, b = compare_sets(found, get("copies"), get("component"), get("side_a"), get("side_b"), similarity)
        return pa.table({"class": name, "n_links": links, "root": name[local_components(len(name), a, b)]})

    linked = cut_lineage(dealt.join(sets, "class").groupBy("task").applyInArrow(compare, LINKS))
    counts = linked.groupBy("class").agg(F.sum("n_links").alias("linked"))
    reach = connected_components(linked.where("class <> root").select(F.col("class").alias("a"), F.col("root").alias("b")))
    named = (classes.join(reach.withColumnRenamed("id", "class"), "class", "left").join(counts, "class", "left")
             .withColumn("component", F.coalesce("component", "class")))
    least = named.groupBy("component").agg(F.min("text_class").alias("group_id"))
    found = named.join(least, "component").select(
        "class", "text_class", "group_id", (F.coalesce("linked", F.lit(0)) + F.col("copies") - 1).alias("n_links"))
    return rows.select("doc_id", "class").join(found, "class", "left").select(
        "doc_id", F.coalesce("text_class", "doc_id").alias("text_class"),
        F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"), F.coalesce("group_id", "doc_id").alias("group_id"))


def _store_sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for rows, texts in _texts(batches):
        yield pa.RecordBatch.from_arrays(
            [pa.array([r[0] for r in rows], pa.int64()), pa.array([s.tobytes() for s in shingle_sets(texts)], pa.binary())],
            names=["class", "shingles"])
