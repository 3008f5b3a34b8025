"""Exact Jaccard join of documents' word shingles by partitioned signatures."""

from __future__ import annotations

from math import exp, sqrt

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

from tallyframe.llm.common import map_texts, read_corpus, written

BAND = 1.3  # largest size of a band over its smallest
LOOSE_STEPS = 64  # numbers of segments with deletions that a plan tries
MARGIN = 1.0  # standard deviations by which a set may have more weak segments than expected
SHARED = 3  # signatures that linked sets of SMALL or more shingles have in common at least
SMALL = 40  # sets below are cut into few segments that all allow a deletion
LEVELS = 6  # fresh partitions for documents with too many empty segments
WEAK_COST = 4.0  # signatures that one segment of at most one shingle is worth avoiding
LARGE_GROUP = 64  # sets with one signature that are compared pair by pair
BLOCK = 256  # sets of a larger group that are compared at once
COLUMNS = 8192  # shingles that a block's comparison holds at a time
PIVOTS = 8  # sets of a large group that the others are first compared with
PASSES = 3  # over the signatures that are shared
PLANS: dict[tuple[int, int], tuple[int, int]] = {}  # segment plans by a band's smallest size and the percentage
ODD = np.uint64(0x9E3779B97F4A7C15)  # spreads bits in multiplicative hashing


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values over the whole word."""
    x = (x ^ (x >> np.uint64(32))) * ODD
    x = (x ^ (x >> np.uint64(29))) * ODD
    return x ^ (x >> np.uint64(32))


def shingle_set(text: str, width: int) -> np.ndarray:
    """Sorted distinct hashes of a text's shingles, with A-Z in lower case.

    ``bytes`` lower-cases A-Z only and splits at ASCII white space only. A text
    of fewer than ``width`` words has its whole sequence as one shingle.
    """
    words = text.encode("utf-8", "replace").lower().split()
    if not words:
        return np.zeros(0, np.uint64)
    hashes = np.fromiter(map(xxh3_64_intdigest, words), np.uint64, len(words))
    n = min(width, len(words))
    found = np.full(len(words) - n + 1, n, np.uint64)
    for j in range(n):
        found = mix(found + hashes[j:len(hashes) - n + 1 + j])
    return np.unique(found)


def set_id(shingles: np.ndarray) -> int:
    """Equal sets have equal ids."""
    return int(mix(shingles + np.uint64(7)).sum(dtype=np.uint64).astype(np.int64))


def near_size(percent: int) -> str:
    """What the sizes n_a and n_b of linked sets fulfil."""
    return f"100 * least(n_a, n_b) >= {percent} * greatest(n_a, n_b)"


def few_keys_below(percent: int) -> float:
    """Sets below this size may be linked with a small one, so one shared signature is enough."""
    return SMALL * BAND * 100 / percent


def band_bounds(size: int) -> tuple[int, int]:
    """The smallest and largest size of the band that ``size`` lies in."""
    low = 1
    while (following := max(low + 1, int(low * BAND))) <= size:
        low = following
    return low, following - 1


def most_changes(high: int, percent: int) -> int:
    """In how many shingles a set of up to ``high`` and a larger one linked with it differ at most."""
    return (100 - percent) * (high + high * 100 // percent) // (100 + percent)


def segment_plan(low: int, high: int, percent: int) -> tuple[int, int]:
    """How many segments the universe is cut into for a band, and how many of them allow one deletion.

    A plain segment matches if it is equal in both sets, one with deletions
    also if one shingle is missing. The thresholds 1 and 2 of all segments add up
    to more than the sets can differ in. What is over makes up for SHARED
    signatures and for segments of so few shingles that they say little: as many
    as sets of ``low`` shingles are likely to have, so that few of them have to be
    cut afresh. Of all such allocations the cheapest is taken: signatures to
    ship, and segments so small that unrelated documents share them. Small sets
    have no room for spare segments; all of theirs allow a deletion.
    """
    most = most_changes(high, percent)
    if most == 0:
        return 0, 0
    if low < SMALL:
        return (count := most // 2 + 1), count
    best = float("inf"), most + 2 * SHARED, 0  # for bands where no plan has room for the weak segments
    for loose in range(0, most // 2 + 1, most // LOOSE_STEPS + 1):
        count, needed = 0, float(most + 2 * SHARED - loose)
        while count < needed < low:
            count = int(needed) + 1
            mean = low / count
            weak = (count + loose * (1 + 2 * mean)) * exp(-mean)
            needed = most + 2 * SHARED - loose + weak + MARGIN * sqrt(weak)
        cost = count + loose * mean + WEAK_COST * count * exp(-mean) * (1 + mean)
        if needed < low and count >= loose and cost < best[0]:
            best = cost, count, loose
    return best[1:]


def partition_keys(shingles: np.ndarray, low: int, high: int, percent: int) -> np.ndarray:
    """Signatures of a set for the band ``low`` to ``high``.

    Linked sets share one or more, from SMALL shingles on SHARED or more.
    Signatures of segments without shingles say little and are left out. Only if
    too many of the matching segments could be such ones is the universe cut afresh.
    """
    if (low, percent) not in PLANS:
        PLANS[low, percent] = segment_plan(low, high, percent)
    count, loose = PLANS[low, percent]
    spare = count + loose - most_changes(high, percent) - 2 * SHARED + 1 if low >= SMALL else 0
    keys = []
    for level in range(LEVELS if count else 0):
        salt = np.uint64((low << 8) + level)
        segment = (mix(shingles + mix(np.array([salt]))) % np.uint64(count)).astype(np.int64)
        sums = np.zeros(count, np.uint64)
        np.add.at(sums, segment, shingles)
        held = np.bincount(segment, minlength=count)
        place = mix(np.arange(count, dtype=np.uint64) + (salt << np.uint64(20)))
        last = level == LEVELS - 1
        keys.append(mix(sums + place)[(held > 0) | last])
        inner = segment < loose
        inner &= (held[segment] > 1) | last
        keys.append(mix(sums[segment[inner]] - shingles[inner] + place[segment[inner]]))
        if (held == 0).sum() + (held[:loose] == 0).sum() + 2 * (held[:loose] == 1).sum() <= spare:
            break
    return np.concatenate(keys) if keys else np.zeros(0, np.uint64)


def signatures(shingles: np.ndarray, percent: int) -> np.ndarray:
    """Signatures for the set's own band and for those of smaller sets it may be linked with."""
    low, high = band_bounds(len(shingles))
    keys = []
    while high * 100 >= percent * len(shingles):
        keys.append(partition_keys(shingles, low, high, percent))
        if low == 1:
            break
        low, high = band_bounds(low - 1)
    return np.unique(np.concatenate(keys)).view(np.int64)


def shared_keys(keys: DataFrame) -> DataFrame:
    """The (key, node, pivot) of signatures that two or more sets have.

    The pivot is one of these sets. Signatures fall into PIVOTS kinds that
    prefer different ones, so a group of near copies is held against several.
    """
    of_key = Window.partitionBy("key")
    choice = F.struct(F.xxhash64("node", F.pmod("key", F.lit(PIVOTS))), "node")
    return (keys.withColumn("pivot", F.min(choice).over(of_key)["node"])
            .withColumn("least", F.min("node").over(of_key)).withColumn("most", F.max("node").over(of_key))
            .where("least < most").select("key", "node", "pivot").distinct())


def likely_members(members: DataFrame, sizes: DataFrame, percent: int) -> DataFrame:
    """``members`` without sets that share too few signatures to be linked with any other.

    Each pass drops such sets, and with them signatures that only one set has left.
    """
    for _ in range(PASSES):
        counts = members.groupBy("node").agg(F.count_distinct("key").alias("shared"))
        able = counts.join(sizes, "node").where((F.col("shared") >= SHARED) | (F.col("n") < few_keys_below(percent)))
        members = written(shared_keys(members.join(able, "node", "left_semi").select("key", "node")), "near-members")
    return members


def set_signatures(docs: DataFrame, width: int, percent: int) -> DataFrame:
    """(key, node) for each distinct set; a task sends equal sets only once."""
    def run(batches):
        seen: set[int] = set()
        for batch in batches:
            for text in batch["text"]:
                shingles = shingle_set(text.as_py() or "", width)
                node = set_id(shingles)
                if len(shingles) and node not in seen:
                    seen.add(node)
                    keys = signatures(shingles, percent)
                    yield pa.RecordBatch.from_arrays([pa.array(keys), pa.array(np.full(len(keys), node))],
                                                     ["key", "node"])

    return docs.select("text").mapInArrow(run, "key long, node long")


def linked_pairs(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Those (a, b) whose sets are similar enough, by exact comparison."""
    def run(batches):
        for batch in batches:
            keep = []
            for left, right in zip(batch["left"], batch["right"]):
                x, y = (np.frombuffer(s.as_buffer(), np.uint64) for s in (left, right))
                both = len(np.intersect1d(x, y, assume_unique=True))
                keep.append(100 * both >= percent * (len(x) + len(y) - both))
            yield batch.select(["a", "b"]).filter(pa.array(keep, pa.bool_()))

    for side in "ab":  # sizes first, so that sets are only sent for pairs that can be linked
        pairs = pairs.join(sets.select(F.col("node").alias(side), F.col("n").alias(f"n_{side}")), side)
    return (pairs.where(near_size(percent)).select("a", "b")
            .join(sets.select(F.col("node").alias("a"), F.col("shingles").alias("left")), "a")
            .join(sets.select(F.col("node").alias("b"), F.col("shingles").alias("right")), "b")
            .select("a", "b", "left", "right").mapInArrow(run, "a long, b long"))


def components(links: DataFrame) -> DataFrame:
    """(node, label) of all linked nodes; label is the smallest node that links lead to.

    Labels spread along links and then jump to their own label's label, so long
    chains take few rounds. Each round is written, which keeps plans short.
    """
    edges = written(links.select("a", "b").union(links.select("b", "a")).distinct(), "near-edges")
    labels = edges.groupBy(F.col("a").alias("node")).agg(F.least(F.min("b"), F.min("a")).alias("label"))
    while True:
        near = (edges.join(labels.select(F.col("node").alias("b"), "label"), "b")
                .groupBy(F.col("a").alias("node")).agg(F.min("label").alias("near")))
        closer = labels.join(near, "node").select("node", "label", F.least("label", "near").alias("closer"))
        up = labels.select(F.col("node").alias("closer"), F.col("label").alias("up"))
        moved = written(closer.join(up, "closer").select(
            "node", F.least("closer", "up").alias("label"), (F.least("closer", "up") < F.col("label")).alias("moved")),
            "near-labels")
        labels = moved.select("node", "label")
        if moved.where("moved").isEmpty():
            return labels


def mixed_groups(members: DataFrame, links: DataFrame) -> DataFrame:
    """Members of signatures whose sets ``links`` leave in several components.

    Adds each set's component (label), that of the signature's pivot, and the group's size.
    """
    labelled = (members.select("key", "node", "pivot").join(components(links), "node", "left")
                .withColumn("label", F.coalesce("label", "node")))
    groups = labelled.groupBy("key").agg(
        F.min("label").alias("least"), F.max("label").alias("most"), F.count("*").alias("size"),
        F.max(F.when(F.col("node") == F.col("pivot"), F.col("label"))).alias("pivot_label")).where("least < most")
    return written(labelled.join(groups.select("key", "size", "pivot_label"), "key"), "near-open")


def ordered_pairs(members: DataFrame) -> DataFrame:
    """Each set of ``members`` with its pivot, as distinct (a, b) with a < b."""
    return (members.where("node != pivot")
            .select(F.least("node", "pivot").alias("a"), F.greatest("node", "pivot").alias("b")).distinct())


def pairs_apart(members: DataFrame, percent: int) -> DataFrame:
    """(a, b, shared, n) for sets of one key and two components: the number of keys, the smaller size."""
    left, right = (members.select("key", *(F.col(c).alias(f"{c}_{side}") for c in ("node", "label", "n"))) for side in "ab")
    return (left.join(right, "key").where(f"node_a < node_b and label_a != label_b and {near_size(percent)}")
            .groupBy(F.col("node_a").alias("a"), F.col("node_b").alias("b"))
            .agg(F.count("*").alias("shared"), F.min(F.least("n_a", "n_b")).alias("n")))


def block_links(nodes: np.ndarray, sets: list[np.ndarray], percent: int) -> tuple[np.ndarray, np.ndarray]:
    """Links (a, b) that join the same sets as all links among ``sets`` do.

    Common shingles are counted by products of 0/1 matrices, COLUMNS shingles at a time.
    """
    size = np.array(list(map(len, sets)))
    owner = np.repeat(np.arange(len(sets)), size)
    _, column, times = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    shared = times[column] > 1
    owner, column = owner[shared], (np.cumsum(times > 1) - 1)[column[shared]]
    both = np.zeros((len(sets), len(sets)), np.float32)
    for start in range(0, int((times > 1).sum()), COLUMNS):
        inside = (column >= start) & (column < start + COLUMNS)
        held = np.zeros((len(sets), COLUMNS), np.float32)
        held[owner[inside], column[inside] - start] = 1
        both += held @ held.T
    linked = (100 * both >= percent * (size[:, None] + size - both)) | np.eye(len(sets), dtype=bool)
    label = np.arange(len(sets))
    while (lower := np.where(linked, label, len(sets)).min(axis=1)[label]).tolist() != label.tolist():
        label = np.minimum(label, lower)
    joined = label != np.arange(len(sets))
    return nodes[label[joined]], nodes[joined]


def rare_shingles(nodes: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """(key, node, label, size, n) of sets that share one of their rarest shingles with another component.

    ``nodes`` (node, label) are sets that share signatures with many others. Most
    of these are not alike, but hold the same frequent passage. With shingles
    in order of frequency, linked sets have one in common among the first
    100 - ``percent`` % and one more of each, where frequent ones hardly occur.
    """
    def run(batches):
        for batch in batches:
            sizes = pc.binary_length(batch["shingles"]).to_numpy() // 8
            keys = np.frombuffer(b"".join(batch["shingles"].to_pylist()), np.int64)
            columns = [np.repeat(batch[c].to_numpy(), sizes) for c in ("node", "label", "n")]
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in (keys, *columns)], ["key", "node", "label", "n"])

    spread = written(nodes.join(sets, "node").select("node", "label", "n", "shingles")
                     .mapInArrow(run, "key long, node long, label long, n long"), "near-shingles")
    times = spread.groupBy("key").agg(F.count("*").alias("size"), F.min("label").alias("least"), F.max("label").alias("most"))
    place = F.row_number().over(Window.partitionBy("node").orderBy("size", "key"))
    first = (spread.join(times, "key").withColumn("place", place)
             .where(F.col("place") <= F.floor((100 - percent) * F.col("n") / 100) + 1))
    return written(first.where("least < most").select("key", "node", "label", "size", "n"), "near-rare")


def links_in_blocks(large: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Links among the sets of large groups.

    Groups of near copies share many signatures. Groups with common sets are
    first joined, so no two sets meet twice. Each joined group is dealt into
    blocks by hash, and each pair of blocks is one small task of its own.
    """
    heads = large.groupBy("key").agg(F.min("node").alias("a"))
    groups = components(large.join(heads, "key").where("a < node").select("a", F.col("node").alias("b")).distinct())
    counts = groups.groupBy("label").agg(F.ceil(F.count("*") / BLOCK).cast("int").alias("blocks"))
    dealt = (groups.join(counts, "label").join(sets, "node")
             .withColumn("own", F.pmod(F.xxhash64("node"), F.col("blocks")).cast("int"))
             .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
             .withColumns({"low": F.least("own", "other"), "high": F.greatest("own", "other")}))

    def run(group: pa.Table) -> pa.Table:
        shingles = [np.frombuffer(s, np.uint64) for s in group["shingles"].to_pylist()]
        found = block_links(group["node"].to_numpy(), shingles, percent)
        return pa.table(dict(zip("ab", found)))

    return (dealt.select("label", "low", "high", "node", "shingles")
            .groupBy("label", "low", "high").applyInArrow(run, "a long, b long"))


def near_duplicates(docs: DataFrame, width: int, percent: int) -> DataFrame:
    """Link documents whose sets of ``width``-word shingles share ``percent`` or more of their union.

    Returns doc_id, n_shingles and component_id, the smallest doc_id that links
    lead to; one row per input row. Texts are read whole. Null texts and texts
    without words have no shingles and are linked with nothing. Rows with equal
    sets are one node, so copies are never compared. An empty table gives no rows.

    Comparisons that can't change the components are left out. First each set is
    compared with one pivot, which joins most groups of near copies. Where
    signatures still hold several components, one set of each is then compared
    with those signatures' pivots, so pairs grow with components and not with
    their sets. At last all components left are compared. Where many sets share
    a signature, only those that also share a rare shingle are: pair by pair,
    or in blocks if these are many, too.
    """
    def sizes(texts: list[str]) -> list[list]:
        found = [shingle_set(t, width) for t in texts]
        return [list(map(len, found)), list(map(set_id, found))]

    nodes = written(map_texts(docs.select("doc_id", "text"), sizes, "n_shingles long, node long"), "near-nodes")
    sizes_of = nodes.select("node", F.col("n_shingles").alias("n")).distinct()
    found = written(shared_keys(set_signatures(docs, width, percent)), "near-members")
    members = likely_members(found, sizes_of, percent)

    def stored(texts: list[str]) -> list[list]:
        found = [shingle_set(t, width) for t in texts]
        return [list(map(len, found)), [s.tobytes() for s in found]]

    wanted = nodes.join(members.select("node").distinct(), "node", "left_semi")
    chosen = wanted.groupBy("node").agg(F.min("doc_id").alias("chosen_id"))
    texts = (docs.select("doc_id", "text").join(chosen, F.col("doc_id") == F.col("chosen_id")).select("node", "text"))
    sets = written(map_texts(texts, stored, "n long, shingles binary"), "near-sets")

    main = (members.where("node != pivot").groupBy("node", "pivot").agg(F.count("*").alias("shared"))
            .groupBy("node").agg(F.min(F.struct(F.col("shared") < SHARED, F.xxhash64("pivot"), "pivot"))["pivot"]
                                 .alias("pivot")))
    links = written(linked_pairs(ordered_pairs(main), sets, percent), "near-links")
    apart = mixed_groups(members, links).where("label != pivot_label").groupBy("label", "pivot").agg(
        F.min_by("node", F.xxhash64("node")).alias("node"))  # one set speaks for its whole component
    links = links.union(written(linked_pairs(ordered_pairs(apart), sets, percent), "near-links"))
    open_groups = mixed_groups(members, links)
    is_large = F.col("size") > LARGE_GROUP
    rare = rare_shingles(open_groups.where(is_large).select("node", "label").distinct(), sets, percent)
    few = open_groups.where(~is_large).join(sets.select("node", "n"), "node")
    # Signatures that two components share are all still open, so they can be counted here.
    pairs = (pairs_apart(few, percent).where((F.col("shared") >= SHARED) | (F.col("n") < few_keys_below(percent)))
             .union(pairs_apart(rare.where(~is_large), percent)).select("a", "b").distinct())
    more = linked_pairs(pairs, sets, percent)
    labels = components(links.union(more).union(links_in_blocks(rare.where(is_large), sets, percent)))

    labelled = nodes.join(labels, "node", "left").withColumn(
        "label", F.when(F.col("n_shingles") > 0, F.coalesce("label", "node")))
    smallest = labelled.where("label is not null").groupBy("label").agg(F.min("doc_id").alias("component_id"))
    return labelled.join(smallest, "label", "left").select(
        "doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"))


def document_near_copies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of near copies among all documents: 85 % of their 4-word shingles in common."""
    return near_duplicates(read_corpus(spark, tables_dir, "documents"), width=4, percent=85)


def one_of_each(docs: DataFrame, width: int, percent: int) -> DataFrame:
    """``docs`` without near copies: of each component the smallest doc_id stays, all columns unchanged."""
    kept = (near_duplicates(docs, width, percent).where("doc_id is null or doc_id = component_id")
            .select(F.col("doc_id").alias("_kept_id")).distinct())
    return docs.join(kept, F.col("doc_id").eqNullSafe(F.col("_kept_id")), "left_semi")
