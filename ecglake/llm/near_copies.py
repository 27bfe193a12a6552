"""Groups of near copies: documents whose word shingles overlap by a Jaccard similarity of at least 0.75.

The join is exact. Documents with equal shingle sets become one node. A node is
indexed under the rarest quarter of its shingles, which is where any two similar
sets must meet. Nodes that meet are compared by a sparse matrix product in
blocks of bounded size: rows and columns are nodes, and overlaps are counted
over shared shingles; pairs whose sizes rule out the similarity are dropped.

In a long index list every node first meets only one pivot of about its size,
which links large groups of copies at a cost that grows with their size and not
with its square.
Then only nodes that are still outside their neighbours' component are compared
with all of them.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ecglake.llm import files
from ecglake.llm import text as tx
from ecglake.llm.components import components
from ecglake.session import ship_package

SHINGLE = 5
PERCENT = 75

# Nodes on each side of a block of the matrix product, and overlaps counted at once.
BLOCK = 1024
_PRODUCT = 1_000_000

# Bits of the map that picks texts to be compared: 16 megabytes.
BITMAP = 1 << 27

# Set sizes lie below this.
_SIZES = 1 << 32

# Lists of up to so many nodes are paired out.
SHORT_LIST = 32

# Shingles that are ordered by their frequency; all others count as equally rare. Any order gives the same links.
FREQUENT = 1 << 20


def shingle_sets(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Sorted distinct shingle hashes of each text, and each text's bounds among them."""
    data, offsets = tx.buffer_of(texts)
    parts, sizes = [np.zeros(0, np.uint64)], [0]
    for a, b in tx.runs(offsets):
        if b == a + 1:
            spans = tx.overlapping_parts(data[offsets[a] : offsets[b]], SHINGLE)
            found = [np.unique(_shingles(part, np.array([0, len(part)]))[0]) for part in spans]
            found = [np.unique(np.concatenate(found))] if len(found) > 1 else found
        else:
            hashes, owner = _shingles(data[offsets[a] : offsets[b]], offsets[a : b + 1] - offsets[a])
            cuts = np.searchsorted(owner, np.arange(b - a + 1))
            found = [np.unique(hashes[cuts[k] : cuts[k + 1]]) for k in range(b - a)]
        parts += found
        sizes += map(len, found)
    return np.concatenate(parts), np.cumsum(sizes)


def _shingles(data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Shingle hashes of texts within data, and the text of each."""
    inner = tx.lower_ascii(data)
    starts, ends, first = tx.word_spans(inner, bounds)
    return tx.windows(tx.span_hashes(inner, starts, ends), first, SHINGLE)


def _nodes(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """One 64-bit name per set, equal for equal sets; 0 for the empty set."""
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(tx.mixed(values ^ np.uint64(0x5851F42D4C957F2D)))])
    sizes = np.diff(bounds).astype(np.uint64)
    names = tx.mixed(sums[bounds[1:]] - sums[bounds[:-1]] + sizes)
    return np.where(sizes > 0, names | np.uint64(1), np.uint64(0)).view(np.int64)


def frequent_shingles(docs: DataFrame, text: str) -> np.ndarray:
    """The most frequent shingles, rarest first, from counts over all documents.

    A shingle's count misses its first sight in each task, so that shingles of one
    document aren't moved. Levels of frequency are taken whole, from the top, as
    long as they hold no more than FREQUENT.
    """
    def run(batches):
        seen = np.zeros(BITMAP // 8, np.uint8)
        for batch in batches:
            for part in tx.slices(batch, text):
                values, counts = np.unique(shingle_sets(tx.texts_of(part.column(text)))[0], return_counts=True)
                at = (values % np.uint64(BITMAP)).astype(np.int64)
                often = (counts > 1) | _in_bitmap(seen, at)
                np.bitwise_or.at(seen, at >> 3, np.uint8(1) << (at & 7).astype(np.uint8))
                yield pa.RecordBatch.from_pydict({"shingle": values[often].view(np.int64), "n": counts[often]})

    counts = docs.select(text).mapInArrow(run, "shingle long, n long").groupBy("shingle").agg(F.sum("n").alias("n"))
    levels = files.written(counts.withColumn("level", F.floor(8 * F.log2("n")).cast("int")), "shingle-counts")
    lowest, total = 1000, 0
    for row in levels.groupBy("level").count().orderBy(F.desc("level")).collect():  # eight levels for each doubling
        total += row["count"]
        if total > FREQUENT:
            break
        lowest = row.level
    top = levels.where(F.col("level") >= lowest).select("shingle", "n").toArrow().sort_by([("n", "ascending"), ("shingle", "ascending")])
    return top["shingle"].to_numpy().view(np.uint64)


def indexed(docs: DataFrame, key: str, text: str) -> DataFrame:
    """Name, set size and index shingles of each document's set: key, n_shingles, node, shared, prefix.

    Among equal sets of one batch only the first has a prefix. `shared` is how
    many thousandths of the set are frequent shingles.
    """
    ship_package(docs.sparkSession)
    order = frequent_shingles(docs, text)
    by_value = np.argsort(order)
    frequent = docs.sparkSession.sparkContext.broadcast((order[by_value], by_value + 1))

    def compute(texts: pa.Array) -> list:
        values, bounds = shingle_sets(texts)
        nodes, sizes = _nodes(values, bounds), np.diff(bounds)
        known, rank = frequent.value
        place = np.minimum(np.searchsorted(known, values), max(0, len(known) - 1))
        ranks = np.where(known[place] == values, rank[place], 0) if len(known) else np.zeros(len(values), np.int64)
        need = np.where(sizes > 0, sizes - (PERCENT * sizes + 99) // 100 + 1, 0)
        first = np.zeros(len(nodes), bool)
        first[np.unique(nodes, return_index=True)[1]] = True
        shared = np.add.reduceat(np.append(ranks > 0, False).astype(np.int64), bounds[:-1]) * (sizes > 0)
        prefixes = []
        for k in np.flatnonzero(first & (sizes > 0)):
            own = slice(bounds[k], bounds[k + 1])
            prefixes.append(values[own][np.argsort(ranks[own], kind="stable")[: need[k]]])
        kept = np.cumsum(np.concatenate([[0], np.where(first, need, 0)])).astype(np.int32)
        flat = np.concatenate([np.zeros(0, np.uint64), *prefixes]).view(np.int64)
        return [pa.array(sizes.astype(np.int64)), pa.array(nodes), pa.array((1000 * shared // np.maximum(sizes, 1)).astype(np.int32)),
                pa.ListArray.from_arrays(pa.array(kept), pa.array(flat))]

    fields = "n_shingles long, node long, shared int, prefix array<long>"
    return files.written(tx.map_text(docs.select(F.col(key).alias("key"), text), text, fields, compute, drop_text=True), "shingle-index")


def meetings(index: DataFrame) -> DataFrame:
    """Pairs of nodes that may be similar because they share index shingles: pivot, node, crowded.

    In a shingle's short list every pair is counted, and a pair stays if it has
    as many shingles in common as its sizes demand of two similar sets. In a
    long list (crowded) nodes meet pivots instead, one for every two neighbouring
    classes of size, which hold all sets that are similar by their sizes. A pivot is the
    node with the largest part of frequent shingles: in a group of near copies, one with few changes.
    """
    size = F.col("shared").cast("long") * _SIZES + F.col("n_shingles")  # one number for both keeps the index small
    postings = index.select("node", size.alias("size"), F.explode("prefix").alias("shingle"))
    lists = postings.repartition("shingle").sortWithinPartitions("shingle", F.desc("size"), "node")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, crowd = None, None  # a short list, or shingle and pivots of a long one, that the next batch may continue
        for batch in batches:
            rows = np.stack([batch.column(c).to_numpy() for c in ("shingle", "node", "size")])
            rows[2] %= _SIZES
            rows = rows if held is None else np.concatenate([held, rows], axis=1)
            rows = rows[:, np.append(True, (rows[:2, 1:] != rows[:2, :-1]).any(axis=0))]
            pairs, held, crowd = _pairs_of_lists(rows, crowd, last=False)
            yield from _pair_batches(pairs)
        if held is not None:
            yield from _pair_batches(_pairs_of_lists(held, crowd, last=True)[0])

    found = lists.select("shingle", "node", "size").mapInArrow(run, "pivot long, node long, common long, demanded long, crowded boolean")
    pairs = found.groupBy("pivot", "node").agg(F.sum("common").alias("common"), F.min("demanded").alias("demanded"), F.max("crowded").alias("crowded"))
    return files.written(pairs.where("crowded or common >= demanded").select("pivot", "node", "crowded"), "meetings")


def _pairs_of_lists(rows: np.ndarray, crowd: tuple | None, last: bool):
    """Pairs from sorted lists (shingle, node, set size), and what the next batch needs to go on with the last list."""
    shingle = rows[0]
    starts = np.flatnonzero(np.append(True, shingle[1:] != shingle[:-1]))
    length = np.diff(np.append(starts, len(shingle)))
    long = length > SHORT_LIST
    known = crowd[1] if crowd is not None and shingle[0] == crowd[0] else {}
    long[0] |= bool(known)
    in_long = np.repeat(long, length)
    held, end = None, len(shingle)
    if not long[-1] and not last:
        end = starts[-1]
        held = rows[:, end:]
    pairs, pivots = _meet_pivots(rows[:, in_long], known)
    crowd = (shingle[-1], pivots) if long[-1] else None
    several = ~in_long & np.repeat(length > 1, length)
    several[end:] = False
    shingle, node, size = rows[:, several]
    found = [pairs]
    for step in range(1, min(SHORT_LIST, len(shingle))):
        a = np.flatnonzero(shingle[:-step] == shingle[step:])
        if not len(a):
            break
        b = a + step
        small, large = np.minimum(size[a], size[b]), np.maximum(size[a], size[b])
        near = 100 * small >= PERCENT * large
        a, b, small, large = a[near], b[near], small[near], large[near]
        overlap = -(-PERCENT * (small + large) // (100 + PERCENT))
        demanded = np.maximum(1, overlap + PERCENT * large // -100 + 1)
        found.append((np.minimum(node[a], node[b]), np.maximum(node[a], node[b]), demanded, np.zeros(len(a), bool)))
    return [np.concatenate(c) for c in zip(*found, strict=True)], held, crowd


def _meet_pivots(rows: np.ndarray, known: dict[int, int]) -> tuple[tuple[np.ndarray, ...], dict[int, int]]:
    """Pairs of long lists' nodes with the pivots of their size classes, and the last list's pivots.

    Sizes of similar sets differ by a factor of at most 100 / PERCENT, so they
    lie in the same class or in neighbours. `known` are pivots that the first
    list has from earlier batches.
    """
    shingle, node, size = (np.tile(r, 2) for r in rows)
    group = (np.log(np.maximum(size, 1)) / np.log(100 / PERCENT) + 1e-9).astype(np.int64)
    group[len(group) // 2 :] -= 1
    first_list = shingle == shingle[0] if len(shingle) else np.zeros(0, bool)
    order = np.lexsort([np.tile(np.arange(len(rows[0])), 2), group, shingle])
    shingle, node, group, first_list = shingle[order], node[order], group[order], first_list[order]
    starts = np.flatnonzero(np.append(True, (shingle[1:] != shingle[:-1]) | (group[1:] != group[:-1]))[: len(shingle)])
    pivots = node[starts]
    for k in np.flatnonzero(first_list[starts]) if known else []:
        pivots[k] = known.get(int(group[starts[k]]), pivots[k])
    around = np.repeat(pivots, np.diff(np.append(starts, len(shingle))))
    met = np.flatnonzero(around != node)
    going_on = rows[0][-1] if len(rows[0]) else None
    of_last = np.flatnonzero(shingle[starts] == going_on)
    found = dict(zip(group[starts[of_last]].tolist(), pivots[of_last].tolist(), strict=True))
    if known and len(rows[0]) and rows[0][0] == going_on:
        found = known | found
    return (around[met], node[met], np.zeros(len(met), np.int64), np.ones(len(met), bool)), found


def _pair_batches(pairs: list[np.ndarray]) -> Iterator[pa.RecordBatch]:
    """Count equal pairs of a batch before they are shuffled."""
    names = ["pivot", "node", "demanded", "crowded"]
    if len(pairs[0]):
        counted = pa.table(pairs, names).group_by(names).aggregate([([], "count_all")])
        counted = counted.rename_columns([{"count_all": "common"}.get(c, c) for c in counted.column_names])
        yield from counted.select(["pivot", "node", "common", "demanded", "crowded"]).combine_chunks().to_batches()


def _place(column: str):
    """A key's bit in the bitmap."""
    return F.pmod(F.xxhash64(column), F.lit(BITMAP))


def _key_bitmap(keys: DataFrame):
    """Broadcast bitmap, of fixed size, with the bits of all values of the column key."""
    bits = keys.select((_place("key") + 1).alias("bit")).groupBy(F.expr("bitmap_bucket_number(bit)").alias("part"))
    bitmap = np.zeros(BITMAP // 8, np.uint8)
    for row in bits.agg(F.expr("bitmap_construct_agg(bitmap_bit_position(bit))").alias("bits")).toLocalIterator():
        start = (row.part - 1) * len(row.bits)
        bitmap[start : start + len(row.bits)] = np.frombuffer(row.bits, np.uint8)
    return keys.sparkSession.sparkContext.broadcast(bitmap)


def _in_bitmap(bitmap: np.ndarray, at: np.ndarray) -> np.ndarray:
    return ((bitmap[at >> 3] >> (at & 7).astype(np.uint8)) & 1).astype(bool)


def _packed(values: np.ndarray, bounds: np.ndarray) -> pa.Array:
    """Sorted sets of hashes as binaries that hold the upper 48 bits of each."""
    upper = np.ascontiguousarray(values.astype("<u8").view(np.uint8).reshape(-1, 8)[:, 2:])
    return tx.binaries(upper.reshape(-1).view("V6"), bounds)


def _unpacked(data: np.ndarray) -> np.ndarray:
    values = np.zeros((len(data) // 6, 8), np.uint8)
    values[:, 2:] = data.reshape(-1, 6)
    return values.reshape(-1).view("<u8")


def candidate_sets(docs: DataFrame, index: DataFrame, met: DataFrame, key: str, text: str) -> DataFrame:
    """Shingle sets, as packed 48-bit hashes, of the nodes that met another.

    One text per node is read again. A bitmap of fixed size over the hashes of
    their keys picks them during the scan, so no other text is moved; should
    it fill up, more sets are kept than needed, never fewer. Only sets that come
    more than once, as rows with one key may bring them, are moved to keep one.
    """
    nodes = met.select("node").union(met.select("pivot")).distinct()
    chosen = index.join(nodes, "node", "left_semi").groupBy("node").agg(F.min("key").alias("key"))
    shared = _key_bitmap(chosen)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            wanted = _in_bitmap(shared.value, batch.column("at").to_numpy())
            for part in tx.slices(batch.filter(pa.array(wanted)), text):
                values, bounds = shingle_sets(tx.texts_of(part.column(text)))
                yield pa.RecordBatch.from_arrays([pa.array(_nodes(values, bounds)), _packed(values, bounds)], ["node", "shingles"])

    sets = docs.select(_place(key).alias("at"), text).mapInArrow(run, "node long, shingles binary")
    found = files.written(sets.where("node <> 0"), "shingle-sets")
    repeated = files.written(found.groupBy("node").count().where("count > 1").select("node"), "repeated-sets")
    return found.join(repeated, "node", "left_anti").unionByName(found.join(repeated, "node", "left_semi").dropDuplicates(["node"]))


def _blocks(members: DataFrame) -> DataFrame:
    """Deal each group's rows and columns into blocks of the matrix product.

    `members` has group, node, component, is_row and is_column. A group with r
    rows and c columns has about r / BLOCK * c / BLOCK blocks; each node goes to one
    block row or column of them.
    """
    many = lambda flag: F.ceil(F.sum(F.col(flag).cast("int")) / BLOCK).cast("int")
    sizes = members.groupBy("group").agg(many("is_row").alias("tall"), many("is_column").alias("wide"))
    dealt = members.join(sizes.where("tall > 0 and wide > 0"), "group")
    own = lambda n: F.pmod(F.xxhash64("node"), n).cast("int")
    every = lambda n: F.sequence(F.lit(0), n - 1)
    columns = dealt.where("is_column").select("group", "node", "component", F.lit(False).alias("is_row"), own(F.col("wide")).alias("j"), F.explode(every(F.col("tall"))).alias("i"))
    rows = dealt.where("is_row").select("group", "node", "component", "is_row", own(F.col("tall")).alias("i"), F.explode(every(F.col("wide"))).alias("j"))
    return columns.unionByName(rows).select(F.xxhash64("group", "i", "j").alias("block"), "node", "component", "is_row")


def product_links(members: DataFrame, sets: DataFrame) -> DataFrame:
    """Links between a group's rows and its members of other components: columns a and b.

    For each row one link per component suffices, as components are linked already.
    """
    blocks = files.written(_blocks(members), "product-blocks")
    placed = sets.join(blocks, "node").select("block", "node", "component", "is_row", "shingles").repartition("block").sortWithinPartitions("block")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in _whole_blocks(batches):
            a, b = links_in(table)
            yield pa.RecordBatch.from_arrays([pa.array(a), pa.array(b)], ["a", "b"])

    return placed.mapInArrow(run, "a long, b long")


def _whole_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """Regroup batches sorted by block so that none is cut."""
    held = []
    for batch in batches:
        if not len(batch):
            continue
        block = batch.column("block").to_numpy()
        start = int(np.searchsorted(block, block[-1]))
        if start or held and held[-1].column("block")[-1].as_py() != block[0]:
            if not start:
                yield pa.Table.from_batches(held)
                held = []
            else:
                yield pa.Table.from_batches([*held, batch.slice(0, start)])
                held = []
        held.append(batch.slice(start))
    if held:
        yield pa.Table.from_batches(held)


def links_in(table: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """Sparse product of whole blocks: overlaps of each row with the columns of its block that are similar enough."""
    packed = table["shingles"].combine_chunks().cast(pa.large_binary())
    data, offsets = tx.buffer_of(packed)
    bounds = (offsets - offsets[0]) // 6
    values = _unpacked(data[offsets[0] : offsets[-1]])
    block, node, component = (table[c].to_numpy() for c in ("block", "node", "component"))
    is_row = table["is_row"].to_numpy()
    sizes = np.diff(bounds)
    rows, columns = np.flatnonzero(is_row), np.flatnonzero(~is_row)
    column_values, inner = tx.take_ragged(values, bounds, columns)
    owner = np.repeat(columns, np.diff(inner))
    in_block = lambda v, who: tx.mixed(v + block[who].view(np.uint64) * np.uint64(0x9E3779B97F4A7C15))
    keys = in_block(column_values, owner)
    order = np.argsort(keys)
    keys, owner = keys[order], owner[order]
    found_a, found_b = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
    for at in range(0, len(rows), 256):
        some = rows[at : at + 256]
        row_values, row_bounds = tx.take_ragged(values, bounds, some)
        wanted = in_block(row_values, np.repeat(some, np.diff(row_bounds)))
        low, high = np.searchsorted(keys, wanted), np.searchsorted(keys, wanted, side="right")
        work = np.concatenate([[0], np.cumsum(high - low)])[row_bounds]
        for x, y in tx.runs(work, _PRODUCT):
            inside = slice(row_bounds[x], row_bounds[y])
            counts = high[inside] - low[inside]
            hits = np.arange(counts.sum()) + np.repeat(low[inside] - (np.cumsum(counts) - counts), counts)
            who = np.repeat(np.repeat(np.arange(x, y), np.diff(row_bounds[x : y + 1])), counts)
            pair, overlap = np.unique(who * len(node) + owner[hits], return_counts=True)
            a, b = some[pair // len(node)], pair % len(node)
            near = (component[a] != component[b]) & (100 * overlap >= PERCENT * (sizes[a] + sizes[b] - overlap))
            a, b = a[near], b[near]
            once = np.unique(np.stack([node[a], component[b]]), axis=1, return_index=True)[1]
            found_a.append(node[a[once]])
            found_b.append(node[b[once]])
    return np.concatenate(found_a), np.concatenate(found_b)


def linked_nodes(docs: DataFrame, index: DataFrame, key: str, text: str) -> DataFrame:
    """Component of each node that is linked to a smaller one: node, component."""
    met = meetings(index)
    sets = candidate_sets(docs, index, met, key, text)
    pivots = met.groupBy("pivot").agg(F.max("crowded").alias("crowded"))
    star = (
        met.select(F.col("pivot").alias("group"), "node", F.lit(False).alias("is_row"))
        .unionByName(pivots.select(F.col("pivot").alias("group"), F.col("pivot").alias("node"), F.lit(True).alias("is_row")))
        .withColumns({"component": F.col("node"), "is_column": ~F.col("is_row")})
    )
    links = files.written(product_links(star, sets), "pivot-links")
    found = components(links)

    def named(df: DataFrame, column: str, name: str) -> DataFrame:
        known = found.select(F.col("node").alias("_node"), F.col("component").alias("_component"))
        joined = df.join(known, F.col(column) == F.col("_node"), "left")
        return joined.withColumn(name, F.coalesce("_component", column)).drop("_node", "_component")

    crowds = met.where("crowded").select("pivot", "node").union(pivots.where("crowded").select("pivot", F.col("pivot").alias("node")))
    around = named(named(crowds, "pivot", "group"), "node", "component").select("group", "node", "component").distinct()
    rest = around.withColumns({"is_row": F.col("component") != F.col("group"), "is_column": F.lit(True)})
    more = files.written(product_links(rest, sets), "further-links")
    if more.isEmpty():
        return found
    return components(found.select(F.col("node").alias("a"), F.col("component").alias("b")).union(more))


def link(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Shingle count and group of each document: key, n_shingles, component_id.

    component_id is the smallest key reachable over links, the document's own
    included. A document of fewer than five words has one shingle, all its words; one
    without words has none and stays alone. Null keys never name a group that
    has others. Equal sets are told by 64-bit names: among n different sets,
    n * n / 2**64 pairs or so are taken for equal by chance.
    """
    index = indexed(docs, key, text)
    found = linked_nodes(docs, index, key, text)
    nodes = index.where("node <> 0").groupBy("node").agg(F.min("key").alias("low"), F.count("*").alias("n"))
    placed = nodes.join(found, "node", "left").withColumn("component", F.coalesce("component", "node"))
    groups = placed.groupBy("component").agg(F.min("low").alias("component_id"), F.sum("n").alias("n")).where("n > 1").drop("n")
    names = files.written(placed.join(groups, "component").select(F.col("node").alias("_node"), "component_id"), "copy-groups")
    return index.join(names, F.col("node") == F.col("_node"), "left").select(
        F.col("key").alias(key), "n_shingles", F.coalesce("component_id", "key").alias("component_id"))


def keep_one(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """The documents without near copies: of each group the one with the smallest key stays.

    Of rows that share a key one stays. Rows without key can't be named and all
    stay. A bitmap over the keys of copies tells most other rows apart while they
    are read, so that only copies' texts are moved.
    """
    linked = link(docs, key, text).where(F.col(key).isNotNull()).groupBy(F.col(key).alias("key")).agg(
        F.count("*").alias("n"), F.max(F.col("component_id") == F.col(key)).alias("first"))
    copies = files.written(linked.where("n > 1 or not first"), "copies")
    shared = _key_bitmap(copies)
    maybe = F.pandas_udf(lambda at: at.__class__(_in_bitmap(shared.value, at.to_numpy())), "boolean")
    flagged = docs.withColumn("_maybe", maybe(_place(key)) & F.col(key).isNotNull())
    moved = flagged.where("_maybe").join(copies.where("not first").select(F.col("key").alias(key)), key, "left_anti")
    return flagged.where("not _maybe").unionByName(moved.dropDuplicates([key])).drop("_maybe")


def link_documents(spark, folder: str) -> DataFrame:
    """Groups of near copies among all documents."""
    return link(spark.read.parquet(f"{folder}/documents.parquet"))
