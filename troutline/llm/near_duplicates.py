"""Documents linked by the Jaccard similarity of their word shingles.

The join is exact and works in four steps:

1. Every text becomes its set of shingle hashes; equal sets are one node.
2. A set can only have a partner if nearly all of its shingles occur in some
   other set. Shingles in half of the hash range are counted over the corpus,
   as packed blocks, and sets that miss this bound are done.
3. The rest are put into groups of similar sets. A token-group matrix holds
   each group's rarest shingles; a set opens a group only if it shares one of
   them, and inside a task only if it overlaps the union of the group's
   shingles far enough. Opened groups are compared member by member.
4. Links are reduced to connected components.

No step emits the pairs of a group of copies: sets in one group pass on just
the links that join parts not joined before.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from troutline.llm.common import map_batches, slices, table
from troutline.operators.stage import stage

# Letters A-Z lower-cased, blanks unified.
WORD_BYTES = bytes(b + 32 if 65 <= b <= 90 else 32 if 9 <= b <= 13 else b for b in range(256))
BASE = 0x9E3779B97F4A7C15 | 1
BLOCK_TOKENS = 1_000_000
GROUP_SETS = 256
QUERIES_PER_TASK = 4096
WANTED_IDS = 1_000_000


def _mix(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _powers(base: int, n: int) -> np.ndarray:
    factors = np.full(n, base, np.uint64)
    factors[:1] = 1
    return np.cumprod(factors)


def shingle_sets(texts: list[str | None], width: int) -> list[np.ndarray]:
    """Sorted distinct 64-bit hashes of each text's ``width``-word shingles.

    A text with fewer words has one shingle, one without words none. Words
    are hashed as polynomials of their bytes, all at once, from a running sum.
    """
    parts = [(t or "").encode().translate(WORD_BYTES) for t in texts]
    data = np.frombuffer(b" " + b" ".join(parts) + b" ", np.uint8)
    edge = np.diff((data != 32).astype(np.int8))
    start, end = np.flatnonzero(edge == 1) + 1, np.flatnonzero(edge == -1) + 1
    sums = np.concatenate([[np.uint64(0)], np.cumsum(data * _powers(BASE, len(data)), dtype=np.uint64)])
    words = _mix((sums[end] - sums[start]) * _powers(pow(BASE, -1, 1 << 64), len(data))[start])
    borders = np.searchsorted(start, np.cumsum([1, *(len(p) + 1 for p in parts)]))
    run = words[: max(len(words) - width + 1, 0)].copy()
    for j in range(1, width):
        run = _mix(run * np.uint64(BASE) + words[j : j + len(run)])
    out = []
    for a, b in zip(borders, borders[1:]):
        if b - a >= width:
            out.append(np.unique(run[a : b - width + 1].view(np.int64)))
        else:
            whole = words[a : min(a + 1, b)]
            for j in range(a + 1, b):
                whole = _mix(whole * np.uint64(BASE) + words[j : j + 1])
            out.append(whole.view(np.int64))
    return out


def _lists(arrays: list[np.ndarray]) -> pa.Array:
    offsets = np.cumsum([0, *map(len, arrays)], dtype=np.int32)
    return pa.ListArray.from_arrays(pa.array(offsets), pa.array(np.concatenate(arrays), pa.int64()))


def _set_id(tokens: np.ndarray) -> int | None:
    if not len(tokens):
        return None
    return int.from_bytes(hashlib.blake2b(tokens.tobytes(), digest_size=8).digest(), "little", signed=True)


def document_sets(texts: DataFrame, width: int, with_tokens: bool) -> DataFrame:
    """``id, n, half, set_id`` per row of ``id, text``, and the shingle hashes
    as ``tokens`` if asked for. ``half`` counts the non-negative ones,
    ``set_id`` is a 64-bit digest of the set, null if it is empty."""
    kind = texts.schema["id"].dataType.simpleString()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[list]:
        for b in slices(batches, 256):
            sets = shingle_sets(b["text"].to_pylist(), width)
            columns = [b["id"], [len(s) for s in sets], [int((s >= 0).sum()) for s in sets], [_set_id(s) for s in sets]]
            yield [*columns, _lists(sets)] if with_tokens else columns

    return map_batches(texts, run, f"id {kind}, n int, half int, set_id long" + ", tokens array<long>" * with_tokens)


def _allowed(percent: int) -> str:
    """Shingles of a set that a linked set may lack, as SQL over ``n``."""
    return f"(n - ceil({percent} * n / 100))"


def sets_with_company(texts: DataFrame, sets: DataFrame, width: int, percent: int) -> DataFrame:
    """``set_id, id`` of the sets whose shingles occur often enough in others.

    Tasks sort the hashes of many sets at once. One that two sets of a task
    share is counted on the spot and sent on once, as known to be shared; all
    others travel with their set in blocks by hash range, so a shingle in a
    third of all texts costs one entry per task. Blocks hold 32 bits of each
    hash and 31 of each set. A clash of hashes makes a count too high, which keeps a set
    that the comparison then drops. If two linked sets clash, about one pair in
    two billion, their common shingles count as not shared and the link can be
    lost.
    """
    total = sets.agg(F.sum("half").alias("n")).first()["n"] or 0
    blocks = 1 + total // BLOCK_TOKENS

    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[list]:
        held: list[np.ndarray] = []
        for b in slices(batches, 256):
            held += [s for s in shingle_sets(b["text"].to_pylist(), width) if len(s)]
            if sum(map(len, held)) >= BLOCK_TOKENS:
                yield from _packed(held, blocks)
                held = []
        if held:
            yield from _packed(held, blocks)

    parts = int(texts.sparkSession.conf.get("spark.sql.shuffle.partitions"))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[list]:
        block, held, found = None, [], []
        for b in batches:
            for at, tokens, owners in zip(*(b[c].to_pylist() for c in ("block", "tokens", "owners"))):
                if at != block and held:
                    found.append(_counted(held))
                    held = []
                block = at
                if at < 0:
                    found.append((np.frombuffer(tokens, np.uint32), np.frombuffer(owners, np.uint32)))
                else:
                    held.append((tokens, owners))
                if sum(len(o) for o, _ in found) >= BLOCK_TOKENS:
                    yield _split(*_tally(found), parts)
                    found = []
        if held:
            found.append(_counted(held))
        if found:
            yield _split(*_tally(found), parts)

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[list]:
        found = []
        for b in batches:
            for owners, counts in zip(b["tokens"].to_pylist(), b["owners"].to_pylist()):
                found.append((np.frombuffer(owners, np.uint32), np.frombuffer(counts, np.uint32)))
            found = [_tally(found)] if found else []
        if found:
            yield list(found[0])

    packed = "block long, tokens binary, owners binary"
    spread = F.when(F.col("block") < 0, F.xxhash64("tokens")).otherwise(F.col("block"))
    dealt = map_batches(texts, send, packed).repartition(spread).sortWithinPartitions("block")
    shared = map_batches(map_batches(dealt, count, packed).repartition("block"), add, "owner long, shared long")
    shared = shared.groupBy("owner").agg(F.sum("shared").alias("shared"))
    each = sets.where("set_id is not null").groupBy("set_id").agg(
        F.min("id").alias("id"), F.first("n").alias("n"), F.first("half").alias("half")
    )
    counted = each.withColumn("owner", F.expr(OWNER)).join(shared, "owner", "left")
    return counted.where(f"coalesce(shared, 0) >= half - {_allowed(percent)}").select("set_id", "id")


OWNER = "(set_id & 4294967295) | 1"


def _packed(sets: list[np.ndarray], blocks: int) -> Iterator[list]:
    """The sets' non-negative hashes: counts of those shared here, and blocks."""
    named = {_set_id(s): s[s >= 0] for s in sets}
    tokens = np.concatenate(list(named.values()))
    owners = np.repeat(np.array([i & 0xFFFFFFFF | 1 for i in named], np.uint32), [len(s) for s in named.values()])
    order = np.argsort(tokens, kind="stable")
    tokens, owners = tokens[order], owners[order]
    shared, first = _shared(tokens)
    known, counts = np.unique(owners[shared], return_counts=True)
    yield [[-1], [known.tobytes()], [counts.astype(np.uint32).tobytes()]]
    owners, tokens = np.where(shared, np.uint32(0), owners)[first], tokens[first]
    cuts = np.searchsorted((tokens >> 31) * blocks >> 32, np.arange(blocks + 1))
    used = [i for i in range(blocks) if cuts[i] < cuts[i + 1]]
    part = lambda column: [column[cuts[i] : cuts[i + 1]].tobytes() for i in used]
    yield [used, part((tokens & 0xFFFFFFFF).astype(np.uint32)), part(owners)]


def _shared(tokens: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For sorted tokens: which occur more than once, and first occurrences."""
    same = np.concatenate([[False], tokens[1:] == tokens[:-1], [False]])[: len(tokens) + 1]
    return same[:-1] | same[1:], ~same[:-1]


def _counted(blocks: list[tuple[bytes, bytes]]) -> tuple[np.ndarray, np.ndarray]:
    """How many hashes of a block each set shares with another set."""
    tokens = np.frombuffer(b"".join(t for t, _ in blocks), np.uint32).astype(np.uint64)
    owners = np.frombuffer(b"".join(o for _, o in blocks), np.uint32)
    pairs = np.unique(tokens << np.uint64(32) | owners)
    owners = pairs.astype(np.uint32)[_shared(pairs >> np.uint64(32))[0]]
    return np.unique(owners[owners != 0], return_counts=True)


def _tally(found: list[tuple[np.ndarray, np.ndarray]]) -> tuple[np.ndarray, np.ndarray]:
    owners, place = np.unique(np.concatenate([o for o, _ in found]), return_inverse=True)
    return owners, np.bincount(place, np.concatenate([c for _, c in found]), len(owners)).astype(np.uint32)


def _split(owners: np.ndarray, counts: np.ndarray, parts: int) -> list:
    """Counts cut by owner range into one packed row per part."""
    cuts = np.searchsorted(owners.astype(np.int64) * parts >> 32, np.arange(parts + 1))
    used = [i for i in range(parts) if cuts[i] < cuts[i + 1]]
    part = lambda column: [column[cuts[i] : cuts[i + 1]].tobytes() for i in used]
    return [used, part(owners), part(counts)]


def chosen_sets(texts: DataFrame, chosen: DataFrame, width: int) -> DataFrame:
    """The sets of ``chosen`` (``set_id, id``) with their shingles, stored.

    Their ids are sent to every task, about ``WANTED_IDS`` at a time, so the
    texts stay in place; they are read once per slice of ids.
    """
    count, found = 1 + chosen.count() // WANTED_IDS, []
    for i in range(count):
        part = chosen.where(F.pmod(F.xxhash64("id"), F.lit(count)) == i)
        again = document_sets(texts.join(F.broadcast(part.select("id").distinct()), "id", "left_semi"), width, True)
        sets = again.join(part.select("set_id"), "set_id", "left_semi").dropDuplicates(["set_id"])
        found.append(stage(sets, "near-sets"))
    return reduce(DataFrame.unionByName, found)


def open_groups(sets: DataFrame, percent: int) -> tuple[DataFrame, DataFrame]:
    """Groups of similar sets, and the groups each set has to be compared with.

    Returns ``(set_id, home)`` and ``(set_id, grp)``. With shingles ordered from
    rare to frequent, two linked sets share one of the first that a partner
    may lack, plus one; only these enter the matrix and the lookup.
    """
    tokens = sets.select("set_id", "n", F.explode("tokens").alias("token"))
    known = tokens.groupBy("token").agg(F.count(F.lit(1)).alias("sets")).where("sets > 1")
    common = tokens.join(known, "token")
    ranked = common.selectExpr(
        "set_id",
        "n",
        "token",
        "row_number() over (partition by set_id order by sets, token) as place",
        "count(1) over (partition by set_id) as common",
        "min(token) over (partition by set_id) as family",
    )
    # Shingles of no other set come first in the order and match nothing.
    rare = stage(ranked.where(f"place <= {_allowed(percent)} + 1 - (n - common)").drop("place", "common"), "near-rare")
    families = rare.select("set_id", "family").distinct()
    sizes = families.groupBy("family").agg(F.count(F.lit(1)).alias("size"))
    chunk = F.pmod(F.xxhash64("set_id"), F.ceil(F.col("size") / GROUP_SETS))
    homes = stage(families.join(sizes, "family").select("set_id", F.xxhash64("family", chunk).alias("home")), "near-homes")
    placed = rare.join(homes, "set_id")
    matrix = placed.groupBy("token", F.col("home").alias("grp")).agg(F.min("n").alias("least"), F.max("n").alias("most"))
    fits = f"grp >= home and 100 * n >= {percent} * least and 100 * most >= {percent} * n"
    return homes, placed.join(matrix, "token").where(fits).select("set_id", "grp").distinct()


class Group:
    """Members of an opened group, indexed by shingle."""

    def __init__(self, members: list[tuple[int, np.ndarray]], percent: int):
        self.ids = [m for m, _ in members]
        self.percent = percent
        self.sizes = np.array([len(t) for _, t in members])
        tokens = np.concatenate([t for _, t in members])
        order = np.argsort(tokens, kind="stable")
        self.holders = np.repeat(np.arange(len(members)), self.sizes)[order]
        self.union, self.first = np.unique(tokens[order], return_index=True)
        self.last = np.append(self.first[1:], len(tokens))
        self.joined = np.arange(len(members))  # parts of the group linked so far

    def links(self, set_id: int, tokens: np.ndarray) -> Iterator[int]:
        """One linked member for each part that the set joins."""
        at = np.minimum(np.searchsorted(self.union, tokens), len(self.union) - 1)
        at = at[self.union[at] == tokens]
        if 100 * len(at) < self.percent * len(tokens):
            return
        counts = self.last[at] - self.first[at]
        steps = np.arange(counts.sum()) + np.repeat(self.first[at] - np.cumsum(counts) + counts, counts)
        both = np.bincount(self.holders[steps], minlength=len(self.ids))
        linked = np.flatnonzero(100 * both >= self.percent * (self.sizes + len(tokens) - both))
        parts, where = np.unique(self.joined[linked], return_index=True)
        if len(parts) > 1:
            self.joined[np.isin(self.joined, parts)] = parts[0]
        for i in linked[where]:
            if self.ids[i] != set_id:
                yield self.ids[i]


def find_links(sets: DataFrame, percent: int) -> DataFrame:
    """Pairs ``a, b`` of linked sets that keep all linked sets connected;
    ``sets`` is read several times."""
    homes, opened = open_groups(sets, percent)
    opened = stage(opened, "near-opened")
    tasks = opened.groupBy("grp").agg(F.ceil(F.count(F.lit(1)) / QUERIES_PER_TASK).alias("parts"))
    asked = opened.join(tasks, "grp").select(
        "set_id", "grp", F.pmod(F.xxhash64("set_id"), F.col("parts")).alias("part"), F.lit(1).alias("asks")
    )
    members = homes.join(tasks, F.col("home") == F.col("grp")).select(
        "set_id", "grp", F.explode(F.sequence(F.lit(0).cast("long"), F.col("parts") - 1)).alias("part"), F.lit(0).alias("asks")
    )
    rows = members.unionByName(asked).join(sets.select("set_id", "tokens"), "set_id")

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[list]:
        current, members, group = None, [], None
        for b in batches:
            pairs: list[tuple[int, int]] = []
            tokens, at = b["tokens"].values.to_numpy(), b["tokens"].offsets.to_numpy()
            keys = zip(*(b[c].to_pylist() for c in ("grp", "part", "asks", "set_id")))
            for i, (grp, part, asks, set_id) in enumerate(keys):
                if (grp, part) != current:
                    current, members, group = (grp, part), [], None
                own = tokens[at[i] : at[i + 1]]
                if not asks:
                    members.append((set_id, own.copy()))
                    continue
                group = group or Group(members, percent)
                pairs += [(set_id, other) for other in group.links(set_id, own)]
            if pairs:
                yield [list(c) for c in zip(*pairs)]

    dealt = rows.repartition("grp", "part").sortWithinPartitions("grp", "part", "asks")
    return map_batches(dealt.select("grp", "part", "asks", "set_id", "tokens"), compare, "a long, b long")


def connected_components(edges: DataFrame) -> DataFrame:
    """``node, component`` for every node of ``edges`` (columns ``a``, ``b``);
    the component is its smallest node.

    Each round links every neighbour of a node to the smallest one around it,
    first the larger neighbours, then the smaller ones, until each node points
    at the smallest of its component.
    """
    edges = stage(edges.where("a <> b").selectExpr("greatest(a, b) as a", "least(a, b) as b").distinct(), "links")
    before = None
    while True:
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        lowest = both.groupBy("a").agg(F.min("b").alias("low")).selectExpr("a", "least(a, low) as low")
        larger = both.where("b > a").join(lowest, "a").selectExpr("b as a", "low as b").distinct()
        down = larger.groupBy("a").agg(F.min("b").alias("low"))
        smaller = larger.join(down, "a").selectExpr("if(b = low, a, b) as a", "low as b").where("a <> b").distinct()
        seen = Observation("links")
        edges = stage(smaller.observe(seen, F.count(F.lit(1)).alias("n"), F.expr("bit_xor(xxhash64(a, b))").alias("sum")), "links")
        now = (seen.get["n"], seen.get["sum"])
        if now == before or not now[0]:
            return edges.selectExpr("a as node", "b as component").unionByName(
                edges.selectExpr("b as node", "b as component").distinct()
            )
        before = now


def near_duplicate_groups(
    documents: DataFrame, width: int = 5, percent: int = 80, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """``id_col, n_shingles, component_id``, one row per input row.

    Two documents link when their sets of ``width``-word shingles (ASCII
    letters in lower case) have a Jaccard similarity of ``percent`` or more;
    ``component_id`` is the smallest id reachable by links. A text of fewer
    words is one shingle; null and blank texts link with nothing. Repeated
    rows are copies of each other. A row with a null id links with nothing
    and has a null component. Other columns are ignored.
    """
    texts = documents.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    rows = stage(document_sets(texts, width, False), "near-documents")
    known = texts.where("id is not null and text is not null")
    chosen = stage(sets_with_company(known, rows.where("id is not null"), width, percent), "near-chosen")
    parts = stage(connected_components(find_links(chosen_sets(known, chosen, width), percent)), "near-parts")
    nodes = rows.where("set_id is not null").groupBy("set_id").agg(F.min("id").alias("least"))
    placed = stage(
        nodes.join(parts, nodes["set_id"] == parts["node"], "left").selectExpr("set_id", "least", "coalesce(component, set_id) as part"),
        "near-placed",
    )
    named = placed.join(placed.groupBy("part").agg(F.min("least").alias("component")), "part").select("set_id", "component")
    filled = rows.where("set_id is not null").join(named, "set_id").select("id", "n", "component")
    blank = rows.where("set_id is null").select("id", "n", F.col("id").alias("component"))
    return filled.unionByName(blank).selectExpr(
        f"id as `{id_col}`", "cast(n as long) as n_shingles", "if(id is null, null, component) as component_id"
    )


def drop_near_duplicates(
    documents: DataFrame, width: int = 5, percent: int = 80, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """``documents`` with one row of each near-duplicate group, the one with
    the smallest id; null ids come last. Rows without words are copies only if
    they share an id. All columns stay as they are.

    If ids repeat or are null, the rows are stored once more under keys of
    their own, so that each row is judged by its own text.
    """
    repeated = documents.groupBy(F.col(id_col).alias("id")).agg(F.count(F.lit(1)).alias("n")).where("n > 1 or id is null")
    if repeated.isEmpty():
        groups = near_duplicate_groups(documents, width, percent, id_col, text_col)
        copies = groups.where(F.col(id_col) > F.col("component_id")).select(id_col).distinct()
        return documents.join(copies, id_col, "left_anti").select(*documents.columns)
    own = F.col(id_col)
    key = F.struct(own.isNull().alias("missing"), own.alias("id"), F.monotonically_increasing_id().alias("row"))
    keyed = stage(documents.select(key.alias("key"), F.struct("*").alias("document")), "near-keyed")
    groups = stage(near_duplicate_groups(keyed, width, percent, "key", f"document.`{text_col}`"), "near-groups")
    blank = groups.where("n_shingles = 0 and not key.missing").select("key", "key.id")
    least = blank.groupBy("id").agg(F.min("key").alias("least"))
    copies = groups.where("key > component_id").select("key")
    copies = copies.unionByName(blank.join(least, "id").where("key > least").select("key"))
    return keyed.join(copies, "key", "left_anti").select("document.*")


def document_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Near-duplicate groups of all documents by 4-word shingles at 85 %."""
    return near_duplicate_groups(table(spark, tables_dir, "documents"), width=4, percent=85)
