"""The trie of conversation prefixes, built from adaptive radix trees.

Training on conversations that begin alike repeats the same turns.  The trie has one
node for each distinct sequence of first turns, with the conversations that share it.

Every turn becomes a fixed-width id, the leading bytes of a SHA-256 digest, and a
conversation the big-endian concatenation of its turns' ids.  Spark sorts these keys
and cuts them into blocks of bounded size, whatever one prefix holds.  Each block is
one adaptive radix tree with compressed paths and node layouts that grow with the
number of children; only byte depths that end a turn are nodes of the trie.  Nodes
that reach over a block's edge are known from its neighbouring keys, and their parts
are added up afterwards.
"""

from __future__ import annotations

import hashlib
from bisect import bisect_left
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from recordsync.llm.storage import stored
from recordsync.operators.sequence import with_row_seq
from recordsync.workspace import ship_by_value

ID_BYTES = 16
BLOCK_ROWS = 1024
SALTS = 16
NO_ENDS = hashlib.sha256(b"").hexdigest()
PARTS = (
    "node binary, parent binary, parent_conv_id long, depth long, shared boolean, conv_id long, n_convs long, "
    "n_children long, n_leaves long, saved_tokens long"
)


class RadixNode:
    """A node of an adaptive radix tree: a compressed path, the rows that end there, and children by byte.

    Up to 16 children are kept as sorted bytes, up to 48 behind an index of 256
    slots, and more in 256 places of their own.
    """

    __slots__ = ("path", "ends", "any_row", "edges", "children")

    def __init__(self, path: bytes, any_row: int) -> None:
        self.path, self.any_row = path, any_row
        self.ends: list[int] = []
        self.edges: bytearray | None = bytearray()
        self.children: list[RadixNode | None] = []

    def child(self, byte: int) -> RadixNode | None:
        if self.edges is None:
            return self.children[byte]
        if len(self.edges) == 256:
            slot = self.edges[byte]
            return self.children[slot - 1] if slot else None
        place = self.edges.find(byte)
        return None if place < 0 else self.children[place]

    def put(self, byte: int, node: RadixNode) -> None:
        """Add the child for ``byte`` or replace it."""
        if self.edges is not None and len(self.edges) < 256:
            place = bisect_left(self.edges, byte)
            if place < len(self.edges) and self.edges[place] == byte:
                self.children[place] = node
                return
            if len(self.children) < 16:
                self.edges.insert(place, byte)
                self.children.insert(place, node)
                return
            index = bytearray(256)
            for slot, edge in enumerate(self.edges, 1):
                index[edge] = slot
            self.edges = index
        if self.edges is not None:
            if slot := self.edges[byte]:
                self.children[slot - 1] = node
                return
            if len(self.children) < 48:
                self.children.append(node)
                self.edges[byte] = len(self.children)
                return
            self.children = [self.children[slot - 1] if slot else None for slot in self.edges]
            self.edges = None
        self.children[byte] = node


def common_bytes(a: bytes, b: bytes) -> int:
    """Length of the longest common prefix."""
    low, high = 0, min(len(a), len(b))
    while low < high:
        middle = (low + high + 1) // 2
        if a[low:middle] == b[low:middle]:
            low = middle
        else:
            high = middle - 1
    return low


def radix_tree(keys: list[bytes]) -> RadixNode:
    """The adaptive radix tree of ``keys``; rows are positions in the list."""
    root = RadixNode(b"", 0)
    for row, key in enumerate(keys):
        node, at = root, 0
        while at < len(key):
            below = node.child(key[at])
            if below is None:
                below = RadixNode(key[at:], row)
                node.put(key[at], below)
                node, at = below, len(key)
                break
            same = common_bytes(below.path, key[at : at + len(below.path)])
            if same < len(below.path):  # split the compressed path
                upper = RadixNode(below.path[:same], below.any_row)
                node.put(key[at], upper)
                below.path = below.path[same:]
                upper.put(below.path[0], below)
                below = upper
            node, at = below, at + same
        node.ends.append(row)
    return root


def turn_nodes(root: RadixNode, keys: list[bytes]) -> Iterator[tuple[int, int, int, list[int], bytes]]:
    """``parent, depth, row, ends, digest`` of every turn-aligned node, parents first.

    ``parent`` is a position in this sequence and ``row`` any row below the node.
    """
    yield -1, 0, root.any_row, root.ends, hashlib.sha256(b"").digest()[:ID_BYTES]
    count = 1
    stack = [(child, 0, 0, hashlib.sha256()) for child in root.children if child]
    while stack:
        node, start, parent, digest = stack.pop()
        end, key = start + len(node.path), keys[node.any_row]
        for depth in range(start // ID_BYTES + 1, end // ID_BYTES + 1):
            digest = digest.copy()
            digest.update(key[(depth - 1) * ID_BYTES : depth * ID_BYTES])
            ends = node.ends if depth * ID_BYTES == end else []
            yield parent, depth, node.any_row, ends, digest.digest()[:ID_BYTES]
            parent, count = count, count + 1
        stack += [(child, end, parent, digest) for child in node.children if child]


def _block_nodes(block: pa.Table) -> pa.Table:
    """The trie nodes of one block of sorted keys, with what the block adds to each."""
    block = block.sort_by("row_seq")
    keys, place = block["key"].to_pylist(), block["place"].to_pylist()
    before = keys.pop(0) if place[0] < 0 else None
    after = keys.pop() if place[-1] > 0 else None
    own = block.slice(int(before is not None), len(keys))
    convs, words = own["conv_id"].to_pylist(), own["words"].to_pylist()
    # Nodes down to these depths also lie in the block before or after.
    known = -1 if before is None or not keys else common_bytes(before, keys[0]) // ID_BYTES
    goes_on = -1 if after is None or not keys else common_bytes(keys[-1], after) // ID_BYTES
    # After a last block that is full, its last key stands alone.
    nodes = list(turn_nodes(radix_tree(keys), keys)) if keys else []
    size = len(nodes)
    n_convs, least = [len(n[3]) for n in nodes], [min((convs[r] for r in n[3]), default=None) for n in nodes]
    below, children, leaves, saved, shared = [0] * size, [0] * size, [0] * size, [0] * size, [False] * size
    for i in range(size - 1, -1, -1):
        parent, depth, row, _, _ = nodes[i]
        old = depth <= known and keys[row][: depth * ID_BYTES] == keys[0][: depth * ID_BYTES]
        continued = depth <= goes_on and keys[row][: depth * ID_BYTES] == keys[-1][: depth * ID_BYTES]
        shared[i] = old or continued
        leaves[i] += not below[i] and not continued  # the last block that holds a node knows
        if depth:  # the first block that holds a node counts its turn once
            saved[i] += (n_convs[i] - (not old)) * words[row][depth - 1]
            n_convs[parent] += n_convs[i]
            least[parent] = least[i] if least[parent] is None else min(least[parent], least[i])
            below[parent] += 1
            children[parent] += not old
            leaves[parent] += leaves[i]
            saved[parent] += saved[i]
    parents = [n[0] for n in nodes]
    columns = {
        "node": pa.array([n[4] for n in nodes], pa.binary()),
        "parent": pa.array([nodes[p][4] if p >= 0 and shared[p] else None for p in parents], pa.binary()),
        "parent_conv_id": pa.array([least[p] if p >= 0 and not shared[p] else None for p in parents], pa.int64()),
        "depth": pa.array([n[1] for n in nodes], pa.int64()),
        "shared": pa.array(shared, pa.bool_()),
    }
    numbers = {"conv_id": least, "n_convs": n_convs, "n_children": children, "n_leaves": leaves, "saved_tokens": saved}
    return pa.table(columns | {name: pa.array(values, pa.int64()) for name, values in numbers.items()})


def _end_digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """SHA-256 of the ids of each node's finished conversations, from rows sorted by node and id."""
    node, digest = None, None
    for batch in batches:
        nodes, digests = [], []
        for at, conv in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
            if at == node:
                digest.update(b",%d" % conv)
                continue
            if node is not None:
                nodes.append(node)
                digests.append(digest.hexdigest())
            node, digest = at, hashlib.sha256(b"%d" % conv)
        yield pa.RecordBatch.from_arrays([pa.array(nodes, pa.binary()), pa.array(digests, pa.string())], ["node", "ends_sha256"])
    if node is not None:
        yield pa.RecordBatch.from_arrays([pa.array([node], pa.binary()), pa.array([digest.hexdigest()])], ["node", "ends_sha256"])


def conversation_keys(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """``conv_id, key, words``: every conversation's turn ids in one binary, and words per turn."""
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    turn = F.struct(
        F.col("turn").alias("turn"),
        F.substring(F.sha2(F.concat(F.length(role).cast("string"), F.lit(":"), role, text), 256), 1, 2 * ID_BYTES).alias("id"),
        F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")).cast("long").alias("words"),
    )
    rows = turns.where("conv_id IS NOT NULL").select(F.col("conv_id").cast("long").alias("conv_id"), turn.alias("turn"))
    if conversations is not None:
        more = conversations.where("conv_id IS NOT NULL").select(F.col("conv_id").cast("long").alias("conv_id"))
        rows = rows.unionByName(more, allowMissingColumns=True)
    rows = rows.groupBy("conv_id").agg(F.sort_array(F.collect_list("turn")).alias("turns"))
    return rows.select("conv_id", F.unhex(F.array_join("turns.id", "")).alias("key"), F.col("turns.words").alias("words"))


def prefix_nodes(turns: DataFrame, conversations: DataFrame | None = None, block_rows: int = BLOCK_ROWS) -> DataFrame:
    """One row per distinct sequence of first turns of the conversations, from the empty one on.

    ``turns`` needs ``conv_id``, ``turn``, ``role`` and ``text``; other columns are
    ignored.  ``conversations`` may name further ``conv_id``, which have no turns
    unless ``turns`` holds some.  Turns are equal if role and text are.  Returns

    * ``conv_id``, the least conversation that starts with the node's turns, and ``depth``, their number;
    * ``parent_conv_id``, that of the node one turn shorter, null for the root;
    * ``n_convs``, the conversations that start so, ``n_children`` and ``n_leaves``,
      the childless nodes of the subtree, its top included;
    * ``saved_tokens``, the words that need no second reading in the subtree: for each
      node the words of its last turn, times its conversations but one;
    * ``ends_sha256``, SHA-256 of the ids of conversations that end here, ascending, joined by commas.

    Turns go by ``turn``, null first; where it repeats, by their content's digest, and
    repeated rows are turns of their own.  A null role or text is empty.  Rows without
    a ``conv_id`` take no part.  Without conversations there are no nodes.  A single
    conversation must fit a row: 16 bytes for each turn, texts not included.
    """
    if block_rows < 1:
        raise ValueError("block_rows must be at least 1")
    keys = stored(with_row_seq(conversation_keys(turns, conversations), ["key", "conv_id"]), "conversation_keys")
    block, inside = F.floor(F.col("row_seq") / block_rows), F.col("row_seq") % block_rows

    def member(block, place):
        return F.struct(block.alias("block"), F.lit(place).alias("place"))

    # The last key of a block also opens the next one, and the first key closes the one before.
    members = F.array(
        member(block, 0),
        F.when(inside == block_rows - 1, member(block + 1, -1)),
        F.when((inside == 0) & (block > 0), member(block - 1, 1)),
    )
    dealt = keys.select("*", F.inline(F.array_compact(members)))
    return _merged(dealt, keys)


def _merged(dealt: DataFrame, keys: DataFrame) -> DataFrame:
    owned = dealt.groupBy("block").applyInArrow(_block_nodes, PARTS)
    parts = stored(owned, "prefix_parts")
    sums = [F.sum(c).alias(c) for c in ("n_convs", "n_children", "n_leaves", "saved_tokens")]
    shared = (
        parts.where("shared")
        .groupBy("node")
        .agg(F.first("parent").alias("parent"), F.first("depth").alias("depth"), F.min("conv_id").alias("conv_id"), *sums)
    )
    shared = stored(shared, "shared_prefixes")  # a path's length for each edge between blocks
    nodes = parts.where("NOT shared").drop("shared").unionByName(shared, allowMissingColumns=True)
    # One node may be the parent of most others, so both sides are spread over salts.
    above = shared.select(
        F.col("node").alias("parent"),
        F.col("conv_id").alias("above"),
        F.explode(F.sequence(F.lit(0), F.lit(SALTS - 1)).cast("array<bigint>")).alias("salt"),
    )
    nodes = nodes.withColumn("salt", F.pmod(F.xxhash64("node"), F.lit(SALTS))).join(above, ["parent", "salt"], "left")
    ends = keys.select(F.substring(F.unhex(F.sha2("key", 256)), 1, ID_BYTES).alias("node"), "conv_id")
    ends = ends.repartition("node").sortWithinPartitions("node", "conv_id")
    digests = ends.mapInArrow(_end_digests, "node binary, ends_sha256 string")
    return nodes.join(digests, "node", "left").select(
        "conv_id",
        "depth",
        F.coalesce("parent_conv_id", "above").alias("parent_conv_id"),
        "n_convs",
        "n_children",
        "n_leaves",
        "saved_tokens",
        F.coalesce("ends_sha256", F.lit(NO_ENDS)).alias("ends_sha256"),
    )


ship_by_value(__name__)
