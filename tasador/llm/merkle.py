"""Merkle manifest of a table: one root for all rows, and a proof for each.

The rows of each group (here, a language) form a tree: every ``FAN`` nodes
that follow each other hash to their parent.  The groups' roots form one
more tree, whose root stands for the whole table.  A row's proof lists what
stands beside it on the way up; anyone who holds the root can fold the row
into it and see whether the row was changed.

Proofs are made as an octopus multiproof.  Leaves are dealt into runs of
``FAN ** height`` neighbours, each of them a whole subtree.  A run derives its own
interior nodes, states which nodes outside it all its leaves need together,
fetches each of those once, and expands the proofs of single leaves locally.
So only interior nodes above the runs travel, and no task holds more than
one run, however large a group is.
"""

from __future__ import annotations

import hashlib

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tasador.session import materialize

FAN = 8
HEIGHT = 4  # levels of nodes that a run of leaves derives by itself
PROOF = "array<struct<before: string, after: string>>"


def row_digest(columns: list[Column]) -> Column:
    """SHA-256 of the columns' values, each as its UTF-8 length, a colon and the text; ``-`` for NULL."""
    texts = [c.cast("string") for c in columns]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts]).cast("binary"), 256)


def fold(leaf: Column, proof: Column) -> Column:
    """The root that follows from a leaf and its proof."""
    return F.aggregate(proof, leaf, lambda node, beside: F.sha2(F.concat(beside["before"], node, beside["after"]).cast("binary"), 256))


def with_places(leaves: DataFrame, tree: str, order: list[str]) -> DataFrame:
    """Add ``place``, each row's number from 0 among the rows of its tree, and ``size``, how many those are.

    Rows are dealt by ranges of (tree, order), so a large tree spans many
    tasks; only the number of rows per range and tree is summed up.
    """
    dealt = leaves.repartitionByRange(tree, *order).sortWithinPartitions(tree, *order)
    numbered = materialize(dealt.withColumn("_row", F.monotonically_increasing_id()))  # consecutive within a range
    part = F.shiftright("_row", 33)
    ranges = numbered.groupBy(tree, part.alias("_part")).agg(F.min("_row").alias("_first"), F.count("*").alias("_rows"))
    before = Window.partitionBy(tree).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    ranges = ranges.select(tree, "_part", "_first", F.coalesce(F.sum("_rows").over(before), F.lit(0)).alias("_before"), F.sum("_rows").over(Window.partitionBy(tree)).alias("size"))
    placed = numbered.withColumn("_part", part).join(ranges, [tree, "_part"])
    return placed.select(*leaves.columns, (F.col("_before") + F.col("_row") - F.col("_first")).alias("place"), "size")


def _parent(nodes: list[str]) -> str:
    return hashlib.sha256("".join(nodes).encode()).hexdigest()


def _levels(nodes: list[str], size: int, height: int) -> list[list[str]]:
    """The nodes of a run and of the levels above them, up to the run's root or the tree's."""
    levels = [nodes]
    while len(levels) <= height and size > 1:
        levels.append([_parent(levels[-1][i : i + FAN]) for i in range(0, len(levels[-1]), FAN)])
        size = -(-size // FAN)
    return levels


def _run_root(height: int, rows: pa.Table) -> pa.Table:
    """One row for a run of leaves: its topmost node."""
    rows = rows.sort_by("place")
    size = rows["size"][0].as_py()
    top = _levels(rows["leaf"].to_pylist(), size, height)[-1]
    return pa.table({"tree": rows["tree"].slice(0, 1), "level": pa.array([0], pa.int32()), "at": rows["run"].slice(0, 1), "node": top, "width": pa.array([-(-size // FAN**height)], pa.int64())})


def interior_nodes(placed: DataFrame, tree: str, leaf: str, height: int) -> DataFrame:
    """(tree, level, at, node, width) of all nodes from the runs' roots upwards; width is the level's number of nodes."""
    leaves = placed.select(F.col(tree).alias("tree"), _run_of("place", height).alias("run"), "place", F.col(leaf).alias("leaf"), "size")
    level = materialize(leaves.groupBy("tree", "run").applyInArrow(lambda rows: _run_root(height, rows), "tree string, level int, at long, node string, width long"))
    nodes, number = level, 0
    while not (open_trees := level.where("width > 1")).isEmpty():
        number += 1
        children = F.transform(F.array_sort(F.collect_list(F.struct("at", "node"))), lambda child: child["node"])
        up = open_trees.groupBy("tree", F.floor(F.col("at") / FAN).alias("at")).agg(F.sha2(F.array_join(children, "").cast("binary"), 256).alias("node"), F.first("width").alias("width"))
        level = materialize(up.select("tree", F.lit(number).alias("level"), "at", "node", F.ceil(F.col("width") / FAN).alias("width")))
        nodes = nodes.unionByName(level)
    return nodes


def _run_of(place: str, height: int) -> Column:
    return F.floor(F.col(place) / FAN**height)


def roots(nodes: DataFrame) -> DataFrame:
    """(tree, root) from the interior nodes."""
    return nodes.where("width = 1").select("tree", F.col("node").alias("root"))


def missing_nodes(nodes: DataFrame) -> DataFrame:
    """(tree, run, fetched): for each run, the nodes outside it that the proofs of its leaves need, each of them once."""
    runs = nodes.where("level = 0").select("tree", F.col("at").alias("run"), "width")
    levels = F.sequence(F.lit(0), F.greatest(F.lit(0), F.ceil(F.log2(F.col("width").cast("double")) / 3).cast("int")))
    above = runs.select("tree", "run", "width", F.explode(levels).alias("level")).withColumn("step", F.pow(F.lit(float(FAN)), "level"))
    own = above.withColumn("own", F.floor(F.col("run") / F.col("step"))).withColumn("last", F.ceil(F.col("width") / F.col("step")) - 1).where("last > 0")
    first = F.col("own") - F.col("own") % FAN
    asked = own.select("tree", "run", "level", "own", F.explode(F.sequence(first, F.least(first + FAN - 1, F.col("last")))).alias("at")).where("at != own")
    found = asked.join(nodes.select("tree", "level", "at", "node"), ["tree", "level", "at"]).groupBy("tree", "run").agg(F.collect_list(F.struct("level", "at", "node")).alias("fetched"))
    return runs.select("tree", "run").join(found, ["tree", "run"], "left")


def _beside(nodes: list[str], at: int) -> dict[str, str]:
    """What stands before and after a node among the children of its parent."""
    first = at - at % FAN
    return {"before": "".join(nodes[first:at]), "after": "".join(nodes[at + 1 : first + FAN])}


def _expand(height: int, rows: pa.Table, shared: pa.Table) -> pa.Table:
    """The proofs of all leaves of a run, from its leaves and what it fetched."""
    rows = rows.sort_by("place")
    size, run, shared = rows["size"][0].as_py(), rows["run"][0].as_py(), shared.slice(0, 1)
    fetched = sorted(shared["fetched"][0].as_py() or [], key=lambda n: (n["level"], n["at"]))
    above, level, width = [], 0, -(-size // FAN**height)
    while width > 1:
        own = run // FAN**level
        beside = [n for n in fetched if n["level"] == level]
        above.append({"before": "".join(n["node"] for n in beside if n["at"] < own), "after": "".join(n["node"] for n in beside if n["at"] > own)})
        level, width = level + 1, -(-width // FAN)
    above += shared["proof"][0].as_py() or []
    levels = _levels(rows["leaf"].to_pylist(), size, height)
    steps = [[_beside(nodes, at) for at in range(len(nodes))] for nodes in levels[:-1]]
    proofs = [[beside[i // FAN**step] for step, beside in enumerate(steps)] + above for i in range(rows.num_rows)]
    for name in shared.column_names:
        if name not in ("tree", "run", "fetched", "proof"):
            rows = rows.append_column(name, pa.repeat(shared[name][0], rows.num_rows))
    kind = pa.list_(pa.struct([("before", pa.string()), ("after", pa.string())]))
    return rows.append_column("proof", pa.array(proofs, kind)).drop_columns(["tree", "run", "place", "size", "leaf"])


def _proofs(placed: DataFrame, nodes: DataFrame, tree: str, leaf: str, above: DataFrame, height: int) -> DataFrame:
    """The placed rows with the columns of ``above`` (tree, proof and others) and their own proofs before that one."""
    kept = [c for c in placed.columns if c not in ("place", "size")]
    rows = placed.select(F.struct(*kept).alias("row"), F.col(tree).alias("tree"), _run_of("place", height).alias("run"), "place", "size", F.col(leaf).alias("leaf"))
    shared = missing_nodes(nodes).join(above, "tree")
    others = [c for c in above.columns if c not in ("tree", "proof")]
    schema = ", ".join([f"row {placed.select(F.struct(*kept).alias('row')).schema['row'].dataType.simpleString()}", *[f"{c} string" for c in others], f"proof {PROOF}"])
    return rows.groupBy("tree", "run").cogroup(shared.groupBy("tree", "run")).applyInArrow(lambda rows, shared: _expand(height, rows, shared), schema).select("row.*", *others, "proof")


def manifest(rows: DataFrame, leaf: str, order: list[str], group: str, height: int = HEIGHT) -> DataFrame:
    """Add subroot (of the row's group), root (of the table) and proof (siblings from the leaf to the root).

    ``leaf`` names the column with the row's digest; a task works on runs of
    ``FAN ** height`` leaves.  In a group, rows follow
    ``order``, then their digests; rows that agree in both are alike, so it
    doesn't matter which comes first.  Groups follow each other by the bytes of
    ``group``, NULL first.  A lone leaf is its group's root, a lone group's root
    that of the table; their proofs have no step there.  An empty table has an
    empty manifest.  Columns named subroot, root, proof, place, size or _tree
    are replaced.
    """
    kept = [c for c in rows.columns if c not in ("subroot", "root", "proof", "place", "size", "_tree")]
    keyed = rows.select(*kept, F.coalesce(F.concat(F.lit("="), F.col(group).cast("string")), F.lit("")).alias("_tree"))
    placed = materialize(with_places(keyed, "_tree", [*order, leaf]))
    nodes = interior_nodes(placed, "_tree", leaf, height)
    subroots = roots(nodes).select(F.lit("").alias("all"), F.col("tree").alias("name"), F.col("root").alias("subroot"))
    top = materialize(with_places(subroots, "all", ["name"]))
    top_nodes = interior_nodes(top, "all", "subroot", height)
    table_root = roots(top_nodes).withColumn("proof", F.lit(None).cast(PROOF))
    above = materialize(_proofs(top, top_nodes, "all", "subroot", table_root, height).select(F.col("name").alias("tree"), "subroot", "root", "proof"))
    return _proofs(placed, nodes, "_tree", leaf, above, height).drop("_tree")
