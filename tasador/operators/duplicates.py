"""The same property posted more than once: connected components of near-identical listings.

Two listings match when operation, property type, size and rooms are
equal and non-NULL and both coordinates differ by at most ``tolerance``
degrees.  Groups are the connected components of matches.

No pair of listings is ever formed.  Coordinates are taken on a grid of
1e-7 degrees and snapped to square cells whose side is the tolerance, so

* any two listings of one cell (and one block of equal attributes) match:
  a cell joins the group of its listings as a whole;
* listings more than one cell apart never match: only the 8 neighbouring
  cells can be linked;
* whether two neighbouring cells hold a matching pair is decided from
  per-cell extremes (side neighbours) or from per-column profiles of at
  most ``tolerance / 1e-7`` rows per cell (corner neighbours), whatever
  the number of listings in the cell.

Components are then found on the (small) cell graph; the number of rounds
grows with the logarithm of the longest chain of cells.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tasador.operators.components import connected_components
from tasador.session import materialize

BLOCK = ["operation", "property_type", "size", "rooms"]
GRID = 10_000_000  # grid steps per degree


def _cells(points: DataFrame, step: int) -> DataFrame:
    return points.withColumn("cx", F.floor(F.col("x") / step)).withColumn("cy", F.floor(F.col("y") / step))


def _key(prefix: str = "") -> Column:
    return F.struct(*[F.col(f"{prefix}{c}").alias(c) for c in (*BLOCK, "cx", "cy")])


def _side_edges(cells: DataFrame, step: int) -> DataFrame:
    """Links between cells that share a side, from the extremes of each cell."""
    a = cells.select(*BLOCK, "cx", "cy", "max_x", "max_y")
    b = cells.select(*BLOCK, F.col("cx").alias("bx"), F.col("cy").alias("by"), "min_x", "min_y")
    right = a.join(b, [*[a[c].eqNullSafe(b[c]) for c in BLOCK], b["bx"] == a["cx"] + 1, b["by"] == a["cy"]]).where(
        F.col("min_x") - F.col("max_x") <= step
    )
    up = a.join(b, [*[a[c].eqNullSafe(b[c]) for c in BLOCK], b["bx"] == a["cx"], b["by"] == a["cy"] + 1]).where(
        F.col("min_y") - F.col("max_y") <= step
    )
    out = []
    for j in (right, up):
        out.append(
            j.select(
                F.struct(*[a[c].alias(c) for c in BLOCK], a["cx"].alias("cx"), a["cy"].alias("cy")).alias("src"),
                F.struct(*[a[c].alias(c) for c in BLOCK], F.col("bx").alias("cx"), F.col("by").alias("cy")).alias("dst"),
            )
        )
    return out[0].unionByName(out[1])


def _corner_edges(points: DataFrame, step: int, dy: int) -> DataFrame:
    """Links between a cell and its corner neighbour (cx + 1, cy + dy), dy = +1 or -1.

    With b in the neighbour and a in the cell, a pair matches when
    b.x - a.x <= step and dy * (b.y - a.y) <= step.  For each column x of
    the cell the best a (largest dy * y) is kept, turned into a running
    best over all columns >= x, and every column of the neighbour asks it
    at x_b - step.  Both sides have at most ``step`` columns per cell.
    """
    sign = F.lit(dy)
    a = points.groupBy(*BLOCK, "cx", "cy", "x").agg(F.max(F.col("y") * sign).alias("v")).select(
        *BLOCK, "cx", "cy", F.col("x").alias("qx"), "v", F.lit(0).alias("side")
    )
    b = points.groupBy(*BLOCK, "cx", "cy", "x").agg(F.min(F.col("y") * sign).alias("v")).select(
        *BLOCK,
        (F.col("cx") - 1).alias("cx"),
        (F.col("cy") - dy).alias("cy"),
        (F.col("x") - step).alias("qx"),
        "v",
        F.lit(1).alias("side"),
    )
    both = a.unionByName(b)
    w = Window.partitionBy(*BLOCK, "cx", "cy").orderBy(F.col("qx").desc(), F.col("side")).rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    best = both.withColumn("_best", F.max(F.when(F.col("side") == 0, F.col("v"))).over(w))
    hits = best.where((F.col("side") == 1) & (F.col("_best") >= F.col("v") - step)).select(*BLOCK, "cx", "cy").distinct()
    return hits.select(
        _key().alias("src"),
        F.struct(*[F.col(c) for c in BLOCK], (F.col("cx") + 1).alias("cx"), (F.col("cy") + dy).alias("cy")).alias("dst"),
    )


def duplicate_groups(listings: DataFrame, tolerance_degrees: float = 0.0002) -> DataFrame:
    """(property_code, group_id, group_size) for every listing in a group of two or more."""
    step = int(round(tolerance_degrees * GRID))
    usable = listings.where(
        F.col("operation").isNotNull()
        & F.col("property_type").isNotNull()
        & F.col("size").isNotNull()
        & F.col("rooms").isNotNull()
        & F.col("latitude").isNotNull()
        & F.col("longitude").isNotNull()
    )
    points = _cells(
        usable.select(
            "property_code",
            *BLOCK,
            F.round(F.col("longitude") * GRID).cast("long").alias("x"),
            F.round(F.col("latitude") * GRID).cast("long").alias("y"),
        ),
        step,
    )
    points = materialize(points)
    cells = points.groupBy(*BLOCK, "cx", "cy").agg(
        F.min("property_code").alias("cmin"),
        F.count(F.lit(1)).alias("n"),
        F.min("x").alias("min_x"),
        F.max("x").alias("max_x"),
        F.min("y").alias("min_y"),
        F.max("y").alias("max_y"),
    )
    edges = _side_edges(cells, step).unionByName(_corner_edges(points, step, 1)).unionByName(_corner_edges(points, step, -1))
    roots = connected_components(edges.select(F.col("src").alias("a"), F.col("dst").alias("b"))).withColumnRenamed("node", "key")
    joined = cells.select(_key().alias("key"), "cmin").join(roots, "key", "left").select("key", "cmin", F.coalesce("root", "key").alias("root"))
    labels = joined.join(joined.groupBy("root").agg(F.min("cmin").alias("label")), "root").select("key", "label")
    sized = cells.select(_key().alias("key"), "n").join(labels, "key")
    groups = sized.groupBy("label").agg(F.sum("n").alias("group_size")).where(F.col("group_size") >= 2)
    member_cells = sized.join(groups, "label").select("key", F.col("label").alias("group_id"), "group_size")
    return points.select(_key().alias("key"), "property_code").join(member_cells, "key").select(
        "property_code", "group_id", F.col("group_size").cast("long").alias("group_size")
    )
