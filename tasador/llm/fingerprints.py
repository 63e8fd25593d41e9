"""I-Match document fingerprints, with DataFrame functions only.

A text is reduced to its distinct terms of middling document frequency (the
lexicon): rare terms are often noise and common ones say nothing.  Several
random subsets of the lexicon each give one code, the hash of the sorted
terms that the text has of that subset.  An edit changes only the codes of
subsets that hold an edited term, so the share of equal codes tells how
alike two texts are.
"""

from __future__ import annotations

import math
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: (parts into which the lexicon is split at random, how many of them are used as subsets).
#: Small subsets suit long texts, large ones short texts.
SPLITS = ((8, 8), (32, 16), (128, 24))
CODE_DIGITS = 4
_NO_CODE = "-" * CODE_DIGITS


def terms(text: Column) -> Column:
    """The text's distinct terms: runs of letters and digits in lower case."""
    return F.array_remove(F.array_distinct(F.split(F.lower(text), r"[^\p{L}\p{N}]+")), "")


def lexicon(documents: DataFrame, least: float = 0.02, most: float = 0.2) -> DataFrame:
    """One row with ``terms``: those found in a share of ``least`` to ``most`` of all texts.

    A term in a share ``least`` of the texts takes that share of their
    distinct terms, so there are at most (mean distinct terms per text) /
    ``least`` of them, whatever the size of the corpus.
    """
    texts = documents.select("text").where("text is not null")
    total = texts.count()
    counts = texts.select(F.explode(terms(F.col("text"))).alias("term")).groupBy("term").count()
    chosen = counts.where(F.col("count").between(math.ceil(least * total), math.floor(most * total)))
    return chosen.agg(F.array_sort(F.collect_list("term")).alias("terms"))


def _codes(kept: Column) -> Column:
    """One code per subset for the sorted terms ``kept``."""

    def dealt(term: Column) -> Column:
        """The term with its part in each split, from different stretches of its hash."""
        parts = [F.pmod(F.shiftright(F.xxhash64(term), 12 * i), F.lit(parts)).alias(f"part{i}") for i, (parts, _) in enumerate(SPLITS)]
        return F.struct(term.alias("term"), *parts)

    def code(held: Column) -> Column:
        joined = F.array_join(F.transform(held, lambda t: t["term"]), " ")
        return F.when(F.size(held) == 0, _NO_CODE).otherwise(F.substring(F.md5(joined.cast("binary")), 1, CODE_DIGITS))

    def of_split(terms: Column, i: int) -> Column:
        return F.transform(F.sequence(F.lit(0), F.lit(SPLITS[i][1] - 1)), lambda part: F.filter(terms, lambda t: t[f"part{i}"] == part))

    def subsets(terms: Column) -> Column:
        return F.concat(*[of_split(terms, i) for i in range(len(SPLITS))])

    return F.flatten(_once(F.transform(F.array_sort(kept), dealt), lambda terms: F.transform(subsets(terms), code)))


def _once(value: Column, use: Callable[[Column], Column]) -> Column:
    """``[use(value)]`` with ``value`` worked out once, however often ``use`` refers to it."""
    return F.transform(F.array(value), use)


def with_fingerprint(rows: DataFrame, text: str, lexicon: DataFrame, name: str) -> DataFrame:
    """Add column ``name``: one code per lexicon subset, "----" where the text has no term of it.

    A text without any lexicon term is fingerprinted by all its terms; one
    without terms (empty or NULL) has no term in any subset.
    """
    own = rows.withColumn("_own", terms(F.coalesce(text, F.lit("")))).withColumn("_kept", F.array_intersect("_own", lexicon.scalar()))
    return own.withColumn(name, _codes(F.when(F.size("_kept") > 0, F.col("_kept")).otherwise(F.col("_own")))).drop("_own", "_kept")


def likeness(a: Column, b: Column) -> Column:
    """Share of equal codes among the subsets of which either text has a term; 1 for equal fingerprints."""
    pairs = F.filter(F.arrays_zip(a.alias("a"), b.alias("b")), lambda p: (p["a"] != _NO_CODE) | (p["b"] != _NO_CODE))
    same = F.size(F.filter(pairs, lambda p: p["a"] == p["b"]))
    return F.when(a == b, F.lit(1.0)).otherwise(same / F.greatest(F.size(pairs), F.lit(1)))


def with_following(rows: DataFrame, key: str, columns: list[str]) -> DataFrame:
    """Add ``next_<column>``: each row's values in the row with the next smaller ``key``; the last row's next is the first.

    Rows are dealt into ranges of the key, and the first row of each range
    also visits the range before it, so no range waits for another.  A NULL
    key counts as the smallest; rows of one key follow in an order that is
    fixed by their content.
    """
    spark = rows.sparkSession
    ranges = 8 * int(spark.conf.get("spark.sql.shuffle.partitions"))
    bounds = sorted(set(rows.approxQuantile(key, [i / ranges for i in range(1, ranges)], 0.5 / ranges)))
    place = F.coalesce(F.col(key), F.lit(-(1 << 63)))
    number = F.size(F.filter(F.array(*map(F.lit, bounds)).cast("array<double>"), lambda b: b <= place)) if bounds else F.lit(0)
    dealt = rows.withColumn("_place", place).withColumn("_range", number)
    heads = sorted(dealt.groupBy("_range").agg(F.max("_place").alias("head")).collect(), key=lambda r: -r["head"])
    visits = [(row["head"], heads[i - 1]["_range"], i == 0) for i, row in enumerate(heads)]
    if not visits:
        return rows.select("*", *[F.col(c).alias(f"next_{c}") for c in columns])
    visits = spark.createDataFrame(visits, "_place long, to int, wraps boolean")
    stay = F.struct(F.col("_range").cast("int").alias("to"), F.lit(0).alias("last"))
    visit = F.struct("to", F.when(F.col("wraps"), 2).otherwise(1).alias("last"))
    both = dealt.join(F.broadcast(visits), "_place", "left").withColumn("_at", F.explode(F.when(F.col("to").isNull(), F.array(stay)).otherwise(F.array(stay, visit))))
    order = Window.partitionBy("_at.to").orderBy("_at.last", F.desc("_place"), F.xxhash64(*columns))
    followed = both.select("*", *[F.lead(c).over(order).alias(f"next_{c}") for c in columns])
    return followed.where("_at.last = 0").drop("_place", "_range", "_at", "to", "wraps")


def compare_with_edits(documents: DataFrame) -> DataFrame:
    """Fingerprint each text (doc_id, text) and a copy whose second half comes from the next text.

    Returns doc_id, n_chars, edited_sha256, fingerprint, edited_fingerprint,
    near_edited and near_next (likeness to the edited copy's and the next
    text's fingerprint).  "Next" is by falling doc_id, and after the last
    comes the first.  A NULL text counts as empty.  Other columns are ignored.
    """
    known = lexicon(documents)
    texts = documents.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    marked = with_following(with_fingerprint(texts, "text", known, "codes"), "doc_id", ["text", "codes"])
    size = F.length("text")
    half = F.floor(size / 2).cast("int")
    edited = F.concat(F.substring(F.col("text"), F.lit(1), size - half), F.substring(F.col("next_text"), F.lit(1), half))
    prints = with_fingerprint(marked.withColumn("edited", edited), "edited", known, "edited_codes").select(
        "doc_id",
        size.cast("long").alias("n_chars"),
        F.sha2(F.col("edited").cast("binary"), 256).alias("edited_sha256"),
        "codes",
        "next_codes",
        "edited_codes",
    )
    return prints.select(
        "doc_id",
        "n_chars",
        "edited_sha256",
        F.array_join("codes", "").alias("fingerprint"),
        F.array_join("edited_codes", "").alias("edited_fingerprint"),
        likeness(F.col("codes"), F.col("edited_codes")).alias("near_edited"),
        likeness(F.col("codes"), F.col("next_codes")).alias("near_next"),
    )
