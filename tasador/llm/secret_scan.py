"""Secrets in text, with DataFrame functions only.

Fixed patterns find assigned passwords and tokens, access keys and long hex
strings.  All other strings of eight or more characters are judged by two
character Markov models, one of random strings and one of ordinary words and
identifiers: a string is a secret if its log-likelihood ratio is high enough,
in the mean of its characters and in all.  So a short string has to be the
more random, as there are many more ordinary ones.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tasador.session import materialize

#: kind: (pattern, group whose length counts, least length).  Kinds in this order where spans begin at one place.
BASE_PATTERNS = {
    "assign": (r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 6),
    "access": (r"AKIA[A-Z0-9]{16,}", 0, 20),
    "hex": (r"[0-9a-f]{24,}", 0, 24),
}
RANDOM = "random"
#: Strings that the models judge.
CANDIDATE = r"(?<![A-Za-z0-9+/_=-])[A-Za-z0-9+/_=-]{8,}"
ALPHABET = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/_=-"
_SIZE = 128  # characters are known by their ASCII codes
_PRIOR = 16.0  # pairs that a character's own frequency counts for
_FALSE_ALARMS = 1e-4  # share of ordinary strings that may pass for random ones
_CHUNK = 256
_SPAN = "array<struct<start:int,rank:int,end:int,kind:string,value:string>>"


def _bound(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` worked out once, however often ``use`` refers to it."""
    return F.element_at(F.transform(F.array(value), use), 1)


def _in_chunks(items: Column, advance: Callable[[Column, Column], Column], use: Callable[[Column, Column], Column]) -> Column:
    """``use(chunk, at)`` for each chunk of ``items``, where ``at`` is 0 advanced over all chunks before it.

    An array that grows item by item is copied at each step.  With chunks the
    copies stay short, so the time follows the number of items.
    """

    def walk(chunks: Column) -> Column:
        before = F.slice(chunks, 1, F.size(chunks) - 1)
        starts = F.aggregate(before, F.array(F.lit(0)), lambda known, c: F.concat(known, F.array(advance(F.element_at(known, -1), c).cast("int"))))
        return F.transform(F.arrays_zip(chunks.alias("items"), starts.alias("at")), lambda c: use(c["items"], c["at"]))

    firsts = lambda every: F.sequence(F.lit(1), F.greatest(F.size(every), F.lit(1)), F.lit(_CHUNK))
    return _bound(items, lambda every: _bound(F.transform(firsts(every), lambda i: F.slice(every, i, _CHUNK)), walk))


def _found(text: Column, kind: str, pattern: str, group: int, fits: Callable[[Column], Column], rank: int) -> Column:
    """Spans of the leftmost non-overlapping matches whose ``group`` fits, in code points."""
    expression = F.lit(pattern)
    matches = F.regexp_extract_all(text, expression, F.lit(0))
    counted = F.regexp_extract_all(text, expression, F.lit(group)) if group else matches
    # What stands between the matches gives their places.
    pieces = F.arrays_zip(F.split(text, pattern, -1).alias("gap"), matches.alias("match"), counted.alias("value"))
    none = F.array().cast(_SPAN)

    def after(at: Column, piece: Column) -> Column:
        return at + F.length(piece["gap"]) + F.coalesce(F.length(piece["match"]), F.lit(0))

    def step(state: Column, piece: Column) -> Column:
        start, end = state["at"] + F.length(piece["gap"]), after(state["at"], piece)
        span = F.struct(start.cast("int").alias("start"), F.lit(rank).alias("rank"), end.cast("int").alias("end"), F.lit(kind).alias("kind"), piece["value"].alias("value"))
        return F.struct(end.cast("int").alias("at"), F.when(fits(piece["value"]), F.concat(state["spans"], F.array(span).cast(_SPAN))).otherwise(state["spans"]).alias("spans"))

    def spans(chunk: Column, at: Column) -> Column:
        return F.aggregate(chunk, F.struct(at.alias("at"), none.alias("spans")), step, lambda s: s["spans"])

    walked = F.flatten(_in_chunks(pieces, lambda at, chunk: F.aggregate(chunk, at, lambda a, p: after(a, p).cast("int")), spans))
    return F.when(text.rlike(pattern), walked).otherwise(none)


def _apart(spans: Column, others: Column) -> Column:
    """The ``spans`` that overlap none of the ``others``, which are sorted by start."""
    overlap = lambda a, b: (a["start"] < b["end"]) & (b["start"] < a["end"])
    reach = lambda chunk: F.aggregate(chunk, F.lit(0), lambda end, s: F.greatest(end, s["end"]))
    ranges = _in_chunks(others, lambda at, _: at, lambda chunk, _: F.struct(F.get(chunk, F.lit(0))["start"].alias("start"), reach(chunk).alias("end"), chunk.alias("spans")))
    return _bound(ranges, lambda known: F.filter(spans, lambda s: ~F.exists(known, lambda r: F.when(overlap(r, s), F.exists(r["spans"], lambda o: overlap(o, s))).otherwise(False))))


def base_spans(text: Column) -> Column:
    """Array of (start, rank, end, kind, value) of the fixed patterns' matches, by start."""
    text = F.coalesce(text, F.lit(""))
    long = lambda least: lambda value: F.length(value) >= least
    return F.array_sort(F.concat(*[_found(text, kind, pattern, group, long(least), rank) for rank, (kind, (pattern, group, least)) in enumerate(BASE_PATTERNS.items())]))


def _characters(value: Column) -> Column:
    """The string's characters; a word in capitals counts as one in small letters."""
    return F.split(F.when(value == F.upper(value), F.lower(value)).otherwise(value), "")


def _ratio(value: Column, ratios: Column) -> Column:
    """Log-likelihood ratio of the whole string: above 0 it is likelier random than ordinary."""
    start = F.struct(F.lit(-1).alias("last"), F.lit(0.0).alias("sum"))

    def step(state: Column, character: Column) -> Column:
        code = F.ascii(character)
        gain = F.when(state["last"] >= 0, F.get(ratios, state["last"] * _SIZE + code)).otherwise(0.0)
        return F.struct(code.alias("last"), (state["sum"] + gain).alias("sum"))

    return F.aggregate(_characters(value), start, step, lambda s: s["sum"])


def train_models(samples: DataFrame) -> DataFrame:
    """One row: ``ratios``, the log-likelihood ratio of each character given the one before it, and ``least``.

    ``least`` is what a string's whole ratio must exceed.  It is measured on
    every eighth sample, which the ratios do not see: hardly any ordinary
    string exceeds it.

    ``samples`` has columns value and is_random.  Pairs seen seldom lean on
    how frequent the second character is by itself; a class without samples
    counts as uniformly random.
    """
    known = F.regexp_replace("value", r"[^A-Za-z0-9+/_=-]", "")
    usable = samples.where("value is not null and is_random is not null").withColumn("value", known).withColumn("part", F.pmod(F.xxhash64("value"), F.lit(8)))
    usable = materialize(usable)
    codes = usable.where("part > 0").select("is_random", F.transform(_characters(F.col("value")), F.ascii).alias("c"))
    pairs = codes.where(F.size("c") > 1).select(
        "is_random", F.explode(F.transform(F.sequence(F.lit(1), F.size("c") - 1), lambda i: F.get("c", i - 1) * _SIZE + F.get("c", i))).alias("pair")
    )
    counts = pairs.groupBy("pair").agg(F.count_if("is_random").alias("r"), F.count_if(~F.col("is_random")).alias("w"))
    every = samples.sparkSession.range(_SIZE * _SIZE).select(F.col("id").cast("int").alias("pair")).join(counts, "pair", "left").fillna(0)
    first, second, everything = (Window.partitionBy(k) for k in (F.floor(F.col("pair") / _SIZE), F.col("pair") % _SIZE, F.lit(0)))

    def log_probability(n: str) -> Column:
        alone = (F.sum(n).over(second) + 1) / (F.sum(n).over(everything) + _SIZE)
        return F.log((F.col(n) + _PRIOR * alone) / (F.sum(n).over(first) + _PRIOR))

    scored = every.select("pair", (log_probability("r") - log_probability("w")).alias("ratio"))
    fitted = materialize(scored.agg(F.transform(F.array_sort(F.collect_list(F.struct("pair", "ratio"))), lambda x: x["ratio"]).alias("ratios")))
    ordinary = usable.where("part = 0 and not is_random").crossJoin(F.broadcast(fitted)).select(_ratio(F.col("value"), F.col("ratios")).alias("ratio"))
    least = ordinary.agg(F.greatest(F.percentile_approx("ratio", 1 - _FALSE_ALARMS, 100_000), F.lit(0.0)).alias("least"))
    return fitted.crossJoin(least)


def labelled_samples(documents: DataFrame, max_documents: int = 4000) -> DataFrame:
    """(value, is_random) from about ``max_documents`` of the texts, drawn by hash.

    What the fixed patterns find and made-up keys of letters and digits stand
    for random strings, the other strings of eight or more characters for
    ordinary ones, and so do neighbouring words joined as in identifiers.
    """
    texts = documents.select("text").where("text is not null")
    share = min(1.0, max_documents / max(texts.count(), 1))
    drawn = texts.where(F.pmod(F.xxhash64("text"), F.lit(1 << 30)) < share * (1 << 30))
    secrets = F.transform(base_spans(F.col("text")), lambda s: s["value"])
    rest = F.col("text")
    for pattern, _, _ in BASE_PATTERNS.values():
        rest = F.regexp_replace(rest, pattern, " ")
    others = drawn.select("text", rest.alias("rest")).withColumn("start", F.substring("rest", 1, 1000))
    pair, start = r"([A-Za-z]+) ([A-Za-z]+)", F.col("start")
    joined = [F.regexp_replace(start, pair, f"$1{sign}$2") for sign in "_-/"] + [F.regexp_replace(F.initcap(start), pair, "$1$2")]
    names = F.element_at(F.array(*joined), F.pmod(F.xxhash64("text"), F.lit(4)).cast("int") + 1)
    words = F.concat(*[F.regexp_extract_all(t, F.lit(CANDIDATE), F.lit(0)) for t in (F.col("rest"), names)])
    digest = F.unhex(F.sha2(F.col("id").cast("string").cast("binary"), 256))
    keys = documents.sparkSession.range(4000).select(F.regexp_replace(F.base64(digest), "[+/=]", "").alias("value"), F.lit(True).alias("is_random"))
    found = drawn.select(F.explode(secrets).alias("value"), F.lit(True).alias("is_random"))
    return found.unionByName(keys).unionByName(others.select(F.explode(words).alias("value"), F.lit(False).alias("is_random")))


def scan(documents: DataFrame, models: DataFrame, threshold: float = 0.5) -> DataFrame:
    """Add ``secrets``: all spans (start, rank, end, kind, value) of the text, by start, in code points.

    Spans of the fixed patterns always stay; the models add strings that
    overlap none of them.  A NULL or empty text has none.  A column named
    ``secrets`` is replaced.
    """
    text = F.coalesce("text", F.lit(""))
    model = F.col("_model")

    def is_random(value: Column) -> Column:
        ratio = _ratio(value, model["ratios"])
        return ratio > F.greatest(model["least"], threshold * (F.length(value) - 1))

    base = F.col("_base")
    random = _apart(_found(text, RANDOM, CANDIDATE, 0, is_random, len(BASE_PATTERNS)), base)
    kept = [c for c in documents.columns if c != "secrets"]
    return documents.withColumn("_base", base_spans(text)).withColumn("_model", models.select(F.struct("ratios", "least")).scalar()).select(*kept, F.array_sort(F.concat(base, random)).alias("secrets"))


def span_list(spans: Column) -> Column:
    """``kind:start:end`` of each span, joined by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def redact(scanned: DataFrame, mark: str = "[SECRET]") -> DataFrame:
    """Put ``mark`` in place of every secret in ``text`` and drop the column ``secrets``; n_chars, if there, follows."""

    last = lambda at, chunk: F.aggregate(chunk, at, lambda end, s: F.greatest(end, s["end"]))

    def cleaned(chunk: Column, first: Column) -> Column:
        """The text from ``first`` to the end of the chunk's last span."""

        def walk(part: Column) -> Column:
            def step(state: Column, span: Column) -> Column:
                gap = F.substring(part, state["at"] - first + 1, F.greatest(span["start"] - state["at"], F.lit(0)))
                new = F.when(span["start"] >= state["at"], F.concat(state["text"], gap, F.lit(mark))).otherwise(state["text"])
                return F.struct(F.greatest(state["at"], span["end"]).alias("at"), new.alias("text"))

            return F.aggregate(chunk, F.struct(first.alias("at"), F.lit("").alias("text")), step, lambda s: s["text"])

        return _bound(F.substring(F.col("text"), first + 1, last(first, chunk) - first), walk)

    rest = F.substring(F.col("text"), last(F.lit(0), F.col("secrets")) + 1, F.length("text"))
    clean = F.concat(F.array_join(_in_chunks(F.col("secrets"), last, cleaned), ""), rest)
    changed = scanned.withColumn("text", F.when(F.size("secrets") > 0, clean).otherwise(F.col("text")))
    if "n_chars" in changed.columns:
        length = F.length("text").cast(scanned.schema["n_chars"].dataType)
        changed = changed.withColumn("n_chars", F.when(F.size("secrets") > 0, length).otherwise(F.col("n_chars")))
    return changed.drop("secrets")
