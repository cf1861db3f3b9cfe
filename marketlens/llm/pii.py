"""Personal data in texts: strict patterns, and a boosted-tree selection of looser candidates.

Four strict patterns with checks (address parts, digit counts, card checksum) give the spans that
are always redacted.  Three loose generators propose further spans, which may overlap them: anything
around an @, any longer group of digits, and long runs of mixed letters and digits, as secrets are.

Gradient-boosted trees choose among the proposals by format and surroundings.  Their examples are
the strict spans as people mistype them (a lost dot or plus, a doubled or wrong digit), which fail
the strict checks, and secrets that the text names as such, with and without that name.  All other
proposals count as harmless.  Candidates are described by a few small integers, so all candidates of
a corpus shrink to one row per distinct description.  The trees are fitted on these counts over half
of the documents, and on the other half each generator gets the lowest score threshold that keeps
the wanted precision.

Everything runs as built-in expressions.  Texts are scanned once; what follows works on the found
spans alone.
"""

from __future__ import annotations

from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marketlens.llm.shared import settled, small_side

# Strict patterns in output order.  Possessive quantifiers and the conditions on where a match may
# start change no match; they keep the scan linear in texts without spaces.
STRICT = {
    "email": (
        r"(?:(?<![A-Za-z0-9._%+-])|\G)[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++"
    ),
    "ip": r"(?:(?<![0-9])|\G)[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"[0-9](?:[\x20-]?[0-9])++",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
LOOSE = {
    "handle": r"(?:(?<![^\s@<>\"',;:()])|\G)[^\s@<>\"',;:()]++@[^\s@<>\"',;:()]++",
    "number": r"\+?\(?[0-9][\x20().0-9-]{5,}[0-9]",
    "secret": r"(?:(?<![A-Za-z0-9_+/-])|\G)[A-Za-z0-9_+/-]{16,}+",
}
KINDS = [*STRICT, *LOOSE]

# A character that every match of a kind holds (any digit for the others).  Looking for it first
# spares most texts the pattern.
_SIGN = {"email": "@", "handle": "@", "phone": "+"}

# An address of four parts of at most 255 each, leading zeros allowed.
_PART = r"0*(?:25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[1-9]?[0-9])"
_ADDRESS = rf"^{_PART}(?:\.{_PART}){{3}}$"

# Words that announce personal data, as they end the text before it.
_CUE = r"(?i)(?:mail|phone|tel|call|fax|card|contact|address|ip)[^\p{L}]{0,4}$"
_SECRET_CUE = r"(?i)(?:token|secret|passw(?:or)?d|pwd|key)[\"']?\s?[=:]\s?[\"']?$"
_CONTEXT = 16

FEATURES = ["loose", "digits", "separators", "dots", "plus", "changes", "before", "after", "cue"]
MIN_PRECISION = 0.9


def _found(text: Column, kind: str, pattern: str) -> Column:
    """The matches of one pattern in order, each with the length and end of the text before it."""
    possible = text.contains(_SIGN[kind]) if kind in _SIGN else text.rlike("[0-9]")
    text = F.when(possible, text).otherwise("")
    matches = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    gaps = F.split(text, pattern, -1)
    n = F.size(matches)
    return F.transform(
        F.arrays_zip(matches.alias("text"), F.slice(gaps, 1, n).alias("gap"),
                     F.slice(gaps, 2, n).alias("next")),
        lambda m: F.struct(
            F.lit(KINDS.index(kind)).alias("kind"),
            m["text"].alias("text"),
            F.length(m["gap"]).alias("gap"),
            F.right(m["gap"], F.lit(_CONTEXT)).alias("before"),
            F.left(m["next"], F.lit(1)).alias("after"),
        ),
    )


def _digits(text: Column) -> Column:
    return F.regexp_replace(text, "[^0-9]", "")


def passes_checksum(digits: Column) -> Column:
    """Whether the last digit of a card number fits the others (Luhn)."""

    def add(total: Column, place: Column) -> Column:
        digit = F.substring(digits, -place, F.lit(1)).cast("int") * (2 - place % 2)
        return total + digit - F.when(digit > 9, 9).otherwise(0)

    places = F.sequence(F.lit(1), F.greatest(F.length(digits), F.lit(1)))
    return F.aggregate(places, F.lit(0), add) % 10 == 0


def _is_valid(kind: Column, text: Column) -> Column:
    """The check that a strict match of ``kind`` has to pass; false for loose kinds."""
    digits = _digits(text)
    return (
        F.when(kind == KINDS.index("email"), True)
        .when(kind == KINDS.index("ip"), text.rlike(_ADDRESS))
        .when(kind == KINDS.index("card"),
              F.when(F.length(digits).between(13, 19), passes_checksum(digits)).otherwise(False))
        .when(kind == KINDS.index("phone"), F.length(digits).between(9, 15))
        .otherwise(False)
    )


def _surroundings(char: Column) -> Column:
    """0: nothing or white space, 1: a letter or digit, 2: a quote or sign of code, 3: other."""
    return (
        F.when((char == "") | char.rlike(r"^\s"), 0)
        .when(char.rlike(r"^[\p{L}\p{N}]"), 1)
        .when(char.rlike(r"^[\"'=_/&#]"), 2)
        .otherwise(3)
    )


def _look(loose: Column, text: Column, before: Column, after: Column) -> Column:
    """What the trees see of a candidate: its generator, format and surroundings."""
    secret = loose == KINDS.index("secret")
    return F.struct(
        loose.alias("loose"),
        F.least(F.length(_digits(text)), F.lit(20)).alias("digits"),
        F.least(F.regexp_count(text, F.lit(r"[\x20()-]")), F.lit(6)).alias("separators"),
        F.least(F.regexp_count(text, F.lit(r"\.")), F.lit(4)).alias("dots"),
        text.startswith("+").cast("int").alias("plus"),
        F.when(secret, F.least(F.regexp_count(text, F.lit("[A-Za-z][0-9]")), F.lit(8))).otherwise(0)
        .alias("changes"),
        _surroundings(F.right(before, F.lit(1))).alias("before"),
        _surroundings(after).alias("after"),
        F.when(secret, before.rlike(_SECRET_CUE)).otherwise(before.rlike(_CUE)).cast("int").alias("cue"),
    )


def _mistyped(kind: Column, text: Column) -> Column:
    """A strict span with a usual slip: an address without its last dot or with a doubled digit, a
    phone number without its plus.  A card number with a wrong digit looks like the right one."""
    return (
        F.when(kind == KINDS.index("email"), F.regexp_replace(text, r"\.(?=[^.]*$)", ""))
        .when(kind == KINDS.index("ip"), F.concat(text, F.right(text, F.lit(1))))
        .when(kind == KINDS.index("phone"), F.substring(text, 2, 1 << 30))
        .otherwise(text)
    )


def _spans(docs: DataFrame) -> DataFrame:
    """One row per match of any pattern: its document's row, place and validity, its ``look`` if it
    is a candidate, and the looks that it gives as ``examples`` of personal data."""
    order = Window.partitionBy("row", "kind").orderBy("at")
    text, kind = F.col("text"), F.col("kind")
    end = F.sum(F.col("gap") + F.length(text)).over(order)
    proposed = (kind >= len(STRICT)) & (
        (kind != KINDS.index("secret")) | (text.rlike("[0-9]") & text.rlike("[A-Za-z]"))
    )
    generator = F.when(kind == KINDS.index("email"), KINDS.index("handle")).otherwise(KINDS.index("number"))
    slip = _look(generator, _mistyped(kind, text), F.col("before"), F.col("after"))
    unnamed = _look(kind, text, F.lit(""), F.lit(""))
    named_secret = (F.col("look.loose") == KINDS.index("secret")) & (F.col("look.cue") == 1)
    return (
        docs.select("row", F.posexplode("found").alias("at", "m")).select("row", "at", "m.*")
        .withColumn("end", end)
        .withColumn("strict", _is_valid(kind, text))
        .withColumn("look", F.when(proposed, _look(kind, text, F.col("before"), F.col("after"))))
        .select(
            "row", "kind", "end", (F.col("end") - F.length(text)).alias("start"), "strict", "look",
            F.when(F.col("strict"), F.array(slip)).when(named_secret, F.array("look", unnamed))
            .alias("examples"),
        )
        .where("strict OR look IS NOT NULL")
    )


def _candidates(spans: DataFrame) -> DataFrame:
    """The loose spans, with ``known``: whether a strict span overlaps them."""
    order = Window.partitionBy("row").orderBy("start")
    until = order.rangeBetween(Window.unboundedPreceding, Window.currentRow)
    since = order.rangeBetween(Window.currentRow, Window.unboundedFollowing)
    strict_end = F.max(F.when(F.col("strict"), F.col("end"))).over(until)
    strict_start = F.min(F.when(F.col("strict"), F.col("start"))).over(since)
    known = (strict_end > F.col("start")) | (strict_start < F.col("end"))
    return spans.withColumn("known", F.coalesce(known, F.lit(False))).where("look IS NOT NULL")


def count_looks(spans: DataFrame, candidates: DataFrame) -> DataFrame:
    """Per description, how many examples of personal data and how many other candidates have it,
    in the half of the documents that trees are fitted on and in the half that tests them.

    Every feature has a few levels, so there are fewer than 200,000 descriptions at any data size.
    """
    examples = spans.select("row", F.explode("examples").alias("look"), F.lit(True).alias("personal"))
    others = candidates.where("NOT known AND examples IS NULL").select("row", "look", F.lit(False))
    fit_half = F.pmod(F.xxhash64("row"), F.lit(2)) == 0
    return settled(
        examples.union(others).groupBy("look").agg(*[
            F.count_if((fit_half == half) & (F.col("personal") == personal)).alias(name)
            for name, half, personal in (("fit_known", True, True), ("fit_other", True, False),
                                         ("test_known", False, True), ("test_other", False, False))
        ]).select("look", *[F.col(f"look.{f}").alias(f) for f in FEATURES],
                  "fit_known", "fit_other", "test_known", "test_other")
    )


def accepted_looks(counts: DataFrame, min_precision: float = MIN_PRECISION) -> DataFrame:
    """The descriptions of :func:`count_looks` that are to be redacted, one row each."""
    both = counts.agg(F.sum("fit_known"), F.sum("fit_other")).first()
    if not all(both):
        return counts.where("false").select("look")
    rows = VectorAssembler(inputCols=FEATURES, outputCol="features").transform(counts)
    weighted = rows.select(
        "features", F.inline(F.array(
            F.struct(F.lit(1.0).alias("label"), F.col("fit_known").cast("double").alias("weight")),
            F.struct(F.lit(0.0).alias("label"), F.col("fit_other").cast("double").alias("weight")),
        ))
    ).where("weight > 0")
    trees = GBTClassifier(maxIter=10, maxDepth=4, weightCol="weight", seed=42).fit(weighted)
    scored = trees.transform(rows).withColumn("score", vector_to_array("probability")[1])
    down_to = Window.partitionBy("loose").orderBy(F.desc("score"))
    seen = F.sum(F.col("test_known") + F.col("test_other")).over(down_to)
    precise = F.try_divide(F.sum("test_known").over(down_to), seen) >= min_precision
    threshold = F.min(F.when(F.col("precise"), F.col("score"))).over(Window.partitionBy("loose"))
    return (
        scored.withColumn("precise", precise).withColumn("threshold", threshold)
        .where("score >= threshold").select("look")
    )


def find_personal_data(docs: DataFrame, min_precision: float = MIN_PRECISION) -> DataFrame:
    """``doc_id`` and ``spans`` of every row of ``docs``, which has ``doc_id`` and ``text``.

    ``spans`` is an array of ``kind``, ``start`` and ``end`` (code points, end exclusive), in the
    order of the kinds and then of the places: the valid strict spans, then the selected loose ones
    that overlap none of them.  Null and empty texts have no spans.  Repeated rows stay, each with
    its own spans.
    """
    text = F.coalesce("text", F.lit(""))
    patterns = STRICT | LOOSE
    scanned = settled(docs.select(
        "doc_id",
        F.monotonically_increasing_id().alias("row"),
        F.concat(*[_found(text, kind, pattern) for kind, pattern in patterns.items()]).alias("found"),
    ))
    spans = settled(_spans(scanned))
    candidates = _candidates(spans)
    looks = settled(accepted_looks(count_looks(spans, candidates), min_precision))
    selected = candidates.where("NOT known").join(small_side(looks), "look", "left_semi")
    place = F.struct("kind", "start", "end")
    by_row = (
        spans.where("strict").select("row", place.alias("span"))
        .union(selected.select("row", place.alias("span")))
        .groupBy("row").agg(F.array_sort(F.collect_list("span")).alias("spans"))
    )
    names = F.array(*[F.lit(kind) for kind in KINDS])
    named = F.transform(
        F.coalesce("spans", F.array().cast("array<struct<kind:int,start:bigint,end:bigint>>")),
        lambda s: F.struct(F.get(names, s["kind"]).alias("kind"), s["start"].alias("start"),
                           s["end"].alias("end")),
    )
    return scanned.select("doc_id", "row").join(by_row, "row", "left").select(
        "doc_id", named.alias("spans")
    )


def spans_text(spans: Column) -> Column:
    """``kind:start:end`` of all spans, joined by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
