"""Credentials left in texts: known patterns, and strings that look randomly generated.

Known patterns are password-like assignments, cloud access keys and long hexadecimal strings.
Besides these, every long token is put to a battery of randomness tests under the encoding its
characters suggest.  Ordinary words fail the tests; keys and tokens pass them.  Over the whole
corpus, the share of random strings wrongly taken for words is held down by false-discovery
control within classes of equal encoding and similar length.
"""

from __future__ import annotations

import math
from functools import reduce
from string import ascii_lowercase, ascii_uppercase, digits

from pyspark.sql import Column, DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from tripstar.llm.storage import stored

ASSIGNMENT = r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
MIN_ASSIGNED = 8
# Runs of these characters are taken whole, so a minimum length in the pattern changes no match.
ACCESS_KEY = "AKIA[A-Z0-9]{12,}"
HEX = "[0-9a-f]{32,}"
TOKEN = "[A-Za-z0-9+/_-]{16,}"
PATTERNS = {"assign": ASSIGNMENT, "access": ACCESS_KEY, "hex": HEX, "random": TOKEN}

# By encoding: the strings taken for it, first match first, and its characters in order.  Letters
# alone count as letters with digits, which tells long words from keys.
ENCODINGS = {
    "hex": ("[0-9a-f]+", digits + "abcdef"),
    "upper_hex": ("[0-9A-F]+", digits + "ABCDEF"),
    "grouped_hex": ("[0-9a-f]{4,}(-[0-9a-f]{4,})+|[0-9A-F]{4,}(-[0-9A-F]{4,})+", digits + "abcdef"),
    "base32": ("[A-Z]*[2-7][A-Z2-7]*", "234567" + ascii_uppercase),
    "lower_base32": ("[a-z]*[2-7][a-z2-7]*", "234567" + ascii_lowercase),
    "upper": ("[A-Z0-9]+", digits + ascii_uppercase),
    "lower": ("[a-z0-9]+", digits + ascii_lowercase),
    "base62": ("[A-Za-z0-9]+", digits + ascii_uppercase + ascii_lowercase),
    "base64": ("[A-Za-z0-9+/]+", "+/" + digits + ascii_uppercase + ascii_lowercase),
    "base64url": ("[A-Za-z0-9_-]+", "-" + digits + ascii_uppercase + "_" + ascii_lowercase),
    "mixed": (".*", "+-/" + digits + ascii_uppercase + "_" + ascii_lowercase),
}
# A UUID's version and variant are no random characters.
UUID = "^(.{8}-.{4}-)[1-8](.{3}-)[89ab](.{3}-.{12})$"
FALSE_DISCOVERY_RATE = 0.01
BINS_PER_UNIT, LAST_BIN = 4, 400  # p-values are counted by their logarithm, a quarter of a unit to a bin


def _hits(text: str, pattern: str) -> Column:
    """Matches in order, each with the number of code points since the one before; null if none."""
    gaps = F.split(text, pattern, -1)
    values = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    hits = F.zip_with(F.slice(gaps, 1, F.size(gaps) - 1), values, lambda gap, value: F.struct(F.length(gap).alias("gap"), value.alias("value")))
    return F.when(F.col(text).rlike(pattern), hits)


def _spans(scanned: DataFrame) -> DataFrame:
    """One row per match with its position in code points, end exclusive."""
    hits = scanned.select("row", F.explode("found").alias("f")).select("row", "f.kind", F.posexplode("f.hits").alias("pos", "hit"))
    end = F.sum(F.col("hit.gap") + F.length("hit.value")).over(W.partitionBy("row", "kind").orderBy("pos"))
    value = F.col("hit.value")
    return hits.select("row", "kind", (end - F.length(value)).alias("start"), end.alias("end"), value.alias("value"))


def _upper_tail(z: Column) -> Column:
    """Chance that a standard normal value exceeds ``z`` (not negative), to within a few percent."""
    return F.exp(-z * z / 2) * 2 / (math.sqrt(2 * math.pi) * (z + F.sqrt(z * z + 8 / math.pi)))


def _evenness(codes: Column, n: Column, k: Column) -> Column:
    """Chance that ``n`` random characters of ``k`` kinds are spread at least as unevenly as ``codes``.

    Chi-squared over the counts of all ``k`` characters grows with the number of pairs of equal
    characters.  As a character is expected less than once in a short string, the usual tail is far
    off; here a gamma distribution has the exact mean, variance and skewness of that number.
    """
    start = F.struct(F.lit(None).cast("double").alias("last"), F.lit(0.0).alias("run"), F.lit(0.0).alias("pairs"))

    def count(seen: Column, code: Column) -> Column:
        run = F.when(seen["last"] == code, seen["run"] + 1).otherwise(0.0)
        return F.struct(code.alias("last"), run.alias("run"), (seen["pairs"] + run).alias("pairs"))

    pairs = F.aggregate(F.sort_array(codes), start, count, lambda seen: seen["pairs"])
    mean = n * (n - 1) / 2 / k
    variance = mean * (1 - 1 / k)
    third = variance * (1 - 2 / k) + n * (n - 1) * (n - 2) / (k * k) * (1 - 1 / k)
    shape = 4 * F.pow(variance, F.lit(3)) / (third * third)
    # The cube root of a gamma variable is close to normal; half a pair makes up for whole numbers.
    root = F.cbrt(1 + (pairs - 0.5 - mean) / F.sqrt(variance * shape))
    return _upper_tail(F.greatest(F.lit(0.0), (root - 1 + 1 / (9 * shape)) * 3 * F.sqrt(shape)))


def randomness(tokens: DataFrame) -> DataFrame:
    """Add ``encoding`` and ``p`` to rows with a ``value``: how well it agrees with random characters.

    A small ``p`` speaks against randomness.  It is the least of five tests, corrected for their
    number: chi-squared for the counts of every character of the alphabet, and for the shares of
    lower case, upper case and other characters; runs of characters of one such class; runs above
    and below the middle of the alphabet; and the correlation of neighbouring characters.  Letters
    of one case alone are also judged by the chance that random ones hold no digit, uncorrected:
    at 16 characters it is 0.0055, which the correction would hide.
    """
    encoding = reduce(lambda rest, name: F.when(F.col("value").rlike(f"^({ENCODINGS[name][0]})$"), name).otherwise(rest), reversed(ENCODINGS), F.lit(None))
    share = lambda chars, kind: F.lit(sum(c in kind for c in chars) / len(chars))
    traits = F.create_map(*[
        x for name, (_, chars) in ENCODINGS.items()
        for x in (F.lit(name), F.struct(F.lit(chars).alias("chars"), share(chars, ascii_lowercase).alias("lower"), share(chars, ascii_uppercase).alias("upper")))
    ])
    ungrouped = F.regexp_replace(F.regexp_replace(F.lower("value"), UUID, "$1$2$3"), "-", "")
    n, k = F.length("coded").cast("double"), F.length("e.chars").cast("double")
    codes = F.transform(F.split("coded", ""), lambda c: (F.instr(F.col("e.chars"), c) - (k + 1) / 2))
    neighbours = F.zip_with(F.slice("codes", 1, F.size("codes") - 1), F.slice("codes", 2, F.size("codes")), lambda a, b: F.struct(a.alias("a"), b.alias("b")))
    total = lambda xs: F.aggregate(xs, F.lit(0.0), lambda acc, x: acc + x)

    lower, upper = F.length(F.regexp_replace("coded", "[^a-z]", "")), F.length(F.regexp_replace("coded", "[^A-Z]", ""))
    deviation = lambda seen, share: F.when(share > 0, F.pow(seen - n * share, F.lit(2)) / (n * share)).otherwise(0.0)
    chi = deviation(lower, F.col("e.lower")) + deviation(upper, F.col("e.upper")) + deviation(n - lower - upper, 1 - F.col("e.lower") - F.col("e.upper"))
    changes = total(F.transform("pairs", lambda p: F.when((p["a"] > 0) != (p["b"] > 0), 1.0).otherwise(0.0)))
    runs = F.abs(changes - (n - 1) / 2) / F.sqrt((n - 1) / 4)
    classes = F.transform(F.split("coded", ""), lambda c: F.when(c.between("a", "z"), 1).when(c.between("A", "Z"), 2).otherwise(3))
    alike = total(F.zip_with(F.slice(classes, 1, F.size("codes") - 1), F.slice(classes, 2, F.size("codes")), lambda a, b: F.when(a == b, 1.0).otherwise(0.0)))
    power = lambda x: F.pow(F.col("e.lower"), F.lit(x)) + F.pow(F.col("e.upper"), F.lit(x)) + F.pow(1 - F.col("e.lower") - F.col("e.upper"), F.lit(x))
    spread = (n - 1) * power(2) * (1 - power(2)) + 2 * (n - 2) * (power(3) - power(2) * power(2))
    grouped = F.greatest(F.lit(0.0), (alike - 0.5 - (n - 1) * power(2)) / F.sqrt(spread))
    serial = F.abs(total(F.transform("pairs", lambda p: p["a"] * p["b"]))) / (F.sqrt(n - 1) * (k * k - 1) / 12)

    tested = (
        tokens.withColumn("encoding", encoding)
        .withColumn("e", F.element_at(traits, F.col("encoding")))
        .withColumn("coded", F.when(F.col("encoding") == "grouped_hex", ungrouped).otherwise(F.col("value")))
        .withColumn("codes", codes)
        .withColumn("pairs", neighbours)
        .withColumn("share_p", F.when((F.col("e.lower") > 0) & (F.col("e.upper") > 0), F.exp(-chi / 2)).otherwise(2 * _upper_tail(F.sqrt(chi))))
        .withColumn("p", F.least(F.when(F.col("value").rlike("^([a-z]+|[A-Z]+)$"), F.pow(F.lit(26 / 36), n)).otherwise(1.0), 5 * F.least(_evenness(F.col("codes"), n, k), "share_p", _upper_tail(grouped), 2 * _upper_tail(runs), 2 * _upper_tail(serial))))
    )
    return tested.drop("e", "coded", "codes", "pairs", "share_p")


def random_tokens(tokens: DataFrame, rate: float = FALSE_DISCOVERY_RATE) -> DataFrame:
    """The rows whose ``value`` still passes as random after false-discovery control.

    Benjamini-Hochberg within each class of encoding and length, over counts of p-values by bin:
    a class has a bounded number of bins, whatever the size of the corpus.
    """
    binned = randomness(tokens).withColumn("size_class", F.floor(2 * F.log2(F.length("value"))))
    binned = stored(binned.withColumn("bin", F.least(F.lit(LAST_BIN), F.floor(-F.log("p") * BINS_PER_UNIT)).cast("int")), "tokens")
    group = ["encoding", "size_class"]
    counts = binned.groupBy(*group, "bin").count()
    at_least = F.sum("count").over(W.partitionBy(*group).orderBy(F.desc("bin")))
    total = F.sum("count").over(W.partitionBy(*group))
    rejected = F.exp(-F.col("bin") / BINS_PER_UNIT) <= rate * at_least / total
    limits = counts.withColumn("rejected", rejected).filter("rejected").groupBy(*group).agg(F.min("bin").alias("limit"))
    # At most one row for each encoding and length class: a few hundred at any size.
    return binned.join(F.broadcast(limits), group, "left").filter("limit is null or bin < limit")


def scan_secrets(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Spans of likely secrets: one row per document with ``doc_id`` and ``spans``.

    ``spans`` is an array of ``start``, ``order``, ``kind`` and ``end`` sorted by start and then
    kind; positions count code points and ends are exclusive.  Kinds are ``assign``, ``access``,
    ``hex`` and ``random``; the first three are found by pattern alone.  Texts without a secret,
    null and empty ones have an empty array.  Rows that repeat an id are scanned each on their own;
    other columns are ignored.
    """
    texts = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"))
    found = F.array(*[F.struct(F.lit(kind).alias("kind"), _hits("text", pattern).alias("hits")) for kind, pattern in PATTERNS.items()])
    scanned = stored(texts.select("doc_id", F.monotonically_increasing_id().alias("row"), F.filter(found, lambda f: f["hits"].isNotNull()).alias("found")), "secret-matches")
    spans = _spans(scanned)
    known = spans.filter((F.col("kind") != "random") & ((F.col("kind") != "assign") | (F.length(F.regexp_extract("value", ASSIGNMENT, 1)) >= MIN_ASSIGNED)))
    unknown = spans.filter((F.col("kind") == "random") & ~F.col("value").rlike(f"{HEX}|{ACCESS_KEY}"))
    columns = ["row", "kind", "start", "end"]
    both = known.select(columns).unionByName(random_tokens(unknown).select(columns))
    order = F.array_position(F.array(*map(F.lit, PATTERNS)), F.col("kind"))
    listed = both.groupBy("row").agg(F.sort_array(F.collect_list(F.struct("start", order.alias("order"), "kind", "end"))).alias("spans"))
    none = F.array().cast(listed.schema["spans"].dataType)
    return scanned.select("doc_id", "row").join(listed, "row", "left").select("doc_id", F.coalesce("spans", none).alias("spans"))


def spans_text(spans: Column) -> Column:
    """Spans as ``kind:start:end``, joined by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
