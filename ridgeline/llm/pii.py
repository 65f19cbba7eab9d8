"""Finding and removing personal data in text.

Strict patterns with checks (address parts, checksums, digit counts) always count.
Beyond them, broad patterns propose overlapping candidates; boosted trees judge each
by its format and the words before it, and a limit for each family, calibrated on all
candidates that the trees have not learnt from, selects those to remove. The trees become a
SQL expression, so that a corpus is searched in one pass that moves no rows.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.ml.classification import GBTClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ridgeline.session import ensure_checkpoint_dir
from ridgeline.sources.tables import read_table

# A match starts where the last one ended or where no longer one could: same matches as
# without the look-behind, in time that grows with the text and not with its square.
PATTERNS = {
    "email": r"(?:(?<![A-Za-z0-9._%+-])|\G)[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}",
    "card": r"[0-9](?:[\x20-]?[0-9])++",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
# Candidate families, broader than what they look for.
BROAD = {
    "contact": r"(?<![A-Za-z0-9._%+-])[A-Za-z0-9._%+-]++\x20?(?:@|[(\[]at[)\]])\x20?[A-Za-z0-9-]++"
               r"(?:\x20?(?:\.|[(\[]dot[)\]])\x20?[A-Za-z0-9-]++)++",
    "number": r"[+(]?(?<![0-9])[0-9](?:[\x20().-]{0,2}+[0-9]){8,}+",
    "secret": r"(?<![A-Za-z0-9_+/-])[A-Za-z0-9_+/-]{20,}+",
}
OCTETS = r"^0*(?:25[0-5]|2[0-4]\d|1\d\d|\d?\d)(?:\.0*(?:25[0-5]|2[0-4]\d|1\d\d|\d?\d)){3}$"
CREDENTIAL = r"(?i)(?:token|secret|passw(?:or)?d|pwd|key)[\x20\"':=]{1,5}$"
CONTACT = r"(?i)(?:phone|tel|fax|call|card|mail|address|ip)[\x20\"'.:=]{1,5}$"
CALLED = r"(?i)(?<![a-z])(?:(?:tele)?phone|tel|fax|call|mobile|cell)[\x20\"'.:=]{1,5}$"
MAILED = r"(?i)(?<![a-z])(?:e-?mail|mail|contact|write\x20to)[\x20\"'.:=]{1,5}$"
GROUPED = r"^(?:[0-9]{1,3}[\x20.-])?(?:\([0-9]{3}\)\x20?|[0-9]{3}[\x20.-])[0-9]{3}[\x20.-][0-9]{4}$"  # as phone numbers are written
HIDDEN = r"[(\[](?:at|dot)[)\]]"  # stands for a sign of an e-mail address
CONTEXT = 24  # characters before a candidate that the trees see

TRAINING = 10_000  # about so many right and so many wrong candidates of each family teach the trees
TREES, TREE_DEPTH = 10, 3
PRECISION = 0.95  # share of calibration candidates above a family's limit that must be right
LEAST_POSITIVE = 20  # calibration candidates that a limit must rest on
DEFAULT_LIMIT = 0.8  # for a family with too few right candidates to calibrate its own
BINS = 50
BLOCK = 128  # matches whose offsets are added up together
WIDE = "UTF-32"  # four bytes a code point, so that a place is found without counting
SPAN = "struct<kind:string,start:int,end:int,before:string,found:string>"


def let(value: Column, use: Callable[[Column], Column]) -> Column:
    """Compute ``value`` once for each row, however often ``use`` refers to it."""
    return F.transform(F.array(value), use)[0]


def before(values: Column, plus: Callable[[Column, Column], Column]) -> Column:
    """For each of many numbers, all earlier ones combined by ``plus``, and 0 for the first.

    An array that grows is copied at every step. So this grows short ones, one for each
    block of numbers and one over the blocks, and time stays nearly linear.
    """
    def grow(items: Column) -> Column:
        return F.aggregate(items, F.array(F.lit(0)), lambda done, v: F.concat(done, F.array(plus(F.element_at(done, -1), v))))

    def join(blocks: Column) -> Column:
        starts = grow(F.transform(blocks, lambda b: F.element_at(b, -1)))
        return F.flatten(F.zip_with(blocks, F.slice(starts, 1, F.size(blocks)), lambda b, start: F.transform(
            F.slice(b, 1, F.size(b) - 1), lambda v: plus(start, v))))

    def cut(items: Column) -> Column:
        numbers = F.sequence(F.lit(0), F.floor(F.size(items) / BLOCK).cast("int"))
        return F.transform(numbers, lambda n: grow(F.slice(items, n * BLOCK + 1, BLOCK)))

    return let(let(values, cut), join)


def matches(text: Column, kind: str, pattern: str) -> Column:
    """All matches of a pattern with their code-point offsets (end exclusive) and the text
    just before them."""
    def span(part: Column, at: Column) -> Column:
        start = at + F.length(part["gap"])
        return F.struct(F.lit(kind).alias("kind"), start.alias("start"), (start + F.length(part["hit"])).alias("end"),
                        F.right(part["gap"], F.lit(CONTEXT)).alias("before"), part["hit"].alias("found"))

    def spans(hits: Column) -> Column:
        gaps = F.slice(F.split(text, pattern, -1), 1, F.size(hits))
        return let(F.arrays_zip(gaps.alias("gap"), hits.alias("hit")), lambda parts: F.zip_with(parts, before(
            F.transform(parts, lambda p: F.length(p["gap"]) + F.length(p["hit"])), lambda a, b: a + b), span))

    none = F.array().cast(f"array<{SPAN}>")
    return let(F.regexp_extract_all(text, F.lit(pattern), F.lit(0)),
               lambda hits: F.when(F.size(hits) > 0, spans(hits)).otherwise(none))


def strict_spans(text: Column) -> Column:
    """What the strict patterns find and their checks confirm: an array for each kind, in order."""
    digits = lambda s: F.length(F.regexp_replace(s["found"], "[^0-9]", ""))
    checks = {
        "email": lambda s: F.lit(True),
        "ip": lambda s: s["found"].rlike(OCTETS),
        "card": lambda s: digits(s).between(13, 19) & F.call_function(
            "luhn_check", F.regexp_replace(s["found"], "[ -]", "")),
        "phone": lambda s: digits(s).between(9, 15),
    }
    none = F.array().cast(f"array<{SPAN}>")
    needs = {"email": text.contains("@"), "ip": text.contains("."), "phone": text.contains("+")}
    found = [F.when(needs.get(k, F.lit(True)), F.filter(matches(text, k, p), checks[k])).otherwise(none)
             for k, p in PATTERNS.items()]
    return F.array(*found)


def touches(one: Column, others: Column) -> Column:
    """Whether a span overlaps one of others that are disjoint and in order. A binary search
    finds the first that ends after its start."""
    def halve(r: Column, _: Column) -> Column:
        middle = F.floor((r["low"] + r["high"]) / 2).cast("int")
        later, left = F.get(others, middle)["end"] <= one["start"], r["low"] < r["high"]
        return F.struct(F.when(left & later, middle + 1).otherwise(r["low"]).alias("low"),
                        F.when(left & ~later, middle).otherwise(r["high"]).alias("high"))

    steps = F.array_repeat(F.lit(0), F.length(F.bin(F.size(others))))
    first = F.aggregate(steps, F.struct(F.lit(0).alias("low"), F.size(others).alias("high")), halve, lambda r: r["low"])
    return F.coalesce(F.get(others, first)["start"] < one["end"], F.lit(False))


def overlaps(one: Column, strict: Column) -> Column:
    """Whether a span overlaps a strict one of any kind."""
    return F.exists(strict, lambda spans: touches(one, spans))


def features(c: Column) -> Column:
    """Format and context of a candidate as numbers."""
    left = lambda s, chars: F.length(s) - F.length(F.translate(s, chars, ""))
    flag = lambda b: F.coalesce(b, F.lit(False)).cast("double")
    found, size = c["found"], F.length(c["found"])
    digits = left(found, "0123456789")
    parts = [flag(c["kind"] == "contact"), flag(c["kind"] == "secret"), size, digits, digits / size,
             left(found, " ().-"), left(found, "."), left(found, "@"), left(found, "abcdefghijklmnopqrstuvwxyz") / size,
             flag(found.startswith("+")), flag(c["before"].rlike(CREDENTIAL)), flag(c["before"].rlike(CONTACT)),
             flag(c["before"].rlike(r"[\"'=]$")), flag(c["before"].rlike(CALLED)), flag(c["before"].rlike(MAILED)),
             flag(found.rlike(GROUPED)), flag(found.rlike(HIDDEN))]
    return F.array(*[p.cast("double") for p in parts])


def tree_value(node, f: Column) -> Column:
    """A regression tree as nested conditions on the feature array."""
    if node.subtreeDepth() == 0:
        return F.lit(float(node.prediction()))
    split = node.split()
    return F.when(f[split.featureIndex()] <= split.threshold(), tree_value(node.leftChild(), f)) \
        .otherwise(tree_value(node.rightChild(), f))


def candidates(text: Column) -> Column:
    return F.concat(*[matches(text, kind, pattern) for kind, pattern in BROAD.items()])


class Judge:
    """Boosted trees over candidates, with the limit of each family."""

    def __init__(self, chance: Callable[[Column], Column] | None, limits: dict[str, float]):
        self.chance, self.limits = chance, limits

    def selected(self, text: Column, strict: Column) -> Column:
        """Candidates above their family's limit that touch no strict span."""
        families = [k for k in BROAD if k in self.limits]
        if not families:
            return F.array().cast(f"array<{SPAN}>")
        found = F.concat(*[matches(text, k, BROAD[k]) for k in families])
        limit = F.lit(2.0)
        scored = F.transform(found, lambda c: F.struct(c.alias("c"), features(c).alias("f")))

        def passes(x: Column) -> Column:
            least = limit
            for k in families:
                least = F.when(x["c"]["kind"] == k, F.lit(self.limits[k])).otherwise(least)
            return ~overlaps(x["c"], strict) & (self.chance(x["f"]) >= least)

        return F.transform(F.filter(scored, passes), lambda x: x["c"])


def lesson(c: Column, strict: Column) -> Column:
    """What a candidate teaches: its features, whether it is right (null: nothing), and
    whether it is free, that is, touches no strict span and so could be added.

    A free contact is right if it spells its signs out or a word announces it, a free
    number if it is grouped like a phone number or announced as one. Confirmed addresses
    and phone numbers teach as they would look without what the strict patterns need. A
    secret is right if a credential word assigns it and it mixes letters and digits.
    """
    meets = lambda kind: touches(c, strict[list(PATTERNS).index(kind)])
    free, kind, found = ~overlaps(c, strict), c["kind"], c["found"]
    digits = F.length(F.regexp_replace(found, "[^0-9]", ""))
    right = F.when(kind == "secret", c["before"].rlike(CREDENTIAL) & found.rlike("[0-9]") & found.rlike("[A-Za-z]")) \
        .when(free & (kind == "contact"), found.rlike(HIDDEN) | c["before"].rlike(MAILED)) \
        .when(free, digits.between(9, 15) & (found.rlike(GROUPED) | c["before"].rlike(CALLED))) \
        .when(meets("email") & (kind == "contact") | meets("phone") & (kind == "number"), True)
    spelt = F.when(free | (kind == "secret"), found) \
        .when(kind == "contact", F.replace(F.replace(found, F.lit("@"), F.lit(" [at] ")), F.lit("."), F.lit(" [dot] "))) \
        .otherwise(F.regexp_replace(found, r"^\+[0-9]{1,3}[\x20.-]*", ""))
    seen = F.struct(kind.alias("kind"), c["before"].alias("before"), spelt.alias("found"))
    return F.struct(kind.alias("kind"), free.alias("free"), right.cast("double").alias("label"),
                    F.xxhash64(found, c["start"]).alias("h"), let(seen, features).alias("f"))


def fit_judge(docs: DataFrame, text: str = "text", sample: int = TRAINING) -> Judge:
    """Learn from the candidates of all documents what personal data looks like.

    About ``sample`` right and wrong candidates of each family, at most half of them, fit
    the trees; all others that could be added calibrate the family's limit. A family with
    too few right ones for that teaches with all it has and gets ``DEFAULT_LIMIT``. One
    whose candidates never reach the precision asked for gets no limit and adds nothing,
    and so does a corpus in which all candidates are right or all are wrong.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    body = F.col(text)
    judged = let(strict_spans(body), lambda strict: F.transform(candidates(body), lambda c: lesson(c, strict)))
    rows = docs.where(body.isNotNull()).select(F.inline(judged)).where("label is not null").checkpoint()
    counts = rows.groupBy("kind", "label").agg(
        F.count(F.lit(1)).alias("n"), F.count_if("free").alias("free")).collect()  # two rows for each family at most
    known = {c["kind"] for c in counts if c["label"] == 1 and c["free"] >= 2 * LEAST_POSITIVE}
    share = F.lit(0.0)
    for c in counts:
        part = min(0.5 if c["kind"] in known else 1.0, sample / c["n"])
        share = F.when((F.col("kind") == c["kind"]) & (F.col("label") == c["label"]), F.lit(part)).otherwise(share)
    drawn = F.pmod("h", F.lit(1_000_000)) < share * 1_000_000
    limits = {kind: DEFAULT_LIMIT for kind in BROAD if kind not in known}
    if len({c["label"] for c in counts}) < 2:
        return Judge(None, {})
    fit, rest = rows.where(drawn).distinct(), rows.where(~drawn & F.col("free") & F.col("kind").isin(*known))
    model = GBTClassifier(maxIter=TREES, maxDepth=TREE_DEPTH, seed=1).fit(
        fit.select(array_to_vector("f").alias("features"), "label"))
    trees = [(float(w), t._java_obj.rootNode()) for w, t in zip(model.treeWeights, model.trees)]

    def chance(f: Column) -> Column:
        margin = sum((tree_value(root, f) * w for w, root in trees), F.lit(0.0))
        return 1 / (1 + F.exp(margin * -2))

    bins = rest.groupBy("kind", F.floor(chance(F.col("f")) * BINS).alias("bin")) \
        .agg(F.count(F.lit(1)).alias("n"), F.sum("label").alias("right")).collect()  # families x bins at most
    for kind in known:
        n = right = 0
        for b in sorted((b for b in bins if b["kind"] == kind), key=lambda b: -b["bin"]):
            n, right = n + b["n"], right + b["right"]
            if right >= LEAST_POSITIVE and right >= PRECISION * n:
                limits[kind] = b["bin"] / BINS
    return Judge(chance, limits)


def with_pii(df: DataFrame, text: str = "text", judge: Judge | None = None, name: str = "pii") -> DataFrame:
    """Add the struct ``name``: ``strict`` and ``more``, arrays of spans with kind, start and
    end, in the order of kinds, then of place. A null or empty text has none. Without a
    ``judge`` only strict spans are found. An existing column ``name`` is replaced."""
    judge = judge or Judge(None, {})
    body = F.coalesce(F.col(text), F.lit(""))
    plain = lambda spans: F.transform(spans, lambda s: F.struct(s["kind"], s["start"], s["end"]))
    found = let(strict_spans(body), lambda strict: F.struct(
        plain(F.flatten(strict)).alias("strict"), plain(judge.selected(body, strict)).alias("more")))
    return df.withColumn(name, found)


def redact(df: DataFrame, text: str = "text", judge: Judge | None = None) -> DataFrame:
    """Replace all personal data in ``text`` by its kind in brackets, as in ``[email]``.
    Overlapping spans become one, named after the first. Other columns stay as they are."""
    body = F.col(text)
    found = F.array_sort(F.transform(F.concat("_pii.strict", "_pii.more"),
                                     lambda s: F.struct(s["start"], s["end"], s["kind"])))

    def piece(wide: Column, start: Column, end: Column) -> Column:
        mark = F.unhex(F.lit("0000FEFF"))  # tells the byte order; without it, decoding could take one from the text
        return F.decode(F.concat(mark, F.substring(wide, start * 4 + 1, (end - start) * 4)), WIDE)

    def blank(spans: Column, wide: Column) -> Column:
        reached = before(F.transform(spans, lambda s: s["end"]), lambda a, b: F.greatest(a, b))
        parts = F.zip_with(spans, reached, lambda s, at: F.when(s["start"] >= at, F.concat(
            piece(wide, at, s["start"]), F.lit("["), s["kind"], F.lit("]"))).otherwise(""))
        last = F.array_max(F.transform(spans, lambda s: s["end"]))
        return F.concat(F.array_join(parts, ""), piece(wide, last, F.length(body)))

    clean = let(found, lambda spans: let(F.encode(body, WIDE), lambda wide: blank(spans, wide)))
    marked = with_pii(df, text, judge, "_pii")
    hit = (F.size("_pii.strict") > 0) | (F.size("_pii.more") > 0)
    return marked.withColumn(text, F.when(hit, clean).otherwise(body)).select(*[F.col(f"`{c}`") for c in df.columns])


def find_in_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Counts and places of personal data in every document, for review before removal."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    listed = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    count = lambda kind: F.size(F.filter("pii.strict", lambda s: s["kind"] == kind)).cast("bigint").alias(f"n_{kind}")
    return with_pii(docs, judge=fit_judge(docs)).select(
        "doc_id", *[count(k) for k in PATTERNS],
        F.sha2(listed(F.col("pii.strict")), 256).alias("base_sha256"),
        listed(F.concat("pii.strict", "pii.more")).alias("spans"))
