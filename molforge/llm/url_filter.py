"""Allow or block URLs by rules for hosts and paths, and by a learned classifier where no rule fits.

Everything runs as DataFrame and SQL functions inside the JVM.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from molforge.session import checkpoint_dir

#: Number of hash buckets for character n-grams, and their lengths.
BUCKETS = 4096
SIZES = (3, 4)

#: Names of hosts to block and to allow, from which a small labelled table is made.
BLOCKED = """
    buy-cheap-meds discount-pills pills-online diet-pills cheap-viagra cheap-watches replica-bags
    best-casino free-casino casino-slots casino-bonus online-poker poker-win bet-and-win jackpot-win win-big-money
    spam-links spam-blog link-farm content-farm ads-server track-clicks click-ads adult-cams adult-chat
    xxx-videos sex-dating payday-loans fast-loans free-money crypto-doubler miracle-cure free-download-crack serial-keygen
""".split()
ALLOWED = """
    library museum gardening city-council weather university history cooking open-data news travel-notes software
    science-journal hospital train-times school birds poetry health-service astronomy theatre recipes maps orchestra
    mountain-weather northern-trains other-things the-gathering another-thing earth-science southern-history weathering
    the-reader write-together entrance-hall nation-archive ocean-stations tea-house interesting-letters german-lessons
""".split()


def split_url(url: Column) -> tuple[Column, Column]:
    """Host (A-Z lower-cased) and path of a URL; both empty if it is null or has no ``://``."""
    part = lambda k: F.coalesce(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)([^?#]*)", k), F.lit(""))
    upper = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    return F.translate(part(1), upper, upper.lower()), part(2)


def match_rule(host: Column, path: Column, rules: Iterable[tuple[str, str]]) -> tuple[Column, Column]:
    """The longest fitting rule and its verdict, both null if none fits.

    ``rules`` are (verdict, host followed by path). A rule fits its host and all subdomains
    of it, if the path starts with the rule's.
    """
    rule, verdict = F.lit(None).cast("string"), F.lit(None).cast("string")
    for says, text in sorted(rules, key=lambda r: len(r[1])):
        name, slash, rest = text.partition("/")
        fits = ((host == name) | host.endswith("." + name)) & path.startswith(slash + rest)
        rule, verdict = F.when(fits, text).otherwise(rule), F.when(fits, says).otherwise(verdict)
    return rule, verdict


def _grams(host: Column, path: Column) -> Column:
    """Distinct hash buckets of the character n-grams. Those of the path, mostly numbers and short
    names, have the last eighth of the buckets, so that they don't disturb those of the host."""
    few = BUCKETS // 8

    def grams(text: Column, n: int, first: int, size: int) -> Column:
        starts = F.sequence(F.lit(1), F.greatest(F.length(text) - (n - 1), F.lit(1)))
        return F.transform(starts, lambda i: (first + F.pmod(F.xxhash64(F.substring(text, i, F.lit(n))), F.lit(size))).cast("int"))

    host = F.concat(F.lit("^"), host, F.lit("$"))
    return F.array_distinct(F.concat(*[grams(host, n, 0, BUCKETS - few) for n in SIZES], *[grams(path, n, BUCKETS - few, few) for n in SIZES]))


def labelled_urls(spark: SparkSession) -> DataFrame:
    """The built-in labelled table: ``url`` and ``blocked`` (1 or 0). Each name stands behind several
    prefixes and before several endings, so that these don't count."""
    names = [F.explode(F.array(*[F.struct(F.lit(n).alias("name"), F.lit(b).alias("blocked")) for b, some in ((1, BLOCKED), (0, ALLOWED)) for n in some])).alias("n")]
    hosts = spark.range(1).select(*names).select("n.*").select("blocked", "name", F.explode(F.array(*map(F.lit, ("", "www.", "blog.", "m.")))).alias("prefix"))
    ending = F.get(F.array(*map(F.lit, (".com/en/", ".net/de/", ".org/fr/", ".org/en/", ".net/en/", ".com/es/"))), F.pmod(F.hash("name", "prefix"), F.lit(6)))
    return hosts.select(F.concat(F.lit("https://"), "prefix", "name", F.lit(".example"), ending, F.length("name").cast("string")).alias("url"), "blocked")


class UrlModel:
    """Logistic regression on hashed character n-grams of host and path."""

    def __init__(self, weights: list[float], bias: float):
        self.weights, self.bias = weights, bias

    @classmethod
    def fit(cls, labelled: DataFrame, regularization: float = 0.001) -> UrlModel:
        """Train on a small table with the columns ``url`` and ``blocked`` (1 or 0)."""
        checkpoint_dir(labelled.sparkSession)
        known = labelled.select(_grams(*split_url(F.col("url"))).alias("buckets"), F.col("blocked").cast("double").alias("label")).checkpoint()
        row = F.transform(F.sequence(F.lit(0), F.lit(BUCKETS - 1)), lambda i: F.array_contains("buckets", i).cast("double"))
        examples = known.select("label", array_to_vector(row).alias("features"))
        fitted = LogisticRegression(regParam=regularization, standardization=False, maxIter=50).fit(examples)
        return cls([float(w) for w in fitted.coefficients.toArray()], float(fitted.intercept))

    def probability(self, host: Column, path: Column) -> Column:
        """How likely the URL is one to block, from 0 to 1."""
        weights = F.split(F.lit(" ".join(map(repr, self.weights))), " ").cast("array<double>")
        total = F.aggregate(_grams(host, path), F.lit(self.bias), lambda s, g: s + F.get(weights, g))
        return 1 / (1 + F.exp(-total))


def filter_urls(df: DataFrame, model: UrlModel, rules: Iterable[tuple[str, str]], url: str = "url") -> DataFrame:
    """Add ``host``, ``path``, ``rule``, ``verdict`` (allow or block) and ``block_score`` to each row.

    The longest fitting rule decides; where none fits, the model blocks what it holds more
    likely bad than good. A null or malformed URL has an empty host and path, fits no rule
    and is allowed. Input columns named as one of the new ones are replaced.
    """
    new = ("host", "path", "rule", "verdict", "block_score")
    host, path = split_url(F.col("url"))
    split = df.select(F.struct(*[c for c in df.columns if c not in new]).alias("row"), F.col(url).cast("string").alias("url"))
    split = split.select("row", host.alias("host"), path.alias("path"))
    rule, verdict = match_rule(F.col("host"), F.col("path"), rules)
    scored = split.withColumns({"rule": rule, "said": verdict, "block_score": model.probability(F.col("host"), F.col("path"))})
    judged = F.when((F.col("block_score") > 0.5) & (F.col("host") != ""), "block").otherwise("allow")
    return scored.select("row.*", "host", "path", "rule", F.coalesce("said", judged).alias("verdict"), "block_score")
