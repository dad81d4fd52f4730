"""URL filters: rules for hosts and paths first, gradient-boosted trees for all other URLs.

The trees see how a URL is spelled (length, depth, digits, entropy, parameters, hyphens) and how
often labelled sites whose names end alike were blocked.
"""

from __future__ import annotations

from dataclasses import dataclass
from itertools import product
from random import Random

from pyspark.ml import PipelineModel
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from churnkit.llm.expressions import count_of, with_value

DIGITS = "0123456789"
FEATURES = [
    "host_length", "path_length", "host_labels", "path_depth", "digit_share",
    "entropy", "n_parameters", "n_hyphens", "suffix_blocked",
]

#: First and last words of made-up site names, which stand for URLs to block and to allow.
BLOCKED_WORDS = (
    ["free", "best", "cheap", "mega", "hot", "lucky", "instant", "vip"],
    ["casino", "win", "bets", "pills", "loans", "cash", "slots", "ads", "track", "coins", "cams", "bonus", "banner", "mail", "farm"],
)
ALLOWED_WORDS = (
    ["my", "city", "old", "open", "green", "north", "river", "family"],
    ["library", "garden", "museum", "weather", "recipes", "school", "history", "travel", "gazette", "theatre", "village", "physics"],
)
#: What joins the two words; sites to block more often have hyphens and digits.
BLOCKED_JOINTS = ["", "-", "-777-", "24"]
ALLOWED_JOINTS = ["", "-", "-town-", "2"]
PLACES = ["http://{}.example.com", "https://www.{}.example.org", "https://blog.{}.example.net", "http://{}.net", "https://m.{}.com"]
PATHS = ["/", "/en/12", "/de/3456/", "/fr/6789.html", "/es/890?page=2&ref=x", "/en/4123?utm_source=feed", "/fr/57#top"]
#: Further paths of sites to block.
BLOCKED_PATHS = ["/go?ref=a&id=77&click=1&aff=3", "/win/now/99887766554433.html", "/x?offer=5551234&sub=17&src=9"]


@dataclass(frozen=True)
class Rule:
    """``verdict`` for URLs of ``host`` and its subdomains whose path starts with ``path``."""

    host: str
    path: str
    verdict: str

    @property
    def name(self) -> str:
        return self.host + self.path


RULES = [
    Rule("org", "/", "allow"),
    Rule("example.org", "/es/", "block"),
    Rule("example.org", "/en/1", "block"),
    Rule("com", "/fr/", "allow"),
    Rule("com", "/de/", "block"),
]


def host_and_path(url: Column) -> Column:
    """A struct of the lower-cased host and the path; both empty without ``://``."""
    rest = F.coalesce(F.regexp_extract(url, "(?s)^.*?://(.*)$", 1), F.lit(""))
    capitals = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    return with_value(rest, lambda r: F.struct(
        F.translate(F.regexp_extract(r, "^[^/?#]*", 0), capitals, capitals.lower()).alias("host"),
        F.regexp_extract(r, "^[^/?#]*([^?#]*)", 1).alias("path"),
    ))


def matching_rule(host: Column, path: Column, rules: list[Rule]) -> Column:
    """The longest fitting rule as a struct of name and verdict, or null."""
    found = F.when(F.lit(False), F.struct(F.lit("").alias("name"), F.lit("").alias("verdict")))
    for rule in sorted(rules, key=lambda r: (-len(r.name), r.name)):
        fits = F.endswith(F.concat(F.lit("."), host), F.lit("." + rule.host)) & F.startswith(path, F.lit(rule.path))
        found = found.when(fits, F.struct(F.lit(rule.name).alias("name"), F.lit(rule.verdict).alias("verdict")))
    return found


def suffix(host: Column) -> Column:
    """The last three letters a-z of the site's name, the first part of the host but for www and the like."""
    name = F.substring_index(F.regexp_replace(host, "^(www|m|blog)[.]", ""), ".", 1)
    return F.right(F.regexp_replace(name, "[^a-z]", ""), F.lit(3))


def spelling(url: Column, host: Column, path: Column) -> Column:
    """A struct of the features that need the URL alone."""
    text = F.coalesce(url, F.lit(""))

    def entropy(host: Column) -> Column:
        share = lambda c: (F.length(host) - F.length(F.replace(host, c, F.lit("")))) / F.length(host)
        letters = F.filter(F.array_distinct(F.split(host, "")), lambda c: c != "")
        return F.aggregate(letters, F.lit(0.0), lambda sum_, c: sum_ - with_value(share(c), lambda p: p * F.log2(p)))

    double = {
        "host_length": F.length(host),
        "path_length": F.length(path),
        "host_labels": F.size(F.split(host, "[.]")),
        "path_depth": count_of(path, "/"),
        "digit_share": F.coalesce(F.try_divide(count_of(text, DIGITS), F.length(text)), F.lit(0)),
        "entropy": F.coalesce(entropy(host), F.lit(0)),
        "n_parameters": F.size(F.regexp_extract_all(text, F.lit("[?&][^=&#]+="), F.lit(0))),
        "n_hyphens": count_of(host, "-"),
    }
    return F.struct(*(value.cast("double").alias(name) for name, value in double.items()))


def labelled_urls(spark: SparkSession) -> DataFrame:
    """URLs with ``blocked`` 0 or 1, of sites named by every pair of words; three in four are fine."""
    draw, rows = Random(7), []
    kinds = [
        (1, 5, BLOCKED_WORDS, BLOCKED_JOINTS, PATHS + BLOCKED_PATHS),
        (0, 15, ALLOWED_WORDS, ALLOWED_JOINTS, PATHS),
    ]
    for blocked, copies, words, joints, paths in kinds:
        for first, last in product(*words):
            for _ in range(copies):
                site = first + draw.choice(joints) + last
                rows.append((draw.choice(PLACES).format(site) + draw.choice(paths), blocked))
    return spark.createDataFrame(rows, "url string, blocked int")


@dataclass(frozen=True)
class UrlModel:
    trees: PipelineModel
    suffixes: dict[str, float]
    share: float

    def features(self, urls: DataFrame) -> DataFrame:
        """Add ``_features`` to rows of url, host and path."""
        known = F.lit(self.share)
        if self.suffixes:
            rates = F.create_map(*(F.lit(x) for pair in self.suffixes.items() for x in pair))
            known = F.coalesce(F.try_element_at(rates, suffix(F.col("host"))), known)
        spelled = spelling(F.col("url"), F.col("host"), F.col("path"))
        return urls.withColumn("_features", with_value(spelled, lambda s: F.struct(*(s[f].alias(f) for f in FEATURES[:-1]), known.alias(FEATURES[-1]))))


def train_url_model(labelled: DataFrame) -> UrlModel:
    """Trees from labelled URLs (url, blocked).

    Every URL is learned twice, with the share of blocked sites of its ending (at most 26³ of them)
    and as if the ending were unknown, so that the other features count as well.
    """
    rows = labelled.withColumn("_p", host_and_path(F.col("url"))).select("url", "_p.host", "_p.path", "blocked")
    share = rows.agg(F.avg("blocked")).first()[0] or 0.0
    counts = rows.groupBy(suffix(F.col("host")).alias("suffix")).agg(F.count("*").alias("n"), F.sum("blocked").alias("k"))
    suffixes = {r.suffix: (r.k + 10 * share) / (r.n + 10) for r in counts.where("suffix is not null").orderBy("suffix").collect()}
    both = UrlModel(None, suffixes, share).features(rows).unionByName(UrlModel(None, {}, share).features(rows))
    flat = both.select("blocked", *(F.col(f"_features.{f}").alias(f) for f in FEATURES))
    assembled = VectorAssembler(inputCols=FEATURES, outputCol="_vector")
    trees = GBTClassifier(featuresCol="_vector", labelCol="blocked", predictionCol="_blocked", maxIter=10, maxDepth=3, seed=7)
    return UrlModel(PipelineModel([assembled, trees.fit(assembled.transform(flat))]), suffixes, share)


def judge_urls(urls: DataFrame, model: UrlModel, rules: list[Rule]) -> DataFrame:
    """Add host, path, rule (the longest that fits, else null) and verdict (allow or block).

    ``urls`` has page_id and url; other columns are left out. A null or malformed URL has an
    empty host, which no rule fits, and gets the trees' verdict like any other.
    """
    split = urls.select("page_id", "url", host_and_path(F.col("url")).alias("p")).select("page_id", "url", "p.host", "p.path")
    flat = model.features(split).select("page_id", "host", "path", "_features.*")
    scored = model.trees.transform(flat).withColumn("r", matching_rule(F.col("host"), F.col("path"), rules))
    judged = F.when(F.col("_blocked") == 1, "block").otherwise("allow")
    return scored.select("page_id", "host", "path", F.col("r.name").alias("rule"), F.coalesce("r.verdict", judged).alias("verdict"))
