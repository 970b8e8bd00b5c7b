"""Which page addresses to keep: hand-written rules first, boosted trees for the rest.

A rule names a host and a path prefix and fits that host and all its subdomains.
Addresses that a rule decides are the labelled examples: gradient-boosted trees
learn from their lexical form (length, depth, digits, entropy, parameters and what
is known of the host's suffix) and judge the addresses no rule speaks of.
Everything runs as built-in Spark expressions and Spark's own tree learner.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.ml import Pipeline
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from reelflow.llm.texts import ascii_lower, read_table
from reelflow.storage import ensure_checkpoint_dir


class Rule(NamedTuple):
    verdict: str
    host: str
    path: str


RULES = (
    Rule("allow", "org", "/"),
    Rule("block", "example.org", "/es/"),
    Rule("block", "example.org", "/en/1"),
    Rule("allow", "com", "/fr/"),
    Rule("block", "com", "/de/"),
)

#: Labelled addresses that the trees are fitted on, at most (about this many, by hash).
TRAINING_ROWS = 20_000
#: A host suffix has statistics of its own from this share of the labelled addresses
#: on, so there are at most 1000 of them; the rarer suffixes share one row.
SUFFIX_SHARE = 0.001

FEATURES = [
    "url_length", "host_length", "path_length", "depth", "host_labels", "digit_ratio", "host_digit_ratio",
    "hyphens", "entropy", "parameters", "has_fragment", "is_https", "suffix_length", "suffix_block_rate",
]


def url_parts(url: Column) -> tuple[Column, Column]:
    """Host (A-Z lower-cased) and path of an address; both empty if it has no ``://``."""
    start = F.instr(url, "://")
    rest = F.coalesce(F.when(start > 0, F.substr(url, start + 3)), F.lit(""))
    host = F.regexp_extract(rest, r"^([^/?#]*)", 1)
    path = F.regexp_extract(rest, r"^[^/?#]*([^?#]*)", 1)
    return ascii_lower(host), path


def matching_rule(host: Column, path: Column, rules: Sequence[Rule]) -> Column:
    """The longest rule that fits, as struct(rule, verdict); null if none does."""
    ordered = sorted(rules, key=lambda r: (-len(r.host + r.path), r))
    return F.coalesce(*[
        F.when(
            ((host == r.host) | host.endswith("." + r.host)) & path.startswith(r.path),
            F.struct(F.lit(r.host + r.path).alias("rule"), F.lit(r.verdict).alias("verdict")),
        )
        for r in ordered
    ])


def _digits(text: Column) -> Column:
    return F.length(F.regexp_replace(text, "[^0-9]", "")) / F.greatest(F.length(text), F.lit(1))


def _entropy(text: Column) -> Column:
    """Shannon entropy of the characters, in bits."""
    chars = F.filter(F.split(text, ""), lambda c: c != "")
    n = F.size(chars)
    shares = F.transform(F.array_distinct(chars), lambda c: F.size(F.filter(chars, lambda d: d == c)) / n)
    return F.aggregate(shares, F.lit(0.0), lambda total, p: total - p * F.log2(p))


def lexical_features(pages: DataFrame) -> DataFrame:
    """Add the lexical features of ``url``, given its ``host`` and ``path``."""
    url = F.coalesce("_url", F.lit(""))
    host, path = F.col("host"), F.col("path")
    query = F.regexp_extract(url, r"^[^?#]*\?([^#]*)", 1)
    count = lambda text, what: (F.length(text) - F.length(F.regexp_replace(text, what, ""))).cast("double")
    return pages.withColumns({
        "url_length": F.length(url).cast("double"),
        "host_length": F.length(host).cast("double"),
        "path_length": F.length(path).cast("double"),
        "depth": count(path, "/"),
        "host_labels": count(host, "[.]"),
        "digit_ratio": _digits(url),
        "host_digit_ratio": _digits(host),
        "hyphens": count(host, "-"),
        "entropy": _entropy(host),
        "parameters": F.when(query == "", 0.0).otherwise(count(query, "&") + 1),
        "has_fragment": url.contains("#").cast("double"),
        "is_https": url.startswith("https://").cast("double"),
        "suffix_length": F.length("suffix").cast("double"),
    })


def _with_suffix_rates(judged: DataFrame, labelled: DataFrame, n: int, overall: float) -> DataFrame:
    """Add how often labelled addresses of the same host suffix are blocked."""
    rates = (
        labelled.groupBy(F.col("suffix").alias("_suffix"))
        .agg(F.count("*").alias("n"), F.avg("label").alias("suffix_block_rate"))
        .filter(F.col("n") >= SUFFIX_SHARE * n)
        .drop("n")
    )
    return judged.join(F.broadcast(rates), F.col("suffix") == F.col("_suffix"), "left").fillna(
        overall, ["suffix_block_rate"]
    )


def judge_urls(pages: DataFrame, rules: Sequence[Rule] = RULES, page_id: str = "page_id", url: str = "url") -> DataFrame:
    """Judge every page address: page_id, host, path, rule, verdict, block_probability.

    A null address, or one without ``://``, has an empty host and path and is judged
    like any other.  If no rule decides any address, or all of them alike, there is
    nothing to learn from and the others take that verdict (``allow`` if there is none).
    """
    ensure_checkpoint_dir(pages.sparkSession)
    named = pages.select(F.col(page_id).alias("page_id"), F.col(url).alias("_url"))
    host, path = url_parts(F.col("_url"))
    judged = named.select("page_id", "_url", host.alias("host"), path.alias("path"))
    judged = judged.withColumn("_rule", matching_rule(F.col("host"), F.col("path"), rules))
    judged = judged.withColumn("suffix", F.substring_index("host", ".", -1))
    judged = lexical_features(judged).withColumn("label", (F.col("_rule.verdict") == "block").cast("double"))
    labelled = judged.filter("label IS NOT NULL")
    counts = labelled.agg(F.count("*").alias("n"), F.sum("label").alias("blocked")).first()
    result = ["page_id", "host", "path", F.col("_rule.rule").alias("rule")]
    if not counts.n or counts.blocked in (0, counts.n):
        same = "block" if counts.blocked else "allow"
        return judged.select(
            *result, F.coalesce("_rule.verdict", F.lit(same)).alias("verdict"),
            F.lit(float(same == "block")).alias("block_probability"),
        )
    judged = _with_suffix_rates(judged, labelled, counts.n, counts.blocked / counts.n)
    # Each address once, so that repeated ones cannot crowd out the others or be left out together.
    distinct = judged.filter("label IS NOT NULL").dropDuplicates(["_url"])
    training = distinct.orderBy(F.xxhash64("_url")).limit(TRAINING_ROWS).select("label", *FEATURES).repartition(8).checkpoint()
    trees = GBTClassifier(labelCol="label", featuresCol="features", maxDepth=4, maxIter=20, stepSize=0.2, seed=1)
    model = Pipeline(stages=[VectorAssembler(inputCols=FEATURES, outputCol="features"), trees]).fit(training)
    blocked = F.get(vector_to_array(F.col("probability")), F.lit(1))
    return model.transform(judged).select(
        *result,
        F.coalesce("_rule.verdict", F.when(blocked > 0.5, "block").otherwise("allow")).alias("verdict"),
        blocked.alias("block_probability"),
    )


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Which crawled pages to keep, judged by their address alone."""
    return judge_urls(read_table(spark, folder, "pages"))
