"""Judge URLs by rules and, where no rule fits, by two character models.

Smoothed Markov models of up to ORDER characters are learned from the URLs
that rules allow and from those that rules block. A URL that no rule judges is
blocked if its log-likelihood under the first model, less that under the
second, falls per character below a level half-way between the two sets.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cartwise.llm.common import read_table, stored

# Host (with its subdomains) and start of the path, and what they decide; the longest that fits wins.
RULES = (("com/", "allow"), ("example.com/en/", "block"), ("www.example.com/en/", "allow"), ("net/es/", "block"), ("net/fr/", "block"))
ORDER = 5
PRIOR = 4.0  # weight of the next shorter context, in characters
ALPHABET = 96
EDGE = 0.01  # share of either set that may lie beyond its edge when the level is set between the edges


def host_of(url: Column) -> Column:
    """What follows the first ://, up to a slash, question mark or hash; A-Z lower-cased."""
    host = F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://([^/?#]*)", 1)
    return F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def path_of(url: Column) -> Column:
    """What follows the host, up to a question mark or hash."""
    return F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://[^/?#]*([^?#]*)", 1)


def rule_for(host: Column, path: Column, rules=RULES) -> Column:
    """The longest rule that fits a host and path, else null."""
    fits = F.lit(None).cast("string")
    for rule, _ in sorted(rules, key=lambda r: len(r[0])):
        name, slash, start = rule.partition("/")
        fit = ((host == name) | host.endswith(f".{name}")) & path.startswith(slash + start)
        fits = F.when(fit, F.lit(rule)).otherwise(fits)
    return fits


def _grams(address: str) -> Column:
    """The ORDER characters that end at each character of an address and at its end."""
    padded = F.concat(F.lit("^" * (ORDER - 1)), F.col(address), F.lit("$"))
    return F.transform(F.sequence(F.lit(1), F.length(address) + 1), lambda at: F.substring(padded, at, F.lit(ORDER)))


def gram_ratios(grams: DataFrame) -> DataFrame:
    """For each (gram, allow, block) with counts, ``ratio``: how much likelier its last character is among allowed URLs.

    Each order mixes its counts with the estimate of the order below, so a
    context that was never seen leaves the estimate to shorter ones.
    """
    parts = []
    for n in range(1, ORDER + 1):
        tail = F.substring("gram", ORDER - n + 1, n)
        parts += [F.concat(F.lit(f"{n}+"), tail), F.concat(F.lit(f"{n}-"), F.substring(tail, 1, n - 1))]
    spread = stored(grams.select("gram", "allow", "block", F.posexplode(F.array(*parts)).alias("part", "key")))
    sums = stored(spread.groupBy("key").agg(F.sum("allow").alias("allow"), F.sum("block").alias("block")))
    wide = spread.select("gram", "part", "key").join(sums, "key").groupBy("gram").agg(
        *[F.max(F.when(F.col("part") == k, F.col(side))).alias(f"{side}{k}") for k in range(len(parts)) for side in ("allow", "block")])

    def chance(side: str) -> Column:
        p = F.lit(1 / ALPHABET)
        for n in range(ORDER):
            p = (F.col(f"{side}{2 * n}") + PRIOR * p) / (F.col(f"{side}{2 * n + 1}") + PRIOR)
        return p

    return wide.select("gram", (F.ln(chance("allow")) - F.ln(chance("block"))).alias("ratio"))


def judge_urls(pages: DataFrame, page_id: str = "page_id", url: str = "url", rules=RULES) -> DataFrame:
    """page_id, host, path, rule, verdict and score of each row.

    ``score`` is the mean log-likelihood difference per character. A URL that
    is null or has no :// has an empty host and path and nothing against it:
    it is allowed, as is every URL if rules allow or block none.
    """
    verdicts = F.create_map(*[F.lit(x) for rule in rules for x in rule])
    rows = pages.select(F.col(page_id).alias("page_id"), host_of(F.col(url)).alias("host"), path_of(F.col(url)).alias("path"))
    rows = stored(rows.withColumn("rule", rule_for(F.col("host"), F.col("path"), rules)).withColumn("address", F.concat("host", "path")))
    addresses = rows.where("address <> ''").groupBy("address").agg(F.first("rule").alias("rule"), F.count("*").alias("n"))
    addresses = addresses.withColumn("ruled", F.when(F.col("rule").isNotNull(), verdicts[F.col("rule")]))
    spread = stored(addresses.select("address", "ruled", "n", F.explode(_grams("address")).alias("gram")))
    counts = spread.groupBy("gram").agg(*[F.sum(F.when(F.col("ruled") == v, F.col("n")).otherwise(0)).alias(v) for v in ("allow", "block")])
    ratios = stored(gram_ratios(counts))
    scores = spread.join(ratios, "gram").groupBy("address").agg(
        F.avg("ratio").alias("score"), F.first("ruled").alias("ruled"))
    scores = stored(scores)
    low, high = scores.agg(F.percentile_approx(F.when(F.col("ruled") == "allow", F.col("score")), EDGE),
                           F.percentile_approx(F.when(F.col("ruled") == "block", F.col("score")), 1 - EDGE)).first()
    level = F.lit(None if low is None or high is None else (low + high) / 2)
    judged = F.when(F.col("score") < level, F.lit("block")).otherwise(F.lit("allow"))
    return rows.join(scores.select("address", "score"), "address", "left").select(
        "page_id", "host", "path", "rule", F.coalesce(F.when(F.col("rule").isNotNull(), verdicts[F.col("rule")]), judged).alias("verdict"), "score")


def page_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether each stored page's URL is allowed."""
    return judge_urls(read_table(spark, data_dir, "pages"))
