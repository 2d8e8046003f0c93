"""URL filtering by rules, and by character models of accepted and rejected URLs where no rule fits.

Built-in Spark functions alone. Every URL that a rule decides is an example for
one of two smoothed Markov models over its characters; other URLs are judged by
how much likelier they are under one model than under the other.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meteolake.llm.textbytes import unused
from meteolake.session import work_root

ORDER = 4  # longest string of characters that is looked at, so up to three come before the predicted one
PRIOR = 2.0  # weight of the shorter context in each estimate


@dataclass(frozen=True)
class Rule:
    """A host with its subdomains, a path prefix and the verdict for them."""

    verdict: str
    host: str
    path: str = "/"

    @property
    def text(self) -> str:
        return self.host + self.path


RULES = (Rule("allow", "com"), Rule("block", "example.com", "/en/"), Rule("allow", "www.example.com", "/en/"),
         Rule("block", "net", "/es/"), Rule("block", "net", "/fr/"))


def with_rules(pages: DataFrame, rules: tuple[Rule, ...] = RULES, url: str = "url") -> DataFrame:
    """Adds host, path, rule and the rule's verdict (null where none fits); the longest fitting rule counts.

    A null URL, or one without ://, has an empty host and path.
    """
    split = r"(?s)^.*?://([^/?#]*)([^?#]*)"
    part = lambda i: F.coalesce(F.regexp_extract(F.col(url), split, i), F.lit(""))
    pages = pages.withColumns({"host": F.translate(part(1), "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"), "path": part(2)})
    rule, verdict = F.lit(None).cast("string"), F.lit(None).cast("string")
    for r in sorted(rules, key=lambda r: len(r.text)):
        fits = ((F.col("host") == r.host) | F.col("host").endswith("." + r.host)) & F.col("path").startswith(r.path)
        rule, verdict = F.when(fits, r.text).otherwise(rule), F.when(fits, r.verdict).otherwise(verdict)
    return pages.withColumns({"rule": rule, "verdict": verdict})


def _grams(urls: DataFrame, *keep: str) -> DataFrame:
    """Every string of 1 to ORDER characters of column `text`, by its last character."""
    starts = F.explode(F.expr("sequence(1, length(text))")).alias("start")
    sizes = F.explode(F.expr(f"sequence(1, least({ORDER}, length(text) - start + 1))")).alias("size")
    return urls.where("length(text) > 0").select(*keep, "text", starts).select(*keep, "text", "start", sizes).select(
        *keep, F.expr("substring(text, start, size)").alias("gram"))


def gram_weights(examples: DataFrame) -> DataFrame:
    """(gram, weight): what each occurrence of a string adds to a URL's log-likelihood difference.

    examples has `text` and `accepted`. Each model's probability of a character
    after a context is its count, smoothed towards the probability after the
    context without its first character. A URL's log-likelihood telescopes into
    one term per string in it, so scoring is one join and one sum. A string
    unseen by either model adds nothing.
    """
    classes = ("a", "r")
    seen = _grams(examples, "accepted").groupBy("gram").agg(
        F.count(F.when(F.col("accepted"), 1)).alias("a"), F.count(F.when(~F.col("accepted"), 1)).alias("r"))
    seen = seen.withColumns({"size": F.length("gram"), "context": F.expr("substring(gram, 1, length(gram) - 1)"), "shorter": F.expr("substring(gram, 2)")})
    followed = seen.groupBy("context").agg(F.sum("a").alias("context_a"), F.sum("r").alias("context_r"))
    seen = seen.join(followed, "context").checkpoint()
    chance = {c: (F.col(c) + PRIOR / 256) / (F.col(f"context_{c}") + PRIOR) for c in classes}
    done = level = seen.where("size = 1").select("gram", "context", *(chance[c].alias(f"p_{c}") for c in classes), F.lit(0.0).alias("below"))
    for size in range(2, ORDER + 1):
        shorter = level.select(F.col("gram").alias("shorter"), *(F.col(f"p_{c}").alias(f"q_{c}") for c in classes))
        level = seen.where(F.col("size") == size).join(shorter, "shorter").select(
            "gram", "context", *(((F.col(c) + PRIOR * F.col(f"q_{c}")) / (F.col(f"context_{c}") + PRIOR)).alias(f"p_{c}") for c in classes),
            F.log(F.col("q_a") / F.col("q_r")).alias("below"))
        done = done.unionByName(level)
    # Where a context is known and the string is not, only the context's smoothing share remains.
    share = F.log((F.col("context_r") + PRIOR) / (F.col("context_a") + PRIOR))
    after = followed.where("context <> ''").select("context", share.alias("share"))
    own = done.join(after, "context", "left").select(
        "gram", (F.log(F.col("p_a") / F.col("p_r")) - F.col("below") - F.coalesce("share", F.lit(0.0))).alias("gain"))
    return own.join(after.withColumnsRenamed({"context": "gram", "share": "next"}), "gram", "left").select(
        "gram", (F.col("gain") + F.coalesce("next", F.lit(0.0))).alias("weight"))


def model_scores(urls: DataFrame, weights: DataFrame) -> DataFrame:
    """(text, score): the log-likelihood difference per character of each distinct text."""
    counted = _grams(urls.select("text").distinct(), "text").groupBy("text", "gram").count()
    return counted.join(weights, "gram").groupBy("text").agg((F.sum(F.col("count") * F.col("weight")) / F.length("text")).alias("score"))


def filter_urls(pages: DataFrame, rules: tuple[Rule, ...] = RULES, url: str = "url") -> DataFrame:
    """The pages with host, path, rule, verdict (allow or block) and score.

    The limit is halfway between the mean scores of accepted and rejected URLs that
    were held out of the counts. A URL without a score (null, or nothing to learn
    from) is allowed. Repeated URLs are judged alike.
    """
    work_root(pages.sparkSession)  # makes sure that checkpoints have a folder
    ruled = with_rules(pages, rules, url)
    text = F.concat(F.lit("^"), "host", "path", F.lit("$"))
    known = ruled.where("verdict is not null").select(text.alias("text"), (F.col("verdict") == "allow").alias("accepted")).distinct()
    held_out = F.pmod(F.xxhash64("text"), F.lit(5)) == 0
    weights = gram_weights(known.where(~held_out)).checkpoint()
    check = known.where(held_out).join(model_scores(known.where(held_out), weights), "text")
    means = check.agg(F.avg(F.when(F.col("accepted"), F.col("score"))).alias("a"), F.avg(F.when(~F.col("accepted"), F.col("score"))).alias("r")).first()
    limit = (means["a"] + means["r"]) / 2 if None not in tuple(means) else float("-inf")
    open_urls = ruled.where("verdict is null and host <> ''").select(text.alias("text"))
    scored = model_scores(open_urls, weights)
    own = unused(ruled, "_text")
    joined = ruled.drop("score").withColumn(own, F.when(F.col("verdict").isNull(), text)).join(
        scored.toDF(own, "score"), own, "left").drop(own)
    return joined.withColumn("verdict", F.coalesce("verdict", F.when(F.col("score") < limit, "block").otherwise("allow")))


def filter_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Verdict on the URL of every page."""
    return filter_urls(spark.read.parquet(f"{data_dir}/pages.parquet").select("page_id", "url")).drop("url")
