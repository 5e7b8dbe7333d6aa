"""Block or allow URLs: listed rules first, then rules mined from labelled URLs.

Frequent combinations of URL tokens that mostly carry one verdict become rules.
An index from token to rule finds the rules whose tokens a URL all has.
"""

from __future__ import annotations

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

VERDICTS = ["block", "allow"]
#: Verdicts are items of the mined transactions; no URL token holds a space.
_ITEM = "verdict "
#: Up to so many mined rules or verdicts on token lists, they are sent to every executor.
BROADCAST_RULES = 20_000


def host_and_path(url: Column) -> tuple[Column, Column]:
    """Host in lower case and path of a URL; both empty if it is null or has no `://`."""
    parts = r"(?s)^.*?://([^/?#]*)([^?#]*)"
    upper = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    url = F.coalesce(url, F.lit(""))
    return F.translate(F.regexp_extract(url, parts, 1), upper, upper.lower()), F.regexp_extract(url, parts, 2)


def listed_rule(host: Column, path: Column, rules: dict[str, str]) -> Column:
    """The longest of the rules, written as host and path, that fits; null if none does.

    A rule fits its host and all subdomains if the URL's path starts with its own.
    """
    found = F.lit(None).cast("string")
    for rule in sorted(rules, key=len):
        own_host, slash, own_path = rule.partition("/")
        fits = ((host == own_host) | host.endswith("." + own_host)) & path.startswith(slash + own_path)
        found = F.when(fits, F.lit(rule)).otherwise(found)
    return found


def tokens(host: Column, path: Column) -> Column:
    """Distinct tokens of a URL: labels of the host and parts of the path, marked by where they stand."""
    names = F.transform(F.filter(F.split(host, r"[.]"), lambda x: x != ""), lambda x: F.concat(F.lit("host:"), x))
    steps = F.transform(F.filter(F.split(path, r"[/\s]+"), lambda x: x != ""), lambda x: F.concat(F.lit("path:"), x))
    return F.array_distinct(F.concat(names, steps))


def _known_tokens(urls: DataFrame, rules: DataFrame) -> DataFrame:
    """The URLs with only those tokens that a rule has, so that few different lists are left.

    A mined token is in a share of the labelled URLs, so there are not many.
    """
    used = [r[0] for r in rules.select(F.explode("tokens")).distinct().collect()]
    known = F.array(*[F.lit(t) for t in used]).cast("array<string>")
    return urls.withColumn("tokens", F.array_sort(F.array_intersect("tokens", known)))


def _fitting(lists: DataFrame, rules: DataFrame) -> DataFrame:
    """Every rule whose tokens a list all has: (tokens, n_urls, rule_id, verdict, confidence).

    `lists` has distinct token lists and how many URLs have each (tokens, n_urls).
    A rule is looked up by the one of its tokens that the fewest URLs have; the others are
    then checked in place.
    """
    common = lists.select("n_urls", F.explode("tokens").alias("token")).groupBy("token").agg(F.sum("n_urls").alias("n"))
    own = rules.select("rule_id", "verdict", "confidence", F.col("tokens").alias("all"), F.explode("tokens").alias("token"))
    index = own.join(common, "token").groupBy("rule_id", "verdict", "confidence", "all").agg(F.min_by("token", F.struct("n", "token")).alias("token"))
    if rules.count() <= BROADCAST_RULES:
        index = F.broadcast(index)
    hits = lists.select("tokens", "n_urls", F.explode("tokens").alias("token")).join(index, "token")
    return hits.where(F.size(F.array_except("all", "tokens")) == 0).drop("token", "all")


def mine_rules(urls: DataFrame, least_support: float = 0.01, least_confidence: float = 0.8) -> DataFrame:
    """Rules (rule_id, tokens, verdict, confidence) from URLs (tokens, verdict), of which some have a verdict.

    A rule's tokens and verdict stand together in at least `least_support` of the
    rows with a verdict.  Of all rows with its tokens, those without a verdict
    included, at least `least_confidence` have its verdict: what is known of a few
    URLs of a large domain says nothing about the others.  Without verdicts there
    are no rules.
    """
    known = F.coalesce(F.col("verdict").isin(VERDICTS), F.lit(False))
    rows = urls.where(known).select(F.concat("tokens", F.array(F.concat(F.lit(_ITEM), "verdict"))).alias("items"))
    model = FPGrowth(itemsCol="items", minSupport=least_support, minConfidence=least_confidence).fit(rows)
    verdict = F.get("consequent", F.lit(0))
    together = F.round(F.col("support") * rows.count())
    mined = model.associationRules.where(verdict.startswith(_ITEM)).select(F.array_sort("antecedent").alias("tokens"), F.replace(verdict, F.lit(_ITEM), F.lit("")).alias("verdict"), "confidence", together.alias("together"))
    mined = mined.withColumn("rule_id", F.xxhash64("tokens", "verdict")).checkpoint()
    others = _fitting(_known_tokens(urls.where(~known), mined).groupBy("tokens").agg(F.count("*").alias("n_urls")), mined).groupBy("rule_id").agg(F.sum("n_urls").alias("others"))
    among_all = F.col("together") / (F.round(F.col("together") / F.col("confidence")) + F.coalesce("others", F.lit(0)))
    return mined.join(others, "rule_id", "left").select("rule_id", "tokens", "verdict", among_all.alias("confidence")).where(F.col("confidence") >= least_confidence)


def judge(pages: DataFrame, rules: dict[str, str], id_col: str = "page_id", url_col: str = "url", default: str = "allow", label_col: str | None = None) -> DataFrame:
    """Verdict on every URL: (id_col, host, path, rule, verdict).

    `rules` maps listed rules to `block` or `allow`.  URLs that a listed rule fits
    are also the labelled rows from which further rules are mined, held against
    all other URLs.  With `label_col`, URLs whose label in that column is a verdict
    are labelled too; where a listed rule fits, it counts instead.  Of the mined
    rules that match a URL, the one with the highest confidence decides, and a
    block wins a tie.  URLs that nothing matches get `default`.  Null and malformed
    URLs have no tokens; rows that share an id are judged each for itself.
    """
    host, path = host_and_path(F.col(url_col))
    label = F.col(label_col) if label_col else F.lit(None).cast("string")
    urls = pages.select(F.col(id_col).alias("id"), host.alias("host"), path.alias("path"), label.alias("label")).withColumn("rule", listed_rule(F.col("host"), F.col("path"), rules))
    listed = F.lit(None).cast("string")
    for rule, verdict in rules.items():
        listed = F.when(F.col("rule") == rule, F.lit(verdict)).otherwise(listed)
    urls = urls.withColumn("listed", listed).withColumn("tokens", tokens(F.col("host"), F.col("path")))
    mined = mine_rules(urls.select("tokens", F.coalesce("listed", "label").alias("verdict"))).checkpoint()
    urls = _known_tokens(urls, mined)
    # equal token lists get equal verdicts, so each is looked up once
    open_ = urls.where("rule is null").groupBy("tokens").agg(F.count("*").alias("n_urls"))
    best = _fitting(open_, mined).groupBy("tokens").agg(F.max(F.struct("confidence", "verdict")).alias("best")).select("tokens", F.col("best.verdict").alias("said")).checkpoint()
    if best.count() <= BROADCAST_RULES:
        best = F.broadcast(best)
    judged = urls.join(best, "tokens", "left")
    return judged.select(F.col("id").alias(id_col), "host", "path", "rule", F.coalesce("listed", "said", F.lit(default)).alias("verdict"))
