"""URL filters: hand-written host rules first, then association rules mined from labelled pages.

Each URL is a basket of tokens: the labels of its host, the words of its path
and the keys of its query.  Spark's FP-growth finds token combinations that
often go with bad pages.  The surviving rules are posted under their rarest
token, so that a page only meets the rules that can match it.
"""

from __future__ import annotations

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from churnkit.llm.text import lower_ascii, stored

#: (verdict, host and path prefix); the longest fitting rule wins.
HOST_RULES = [
    ("allow", "org/"),
    ("block", "example.org/es/"),
    ("block", "example.org/en/1"),
    ("allow", "com/fr/"),
    ("block", "com/de/"),
]
BAD = "label:bad"


def host_of(url: Column) -> Column:
    """The host in lower case; empty for a null URL or one without ``://``."""
    return lower_ascii(F.coalesce(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1), F.lit("")))


def path_of(url: Column) -> Column:
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def tokens_of(url: Column) -> Column:
    """The distinct tokens of a URL; numbers become ``#``."""
    query = F.coalesce(F.regexp_extract(url, r"(?s)^[^?#]*\?([^#]*)", 1), F.lit(""))

    def tagged(tag: str, parts: Column) -> Column:
        return F.transform(F.array_remove(parts, ""), lambda part: F.concat(F.lit(tag), part))

    path_words = F.split(F.regexp_replace(lower_ascii(path_of(url)), "[0-9]+", "#"), "[^\\p{L}#]+")
    keys = F.transform(F.split(query, "&"), lambda pair: F.substring_index(pair, "=", 1))
    return F.array_distinct(
        F.concat(tagged("host:", F.split(host_of(url), "\\.")), tagged("path:", path_words), tagged("query:", keys))
    )


def _merge_tokens(baskets: DataFrame) -> DataFrame:
    """``item, token``: tokens of exactly the same baskets make one item, and those of all baskets none.

    FP-growth lists every frequent combination, and tokens that always come
    together have very many.  Tokens of all pages tell none from another.
    """
    number = F.xxhash64("page")
    tokens = baskets.select("page", F.explode("tokens").alias("token"))
    sums = [F.count("*").alias("n"), F.sum(number.cast("decimal(38,0)")).alias("total"), F.bit_xor(number).alias("parity")]
    told = tokens.groupBy("token").agg(*sums).where(F.col("n") < baskets.count())
    groups = told.groupBy("n", "total", "parity").agg(F.min("token").alias("item"), F.collect_list("token").alias("tokens"))
    return stored(groups.select("item", F.explode("tokens").alias("token")), "url-items")


def mine_rules(
    examples: DataFrame, min_support: float = 0.002, min_confidence: float = 0.6, min_pages: int = 5
) -> DataFrame:
    """Rules ``(token, antecedent, confidence)`` that predict a bad page, posted under the tokens of their rarest item.

    ``examples`` has ``url`` and ``bad``; rows with a null in either are
    ignored, and without examples there are no rules.  A rule needs a share of
    ``min_support`` of the examples, and at least ``min_pages`` of them.  A
    page matches it if it has a token of every array in ``antecedent``.
    """
    known = examples.where("url is not null and bad is not null")
    baskets = stored(known.select(F.monotonically_increasing_id().alias("page"), tokens_of(F.col("url")).alias("tokens"), "bad"), "url-baskets")
    items = _merge_tokens(baskets)
    held = baskets.select("page", F.explode("tokens").alias("token")).join(items, "token").groupBy("page").agg(F.collect_set("item").alias("items"))
    label = F.when(F.col("bad"), F.array(F.lit(BAD))).otherwise(F.array())
    labelled = baskets.join(held, "page", "left").select(F.concat(F.coalesce("items", F.array()), label).alias("items"))
    support = min(1.0, max(min_support, min_pages / max(1, baskets.count())))
    model = FPGrowth(itemsCol="items", minSupport=support, minConfidence=min_confidence).fit(labelled)
    rules = model.associationRules.where((F.col("consequent")[0] == BAD) & (F.col("lift") > 1)).select(
        F.monotonically_increasing_id().alias("rule_id"), "antecedent", "confidence"
    )
    rules = stored(rules, "url-rules")
    frequency = model.freqItemsets.where(F.size("items") == 1).select(F.col("items")[0].alias("item"), "freq")
    parts = rules.select("rule_id", "confidence", F.explode("antecedent").alias("item"))
    groups = items.groupBy("item").agg(F.collect_list("token").alias("tokens"))
    posted = (
        parts.join(frequency, "item")
        .join(groups, "item")
        .groupBy("rule_id", "confidence")
        .agg(F.collect_list("tokens").alias("antecedent"), F.min(F.struct("freq", "item", "tokens")).alias("rarest"))
    )
    return posted.select(F.explode("rarest.tokens").alias("token"), "antecedent", "confidence")


def judge_urls(
    pages: DataFrame,
    examples: DataFrame,
    host_rules: list[tuple[str, str]] = HOST_RULES,
    min_support: float = 0.002,
    min_confidence: float = 0.6,
) -> DataFrame:
    """``page_id, host, path, rule, verdict, confidence`` for every page.

    A host rule fits its host and all subdomains, if the path starts with the
    rule's path.  Pages that no host rule fits are blocked if a mined rule
    matches, and allowed otherwise; so are null and malformed URLs.  Each row is
    judged by its own URL, whether its ``page_id`` is null, repeated or neither.
    """
    parsed = pages.select("page_id", "url", host_of(F.col("url")).alias("host"), path_of(F.col("url")).alias("path"))
    rule, verdict = F.lit(None).cast("string"), F.lit(None).cast("string")
    for action, text in sorted(host_rules, key=lambda r: len(r[1])):
        host, slash, prefix = text.partition("/")
        fits = F.concat(F.lit("."), "host").endswith(f".{host}") & F.col("path").startswith(slash + prefix)
        rule, verdict = F.when(fits, F.lit(text)).otherwise(rule), F.when(fits, F.lit(action)).otherwise(verdict)
    parsed = parsed.select("*", rule.alias("rule"), verdict.alias("ruled"))

    index = mine_rules(examples, min_support, min_confidence)
    open_urls = parsed.where("rule is null and url is not null").select(F.col("url").alias("_url"), tokens_of(F.col("url")).alias("tokens"))
    matches = (
        open_urls.distinct()
        .select("_url", "tokens", F.explode("tokens").alias("token"))
        .join(index, "token")
        .where(F.forall("antecedent", lambda some: F.arrays_overlap(some, F.col("tokens"))))
        .groupBy("_url")
        .agg(F.max("confidence").alias("confidence"))
    )
    judged = parsed.join(matches, (F.col("url") == F.col("_url")) & F.col("rule").isNull(), "left")
    mined = F.when(F.col("confidence").isNotNull(), F.lit("block")).otherwise(F.lit("allow"))
    return judged.select("page_id", "host", "path", "rule", F.coalesce("ruled", mined).alias("verdict"), "confidence")
