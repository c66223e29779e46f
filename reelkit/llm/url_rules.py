"""URL filter: fixed rules first, then association rules mined from the pages that those decide.

Pages under a fixed rule are labelled transactions of URL tokens.  FP-growth finds token sets that
go with blocking often and reliably enough; tokens that always come together count as one, so a long
URL has no more sets than a short one.  A page without a fixed rule is blocked if it holds all
tokens of a mined rule, looked up through an index from each rule's rarest token.
"""

from __future__ import annotations

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from reelkit.session import ensure_checkpoint_dir

#: Fixed rules: host and path, and the verdict.
RULES = {"com/": "allow", "example.com/en/": "block", "www.example.com/en/": "allow", "net/es/": "block", "net/fr/": "block"}
SUPPORT, CONFIDENCE = 0.005, 0.9
_BLOCKED = " block"  # no token holds a blank
_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def url_host(url: Column) -> Column:
    """What lies between the first ``://`` and the next ``/``, ``?`` or ``#``, lower-cased; else empty."""
    return F.translate(F.coalesce(F.regexp_extract(url, r"://([^/?#]*)", 1), F.lit("")), _UPPER, _LOWER)


def url_path(url: Column) -> Column:
    """What follows the host up to ``?`` or ``#``; else empty."""
    return F.coalesce(F.regexp_extract(url, r"://[^/?#]*([^?#]*)", 1), F.lit(""))


def fixed_rule(host: Column, path: Column, rules: dict[str, str]) -> Column:
    """The longest rule whose host is the page's or a parent of it and whose path begins the page's."""
    out = F.lit(None).cast("string")
    for rule in sorted(rules, key=lambda r: (len(r), r)):
        name, slash, rest = rule.partition("/")
        fits = ((host == name) | host.endswith(f".{name}")) & path.startswith(slash + rest)
        out = F.when(fits, F.lit(rule)).otherwise(out)
    return out


def url_tokens(host: Column, path: Column) -> Column:
    """Distinct tokens: host labels with their level from the right, path segments without numbers."""
    labels = F.transform(F.reverse(F.split(host, r"\.")), lambda x, i: F.concat(i.cast("string"), F.lit("."), x))
    segments = F.transform(F.split(F.lower(path), r"[^\p{L}]+"), lambda x: F.concat(F.lit("/"), x))
    return F.array_distinct(F.filter(F.concat(labels, segments), lambda x: ~x.rlike(r"^(/|[0-9]+\.)$") & ~x.contains(" ")))


def token_classes(labelled: DataFrame, support: float, confidence: float) -> DataFrame:
    """``token, class, alone`` of the tokens that rules can hold, from ``tokens, verdict``.

    Tokens seen too rarely with blocking are in no rule.  Tokens ``alone`` block reliably by
    themselves, so no smallest rule holds them with others.  Tokens that always occur together are
    one class: a rule with one of them holds just as well with any other.
    """
    token = F.explode("tokens").alias("token")
    each = labelled.select(token, "verdict", F.xxhash64("tokens").alias("a"), F.xxhash64("tokens", F.lit(1)).alias("b"))
    blocked = F.count_if(F.col("verdict") == "block")
    # Sums of page hashes name the set of pages that hold a token.
    total = [F.sum(F.col(c).cast("decimal(38,0)")).alias(c) for c in ("a", "b")]
    each = each.groupBy("token").agg(blocked.alias("blocked"), F.count("*").alias("pages"), *total)
    least = F.ceil(F.lit(support) * labelled.agg(F.count("*")).scalar())
    alone = F.col("blocked") >= F.col("pages") * confidence
    name = F.when(alone, F.col("token")).otherwise(F.min("token").over(Window.partitionBy("a", "b")))
    return each.where((F.col("blocked") >= least) & (F.col("blocked") > 0)).select("token", name.alias("class"), alone.alias("alone"))


def held_classes(tokens: DataFrame, classes: DataFrame) -> DataFrame:
    """``tokens`` with the ``classes`` and, for each, a token ``held`` of it."""
    met = tokens.distinct().select("tokens", F.explode("tokens").alias("token")).join(classes, "token")
    held = met.groupBy("tokens", "class").agg(F.min("token").alias("token")).groupBy("tokens")
    return held.agg(F.map_from_entries(F.collect_list(F.struct("class", "token"))).alias("held")).withColumn("classes", F.map_keys("held"))


def mined_rules(labelled: DataFrame, classes: DataFrame, support: float, confidence: float) -> DataFrame:
    """Smallest sets of token classes that imply blocking: ``tokens``, from ``tokens, verdict``."""
    own = labelled.join(held_classes(labelled.select("tokens"), classes.where("not alone")), "tokens", "left")
    items = F.coalesce("classes", F.array().cast("array<string>"))
    baskets = own.select(F.when(F.col("verdict") == "block", F.concat(items, F.array(F.lit(_BLOCKED)))).otherwise(items).alias("items"))
    fitted = FPGrowth(itemsCol="items", minSupport=support, minConfidence=confidence).fit(baskets)
    found = fitted.associationRules.where(F.col("consequent")[0] == _BLOCKED).select(F.array_sort("antecedent").alias("tokens")).checkpoint()
    smaller = found.select(F.col("tokens").alias("part"), F.explode("tokens").alias("token"))
    wider = found.select("tokens", F.explode("tokens").alias("token"))
    held = wider.join(smaller, "token").where(F.size("part") < F.size("tokens")).groupBy("tokens", "part").count().where(F.col("count") == F.size("part"))
    found = found.join(held.select("tokens").distinct(), "tokens", "left_anti")
    return found.unionByName(classes.where("alone").select(F.array("token").alias("tokens")))


def judge_urls(pages: DataFrame, rules: dict[str, str], *, id_col: str = "page_id", url_col: str = "url", support: float = SUPPORT, confidence: float = CONFIDENCE) -> DataFrame:
    """``page_id, host, path, rule, verdict``, and the tokens of the mined rule that blocked, per row.

    Pages without a fixed rule are allowed unless a mined rule fits.  Null URLs and those without
    ``://`` have an empty host and path and are allowed.  Every row given has one row.
    """
    ensure_checkpoint_dir(pages.sparkSession)
    split = pages.select(F.col(id_col).alias("page_id"), url_host(F.col(url_col)).alias("host"), url_path(F.col(url_col)).alias("path"))
    verdicts = F.create_map(*[F.lit(x) for pair in rules.items() for x in pair])
    judged = split.withColumn("rule", fixed_rule(F.col("host"), F.col("path"), rules)).withColumn("tokens", url_tokens(F.col("host"), F.col("path")))
    judged = judged.withColumn("verdict", F.element_at(verdicts, F.col("rule"))).checkpoint()
    labelled = judged.where("rule is not null and size(tokens) > 0").select("tokens", "verdict")
    classes = token_classes(labelled, support, confidence).checkpoint()
    mined = mined_rules(labelled, classes, support, confidence)

    # Distinct token sets of undecided pages meet the rules listed under one of their classes.
    asked = held_classes(judged.where("rule is null").select("tokens"), classes).checkpoint()
    spread = asked.select(F.explode("classes").alias("class")).groupBy("class").agg(F.count("*").alias("pages"))
    listed = mined.select(F.col("tokens").alias("wanted"), F.explode("tokens").alias("class")).join(spread, "class")
    listed = listed.groupBy("wanted").agg(F.min_by("class", F.struct("pages", "class")).alias("class"))
    met = asked.select("tokens", "held", "classes", F.explode("classes").alias("class")).join(listed, "class")
    fitting = met.where(F.size(F.array_except("wanted", "classes")) == 0).withColumn("held", F.transform("wanted", lambda c: F.element_at("held", c)))
    blocked = fitting.groupBy("tokens").agg(F.min(F.array_sort("held")).alias("mined_rule"))
    out = judged.join(blocked, "tokens", "left")
    mined_rule = F.when(F.col("rule").isNull(), F.col("mined_rule"))
    verdict = F.coalesce("verdict", F.when(mined_rule.isNotNull(), "block").otherwise("allow"))
    return out.select("page_id", "host", "path", "rule", verdict.alias("verdict"), mined_rule.alias("mined_rule"))


def page_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether each page's URL is allowed or blocked, and the fixed rule that says so."""
    return judge_urls(spark.read.parquet(f"{data_dir}/pages.parquet"), RULES)
