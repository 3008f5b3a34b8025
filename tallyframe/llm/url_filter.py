"""URL filter: host and path rules, and path templates learned from labelled URLs."""

from __future__ import annotations

from functools import reduce
from itertools import count

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyframe.llm.common import lower_ascii, read_corpus, written

RULES = {  # host and path prefix: verdict
    "org/": "allow", "example.org/es/": "block", "example.org/en/1": "block", "com/fr/": "allow", "com/de/": "block",
}
# Words in a host or path that label a page as unwanted, by kind. A space stands for any separator or none.
UNWANTED_WORDS = {
    "medicines": "pill|viagra|cialis|levitra|sildenafil|tadalafil|xanax|valium|tramadol|oxycontin|phentermine|ambien|"
                 "steroid|no prescription|online pharmacy|cheap meds|diet pill|weight loss|male enhancement|potenzmittel",
    "gambling": "casino|kasino|bets|betting|sportsbook|bookmaker|gambling|poker|roulette|blackjack|baccarat|jackpot|"
                "slots|slot machine|free spin|togel|bingo|wetten|sportwetten|apuestas|tragaperras|paris sportifs",
    "adult": "adult|porn|porno|pornography|xxx|sex|sexy|nude|naked|erotic|erotik|escort|hentai|milf|camgirl|"
             "webcam girl|sex cam|hookup|fetish|onlyfans leak",
    "piracy": "warez|crack|cracked|keygen|serial key|torrent|pirated|nulled|free movie download|full movie|free mp3",
    "loans": "payday|payday loan|cash advance|fast cash|quick loan|instant loan|bad credit|debt relief|sofortkredit|"
             "prestamo rapido|credit rapide|get rich|make money|forex signal|crypto giveaway",
    "spam": "spam|spammer|link farm|buy backlink|backlink|buy follower|buy like|replica watch|fake watch|"
            "essay writing service|ad server|ad track|ads track|ad tracker|click track|clickbait",
}
LEAST_LABELS = 3  # that a segment needs to stay literal
DIFFERENT = 2.0  # standard errors between the label shares of branches that are kept apart
SMOOTHING = 2.0  # labelled URLs that the parent's share counts as
PRIOR = 0.1  # unwanted share that a host starts from
IMPURE = 0.5  # unwanted share from which a template is rejected


def url_parts(url: Column) -> tuple[Column, Column]:
    """Host in lower case and path of a URL; both empty without ``://``."""
    pattern = r"(?s)^.*?://([^/?#]*)([^?#]*)"
    url = F.coalesce(url, F.lit(""))
    return lower_ascii(F.regexp_extract(url, pattern, 1)), F.regexp_extract(url, pattern, 2)


def matching_rule(host: Column, path: Column, rules: dict[str, str]) -> Column:
    """The longest rule whose host is this one or a parent domain and whose path begins this one."""
    found = F.lit(None).cast("string")
    for rule in sorted(rules, key=len):
        rule_host, slash, rule_path = rule.partition("/")
        fits = ((host == rule_host) | F.endswith(host, F.lit("." + rule_host))) & F.startswith(
            path, F.lit(slash + rule_path))
        found = F.when(fits, rule).otherwise(found)
    return found


def has_unwanted_word(text: Column) -> Column:
    """Whether ``text`` has an unwanted word that no other letters touch: ``bets``, but not ``alphabets``."""
    words = "|".join(UNWANTED_WORDS.values()).replace(" ", r"[^\pL/]*")
    return text.rlike(rf"(?i)(?<!\pL)(?:{words})s?(?!\pL)")


def _share(bad: str, known: str) -> Column:
    return F.col(bad) / F.greatest(F.col(known), F.lit(1))


def grow_templates(urls: DataFrame) -> DataFrame:
    """Add ``template`` to rows of (host, path, bad): the host's tree, one path segment a level.

    Under each branch, a segment stays literal if it has LEAST_LABELS labels
    and its share of unwanted ones differs from that of the whole branch. All
    other segments merge into ``*``. A branch ends in ``**`` where its labels
    are all alike or too few to differ, so no deeper level could split it; the
    tree grows until all branches have ended. Counts are combined before each
    shuffle, so a host may have any share of the URLs.
    """
    ended, growing = [], urls.withColumn("template", F.col("host"))
    for level in count(1):
        growing = growing.withColumn("segment", F.get(F.split("path", "/"), F.lit(level)))
        children = growing.where("segment is not null").groupBy("template", "segment").agg(
            F.count("bad").alias("known"), F.sum("bad").alias("bad"))
        branches = children.groupBy("template").agg(
            F.sum("known").alias("all_known"), F.sum("bad").alias("all_bad")).where(
            (F.col("all_known") > LEAST_LABELS) & (F.col("all_bad") > 0) & (F.col("all_bad") < F.col("all_known")))
        overall = _share("all_bad", "all_known")
        error = F.sqrt(F.greatest(overall * (1 - overall), F.lit(0.01)) / F.greatest("known", F.lit(1)))
        differs = (F.col("known") >= LEAST_LABELS) & (F.abs(_share("bad", "known") - overall) > DIFFERENT * error)
        steps = children.join(branches, "template").select(
            "template", "segment", F.when(differs, F.col("segment")).otherwise("*").alias("step"))
        grown = written(growing.join(steps, ["template", "segment"], "left").withColumn(
            "template", F.concat("template", F.when(F.col("segment").isNull(), "").otherwise(
                F.concat(F.lit("/"), F.coalesce("step", F.lit("**")))))), "url-templates")
        ended.append(grown.where("step is null").drop("segment", "step"))
        growing = grown.where("step is not null").drop("segment", "step")
        if growing.isEmpty():
            return reduce(DataFrame.unionByName, ended)


def judge_urls(pages: DataFrame, labelled: Column, rules: dict[str, str] = RULES) -> DataFrame:
    """A verdict for each page: that of its longest rule, else that of its path template.

    ``labelled`` is 1 for unwanted, 0 for wanted and null for unlabelled rows; it
    may use page_id, url, host and path. A template's share of unwanted labels
    is smoothed towards its host's share, and that towards PRIOR. Returns
    page_id, host, path, rule, verdict, template and impurity, one row per input
    row. URLs that are null or have no ``://`` have an empty host and path; they
    are judged like a host of their own. An empty table gives no rows.
    """
    host, path = url_parts(F.col("url"))
    urls = (pages.select("page_id", "url").withColumns({"host": host, "path": path})
            .withColumn("bad", labelled.cast("int")).select("page_id", "host", "path", "bad"))
    grown = grow_templates(urls)
    templates = grown.groupBy("host", "template").agg(F.count("bad").alias("known"), F.sum("bad").alias("bad"))
    hosts = templates.groupBy("host").agg(F.sum("known").alias("host_known"), F.sum("bad").alias("host_bad"))
    smoothed = lambda bad, known, parent: (F.coalesce(bad, F.lit(0)) + SMOOTHING * parent) / (F.col(known) + SMOOTHING)
    impure = templates.join(hosts, "host").select("template", smoothed(
        "bad", "known", smoothed("host_bad", "host_known", F.lit(PRIOR))).alias("impurity"))
    rule = matching_rule(F.col("host"), F.col("path"), rules)
    given = F.element_at(F.create_map(*[F.lit(x) for pair in rules.items() for x in pair]), F.col("rule"))
    learned = F.when(F.col("impurity") >= IMPURE, "block").otherwise("allow")
    return (grown.join(impure, "template").withColumn("rule", rule)
            .select("page_id", "host", "path", "rule", F.coalesce(given, learned).alias("verdict"),
                    "template", "impurity"))


def page_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which pages to crawl or keep.

    A URL with an unwanted word in host or path is labelled unwanted, any other
    wanted, so a few such words do not turn a whole host or section down.
    """
    return judge_urls(read_corpus(spark, tables_dir, "pages"), has_unwanted_word(F.concat("host", "path")))
