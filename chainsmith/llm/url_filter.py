"""Allow or block URLs by rules, and by logistic regression where no rule fits.

A rule names a host and the start of a path.  It fits that host and all its
subdomains; of several fitting rules the longest decides.  All other URLs are
judged by a logistic regression on hashed character n-grams of host and path,
trained from a small table of labelled URLs.  Rules, n-grams, training and
scoring are DataFrame operations and Spark ML stages, without Python on the
executors.

The host is what follows the first ``://`` up to ``/``, ``?``, ``#`` or the end,
with A-Z lower-cased; the path goes on from there up to ``?``, ``#`` or the end.
Both are empty for a null URL and for one without ``://``.  Such URLs are judged
like any other; repeated rows get the same verdict.
"""

from __future__ import annotations

import string
from collections.abc import Sequence

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import HashingTF
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from chainsmith.llm.tables import read_table

# (verdict, host and start of the path)
RULES = (
    ("allow", "org/"),
    ("block", "example.org/es/"),
    ("block", "example.org/en/1"),
    ("allow", "com/fr/"),
    ("block", "com/de/"),
)

# Invented site names of the kinds that a corpus wants or doesn't want.
LABELLED_SITES = {
    "allow": """
        city-library reading-room encyclopedia daily-courier harbour-news gardener apple-trees parser-docs university
        physics-lectures woodwork kitchen-recipes museum weather biology-journal parliament school timetable
        travel-notes history roman-roads chess-club theatre hospital railway poetry thestar mountain-guide statutes
        music-school astronomy open-data village bakery cycling research language-course northern-times thinking
        another-thing translation nature earth-science trains architecture animals the-hindu other-stories
    """,
    "block": """
        casino-royal win-casino casino-slots best-bets free-bets sports-betting cheap-viagra online-pills cheap-pills
        diet-pills adult-videos adult-chat xxx-cams sex-x porn-tube ads-server ad-track ads-network track-click
        free-money spam-links spam-farm link-farm replica-watches payday-loans free-cracks hot-dating poker-win
        jackpot-slots buy-followers
    """,
}
# Every site comes with each of these forms of address, so that only its name tells its kind.
URL_FORMS = (
    "http://{}.example.com/en/1234",
    "https://www.{}.example.net/fr/205.html",
    "https://m.{}.example.org/de/8812/",
    "https://{}.example.net/en/99120?page=2",
    "http://blog.{}.example.com/es/407#top",
)

BUCKETS = 1 << 15
NGRAM_LENGTHS = (3, 4, 5)
MODEL_COLUMNS = ("host", "path", "rule", "verdict", "block_probability")


def host_of(url: str = "url") -> Column:
    """The lower-cased host of a URL column, or an empty string."""
    host = F.coalesce(F.regexp_extract(F.col(url).cast("string"), r"(?s)^.*?://([^/?#]*)", 1), F.lit(""))
    return F.translate(host, string.ascii_uppercase, string.ascii_lowercase)


def path_of(url: str = "url") -> Column:
    """The path of a URL column, or an empty string."""
    return F.coalesce(F.regexp_extract(F.col(url).cast("string"), r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def deciding_rule(rules: Sequence[tuple[str, str]]) -> Column:
    """The longest fitting rule for the columns ``host`` and ``path``: length, rule and verdict, or null."""
    fitting = []
    for verdict, rule in rules:
        domain, slash, start = rule.partition("/")
        fits = (F.col("host") == domain) | F.endswith(F.col("host"), F.lit(f".{domain}"))
        entry = F.struct(F.lit(len(rule)).alias("length"), F.lit(rule).alias("rule"), F.lit(verdict).alias("verdict"))
        fitting.append(F.when(fits & F.startswith(F.col("path"), F.lit(slash + start)), entry))
    return F.array_max(F.array(*fitting))


def _ngrams(part: str, text: Column, n: int) -> Column:
    """All substrings of ``n`` characters (a shorter text itself), marked with the part they come from."""
    starts = F.sequence(F.lit(1), F.greatest(F.length(text) - n + 1, F.lit(1)))
    return F.transform(starts, lambda k: F.concat(F.lit(part), F.substring(text, k, F.lit(n))))


def _with_ngrams(urls: DataFrame) -> DataFrame:
    """Adds the hashed n-grams of ``host`` and ``path``; digits of a path all count as 0."""
    parts = (("h", F.concat(F.lit("^"), "host", F.lit("$"))), ("p", F.translate(F.concat("path", F.lit("$")), "123456789", "0" * 9)))
    grams = [_ngrams(name, text, n) for name, text in parts for n in NGRAM_LENGTHS]
    hashing = HashingTF(numFeatures=BUCKETS, binary=True, inputCol="_ngrams", outputCol="_features")
    return hashing.transform(urls.withColumn("_ngrams", F.concat(*grams))).drop("_ngrams")


def train_url_model(labelled: DataFrame) -> LogisticRegressionModel:
    """Fit the regression to a small table of ``url`` and ``verdict`` (allow or block)."""
    rows = labelled.select(host_of().alias("host"), path_of().alias("path"), (F.col("verdict") == "block").cast("double").alias("_label"))
    learner = LogisticRegression(
        featuresCol="_features", labelCol="_label", probabilityCol="_probability", rawPredictionCol="_raw",
        predictionCol="_prediction", regParam=0.02, maxIter=50,
    )
    return learner.fit(_with_ngrams(rows).coalesce(1))


def labelled_urls(spark: SparkSession) -> DataFrame:
    """The built-in table of labelled URLs: every site in every form."""
    sites = [F.struct(F.lit(site).alias("site"), F.lit(v).alias("verdict")) for v, names in LABELLED_SITES.items() for site in names.split()]
    urls = F.transform(F.array(*map(F.lit, URL_FORMS)), lambda form: F.replace(form, F.lit("{}"), F.col("site")))
    return spark.range(1).select(F.inline(F.array(*sites))).select(F.explode(urls).alias("url"), "verdict")


def judge_urls(pages: DataFrame, model: LogisticRegressionModel, rules: Sequence[tuple[str, str]] = RULES) -> DataFrame:
    """``pages`` with ``host``, ``path``, ``rule`` (null if none fits), ``verdict`` and ``block_probability``.

    Columns of these names that ``pages`` already has are replaced.
    """
    split = pages.withColumns({"host": host_of(), "path": path_of()}).withColumn("_rule", deciding_rule(rules))
    scored = model.transform(_with_ngrams(split)).withColumn("block_probability", vector_to_array("_probability")[1])
    learned = F.when(F.col("block_probability") > 0.5, "block").otherwise("allow")
    judged = scored.withColumns({"rule": F.col("_rule.rule"), "verdict": F.coalesce("_rule.verdict", learned)})
    return judged.select(*(c for c in pages.columns if c not in MODEL_COLUMNS), *MODEL_COLUMNS)


def page_verdicts(spark: SparkSession, root: str) -> DataFrame:
    """Verdict on the URL of every page."""
    pages = read_table(spark, root, "pages").select("page_id", "url")
    return judge_urls(pages, train_url_model(labelled_urls(spark))).drop("url")
