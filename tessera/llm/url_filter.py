"""URL filtering: a rule list first, then a classifier on hashed character n-grams of host and path.

Everything runs as DataFrame expressions and Spark ML transformers inside the JVM.
"""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF, NGram, VectorAssembler
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.models.learners import without_summary
from tessera.sources.tables import read_table

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"

#: Rules in the form host + path prefix, with their verdicts.
RULES = {
    "com/": "allow",
    "example.com/en/": "block",
    "www.example.com/en/": "allow",
    "net/es/": "block",
    "net/fr/": "block",
}

#: Words of addresses that filters of web text usually block: gambling, sex, quack medicine, cracked software, quick money.
UNWANTED_WORDS = """
casino poker roulette slots jackpot bookmaker lottery blackjack gambling baccarat
porn nude escort webcam fetish erotic hookup milf strip adult
viagra cialis steroids pills slimming detox botox testosterone painkiller pharmacy4u
torrent warez keygen crack cracked serials nulled hacks modapk pirated
payday cashadvance getrich forexsignals binaryoptions doubler giveaway freegift clickbank moneyfast
"""
#: Words of ordinary addresses: institutions, news, trades, pastimes and software.
ORDINARY_WORDS = """
library museum university school parliament hospital council archive embassy observatory
news gazette journal weather radio magazine tribune herald forecast review
bakery plumbing bookshop florist carpenter dentist architect insurance logistics pharmacy
gardening recipes football chess hiking photography knitting astronomy cycling history
software docs compiler database wiki developer kernel forum tutorial python
bibliothek zeitung schule wetter musee mairie cuisine voyage noticias escuela cocina ayuntamiento
"""
UNWANTED_PATHS = "/bonus/signup /free-spins /buy-now/discount /live-cams/1 /download/full-crack /win/claim-prize /order/no-prescription /go/aff?id=1"
ORDINARY_PATHS = "/ /about /articles/2021/05/opening-hours /docs/intro.html /en/contact /blog/how-to-start /events/12 /category/science?page=2"


def labelled_urls(spark: SparkSession) -> DataFrame:
    """A small table to train on: url, label (1 marks addresses to block) and held_out.

    Addresses are put together from two words of a kind, with endings, separators and subdomains that both kinds share.
    Unwanted sites have ordinary paths as often as telling ones; ordinary sites have ordinary paths.  Every fourth word
    occurs in held-out addresses only, so that the classifier can be tested on words that it has not seen.
    """
    def kind(label: int, words: str, paths: str) -> DataFrame:
        names = words.split()
        rows = [(one, two, i % 4 == 3) for i, one in enumerate(names) for j, two in enumerate(names)
                if i != j and (i % 4 == 3) == (j % 4 == 3) and (i + j) % 3 == 0]
        choose = lambda values, part: F.element_at(F.array(*[F.lit(v) for v in values]), (F.pmod(F.xxhash64("one", "two", F.lit(part)), F.lit(len(values))) + 1).cast("int"))
        url = F.concat(F.lit("https://"), choose(["", "", "www.", "m."], "sub"), "one", choose(["", "-", "online"], "between"), "two",
                       choose([".com", ".net", ".org", ".info", ".de", ".fr", ".es"], "end"), choose(paths.split(), "path"))
        return spark.createDataFrame(rows, "one string, two string, held_out boolean").select(url.alias("url"), F.lit(label).alias("label"), "held_out")

    return kind(1, UNWANTED_WORDS, UNWANTED_PATHS + " " + ORDINARY_PATHS).unionByName(kind(0, ORDINARY_WORDS, ORDINARY_PATHS))


def url_host(url: Column) -> Column:
    """After the first ``://`` up to ``/``, ``?``, ``#`` or the end, A-Z in lower case; else empty."""
    return F.translate(F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://([^/?#]*)", 1), UPPER, LOWER)


def url_path(url: Column) -> Column:
    """What follows the host up to ``?``, ``#`` or the end; else empty."""
    return F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://[^/?#]*([^?#]*)", 1)


def matching_rule(host: Column, path: Column, rules: dict[str, str]) -> Column:
    """The longest rule whose host is the URL's or a parent domain and whose path starts the URL's path."""
    found = []
    for rule in sorted(rules, key=lambda r: (-len(r), r)):
        domain, slash, rest = rule.partition("/")
        fits = ((host == domain) | host.endswith("." + domain)) & path.startswith(slash + rest)
        found.append(F.when(fits, F.lit(rule)))
    return F.coalesce(*found, F.lit(None).cast("string"))


def _characters(name: str) -> Column:
    """The characters between markers for the ends, as n-grams need them; digits count as one sign."""
    return F.split(F.concat(F.lit("^"), F.regexp_replace(name, "[0-9]+", "0"), F.lit("$")), "")


def train_url_classifier(labelled: DataFrame, sizes: tuple[int, ...] = (3, 4), n_features: int = 1 << 14,
                         regularisation: float = 0.01) -> PipelineModel:
    """Logistic regression on hashed character n-grams of host and path; ``labelled`` has url and label."""
    rows = labelled.select(url_host(F.col("url")).alias("host"), url_path(F.col("url")).alias("path"),
                           F.col("label").cast("double").alias("label"))
    stages, features = [], []
    for part in ("host", "path"):
        for n in sizes:
            grams, hashed = f"{part}_{n}_grams", f"{part}_{n}_hashed"
            stages += [NGram(n=n, inputCol=f"{part}_characters", outputCol=grams),
                       HashingTF(numFeatures=n_features, binary=True, inputCol=grams, outputCol=hashed)]
            features.append(hashed)
    stages += [VectorAssembler(inputCols=features, outputCol="features"),
               LogisticRegression(regParam=regularisation, maxIter=100)]
    return without_summary(Pipeline(stages=stages).fit(_with_characters(rows)))


def _with_characters(rows: DataFrame) -> DataFrame:
    return rows.withColumns({f"{part}_characters": _characters(part) for part in ("host", "path")})


def judge_urls(pages: DataFrame, classifier: PipelineModel, rules: dict[str, str] | None = None) -> DataFrame:
    """Host, path, matching rule and verdict of every page's URL.

    The longest fitting rule decides; without one the classifier does.  A null URL or one without ``://``
    has an empty host and path and is judged like any other.  One row per input row.
    """
    rules = RULES if rules is None else rules
    url = F.col("url").cast("string")
    rows = pages.select("page_id", url_host(url).alias("host"), url_path(url).alias("path"))
    scored = classifier.transform(_with_characters(rows))
    rule = matching_rule(F.col("host"), F.col("path"), rules)
    verdicts = F.coalesce(*[F.when(F.col("rule") == r, F.lit(v)) for r, v in rules.items()],
                          F.when(F.col("prediction") > 0.5, "block").otherwise("allow"))
    return (scored.select("page_id", "host", "path", rule.alias("rule"), "prediction")
            .withColumn("verdict", verdicts).drop("prediction"))


def run_page_url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    return judge_urls(read_table(spark, folder, "pages"), train_url_classifier(labelled_urls(spark)))
