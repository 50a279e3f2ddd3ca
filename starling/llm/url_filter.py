"""URL filtering: host and path rules first, then logistic regression on hashed character n-grams."""

from __future__ import annotations

import re
import zlib
from string import ascii_lowercase, ascii_uppercase

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

RULES = (("com/", "allow"), ("example.com/en/", "block"), ("www.example.com/en/", "allow"), ("net/es/", "block"), ("net/fr/", "block"))
GRAMS, BUCKETS = (3, 4, 5), 1 << 14
BLOCK_FROM = 0.5
# Made-up addresses to learn from: pages nobody wants in a corpus, and ordinary ones.
BLOCKED = """
casino-royal.test/play/1.html best-casino.test/en/win online-casino.test/slots poker-win.test/bonus win-big.test/jackpot
free-bets.test/en/12 sport-bets.test/odds bets-now.test/de/4 lotto-win.test/fr/9 slots-free.test/spin
cheap-pills.test/en/3.html buy-pills.test/order pills-online.test/de/77 cheap-meds.test/viagra viagra-shop.test/fr/5
adult-x.test/en/8 adult-video.test/watch xxx-adult.test/de/1 sex-chat.test/live porn-tube.test/en/2 x-adult.test/free
ads-track.test/en/1 track-ads.test/click ad-track.test/pixel ads-server.test/banner tracker.test/collect adserv.test/fr/6
spam-farm.test/en/5 link-farm.test/page/2 spam-links.test/de/3 seo-spam.test/list farm-links.test/fr/7 cheap-loans.test/now
fast-loans.test/apply replica-watches.test/buy free-money.test/claim crypto-double.test/invest warez-crack.test/download
"""
ALLOWED = """
news.test/en/12 daily-news.test/politics/4.html blog.garden.test/en/5/ www.recipes.test/bread museum.test/fr/88 library.test/de/9
city-council.test/en/minutes school.test/es/77 www.history.test/article/3 science-review.test/en/1042 weather.test/de/today
m.travel.test/fr/301 forum.linux.test/thread/88 docs.compiler.test/en/manual.html www.music.test/es/6 church.test/en/events
blog.theatre.test/de/41 hospital.test/en/visitors m.cinema.test/fr/18 university.test/en/research/7 www.farmers.test/market
theorem.test/en/5 thinker.test/de/71 northern-lights.test/fr/19 weekly-letter.test/en/3 www.bakery.test/en/menu books.test/es/33
tennis-club.test/en/20 blog.photos.test/fr/2/ www.botany.test/en/trees m.chess.test/de/15 repair-cafe.test/en/4 shop.tea.test/en/9
essays.test/en/200.html www.mountains.test/de/600 statistics.test/en/tables parliament.test/fr/debates m.bikes.test/en/11 ocean.test/es/8
"""
LABELLED = tuple((url, 1) for url in BLOCKED.split()) + tuple((url, 0) for url in ALLOWED.split())


def host_and_path(url: Column) -> tuple[Column, Column]:
    """The host, A-Z lower-cased, and the path of a URL; both empty without ``://``."""
    pattern = r"(?s)^.*?://([^/?#]*)([^?#]*)"
    part = lambda n: F.coalesce(F.regexp_extract(url, pattern, n), F.lit(""))
    return F.translate(part(1), ascii_uppercase, ascii_lowercase), part(2)


def buckets(host: str, path: str) -> np.ndarray:
    """Distinct buckets of the character n-grams of a host and a path; digits count as alike, www, m and blog are left out."""
    found = set()
    for mark, text in (("h", re.sub(r"^(www|m|blog)\.", "", host).rpartition(".")[0]), ("p", path)):
        text = f"{mark}^{re.sub('[0-9]+', '0', text)}$"
        found.update(zlib.crc32(f"{mark}{text[i:i + n]}".encode()) % BUCKETS for n in GRAMS for i in range(1, len(text) - n + 1))
    return np.fromiter(found, np.int64, len(found))


class UrlModel:
    """Logistic regression from labelled (host/path, 0 or 1) rows, fitted by gradient descent."""

    def __init__(self, labelled=LABELLED, rounds: int = 400, rate: float = 2.0, decay: float = 1e-3) -> None:
        rows = np.zeros((len(labelled), BUCKETS), np.float32)
        for row, (url, _) in zip(rows, labelled):
            host, slash, path = url.partition("/")
            at = buckets(host, slash + path)
            row[at] = 1 / np.sqrt(max(1, len(at)))
        truth = np.array([label for _, label in labelled], np.float32)
        self.weights, self.base = np.zeros(BUCKETS, np.float32), 0.0
        for _ in range(rounds):
            error = 1 / (1 + np.exp(-(rows @ self.weights + self.base))) - truth
            self.weights -= rate * (rows.T @ error / len(truth) + decay * self.weights)
            self.base -= rate * float(error.mean())

    def score(self, host: str, path: str) -> float:
        at = buckets(host, path)
        return float(1 / (1 + np.exp(-(self.weights[at].sum() / np.sqrt(max(1, len(at))) + self.base))))


def judge_urls(pages: DataFrame, rules=RULES, labelled=LABELLED) -> DataFrame:
    """(page_id, host, path, rule, verdict, score) for every page.

    A rule ``host/path`` fits its host and all subdomains where the URL's path starts with the rule's; the longest
    rule that fits decides. Other URLs are blocked if the model scores them ``BLOCK_FROM`` or more. A NULL URL
    has an empty host and path, which no rule fits. Repeated rows stay.
    """
    host, path = host_and_path(F.col("url"))
    frame = pages.select("page_id", host.alias("host"), path.alias("path"))
    rule, decided = F.lit(None).cast("string"), F.lit(None).cast("string")
    for text, verdict in sorted(rules, key=lambda r: (len(r[0]), r[0])):  # longer ones wrap shorter ones, so they win
        name, slash, start = text.partition("/")
        fits = ((F.col("host") == name) | F.col("host").endswith(f".{name}")) & F.col("path").startswith(slash + start)
        rule, decided = F.when(fits, text).otherwise(rule), F.when(fits, verdict).otherwise(decided)
    model = UrlModel(labelled)

    @F.pandas_udf("double")
    def score(hosts: pd.Series, paths: pd.Series) -> pd.Series:
        return pd.Series([model.score(h, p) for h, p in zip(hosts, paths)], dtype=float)

    judged = frame.withColumn("rule", rule).withColumn("decided", decided).withColumn("score", score("host", "path"))
    learned = F.when(F.col("score") >= BLOCK_FROM, "block").otherwise("allow")
    return judged.select("page_id", "host", "path", "rule", F.coalesce("decided", learned).alias("verdict"), "score")


def page_url_verdicts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Whether the URL of each of ``pages`` may enter a corpus."""
    return judge_urls(spark.read.parquet(f"{source_dir}/pages.parquet"))
