"""Allowing or blocking pages by their address.

Short lists of rules decide where they apply; everything else is judged by a
logistic regression on hashed character sequences of host and path, trained from
a small table of labelled addresses.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from refilens.sources.tables import read_table

# Address prefixes and verdicts. A host stands for all its subdomains too.
RULES = (
    ("com/", "allow"),
    ("example.com/en/", "block"),
    ("www.example.com/en/", "allow"),
    ("net/es/", "block"),
    ("net/fr/", "block"),
)

# Invented addresses of the kinds to block and to allow.
BLOCKED_EXAMPLES = """
discount-pills.example/buy/1 www.diet-pills.example.org/en/88 pills-online.example/de/5 buy-viagra.example/shop
casino-royal.example/play m.mega-casino.example.net/en/12 royal-casino.example/fr/7 poker-bonus.example/spin
bets-now.example/odds www.football-bets.example.org/de/31 sports-bets.example/en/4 lucky-slots.example/jackpot
spam-links.example/a mail-spam.example.org/en/728 link-farm.example/es/77 seo-spam.example/links
ads-click.example/click blog.popup-ads.example.net/en/9 ad-tracker.example/pixel ads-server.example/banner
adult-cams.example/cams www.adult-dating.example.org/fr/66 xxx-videos.example/en/3 adult-chat.example/live
payday-loans.example/apply fast-cash.example/now replica-watches.example/sale miracle-diet.example/order
free-download-crack.example/serial keygen-crack.example/get win-prize.example/claim crypto-doubler.example/send
online-casino.example/bonus best-pills.example.org/en/21 poker-win.example/de/8 slots-casino.example/free
bets-live.example.net/en/51 adult-videos.example/xxx cams-xxx.example.org/es/6 cheap-viagra.example.com/fr/2
link-spam.example.net/de/64 banner-ads.example/track click-tracker.example/ads free-cash.example/prize
cheap-replica.example/watches loans-fast.example.org/en/9 free-crack.example/download win-cash.example/claim
m.adult-films.example.net/en/417 blog.adult-shop.example.org/de/1208 www.adult-clips.example.org/en/5530
adult-films.example/xxx adult-cams.example.net/en/204 www.adult-pics.example.net/es/31 viagra-pills.example/order
payday-cash.example/loans www.cash-loans.example.org/apply replica-bags.example/sale www.replica-shoes.example/order
miracle-pills.example/diet crypto-casino.example/send www.crypto-cash.example/win serial-keygen.example/crack
www.jackpot-slots.example/spin poker-jackpot.example/play link-ads.example/banner pixel-tracker.example/click
""".split()
ALLOWED_EXAMPLES = """
news.example/en/2024/election www.city-library.example/opening-hours museum.example/de/17 weather.example/fr/3
docs.example/python/tutorial wiki.example.org/en/Physics blog.gardening.example.net/en/44 recipes.example/soup
university.example/courses/12 www.history.example.org/en/334 forum.linux.example/thread/81 maps.example/berlin
theatre.example/programme school.example.org/de/252 science.example.net/es/884 www.thorin.example.org/en/471
m.hanter.example.net/en/25 blog.ations.example.org/es/978 thering.example.org/fr/414 ouners.example.net/de/612
hospital.example/visitors radio.example/en/live books.example/review/9 travel.example/es/madrid
athletics.example/results chess.example.org/en/90 astronomy.example.net/moon bakery.example/bread
parliament.example/debates www.enstion.example.org/en/13 blog.erhand.example.net/en/865 music.example/fr/concerts
news.city.example/de/3 docs.linux.example/manual www.school.example/courses wiki.museum.example/en/History
blog.recipes.example.org/en/5 library.university.example/books radio.news.example/weather maps.travel.example/fr/8
www.science.example.org/physics forum.gardening.example/en/71 theatre.city.example/es/4 history.example.net/en/1848
www.anthere.example.org/en/702 m.ingston.example.net/de/41 blog.therouen.example.org/en/5 ernthan.example.net/en/337
m.garden-club.example.net/en/417 blog.city-council.example.org/de/1208 www.bread-oven.example.org/en/5530 m.river-trail.example.org/fr/66
www.stone-bridge.example.net/es/2071 blog.night-train.example.net/en/728 www.green-valley.example.org/de/31 m.piano-school.example.net/en/12
blog.north-harbour.example.org/en/9 www.old-mill.example.net/fr/3304 m.apple-orchard.example.org/de/88 tea-house.example.org/en/6412
winter-coats.example.net/de/5 village-hall.example.org/es/77 paper-boats.example.net/en/8190 www.bird-watch.example.org/fr/945
""".split()

FEATURES = 1 << 14
LENGTHS = (3, 4, 5)
STEPS = 300


def host_of(url: str = "url") -> Column:
    """What stands between the first ``://`` and the path, with A-Z in lower case; empty if there is none."""
    host = F.regexp_extract(F.coalesce(F.col(url), F.lit("")), r"(?s)^.*?://([^/?#]*)", 1)
    return F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def path_of(url: str = "url") -> Column:
    """What follows the host, up to a query or fragment."""
    return F.regexp_extract(F.coalesce(F.col(url), F.lit("")), r"(?s)^.*?://[^/?#]*([^?#]*)", 1)


def matching_rule(host: Column, path: Column, rules: Sequence[tuple[str, str]] = RULES) -> Column:
    """Struct of ``rule`` and ``verdict`` of the longest rule that fits, else null."""
    found = F.lit(None)
    for rule, verdict in sorted(rules, key=lambda r: len(r[0])):
        rule_host, _, rule_path = rule.partition("/")
        fits = ((host == rule_host) | host.endswith("." + rule_host)) & path.startswith("/" + rule_path)
        found = F.when(fits, F.struct(F.lit(rule).alias("rule"), F.lit(verdict).alias("verdict"))).otherwise(found)
    return found


def address_features(address: str) -> np.ndarray:
    """Numbers of the hashed character sequences that an address has."""
    codes = np.frombuffer(f" {address} ".encode("utf-8", "replace"), np.uint8).astype(np.uint32)
    found = []
    for length in LENGTHS:
        total = np.full(max(0, len(codes) - length + 1), length, np.uint32)
        for k in range(length):
            total = total * np.uint32(0x01000193) ^ codes[k:k + len(total)]
        found.append(total * np.uint32(0x9E3779B1) >> np.uint32(18))
    return np.unique(np.concatenate(found))


class AddressModel:
    """Logistic regression; the score is the probability that an address is to be blocked."""

    def __init__(self, addresses: Sequence[str], blocked: Sequence[bool]):
        rows = np.zeros((len(addresses), FEATURES))
        for row, address in zip(rows, addresses):
            row[address_features(address)] = 1
        rows /= np.maximum(np.sqrt(rows.sum(1, keepdims=True)), 1)
        wanted = np.array(blocked, float)
        self.weights, self.bias = np.zeros(FEATURES), 0.0
        for _ in range(STEPS):
            wrong = 1 / (1 + np.exp(-rows @ self.weights - self.bias)) - wanted
            self.weights -= 4.0 * (rows.T @ wrong / max(len(rows), 1) + 1e-4 * self.weights)
            self.bias -= wrong.mean() if len(rows) else 0.0

    def score(self, address: str) -> float:
        found = address_features(address)
        total = self.weights[found].sum() / np.sqrt(max(len(found), 1)) + self.bias
        return float(1 / (1 + np.exp(-total)))


def judge_addresses(pages: DataFrame, model: AddressModel, rules: Sequence[tuple[str, str]] = RULES, *,
                    id_col: str = "page_id", url_col: str = "url") -> DataFrame:
    """``page_id, host, path, rule, verdict, score``: one row per page, repeated ones included; none for an empty table.

    Null or malformed addresses have an empty host and path; nothing speaks
    against them, so they are allowed.
    """
    shared = pages.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf("double")
    def score(hosts: pd.Series, paths: pd.Series) -> pd.Series:
        return pd.Series([shared.value.score(h + p) if h or p else 0.0 for h, p in zip(hosts, paths)], dtype="float64")

    parts = pages.select(F.col(id_col).alias("page_id"), host_of(url_col).alias("host"), path_of(url_col).alias("path"))
    judged = parts.select("*", matching_rule(F.col("host"), F.col("path"), rules).alias("ruled"),
                          score("host", "path").alias("score"))
    own = F.when(F.col("score") > 0.5, "block").otherwise("allow")
    return judged.select("page_id", "host", "path", "ruled.rule",
                         F.coalesce("ruled.verdict", own).alias("verdict"), "score")


def page_verdicts(spark: SparkSession, root: str) -> DataFrame:
    """Every page's address judged by the rules, or else by the model trained on the labelled examples."""
    labelled = [(a, True) for a in BLOCKED_EXAMPLES] + [(a, False) for a in ALLOWED_EXAMPLES]
    return judge_addresses(read_table(spark, root, "pages"), AddressModel(*zip(*labelled)))
